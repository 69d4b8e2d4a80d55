"""Queries that monitor the model's inputs and coverage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.plans import features, lists, monitoring
from ringlink.plans.cleaning import typed_events
from ringlink.plans.identities import key_member_counts
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import KEY_SIZE_PERMILLES, RUN_DAY, WINDOW_START
from ringlink.sources.scratch import materialise


def member_funnel(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the funnel stages each member reached: purchased, modelled, assigned to a ring, and block-listed."""
    snapshot = Snapshot.open(spark, source_dir)
    model = snapshot.model(run_day)
    return monitoring.member_funnel(
        snapshot.members,
        snapshot.orders,
        model.features,
        model.rings,
        snapshot.block_list(run_day),
    )


def funnel_by_level(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Aggregate the member funnel per membership level and overall, to surface top-tier members in rings."""
    return monitoring.funnel_by_level(member_funnel(spark, source_dir, run_day))


def block_list_attrition(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count the suspect rows each publishing rule excludes from the block list, to detect excessive exclusions."""
    snapshot = Snapshot.open(spark, source_dir)
    return lists.summarise_exclusions(
        snapshot.suspects(run_day),
        snapshot.trusted_phones,
        snapshot.whitelist,
        snapshot.exemptions,
    )


def flagged_by_street(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count modelled and flagged members per street, to spot false positives such as workplaces and campuses."""
    model = Snapshot.open(spark, source_dir).model(run_day)
    return monitoring.flagged_by_street(model.features, model.rings)


def modelled_by_register_year(
    spark: SparkSession, source_dir: str, window_start: date = WINDOW_START
) -> DataFrame:
    """Count modelled members by registration year."""
    snapshot = Snapshot.open(spark, source_dir)
    return monitoring.count_by_register_year(
        features.recent_purchases(snapshot.orders, window_start), snapshot.members
    )


def feature_coverage(
    spark: SparkSession, source_dir: str, window_start: date = WINDOW_START
) -> DataFrame:
    """Report each link dimension's completeness among modelled members, and how many of them share its values."""
    snapshot = Snapshot.open(spark, source_dir)
    active_identities_df = snapshot.identities.where(
        features.is_active_sql(window_start)
    )
    return monitoring.feature_coverage(
        active_identities_df, snapshot.rules.shared_above
    )


def composite_count_zscores(
    spark: SparkSession, source_dir: str, window_start: date = WINDOW_START
) -> DataFrame:
    """Compute the z-score of each modelled composite key's member count, relative to keys of the same kind."""
    counts_df = features.composite_counts(
        Snapshot.open(spark, source_dir).identities, window_start
    )
    return features.with_z_scores(materialise(counts_df))


def approx_members_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct members per IP and device in the tracking log, to find hot keys cheaply."""
    return monitoring.approx_members_per_key(
        typed_events(Snapshot.open(spark, source_dir).raw("tracking_events"))
    )


def approx_attribute_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers, phones, names and streets per month and overall, to detect data drift."""
    return monitoring.approx_attribute_cardinality(
        Snapshot.open(spark, source_dir).orders
    )


def approx_key_size_quantiles(
    spark: SparkSession, source_dir: str, permilles: Sequence[int] = KEY_SIZE_PERMILLES
) -> DataFrame:
    """Compute approximate quantiles of members per key in each dimension, for choosing link thresholds."""
    counts_df = key_member_counts(Snapshot.open(spark, source_dir).identities)
    return monitoring.approx_key_size_quantiles(counts_df, permilles)
