"""Queries for analysts investigating rings and complaints."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.concurrency import run_concurrently
from ringlink.plans import behaviour, investigation, lists
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import COHORT_MONTH, NEW_MEMBERS_AFTER, RUN_DAY
from ringlink.sources import tables
from ringlink.sources.scratch import materialise
from ringlink.sources.warehouse import Warehouse


def complaint_lookup(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return suspect rows that match a complaint, and whether they match on member, phone, name or device."""
    snapshot = Snapshot.open(spark, source_dir)
    return lists.complaint_lookup(snapshot.suspects(run_day), snapshot.exemptions)


def link_explanation(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the shared values and behaviour tests behind each ring member's strong links, for complaint handling."""
    return Snapshot.open(spark, source_dir).model(run_day).explained_links()


def interception_outcomes(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report each ring's intercepted online orders, their review outcomes and the discount amount that was not blocked."""
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.interception_outcomes(
        snapshot.model(run_day).rings, snapshot.orders, snapshot.stopped_orders
    )


def ring_dossier(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return full details of each ring's members, including receivers they no longer use."""
    snapshot = Snapshot.open(spark, source_dir)
    model = snapshot.model(run_day)
    return investigation.build_ring_member_details(
        model.rings,
        model.scores,
        snapshot.identities,
        snapshot.members,
        snapshot.coupons,
    )


def new_member_ring_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    registered_after: date = NEW_MEMBERS_AFTER,
) -> DataFrame:
    """Export the orders of recently registered ring members who are not whitelisted, for manual review."""
    snapshot = Snapshot.open(spark, source_dir)
    export_df = investigation.new_member_orders(
        snapshot.model(run_day).rings,
        snapshot.orders,
        snapshot.members,
        snapshot.whitelist,
        registered_after,
    )
    return Warehouse(spark, output_dir).export(
        f"{run_day}/new_member_ring_orders", export_df
    )


def ring_key_breakdown(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Break down each ring's members by device, falling back to receiver name when the device is missing."""
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.key_breakdown(
        snapshot.model(run_day).ring_features, snapshot.whitelist
    )


def ring_key_profile(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each ring's fraction of marked members and the member counts of its most shared values.

    High counts suggest a shared workplace.
    """
    return investigation.key_profile(
        Snapshot.open(spark, source_dir).model(run_day).ring_features
    )


def receiver_expansion(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Find members outside the rings who ship to the same names or addresses as ring members."""
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.expand_rings_by_receiver(
        snapshot.model(run_day).rings, snapshot.identities
    )


def dominant_receiver_names(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return each marked ring member's most frequent receiver name, and store the names that are not just honorifics."""
    snapshot = Snapshot.open(spark, source_dir)
    rings = snapshot.model(run_day).rings
    names = materialise(
        investigation.dominant_receiver_names(rings, snapshot.orders, snapshot.members)
    )
    personal_names = names.where("NOT is_honorific").select("recept_name").distinct()
    Warehouse(spark, output_dir).replace(tables.PERSONAL_RECEIVER_NAMES, personal_names)
    return names


def recount_rings(
    spark: SparkSession,
    source_dir: str,
    run_day: date = RUN_DAY,
    cohort_month: date = COHORT_MONTH,
) -> DataFrame:
    """Return rings that still exceed the size threshold when counting only members registered in ``cohort_month``."""
    snapshot = Snapshot.open(spark, source_dir)
    rings = snapshot.model(run_day).rings
    return investigation.recount_on_cohort(
        rings, snapshot.members, cohort_month, snapshot.rules.size_above
    )


def ring_goods_exposure(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report the products that rings buy and how much of each product's discount goes to rings."""
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.goods_exposure(
        snapshot.model(run_day).rings, snapshot.orders, snapshot.lines
    )


def model_version_overlap(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report which members are flagged by both models, by the legacy model only, or by the current model only."""
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.version_overlap(
        *_old_and_new_rings(snapshot, run_day), snapshot.model(run_day).features
    )


def lost_member_features(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return key counts for active members flagged only by the legacy model, to identify which rule excludes them."""
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.dropped_member_features(
        *_old_and_new_rings(snapshot, run_day), snapshot.model(run_day).features
    )


def _old_and_new_rings(snapshot: Snapshot, run_day: date) -> list[DataFrame]:
    return run_concurrently(
        snapshot.spark,
        lambda: snapshot.similarity_rings,
        lambda: snapshot.model(run_day).rings,
    )


def top_level_suspects(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return top-tier members found in rings, with their devices and receivers.

    These members are never blocked, so they need manual review.
    """
    snapshot = Snapshot.open(spark, source_dir)
    return investigation.top_level_suspects(
        snapshot.suspects(run_day), snapshot.members
    )


def payment_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fraction of each valid order paid without coupons, along with the buyer's overall discount usage."""
    snapshot = Snapshot.open(spark, source_dir)
    return behaviour.payment_ratios(snapshot.orders, snapshot.members)
