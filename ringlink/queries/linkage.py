"""Queries on the links between members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.jobs.indexes import build_key_indexes, build_key_segments
from ringlink.plans import linkage, monitoring
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import RUN_DAY
from ringlink.sources.warehouse import Warehouse


def link_keys(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each active member's link keys: values shared by enough members to count towards a link."""
    model = Snapshot.open(spark, source_dir).model(run_day)
    return linkage.link_keys(model.features, model.rules).drop("key_size")


def pair_scores(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Score every member pair that shares link keys. Output size is quadratic in a hot key's member count."""
    return Snapshot.open(spark, source_dir).model(run_day).links()


def edge_scores(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return every linked pair with its bonus for similar registration, purchase and coupon behaviour."""
    return Snapshot.open(spark, source_dir).model(run_day).links_with_bonus()


def strong_edges(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return links whose total score and behaviour bonus can form rings, without enumerating weak links."""
    return Snapshot.open(spark, source_dir).model(run_day).strong_links()


def pair_load_by_dimension(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the pair count and hottest key per dimension, for sizing a run and detecting skew."""
    return monitoring.pair_load(link_keys(spark, source_dir, run_day))


def pair_score_histogram(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count all links and strong links per score. Pairs on hot keys are counted without being enumerated."""
    return Snapshot.open(spark, source_dir).model(run_day).link_histogram()


def shared_key_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the inverted index that maps each IP and device shared by several buyers to its full member list."""
    return build_key_indexes(
        Snapshot.open(spark, source_dir).identities, Warehouse(spark, output_dir)
    )


def shared_key_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the shared key index with one row per ID range, so member lists of any size stay complete."""
    return build_key_segments(
        Snapshot.open(spark, source_dir).identities, Warehouse(spark, output_dir)
    )


def shared_device_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return member pairs that ever signed in on the same widely shared device, with the count of such devices."""
    snapshot = Snapshot.open(spark, source_dir)
    return linkage.shared_device_pairs(snapshot.sign_ins, snapshot.rules.shared_above)
