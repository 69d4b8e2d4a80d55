"""Queries for each step of computing ring suspicion scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.plans import scoring
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import RUN_DAY


def ring_orders(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the scoring input: ring members' orders to active receivers, one row per order and current device."""
    return Snapshot.open(spark, source_dir).model(run_day).ring_orders


def ring_busiest_hours(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the peak registration hour and peak purchase hour by member count, per ring and date."""
    model = Snapshot.open(spark, source_dir).model(run_day)
    return scoring.busiest_hours(model.ring_orders, model.rules.busy_above)


def ring_register_sync(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Measure how much of each ring registered in its peak hours, and how tightly those registrations cluster."""
    model = Snapshot.open(spark, source_dir).model(run_day)
    sync_df = scoring.synchrony(model.ring_orders, model.rules.busy_above).where(
        "register_members IS NOT NULL"
    )
    return sync_df.selectExpr(
        *scoring.RING_COLUMNS,
        "register_members AS peak_members",
        "register_deviation AS mean_deviation",
        "raw_register"
    )


def ring_device_concentration(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute each ring's device concentration; 1 means that all members use the same device."""
    return scoring.device_concentration(
        Snapshot.open(spark, source_dir).model(run_day).ring_orders
    )


def ring_purchase_sync(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Measure the similarity of each ring's peak-hour purchases in time, amount paid and discount."""
    model = Snapshot.open(spark, source_dir).model(run_day)
    sync_df = scoring.synchrony(model.ring_orders, model.rules.busy_above).where(
        "sale_members IS NOT NULL"
    )
    return sync_df.selectExpr(
        *scoring.RING_COLUMNS,
        "sale_members AS peak_members",
        "raw_sale_time",
        "raw_paid",
        "raw_discount"
    )


def ring_scores(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each ring's five sub-scores and combined score, scaled from 0 to 1 relative to the other rings."""
    return Snapshot.open(spark, source_dir).model(run_day).scores
