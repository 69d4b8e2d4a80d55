"""Queries that detect rings and analyse the underlying link graph."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ringlink.concurrency import run_concurrently
from ringlink.jobs import detection, history
from ringlink.jobs.features import build_model_inputs
from ringlink.plans.crews import find_lockstep_groups
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import EARLIER_RUN_DAY, RUN_DAY, SWEPT_THRESHOLDS
from ringlink.sources.warehouse import Warehouse


def detect_rings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Build the model inputs, run the detection job, and return the scored ring members written for the run day."""
    snapshot = Snapshot.open(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    build_model_inputs(snapshot, warehouse, snapshot.rules.window_start(run_day))
    return detection.detect_rings(
        warehouse, run_day.year, run_day.month, run_day.day, snapshot.rules
    )


def backfill_ring_partitions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Backfill the previous day, the run day, then the previous day again; return row counts per day and ring."""
    warehouse = Warehouse(spark, output_dir)
    previous_day = run_day - timedelta(days=1)
    detection.backfill(
        Snapshot.open(spark, source_dir),
        warehouse,
        [previous_day, run_day, previous_day],
    )
    return (
        detection.read_all_results(warehouse)
        .groupBy(
            expr(f"{detection.RESULT_RUN_DAY_EXPR} AS run_day"),
            "ring_id",
            "ring_size",
            "score",
        )
        .agg(expr("count(*) AS row_count"))
    )


def ring_revisions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = EARLIER_RUN_DAY,
) -> DataFrame:
    """Write a run day's point-in-time rings, rerun that day on the full data, and return the affected members."""
    snapshot = Snapshot.open(spark, source_dir).for_many_nights()
    warehouse = Warehouse(spark, output_dir)
    detection.backfill(snapshot.until(run_day), warehouse, [run_day])
    return history.rerun_and_compare(snapshot, warehouse, run_day)


def ring_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each ring across past runs: its origin and whether it is new, grew, merged, split or disappeared."""
    return history.track_rings(
        Snapshot.open(spark, source_dir).raw("ring_history"),
        Warehouse(spark, output_dir),
    )


def member_components(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the connected component, component size and degree of each member in the strong-link graph."""
    return Snapshot.open(spark, source_dir).model(run_day).components()


def ring_members(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the ring members: the high-degree members of each component that has more than eight of them."""
    return Snapshot.open(spark, source_dir).model(run_day).rings


def top_ranked_members(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY, places: int = 10
) -> DataFrame:
    """Return the members with the highest PageRank in the link graph, who are the likely organisers."""
    return Snapshot.open(spark, source_dir).model(run_day).central_members(places)


def ring_communities(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY, steps: int = 5
) -> DataFrame:
    """Split loosely connected components into their dense communities."""
    return Snapshot.open(spark, source_dir).model(run_day).communities(steps)


def edge_threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    run_day: date = RUN_DAY,
    thresholds: Sequence[int] = SWEPT_THRESHOLDS,
) -> DataFrame:
    """Summarise links, components and rings at several strong-link thresholds, for model tuning."""
    return Snapshot.open(spark, source_dir).model(run_day).threshold_sweep(thresholds)


def lockstep_buying_groups(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Find groups that repeatedly buy the same goods within minutes of each other, with each member's ring, if any."""
    snapshot = Snapshot.open(spark, source_dir)
    groups_df, rings_df = run_concurrently(
        spark,
        lambda: find_lockstep_groups(snapshot.orders, snapshot.lines, snapshot.rules),
        lambda: snapshot.model(run_day).rings.select("member_id", "ring_id"),
    )
    return groups_df.join(rings_df, "member_id", "left").select(
        *groups_df.columns, "ring_id"
    )
