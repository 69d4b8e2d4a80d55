"""Historical analysis jobs: track ring and block list changes between stored runs, and backtest past lists."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from ringlink.concurrency import run_concurrently
from ringlink.functions.parsing import in_date_range
from ringlink.jobs.detection import (
    RESULT_RUN_DAY_EXPR,
    backfill,
    read_daily_result,
    read_all_results,
)
from ringlink.jobs.publishing import read_archived_list
from ringlink.operators.joins import with_match_flag
from ringlink.plans.lineage import member_revisions, ring_changes
from ringlink.plans.list_changes import (
    PublishedDay,
    diff_block_lists,
    trace_listed_rows,
)
from ringlink.plans.lists import (
    BLOCKING_FLAGS,
    orders_from_listed_devices,
    screen_orders,
)
from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise, collect_aggregates, scratch_scope
from ringlink.sources.warehouse import Warehouse

_ORDER_COUNTS = {
    "online_orders": "count(*)",
    "stopped_orders": "count_if(is_stopped)",
    "flagged_orders": "count_if(is_flagged)",
    "caught_orders": "count_if(is_stopped AND is_flagged)",
}


def read_result_history(
    warehouse: Warehouse, category: str = tables.MODEL_CATEGORY
) -> DataFrame:
    """Read one category of the result table in the schema expected by :func:`track_rings`."""
    return read_all_results(warehouse, category).selectExpr(
        "member_id", "ring_id", f"string({RESULT_RUN_DAY_EXPR}) AS run_day"
    )


def track_rings(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the ring changes table from any history with ``member_id``, ``ring_id`` and ``run_day`` columns."""
    with scratch_scope(warehouse.spark):
        return warehouse.replace(tables.RING_CHANGES, ring_changes(history))


def rerun_and_compare(
    snapshot: Snapshot, warehouse: Warehouse, run_day: date
) -> DataFrame:
    """Rerun the model for a stored day, e.g. after late-arriving data or rule changes; return the affected members.

    The previous result is retained as a superseded version and can be restored to roll back an unwanted revision.
    """
    previous_result = read_daily_result(warehouse, run_day)
    backfill(snapshot, warehouse, [run_day])
    return member_revisions(previous_result, read_daily_result(warehouse, run_day))


def compare_lists(
    warehouse: Warehouse, earlier_day: date, later_day: date
) -> DataFrame:
    """Return block list additions and removals, with reasons, using only the stored outputs of two published days."""

    def read_published_day(day: date) -> PublishedDay:
        reasons = warehouse.read(tables.EXEMPTION_REASONS, {"day": day})
        return PublishedDay(
            read_archived_list(warehouse, day),
            read_daily_result(warehouse, day),
            reasons,
        )

    return diff_block_lists(
        read_published_day(earlier_day), read_published_day(later_day)
    )


def read_block_list_history(warehouse: Warehouse) -> DataFrame:
    """Read each archived list row with its latest supporting model run at the time and whether it is still current."""
    archive = warehouse.read_partitions(
        tables.BLOCK_LIST_ARCHIVE, special=tables.PUBLISHED
    )
    archived_lists = archive.selectExpr(
        "date(day) AS run_day", *tables.BLOCK_LIST_ARCHIVE.schema.names
    )
    results = read_all_results(warehouse).selectExpr(
        "*", f"{RESULT_RUN_DAY_EXPR} AS run_day"
    )
    current_list = tables.conform_to_schema(
        warehouse.read(tables.CURRENT_BLOCK_LIST), tables.BLOCK_LIST_ARCHIVE.schema
    )
    return trace_listed_rows(archived_lists, results, current_list)


def backtest(
    snapshot: Snapshot, run_days: Sequence[date], hindsight_day: date
) -> DataFrame:
    """Evaluate each run day's block list against the next day's online orders. Nothing is published.

    Each list is built from the source data as of its run day. An order is *flagged* if its member is in a ring on
    ``hindsight_day``, based on the full dataset, and *caught* if it is both flagged and stopped.
    """
    snapshot = snapshot.for_many_nights()
    rings = snapshot.model(hindsight_day).rings
    metrics = run_concurrently(
        snapshot.spark,
        *(partial(_backtest_day, snapshot, day, rings) for day in run_days),
    )
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("listed_members", *_ORDER_COUNTS)
    )
    return literal_table(
        snapshot.spark, metrics, f"run_day date, {counts_ddl}"
    ).selectExpr(
        "*",
        "try_divide(caught_orders, stopped_orders) AS stop_precision",
        "try_divide(caught_orders, flagged_orders) AS stop_recall",
    )


def _backtest_day(snapshot: Snapshot, run_day: date, rings: DataFrame) -> tuple:
    next_day = run_day + timedelta(days=1)
    orders = snapshot.orders.where("is_online").where(
        in_date_range("sale_time", next_day, next_day)
    )
    with scratch_scope(snapshot.spark):
        block_list = materialise(snapshot.until(run_day).block_list(run_day))
        screened = screen_orders(
            orders,
            block_list,
            orders_from_listed_devices(snapshot.line_devices, block_list),
        )
        labelled = with_match_flag(screened, rings, "member_id", "is_flagged")
        counts = collect_aggregates(
            labelled.selectExpr("*", f"{' OR '.join(BLOCKING_FLAGS)} AS is_stopped"),
            **_ORDER_COUNTS,
        )
        return (
            run_day,
            block_list.select("member_id").distinct().count(),
            *counts.values(),
        )
