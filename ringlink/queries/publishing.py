"""Queries that publish the block list and export the daily reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.concurrency import run_concurrently
from ringlink.jobs import cases, detection, history, publishing, reports, whitelists
from ringlink.jobs.daily import DAILY_SOURCES, catch_up, run_daily
from ringlink.jobs.features import build_population
from ringlink.operators.joins import with_match_flag, semi_join
from ringlink.plans.identities import IDENTITY_COLUMNS
from ringlink.plans.reports import (
    filter_intercepted_on,
    intercepted_orders,
    order_details_on,
)
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import (
    BACKTESTED_DAYS,
    EARLIER_RUN_DAY,
    PREVIOUS_YEAR_END,
    RUN_DAY,
    STORED_RUN_DAYS,
)
from ringlink.queries.rings import detect_rings
from ringlink.sources import tables
from ringlink.sources.catalog import Database
from ringlink.sources.scratch import new_scratch_path, scratch_scope
from ringlink.sources.warehouse import Warehouse


def daily_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run the full daily pipeline, from features to reports, and return the row count of each output."""
    return run_daily(spark, run_day, source_dir, output_dir)


def load_phone_whitelist(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the source whitelist in its original text format and load the trusted phones from it."""
    text_path = new_scratch_path(spark)
    Snapshot.open(spark, source_dir).raw("phone_whitelist").write.text(text_path)
    return whitelists.load_trusted_phones(Warehouse(spark, output_dir), text_path)


def member_whitelist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return members who must never be blocked: top-tier ones and those with a trusted receiver or registered phone."""
    return Snapshot.open(spark, source_dir).whitelist


def suspect_rows(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return ring members with all their historical receivers and a suspicion level, before any exclusions."""
    return Snapshot.open(spark, source_dir).suspects(run_day)


def publish_block_list(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run the feature, model and publishing jobs, and return the day's archived block list."""
    return publishing.run_model_and_publish(
        Snapshot.open(spark, source_dir), Warehouse(spark, output_dir), run_day
    )


def cumulative_block_list(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_days: Sequence[date] = STORED_RUN_DAYS,
) -> DataFrame:
    """Write several model runs to catalog tables and publish a cumulative block list with each row's ring scores.

    A location given as a directory rather than ``catalog:NAME`` is first registered as a new database in the
    session catalog.
    """
    source_db = Database.at(spark, source_dir)
    if source_db is None:
        source_db = Database.create(spark)
        source_db.attach(
            source_dir, [name for name in DAILY_SOURCES if name != "abnormal_orders"]
        )
    output_db = Database.at(spark, output_dir or "") or Database.create(
        spark, output_dir
    )
    snapshot = Snapshot.open(spark, source_db.location)
    warehouse = Warehouse(spark, output_db.location)
    run_concurrently(
        spark,
        lambda: detection.backfill(snapshot, warehouse, run_days),
        lambda: whitelists.build_member_whitelist(snapshot, warehouse),
    )
    return publishing.publish_standing(snapshot, warehouse, max(run_days))


def nightly_standing_runs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_days: Sequence[date] = STORED_RUN_DAYS,
    keep_superseded: int | None = 1,
) -> DataFrame:
    """Run the full pipeline for each run day with the cumulative block list, and return every archived list.

    The result, archive and current block list tables are first created outside the database directory, as a
    warehouse team would provision them. With ``catalog:NAME``, that database's tables are used as is.
    """
    database = Database.at(spark, output_dir or "")
    if database is None:
        base_dir = output_dir or new_scratch_path(spark)
        database = Database.create(spark, f"{base_dir}/database")
        for table in (
            tables.RING_RESULTS,
            tables.BLOCK_LIST_ARCHIVE,
            tables.CURRENT_BLOCK_LIST,
        ):
            database.declare(table, f"{base_dir}/declared/{table.name}")
    warehouse = Warehouse(spark, database.location, keep_superseded)
    catch_up(Snapshot.open(spark, source_dir), warehouse, run_days)
    return history.read_block_list_history(warehouse)


def block_list_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    earlier_run_day: date = EARLIER_RUN_DAY,
) -> DataFrame:
    """Publish and diff two point-in-time block lists, attributing each change to a ring, phone or exemption."""
    snapshot = Snapshot.open(spark, source_dir).for_many_nights()
    warehouse = Warehouse(spark, output_dir)
    for as_of_snapshot in (
        snapshot.until(earlier_run_day, phones_saved_on=earlier_run_day),
        snapshot.until(run_day),
    ):
        with scratch_scope(spark):
            publishing.run_model_and_publish(
                as_of_snapshot, warehouse, as_of_snapshot.last_day
            )
    return history.compare_lists(warehouse, earlier_run_day, run_day)


def block_list_backtest(
    spark: SparkSession,
    source_dir: str,
    run_days: Sequence[date] = BACKTESTED_DAYS,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Count the next-day orders each past list would have blocked, evaluated against the rings of ``run_day``."""
    return history.backtest(
        Snapshot.open(spark, source_dir), run_days, hindsight_day=run_day
    )


def case_lookup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish the run day, then look up its intercepted orders' members, phones and rings in the warehouse."""
    snapshot = Snapshot.open(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    publishing.run_model_and_publish(snapshot, warehouse, run_day)
    orders_df = semi_join(
        snapshot.orders,
        filter_intercepted_on(run_day, snapshot.stopped_orders),
        "order_no",
    )
    rings_df = semi_join(
        detection.read_daily_result(warehouse, run_day), orders_df, "member_id"
    )
    cases_df = cases.extract_cases(orders_df, member="member_id", phone="recept_phone")
    cases_df = cases_df.union(cases.extract_cases(rings_df, ring="ring_id"))
    return cases.export_cases(
        warehouse,
        run_day,
        cases.look_up_cases(warehouse, run_day, cases_df, snapshot.members),
    )


def republish_after_exemptions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish with exemptions entered before the run day, republish with the rest, and flag rows still listed."""
    snapshot = Snapshot.open(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    archived_df = publishing.run_model_and_publish(
        snapshot, warehouse, run_day, entered_before=run_day
    )
    current_df = publishing.republish(
        warehouse, run_day, snapshot.exemptions.where(f"entry_day >= '{run_day}'")
    )
    key_expr = f"struct({', '.join(IDENTITY_COLUMNS)}) AS identity"
    flagged_df = with_match_flag(
        archived_df.selectExpr("*", key_expr),
        current_df.selectExpr(key_expr),
        "identity",
        "still_listed",
    )
    return flagged_df.drop("identity")


def daily_order_details(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return modelled members' order lines for the run day, with each line's discount."""
    snapshot = Snapshot.open(spark, source_dir)
    return order_details_on(run_day, snapshot.orders, snapshot.lines)


def daily_flagged_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run ring detection and export the regular members assigned to rings, with their devices and receivers."""
    warehouse = Warehouse(spark, output_dir)
    detect_rings(spark, source_dir, warehouse.location, run_day)
    return reports.export_flagged_members(warehouse, run_day)


def intercepted_orders_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Export the orders intercepted on the run day, with their order lines and the buyer's ring."""
    snapshot = Snapshot.open(spark, source_dir)
    details_df = order_details_on(run_day, snapshot.orders, snapshot.lines)
    report_df = intercepted_orders(
        run_day, snapshot.stopped_orders, details_df, snapshot.block_list(run_day)
    )
    return Warehouse(spark, output_dir).export(
        f"{run_day}/intercepted_orders", report_df
    )


def ring_statistics_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    earlier_run_day: date = PREVIOUS_YEAR_END,
) -> DataFrame:
    """Backfill two model runs and export per-period statistics on flagged members, their share, and rings."""
    snapshot = Snapshot.open(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: detection.backfill(snapshot, warehouse, [earlier_run_day, run_day]),
        lambda: build_population(snapshot, warehouse),
    )
    return reports.export_ring_statistics(warehouse, run_day)
