"""Queries that replay a source table through a streaming job and return the final output table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ringlink.jobs.publishing import run_model_and_publish
from ringlink.operators.joins import with_group_size
from ringlink.plans.cleaning import is_not_after, sign_ins
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import EARLIER_RUN_DAY, RUN_DAY, WINDOW_START
from ringlink.sources.scratch import scratch_scope
from ringlink.sources.tables import CURRENT_BLOCK_LIST
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.clusters import DeviceClusters
from ringlink.streaming.job import StreamJob
from ringlink.streaming.orders import (
    LiveInterception,
    OrderDevices,
    OrderInterception,
    PurchaseBursts,
)
from ringlink.streaming.rings import RingRefresh
from ringlink.streaming.sign_ins import LatestDevices, SharedDeviceAlerts


def _replay(job: StreamJob, snapshot: Snapshot, batches: int = 3) -> DataFrame:
    return job.replay(snapshot.raw(job.source_table), batches)


def stream_order_devices(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming online orders with IP and device, and store the deduplicated combinations."""
    snapshot = Snapshot.open(spark, source_dir)
    return _replay(
        OrderDevices(
            Warehouse(spark, output_dir), snapshot.checkout_ips, snapshot.line_devices
        ),
        snapshot,
    )


def stream_latest_devices(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each member's latest devices and IPs up to date from the tracking stream."""
    return _replay(
        LatestDevices(Warehouse(spark, output_dir)), Snapshot.open(spark, source_dir)
    )


def stream_shared_device_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a third member signs in on a device, and keep its member count up to date."""
    return _replay(
        SharedDeviceAlerts(Warehouse(spark, output_dir)),
        Snapshot.open(spark, source_dir),
    )


def stream_purchase_bursts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect hours in which several members order to the same street, and measure how synchronised they are."""
    return _replay(
        PurchaseBursts(Warehouse(spark, output_dir)), Snapshot.open(spark, source_dir)
    )


def stream_order_interception(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Screen incoming online orders against the run day's block list by member, phone, address and device."""
    snapshot = Snapshot.open(spark, source_dir)
    job = OrderInterception(
        Warehouse(spark, output_dir),
        snapshot.block_list(run_day),
        snapshot.line_devices,
    )
    return _replay(job, snapshot)


def stream_live_interception(
    spark: SparkSession,
    source_dir: str,
    run_day: date = RUN_DAY,
    earlier_run_day: date = EARLIER_RUN_DAY,
) -> DataFrame:
    """Screen all orders in one stream across a block list update, and report which list caused each interception.

    The list from ``earlier_run_day`` applies through the day before ``run_day``, when the next list is published.
    """
    snapshot = Snapshot.open(spark, source_dir).for_many_nights()
    warehouse = Warehouse(spark)
    previous_day = run_day - timedelta(days=1)
    job = LiveInterception(warehouse, snapshot.line_devices)
    input_path = warehouse.path("arrivals")
    is_before_run_day = is_not_after(job.source_table, previous_day)
    for publish_day, batch_filter in (
        (earlier_run_day, is_before_run_day),
        (previous_day, ~is_before_run_day),
    ):
        with scratch_scope(spark):
            run_model_and_publish(snapshot.until(publish_day), warehouse, publish_day)
        snapshot.raw(job.source_table).where(batch_filter).write.parquet(
            input_path, mode="append"
        )
        job.drain(input_path)
    is_latest_version = col("list_version") == warehouse.live_version(
        CURRENT_BLOCK_LIST
    )
    list_day = when(is_latest_version, previous_day).otherwise(earlier_run_day)
    return job.table.read().withColumn("list_day", list_day).drop("list_version")


def stream_ring_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    window_start: date = WINDOW_START,
) -> DataFrame:
    """Refresh the rings as orders arrive, instead of waiting for the nightly run."""
    snapshot = Snapshot.open(spark, source_dir)
    return _replay(
        RingRefresh(Warehouse(spark, output_dir), snapshot, window_start),
        snapshot,
        batches=2,
    )


def incremental_device_clusters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Cluster sign-ins before the run day by device, merge the rest, and return each member's old and new cluster."""
    events_df = Snapshot.open(spark, source_dir).raw("tracking_events")
    clusters = DeviceClusters(Warehouse(spark, output_dir))
    clusters.merge(0, sign_ins(events_df.where(f"event_time < '{run_day}'")))
    clusters.merge(1, sign_ins(events_df.where(f"event_time >= '{run_day}'")))
    previous_df = clusters.members(as_of=0).withColumnRenamed(
        "cluster_id", "previous_cluster_id"
    )
    return with_group_size(
        clusters.members(as_of=1), ["cluster_id"], "cluster_size"
    ).join(previous_df, "member_id", "left")
