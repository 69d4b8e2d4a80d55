"""Streaming jobs that process incoming orders."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ringlink.concurrency import run_concurrently
from ringlink.functions.measures import second_of_day
from ringlink.functions.moments import Moments
from ringlink.operators.joins import anti_join
from ringlink.plans.cleaning import member_purchases, clean_orders
from ringlink.plans.devices import order_devices, traceable_orders
from ringlink.plans.lists import (
    BLOCKING_FLAGS,
    BLOCKING_MATCHES,
    orders_from_listed_devices,
    screen_orders,
)
from ringlink.rules import DEFAULT_RULES
from ringlink.sources.files import ManagedFolder
from ringlink.sources.scratch import materialise, create_scratch_folder, scratch_in
from ringlink.sources.tables import CURRENT_BLOCK_LIST
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.batch_table import BatchTable, upsert_by_key
from ringlink.streaming.job import StreamJob
from ringlink.streaming.keyed import PAGE_ROWS, LookupKeys, StaticTable

_BURST_KEY_COLUMNS = ("hour_start", "street")
_FLAG_SCHEMA = ", ".join(f"{flag} boolean" for flag in BLOCKING_FLAGS)
_HIT_SCHEMA = f"order_no bigint, member_id bigint, sale_time timestamp, {_FLAG_SCHEMA}"
_HIT_CONDITION = " OR ".join(BLOCKING_FLAGS)


class OrderDeviceLookup:
    """Looks up IPs and devices for a batch of orders, reading only the relevant parts of the static tables."""

    def __init__(self, ips: DataFrame, devices: DataFrame, page_rows: int = PAGE_ROWS):
        self._ips, self._devices = run_concurrently(
            ips.sparkSession,
            partial(StaticTable, ips, "parent_order_no", page_rows),
            partial(StaticTable, devices, "order_no", page_rows),
        )

    def order_devices(self, traceable_df: DataFrame) -> DataFrame:
        return order_devices(
            traceable_df, self._ips.near(traceable_df), self._devices.near(traceable_df)
        )


class OrderDevices(StreamJob):
    """Appends each new combination of member, IP, device and sale time. ``ips`` and ``devices`` are static tables."""

    name = "order_devices"
    source_table = "order_snap"

    def __init__(self, warehouse: Warehouse, ips: DataFrame, devices: DataFrame):
        super().__init__(warehouse)
        self._tracer = OrderDeviceLookup(ips, devices)
        schema = "member_id bigint, ip string, device_id string, sale_time timestamp"
        self.table = BatchTable(
            self.spark, f"{self.folder}/table", schema, indexed_by=["sale_time"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return traceable_orders(clean_orders(source_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit_unseen(
            batch_id, self._tracer.order_devices(materialise(batch_df))
        )


class _BlockListLookup:
    """A copy of a block list stored for key lookups, so each batch of orders reads only the relevant entries."""

    def __init__(self, block_list: DataFrame, devices: DataFrame):
        entries = materialise(block_list)
        self._from_listed_devices, *self._listed_values = run_concurrently(
            entries.sparkSession,
            partial(
                StaticTable, orders_from_listed_devices(devices, entries), "order_no"
            ),
            *(
                partial(StaticTable, entries.select(key).distinct(), key)
                for key in BLOCKING_MATCHES.values()
            ),
        )

    def hits(self, orders: DataFrame) -> DataFrame:
        """Return one row with match flags per order that matches the block list. ``orders`` must be materialised."""
        matches = (table.matching(orders) for table in self._listed_values)
        matched_entries = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), matches
        )
        return screen_orders(
            orders, matched_entries, self._from_listed_devices.matching(orders)
        ).where(_HIT_CONDITION)


class _BlockListSnapshot(NamedTuple):
    version: str | None
    screen: _BlockListLookup
    folder: ManagedFolder


def _select_orders_to_screen(source_df: DataFrame) -> DataFrame:
    return (
        clean_orders(source_df)
        .where("is_online")
        .selectExpr("order_no", "sale_time", *BLOCKING_MATCHES.values())
    )


class OrderInterception(StreamJob):
    """Appends deduplicated online orders whose member, phone, address or device is on a static ``block_list``."""

    name = "order_interception"
    source_table = "order_snap"

    def __init__(self, warehouse: Warehouse, block_list: DataFrame, devices: DataFrame):
        super().__init__(warehouse)
        self._screen = _BlockListLookup(block_list, devices)
        self.table = BatchTable(self.spark, f"{self.folder}/table", _HIT_SCHEMA)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return _select_orders_to_screen(source_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit_unseen(batch_id, self._screen.hits(materialise(batch_df)))


class LiveInterception(StreamJob):
    """Like :class:`OrderInterception`, but uses the warehouse's current block list and reloads it when it is replaced.

    Each batch is screened against a single version, even if another is published mid-batch. Every hit records that
    ``list_version``, so a complaint can be traced to the exact list that caused it. A blocked order is reported only
    once and stays blocked even if a later list would allow it. The job fails if no list has ever been published.
    """

    name = "live_interception"
    source_table = "order_snap"

    def __init__(self, warehouse: Warehouse, devices: DataFrame):
        super().__init__(warehouse)
        self._warehouse = warehouse
        self._devices = devices
        self._held: _BlockListSnapshot | None = None
        self.table = BatchTable(
            self.spark, f"{self.folder}/table", f"{_HIT_SCHEMA}, list_version string"
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return _select_orders_to_screen(source_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self._current_list()
        hits = materialise(snapshot.screen.hits(materialise(batch_df)))
        new_hits = anti_join(
            hits, self.table.read_matching(LookupKeys(hits, "order_no")), "order_no"
        )
        self.table.commit(
            batch_id, new_hits.withColumn("list_version", lit(snapshot.version))
        )

    def _current_list(self) -> _BlockListSnapshot:
        version = self._warehouse.live_version(CURRENT_BLOCK_LIST)
        if self._held is None or self._held.version != version:
            folder = create_scratch_folder(self.spark)
            with scratch_in(folder):
                lookup = _BlockListLookup(
                    self._warehouse.read(CURRENT_BLOCK_LIST, version=version),
                    self._devices,
                )
            if self._held:
                self._held.folder.release()
            self._held = _BlockListSnapshot(version, lookup, folder)
        return self._held


class PurchaseBursts(StreamJob):
    """Upserts one row per street and clock hour with purchases by more than ``busy_above`` distinct members."""

    name = "purchase_bursts"
    source_table = "order_snap"

    def __init__(
        self, warehouse: Warehouse, busy_above: int = DEFAULT_RULES.busy_above
    ):
        super().__init__(warehouse)
        self._busy_above = busy_above
        order_schema = "street string, hour_start timestamp, order_no bigint, member_id bigint, sale_time timestamp"
        burst_schema = "street string, hour_start timestamp, member_count bigint, order_count bigint, time_deviation double"
        self._orders = BatchTable(
            self.spark,
            f"{self.folder}/orders",
            order_schema,
            _deduplicate_orders,
            indexed_by=["hour_start"],
        )
        self.table = BatchTable(
            self.spark,
            f"{self.folder}/table",
            burst_schema,
            merge=upsert_by_key(*_BURST_KEY_COLUMNS),
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return (
            member_purchases(clean_orders(source_df))
            .where("street IS NOT NULL AND sale_time IS NOT NULL")
            .selectExpr(
                "street",
                "date_trunc('hour', sale_time) AS hour_start",
                "order_no",
                "member_id",
                "sale_time",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_orders = materialise(batch_df)
        self._orders.commit(batch_id, new_orders)
        self.table.commit(
            batch_id,
            self._bursts(
                self._orders.read_matching(LookupKeys(new_orders, *_BURST_KEY_COLUMNS))
            ),
        )

    def _bursts(self, orders: DataFrame) -> DataFrame:
        time_moments = Moments("second")
        return (
            orders.groupBy(*_BURST_KEY_COLUMNS)
            .agg(
                expr("count(DISTINCT member_id) AS member_count"),
                expr("count(*) AS order_count"),
                *time_moments.of(second_of_day("sale_time")),
            )
            .where(f"member_count > {self._busy_above}")
            .selectExpr("*", f"{time_moments.deviation()} AS time_deviation")
        )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.drop("batch").distinct()
