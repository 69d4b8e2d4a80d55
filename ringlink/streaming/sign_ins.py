"""Streaming jobs on the tracking log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.ranking import top_n_per_group
from ringlink.plans.cleaning import sign_ins
from ringlink.plans.devices import latest_sign_ins
from ringlink.rules import DEFAULT_RULES
from ringlink.sources.scratch import materialise
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.batch_table import BatchTable, upsert_by_key
from ringlink.streaming.job import StreamJob
from ringlink.streaming.keyed import LookupKeys


class LatestDevices(StreamJob):
    """Maintains each member's latest devices and IP addresses.

    The table's merge function replaces older sign-ins with newer ones, so a batch is written without reading the table.
    """

    name = "latest_devices"
    source_table = "tracking_events"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = "member_id bigint, ip string, device_id string, event_time timestamp"
        self.table = BatchTable(
            self.spark, f"{self.folder}/table", schema, merge=latest_sign_ins
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return sign_ins(source)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, latest_sign_ins(rows))


class SharedDeviceAlerts(StreamJob):
    """Maintains one alert per device with more than ``shared_above`` members.

    The alert time is the time of the sign-in that took the device over the threshold.
    """

    name = "shared_device_alerts"
    source_table = "tracking_events"

    def __init__(
        self, warehouse: Warehouse, shared_above: int = DEFAULT_RULES.shared_above
    ):
        super().__init__(warehouse)
        self._shared_above = shared_above
        usage_schema = "device_id string, member_id bigint, first_seen timestamp, last_seen timestamp"
        alert_schema = "device_id string, member_count bigint, alert_time timestamp, last_seen timestamp"
        self._uses = BatchTable(
            self.spark,
            f"{self.folder}/device_uses",
            usage_schema,
            merge=_aggregate_usage_spans,
        )
        self.table = BatchTable(
            self.spark,
            f"{self.folder}/table",
            alert_schema,
            merge=upsert_by_key("device_id"),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return sign_ins(source).drop("ip").withColumnRenamed("event_time", "first_seen")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        batch_usage = materialise(
            _aggregate_usage_spans(rows.selectExpr("*", "first_seen AS last_seen"))
        )
        self._uses.commit(batch_id, batch_usage)
        self.table.commit(
            batch_id,
            self._alerts(
                materialise(
                    self._uses.read_matching(LookupKeys(batch_usage, "device_id"))
                )
            ),
        )

    def _alerts(self, uses: DataFrame) -> DataFrame:
        shared_devices = (
            uses.groupBy("device_id")
            .agg(expr("count(*) AS member_count"), expr("max(last_seen) AS last_seen"))
            .where(f"member_count > {self._shared_above}")
        )
        earliest_uses = top_n_per_group(
            uses, ["device_id"], "first_seen, member_id", places=self._shared_above + 1
        )
        return shared_devices.join(
            earliest_uses.groupBy("device_id").agg(
                expr("max(first_seen) AS alert_time")
            ),
            "device_id",
        )


def _aggregate_usage_spans(uses: DataFrame) -> DataFrame:
    return uses.groupBy("device_id", "member_id").agg(
        expr("min(first_seen) AS first_seen"), expr("max(last_seen) AS last_seen")
    )
