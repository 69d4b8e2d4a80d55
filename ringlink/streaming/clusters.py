"""Incremental clustering of members linked by shared devices, one batch (delivery) of sign-ins at a time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.concurrency import run_concurrently
from ringlink.operators.components import connected_components
from ringlink.operators.joins import skew_join
from ringlink.sources.scratch import materialise, scratch_scope
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.batch_table import BatchTable
from ringlink.streaming.keyed import PAGE_ROWS, LookupKeys


class DeviceClusters:
    """Maps every member and device seen so far to its cluster ID, the smallest member ID in the cluster.

    A merge contracts each existing cluster to a single vertex, so the graph size depends only on the new sign-ins. It
    writes only new rows and rows whose cluster ID changed. Both tables are indexed by their own key and by cluster ID,
    so it also reads little beyond those rows. Each device has one row, regardless of how many members use it.
    """

    def __init__(self, warehouse: Warehouse, page_rows: int = PAGE_ROWS):
        def open_table(name: str, key: str, key_type: str) -> BatchTable:
            path = warehouse.path(f"device_clusters/{name}")
            columns = f"{key} {key_type}, cluster_id bigint"
            merge = partial(_min_cluster_id_by_key, key)
            return BatchTable(
                self._spark,
                path,
                columns,
                merge,
                indexed_by=[key, "cluster_id"],
                page_rows=page_rows,
            )

        self._spark = warehouse.spark
        self._members = open_table("members", "member_id", "bigint")
        self._devices = open_table("devices", "device_id", "string")

    def next_delivery(self) -> int:
        return min(self._members.next_batch(), self._devices.next_batch())

    def members(self, as_of: int | None = None) -> DataFrame:
        """Return ``member_id`` and ``cluster_id`` as of a recent batch (default: the latest)."""
        return self._members.read(self.next_delivery() - 1 if as_of is None else as_of)

    def merge(self, batch_id: int, sign_ins: DataFrame) -> None:
        """Merge the clusters connected by ``sign_ins``. Batch IDs start at 0; replaying a batch is a no-op.

        All state is read as of the previous batch, so a merge that committed only one table can safely be retried.
        """
        if batch_id < self.next_delivery():
            return
        if batch_id > self.next_delivery():
            raise ValueError(
                f"Delivery {self.next_delivery()} must be merged before delivery {batch_id}"
            )
        with scratch_scope(self._spark):
            member_devices = materialise(
                sign_ins.select("member_id", "device_id").distinct()
            )
            components = connected_components(
                materialise(self._edges(member_devices, batch_id - 1))
            ).drop("degree")
            id_mapping = components.where(
                "member_id <> component_id"
            ).withColumnRenamed("member_id", "cluster_id")
            assignments = skew_join(member_devices, components, "member_id")
            retired_ids = LookupKeys(id_mapping, "cluster_id")

            def commit(table: BatchTable, key: str) -> None:
                # Retired cluster IDs are never reused, so only current rows match the IDs retired in this batch.
                reassigned = skew_join(
                    table.read_matching(retired_ids, batch_id - 1),
                    id_mapping,
                    "cluster_id",
                )
                changes = assignments.select(key, "component_id").union(
                    reassigned.select(key, "component_id")
                )
                table.commit(batch_id, changes.distinct().toDF(key, "cluster_id"))

            commits = partial(commit, self._members, "member_id"), partial(
                commit, self._devices, "device_id"
            )
            run_concurrently(self._spark, *commits)

    def _edges(self, member_devices: DataFrame, as_of: int) -> DataFrame:
        """Link each device's new users and existing cluster in a star graph, and each known member to their cluster."""
        known_devices = self._devices.read_matching(
            LookupKeys(member_devices, "device_id"), as_of
        )
        users = member_devices.unionByName(
            known_devices.withColumnRenamed("cluster_id", "member_id")
        )
        centres = users.groupBy("device_id").agg(expr("min(member_id) AS centre"))
        star_edges = skew_join(users, centres, "device_id").selectExpr(
            "member_id AS member_a", "centre AS member_b"
        )
        return star_edges.union(
            self._members.read_matching(LookupKeys(member_devices, "member_id"), as_of)
        )


def _min_cluster_id_by_key(key: str, rows: DataFrame) -> DataFrame:
    return rows.groupBy(key).agg(expr("min(cluster_id) AS cluster_id"))
