"""Storage for job outputs. Each write replaces one table, partition or report, so any job can safely be rerun.

Tables are replaced by switching a version pointer; see :mod:`ringlink.sources.versions`. Reports are plain folders that
users open directly, so a new report is renamed into place and the previous one is archived under ``_replaced``.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ringlink.session import configure
from ringlink.sources import files
from ringlink.sources.catalog import CatalogTable, Database
from ringlink.sources.scratch import new_scratch_path
from ringlink.sources.tables import Table
from ringlink.sources.text import read_report, write_report
from ringlink.sources.versions import (
    IncompleteTableError,
    ManifestTable,
    PartitionSpec,
    Version,
    VersionedTable,
    is_complete,
    new_version_name,
)


class Warehouse:
    """Stores tables and reports at ``location``, by default a scratch folder removed when the application exits.

    A location is either a folder or ``catalog:NAME`` for a database whose tables are read and written by name.

    Superseded versions are retained unless ``keep_superseded`` limits their number per table, partition and report.
    Only versions written by this instance are ever deleted; :meth:`versions` also lists those from earlier runs. A
    reader must finish before its version is deleted, so retain at least one if there are concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        keep_superseded: int | None = None,
    ):
        if keep_superseded is not None and keep_superseded < 0:
            raise ValueError("keep_superseded cannot be negative")
        self.spark = configure(spark)
        self.location = location or new_scratch_path(spark)
        self._database = Database.at(spark, self.location)
        self.folder = self._database.folder if self._database else self.location
        self._keep_superseded = keep_superseded
        self._own_versions: dict[str, list[files.ManagedFolder]] = defaultdict(list)
        self._own_reports: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, table: Table) -> bool:
        return self._open(table).exists()

    def replace(
        self, table: Table, df: DataFrame, partition: PartitionSpec | None = None
    ) -> DataFrame:
        """Overwrite an unpartitioned table or a single partition, and return the stored data.

        No other partition is modified or listed. Unlike dynamic partition overwrite, empty input clears the partition.
        """
        versioned_table = self._open(table)
        partition_path = versioned_table.unit(partition)
        version = versioned_table.replace(partition_path, df)

        owned_versions = self._own_versions[files.join(table.name, partition_path)]
        for expired in self._take_surplus(owned_versions):
            if not versioned_table.is_live(partition_path, expired.path):
                expired.release()
        owned_versions.append(version)
        return versioned_table.read(partition_path)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the partitions given by their partition columns. Existing :meth:`versions` keep their rows."""
        self._open(table).append(df)

    def read(
        self,
        table: Table,
        partition: PartitionSpec | None = None,
        version: str | None = None,
    ) -> DataFrame:
        """Read a snapshot of the live version or the given ``version``. Later writes do not affect the result.

        Raises if the table or partition was never fully written, rather than returning an empty DataFrame.
        """
        versioned_table = self._open(table)
        partition_path = versioned_table.unit(partition)
        return (
            versioned_table.read_folders(
                [self._complete(versioned_table, partition_path, version)]
            )
            if version
            else versioned_table.read(partition_path)
        )

    def read_partitions(self, table: Table, **values: object) -> DataFrame:
        """Read all partitions, or those matching ``values``. Filters on the returned partition columns also prune."""
        return self._open(table).read_partitions(values)

    def versions(self, table: Table) -> list[Version]:
        """List the live and superseded versions of every partition of a table."""
        return self._open(table).versions()

    def live_version(
        self, table: Table, partition: PartitionSpec | None = None
    ) -> str | None:
        """Return the version :meth:`read` currently uses, or None if the data is not from a single warehouse write."""
        versioned_table = self._open(table)
        return versioned_table.live_version(versioned_table.unit(partition))

    def changes_since(self, table: Table, version: str) -> DataFrame:
        """Diff a partition's live version against ``version``, returning the changes :meth:`restore` would undo.

        ``copies_added`` is the net change in each row's number of occurrences, and is negative for removed rows.
        """
        versioned_table = self._open(table)
        partition_path = self._unit_of(versioned_table, version)
        baseline_df = versioned_table.read_folders(
            [self._complete(versioned_table, partition_path, version)]
        )
        signed_df = (
            versioned_table.read(partition_path)
            .selectExpr("*", "1 AS copies_added")
            .union(baseline_df.selectExpr("*", "-1"))
        )
        net_change = expr("sum(copies_added) AS copies_added")
        return (
            signed_df.groupBy(*table.schema.names)
            .agg(net_change)
            .where("copies_added <> 0")
        )

    def restore(self, table: Table, version: str) -> None:
        """Roll a partition back to one of the table's :meth:`versions` without copying data."""
        versioned_table = self._open(table)
        partition_path = self._unit_of(versioned_table, version)
        versioned_table.switch(
            partition_path, self._complete(versioned_table, partition_path, version)
        )

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the tab-separated report ``reports/name`` and read it back."""
        path = self.path(f"reports/{name}")
        staging = files.ManagedFolder(
            self.spark, self.path(f"_staging/{new_version_name()}")
        )
        try:
            write_report(df, f"{staging.path}/new")
            self.withdraw(name)
            files.move(self.spark, f"{staging.path}/new", path)
        finally:
            staging.release()
        self._own_reports.add(name)
        return read_report(self.spark, path, df.schema)

    def withdraw(self, name: str) -> None:
        """Archive the report ``reports/name`` under ``_replaced``, if it exists."""
        report_path = f"reports/{name}"
        if not files.exists(self.spark, self.path(report_path)):
            return
        archive = files.ManagedFolder(
            self.spark, self.path(f"_replaced/{new_version_name()}"), lasting=True
        )
        files.move(self.spark, self.path(report_path), f"{archive.path}/{report_path}")
        if name in self._own_reports:
            self._own_reports.remove(name)
            self._own_versions[report_path].append(archive)
            for expired in self._take_surplus(self._own_versions[report_path]):
                expired.release()

    def _open(self, table: Table) -> VersionedTable:
        if self._database:
            return CatalogTable(self._database, table)
        return ManifestTable(self.spark, table, self.path(table.name))

    @staticmethod
    def _unit_of(versioned_table: VersionedTable, version: str) -> str:
        return next(
            (v.partition for v in versioned_table.versions() if v.name == version), ""
        )

    def _complete(
        self, versioned_table: VersionedTable, partition_path: str, version: str
    ) -> str:
        folder = versioned_table.version_folder(partition_path, version)
        if not is_complete(self.spark, folder):
            raise IncompleteTableError(
                f"{versioned_table.table.name} has no complete version {version}"
            )
        return folder

    def _take_surplus(
        self, superseded: list[files.ManagedFolder]
    ) -> list[files.ManagedFolder]:
        expired_count = (
            0
            if self._keep_superseded is None
            else len(superseded) - self._keep_superseded
        )
        return [superseded.pop(0) for _ in range(expired_count)]
