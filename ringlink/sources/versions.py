"""Versioned tables that are overwritten by swapping a metadata pointer, never by moving or deleting data files.

Each table or partition write goes to a new ``_versions/<partition>/version=<name>`` folder under the table root and
goes live through an atomic pointer swap. Readers never see a missing or partially written table, queries that are
already planned keep reading their snapshot, and the table can be rolled back to an earlier version.
"""

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import reduce
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringlink.sources import files
from ringlink.sources.literals import literal_table
from ringlink.sources.tables import Table, conform_to_schema

VERSIONS_DIR = "_versions"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

PartitionSpec = Mapping[str, object]

# Maps each partition path to its live folders, relative to the table root.
_Manifest = dict[str, list[str]]


class IncompleteTableError(FileNotFoundError):
    """Raised when a table, partition or version is missing or only partially written."""


class Version(NamedTuple):
    partition: str
    name: str
    is_live: bool
    folder: str


def write_with_success_marker(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Write ``rows`` to a new or empty folder, with the ``_SUCCESS`` marker that :func:`is_complete` checks."""
    rows.write.mode("append").options(**options, **SUCCESS_MARKER_OPTIONS).format(
        file_format
    ).save(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def new_version_name() -> str:
    """Generate a unique version name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid4().hex[:8]}"


class VersionedTable(ABC):
    """A versioned table rooted at ``home``. Partition paths are relative, and empty for an unpartitioned table."""

    def __init__(self, spark: SparkSession, table: Table, root_path: str):
        self.spark = spark
        self.table = table
        self.home = root_path

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def live_folders(self, partition_path: str) -> list[str]:
        """Return the partition's live data folders, or an empty list if it has never been written."""

    @abstractmethod
    def write(self, rows: DataFrame, folder: str) -> None:
        """Write a version without making it visible to readers."""

    @abstractmethod
    def switch(self, partition_path: str, folder: str) -> None:
        """Make ``folder`` the partition's only live folder."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows using dynamic partitioning, without modifying existing versions."""

    @abstractmethod
    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given version folders, excluding partition columns."""

    @abstractmethod
    def read_partitions(self, partition_spec: PartitionSpec) -> DataFrame:
        """Read the live rows of all partitions matching ``partition_spec``, including partition columns."""

    def replace(self, partition_path: str, rows: DataFrame) -> files.ManagedFolder:
        """Write ``rows`` as a new version and make it live. Partial output is deleted if the write fails."""
        version = files.ManagedFolder(
            self.spark,
            self.version_folder(partition_path, new_version_name()),
            lasting=True,
        )
        try:
            self.write(rows, version.path)
        except BaseException:
            version.release()
            raise
        self.switch(partition_path, version.path)
        return version

    def read(self, partition_path: str) -> DataFrame:
        if not (folders := self.live_folders(partition_path)):
            raise IncompleteTableError(
                f"{files.join(self.table.name, partition_path)} has not been written completely"
            )
        return self.read_folders(folders)

    def unit(self, partition_spec: PartitionSpec | None) -> str:
        partition_columns = self.table.partition_names
        if set(partition_spec or ()) != set(partition_columns):
            raise ValueError(
                f"{self.table.name} is partitioned by {partition_columns}, not by {list(partition_spec or ())}"
            )
        return files.join(
            *(
                self._folder_name(column, partition_spec[column])
                for column in partition_columns
            )
        )

    def version_folder(self, partition_path: str, version_name: str) -> str:
        return files.join(
            self.home, VERSIONS_DIR, partition_path, f"version={version_name}"
        )

    def live_version(self, partition_path: str) -> str | None:
        """Return the live version's name, or None if no single version holds all of the partition's live rows."""
        names = [
            folder.rpartition("/")[2] for folder in self.live_folders(partition_path)
        ]
        return (
            names[0].removeprefix("version=")
            if len(names) == 1 and names[0].startswith("version=")
            else None
        )

    def is_live(self, partition_path: str, folder: str) -> bool:
        return folder.rpartition("/")[2] in {
            path.rpartition("/")[2] for path in self.live_folders(partition_path)
        }

    def versions(self) -> list[Version]:
        """Return all stored versions by partition, oldest first. Unlike writes, this lists every partition."""
        paths = files.list_partition_folders(
            self.spark,
            f"{self.home}/{VERSIONS_DIR}",
            len(self.table.partition_names) + 1,
        )
        versions = []
        for partition_path, _, name in (path.rpartition("/") for path in paths):
            folder = files.join(self.home, VERSIONS_DIR, partition_path, name)
            versions.append(
                Version(
                    partition_path,
                    name.removeprefix("version="),
                    self.is_live(partition_path, folder),
                    folder,
                )
            )
        return versions

    def _folder_name(self, column: str, value: object) -> str:
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return catalog_utils.getPartitionPathString(
            column, None if value is None else str(value)
        )


class ManifestTable(VersionedTable):
    """A path-based Parquet table whose live folders are tracked in the latest ``_manifest/N.json`` file.

    Commits use optimistic concurrency: each writes the next manifest number and, on conflict, retries against the
    latest manifest. Across applications this requires a rename that never overwrites, as on HDFS. Unversioned Parquet
    folders present under the table root before the first commit are registered in place.
    """

    _commit_lock = Lock()

    def exists(self) -> bool:
        return bool(self._manifest(self._last_commit()))

    def live_folders(self, partition_path: str) -> list[str]:
        return [
            files.join(self.home, folder)
            for folder in self._manifest(self._last_commit()).get(partition_path, [])
        ]

    def write(self, rows: DataFrame, folder: str) -> None:
        write_with_success_marker(conform_to_schema(rows, self.table.schema), folder)

    def switch(self, partition_path: str, folder: str) -> None:
        self._commit(
            lambda manifest: manifest | {partition_path: [self._relative(folder)]}
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to all affected partitions in a single commit."""
        partition_columns = self.table.partition_names
        version_name = new_version_name()
        staging = files.ManagedFolder(
            self.spark, f"{self.home}/_staging-{version_name}"
        )
        try:
            writer = (
                conform_to_schema(rows, self.table.full_schema)
                .hint("rebalance", *partition_columns)
                .write
            )
            writer.parquet(staging.path, mode="append", partitionBy=partition_columns)
            partition_paths = files.list_partition_folders(
                self.spark, staging.path, len(partition_columns)
            )
            for path in partition_paths:
                files.move(
                    self.spark,
                    f"{staging.path}/{path}",
                    self.version_folder(path, version_name),
                )
        finally:
            staging.release()
        if new_folders := {
            path: self._relative(self.version_folder(path, version_name))
            for path in partition_paths
        }:
            self._commit(
                lambda manifest: manifest
                | {
                    path: [*manifest.get(path, []), folder]
                    for path, folder in new_folders.items()
                }
            )

    def read_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(*folders)

    def read_partitions(self, partition_spec: PartitionSpec) -> DataFrame:
        """Read matching partitions from a single manifest snapshot, without listing other partitions' folders."""
        required_segments = {
            self._folder_name(*pair) for pair in partition_spec.items()
        }
        folders_by_base_path: dict[str, list[str]] = {}
        for partition_path, folders in self._manifest(self._last_commit()).items():
            for folder in (
                folders if required_segments <= set(partition_path.split("/")) else ()
            ):
                base_path = (
                    f"{self.home}/{VERSIONS_DIR}"
                    if folder.startswith(VERSIONS_DIR)
                    else self.home
                )
                folders_by_base_path.setdefault(base_path, []).append(
                    f"{self.home}/{folder}"
                )
        schema = self.table.full_schema
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
            .select(*schema.names)
            for base_path, folders in folders_by_base_path.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else literal_table(self.spark, [], schema.toDDL())
        )

    def _relative(self, folder: str) -> str:
        return folder.removeprefix(f"{self.home}/")

    def _manifest_path(self, commit_id: int) -> str:
        return f"{self.home}/_manifest/{commit_id}.json"

    def _last_commit(self) -> int:
        """Return the latest commit ID. IDs are contiguous, so a binary search avoids listing the full history."""

        def is_unused(commit_id: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(commit_id))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _manifest(self, commit_id: int) -> _Manifest:
        if commit_id:
            return json.loads(
                files.read_text(self.spark, self._manifest_path(commit_id))
            )
        unversioned_paths = files.list_partition_folders(
            self.spark, self.home, len(self.table.partition_names)
        )
        return {
            path: [path]
            for path in unversioned_paths
            if path or is_complete(self.spark, self.home)
        }

    def _commit(self, update_manifest: Callable[[_Manifest], _Manifest]) -> None:
        with self._commit_lock:
            while True:
                last_commit_id = self._last_commit()
                manifest_json = json.dumps(
                    update_manifest(self._manifest(last_commit_id)),
                    indent=1,
                    sort_keys=True,
                )
                try:
                    return files.write_text_atomically(
                        self.spark,
                        self._manifest_path(last_commit_id + 1),
                        manifest_json,
                    )
                except FileExistsError:
                    continue
