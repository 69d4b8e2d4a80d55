"""Source and output tables stored in the Spark session catalog."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any, NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from ringlink.sources import files
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise, new_scratch_path, scratch_scope
from ringlink.sources.tables import Table, conform_to_schema
from ringlink.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    VERSIONS_DIR,
    PartitionSpec,
    VersionedTable,
    write_with_success_marker,
)

_CATALOG_PREFIX = "catalog:"

# Maps a table's data source provider (or SerDe, for Hive tables) to its file format.
_FORMATS = {
    **{name: name for name in ("parquet", "orc", "json", "csv")},
    "org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe": "parquet",
    "org.apache.hadoop.hive.ql.io.orc.OrcSerde": "orc",
}


class TableDeclarationError(ValueError):
    """Raised when an existing table definition is incompatible with a job's output."""


@dataclass(frozen=True)
class Database:
    """An existing catalog database. Jobs accept ``catalog:NAME`` wherever they accept a folder of tables."""

    spark: SparkSession
    name: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self | None:
        """Return the database for a ``catalog:NAME`` location, or None for a folder path."""
        return (
            cls(spark, location.removeprefix(_CATALOG_PREFIX))
            if location.startswith(_CATALOG_PREFIX)
            else None
        )

    @classmethod
    def create(cls, spark: SparkSession, folder: str | None = None) -> Self:
        """Create a uniquely named database in ``folder``, which defaults to a scratch folder."""
        database = cls(spark, f"ringlink_{uuid4().hex}")
        spark.sql(
            f"CREATE DATABASE {database.name} LOCATION {{folder}}",
            folder=folder or new_scratch_path(spark),
        )
        return database

    @property
    def location(self) -> str:
        return f"{_CATALOG_PREFIX}{self.name}"

    @property
    def folder(self) -> str:
        return self.spark.catalog.getDatabase(self.name).locationUri

    def attach(self, folder: str, table_names: Iterable[str]) -> None:
        """Register each ``folder/NAME.parquet`` as the external table NAME."""
        for name in table_names:
            self.spark.catalog.createTable(
                f"{self.name}.{name}", f"{folder}/{name}.parquet", "parquet"
            )

    def declare(self, table: Table, folder: str) -> None:
        """Register an output table located at ``folder``, unless it already exists in the catalog."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_names)})"
            if table.partitions
            else ""
        )
        table_ddl = f"({table.full_schema.toDDL()}) USING parquet {partition_clause}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}.{table.name} {table_ddl} LOCATION {{at}}",
            at=folder,
        )

    def read(self, table_name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table_name}")


def _matches_values(partition_spec: PartitionSpec) -> Column:
    predicates = (
        col(name).isNull() if value is None else col(name) == str(value)
        for name, value in partition_spec.items()
    )
    return reduce(and_, predicates, lit(True))


class _BucketSpec(NamedTuple):
    """The bucketing defined by a table's ``CLUSTERED BY`` clause."""

    number: int
    columns: list[str]
    sorted_by: list[str]

    def gather(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Rebalance by partition and bucket ID to write one file per bucket. Buckets too large for one task are split."""
        bucket_column = f"bucket_{uuid4().hex}"
        bucketed_df = df.withColumn(
            bucket_column, pmod(F.hash(*self.columns), lit(self.number))
        )
        return bucketed_df.hint("rebalance", *partition_columns, bucket_column).drop(
            bucket_column
        )


class CatalogTable(VersionedTable):
    """A versioned table whose table and partition locations in the catalog point to the live versions.

    An existing table keeps its root folder, file format, bucketing, column order and types, and any extra columns
    are filled with nulls. Otherwise, the first write creates the table under the database location.
    """

    def __init__(self, database: Database, table: Table):
        super().__init__(database.spark, table, f"{database.folder}/{table.name}")
        self._database = database
        self._name = f"{database.name}.{table.name}"
        self._format = "parquet"
        self._options = {}
        self._declared = table.full_schema
        self._buckets: _BucketSpec | None = None
        if self.exists():
            self._follow_declaration(self._description())

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._name)

    def live_folders(self, partition_path: str) -> list[str]:
        if (
            not self.exists()
            or partition_path
            and not self._run("SHOW PARTITIONS {unit}", partition_path).collect()
        ):
            return []
        return [self._description(partition_path)["location"]]

    def write(self, rows: DataFrame, folder: str) -> None:
        output_df = self._as_declared(
            conform_to_schema(rows, self.table.schema), self._stored_schema
        )
        if self._buckets:
            self._write_buckets(output_df, folder, self._buckets)
        else:
            write_with_success_marker(output_df, folder, self._format, **self._options)

    def _write_buckets(
        self, df: DataFrame, folder: str, bucket_spec: _BucketSpec
    ) -> None:
        """Write via a temporary external table, since bucketing requires ``saveAsTable``. Dropping it keeps the files."""
        temp_table = f"{self._database.name}.ringlink_{uuid4().hex}"
        writer = bucket_spec.gather(df).write.options(
            **self._options, **SUCCESS_MARKER_OPTIONS
        )
        writer = writer.bucketBy(bucket_spec.number, bucket_spec.columns)
        if bucket_spec.sorted_by:
            writer = writer.sortBy(bucket_spec.sorted_by)
        try:
            writer.saveAsTable(temp_table, self._format, path=folder)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def switch(self, partition_path: str, folder: str) -> None:
        self._database.declare(self.table, self.home if partition_path else folder)
        if self.live_folders(partition_path):
            self._run(
                "ALTER TABLE {unit} SET LOCATION {{folder}}",
                partition_path,
                folder=folder,
            )
        else:
            self._run(
                "ALTER TABLE {table} ADD {partition} LOCATION {{folder}}",
                partition_path,
                folder=folder,
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows. A partition has only one location, so versioned partitions are rewritten as a new version."""
        self._database.declare(self.table, self.home)
        partition_columns = self.table.partition_names
        with scratch_scope(self.spark):
            remaining_df = rows = materialise(
                conform_to_schema(rows, self.table.full_schema)
            )
            for partition in rows.select(*partition_columns).distinct().collect():
                partition_path, predicate = self.unit(
                    partition.asDict()
                ), _matches_values(partition.asDict())
                if files.exists(
                    self.spark, files.join(self.home, VERSIONS_DIR, partition_path)
                ) and self.live_version(partition_path):
                    self.replace(
                        partition_path,
                        self.read(partition_path).union(
                            rows.where(predicate).drop(*partition_columns)
                        ),
                    )
                    remaining_df = remaining_df.where(~predicate.eqNullSafe(True))
            remaining_df = self._as_declared(remaining_df, self._declared)
            rebalanced_df = (
                self._buckets.gather(remaining_df, *partition_columns)
                if self._buckets
                else remaining_df.hint("rebalance", *partition_columns)
            )
            rebalanced_df.write.insertInto(self._name)

    def read(self, partition_path: str) -> DataFrame:
        return (
            super().read(partition_path)
            if partition_path or not self.exists()
            else self.read_partitions({})
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        df = self.spark.read.load(
            folders, self._format, self._stored_schema, **self._options
        )
        return conform_to_schema(df, self.table.schema)

    def read_partitions(self, partition_spec: PartitionSpec) -> DataFrame:
        schema = self.table.full_schema
        if not self.exists():
            return literal_table(self.spark, [], schema.toDDL())
        self.spark.catalog.refreshTable(self._name)
        df = self.spark.table(self._name).where(_matches_values(partition_spec))
        return conform_to_schema(
            self._pinned(df) if self.table.partitions else df, schema
        )

    def _pinned(self, df: DataFrame) -> DataFrame:
        """Resolve partition locations eagerly. Spark otherwise defers this until a scan or partition pruning."""
        pruned_plan = (
            df.where(f"hash({self.table.partition_names[0]}) | 1 <> 0")
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        dataset_class = self.spark._jvm.org.apache.spark.sql.classic.Dataset
        return DataFrame(
            dataset_class.ofRows(self.spark._jsparkSession, pruned_plan), self.spark
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [
                field
                for field in self._declared
                if field.name.lower() not in self.table.partition_names
            ]
        )

    @staticmethod
    def _as_declared(df: DataFrame, schema: StructType) -> DataFrame:
        null_columns = {
            name: lit(None) for name in schema.names if name.lower() not in df.columns
        }
        return conform_to_schema(df.withColumns(null_columns), schema)

    def _follow_declaration(self, metadata: dict[str, Any]) -> None:
        provider = metadata.get("provider", "a view").lower()
        format_key = metadata.get("serde_library") if provider == "hive" else provider
        partition_columns = [
            name.lower() for name in metadata.get("partition_columns", [])
        ]
        self._declared = self.spark.table(self._name).schema
        if missing_columns := sorted(
            set(self.table.schema.names)
            - {name.lower() for name in self._declared.names}
        ):
            raise TableDeclarationError(
                f"{self._name} lacks the columns {', '.join(missing_columns)}"
            )
        if set(partition_columns) != set(self.table.partition_names):
            raise TableDeclarationError(
                f"{self._name} must be partitioned by {self.table.partition_names}"
            )
        if format_key not in _FORMATS:
            raise TableDeclarationError(
                f"{self._name} must be a Parquet, ORC, JSON or CSV table"
            )
        if num_buckets := metadata.get("num_buckets"):
            if provider == "hive":
                raise TableDeclarationError(
                    f"{self._name} has Hive's buckets; declare it with USING to get Spark's"
                )
            self._buckets = _BucketSpec(
                num_buckets,
                metadata["bucket_columns"],
                metadata.get("sort_columns", []),
            )
        self._format = _FORMATS[format_key]
        self._options = {
            key: value
            for key, value in metadata.get("storage_properties", {}).items()
            if key != "path"
        }
        self.home = metadata["location"].rsplit(f"/{VERSIONS_DIR}/version=", 1)[0]

    def _description(self, partition_path: str = "") -> dict[str, Any]:
        return json.loads(
            self._run(
                "DESCRIBE TABLE EXTENDED {unit} AS JSON", partition_path
            ).collect()[0][0]
        )

    def _run(self, template: str, partition_path: str, **literals: str) -> DataFrame:
        """Run a SQL template, substituting ``{table}`` (name), ``{partition}`` (PARTITION clause) and ``{unit}`` (both)."""
        partition_spec = {
            name: unquote(value)
            for name, value in (
                part.split("=") for part in partition_path.split("/") if part
            )
        }
        partition_clause = (
            f"PARTITION ({', '.join(f'{name} = {{{name}}}' for name in partition_spec)})"
            if partition_path
            else ""
        )
        statement = template.format(
            table=self._name,
            partition=partition_clause,
            unit=f"{self._name} {partition_clause}",
        )
        return self.spark.sql(statement, **partition_spec, **literals)
