"""Indexed storage that lets a small batch look up rows in a large table without a full scan or shuffle.

The table is sorted by key and split into *pages* with a fixed row count, each a Parquet row group. An index records
each page's file and min/max key, so the index grows with the table while the page size stays constant. A lookup reads
only the files and pages whose range contains a requested key: at most about one page per key, and far fewer when the
keys are close together, as new order numbers are.
"""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id, xxhash64
from pyspark.sql.types import StringType, StructType

from ringlink.concurrency import computed_once, stage
from ringlink.operators.joins import is_small, semi_join, bitmap_prefilter
from ringlink.sources.scratch import materialise, new_scratch_path

PAGE_ROWS = 1024

# Below this many pages, a full scan is faster than an index lookup.
_MIN_PAGES = 128
_PAGES_PER_FILE = 256
# A longer IN list of pages would add overhead to every task, so above this limit only files are pruned.
_MAX_LISTED_PAGES = 100_000


def _ordered(rows: DataFrame, column: str) -> str:
    """Return a SQL expression for ``column`` whose values sort the same way in NumPy and Spark."""
    return (
        f"binary({column})"
        if isinstance(rows.schema[column].dataType, StringType)
        else column
    )


class LookupKeys:
    """The values of ``key_columns`` in a materialised DataFrame, sized once and reused across lookups.

    A small key set is broadcast to avoid shuffling the target rows, and its first column is used to prune pages. For a
    key set too large to broadcast, pruning uses only that column's overall min/max range.
    """

    def __init__(self, materialised_df: DataFrame, *key_columns: str):
        self.on = key_columns
        self._values = materialised_df.select(*key_columns)

    @stage
    def are_few(self) -> bool:
        return is_small(self._values)

    @stage
    def _intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted lower and upper bounds of intervals covering all values of the first key column."""
        keys_df = self._values.selectExpr(
            f"{_ordered(self._values, self.on[0])} AS key"
        ).dropna()
        if self.are_few:
            keys = np.sort(
                keys_df.toArrow()["key"].unique().to_numpy(zero_copy_only=False)
            )
            return keys, keys
        min_key, max_key = (
            keys_df.selectExpr("min(key)", "max(key)").dropna().toArrow().columns
        )
        return min_key.to_numpy(), max_key.to_numpy()

    @computed_once
    def pages_of(self, table: "SortedTable") -> DataFrame:
        """Read the pages of ``table`` that may contain a lookup key."""
        return table.rows_near(*self._intervals)

    def find_in(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` with the lookup keys."""
        if self.are_few:
            return rows.join(broadcast(self._values), list(self.on), "left_semi")
        return semi_join(self.near_in(rows), self._values, *self.on)

    def near_in(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` by the lookup keys without shuffling ``rows``. The result may include false positives."""
        return (
            self.find_in(rows)
            if self.are_few
            else bitmap_prefilter(rows, self._values, *self.on)
        )


def needs_index(row_count: int, page_rows: int) -> bool:
    return row_count > _MIN_PAGES * page_rows


class SortedTable:
    """A table sorted by one column, with its data in ``folder/rows`` and its page index in ``folder/pages``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark, self._folder = spark, folder
        self._paged = spark.read.schema(f"{schema.toDDL()}, page bigint").parquet(
            f"{folder}/rows"
        )
        self.rows = self._paged.drop("page")

    @classmethod
    def write(
        cls,
        df: DataFrame,
        row_count: int,
        key: str,
        folder: str,
        page_rows: int = PAGE_ROWS,
    ) -> Self:
        """Write a materialised ``df`` of about ``row_count`` rows sorted by ``key``, spreading hot keys over files."""
        file_count = row_count // (page_rows * _PAGES_PER_FILE) + 1
        sorted_df = df.repartitionByRange(
            file_count, key, xxhash64(*df.columns)
        ).sortWithinPartitions(key)
        # The lower 33 bits of this ID are the row number within the partition. A page's ID is that of its first row.
        numbered_df = sorted_df.withColumn("page", monotonically_increasing_id())
        paged_df = numbered_df.withColumn(
            "page", expr(f"page - page % {1 << 33} % {page_rows}")
        )
        writer = paged_df.write.option("compression", "zstd").option(
            "parquet.block.row.count.limit", page_rows
        )
        writer.parquet(f"{folder}/rows")

        table = cls(df.sparkSession, folder, df.schema)
        keys = table._paged.selectExpr(
            "_metadata.file_name AS file", "page", f"{_ordered(df, key)} AS key"
        )
        key_bounds = expr("min(key) AS first_key"), expr("max(key) AS last_key")
        keys.dropna().groupBy("file", "page").agg(*key_bounds).write.parquet(
            f"{folder}/pages"
        )
        return table

    @stage
    def _index(self) -> DataFrame | pa.Table:
        """The page index, collected to the driver if small and otherwise searched on the executors."""
        index = self._spark.read.parquet(f"{self._folder}/pages")
        return index.toArrow() if is_small(index) else index

    def rows_near(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> DataFrame:
        """Read the pages whose key range overlaps any of the given intervals. Both arrays of bounds must be sorted."""

        def prune_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pages in batches:
                min_keys, max_keys = (
                    pages[c].to_numpy(zero_copy_only=False)
                    for c in ("first_key", "last_key")
                )
                yield pages.filter(
                    np.searchsorted(upper_bounds, min_keys)
                    < np.searchsorted(lower_bounds, max_keys, "right")
                )

        if isinstance(self._index, pa.Table):
            candidates = next(prune_pages([self._index]))
            file_names, page_ids = (
                candidates["file"].unique().to_pylist(),
                candidates["page"][: _MAX_LISTED_PAGES + 1],
            )
        else:
            candidates = materialise(
                self._index.mapInArrow(prune_pages, self._index.schema).select(
                    "file", "page"
                )
            )
            file_names = [
                file for (file,) in candidates.select("file").distinct().collect()
            ]
            page_ids = (
                candidates.select("page").limit(_MAX_LISTED_PAGES + 1).toArrow()["page"]
            )

        rows = self._paged.where(
            f"_metadata.file_name IN ({', '.join(map(repr, file_names)) or 'NULL'})"
        )
        if len(page_ids) <= _MAX_LISTED_PAGES:
            rows = rows.where(
                f"page IN ({', '.join(f'{page_id}L' for page_id in page_ids.to_pylist()) or 'NULL'})"
            )
        return rows.drop("page")


class StaticTable:
    """A table that stays constant while a stream runs, materialised once for lookups by ``key``."""

    def __init__(self, rows: DataFrame, key: str, page_rows: int = PAGE_ROWS):
        self._key = key
        self._stored = materialise(rows)
        self._sorted = None
        if needs_index(row_count := self._stored.count(), page_rows):
            self._sorted = SortedTable.write(
                self._stored,
                row_count,
                key,
                new_scratch_path(rows.sparkSession),
                page_rows,
            )

    def matching(self, key_source: DataFrame | LookupKeys) -> DataFrame:
        """Return the rows whose key appears in ``key_source``, either lookup keys or a materialised DataFrame."""
        keys = (
            key_source
            if isinstance(key_source, LookupKeys)
            else LookupKeys(key_source, self._key)
        )
        return keys.find_in(self._pages(keys))

    def near(self, key_source: DataFrame) -> DataFrame:
        """Return a superset of :meth:`matching`. This saves a shuffle when followed by a join on the key."""
        keys = LookupKeys(key_source, self._key)
        return keys.near_in(self._pages(keys))

    def _pages(self, keys: LookupKeys) -> DataFrame:
        return keys.pages_of(self._sorted) if self._sorted else self._stored
