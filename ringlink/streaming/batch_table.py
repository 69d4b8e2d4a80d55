"""A merge-on-read Parquet table with sequential, exactly-once batch commits."""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ringlink.concurrency import run_concurrently
from ringlink.operators.ranking import top_n_per_group
from ringlink.sources import files
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise
from ringlink.sources.tables import conform_to_schema
from ringlink.sources.versions import new_version_name
from ringlink.streaming.keyed import PAGE_ROWS, LookupKeys, SortedTable, needs_index

MergeFunction = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 8

_COMMIT_MARKER = "_batch.json"


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def upsert_by_key(*key_columns: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda rows: top_n_per_group(rows, key_columns, "batch DESC")


def sum_by_key(
    key_columns: Sequence[str], count_columns: Sequence[str]
) -> MergeFunction:
    """Return a merge function that sums ``count_columns`` per key and drops rows whose sums are all zero."""
    sum_exprs = [f"sum({c}) AS {c}" for c in count_columns]
    return (
        lambda rows: rows.groupBy(*key_columns)
        .agg(*map(expr, sum_exprs))
        .where(" OR ".join(f"{c} <> 0" for c in count_columns))
    )


class _Segment(NamedTuple):
    """Merged changes of batches ``since`` through ``batch``. Large segments have a sorted copy per indexed column."""

    batch: int
    since: int
    sorted_by: dict[str, SortedTable]


class BatchTable:
    """Stores each batch's changes as a segment in a ``batch=N`` folder and applies ``merge`` on read.

    A segment is committed once its marker exists and is immutable from then on, so replaying a batch after a restart
    is a no-op. Rows that fail the ``visible`` predicate after merging are tombstones.

    Compaction is tiered: every ``fold_every``-th batch compacts the segments written since the previous such batch,
    every ``fold_every``-th of those does the same one tier up, and so on. Read and write amplification therefore grow
    only logarithmically with the number of batches. After compaction, segments that no recent batch needs are deleted
    if this instance wrote them; segments from earlier runs are retained.

    A large segment is stored as one sorted, indexed copy per column in ``indexed_by`` (default: the first column).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        merge: MergeFunction = keep_all,
        indexed_by: Sequence[str] = (),
        visible: str = "true",
        fold_every: int = COMPACTION_INTERVAL,
        page_rows: int = PAGE_ROWS,
    ):
        if fold_every < 2:
            raise ValueError("A fold takes in at least two batches")
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(columns)
        self._merge = merge
        self._indexed_by = indexed_by or self._schema.names[:1]
        self._visible = visible
        self._fold_every = fold_every
        self._page_rows = page_rows
        self._opened: dict[int, _Segment] = {}
        self._written: dict[int, files.ManagedFolder] = {}

    def next_batch(self) -> int:
        """Return the ID of the first uncommitted batch."""
        names = files.list_child_names(self._spark, self._path)
        last_id = max(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            default=0,
        )
        return last_id + files.exists(
            self._spark, f"{self._location(last_id)}/{_COMMIT_MARKER}"
        )

    def commit(self, batch_id: int, rows: DataFrame, is_stored: bool = False) -> None:
        """Commit ``rows`` as the changes of the next batch. Does nothing if ``batch_id`` is already committed.

        Set ``is_stored`` if ``rows`` is a plain scan of a materialised table, to sort it without a staging copy.
        """
        expected_id = self.next_batch()
        if batch_id > expected_id:
            raise ValueError(
                f"{self._path} needs batch {expected_id} before batch {batch_id}"
            )
        if batch_id < expected_id:
            return
        rows = conform_to_schema(rows, self._schema)
        since = self._first_folded_into(batch_id)
        if since < batch_id:
            rows = self._merge(
                self._changes(batch_id - 1, since).union(
                    rows.selectExpr("*", f"{batch_id}L")
                )
            )
            rows = conform_to_schema(
                rows if since else rows.where(self._visible), self._schema
            )
        sort_keys = self._store(batch_id, rows, is_stored and since == batch_id)
        marker = json.dumps({"since": since, "sorted_by": list(sort_keys)})
        files.write_text_atomically(
            self._spark, f"{self._location(batch_id)}/{_COMMIT_MARKER}", marker
        )
        if since < batch_id:
            self._expire_before(batch_id - self._fold_every)

    def commit_unseen(self, batch_id: int, rows: DataFrame) -> None:
        """Deduplicate ``rows`` and commit those not already in the table. The first indexed column must be non-null."""
        rows = materialise(rows)
        self.commit(
            batch_id,
            rows.subtract(self.read_matching(LookupKeys(rows, self._indexed_by[0]))),
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read a snapshot as of a recent batch (default: the latest). Later commits do not affect the result."""
        return self._merged(self._changes(as_of))

    def read_matching(self, keys: LookupKeys, as_of: int | None = None) -> DataFrame:
        """Read and merge only the rows matching ``keys``. The merge function must not change the key columns."""
        return self._merged(self.read_unmerged(keys, as_of))

    def read_unmerged(
        self, keys: LookupKeys | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read raw changes, optionally filtered by ``keys``, for callers that merge them in their own aggregation."""
        if keys and keys.on[0] not in self._indexed_by:
            raise ValueError(f"{self._path} is not indexed by {keys.on[0]}")
        changes = self._changes(as_of, keys=keys)
        return keys.find_in(changes) if keys else changes

    def _merged(self, changes: DataFrame) -> DataFrame:
        return conform_to_schema(
            self._merge(changes).where(self._visible), self._schema
        )

    def _location(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"

    def _first_folded_into(self, batch_id: int) -> int:
        span = 1
        while batch_id and batch_id % (span * self._fold_every) == 0:
            span *= self._fold_every
        return 0 if batch_id == span > 1 else batch_id - span + 1

    def _store(self, batch_id: int, rows: DataFrame, is_stored: bool) -> Sequence[str]:
        """Write the batch's segment without its commit marker, and return its sort keys."""
        location = self._location(batch_id)
        if files.exists(self._spark, location):
            files.move(
                self._spark, location, f"{self._path}/_unfinished/{new_version_name()}"
            )
        if is_stored and needs_index(row_count := rows.count(), self._page_rows):
            return self._store_sorted(batch_id, rows, row_count)
        staging = files.ManagedFolder(
            self._spark, f"{self._path}/_staging-{new_version_name()}"
        )
        rows.write.option("compression", "zstd").parquet(staging.path, mode="append")
        staged_df = self._spark.read.schema(self._schema).parquet(
            f"{staging.path}/*.parquet"
        )
        if not needs_index(row_count := staged_df.count(), self._page_rows):
            staging.keep_as(location)
            self._written[batch_id] = staging
            return ()
        sort_keys = self._store_sorted(batch_id, staged_df, row_count)
        staging.release()
        return sort_keys

    def _store_sorted(
        self, batch_id: int, materialised_df: DataFrame, row_count: int
    ) -> Sequence[str]:
        location = self._location(batch_id)
        self._written[batch_id] = files.ManagedFolder(
            self._spark, location, lasting=True
        )
        write_sorted = partial(
            SortedTable.write, materialised_df, row_count, page_rows=self._page_rows
        )
        run_concurrently(
            self._spark,
            *(
                partial(write_sorted, key, f"{location}/by_{key}")
                for key in self._indexed_by
            ),
        )
        return self._indexed_by

    def _folders(self, batch_id: int, since: int = 0) -> Iterator[_Segment]:
        """Yield the segments covering batches ``since`` through ``batch_id``, newest first."""
        while batch_id >= since:
            if batch_id not in self._opened:
                location = self._location(batch_id)
                marker = json.loads(
                    files.read_text(self._spark, f"{location}/{_COMMIT_MARKER}")
                )
                sort_keys = marker["sorted_by"]
                tables = {
                    key: SortedTable(self._spark, f"{location}/by_{key}", self._schema)
                    for key in sort_keys
                }
                self._opened[batch_id] = _Segment(batch_id, marker["since"], tables)
            yield (segment := self._opened[batch_id])
            batch_id = segment.since - 1

    def _changes(
        self, as_of: int | None, since: int = 0, keys: LookupKeys | None = None
    ) -> DataFrame:
        """Return unmerged rows with a ``batch`` column. If ``keys`` is given, skip pages that cannot match."""
        scans, unindexed_paths = [], []
        for batch_id, _, sorted_tables in self._folders(
            self.next_batch() - 1 if as_of is None else as_of, since
        ):
            if not sorted_tables:
                unindexed_paths.append(self._location(batch_id))
            elif keys and keys.on[0] in sorted_tables:
                scans.append(
                    keys.pages_of(sorted_tables[keys.on[0]]).selectExpr(
                        "*", f"{batch_id}L AS batch"
                    )
                )
            else:
                scans.append(
                    next(iter(sorted_tables.values())).rows.selectExpr(
                        "*", f"{batch_id}L AS batch"
                    )
                )
        schema = f"{self._schema.toDDL()}, batch bigint"
        if unindexed_paths:
            scans.append(
                self._spark.read.schema(schema)
                .option("basePath", self._path)
                .parquet(*unindexed_paths)
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else literal_table(self._spark, [], schema)
        )

    def _expire_before(self, oldest_readable_id: int) -> None:
        retained_ids = {segment.batch for segment in self._folders(oldest_readable_id)}
        for batch_id in {*self._opened, *self._written} - retained_ids:
            if batch_id < oldest_readable_id:
                self._opened.pop(batch_id, None)
                if batch_id in self._written:
                    self._written.pop(batch_id).release()
