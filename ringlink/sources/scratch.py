"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of iterative plans, lets later steps read only
the columns they need, and tells the optimiser its true size before a join is planned.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringlink.concurrency import run_concurrently
from ringlink.sources.files import ManagedFolder

_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[tuple[str, str], ManagedFolder] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be unset only in local mode, which uses a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(
        ManagedFolder(spark, f"{tempfile.gettempdir()}/ringlink-{uuid4().hex}").path
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder for :func:`scratch_in` that is deleted on release or application exit."""
    return ManagedFolder(
        spark, f"{get_checkpoint_folder(spark).rstrip('/')}/ringlink-{uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing :func:`scratch_scope` (or, if none, the application) exits."""
    folder = _scoped_folder.get()
    if folder is None:
        cache_key = spark.sparkContext.applicationId, get_checkpoint_folder(spark)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = create_scratch_folder(spark)
        folder = _application_folders[cache_key]
    return f"{folder.path}/{uuid4().hex}"


@contextmanager
def scratch_in(folder: ManagedFolder) -> Iterator[None]:
    """Write intermediate tables created inside the block to ``folder``, so they share its lifetime."""
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so long-running streams do not leak storage.

    DataFrames that read these tables must not be used after the block.
    """
    folder = create_scratch_folder(spark)
    try:
        with scratch_in(folder):
            yield
    finally:
        folder.release()


def materialise(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back in ``read_in`` (default: the same session)."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.option("compression", "zstd").parquet(path)
    return (read_in or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialise_bucketed(
    rows: DataFrame, key: Sequence[str], read_in: SparkSession
) -> DataFrame:
    """Materialise ``rows`` with one bucket per shuffle partition of ``read_in``, so joins on ``key`` do not shuffle them.

    Bucket metadata is only available through the catalog, so the table stays registered until its scan is planned.
    """
    spark = rows.sparkSession
    temp_table = f"ringlink_{uuid4().hex}"
    num_buckets = int(read_in.conf.get("spark.sql.shuffle.partitions"))
    try:
        writer = rows.repartition(num_buckets, *key).write.bucketBy(
            num_buckets, list(key)
        )
        writer.saveAsTable(temp_table, "parquet", path=new_scratch_path(spark))
        return read_in.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialise` concurrently on independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialise, df) for df in dfs)
    )


def collect_aggregates(df: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Collect SQL ``aggregates`` over a materialised DataFrame to the driver, for planning the next step."""
    return (
        df.selectExpr(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        .first()
        .asDict()
    )
