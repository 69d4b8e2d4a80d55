"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64

from ringlink.session import scoped_settings
from ringlink.sources.scratch import new_scratch_path, scratch_scope

_MAX_ID = 2**63 - 1

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, Spark leaves a skewed key in one task if the join result is grouped or joined on that key again.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def document_key() -> dict[str, Column]:
    """Return the ``doc`` and ``version`` columns, which identify and order documents even with null or duplicate ids.

    Rows with the same id and text count as one document. Null ids sort last, and texts that share an id sort by hash.
    """
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)),
        "version": xxhash64("text"),
    }


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"work_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, computing the struct once."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def materialise_to_parquet(
    df: DataFrame,
    path: str | None = None,
    *,
    dictionaries: bool = False,
    read_in: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet, clean up the shuffle files it no longer needs, and read it back.

    ``dictionaries`` enables dictionary encoding, which helps with repeated values but not with texts or hashes. The
    result is read in the ``read_in`` session if given, otherwise in the session of ``df``.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with scoped_settings(spark, _MATERIALISE_CONF):
        df.write.option("parquet.enable.dictionary", dictionaries).parquet(
            path, compression="zstd"
        )
    return (read_in or spark).read.schema(df.schema).parquet(path)


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` with :func:`materialise_to_parquet`, then delete its intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return materialise_to_parquet(compute(), path)


def with_lookup_columns(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` on ``join_keys`` and add the columns returned by ``derive``.

    ``derive`` receives the matching lookup row as a struct, or null if there is no match.
    """
    lookup_col = temp_column_name()
    join_conditions = [key == col(lookup_col)[name] for name, key in join_keys.items()]
    joined = df.join(
        lookup.select(F.struct("*").alias(lookup_col)), join_conditions, "left"
    )
    return joined.withColumns(derive(col(lookup_col))).drop(lookup_col)
