"""Equi-joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 << 20

# Number of 64-bit words in the `bitmap_prefilter` bitmap. At one row per word, it stays below `BROADCAST_BYTES`.
_SIEVE_WORDS = 1 << 19


def broadcast_size_sql(rows: DataFrame) -> str:
    """Return a SQL aggregate for an upper bound on a table's broadcast size in bytes."""
    return f"coalesce(sum({_value_size_sql(None, rows.schema)}), 0)"


def _value_size_sql(expr: str | None, kind: DataType) -> str:
    if isinstance(kind, StructType):
        size_exprs = [
            _value_size_sql(
                f"{expr}.{field.name}" if expr else field.name, field.dataType
            )
            for field in kind
        ]
    elif isinstance(kind, ArrayType):
        size_exprs = [
            f"nvl(aggregate({expr}, 0L, (total, item) -> total + {_value_size_sql('item', kind.elementType)}), 0)"
        ]
    elif isinstance(kind, MapType):
        raise TypeError(f"The size of the map {expr} cannot be measured")
    else:
        size_exprs = (
            [f"nvl(octet_length({expr}), 0)"]
            if isinstance(kind, StringType | BinaryType)
            else []
        )
    return " + ".join(["16L", *size_exprs])


def is_small(df: DataFrame) -> bool:
    """Measure a materialised table and return whether it is small enough to broadcast."""
    return df.selectExpr(broadcast_size_sql(df)).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it :func:`is_small`. A larger one is shuffled as usual."""
    return broadcast(df) if is_small(df) else df


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``other``. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    But ``other`` is usually an aggregate or a join on the same key, so its partitioning is reused, which disables the
    split. Joining on the equivalent expression ``greatest(key, key)`` forces a separate shuffle of ``other``. This
    costs nothing when Spark finds a side small enough to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"other_{key}" for key in join_keys}
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    if how in ("inner", "left_semi"):
        rows = rows.where(keys_not_null)
    other = other.where(keys_not_null).withColumnsRenamed(key_aliases)
    join_condition = " AND ".join(
        f"{key} = greatest({alias}, {alias})" for key, alias in key_aliases.items()
    )
    return rows.join(other, F.expr(join_condition), how).drop(*key_aliases.values())


def semi_join(rows: DataFrame, listed: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key ``on`` has a match in ``listed``."""
    return skew_join(rows, listed.selectExpr(*on).distinct(), on, "left_semi")


def semi_join_stored(rows: DataFrame, lookup: DataFrame, *on: str) -> DataFrame:
    """Like :func:`semi_join`, but broadcast the materialised ``lookup`` keys, if small enough, to avoid a shuffle."""
    listed = lookup.select(*on)
    if is_small(listed):
        return rows.join(broadcast(listed), list(on), "left_semi").select(*rows.columns)
    return semi_join(rows, listed, *on)


def bitmap_prefilter(rows: DataFrame, lookup: DataFrame, *on: str) -> DataFrame:
    """Keep the rows whose join key ``on`` may have a match in the materialised ``lookup``, without shuffling ``rows``.

    The keys are hashed into a fixed-size bitmap, which can be broadcast regardless of their number. There are no false
    negatives, but false positives increase with the number of keys, so an exact join must follow.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {_SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    listed = lookup.select(
        *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in on)
    )
    bitmap = listed.groupBy(F.expr(f"{word_index} AS sieve_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS sieve_bits")
    )
    return rows.join(
        broadcast(bitmap),
        F.expr(f"sieve_word = {word_index} AND (sieve_bits & {bit_mask}) <> 0"),
        "left_semi",
    )


def anti_join(rows: DataFrame, listed: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key ``on`` has no match in ``listed``."""
    return skew_join(rows, listed.selectExpr(*on).distinct(), on, "left_anti")


def with_match_flag(
    rows: DataFrame, listed: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether the join key ``on`` has a match in ``listed``."""
    flagged_keys = listed.selectExpr(on, f"true AS {flag_column}").distinct()
    return skew_join(rows, flagged_keys, on, "left").withColumn(
        flag_column, F.expr(f"{flag_column} IS NOT NULL")
    )


def with_group_size(
    rows: DataFrame, group_columns: Sequence[str], name: str, above: int = 0
) -> DataFrame:
    """Add each group's row count as column ``name`` and keep the groups larger than ``above``.

    A window would pull a whole group into one task; this counts map-side and joins the counts back.
    """
    group_sizes = (
        rows.groupBy(*group_columns)
        .agg(F.expr(f"count(*) AS {name}"))
        .where(f"{name} > {above}")
    )
    return skew_join(rows, group_sizes, group_columns)
