"""Annotate each row with the number of members sharing its key, shuffling most rows only once.

Counting distinct members and joining the counts back shuffles every row three times, although most keys belong to one
member. A window needs one shuffle, but sends all rows for a key to one task. Hot keys are therefore detected by
sampling, then aggregated and joined, while the rest use the window. Sampling affects only the plan, not the result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ringlink.operators.joins import skew_join

HOT_KEY_MIN_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 4096
_BUCKETS_PER_PARTITION = 64


def filter_shared_key_rows(
    df: DataFrame,
    on: Sequence[str],
    aggregates: Mapping[str, str] | None = None,
    *,
    packed_by: str | None = None,
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df,
    once_per_member: bool = False,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return rows whose key ``on`` has multiple members, adding the key's ``member_count`` and SQL ``aggregates``.

    ``df`` is read up to four times, so it should be materialised. Keys and ``member_id`` must be non-null. To reduce
    shuffle size, a row can pack several keys: ``unpack`` then expands them after the shuffle and must preserve unknown
    columns, and ``packed_by`` is a SQL expression that must be equal for any two rows sharing a key. With
    ``once_per_member``, one arbitrary row is kept per member and key; the aggregates still cover all rows.
    """
    aggregates = aggregates or {}
    hash_expr = f"xxhash64({packed_by or ', '.join(on)})"
    hot_hashes = _find_hot_key_hashes(df, hash_expr, hot_rows)
    is_hot = _in_list_sql(hash_expr, hot_hashes)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regular_df = df.where(f"NOT {is_hot}")
    window = f"PARTITION BY {'lot, ' if packed_by else ''}{', '.join(on)}"
    if packed_by:
        regular_df = regular_df.selectExpr(
            "*", f"pmod({hash_expr}, {num_partitions * _BUCKETS_PER_PARTITION}) AS lot"
        ).repartition(num_partitions, "lot")
    else:
        regular_df = regular_df.repartition(num_partitions, *on)
    ranked = unpack(regular_df).selectExpr(
        "*", f"dense_rank() OVER ({window} ORDER BY member_id) AS member_rank"
    )
    agg_exprs = {"member_count": "max(bigint(member_rank))", **aggregates}
    enriched = ranked.selectExpr(
        "*", *(f"{expr} OVER ({window}) AS {name}" for name, expr in agg_exprs.items())
    )
    if once_per_member:
        is_first = f"rank() OVER ({window} ORDER BY member_id) = row_number() OVER ({window} ORDER BY member_id)"
        enriched = (
            enriched.selectExpr("*", f"{is_first} AS is_first")
            .where("is_first")
            .drop("is_first")
        )
    shared_df = enriched.where("member_count > 1").drop("lot", "member_rank")
    if not hot_hashes:
        return shared_df

    hot_df = unpack(df.where(is_hot))
    agg_exprs["member_count"] = "count(DISTINCT member_id)"
    key_stats = hot_df.groupBy(*on).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    if once_per_member:
        hot_df = hot_df.dropDuplicates(["member_id", *on])
    return shared_df.unionByName(
        skew_join(hot_df, key_stats.where("member_count > 1"), on)
    )


def with_member_profile(
    df: DataFrame,
    aggregates: Mapping[str, str],
    traits: DataFrame,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Inner join ``df`` to ``traits`` on ``member_id`` and add per-member SQL ``aggregates`` to each row.

    Both tables are shuffled once. Hot members are aggregated and joined instead of windowed, to avoid skew.
    """
    hash_expr = "xxhash64(member_id)"
    hot_hashes = _find_hot_key_hashes(df, hash_expr, hot_rows)
    is_hot = _in_list_sql(hash_expr, hot_hashes)
    window_exprs = (
        f"{expr} OVER (PARTITION BY member_id) AS {name}"
        for name, expr in aggregates.items()
    )
    regular_df = (
        df.where(f"NOT {is_hot}")
        .selectExpr("*", *window_exprs)
        .join(traits, "member_id")
    )
    if not hot_hashes:
        return regular_df

    hot_df = df.where(is_hot)
    hot_stats = hot_df.groupBy("member_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return regular_df.unionByName(
        skew_join(
            hot_df, hot_stats.join(traits.where(is_hot), "member_id"), "member_id"
        )
    )


def _in_list_sql(expr: str, values: Sequence[int]) -> str:
    return (
        f"{expr} IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )


def _find_hot_key_hashes(df: DataFrame, hash_expr: str, hot_rows: int) -> list[int]:
    """Return the ``hash_expr`` values estimated by sampling to have at least ``hot_rows`` rows, most frequent first."""
    fraction = min(_SAMPLES_PER_HOT_KEY / hot_rows, 1.0)
    counts = (
        df.sample(fraction, seed=0).groupBy(F.expr(f"{hash_expr} AS digest")).count()
    )
    hot_keys = (
        counts.where(f"count >= {hot_rows * fraction}")
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.digest for row in hot_keys.collect()]
