"""Many-to-many joins split into tiles of bounded size.

When a join is a Cartesian product within each key, a few megabytes of input can produce billions of rows, which
size-based skew handling does not detect. Each side of a large group is salted into hash buckets, and each pair of
buckets (a tile) becomes its own join key, distributing the product across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.joins import skew_join

TILE_SIDE = 512


def repartition_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: str
) -> DataFrame:
    """Sort-merge join groups of bounded size across all shuffle partitions, aliasing the sides as ``a`` and ``b``.

    The partition count is fixed because Spark would otherwise coalesce partitions by input size, not output size.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_condition = " AND ".join(f"a.{key} = b.{key}" for key in on)
    left = left.repartition(num_partitions, *on).alias("a")
    right = right.repartition(num_partitions, *on).alias("b")
    return left.hint("merge").join(right, expr(f"{key_condition} AND ({condition})"))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_size: str,
    right_size: str,
    condition: str = "true",
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a salted :func:`repartition_join` on groups of any size. Each row pair is compared in exactly one tile.

    ``left_size`` and ``right_size`` are SQL expressions for the group's approximate row count on each side. Both
    must be valid on both sides and constant within a group.
    """

    def assign_tiles(
        df: DataFrame,
        salt_column: str,
        size_expr: str,
        other_salt_column: str,
        other_size_expr: str,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(df.columns)}), ({size_expr} - 1) div {tile_side} + 1) AS {salt_column}",
            f"explode(sequence(0L, ({other_size_expr} - 1) div {tile_side})) AS {other_salt_column}",
        )

    return repartition_join(
        assign_tiles(left, "tile_row", left_size, "tile_column", right_size),
        assign_tiles(right, "tile_column", right_size, "tile_row", left_size),
        [*on, "tile_row", "tile_column"],
        condition,
    )


def group_product(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_side: int = TILE_SIDE
) -> DataFrame:
    """Inner join two tables that may both have many rows per key. Each input is read twice."""
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    large_groups = (
        tagged_keys.groupBy(*on)
        .agg(
            expr("count_if(is_left) AS left_rows"),
            expr("count_if(NOT is_left) AS right_rows"),
        )
        .where(
            f"greatest(left_rows, right_rows) > {tile_side} AND least(left_rows, right_rows) > 0"
        )
    )
    joined = tiled_join(
        skew_join(left, large_groups, on, "left"),
        skew_join(right, large_groups, on, "left"),
        on,
        "coalesce(left_rows, 1)",
        "coalesce(right_rows, 1)",
        tile_side=tile_side,
    )
    return joined.selectExpr(
        *(f"a.{column}" for column in left.columns),
        *(f"b.{column}" for column in right.columns if column not in on),
    )
