"""Select the top N rows per group without shuffling entire groups to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: str, places: int = 1
) -> DataFrame:
    """Return the rows ranked in the top ``places`` of each group by the SQL ordering ``order_by``, including ties.

    Spark applies the rank limit within each input partition before the shuffle, so a skewed group shuffles
    only its top rows.
    """
    ranked = df.selectExpr(
        "*",
        f"rank() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS group_rank",
    )
    return ranked.where(f"group_rank <= {places}").drop("group_rank")


def latest_rows(df: DataFrame, key_column: str, time_column: str) -> DataFrame:
    """Return the distinct latest rows per key. Needs one shuffle, as deduplication reuses the window's partitioning."""
    other_columns = [column for column in df.columns if column != time_column]
    return (
        top_n_per_group(df, [key_column], f"{time_column} DESC")
        .select(*other_columns, time_column)
        .distinct()
    )
