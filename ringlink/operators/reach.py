"""Count the distinct items reachable from each owner through its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.joins import skew_join
from ringlink.sources.scratch import materialise

_HOT_KEY_THRESHOLD = 64


def count_reachable_items(
    owner_keys: DataFrame,
    key_items: DataFrame,
    owner_columns: Sequence[str],
    key_columns: Sequence[str],
    item_column: str,
    hot_key_threshold: int = _HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``item_count`` and the minimum item, ``first_item``, for each owner with at least one reachable item.

    ``owner_keys`` holds distinct (owner, key) rows and ``key_items`` distinct (key, item) rows. A direct join would
    produce owners x items rows for each hot key. Instead, each distinct set of hot keys, identified by a 128-bit
    hash, is evaluated once for all its owners, and only the remaining keys are expanded per owner.
    """
    key_stats = key_items.groupBy(*key_columns).agg(
        expr("count(*) AS key_items"), expr(f"min({item_column}) AS first_item")
    )
    is_hot = f"key_items > {hot_key_threshold}"
    enriched_keys = materialise(skew_join(owner_keys, key_stats, key_columns))
    first_item = expr("min(first_item) AS first_item")
    if enriched_keys.where(is_hot).isEmpty():
        reachable = skew_join(enriched_keys, key_items, key_columns)
        return reachable.groupBy(*owner_columns).agg(
            expr(f"count(DISTINCT {item_column}) AS item_count"), first_item
        )

    hash_exprs = (
        f"bit_xor(if({is_hot}, xxhash64({seed}, {', '.join(key_columns)}), 0))"
        for seed in (1, 2)
    )
    owners = materialise(
        enriched_keys.groupBy(*owner_columns).agg(
            expr(f"struct({', '.join(hash_exprs)}) AS key_set"), first_item
        )
    )
    enriched_keys = skew_join(enriched_keys, owners.drop("first_item"), owner_columns)
    hot_keys = enriched_keys.where(is_hot).select("key_set", *key_columns).distinct()
    hot_items = materialise(
        skew_join(key_items, hot_keys, key_columns)
        .select("key_set", item_column)
        .distinct()
    )
    hot_counts = hot_items.groupBy("key_set").agg(expr("count(*) AS set_items"))
    remaining_counts = (
        skew_join(
            skew_join(enriched_keys.where(f"NOT {is_hot}"), key_items, key_columns),
            hot_items,
            ["key_set", item_column],
            "left_anti",
        )
        .groupBy(*owner_columns)
        .agg(expr(f"count(DISTINCT {item_column}) AS further_items"))
    )
    return skew_join(
        owners.join(remaining_counts, list(owner_columns), "left"),
        hot_counts,
        "key_set",
        "left",
    ).selectExpr(
        *owner_columns,
        "coalesce(set_items, 0) + coalesce(further_items, 0) AS item_count",
        "first_item",
    )
