"""Tests for join, ranking and scaling results, and for skew handling in their query plans."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from ringlink.operators.joins import (
    broadcast_if_small,
    anti_join,
    with_match_flag,
    semi_join,
    skew_join,
    with_group_size,
)
from ringlink.operators.ranking import latest_rows
from ringlink.operators.reach import count_reachable_items
from ringlink.operators.scaling import sample_deviations, scale_min_max
from ringlink.operators.tiles import group_product
from ringlink.sources.literals import literal_table
from tests.support import assert_rows_equal, get_executed_plan, settings

LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_null_join_keys_never_match(spark):
    df = literal_table(spark, [("a",), ("b",), (None,), ("",)], "k string")
    lookup_df = literal_table(spark, [("a", 1), ("a", 1), (None, 2)], "k string, v int")
    assert_rows_equal(
        skew_join(df, lookup_df.distinct(), "k", "left"),
        [("a", 1), ("b", None), (None, None), ("", None)],
    )
    assert_rows_equal(semi_join(df, lookup_df, "k"), [("a",)])
    assert_rows_equal(anti_join(df, lookup_df, "k"), [("b",), (None,), ("",)])
    assert_rows_equal(
        with_match_flag(df, lookup_df, "k", "found"),
        [("a", True), ("b", False), (None, False), ("", False)],
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0, with automatic broadcast joins disabled."""
    with settings(spark, LARGE_JOIN_CONF):
        yield spark.range(0, 60_000, numPartitions=6).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS load"
        )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(skewed):
    result = with_group_size(skewed, ["k"], "size").selectExpr(
        "max(size)", "max(load / size)"
    )
    assert "skew=true" in get_executed_plan(result)
    assert result.collect()[0][0] == 20_000


def test_hot_key_is_split_when_right_side_was_joined_on_same_key(spark, skewed):
    right_df = skew_join(
        spark.range(9000).toDF("k"),
        spark.range(500).selectExpr("id AS k", "id + 1 AS v"),
        "k",
        "left",
    )
    assert "skew=true" in get_executed_plan(
        skew_join(skewed, right_df, "k").groupBy("k").max("load", "v")
    )


@pytest.mark.parametrize(
    ("value", "is_broadcast"),
    [
        ("id", True),
        ("repeat('x', 40000)", False),
        ("array_repeat(struct(id, array('x') AS texts), 900)", False),
    ],
)
def test_table_is_broadcast_only_if_measured_size_is_small(
    skewed, spark, value, is_broadcast
):
    right_df = broadcast_if_small(
        spark.range(1000).selectExpr("id AS k", f"{value} AS v")
    )
    assert (
        "BroadcastExchange" in get_executed_plan(skewed.join(right_df, "k").select("k"))
    ) == is_broadcast


def test_latest_rows_keeps_distinct_ties_and_prunes_before_shuffle(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (1, None, 5),
        (1, "b", 4),
        (1, "a", 1),
        (2, "c", 1),
    ]
    latest = latest_rows(literal_table(spark, rows, "k int, v string, t int"), "k", "t")
    assert_rows_equal(latest, [(1, "a", 5), (1, None, 5), (2, "c", 1)])
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(latest).splitlines()
    )


def test_group_product_matches_inner_join_and_distributes_hot_key_across_tasks(spark):
    left = [("hot", n) for n in range(60)] + [
        ("cold", 1),
        ("cold", 1),
        ("left only", 2),
        (None, 3),
    ]
    right = (
        [("hot", n) for n in range(45)]
        + [("cold", None), (None, 4)]
        + [("right only", n) for n in range(9)]
    )
    input_dfs = literal_table(spark, left, "k string, x int"), literal_table(
        spark, right, "k string, y int"
    )
    product = group_product(*input_dfs, ["k"], tile_side=5)
    rows = product.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (k, x, y) for k, x in left for j, y in right if k and k == j
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize("crowded_above", [3, 1000])
def test_count_reachable_items_matches_set_union_size(spark, crowded_above):
    rng = random.Random(3)
    key_items = {(key, rng.randrange(25)) for key in range(12) for _ in range(1 + key)}
    owner_keys = {
        (owner, rng.randrange(15)) for owner in range(80) for _ in range(owner % 5)
    }
    items_by_owner = defaultdict(set)
    for owner, key in owner_keys:
        items_by_owner[owner] |= {
            item for item_key, item in key_items if item_key == key
        }
    input_dfs = literal_table(spark, owner_keys, "o int, k int"), literal_table(
        spark, key_items, "k int, item int"
    )
    assert_rows_equal(
        count_reachable_items(*input_dfs, ["o"], ["k"], "item", crowded_above),
        [
            (owner, len(items), min(items))
            for owner, items in items_by_owner.items()
            if items
        ],
    )


def test_min_max_scaling_skips_nulls_and_ignores_floating_point_noise(spark):
    df = literal_table(
        spark,
        [(1.0, 0.3), (5.0, 0.1 + 0.2), (2.0, 0.3), (None, 0.3)],
        "x double, flat double",
    )
    scaled = scale_min_max(df, {"x": "x", "flat": "flat"}, if_constant=0.5)
    assert_rows_equal(scaled, [(0.0, 0.5), (1.0, 0.5), (0.25, 0.5), (None, 0.5)])


def test_sample_deviations_are_exact_or_undefined(spark):
    df = literal_table(
        spark, [(1, 7, 1), (4, 7, None), (7, 7, None)], "x int, flat int, lone int"
    )
    assert sample_deviations(df, df.columns) == {"x": 3.0, "flat": 0.0, "lone": None}
