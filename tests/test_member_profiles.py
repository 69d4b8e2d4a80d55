"""Member keys are joined to features in one shuffle, and only hub keys determine the candidate pairs within a hub."""

import pytest

from ringlink.operators import shared_keys, threshold_join
from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from ringlink.operators.threshold_join import ThresholdJoin
from tests.support import assert_rows_equal, rows_of, count_shuffled_rows, settings

SCORING = PairScoring(
    (KeyKind("ip", 10), KeyKind("town", 20), KeyKind("phone", 30)),
    (ProximityTest("amount", distance=2, points=5),),
)


def create_member_keys_df(spark, num_members, dimension, value_expr, key_size):
    key_exprs = (
        f"'{dimension}' AS dimension",
        f"string({value_expr}) AS key_value",
        f"{key_size}L AS key_size",
    )
    return spark.range(0, num_members, 1, 2).selectExpr("id AS member_id", *key_exprs)


@pytest.mark.parametrize("hot_rows", [10, shared_keys.HOT_KEY_MIN_ROWS])
def test_member_profile_is_independent_of_hot_key_threshold(spark, hot_rows):
    df = spark.range(40).selectExpr(
        "if(id < 30, 0, id div 2) AS member_id", "id AS amount"
    )
    features_df = spark.range(19).selectExpr("id AS member_id", "-id AS trait")
    result_df = shared_keys.with_member_profile(
        df, {"most": "max(amount)"}, features_df, hot_rows
    )
    expected = [(0, n, 29, 0) for n in range(30)] + [
        (n // 2, n, n | 1, -(n // 2)) for n in range(30, 38)
    ]
    assert_rows_equal(
        result_df.select("member_id", "amount", "most", "trait"), expected
    )


def test_shuffles_features_once_and_small_keys_twice(spark):
    keys = HeldKeys(
        create_member_keys_df(spark, 4000, "phone", "id div 2", 2).union(
            create_member_keys_df(spark, 6, "ip", "0", 6)
        ),
        SCORING,
        tile_side=4,
    )
    features_df = spark.range(4000).selectExpr(
        "id AS member_id", "if(id < 6, id div 2, id) * 10 AS amount"
    )
    join = ThresholdJoin(keys, features_df, min_total=35)
    results = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(spark, lambda: results.append(join.pairs()))
            < 3.2 * 4000
        )
    assert_rows_equal(results[0], [(n, n + 1, 40, 5, 45) for n in (0, 2, 4)])


def test_small_keys_do_not_add_hub_candidate_pairs(spark, monkeypatch):
    hub_keys_df = create_member_keys_df(spark, 60, "ip", "0", 60).union(
        create_member_keys_df(spark, 60, "town", "id div 2", 100)
    )
    features_df = spark.range(60).selectExpr("id AS member_id", "0 AS amount")
    original_lookup = threshold_join.look_up_shared
    candidates = []
    monkeypatch.setattr(
        threshold_join,
        "look_up_shared",
        lambda pairs, keys: candidates.append(rows_of(pairs, "member_a", "member_b"))
        or original_lookup(pairs, keys),
    )
    for keys_df in (
        hub_keys_df,
        hub_keys_df.union(create_member_keys_df(spark, 60, "phone", "id", 2)),
    ):
        pairs_df = ThresholdJoin(
            HeldKeys(keys_df, SCORING, tile_side=64), features_df, min_total=35
        ).pairs()
        assert_rows_equal(pairs_df, [(n, n + 1, 30, 5, 35) for n in range(0, 60, 2)])
    assert candidates[0] == candidates[1]
