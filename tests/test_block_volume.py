"""Shuffle volume tests: hub blocks shuffle their members once, and searching a subset shuffles only that subset."""

from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from ringlink.operators.threshold_join import ThresholdJoin
from tests.support import assert_rows_equal, count_shuffled_rows, settings

SCORING = PairScoring(
    (KeyKind("ip", 10),), (ProximityTest("amount", distance=2, points=5),)
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def build_gateway_keys(spark, num_members):
    key_exprs = (
        "'ip' AS dimension",
        "string(id div 100) AS key_value",
        "100L AS key_size",
    )
    return HeldKeys(
        spark.range(num_members).selectExpr("id AS member_id", *key_exprs),
        SCORING,
        tile_side=64,
    )


def test_single_tile_block_reuses_one_shuffle_for_both_join_sides(spark):
    features_df = spark.range(2000).selectExpr(
        "id AS member_id", "id div 2 * 10 AS amount"
    )
    threshold_join = ThresholdJoin(
        build_gateway_keys(spark, 2000), features_df, min_total=15
    )
    candidates = []
    assert threshold_join._blocks.count() == 2000
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.constraintPropagation.enabled": "false"}
    ):
        assert (
            count_shuffled_rows(
                spark,
                lambda: candidates.extend(threshold_join._all_candidates().collect()),
            )
            <= 3 * 2000
        )
    assert sorted(pair[:2] for pair in candidates) == [
        (n, n + 1) for n in range(0, 2000, 2)
    ]


def test_restricting_search_to_parties_shuffles_only_their_keys(spark):
    keys = build_gateway_keys(spark, 3000)
    results = []
    parties_df = spark.range(95, 105).selectExpr(
        "id AS member_id", "if(id < 100, id, 100) AS party"
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_shuffled_rows(spark, lambda: results.append(keys.between(parties_df)))
            < 300
        )
    assert_rows_equal(
        results[0].rows, [(member, 0, "0", 5) for member in range(95, 100)]
    )
