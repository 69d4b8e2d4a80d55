"""Test that shared hubs are looked up only for pairs where both members have a hub key."""

from ringlink.operators import threshold_join
from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from tests.support import assert_rows_equal, collect_distinct_values


def test_pairs_with_non_hub_member_skip_hub_lookup(spark, monkeypatch):
    scoring = PairScoring(
        (KeyKind("ip", 10), KeyKind("phone", 30)),
        (ProximityTest("amount", distance=2, points=5),),
    )
    gateway_keys = spark.range(11).selectExpr(
        "id AS member_id", "'ip' AS dimension", "'g' AS key_value", "11L AS key_size"
    )
    keys = gateway_keys.union(
        spark.range(40).selectExpr("id", "'phone'", "string(id div 2)", "2L")
    )
    traits = spark.range(40).selectExpr("id AS member_id", "id div 2 * 10 AS amount")
    original_lookup = threshold_join.look_up_shared
    looked_up_ids = set()

    def lookup_spy(pairs, hubs):
        looked_up_ids.update(collect_distinct_values(pairs, "member_a"))
        return original_lookup(pairs, hubs)

    monkeypatch.setattr(threshold_join, "look_up_shared", lookup_spy)
    pairs = threshold_join.ThresholdJoin(
        HeldKeys(keys, scoring, tile_side=4), traits, min_total=35
    ).pairs()
    assert_rows_equal(
        pairs,
        [
            (n, n + 1, *((40, 5, 45) if n < 10 else (30, 5, 35)))
            for n in range(0, 40, 2)
        ],
    )
    assert looked_up_ids == set(range(0, 10, 2))
