"""Test that members without a hub key are excluded from the hub blocking joins."""

from ringlink.operators import threshold_join
from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from tests.support import assert_rows_equal, collect_distinct_values


def test_only_hub_member_profiles_are_passed_to_hub_blocks(spark, monkeypatch):
    scoring = PairScoring(
        (KeyKind("ip", 10),), (ProximityTest("amount", distance=2, points=5),)
    )
    key_exprs = (
        "if(id < 12, 'gateway', string(id div 2)) AS key_value",
        "if(id < 12, 12L, 2L) AS key_size",
    )
    keys = spark.range(40).selectExpr(
        "id AS member_id", "'ip' AS dimension", *key_exprs
    )
    traits = spark.range(40).selectExpr("id AS member_id", "id div 2 * 10 AS amount")
    original_hub_blocks = threshold_join.hub_blocks
    seen_member_ids = set()

    def hub_blocks_spy(hub_members, profiles, *args):
        seen_member_ids.update(collect_distinct_values(profiles, "member_id"))
        return original_hub_blocks(hub_members, profiles, *args)

    monkeypatch.setattr(threshold_join, "hub_blocks", hub_blocks_spy)
    pairs = threshold_join.ThresholdJoin(
        HeldKeys(keys, scoring, tile_side=4), traits, min_total=15
    ).pairs()
    assert_rows_equal(
        pairs, [(member, member + 1, 10, 5, 15) for member in range(0, 40, 2)]
    )
    assert seen_member_ids == set(range(12))
