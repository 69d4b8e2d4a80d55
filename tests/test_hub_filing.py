"""Test that both hub blocking paths agree and assign members only to blocks where they can earn the required bonus."""

from ringlink.operators.hub_blocks import hub_blocks
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS
from tests.support import rows_of, collect_distinct_values

SCORING = PairScoring(
    (KeyKind("ip", 10),),
    (ProximityTest("amount", 2, points=5), ProximityTest("delay", 2, points=5)),
)


def build_hub_blocks(spark, hub_size):
    traits = spark.range(40).selectExpr(
        "id AS member_id", "id div 2 * 10 AS amount", "if(id < 20, 1, NULL) AS delay"
    )
    hub_members = traits.selectExpr(
        "member_id", "1L AS hub", "10 AS needed", f"{hub_size}L AS hub_size"
    )
    return hub_blocks(hub_members, traits, SCORING, tile_side=64)


def test_member_missing_required_trait_is_excluded_from_blocks(spark):
    assert collect_distinct_values(build_hub_blocks(spark, 40), "member_id") == set(
        range(20)
    )


def test_hot_key_hub_produces_same_blocks_as_regular_hub(spark):
    assert rows_of(build_hub_blocks(spark, HOT_KEY_MIN_ROWS + 1)) == rows_of(
        build_hub_blocks(spark, 40)
    )
