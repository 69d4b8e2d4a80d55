"""Test the pair operators against a brute-force comparison of all member pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ringlink.operators import bundled_graph, components, threshold_join, tiles
from ringlink.operators.held_keys import KEY_COLUMNS, HeldKeys
from ringlink.operators.hub_blocks import hub_blocks
from ringlink.operators.joins import with_group_size
from ringlink.operators.pair_census import (
    count_pairs,
    count_shared_keys,
    list_pairs,
    with_bonus_points,
)
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from ringlink.operators.threshold_join import ThresholdJoin
from ringlink.operators.tiles import TILE_SIDE
from ringlink.sources.literals import literal_table
from tests.support import (
    assert_rows_equal,
    reference_connected_components,
    collect_distinct_values,
)

SCORING = PairScoring(
    kinds=(
        KeyKind("device", 40),
        KeyKind("town", 15, "place"),
        KeyKind("house", 25, "place"),
        KeyKind("name", 5),
    ),
    tests=(
        ProximityTest("joined", 5, 15),
        ProximityTest("delay", 3, 10, ceiling=4),
        ProximityTest("spent", 2.5, 6),
    ),
)
KEY_SCHEMA = "member_id bigint, dimension string, key_value string, key_size bigint"
FEATURE_SCHEMA = "member_id bigint, joined bigint, delay bigint, spent double"


class RandomMemberDataset:
    """Randomly generated members: most have a few keys, including some hub keys, and one has nearly every key."""

    def __init__(self, seed: int):
        rng = random.Random(seed)
        self.keys = {
            member: {
                (kind.name, str(int(rng.paretovariate(0.7)) % 30))
                for kind in SCORING.kinds
                for _ in range(rng.randrange(3) if member else 60)
            }
            for member in range(-5, 115)
        }
        edge_case_values = [None, float("nan"), float("inf"), -1e300, 1e300]
        self.traits = {
            member: (
                rng.choice([None, *range(-40, 40)]),
                rng.randrange(-2, 14),
                rng.choice([*edge_case_values, *(step / 2 for step in range(-12, 12))]),
            )
            for member in self.keys
        }

    def tables(self, spark, tile_side):
        key_sizes = Counter(
            key for member_keys in self.keys.values() for key in member_keys
        )
        key_rows = [
            (member, *key, key_sizes[key])
            for member, member_keys in self.keys.items()
            for key in member_keys
        ]
        feature_rows = [(member, *values) for member, values in self.traits.items()]
        return HeldKeys(
            literal_table(spark, key_rows, KEY_SCHEMA), SCORING, tile_side
        ), literal_table(spark, feature_rows, FEATURE_SCHEMA)

    def scored_pairs(self, min_total=0, min_bonus=0, min_base=1):
        for a, b in combinations(self.keys, 2):
            shared_kinds = {kind for kind, _ in self.keys[a] & self.keys[b]}
            group_points = defaultdict(int)
            for kind in SCORING.kinds:
                if kind.name in shared_kinds:
                    group_points[kind.group or kind.name] = max(
                        group_points[kind.group or kind.name], kind.points
                    )
            bonus = sum(
                test.points
                for test, x, y in zip(SCORING.tests, self.traits[a], self.traits[b])
                if None not in (x, y)
                and abs(x - y) < test.distance
                and min(x, y) <= (test.ceiling or min(x, y))
            )
            base = sum(group_points.values())
            if base >= min_base and bonus >= min_bonus and base + bonus >= min_total:
                yield a, b, base, bonus, base + bonus


@pytest.mark.parametrize(
    ("seed", "tile_side", "min_total", "min_bonus"),
    [
        (1, TILE_SIDE, 46, 6),
        (2, 6, 46, 6),
        (3, 6, 55, 0),
        (4, 1, 36, 16),
        (5, 20, 71, 1),
    ],
)
def test_threshold_join_finds_exactly_the_qualifying_pairs(
    spark, seed, tile_side, min_total, min_bonus
):
    dataset = RandomMemberDataset(seed)
    expected = list(dataset.scored_pairs(min_total, min_bonus))
    assert expected
    assert_rows_equal(
        ThresholdJoin(*dataset.tables(spark, tile_side), min_total, min_bonus).pairs(),
        expected,
    )


@pytest.mark.parametrize(("seed", "min_total", "min_degree"), [(6, 46, 6), (7, 66, 2)])
def test_components_from_edge_subset_match_full_graph(
    spark, seed, min_total, min_degree
):
    dataset = RandomMemberDataset(seed)
    edges = [pair[:2] for pair in dataset.scored_pairs(min_total)]
    degrees = Counter(member for edge in edges for member in edge)
    assert_rows_equal(
        ThresholdJoin(*dataset.tables(spark, tile_side=4), min_total).components(
            min_degree
        ),
        [
            (member, label, degrees[member] >= min_degree)
            for member, label in reference_connected_components(edges).items()
        ],
    )


def test_detects_farm_of_identical_accounts_without_enumerating_pairs(
    spark, monkeypatch
):
    accounts_df, edge_counts = spark.range(4000), []
    original_components = components.connected_components
    monkeypatch.setattr(
        bundled_graph,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or original_components(edges),
    )
    keys_df = accounts_df.selectExpr(
        "id AS member_id",
        "'device' AS dimension",
        "'one' AS key_value",
        "4000L AS key_size",
    )
    features_df = accounts_df.selectExpr(
        "id AS member_id", "0 AS joined", "0 AS delay", "0 AS spent"
    )
    result_df = ThresholdJoin(
        HeldKeys(keys_df, SCORING), features_df, min_total=50
    ).components(min_degree=6)
    assert_rows_equal(
        result_df.groupBy("component_id", "has_min_degree").count(), [(0, True, 4000)]
    )
    assert max(edge_counts) < 4000 * 64


def search_farms(spark, monkeypatch, num_members, num_farms, device_expr, spent_expr):
    """Verify the components of account farms sharing a town and registration time; return comparison and edge counts."""
    comparison_counts, edge_counts = [], []
    original_join = tiles.tiled_join
    original_components = components.connected_components

    def counting_join(left, right, *args):
        block_sizes_df = (
            left.groupBy("block")
            .count()
            .toDF("block", "rows")
            .join(right.groupBy("block").count(), "block")
        )
        comparison_counts.append(
            block_sizes_df.selectExpr("sum(rows * count)").first()[0] or 0
        )
        return original_join(left, right, *args)

    monkeypatch.setattr(threshold_join, "tiled_join", counting_join)
    monkeypatch.setattr(
        bundled_graph,
        "connected_components",
        lambda e: edge_counts.append(e.count()) or original_components(e),
    )
    accounts_df = spark.range(num_members).selectExpr(
        "id AS member_id", f"id % {num_farms} AS farm"
    )
    keys_expr = f"stack(2, 'device', string({device_expr}), 'town', 'one') AS (dimension, key_value)"
    keys_df = with_group_size(
        accounts_df.selectExpr("member_id", keys_expr),
        ["dimension", "key_value"],
        "key_size",
    )
    features_df = accounts_df.selectExpr(
        "member_id", "0 AS joined", "0 AS delay", f"{spent_expr} AS spent"
    )
    min_total = 50 if device_expr == "farm" else 86
    result_df = ThresholdJoin(
        HeldKeys(keys_df, SCORING, tile_side=64), features_df, min_total
    ).components(min_degree=6)
    assert_rows_equal(
        result_df, [(member, member % num_farms, True) for member in range(num_members)]
    )
    return sum(comparison_counts), max(edge_counts)


@pytest.mark.parametrize(
    ("farms", "device", "spent"),
    [
        (2, "farm", "0"),
        (10, "farm", "0"),
        (2, "0", "farm * 100"),
        (2, "0", "farm * 2.6 + member_id / 1e5"),
    ],
    ids=["two devices", "ten devices", "far apart", "just missing each other"],
)
def test_cost_scales_roughly_linearly_for_multiple_farms_in_one_block(
    spark, monkeypatch, farms, device, spent
):
    small_costs, large_costs = (
        search_farms(spark, monkeypatch, num_members, farms, device, spent)
        for num_members in (3000, 6000)
    )
    assert all(
        large_cost < 2.7 * small_cost
        for small_cost, large_cost in zip(small_costs, large_costs)
    )


def test_hub_with_shared_feature_values_is_split_further_without_losing_pairs(spark):
    members_df = spark.range(6000).selectExpr(
        "id AS member_id", "0D AS joined", "0D AS delay", "id div 2 * 9D AS spent"
    )
    blocks_df = hub_blocks(
        members_df.selectExpr("member_id", "1L AS hub", "31 AS needed"),
        members_df,
        SCORING,
        TILE_SIDE,
    )
    assert max(collect_distinct_values(blocks_df, "block_size")) == 2

    keys_df = members_df.selectExpr(
        "member_id", "'town' AS dimension", "'one' AS key_value", "6000L AS key_size"
    )
    result_df = ThresholdJoin(
        HeldKeys(keys_df, SCORING), members_df, min_total=46
    ).pairs()
    assert_rows_equal(result_df, [(a, a + 1, 15, 31, 46) for a in range(0, 6000, 2)])


@pytest.mark.parametrize("tile_side", [6, TILE_SIDE])
def test_list_pairs_and_count_pairs_match_brute_force(spark, tile_side):
    dataset = RandomMemberDataset(seed=8)
    keys, features_df = dataset.tables(spark, tile_side)
    expected = list(dataset.scored_pairs(min_base=15))
    assert_rows_equal(
        with_bonus_points(list_pairs(keys, min_points=15), features_df, SCORING),
        expected,
    )
    assert_rows_equal(
        count_pairs(keys, 15, max_counted_hubs=4),
        Counter(base for _, _, base, _, _ in expected).items(),
    )


@pytest.mark.parametrize("tile_side", [6, TILE_SIDE])
def test_shared_keys_are_counted_for_every_pair(spark, tile_side):
    dataset = RandomMemberDataset(seed=9)
    keys, _ = dataset.tables(spark, tile_side)
    overlaps = (
        (a, b, len(dataset.keys[a] & dataset.keys[b]))
        for a, b in combinations(dataset.keys, 2)
    )
    assert_rows_equal(
        count_shared_keys(keys.rows, KEY_COLUMNS, "shared", tile_side),
        [row for row in overlaps if row[2]],
    )
