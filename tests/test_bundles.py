"""Tests that bundled graphs give the same results as a full edge list while scaling linearly with member count."""

import random
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from ringlink.operators.graph_walks import page_rank, propagate_labels
from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.threshold_join import ThresholdJoin
from ringlink.operators.unlisted_links import contract_to_stars
from ringlink.sources.literals import literal_table
from tests.support import (
    assert_rows_equal,
    count_shuffled_rows,
    settings,
    reference_connected_components,
)
from tests.test_graphs import reference_label_propagation, reference_page_rank
from tests.test_pair_search import SCORING, RandomMemberDataset


class FarmDataset(RandomMemberDataset):
    """Random members plus device farms that share rare keys with those members and with each other."""

    def __init__(self, seed: int):
        super().__init__(seed)
        rng, ids = random.Random(seed), count(1000)
        farms = [
            ("twins", lambda i: (0, 0, 0.0)),
            ("twins", lambda i: (5 + i % 2, 3, 2.5 + i / 100)),
            (
                "jittered",
                lambda i: (20 + i % 4, rng.choice([None, 1, 2]), rng.uniform(0, 2)),
            ),
            (
                "sliding",
                lambda i: (i // 3, 3 + i % 3, rng.choice([float("inf"), 1.0, 1.5])),
            ),
        ]
        for device, generate_features in farms:
            for i, member in zip(range(45), ids):
                rare_keys = {
                    (kind, f"rare {rng.randrange(60)}")
                    for kind in ("house", "name")
                    if rng.random() < 0.5
                }
                self.keys[member] = {
                    ("device", device),
                    ("town", str(1 + i % 2)),
                    *rare_keys,
                }
                self.traits[member] = generate_features(i)


def get_components_with_degrees(edges):
    degrees = Counter(member for edge in edges for member in edge)
    return [
        (member, label, degrees[member])
        for member, label in reference_connected_components(edges).items()
    ]


@pytest.fixture
def written(monkeypatch):
    """Record the paths of the intermediate Parquet tables written during a test."""
    paths, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or write_parquet(writer, path),
    )
    return paths


@pytest.mark.parametrize(
    ("seed", "tile_side", "min_bonus", "totals"),
    [(1, 24, 6, (56, 71, 86)), (2, 8, 0, (46,))],
)
def test_components_degrees_and_counts_match_brute_force_at_every_threshold(
    spark, seed, tile_side, min_bonus, totals
):
    dataset = FarmDataset(seed)
    graph = ThresholdJoin(
        *dataset.tables(spark, tile_side), totals[0], min_bonus
    ).graph(totals[1:])
    for threshold in totals:
        pairs, subgraph = list(
            dataset.scored_pairs(threshold, min_bonus)
        ), graph.at_least(threshold)
        assert 0 < subgraph.edges.count() < len(pairs) / 2
        assert_rows_equal(
            subgraph.components(),
            get_components_with_degrees([pair[:2] for pair in pairs]),
        )
        assert_rows_equal(
            subgraph.count_by_base_points(),
            Counter(base_points for _, _, base_points, _, _ in pairs).items(),
        )
    with pytest.raises(ValueError, match="was searched for"):
        graph.at_least(totals[0] + 1)


def test_bundled_page_rank_and_label_propagation_match_full_edge_list(spark):
    dataset = FarmDataset(seed=3)
    graph = ThresholdJoin(*dataset.tables(spark, tile_side=24), min_total=56).graph()
    edges = [pair[:2] for pair in dataset.scored_pairs(min_total=56)]
    assert 0 < graph.edges.count() < len(edges) / 2
    assert_rows_equal(
        page_rank(graph.edges, graph.bundles, tolerance=0.05),
        reference_page_rank(edges, tolerance=0.05)[0],
    )
    assert_rows_equal(
        propagate_labels(graph.edges, graph.bundles, steps=2),
        reference_label_propagation(edges, steps=2),
    )


@pytest.mark.parametrize(
    ("joined", "spent", "degree"),
    [
        ("0", "0", "{n} - 1"),
        ("id % 5", "id / 1e5", "{n} - 1"),
        ("id % 2 * 5", "id % 2 * 2.7 + id / 1e5", "{n} div 2 - 1"),
        (
            "id * 8 div {n}",
            "0",
            "{n} div 8 * least(8, 5 + id * 8 div {n}, 12 - id * 8 div {n}) - 1",
        ),
    ],
    ids=["identical", "jittered", "two that just miss", "sliding"],
)
def test_written_rows_scale_linearly_with_farm_size_and_degrees_stay_exact(
    spark, written, joined, spent, degree
):
    def verify_and_count_written_rows(num_members):
        written.clear()
        farm_df = spark.range(num_members).selectExpr(
            "id", "id AS member_id", f"{degree.format(n=num_members)} AS degree"
        )
        keys_df = farm_df.selectExpr(
            "member_id",
            "'device' AS dimension",
            "'one' AS key_value",
            f"{num_members}L AS key_size",
        )
        features_df = farm_df.selectExpr(
            "*",
            f"{joined.format(n=num_members)} AS joined",
            "0 AS delay",
            f"{spent} AS spent",
        )
        graph = ThresholdJoin(
            HeldKeys(keys_df, SCORING), features_df, min_total=71
        ).graph()
        degrees = [(row.member_id, row.degree) for row in farm_df.collect()]
        assert_rows_equal(graph.components().drop("component_id"), degrees)
        assert_rows_equal(
            graph.count_by_base_points(),
            [(40, sum(member_degree for _, member_degree in degrees) // 2)],
        )
        return spark.read.schema("member_id bigint").parquet(*written).count()

    small_row_count = verify_and_count_written_rows(4000)
    large_row_count = verify_and_count_written_rows(8000)
    assert large_row_count < min(2.1 * small_row_count, 25 * 8000)


def test_edges_are_not_shuffled_when_farm_is_too_irregular_to_bundle(spark):
    farm_df = spark.range(3000).selectExpr("id", "id AS member_id")
    ids = np.arange(3000)
    keys_df = farm_df.selectExpr(
        "member_id", "'device' AS dimension", "'one' AS key_value", "3000L AS key_size"
    )
    features_df = farm_df.selectExpr(
        "member_id", "id % 11 AS joined", "0 AS delay", "id % 13 / 2 AS spent"
    )
    threshold_join = ThresholdJoin(
        HeldKeys(keys_df, SCORING), features_df, min_total=71
    )
    graphs = []
    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: (
            graphs.append(threshold_join.graph()),
            graphs[0].components(),
            graphs[0].edges,
        ),
    )

    joined_diff, spent_diff = (
        np.abs(np.subtract.outer(values, values)) for values in (ids % 11, ids % 13 / 2)
    )
    degrees = ((joined_diff < 5) & (spent_diff < 2.5)).sum(axis=1) - 1
    assert_rows_equal(
        graphs[0].components(),
        [(member, 0, degree) for member, degree in enumerate(degrees.tolist())],
    )
    assert shuffled_row_count < graphs[0].edges.count() / 4


def test_irregular_farm_writes_scale_near_linearly_and_results_stay_exact_at_every_threshold(
    spark, written
):
    def verify_and_count_rows_and_edges(num_members):
        written.clear()
        farm_df = spark.range(num_members).selectExpr("id", "id AS member_id")
        ids = np.arange(num_members)
        keys_df = farm_df.selectExpr(
            "member_id",
            "'device' AS dimension",
            "'one' AS key_value",
            f"{num_members}L AS key_size",
        )
        features_df = farm_df.selectExpr(
            "member_id", "id % 11 AS joined", "0 AS delay", "id % 13 / 2 AS spent"
        )
        graph = ThresholdJoin(
            HeldKeys(keys_df, SCORING), features_df, min_total=61
        ).graph([71])

        feature_values = {"joined": ids % 11, "delay": ids * 0, "spent": ids % 13 / 2}
        points = np.full((num_members, num_members), 40, np.int16)
        for test in SCORING.tests:
            feature = feature_values[test.column].astype(np.float32)
            points[
                np.abs(np.subtract.outer(feature, feature)) < test.distance
            ] += test.points
        for threshold in (71, 61):
            degrees = ((points >= threshold).sum(axis=1) - 1).tolist()
            assert_rows_equal(
                graph.at_least(threshold).components(),
                [(member, 0, degree) for member, degree in enumerate(degrees)],
            )
            assert_rows_equal(
                graph.at_least(threshold).count_by_base_points(),
                [(40, sum(degrees) // 2)],
            )
        return (
            spark.read.schema("member_id bigint").parquet(*written).count(),
            graph.edges.count(),
        )

    (small_row_count, _), (large_row_count, edge_count) = (
        verify_and_count_rows_and_edges(2000),
        verify_and_count_rows_and_edges(4000),
    )
    assert large_row_count < min(2.3 * small_row_count, edge_count / 5)


@pytest.mark.parametrize("rows_held", [1, 700, 100_000])
def test_star_contraction_preserves_components_and_degrees_for_any_buffer_size(
    spark, rows_held
):
    rng = random.Random(5)
    members = [*range(-100, 100), 2**63 - 1, -(2**63) + 1]
    pairs = {tuple(sorted(rng.sample(members, 2))) for _ in range(2500)}
    edges = [(*pair, rng.randrange(100)) for pair in sorted(pairs)]
    edges_df = literal_table(
        spark, edges, "member_a bigint, member_b bigint, total_points int"
    ).repartition(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        star_edges = contract_to_stars(edges_df, [0, 95, 100], rows_held).collect()
        assert contract_to_stars(
            edges_df.where("total_points > 100"), [0], rows_held
        ).isEmpty()
    for threshold in (0, 95, 100):
        threshold_edges, degrees = [
            star_edge for star_edge in star_edges if star_edge.min_total == threshold
        ], Counter()
        for star_edge in threshold_edges:
            degrees[star_edge.member_id] += star_edge.degree
        labels = reference_connected_components(
            (star_edge.member_id, star_edge.centre) for star_edge in threshold_edges
        )
        expected = get_components_with_degrees(
            [edge[:2] for edge in edges if edge[2] >= threshold]
        )
        assert sorted(
            (member, label, degrees[member]) for member, label in labels.items()
        ) == sorted(expected)
