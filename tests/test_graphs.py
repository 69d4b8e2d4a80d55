"""Compare graph algorithms with Python references, using small per-task limits to force the distributed paths."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ringlink.operators import graph_walks
from ringlink.operators.components import EDGES_PER_TASK, connected_components
from ringlink.operators.graph_walks import ARCS_PER_TASK, page_rank, propagate_labels
from ringlink.sources.literals import literal_table
from tests.support import assert_rows_equal, settings, reference_connected_components

EDGE_SCHEMA = "member_a bigint, member_b bigint"


def generate_random_edges(
    vertices: range, count: int, seed: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return list({tuple(sorted(rng.sample(vertices, 2))) for _ in range(count)})


def build_adjacency_list(edges):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    return neighbours


def reference_page_rank(edges, tolerance):
    """Return (vertex, rank, degree) rows and the number of iterations needed to converge."""
    neighbours = build_adjacency_list(edges)
    ranks, max_delta, steps = dict.fromkeys(neighbours, 1.0), float("inf"), 0
    while max_delta > tolerance:
        new_ranks = {
            v: 0.15 + 0.85 * sum(ranks[n] / len(neighbours[n]) for n in neighbours[v])
            for v in ranks
        }
        ranks, max_delta, steps = (
            new_ranks,
            max(abs(new_ranks[v] - ranks[v]) for v in ranks),
            steps + 1,
        )
    return [
        (vertex, rank, len(neighbours[vertex])) for vertex, rank in ranks.items()
    ], steps


def reference_label_propagation(edges, steps):
    neighbours = build_adjacency_list(edges)
    labels = {vertex: vertex for vertex in neighbours}
    for _ in range(steps):
        votes = {v: Counter(labels[n] for n in [v, *neighbours[v]]) for v in labels}
        labels = {
            v: min((-count, label) for label, count in votes[v].items())[1]
            for v in labels
        }
    return labels.items()


@pytest.mark.parametrize("edges_per_task", [60, EDGES_PER_TASK])
def test_connected_components_of_chain_star_and_random_graph(spark, edges_per_task):
    chain = [(n, n + 1) for n in range(200)]
    star = [(n, 2000) for n in range(1000, 1200)]
    corner_cases = [(-(2**63), 2**63 - 1), (9000, 9000), (9001, 9002), (9002, 9001)]
    edges = (
        chain
        + star
        + corner_cases
        + generate_random_edges(range(3000, 3300), 200, seed=1)
    )
    random.Random(2).shuffle(edges)
    degrees = Counter(vertex for edge in edges for vertex in edge)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = connected_components(
            literal_table(spark, edges, EDGE_SCHEMA), edges_per_task
        )
    assert_rows_equal(
        actual,
        [
            (vertex, label, degrees[vertex])
            for vertex, label in reference_connected_components(edges).items()
        ],
    )


def test_empty_graph_has_no_components_ranks_or_labels(spark):
    edges = literal_table(spark, [], EDGE_SCHEMA)
    assert connected_components(edges).isEmpty()
    assert page_rank(edges).isEmpty()
    assert propagate_labels(edges, steps=2).isEmpty()


@pytest.mark.parametrize(
    ("tolerance", "expected_steps", "arcs_per_task"),
    [(1.5, 2, 50), (0.001, 47, ARCS_PER_TASK)],
)
def test_page_rank_stops_all_components_at_same_iteration(
    spark, tolerance, expected_steps, arcs_per_task
):
    slow_converging_star = [(100, 101), (100, 102), (100, 103)]
    edges = (
        generate_random_edges(range(25), 70, seed=4)
        + slow_converging_star
        + [(n, n + 1) for n in range(200, 240, 2)]
    )
    expected, steps = reference_page_rank(edges, tolerance)
    assert steps == expected_steps
    ranks = page_rank(
        literal_table(spark, edges, EDGE_SCHEMA),
        tolerance=tolerance,
        arcs_per_task=arcs_per_task,
    )
    assert_rows_equal(ranks, expected)


@pytest.mark.parametrize("spokes", [0, 300], ids=["without a hub", "with a hub"])
def test_page_rank_buckets_arcs_once_without_skew_or_reshuffling(
    spark, monkeypatch, spokes
):
    plans = []
    tables = []
    original_materialise = graph_walks.materialise
    original_bucketed = graph_walks.materialise_bucketed

    def materialise_spy(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialise(df, **options)

    monkeypatch.setattr(graph_walks, "materialise", materialise_spy)
    monkeypatch.setattr(
        graph_walks,
        "materialise_bucketed",
        lambda *args: tables.append(original_bucketed(*args)) or tables[-1],
    )
    edges = generate_random_edges(range(300), 400, seed=6) + [
        (n, 1000) for n in range(spokes)
    ]
    expected, steps = reference_page_rank(edges, tolerance=0.05)
    assert_rows_equal(
        page_rank(
            literal_table(spark, edges, EDGE_SCHEMA), tolerance=0.05, arcs_per_task=250
        ),
        expected,
    )

    (arcs,) = tables
    assert (
        arcs.groupBy("_metadata.file_name").count().agg({"count": "max"}).first()[0]
        < 1.6 * 250
    )
    scans = re.findall(
        r"ShuffledHashJoin \[source((?:.*\n)+?.*FileScan.*)", "\n".join(plans)
    )
    assert len(scans) >= steps > 8
    assert all("Bucketed: true" in scan and "Exchange" not in scan for scan in scans)
    assert not spark.catalog.listTables()


def test_label_propagation_is_synchronous_and_breaks_ties_by_smallest_label(spark):
    edges = generate_random_edges(range(60), 90, seed=5)
    assert_rows_equal(
        propagate_labels(literal_table(spark, edges, EDGE_SCHEMA), steps=3),
        reference_label_propagation(edges, steps=3),
    )
