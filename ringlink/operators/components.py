"""Connected components by iterative graph contraction.

Each task reduces a bounded subset of the edges to a star forest. While the edges span more than one task,
every vertex is contracted into one of its star centres, chosen by hash, and the algorithm recurses on the centres.
The random choice shrinks even a sorted chain by a constant factor per level (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). No step groups edges by vertex, so high-degree vertices
need no skew handling.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.joins import skew_join
from ringlink.sources.scratch import materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of undirected ``member_a``, ``member_b`` edges, which should be materialised.

    Returns ``member_id``, ``component_id`` (the smallest reachable id) and ``degree`` (the member's number of edge
    endpoints). No task holds more than about ``edges_per_task`` edges at a time.
    """
    return _components(edges.select("member_a", "member_b"), edges_per_task, level=0)


def _components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    num_tasks = edges.count() // edges_per_task + 1
    stars = materialise(_build_star_forests(edges.coalesce(num_tasks), edges_per_task))
    if num_tasks == 1:
        return stars

    groups = materialise(
        stars.groupBy("member_id").agg(
            expr(f"min_by(component_id, xxhash64(component_id, {level})) AS centre"),
            expr("sum(degree) AS degree"),
        )
    )
    centre_labels = _components(
        materialise(_edges_between_groups(stars, groups)), edges_per_task, level + 1
    )
    merged = skew_join(
        groups,
        centre_labels.selectExpr("member_id AS centre", "component_id"),
        "centre",
        "left",
    ).selectExpr("member_id", "coalesce(component_id, centre) AS centre", "degree")
    component_ids = merged.groupBy("centre").agg(expr("min(member_id) AS component_id"))
    return materialise(
        skew_join(merged, component_ids, "centre").select(
            "member_id", "component_id", "degree"
        )
    )


def _edges_between_groups(stars: DataFrame, groups: DataFrame) -> DataFrame:
    star_edges = stars.where("member_id <> component_id").select(
        "member_id", "component_id"
    )
    with_source_group = skew_join(
        star_edges, groups.selectExpr("member_id", "centre AS one"), "member_id"
    )
    group_edges = skew_join(
        with_source_group,
        groups.selectExpr("member_id AS component_id", "centre AS other"),
        "component_id",
    )
    return (
        group_edges.where("one <> other")
        .selectExpr("least(one, other) AS member_a", "greatest(one, other) AS member_b")
        .distinct()
    )


def make_root_finder() -> Callable[[np.ndarray, int], np.ndarray]:
    """Return an executor-side function that maps each vertex to the smallest vertex in its component.

    The function takes a two-row array of edge endpoints and the vertex count. It hooks roots to smaller neighbours
    and applies path compression. Like all executor-side code it is nested, so that it is pickled by value and
    executors do not need this package installed.
    """

    def find_roots(endpoints: np.ndarray, num_vertices: int) -> np.ndarray:
        parent = np.arange(num_vertices)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return parent

    return find_roots


def _build_star_forests(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Compute local connected components for each chunk of about ``edges_per_task`` edges."""
    find_roots = make_root_finder()

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ids, endpoint_indices, degree = np.unique(
            endpoints, return_inverse=True, return_counts=True
        )
        parent = find_roots(endpoint_indices.reshape(2, -1), len(ids))
        return pa.record_batch(
            {"member_id": ids, "component_id": ids[parent], "degree": degree}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_buffered_edges += len(batch)
            if num_buffered_edges >= edges_per_task:
                yield label_chunk(buffer)
                buffer, num_buffered_edges = [], 0
        if num_buffered_edges:
            yield label_chunk(buffer)

    return edges.mapInArrow(
        label_partition, "member_id bigint, component_id bigint, degree bigint"
    )
