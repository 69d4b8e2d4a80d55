"""Test rare-shingle candidate generation against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from ringlink.llm.rare_shingles import rare_shingle_nodes
from ringlink.sources.literals import literal_table

SHINGLE_SET_SCHEMA = "doc_id bigint, version bigint, component_id bigint, n_shingles bigint, shingles array<bigint>"


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_across_components_share_node_with_smaller_set_as_leader(
    spark, percent
):
    rng = random.Random(percent)
    shingle_sets = sorted(
        (set(rng.sample(range(12), rng.randrange(12))) for _ in range(200)), key=len
    )
    rows = [
        (doc_id, 0, doc_id // 2, len(shingles), list(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    nodes_by_doc = defaultdict(set)
    leader_nodes_by_doc = defaultdict(set)
    for row in rare_shingle_nodes(
        literal_table(spark, rows, SHINGLE_SET_SCHEMA), percent
    ).collect():
        nodes_by_doc[row.doc_id].add(row.node)
        if row.is_leader:
            leader_nodes_by_doc[row.doc_id].add(row.node)
    similar_pairs = [
        (a, b)
        for (a, a_shingles), (b, b_shingles) in combinations(enumerate(shingle_sets), 2)
        if a_shingles
        and a // 2 != b // 2
        and 100 * len(a_shingles & b_shingles) >= percent * len(a_shingles | b_shingles)
    ]
    assert similar_pairs and all(
        leader_nodes_by_doc[a] & nodes_by_doc[b] for a, b in similar_pairs
    )


def test_shared_template_and_merged_component_produce_no_nodes(spark):
    template_rows = [
        (doc_id, 0, doc_id, 20, [*range(17), *range(10 * doc_id, 10 * doc_id + 3)])
        for doc_id in range(10, 60)
    ]
    same_component_rows = [(doc_id, 0, 1, 2, [-1, -2]) for doc_id in (1, 2, 3)]
    assert rare_shingle_nodes(
        literal_table(spark, template_rows + same_component_rows, SHINGLE_SET_SCHEMA),
        80,
    ).isEmpty()
