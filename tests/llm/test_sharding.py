"""Tests for weighted shard assignment and minimal data movement after topology changes."""

from collections import Counter, defaultdict
from itertools import pairwise
from math import log

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from ringlink.llm import sharding
from ringlink.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_balanced_tree,
    shard_of,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
)


def build_site_topology(rack_weight=1.0, shard_weight=3.0):
    racks = Branch("a", (Shard(0), Shard(1, shard_weight)), rack_weight), Branch(
        "b", (Shard(2),)
    )
    return Branch(
        "site",
        (
            Branch("east", racks, weight=2),
            Branch("west", (Branch("a", (Shard(3), Shard(4))),)),
        ),
    )


def get_move_fractions(spark, old_tree, new_tree):
    move_counts_df = (
        spark.range(60_000)
        .groupBy(*(shard_of(col("id"), tree) for tree in (old_tree, new_tree)))
        .count()
    )
    return {(old, new): count / 60_000 for old, new, count in move_counts_df.collect()}


def test_distribution_follows_weights_and_rack_reweighting_moves_rows_within_region(
    spark,
):
    move_fractions = get_move_fractions(
        spark, build_site_topology(), build_site_topology(rack_weight=3)
    )
    expected_unmoved = {
        (0, 0): 1 / 12,
        (1, 1): 1 / 4,
        (2, 2): 1 / 6,
        (3, 3): 1 / 6,
        (4, 4): 1 / 6,
    }
    assert move_fractions == pytest.approx(
        {**expected_unmoved, (2, 0): 1 / 24, (2, 1): 1 / 8}, abs=0.006
    )


def reference_assign_shard(doc_id, node, path=""):
    def compute_rendezvous_score(child):
        name_hash = xxh64_intdigest(f"{path}/{node.name}/{child.name}", seed=42)
        key_hash = xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), seed=name_hash
        )
        return -log(((key_hash >> 11) + 1) / 2**53) / child.weight

    if isinstance(node, Shard):
        return node.number
    return reference_assign_shard(
        doc_id, min(node.children, key=compute_rendezvous_score), f"{path}/{node.name}"
    )


def get_expected_shares(node, share=1.0):
    if isinstance(node, Shard):
        return [share]
    total_weight = sum(child.weight for child in node.children)
    return [
        leaf_share
        for child in node.children
        for leaf_share in get_expected_shares(
            child, share * child.weight / total_weight
        )
    ]


def test_shard_assignment_matches_reference(spark):
    trees = build_site_topology(), build_balanced_tree(10)
    actual = (
        spark.range(-200, 200)
        .select("id", *(shard_of(col("id"), tree) for tree in trees))
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (n, *(reference_assign_shard(n, tree) for tree in trees))
        for n in range(-200, 200)
    ]


def test_balanced_tree_distributes_uniformly_for_any_shard_count(spark):
    assert all(
        get_expected_shares(build_balanced_tree(count))
        == pytest.approx([1 / count] * count)
        for count in range(1, 42)
    )
    assert get_move_fractions(
        spark, build_balanced_tree(5), build_balanced_tree(5)
    ) == pytest.approx({(n, n): 1 / 5 for n in range(5)}, abs=0.006)


def test_draining_shard_reassigns_rows_within_rack(spark):
    assert set(
        get_move_fractions(
            spark, build_site_topology(), build_site_topology(shard_weight=0)
        )
    ) == {(0, 0), (1, 0), (2, 2), (3, 3), (4, 4)}


@pytest.mark.parametrize("shards", [1, 2, 3, 40])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    move_fractions = get_move_fractions(
        spark,
        build_balanced_tree(shards),
        build_balanced_tree(shards).with_shard(Shard(shards)),
    )
    assert {new for old, new in move_fractions if new != old} == {shards}
    assert {old for old, _ in move_fractions} == set(range(shards))


@pytest.mark.parametrize("sizes", [{"lanes": 8}, {"lanes": 8, "lane_copies": 1}])
def test_slots_are_contiguous_and_independent_of_row_order(spark, sizes):
    rows = [
        *((doc_id, "text") for doc_id in range(500)),
        *[(7, "x" * 100_000)] * 40,
        *EDGE_CASE_ROWS,
    ]
    actual, actual_reversed = (
        assign_shards(
            create_documents_df(spark, input_rows), build_site_topology(), **sizes
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(actual) == Counter(actual_reversed)
    assert Counter(row[:2] for row in actual) == Counter(rows)
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_other_columns_pass_through(actual)
    assert assign_shards(
        create_documents_df(spark, []), build_site_topology()
    ).isEmpty()


def test_slot_assignment_spreads_skewed_key_across_lanes(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        sharding, "broadcast_if_small", lambda df: captured_dfs.append(df) or df
    )
    docs_df = spark.range(9000).selectExpr("if(id < 3000, 0, id) AS doc_id")
    slots = (
        assign_shards(docs_df, build_balanced_tree(1), lanes=64, lane_copies=100)
        .select("slot")
        .collect()
    )
    assert sorted(slot for (slot,) in slots) == list(range(9000))
    slot_offsets = sorted(row.slot for row in captured_dfs[-1].collect())
    assert max(stop - start for start, stop in pairwise([*slot_offsets, 9000])) < 200


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(300).selectExpr("id AS doc_id", "'stale' AS slot"),
        build_site_topology(),
        str(tmp_path / "shards"),
    )
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert slots_by_shard == [list(range(len(slots))) for slots in slots_by_shard]
    assert (len(slots_by_shard), sum(map(len, slots_by_shard))) == (5, 300)


@pytest.mark.parametrize(
    "children", [(), (Shard(0, 0),), (Shard(0), Shard(1, -1)), (Shard(0), Shard(0))]
)
def test_branch_rejects_invalid_children(children):
    with pytest.raises(ValueError, match="rack"):
        Branch("rack", children)
