"""The bitmap prefilter drops most non-matching rows before the shuffle and has no false negatives."""

from datetime import date

import pytest

from ringlink.operators import joins
from ringlink.operators.joins import bitmap_prefilter
from ringlink.plans.features import is_active_sql
from ringlink.plans.snapshot import Snapshot
from tests.support import count_shuffled_rows, collect_distinct_values


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_prefilter_keeps_all_matching_rows_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(-500, 500).selectExpr(
        "id AS n", "id div 2 AS k", "if(id % 4 = 0, NULL, 'x') AS text"
    )
    keys_df = df.where("k % 10 = 0").selectExpr("int(k) AS k", "text")
    retained_ids = [
        row.n for row in bitmap_prefilter(df, keys_df, "k", "text").collect()
    ]
    assert len(retained_ids) == len(set(retained_ids))
    assert set(retained_ids) >= collect_distinct_values(df.where("k % 10 = 0"), "n")


def test_prefilter_drops_non_matching_rows_without_shuffling_them(spark):
    filtered_df = bitmap_prefilter(spark.range(5000), spark.range(0, 5000, 100), "id")
    assert count_shuffled_rows(spark, filtered_df.collect) <= 50
    assert collect_distinct_values(filtered_df, "id") == set(range(0, 5000, 100))


def test_behaviour_sources_are_prefiltered_to_active_members(spark, data_dir):
    snapshot = Snapshot.open(spark, data_dir)
    start = date(2018, 4, 1)
    members_df, _ = snapshot.behaviour_sources(start)
    active_ids = collect_distinct_values(
        snapshot.identities.where(is_active_sql(start)), "member_id"
    )
    known_ids = collect_distinct_values(snapshot.members, "member_id")
    retained_ids = collect_distinct_values(members_df, "member_id")
    assert retained_ids >= known_ids & active_ids
    assert len(retained_ids - active_ids) < len(known_ids - active_ids) / 100
