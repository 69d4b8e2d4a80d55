"""Repeated (member, key) rows are deduplicated without an extra shuffle."""

import pytest

from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS, filter_shared_key_rows
from ringlink.plans.similarity import similarity_keys
from tests.support import assert_rows_equal, create_identity_df, count_shuffled_rows


@pytest.mark.parametrize("hot_rows", [10, HOT_KEY_MIN_ROWS])
def test_deduplicates_per_member_but_aggregates_all_rows(spark, hot_rows):
    df = spark.range(36).selectExpr(
        "id % 3 AS member_id", "if(id < 30, 0, id % 3 div 2 + 1) AS key"
    )
    result_df = filter_shared_key_rows(
        df, ["key"], {"uses": "count(*)"}, once_per_member=True, hot_rows=hot_rows
    )
    expected = [(member, 0, 3, 30) for member in range(3)] + [
        (member, 1, 2, 4) for member in range(2)
    ]
    assert_rows_equal(
        result_df.select("member_id", "key", "member_count", "uses"), expected
    )


def test_deduplicates_keys_and_counts_members_in_same_shuffle(spark):
    rows = [
        (n // 2, f"ip {n // 4}", None, f"name {n}", None, None, None)
        for n in range(200)
    ]
    profiles_df = spark.range(100).selectExpr(
        "id AS member_id", "string(NULL) AS mobile"
    )
    keys_df = similarity_keys(create_identity_df(spark, rows), profiles_df)
    key_rows = []
    assert count_shuffled_rows(
        spark, lambda: key_rows.extend(keys_df.collect())
    ) <= len(rows)
    assert sorted((row.member_id, row.key_size) for row in key_rows) == [
        (member, 2) for member in range(100)
    ]
