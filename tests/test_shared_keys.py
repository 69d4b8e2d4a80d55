"""Member counts per key are exact on both the hot-key and regular paths; the regular path shuffles each row once."""

from collections import defaultdict
from datetime import date

import pytest

from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS, filter_shared_key_rows
from ringlink.plans import features
from ringlink.plans.identities import DIMENSIONS, PLAIN_DIMENSIONS
from ringlink.sources.literals import literal_table
from tests.support import assert_rows_equal, create_identity_df, count_shuffled_rows


@pytest.mark.parametrize("hot_rows", [HOT_KEY_MIN_ROWS, 4, 1])
def test_counts_distinct_members_regardless_of_hot_key_threshold(spark, hot_rows):
    shared_rows = [
        ("hub", 1, 7),
        ("hub", 1, 7),
        ("hub", 2, 9),
        ("hub", 3, None),
        ("pair", 1, 2),
        ("pair", 4, 1),
    ]
    unshared_rows = [("own", 5, n) for n in range(6)] + [("single", 6, 0)]
    df = literal_table(
        spark, shared_rows + unshared_rows, "key string, member_id bigint, n int"
    )
    result_df = filter_shared_key_rows(
        df, ["key"], {"top": "max(n)"}, hot_rows=hot_rows
    )
    assert_rows_equal(
        result_df,
        [(*row, *{"hub": (3, 9), "pair": (2, 2)}[row[0]]) for row in shared_rows],
    )


@pytest.mark.parametrize("hot_rows", [HOT_KEY_MIN_ROWS, 3])
def test_key_counts_match_brute_force_when_key_part_contains_separator(spark, hot_rows):
    # Synthetic data. Members 1 and 2 share the composite key a|b|c but none of its parts.
    rows = [
        (1, "a|b", "d1", "c", "p1", "x 1", "x"),
        (2, "a", "d2", "b|c", "p1", "x 2", "x"),
        (2, "a", "d2", "b|c", "p2", "x 2", "x"),
        (3, "a", "d2", "n", "p2", "x 3", "x"),
        (4, None, "d2", "n", "p4", "4", None),
    ]

    def build_key(row, dimension):
        columns = dict(
            zip(("ip", "device", "name", "phone", "address", "street"), row[1:])
        )
        parts = [columns[part] for part in dimension.split("_")]
        return None if None in parts else (dimension, "|".join(parts))

    members_by_key = defaultdict(set)
    for row in rows:
        for dimension in DIMENSIONS:
            members_by_key[build_key(row, dimension)].add(row[0])
    assert members_by_key["ip_name", "a|b|c"] == {1, 2}

    identities_df = create_identity_df(spark, rows)
    shared_counts = features.materialise_shared_counts(identities_df, hot_rows)
    result_df = features.with_key_counts(identities_df, shared_counts, date(2018, 1, 1))
    expected_counts = [
        [
            len(members_by_key[build_key(row, name) or build_key(row, "device")])
            for name in DIMENSIONS
        ]
        for row in rows
    ]
    assert_rows_equal(
        result_df,
        [(*row, *row_counts) for row, row_counts in zip(rows, expected_counts)],
    )


def test_key_counting_shuffles_each_identity_once_per_plain_dimension(spark):
    identities_df = create_identity_df(spark, [(n, *[f"v{n}"] * 6) for n in range(200)])

    def collect_key_counts():
        shared_counts = features.materialise_shared_counts(identities_df)
        return features.with_key_counts(
            identities_df, shared_counts, date(2018, 1, 1)
        ).collect()

    assert count_shuffled_rows(spark, collect_key_counts) <= 200 * (
        len(PLAIN_DIMENSIONS) + 2
    )
