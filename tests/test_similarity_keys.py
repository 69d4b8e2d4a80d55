"""The legacy similarity model keeps only the keys that can affect a pair's score."""

import random
from itertools import combinations, product

import pytest

from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS
from ringlink.plans.similarity import (
    EQUAL_VALUE_POINTS,
    SIMILARITY_SCORING,
    similarity_keys,
)
from ringlink.sources.literals import literal_table
from tests.support import create_identity_df, rows_of

KINDS = {kind.name: kind for kind in SIMILARITY_SCORING.kinds}
COLUMNS = (
    "member_id",
    "ip",
    "device_id",
    "recept_name",
    "recept_phone",
    "recept_address_detail",
    "street",
)


def test_members_sharing_device_and_receiver_get_two_short_keys(spark):
    identities_df = create_identity_df(
        spark,
        [
            (n, "ip", "device", "name", "phone", "long" * 500 + " 1", "long")
            for n in range(5)
        ],
    )
    profiles_df = literal_table(
        spark, [(n, f"own{n}") for n in range(5)], "member_id bigint, mobile string"
    )
    key_rows = rows_of(
        similarity_keys(identities_df, profiles_df),
        "member_id",
        "dimension",
        "key_value",
        "key_size",
    )
    assert sorted(
        (member, KINDS[kind].points, size) for member, kind, _, size in key_rows
    ) == [(member, points, 5) for member in range(5) for points in (25, 35)]
    assert max(len(value) for _, _, value, _ in key_rows) < 20


@pytest.mark.parametrize("hot_rows", [HOT_KEY_MIN_ROWS, 8])
def test_key_scores_match_best_row_pair_for_each_member_pair(spark, hot_rows):
    choice = random.Random(5).choice
    addresses = [("a 1", "a"), ("a 2", "a"), ("b 1", "b"), ("7", None), (None, None)]
    rows = [
        (
            choice(range(25)),
            *(choice([*"wxyz", None]) for _ in range(4)),
            *choice(addresses),
        )
        for _ in range(45)
    ]
    mobiles = [
        (member, choice([*"mnopqr", None]))
        for member in sorted({row[0] for row in rows})
    ]
    records = [
        dict(zip(COLUMNS, row)) | {"mobile": dict(mobiles)[row[0]]} for row in rows
    ]

    profiles_df = literal_table(spark, mobiles, "member_id bigint, mobile string")
    keys_df = similarity_keys(create_identity_df(spark, rows), profiles_df, hot_rows)
    key_rows = rows_of(keys_df, "member_id", "dimension", "key_value")
    for pair, (group, weights) in product(
        combinations(dict(mobiles), 2), EQUAL_VALUE_POINTS.items()
    ):
        row_pairs = product(
            *([row for row in records if row["member_id"] == member] for member in pair)
        )
        best_score = max(
            sum(
                weight
                for name, weight in weights.items()
                if a[name] and a[name] == b[name]
            )
            for a, b in row_pairs
        )
        keys_a, keys_b = (
            {row[1:] for row in key_rows if row[0] == member} for member in pair
        )
        assert (
            max(
                (
                    KINDS[kind].points
                    for kind, _ in keys_a & keys_b
                    if KINDS[kind].group == group
                ),
                default=0,
            )
            == best_score
        )
