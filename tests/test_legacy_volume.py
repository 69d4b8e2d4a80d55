"""Test that legacy scoring shuffles only the rows of ring members."""

import pytest

from ringlink.plans.legacy_scoring import LegacyScoring
from tests.support import count_shuffled_rows, settings


@pytest.mark.parametrize(
    "result", ["base_rows", "raw_coupon", "raw_money", "raw_register"]
)
def test_non_ring_members_are_not_shuffled(spark, result):
    time_exprs = (
        f"timestamp_seconds(id) AS {name}"
        for name in ("register_time", "sale_time", "acquire_time")
    )
    other_exprs = (
        "string(id) AS device_id",
        "string(id) AS mobile",
        "true AS is_valid",
        "2D AS need_money",
    )
    all_members = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS member_id", *time_exprs, *other_exprs, "1D AS ticket_money"
    )
    rings = spark.range(10).selectExpr(
        "0L AS ring_id", "10L AS ring_size", "id AS member_id"
    )
    scoring = LegacyScoring(rings, all_members, all_members, all_members, all_members)
    rows = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                spark, lambda: rows.extend(getattr(scoring, result)().collect())
            )
            < 1000
        )
    assert len(rows) == (10 if result == "base_rows" else 1)
