"""Daily runs that reuse the joined order history produce the same results as standalone runs."""

from collections import Counter
from datetime import date

import pytest

from ringlink.operators.ranking import latest_rows
from ringlink.plans import devices
from ringlink.plans.snapshot import Snapshot
from tests.support import get_executed_plan, count_shuffled_rows


def test_latest_rows_shuffles_once(spark):
    df = spark.range(300, numPartitions=1).selectExpr("id AS k", "'v' AS v", "1 AS t")
    assert count_shuffled_rows(spark, latest_rows(df, "k", "t").collect) <= 300


@pytest.mark.parametrize("night", [date(2018, 2, 10), date(2018, 4, 16)])
def test_shared_history_returns_same_devices_without_rejoining_orders(
    spark, data_dir, night
):
    snapshot = Snapshot.open(spark, data_dir)
    standalone = snapshot.until(night)
    shared = snapshot.for_many_nights().until(night)
    expected = Counter(
        devices.member_devices(
            standalone.tracked_devices, standalone.order_devices
        ).collect()
    )
    assert expected
    assert (
        Counter(standalone.member_devices.collect())
        == expected
        == Counter(shared.member_devices.collect())
    )
    assert "device_no" in get_executed_plan(standalone.member_devices)
    assert "device_no" not in get_executed_plan(shared.member_devices)
