"""Tests for predicate pushdown and column pruning in Parquet scans of the large tables."""

import re
from datetime import date

import pytest

from ringlink.functions.parsing import in_date_range, parse_timestamp
from ringlink.queries.catalogue import NAMED_QUERIES
from ringlink.sources.literals import literal_table
from tests.support import settings, collect_distinct_values


def find_file_scans(spark, df, table):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("latest_tracked_devices", "tracking_events", "EqualTo(event_id,76)"),
        ("order_devices", "order_snap", "GreaterThanOrEqual(sale_time,2018-01-01)"),
        (
            "modelled_by_register_year",
            "order_snap",
            "GreaterThanOrEqual(sale_time,2018-03-18)",
        ),
        ("daily_order_details", "order_snap", "LessThan(sale_time,2018-04-18)"),
    ],
)
def test_filter_is_pushed_down(spark, shop_dir, name, table, pushed):
    (scan,) = find_file_scans(spark, NAMED_QUERIES[name](spark, shop_dir), table)
    assert pushed in scan


def test_cleaning_preserves_column_pruning(spark, shop_dir):
    (scan,) = find_file_scans(
        spark, NAMED_QUERIES["member_whitelist"](spark, shop_dir), "order_snap"
    )
    assert (
        re.search(r"ReadSchema: struct<(.*)>", scan)[1]
        == "member_id:bigint,recept_phone:string"
    )


def test_date_filter_on_strings_keeps_only_valid_timestamps_in_range(spark):
    included = {"2018-04-17 00:00:00", "2018-04-17 23:59:59.999"}
    excluded = {
        "2018-04-16 23:59:59.9",
        "2018-04-18 00:00:00",
        "2018-04-17",
        "2018-04-17 25:00:00",
        "n/a",
        None,
    }
    times_df = literal_table(spark, zip(included | excluded), "sold_text string")
    day = date(2018, 4, 17)
    filtered_df = times_df.withColumn("sold", parse_timestamp("sold_text")).where(
        in_date_range("sold", day, day)
    )
    assert collect_distinct_values(filtered_df, "sold_text") == included
