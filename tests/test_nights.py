"""Tests for successive daily runs against pre-declared tables and for block list changes between runs."""

from datetime import date, datetime

import pytest

from ringlink import cli
from ringlink.jobs import daily, history
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import EARLIER_RUN_DAY, RUN_DAY
from ringlink.queries.publishing import block_list_changes
from ringlink.sources import files, tables
from ringlink.sources.catalog import Database
from ringlink.sources.warehouse import Warehouse
from tests import shop
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    rows_of,
    collect_distinct_values,
)

OUTPUT_TABLES = (
    tables.RING_RESULTS,
    tables.BLOCK_LIST_ARCHIVE,
    tables.CURRENT_BLOCK_LIST,
)
EMPTY_RUN_DAY = date(2018, 3, 1)
NO_RETRIES = daily.RetryPolicy(times=0)


def test_daily_runs_in_declared_tables_retain_inactive_rings_and_recover_from_failure(
    spark, shop_dir, tmp_path, monkeypatch
):
    database = Database.create(spark, str(tmp_path / "database"))
    for table in OUTPUT_TABLES:
        database.declare(table, str(tmp_path / "declared" / table.name))
    snapshot = Snapshot.open(spark, shop_dir)
    warehouse = Warehouse(spark, database.location, keep_superseded=1)
    daily.catch_up(snapshot, warehouse, [EMPTY_RUN_DAY, EARLIER_RUN_DAY], NO_RETRIES)
    earlier_block_list_df = database.read("block_list")
    earlier_partitions = {
        version for table in OUTPUT_TABLES[:2] for version in warehouse.versions(table)
    }

    def fail_on_current_block_list(table, *args):
        if table == tables.CURRENT_BLOCK_LIST:
            raise OSError("stopped")
        return Warehouse.replace(warehouse, table, *args)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(warehouse, "replace", fail_on_current_block_list)
        daily.catch_up(snapshot, warehouse, [RUN_DAY], NO_RETRIES)
    rows_archived_before_failure = rows_of(database.read("block_list_archive"))
    daily.catch_up(snapshot, warehouse, [RUN_DAY], NO_RETRIES)

    assert collect_distinct_values(earlier_block_list_df, "ring_id") == {"200", "500"}
    assert collect_distinct_values(database.read("block_list"), "ring_id") == {
        "100",
        "150",
        "200",
        "500",
    }
    assert_rows_equal(database.read("block_list_archive"), rows_archived_before_failure)
    assert set(
        rows_of(
            history.read_block_list_history(warehouse),
            "run_day",
            "ring_id",
            "last_run_day",
            "is_current",
        )
    ) == {
        *((EARLIER_RUN_DAY, ring_id, EARLIER_RUN_DAY, True) for ring_id in (200, 500)),
        *((RUN_DAY, ring_id, RUN_DAY, True) for ring_id in (100, 150, 200)),
        (RUN_DAY, 500, EARLIER_RUN_DAY, True),
    }
    checks_df = database.read("run_log").where("stage = 'check'")
    assert rows_of(checks_df, "day", "succeeded") == [
        ("2018-03-01", False),
        ("2018-04-01", True),
        ("2018-04-17", True),
    ]
    assert sorted(files.list_child_names(spark, warehouse.path("reports"))) == [
        "2018-04-01",
        "2018-04-17",
    ]
    assert earlier_partitions < {
        version for table in OUTPUT_TABLES[:2] for version in warehouse.versions(table)
    }
    assert [
        version.is_live for version in warehouse.versions(tables.MEMBER_FEATURES)
    ] == [False, True]


def test_reports_cause_of_each_block_list_change(spark, tmp_path):
    builder = shop.build_seeded_shop()
    builder.add("phone_whitelist", raw_line="m503 newly trusted")
    builder.add("phone_whitelist", raw_line="p503")
    builder.add(
        "phone_whitelist_history",
        saved_day="2018-04-01",
        raw_line="m201 struck out since",
    )
    builder.add("phone_whitelist_history", saved_day="2018-04-08", raw_line="m209")
    builder.add("phone_whitelist", raw_line="m203")
    builder.add("exemptions", entry_day="2018-04-09", member_id=203)
    for day, address in [
        ("2018-04-12", "甲路204号"),
        ("2018-04-10", "甲路202号"),
        ("2018-04-18", "甲路205号"),
    ]:
        builder.add(
            "exemptions", entry_day=day, member_id=204, recept_address_detail=address
        )
    # This member's only receiver has no phone, so it joins the ring (changing the ring ID) only after a later order.
    builder.buyer(
        160,
        datetime(2018, 2, 1, 5),
        datetime(2018, 3, 17, 23, 58),
        500.0,
        device="old farm",
    )
    builder.tables["order_snap"][-1]["recept_phone"] = None
    for member in (160, *shop.INACTIVE_RING[:-1]):
        builder.order(
            member, datetime(2018, 4, 9), f"n{member}", f"p{member}", f"甲路{member}号"
        )
    source_dir = builder.write(tmp_path / "sources")
    output_dir = str(tmp_path / "outputs")

    changes_df = block_list_changes(spark, source_dir, output_dir)
    assert_matches_reference_sql(changes_df, source_dir, "block_list_changes")
    assert_rows_equal(
        changes_df,
        [
            *(
                (member, "entered", None, 100, "ring", None, None, None)
                for member in shop.DEVICE_RING[4:]
            ),
            *(
                (member, "entered", None, 150, "ring", None, None, None)
                for member in shop.SECOND_DEVICE_RING
            ),
            (160, "entered", None, 160, "ring", None, None, None),
            (201, "entered", 200, 200, "whitelist", "phone", "m201", None),
            (
                202,
                "left",
                200,
                200,
                "exemption",
                "recept_address_detail",
                "甲路202号",
                "2018-04-10",
            ),
            (203, "left", 200, 200, "whitelist", "phone", "m203", None),
            (204, "left", 200, 200, "exemption", "member_id", "204", "2018-04-10"),
            (
                204,
                "left",
                200,
                200,
                "exemption",
                "recept_address_detail",
                "甲路204号",
                "2018-04-12",
            ),
            *(
                (503, "left", 500, 160, "whitelist", "phone", phone, None)
                for phone in ("m503", "p503")
            ),
            (509, "left", 500, None, "ring", None, None, None),
        ],
    )

    warehouse = Warehouse(spark, output_dir)
    versions_before = [warehouse.versions(table) for table in OUTPUT_TABLES]
    cli.main(
        [
            "list-changes",
            "--output",
            output_dir,
            "--earlier-day",
            str(EARLIER_RUN_DAY),
            "--run-day",
            str(RUN_DAY),
        ]
    )
    assert files.exists(
        spark, warehouse.path(f"reports/{RUN_DAY}/list_changes_since_{EARLIER_RUN_DAY}")
    )
    assert [warehouse.versions(table) for table in OUTPUT_TABLES] == versions_before
