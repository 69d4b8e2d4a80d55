"""Tests for batch job outputs, reruns and failure handling."""

import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path
from threading import Timer

import pyarrow.parquet as pq
import pytest

from ringlink import cli
from ringlink.jobs import cases, daily, detection, publishing
from ringlink.plans.scoring import SCORE_COLUMNS
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.catalogue import NAMED_QUERIES
from ringlink.queries.defaults import RUN_DAY
from ringlink.sources import files, tables
from ringlink.sources.catalog import Database
from ringlink.sources.raw import SourceSchemaError
from ringlink.sources.warehouse import Warehouse
from tests import shop
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    rows_of,
    collect_distinct_values,
)

DAY_BEFORE = RUN_DAY - timedelta(days=1)
IMMEDIATE_RETRIES = daily.RetryPolicy(times=10, longest_pause_seconds=0)
EXEMPT_MEMBERS = {
    shop.TOP_LEVEL,
    shop.TRUSTED,
    shop.MARKED,
    shop.EXEMPTED_EARLY,
    shop.EXEMPTED_LATE,
}
BLOCKED_MEMBERS = {
    *shop.DEVICE_RING,
    *shop.SECOND_DEVICE_RING,
    *shop.PHONE_RING,
} - EXEMPT_MEMBERS


@pytest.fixture(scope="module")
def finished_run(spark, shop_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("daily"))
    cli.main(
        [
            "daily",
            "--sources",
            shop_dir,
            "--output",
            output_dir,
            "--run-day",
            str(RUN_DAY),
        ]
    )
    return Warehouse(spark, output_dir)


@pytest.fixture
def warehouse(spark, finished_run, tmp_path):
    """Return a per-test copy of the outputs of a successful daily run."""
    return Warehouse(
        spark, str(shutil.copytree(finished_run.folder, tmp_path / "outputs"))
    )


def run_log(warehouse):
    entries = warehouse.read(tables.RUN_LOG, {"day": RUN_DAY}).collect()
    return {entry.stage: (entry.succeeded, entry.attempts) for entry in entries}


def make_flaky_stage(num_failures, then):
    failures = iter(range(num_failures))

    def flaky_stage(*args):
        if next(failures, None) is not None:
            raise OSError("executor lost")
        return then(*args)

    return flaky_stage


def test_block_list_excludes_trusted_marked_and_exempted_members(finished_run):
    block_list = finished_run.read(tables.CURRENT_BLOCK_LIST)
    assert collect_distinct_values(block_list, "member_id") == BLOCKED_MEMBERS
    assert collect_distinct_values(block_list, "ring_size") == {"10", "12"}
    assert run_log(finished_run) == dict.fromkeys(
        ("features", "model", "publish", "check", "reports"), (True, 1)
    )


def test_rerun_with_flaky_stage_is_idempotent(spark, shop_dir, warehouse, monkeypatch):
    archive_before = rows_of(warehouse.read_partitions(tables.BLOCK_LIST_ARCHIVE))
    monkeypatch.setattr(
        publishing.Publication,
        "of_run_day",
        make_flaky_stage(2, then=publishing.Publication.of_run_day),
    )
    monkeypatch.setattr(
        publishing,
        "add_exemptions",
        make_flaky_stage(1, then=publishing.add_exemptions),
    )
    counts = daily.run_daily(
        spark, RUN_DAY, shop_dir, warehouse.folder, retries=IMMEDIATE_RETRIES
    )
    assert_matches_reference_sql(counts, shop_dir, "daily_run")
    assert_rows_equal(
        warehouse.read_partitions(tables.BLOCK_LIST_ARCHIVE), archive_before
    )
    assert run_log(warehouse)["publish"] == (True, 3)


def test_exhausted_retries_are_logged_and_preserve_previous_block_list(
    spark, shop_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(
        daily, "detect_rings", make_flaky_stage(11, then=daily.detect_rings)
    )
    with pytest.raises(OSError, match="executor lost"):
        daily.run_daily(
            spark, RUN_DAY, shop_dir, warehouse.folder, retries=IMMEDIATE_RETRIES
        )
    assert run_log(warehouse) == {"features": (True, 1), "model": (False, 11)}
    assert (
        collect_distinct_values(warehouse.read(tables.CURRENT_BLOCK_LIST), "member_id")
        == BLOCKED_MEMBERS
    )


def test_model_recovers_from_loss_of_all_shuffle_outputs(spark, shop_dir, warehouse):
    spark_env = spark.sparkContext._jsc.sc().env()
    remove_shuffle_outputs = partial(
        spark_env.mapOutputTracker().removeOutputsOnExecutor, spark_env.executorId()
    )
    timers = [Timer(seconds, remove_shuffle_outputs) for seconds in (0.5, 1.5, 3)]
    for timer in timers:
        timer.start()
    result = detection.detect_rings(warehouse, RUN_DAY.year, RUN_DAY.month, RUN_DAY.day)
    for timer in timers:
        timer.join()
    assert_matches_reference_sql(result, shop_dir, "detect_rings")


def test_empty_sources_fail_check_stage_and_export_no_reports(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "outputs"))
    counts = daily.run_daily(
        spark,
        RUN_DAY,
        shop.ShopBuilder().write(tmp_path / "sources"),
        warehouse.folder,
        retries=IMMEDIATE_RETRIES,
    )
    assert rows_of(counts, "row_count") == [(0,)] * 7
    assert run_log(warehouse)["check"] == (False, 1)
    assert not Path(warehouse.path("reports")).exists()


def test_missing_column_fails_run_before_any_write(spark, tmp_path):
    sources = shop.build_seeded_shop().write(tmp_path / "sources")
    table_path = f"{sources}/abnormal_orders.parquet"
    pq.write_table(pq.read_table(table_path).drop_columns("abn_code"), table_path)
    with pytest.raises(SourceSchemaError, match="abn_code"):
        daily.run_daily(spark, RUN_DAY, sources, str(tmp_path / "outputs"))
    assert not (tmp_path / "outputs").exists()


def test_republish_applies_new_exemptions_once_and_preserves_archived_list(
    spark, warehouse, tmp_path
):
    complaints = shop.ShopBuilder()
    complaints.add("exemptions", entry_day="2018-04-18", device_id="shed")
    complaints.add("exemptions", entry_day="", recept_phone="one phone")
    complaints.add("exemptions", entry_day="18/4", recept_phone="nobody's")
    exemptions = Snapshot.open(
        spark, complaints.write(tmp_path / "complaints")
    ).exemptions
    count_before = publishing.read_archived_exemptions(warehouse).count()
    for _ in range(2):
        block_list = publishing.republish(warehouse, RUN_DAY, exemptions)
        assert (
            collect_distinct_values(block_list, "member_id")
            == set(shop.DEVICE_RING) - EXEMPT_MEMBERS
        )
    assert publishing.read_archived_exemptions(warehouse).count() == count_before + 3
    assert (
        collect_distinct_values(
            publishing.read_archived_list(warehouse, RUN_DAY), "member_id"
        )
        == BLOCKED_MEMBERS
    )


def test_exemption_added_during_model_run_is_applied(
    spark, shop_dir, warehouse, tmp_path
):
    publication = publishing.Publication(
        Snapshot.open(spark, shop_dir), warehouse, RUN_DAY
    )
    publication.prepare()
    complaints = shop.ShopBuilder()
    complaints.add("exemptions", entry_day="2018-04-18", member_id=min(BLOCKED_MEMBERS))
    publishing.add_exemptions(
        warehouse,
        Snapshot.open(spark, complaints.write(tmp_path / "complaints")).exemptions,
    )
    assert collect_distinct_values(
        publication.of_run_day(), "member_id"
    ) == BLOCKED_MEMBERS - {min(BLOCKED_MEMBERS)}


def test_phones_loaded_from_text_file_are_exempt_on_next_publish(
    shop_dir, warehouse, tmp_path
):
    text_file = tmp_path / "phones.txt"
    text_file.write_bytes(
        f"p{shop.SECOND_DEVICE_RING[0]} a remark\r\n p{shop.SECOND_DEVICE_RING[1]}\r\n".encode()
    )
    cli.main(
        ["load-phones", "--output", warehouse.folder, "--text-file", str(text_file)]
    )
    cli.main(
        [
            "publish",
            "--sources",
            shop_dir,
            "--output",
            warehouse.folder,
            "--run-day",
            str(RUN_DAY),
        ]
    )
    assert collect_distinct_values(
        warehouse.read(tables.CURRENT_BLOCK_LIST), "member_id"
    ) == BLOCKED_MEMBERS - {shop.SECOND_DEVICE_RING[0]}


def test_backfill_shifts_window_and_preserves_other_days(spark, shop_dir, warehouse):
    detection.backfill(Snapshot.open(spark, shop_dir), warehouse, [DAY_BEFORE])
    active_ring_ids = [
        shop.DEVICE_RING[0],
        shop.SECOND_DEVICE_RING[0],
        shop.PHONE_RING[0],
    ]
    assert_rows_equal(
        detection.read_all_results(warehouse).select("day", "ring_id").distinct(),
        [(day, ring_id) for day in (16, 17) for ring_id in active_ring_ids]
        + [(16, shop.INACTIVE_RING[0])],
    )


def test_backfill_writes_and_cleans_up_each_day_before_the_next(
    spark, shop_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_detect_rings = detection.detect_rings
    runs = []

    def detect_rings_spy(*args):
        assert not any(files.exists(spark, input_dir) for _, input_dir in runs)
        assert collect_distinct_values(
            detection.read_all_results(warehouse), "day"
        ) == {day for day, _ in runs}
        runs.append((args[3], args[-1].folder))
        return original_detect_rings(*args)

    monkeypatch.setattr(detection, "detect_rings", detect_rings_spy)
    detection.backfill(
        Snapshot.open(spark, shop_dir), warehouse, [DAY_BEFORE, RUN_DAY, DAY_BEFORE]
    )
    assert [day for day, _ in runs] == [16, 17, 16]


def test_backfill_failure_on_second_day_preserves_first_day(
    spark, shop_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    stages = iter([detection.detect_rings, make_flaky_stage(1, then=None)])
    monkeypatch.setattr(detection, "detect_rings", lambda *args: next(stages)(*args))
    with pytest.raises(OSError, match="executor lost"):
        detection.backfill(
            Snapshot.open(spark, shop_dir), warehouse, [DAY_BEFORE, RUN_DAY]
        )
    assert collect_distinct_values(detection.read_all_results(warehouse), "day") == {16}


def test_rerun_failing_check_stage_deletes_reports_for_that_day(
    spark, warehouse, tmp_path
):
    reports_dir = Path(warehouse.path(f"reports/{RUN_DAY}"))
    assert len(list(reports_dir.iterdir())) == 3
    daily.run_daily(
        spark, RUN_DAY, shop.ShopBuilder().write(tmp_path / "sources"), warehouse.folder
    )
    assert not list(reports_dir.iterdir())


@pytest.mark.parametrize(
    "name", ["republish_after_exemptions", "incremental_device_clusters"]
)
def test_query_that_modifies_tables_is_idempotent(spark, data_dir, tmp_path, name):
    for _ in range(2):
        assert_matches_reference_sql(
            NAMED_QUERIES[name](spark, data_dir, str(tmp_path)), data_dir, name
        )


def test_inactive_ring_stays_on_cumulative_list_with_scores_and_is_reported_gone(
    shop_dir, warehouse
):
    path_args = ["--sources", shop_dir, "--output", warehouse.folder]
    cli.main(["backfill", *path_args, "--run-days", str(DAY_BEFORE)])
    cli.main(["publish-standing", *path_args, "--run-day", str(RUN_DAY)])
    assert collect_distinct_values(
        warehouse.read(tables.CURRENT_BLOCK_LIST), "member_id"
    ) == BLOCKED_MEMBERS | set(shop.INACTIVE_RING)
    is_inactive = f"ring_id = {shop.INACTIVE_RING[0]}"
    (scores,) = set(
        rows_of(
            detection.read_daily_result(warehouse, DAY_BEFORE).where(is_inactive),
            *SCORE_COLUMNS,
        )
    )
    cumulative_df = warehouse.read(tables.CUMULATIVE_BLOCK_LIST).where(is_inactive)
    assert None not in scores
    assert set(
        rows_of(cumulative_df, "first_run_day", "last_run_day", *SCORE_COLUMNS)
    ) == {(DAY_BEFORE, DAY_BEFORE, *scores)}

    cli.main(["track-rings", "--output", warehouse.folder])
    changes = warehouse.read(tables.RING_CHANGES).where(f"run_day = '{RUN_DAY}'")
    assert dict(rows_of(changes, "previous_ring_id", "change")) == {
        100: "same",
        150: "same",
        200: "same",
        500: "gone",
    }


def test_daily_job_with_standing_flag_retains_inactive_ring(shop_dir, warehouse):
    path_args = ["--sources", shop_dir, "--output", warehouse.folder]
    cli.main(["backfill", *path_args, "--run-days", str(DAY_BEFORE)])
    cli.main(["daily", *path_args, "--run-day", str(RUN_DAY), "--standing"])
    assert collect_distinct_values(
        warehouse.read(tables.CURRENT_BLOCK_LIST), "member_id"
    ) == BLOCKED_MEMBERS | set(shop.INACTIVE_RING)

    first_version, _ = warehouse.versions(tables.CURRENT_BLOCK_LIST)
    cli.main(
        [
            "restore",
            "--output",
            warehouse.folder,
            "--table",
            "block_list",
            "--version",
            first_version.name,
        ]
    )
    assert (
        collect_distinct_values(warehouse.read(tables.CURRENT_BLOCK_LIST), "member_id")
        == BLOCKED_MEMBERS
    )
    cli.main(["versions", "--output", warehouse.folder, "--table", "block_list"])
    (versions_file,) = Path(warehouse.path("reports/versions/block_list")).glob("*.tsv")
    assert [line.split("\t")[2] for line in versions_file.read_text().splitlines()] == [
        "is_live",
        "false",
        "true",
    ]


def test_case_lookup_by_member_phone_and_ring(spark, shop_dir, warehouse):
    requested_cases = cases.create_cases(
        spark,
        members=[shop.TRUSTED, shop.UNRELATED_MEMBERS[0], 31337],
        phones=["p150"],
        rings=[200],
    )
    result = cases.look_up_cases(
        warehouse, RUN_DAY, requested_cases, Snapshot.open(spark, shop_dir).members
    )
    assert_rows_equal(
        result.summary.select(
            "case_value",
            "member_id",
            "ring_id",
            "identity_rows",
            "listed_rows",
            "is_whitelisted",
        ),
        [
            ("101", 101, 100, 1, 0, True),
            ("400", 400, None, 1, 0, False),
            ("31337", None, None, None, None, None),
            ("p150", 150, 150, 1, 1, False),
            *(("200", member, 200, 1, 1, False) for member in shop.PHONE_RING),
        ],
    )
    assert collect_distinct_values(result.listed, "member_id") == {
        150,
        *shop.PHONE_RING,
    }

    cli_args = [
        "--sources",
        shop_dir,
        "--output",
        warehouse.folder,
        "--run-day",
        str(RUN_DAY),
    ]
    cli.main(["look-up", *cli_args, "--phones", "home"])
    exported_files = Path(warehouse.path(f"reports/{RUN_DAY}/case_identities")).glob(
        "*.tsv"
    )
    assert "".join(part.read_text() for part in exported_files).count(
        "\ttablet\t"
    ) == len(shop.FAMILY)


def test_daily_job_reads_and_writes_catalog_tables(spark, shop_dir):
    source_db = Database.create(spark)
    output_db = Database.create(spark)
    source_db.attach(shop_dir, daily.DAILY_SOURCES)
    for _ in range(2):
        counts = daily.run_daily(
            spark,
            RUN_DAY,
            source_db.location,
            output_db.location,
            retries=IMMEDIATE_RETRIES,
        )
        assert_matches_reference_sql(counts, shop_dir, "daily_run")
    assert (
        collect_distinct_values(
            spark.table(f"{output_db.name}.block_list"), "member_id"
        )
        == BLOCKED_MEMBERS
    )
    assert rows_of(spark.sql(f"SHOW PARTITIONS {output_db.name}.ring_results")) == [
        (f"year=2018/month=4/day=17/category={tables.MODEL_CATEGORY}",)
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_named_query_for_custom_run_day(shop_dir, tmp_path):
    name = "modelled_by_register_year"
    cli.main(
        [
            "query",
            "--name",
            name,
            "--sources",
            shop_dir,
            "--output",
            str(tmp_path),
            "--run-day",
            "2018-05-16",
        ]
    )
    (report,) = (tmp_path / "reports" / name).glob("*.tsv")
    assert (
        report.read_text()
        == f"register_year\tmember_count\n2018\t{len(shop.DEVICE_RING)}\n"
    )
