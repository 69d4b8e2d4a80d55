"""Tests for path-based and catalog output tables: overwrites, snapshots, pre-existing tables and retention."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from ringlink.concurrency import run_concurrently
from ringlink.sources import files
from ringlink.sources.catalog import CatalogTable, Database, TableDeclarationError
from ringlink.sources.literals import literal_table
from ringlink.sources.tables import Table, result_partition
from ringlink.sources.versions import IncompleteTableError, ManifestTable
from ringlink.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    collect_distinct_values,
)

RESULTS_TABLE = Table(
    "results", "n bigint", "year int, month int, day int, category string"
)
UNPARTITIONED_TABLE = Table("plain", "n bigint")
LOG_TABLE = Table("log", "n bigint", "day string")
FIRST, SECOND = date(2018, 4, 1), date(2018, 4, 2)
WRITE_TARGETS = [(UNPARTITIONED_TABLE, None), (RESULTS_TABLE, result_partition(FIRST))]

parametrize_write_targets = pytest.mark.parametrize(
    ("table", "partition"), WRITE_TARGETS
)


@pytest.fixture
def database(spark, tmp_path):
    return Database.create(spark, str(tmp_path / "the outputs"))


@pytest.fixture(params=["folder", "catalog"])
def warehouse(request, spark, database, tmp_path):
    return Warehouse(
        spark,
        (
            database.location
            if request.param == "catalog"
            else str(tmp_path / "the outputs")
        ),
    )


@pytest.fixture
def numbers(spark):
    return lambda *values: literal_table(spark, zip(values), "n bigint")


def test_replace_affects_only_target_partition_even_with_empty_input(
    warehouse, numbers
):
    warehouse.replace(RESULTS_TABLE, numbers(0, 1), result_partition(FIRST))
    warehouse.replace(RESULTS_TABLE, numbers(0), result_partition(FIRST, "other"))
    warehouse.replace(RESULTS_TABLE, numbers(5), result_partition(SECOND, "other"))
    warehouse.replace(RESULTS_TABLE, numbers(), result_partition(FIRST))
    assert warehouse.read(RESULTS_TABLE, result_partition(FIRST)).isEmpty()
    assert_rows_equal(
        warehouse.read_partitions(RESULTS_TABLE),
        [(0, 2018, 4, 1, "other"), (5, 2018, 4, 2, "other")],
    )
    assert_rows_equal(
        warehouse.read_partitions(RESULTS_TABLE, day=2, category="other"),
        [(5, 2018, 4, 2, "other")],
    )


def test_replace_requires_partition_spec_for_partitioned_table(warehouse, numbers):
    with pytest.raises(ValueError, match="partitioned by"):
        warehouse.replace(RESULTS_TABLE, numbers(1))


def test_read_raises_on_incomplete_write(warehouse, numbers, tmp_path):
    (tmp_path / "the outputs" / "plain" / "_temporary").mkdir(parents=True)
    warehouse.replace(RESULTS_TABLE, numbers(1), result_partition(FIRST))
    for table, partition in [
        (UNPARTITIONED_TABLE, None),
        (RESULTS_TABLE, result_partition(SECOND)),
    ]:
        with pytest.raises(IncompleteTableError):
            warehouse.read(table, partition)


@parametrize_write_targets
def test_task_failure_during_write_preserves_existing_rows(
    spark, warehouse, numbers, table, partition
):
    warehouse.replace(table, numbers(0, 1), partition)
    failing_df = spark.range(0, 900, numPartitions=1).selectExpr(
        "if(id = 899, raise_error('disk full'), id) AS n"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(table, failing_df, partition)
    assert_rows_equal(warehouse.read(table, partition), [(0,), (1,)])
    (version,) = warehouse.versions(table)
    assert spark.read.parquet(version.folder).count() == 2


def test_failure_before_commit_leaves_all_partitions_readable(
    warehouse, numbers, monkeypatch
):
    for day in (FIRST, SECOND):
        warehouse.replace(RESULTS_TABLE, numbers(day.day), result_partition(day))

    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "move", fail_commit)
        patched.setattr(CatalogTable, "switch", fail_commit)
        warehouse.replace(RESULTS_TABLE, numbers(7), result_partition(SECOND))
    assert collect_distinct_values(warehouse.read_partitions(RESULTS_TABLE), "n") == {
        1,
        2,
    }
    warehouse.replace(RESULTS_TABLE, numbers(8), result_partition(SECOND))
    assert collect_distinct_values(warehouse.read_partitions(RESULTS_TABLE), "n") == {
        1,
        8,
    }


@parametrize_write_targets
def test_read_planned_before_replace_returns_previous_snapshot(
    warehouse, numbers, table, partition
):
    warehouse.replace(table, numbers(1), partition)
    partition_df = warehouse.read(table, partition)
    table_df = warehouse.read_partitions(table)
    table_df._jdf.queryExecution().executedPlan()
    assert_rows_equal(
        warehouse.replace(table, partition_df.selectExpr("n + 1 AS n"), partition),
        [(2,)],
    )
    assert [row.n for df in (partition_df, table_df) for row in df.collect()] == [1, 1]


@parametrize_write_targets
def test_replace_is_atomic_for_concurrent_readers(
    spark, warehouse, numbers, table, partition
):
    warehouse.replace(table, numbers(0, 0), partition)
    consumer = Warehouse(spark.newSession(), warehouse.location)
    read_results = []
    with ThreadPoolExecutor(1) as pool:
        write_futures = [
            pool.submit(warehouse.replace, table, numbers(n, n), partition)
            for n in range(1, 6)
        ]
        while not write_futures[-1].done():
            read_results.append(
                [row.n for row in consumer.read(table, partition).collect()]
            )
    assert read_results and all(first == second for first, second in read_results)
    assert_rows_equal(consumer.read(table, partition), [(5,), (5,)])


@parametrize_write_targets
def test_previous_version_can_be_read_and_restored(
    warehouse, numbers, table, partition
):
    for n in (1, 2):
        warehouse.replace(table, numbers(n), partition)
    old_version, new_version = warehouse.versions(table)
    assert (old_version.is_live, new_version.is_live) == (False, True)
    assert_rows_equal(warehouse.read(table, partition, old_version.name), [(1,)])
    warehouse.restore(table, old_version.name)
    assert_rows_equal(warehouse.read(table, partition), [(1,)])
    with pytest.raises(IncompleteTableError, match="no complete version"):
        warehouse.restore(table, "unknown")


@parametrize_write_targets
def test_changes_since_counts_duplicate_and_null_rows(
    warehouse, numbers, table, partition
):
    assert warehouse.live_version(table, partition) is None
    warehouse.replace(table, numbers(1, 2, 2, 2, 3, None), partition)
    first_version = warehouse.live_version(table, partition)
    warehouse.replace(table, numbers(2, 3, 4, None, None), partition)
    assert warehouse.live_version(table, partition) > first_version
    assert_rows_equal(
        warehouse.changes_since(table, first_version),
        [(1, -1), (2, -2), (4, 1), (None, 1)],
    )
    warehouse.restore(table, first_version)
    assert warehouse.live_version(table, partition) == first_version
    assert warehouse.changes_since(table, first_version).isEmpty()


def test_append_and_replace_preserve_special_characters_and_nulls_in_partition_values(
    spark, warehouse, numbers
):
    days = ["18/4", "it's {x}=50%", "四月 007", None]
    for _ in range(2):
        warehouse.append(
            LOG_TABLE, literal_table(spark, enumerate(days), "n bigint, day string")
        )
    warehouse.replace(LOG_TABLE, numbers(9), {"day": days[1]})
    assert_rows_equal(
        warehouse.read_partitions(LOG_TABLE),
        [(9, days[1]), *[(0, days[0]), (2, days[2]), (3, None)] * 2],
    )
    assert_rows_equal(warehouse.read(LOG_TABLE, {"day": days[0]}), [(0,), (0,)])


def test_append_preserves_existing_versions_and_can_be_rolled_back(
    spark, warehouse, numbers
):
    partition = {"day": "a"}
    warehouse.replace(LOG_TABLE, numbers(1, 1), partition)
    first_version = warehouse.live_version(LOG_TABLE, partition)
    for n in (2, 3):
        warehouse.append(
            LOG_TABLE,
            literal_table(spark, [(n, "a"), (-n, "b")], "n bigint, day string"),
        )
    assert_rows_equal(
        warehouse.read_partitions(LOG_TABLE),
        [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (-2, "b"), (-3, "b")],
    )
    assert_rows_equal(warehouse.read(LOG_TABLE, partition, first_version), [(1,), (1,)])
    assert warehouse.live_version(LOG_TABLE, partition) != first_version
    assert_rows_equal(
        warehouse.changes_since(LOG_TABLE, first_version), [(2, 1), (3, 1)]
    )
    warehouse.restore(LOG_TABLE, first_version)
    assert_rows_equal(
        warehouse.read_partitions(LOG_TABLE), [(1, "a"), (1, "a"), (-2, "b"), (-3, "b")]
    )


def test_append_to_unpartitioned_table_preserves_existing_versions(warehouse, numbers):
    warehouse.replace(UNPARTITIONED_TABLE, numbers(1))
    first_version = warehouse.live_version(UNPARTITIONED_TABLE)
    warehouse.append(UNPARTITIONED_TABLE, numbers(2))
    assert_rows_equal(warehouse.read(UNPARTITIONED_TABLE), [(1,), (2,)])
    assert_rows_equal(
        warehouse.read(UNPARTITIONED_TABLE, version=first_version), [(1,)]
    )


def test_null_partition_value_is_distinct_from_none_string(spark, warehouse, numbers):
    warehouse.append(
        LOG_TABLE,
        literal_table(spark, [(1, None), (2, "None")], "n bigint, day string"),
    )
    assert_rows_equal(warehouse.read(LOG_TABLE, {"day": None}), [(1,)])
    warehouse.replace(LOG_TABLE, numbers(3), {"day": None})
    warehouse.append(
        LOG_TABLE, literal_table(spark, [(4, None)], "n bigint, day string")
    )
    assert_rows_equal(
        warehouse.read_partitions(LOG_TABLE, day=None), [(3, None), (4, None)]
    )
    assert_rows_equal(warehouse.read_partitions(LOG_TABLE, day="None"), [(2, "None")])


def test_retention_expires_only_superseded_versions_from_current_run(
    spark, warehouse, numbers
):
    warehouse.replace(LOG_TABLE, numbers(0), {"day": "a"})
    warehouse.export("report", numbers(0))
    retention_warehouse = Warehouse(spark, warehouse.location, keep_superseded=1)
    retention_warehouse.replace(LOG_TABLE, numbers(10), {"day": "b"})
    for n in range(1, 5):
        retention_warehouse.replace(LOG_TABLE, numbers(n), {"day": "a"})
        retention_warehouse.export("report", numbers(n))
    is_live_by_value = {
        spark.read.parquet(version.folder).first().n: version.is_live
        for version in retention_warehouse.versions(LOG_TABLE)
    }
    assert is_live_by_value == {0: False, 3: False, 4: True, 10: True}
    assert collect_distinct_values(
        spark.read.csv(
            retention_warehouse.path("_replaced/*/reports/report"), header=True
        ),
        "n",
    ) == {"0", "3"}


def test_writes_to_preexisting_tables_are_visible_through_catalog(
    spark, database, numbers, tmp_path
):
    for table in (UNPARTITIONED_TABLE, LOG_TABLE):
        database.declare(table, str(tmp_path / "else where" / table.name))
    spark.sql(f"INSERT INTO {database.name}.plain VALUES (1)")
    spark.sql(f"INSERT INTO {database.name}.log VALUES (1, 'a'), (2, 'b')")
    original_df = database.read("plain")
    warehouse = Warehouse(spark, database.location)
    for n in (8, 9):
        warehouse.replace(UNPARTITIONED_TABLE, numbers(n))
        warehouse.replace(LOG_TABLE, numbers(n), {"day": "b"})
    assert_rows_equal(spark.newSession().table(f"{database.name}.plain"), [(9,)])
    assert_rows_equal(
        spark.newSession().table(f"{database.name}.log"), [(1, "a"), (9, "b")]
    )
    assert_rows_equal(original_df, [(1,)])
    assert len(list((tmp_path / "else where" / "plain" / "_versions").iterdir())) == 2
    assert not list((tmp_path / "the outputs").iterdir())


def test_write_does_not_list_files_in_other_partitions(
    spark, database, numbers, tmp_path
):
    warehouse = Warehouse(spark, database.location)
    warehouse.replace(LOG_TABLE, numbers(1), {"day": "a"})
    numbers(666).write.parquet(str(tmp_path / "the outputs" / "log" / "day=dropped"))
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    warehouse.replace(LOG_TABLE, numbers(2), {"day": "b"})
    assert files_discovered.getCount() - count_before == 1
    assert_rows_equal(database.read("log"), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("storage", ["USING orc", "USING csv OPTIONS (sep ';')"])
def test_write_uses_declared_format_column_order_and_types(spark, database, storage):
    spark.sql(
        f"CREATE TABLE {database.name}.pairs (note string, B string, a int) {storage}"
    )
    df = literal_table(spark, [(1, 2)], "a bigint, b bigint")
    assert_rows_equal(
        Warehouse(spark, database.location).replace(
            Table("pairs", "a bigint, b bigint"), df
        ),
        [(1, 2)],
    )
    assert_rows_equal(database.read("pairs"), [(None, "2", 1)])


def test_writes_preserve_bucketing_for_shuffle_free_joins(spark, database, numbers):
    bucket_spec = "CLUSTERED BY (N) SORTED BY (N) INTO 4 BUCKETS"
    spark.sql(f"CREATE TABLE {database.name}.plain (N int) USING parquet {bucket_spec}")
    spark.sql(
        f"CREATE TABLE {database.name}.log (N int, day string) USING orc PARTITIONED BY (day) {bucket_spec}"
    )
    warehouse = Warehouse(spark, database.location)
    assert warehouse.replace(UNPARTITIONED_TABLE, numbers()).isEmpty()
    warehouse.replace(UNPARTITIONED_TABLE, numbers(*range(40), None))
    version_to_restore = warehouse.live_version(UNPARTITIONED_TABLE)
    warehouse.replace(UNPARTITIONED_TABLE, numbers(1))
    warehouse.restore(UNPARTITIONED_TABLE, version_to_restore)
    warehouse.replace(LOG_TABLE, numbers(*range(30, 50)), {"day": "a"})
    warehouse.append(
        LOG_TABLE, literal_table(spark, [(7, "a"), (8, "b")], "n bigint, day string")
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = database.read("plain").join(database.read("log"), "n")
        assert "Exchange" not in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df, [(7, "a"), (8, "b"), *((n, "a") for n in range(30, 40))]
    )
    assert len(database.read("plain").inputFiles()) == 4
    tables_df = spark.sql(f"SHOW TABLES IN {database.name}").where("NOT isTemporary")
    assert collect_distinct_values(tables_df, "tableName") == {"plain", "log"}


def test_skewed_bucket_is_written_by_multiple_tasks(spark, database):
    spark.sql(
        f"CREATE TABLE {database.name}.pairs (a bigint, b bigint) USING parquet CLUSTERED BY (a) INTO 2 BUCKETS"
    )
    skewed_df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "7L AS a", "xxhash64(id) AS b"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        Warehouse(spark, database.location).replace(
            Table("pairs", "a bigint, b bigint"), skewed_df
        )
    assert len(database.read("pairs").inputFiles()) == 4
    assert database.read("pairs").where("a = 7").count() == 40_000


def test_rejects_hive_bucketing_due_to_incompatible_hash(spark, database, monkeypatch):
    spark.sql(
        f"CREATE TABLE {database.name}.plain (n bigint) USING orc CLUSTERED BY (n) INTO 2 BUCKETS"
    )
    # Mock the metadata that a Hive metastore would add to the table description.
    hive_metadata = {
        "provider": "hive",
        "serde_library": "org.apache.hadoop.hive.ql.io.orc.OrcSerde",
    }
    original_description = CatalogTable._description
    monkeypatch.setattr(
        CatalogTable,
        "_description",
        lambda table: original_description(table) | hive_metadata,
    )
    with pytest.raises(TableDeclarationError, match="Hive's buckets"):
        CatalogTable(database, UNPARTITIONED_TABLE)


@pytest.mark.parametrize(
    ("declaration", "problem"),
    [
        ("TABLE {} (m bigint) USING parquet", "lacks the columns n"),
        (
            "TABLE {} (n bigint, day int) USING parquet PARTITIONED BY (day)",
            "must be partitioned by",
        ),
        ("VIEW {} AS SELECT 1L AS n", "must be a Parquet"),
    ],
)
def test_rejects_incompatible_table_declaration(
    spark, database, numbers, declaration, problem
):
    spark.sql(f"CREATE {declaration.format(f'{database.name}.plain')}")
    with pytest.raises(TableDeclarationError, match=problem):
        Warehouse(spark, database.location).replace(UNPARTITIONED_TABLE, numbers(1))


def test_first_commit_registers_existing_parquet_directories(spark, numbers, tmp_path):
    numbers(1).write.parquet(str(tmp_path / "plain"))
    numbers(1, 2).selectExpr("n", "string(n) AS day").write.parquet(
        str(tmp_path / "log"), partitionBy="day"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows_equal(warehouse.read(UNPARTITIONED_TABLE), [(1,)])
    warehouse.replace(LOG_TABLE, numbers(9), {"day": 2})
    assert_rows_equal(warehouse.read_partitions(LOG_TABLE), [(1, "1"), (9, "2")])


def test_concurrent_commits_across_threads_and_applications_are_not_lost(
    spark, numbers, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    run_concurrently(
        spark,
        *(
            partial(warehouse.replace, LOG_TABLE, numbers(n), {"day": n})
            for n in range(6)
        ),
    )
    # Return a stale commit number on the first call to simulate another application committing just before this writer.
    stale_commits = iter([3])
    original_last_commit = ManifestTable._last_commit
    monkeypatch.setattr(
        ManifestTable,
        "_last_commit",
        lambda table: next(stale_commits, None) or original_last_commit(table),
    )
    warehouse.replace(LOG_TABLE, numbers(6), {"day": 6})
    assert_rows_equal(
        warehouse.read_partitions(LOG_TABLE), [(n, str(n)) for n in range(7)]
    )
