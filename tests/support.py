"""Helpers to compare results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from ringlink.queries.definitions import definition_sql
from ringlink.sources.raw import SOURCE_SCHEMAS
from ringlink.sources.literals import literal_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return _ordered(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_distinct_values(df: DataFrame, column: str) -> set:
    return {value for (value,) in df.select(column).collect()}


def _ordered(rows: Iterable[tuple]) -> list[tuple]:
    def rounded_sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 5) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(rows, key=rounded_sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicate counts, with a 1e-9 tolerance for doubles."""
    actual, expected = rows_of(df), _ordered(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, 1e-9, 1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def create_identity_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create recently used identities from (member, ip, device, name, phone, address, street) tuples."""
    string_columns = (
        "ip",
        "device_id",
        "recept_name",
        "recept_phone",
        "recept_address_detail",
        "street",
    )
    schema = ", ".join(
        [
            "member_id bigint",
            *(f"{column} string" for column in string_columns),
            "identity_id bigint",
        ]
    )
    identities_df = literal_table(
        spark, [(*row, identity_id) for identity_id, row in enumerate(rows)], schema
    )
    return identities_df.selectExpr("*", "timestamp'2018-04-01' AS last_sale_time")


def run_sql(source_dir: str, statement: str):
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'")
    return connection.sql(statement)


def assert_matches_reference_sql(
    df: DataFrame, source_dir: str, query_name: str
) -> None:
    expected = run_sql(source_dir, definition_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records its tasks wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Compute connected components naively by propagating the minimum label along edges until convergence."""
    edges = list(edges)
    labels = {vertex: vertex for edge in edges for vertex in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
