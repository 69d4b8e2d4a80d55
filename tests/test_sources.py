"""Tests for source schemas, report exports and scratch storage."""

import random
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ringlink.session import scoped_settings
from ringlink.sources import files
from ringlink.sources.literals import literal_table
from ringlink.sources.raw import SourceSchemaError, read_source
from ringlink.sources.scratch import materialise, scratch_scope, get_checkpoint_folder
from ringlink.sources.warehouse import Warehouse
from tests.support import assert_rows_equal


def test_read_source_applies_declared_schema(spark, tmp_path):
    raw_df = literal_table(
        spark, [("extra", "ip", 7)], "other string, USER_IP string, order_parent_no int"
    )
    raw_df.write.parquet(str(tmp_path / "parent_orders.parquet"))
    source_df = read_source(spark, str(tmp_path), "parent_orders")
    assert source_df.dtypes == [("order_parent_no", "bigint"), ("user_ip", "string")]
    assert_rows_equal(source_df, [(7, "ip")])


def test_schema_error_reports_missing_column(spark, tmp_path):
    spark.range(1).toDF("order_no").write.parquet(str(tmp_path / "sub_orders.parquet"))
    with pytest.raises(
        SourceSchemaError, match="sub_orders lacks the columns recept_phone"
    ):
        read_source(spark, str(tmp_path), "sub_orders")


def test_library_preserves_caller_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.constraintPropagation.enabled"
    Warehouse(session)
    first_scope, second_scope = (
        scoped_settings(session, {config_key: "false"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_scope:
            stack.enter_context(second_scope)
        assert session.conf.get(config_key) == "false"
    assert session.conf.get(config_key, None) is None


def test_report_export_round_trips(spark, tmp_path):
    # Synthetic strings deliberately built from special characters.
    fragments = [
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\0",
        '"',
        '""',
        "\\",
        " ",
        "#",
        ",",
        "|",
        "a",
        "路",
        "😀",
        "\\N",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "null",
        *("".join(rng.choices(fragments, k=rng.randrange(1, 6))) for _ in range(600)),
    ]
    amounts = [None, 0.1 + 0.2, -1e-7]
    times = [None, datetime(2018, 4, 17, 1, 2, 3)]
    rows = [
        (text, rng.choice(amounts), rng.choice(times), rng.choice(texts))
        for text in texts
    ]
    df = literal_table(
        spark,
        [*rows, (None,) * 4],
        "first string, amount double, time timestamp, last string",
    )
    assert_rows_equal(
        Warehouse(spark, str(tmp_path)).export("report", df), map(tuple, df.collect())
    )
    headers = {
        part.read_text().partition("\n")[0]
        for part in (tmp_path / "reports" / "report").glob("*.tsv")
    }
    assert headers == {"first\tamount\ttime\tlast"}


def test_scratch_scope_deletes_only_its_own_tables_from_checkpoint_folder(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialise(spark.range(3)).inputFiles()
        assert Path(urlparse(scoped_file).path).is_relative_to(
            urlparse(get_checkpoint_folder(spark)).path
        )
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
