"""Shared fixtures: a Spark session, the provided dataset, and a small synthetic shop dataset."""

import os
from functools import cache

import pytest

from ringlink.plans.snapshot import Snapshot
from ringlink.session import create_session
from tests.shop import build_seeded_shop

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "ringlink tests",
        {
            "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "3",
            # Fail any test that runs an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return build_seeded_shop().write(tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="session")
def _open_once():
    return cache(Snapshot.open)


@pytest.fixture
def shared_stages(monkeypatch, _open_once):
    """Cache one snapshot per data directory, so that its rings are computed only once per test session."""
    monkeypatch.setattr(Snapshot, "open", _open_once)
