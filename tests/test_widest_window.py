"""Tests that model inputs from the widest-window cache match those built independently for a run day."""

from collections import Counter
from datetime import date

import pytest

from ringlink.jobs.features import WidestWindowCache, build_model_inputs
from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse
from tests.support import count_shuffled_rows


def test_cache_builds_inputs_for_narrower_window_without_shuffle(spark, data_dir):
    snapshot = Snapshot.open(spark, data_dir)
    window_start = date(2018, 4, 1)
    cache = WidestWindowCache(snapshot, date(2018, 2, 1))
    baseline_warehouse = Warehouse(spark)
    cached_warehouse = Warehouse(spark)
    build_model_inputs(snapshot, baseline_warehouse, window_start)
    assert (
        count_shuffled_rows(
            spark, lambda: cache.build_model_inputs(cached_warehouse, window_start)
        )
        == 0
    )
    for table in (tables.MEMBER_FEATURES, tables.MODELLED_ORDERS):
        expected = Counter(baseline_warehouse.read(table).collect())
        assert expected
        assert Counter(cached_warehouse.read(table).collect()) == expected
    with pytest.raises(ValueError, match="only cover"):
        cache.build_model_inputs(cached_warehouse, date(2018, 1, 31))
