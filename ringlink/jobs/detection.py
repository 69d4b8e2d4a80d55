"""The model job: detect and score rings, and write the results partitioned by run day."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ringlink.jobs.features import WidestWindowCache, build_model_inputs
from ringlink.plans.ring_model import RingModel
from ringlink.plans.snapshot import Snapshot
from ringlink.rules import DEFAULT_RULES, RingRules
from ringlink.session import scoped_settings
from ringlink.sources import tables
from ringlink.sources.scratch import scratch_scope
from ringlink.sources.warehouse import Warehouse

RESULT_RUN_DAY_EXPR = "make_date(year, month, day)"

_REQUIRED_FEATURES = ["member_id", "ecp_ind", "online_total_need_amt"]
# Backfill inputs are intermediate tables, so they use the same compression codec as other intermediate tables.
_INTERMEDIATE_WRITE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def detect_rings(
    warehouse: Warehouse,
    year: int,
    month: int,
    day: int,
    rules: RingRules = DEFAULT_RULES,
    inputs: Warehouse | None = None,
) -> DataFrame:
    """Run the model on the stored feature table, replace the day's result partition and return the written rows.

    Model inputs are read from ``inputs`` if provided, otherwise from ``warehouse``.
    """
    inputs = inputs or warehouse
    features = inputs.read(tables.MEMBER_FEATURES).dropna(subset=_REQUIRED_FEATURES)
    with scratch_scope(warehouse.spark):
        model = RingModel(features, inputs.read(tables.MODELLED_ORDERS), rules)
        return warehouse.replace(
            tables.RING_RESULTS,
            model.result,
            tables.result_partition(date(year, month, day)),
        )


def backfill(
    snapshot: Snapshot, warehouse: Warehouse, run_days: Sequence[date]
) -> None:
    """Run the model job for each run day sequentially, without modifying the current feature table.

    Each day is written, and its intermediate tables freed, before the next starts, so a failure loses only that day.
    With multiple days, inputs are computed once for the widest window and filtered to each day's active members.
    """
    snapshot.store_common_stages()
    get_window_start = snapshot.rules.window_start
    with scratch_scope(snapshot.spark):
        input_cache = (
            WidestWindowCache(snapshot, get_window_start(min(run_days)))
            if len(run_days) > 1
            else None
        )
        build_inputs = (
            input_cache.build_model_inputs
            if input_cache
            else partial(build_model_inputs, snapshot)
        )
        for run_day in run_days:
            with scratch_scope(snapshot.spark):
                inputs = Warehouse(snapshot.spark)
                with scoped_settings(snapshot.spark, _INTERMEDIATE_WRITE_CONF):
                    build_inputs(inputs, get_window_start(run_day))
                detect_rings(
                    warehouse,
                    run_day.year,
                    run_day.month,
                    run_day.day,
                    snapshot.rules,
                    inputs,
                )


def read_daily_result(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Read only the result partition for ``run_day``. The returned rows are unaffected by later reruns of that day."""
    return warehouse.read(tables.RING_RESULTS, tables.result_partition(run_day))


def read_all_results(
    warehouse: Warehouse, category: str = tables.MODEL_CATEGORY
) -> DataFrame:
    """Read the results of all run days, including the ``year``, ``month`` and ``day`` partition columns."""
    return warehouse.read_partitions(tables.RING_RESULTS, category=category)
