"""The end-to-end daily pipeline: features, model, block list, validation and reports."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ringlink.concurrency import run_concurrently
from ringlink.jobs import reports
from ringlink.jobs.detection import detect_rings
from ringlink.jobs.features import build_features
from ringlink.jobs.publishing import Publication, read_archived_list
from ringlink.plans.snapshot import Snapshot
from ringlink.rules import DEFAULT_RULES, RingRules
from ringlink.sources import tables
from ringlink.sources.literals import literal_table
from ringlink.sources.raw import SOURCE_SCHEMAS
from ringlink.sources.scratch import scratch_scope
from ringlink.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DAILY_SOURCES = [
    name
    for name in SOURCE_SCHEMAS
    if name != "sub_orders" and not name.endswith("_history")
]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit for a failed stage, with capped exponential backoff starting at one second."""

    times: int = 10
    longest_pause_seconds: float = 60.0

    def pause_after(self, attempts: int) -> float:
        return min(2.0 ** (attempts - 1), self.longest_pause_seconds)


DEFAULT_RETRY_POLICY = RetryPolicy()
_NO_RETRIES = RetryPolicy(times=0)


class _RunLog:
    """Context manager that records each stage's outcome and replaces the day's run log partition on exit."""

    def __init__(self, warehouse: Warehouse, run_day: date):
        self._warehouse = warehouse
        self._run_day = run_day
        self._entries: list[tuple[str, bool, int, str | None]] = []

    def __enter__(self) -> "_RunLog":
        return self

    def __exit__(self, *_: object) -> None:
        entries = literal_table(
            self._warehouse.spark, self._entries, tables.RUN_LOG.columns
        )
        self._warehouse.replace(
            tables.RUN_LOG, entries.coalesce(1), {"day": self._run_day}
        )

    def record(self, stage: str, problem: str | None, attempts: int = 1) -> None:
        logger.log(
            logging.ERROR if problem else logging.INFO,
            "%s %s: %s",
            self._run_day,
            stage,
            problem or "done",
        )
        self._entries.append((stage, problem is None, attempts, problem))

    def run(
        self,
        stage: str,
        step: Callable[[], DataFrame],
        retries: RetryPolicy = _NO_RETRIES,
    ) -> DataFrame:
        attempts = 1
        while True:
            try:
                output = step()
            except Exception as error:
                if attempts > retries.times:
                    self.record(stage, f"{type(error).__name__}: {error}", attempts)
                    raise
                logger.warning(
                    "%s %s failed on attempt %d: %s",
                    self._run_day,
                    stage,
                    attempts,
                    error,
                )
                time.sleep(retries.pause_after(attempts))
                attempts += 1
            else:
                self.record(stage, None, attempts)
                return output


def run_daily(
    spark: SparkSession,
    run_day: date,
    source_dir: str,
    output_dir: str | None,
    rules: RingRules = DEFAULT_RULES,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
    *,
    standing: bool = False,
) -> DataFrame:
    """Call :func:`run_daily_stages` on a current snapshot of the sources."""
    snapshot = Snapshot.open(spark, source_dir, rules)
    warehouse = Warehouse(spark, output_dir)
    return run_daily_stages(snapshot, warehouse, run_day, retries, standing=standing)


def catch_up(
    snapshot: Snapshot,
    warehouse: Warehouse,
    run_days: Sequence[date],
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> None:
    """Process several run days chronologically with the standing list, each on the source data as of that day.

    A failed validation check does not stop later days. Each day's intermediate tables are freed before the next starts.
    """
    snapshot = snapshot.for_many_nights()
    for run_day in sorted(run_days):
        with scratch_scope(snapshot.spark):
            run_daily_stages(
                snapshot.until(run_day), warehouse, run_day, retries, standing=True
            )


def run_daily_stages(
    snapshot: Snapshot,
    warehouse: Warehouse,
    run_day: date,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
    *,
    standing: bool = False,
) -> DataFrame:
    """Run all stages, each on the stored upstream outputs, and return ``output_name`` and ``row_count``.

    The block list is built from the run day's rings or, if ``standing``, from those of all stored run days.

    A missing source column fails the run before anything is written. The model and publishing stages are retried;
    once retries are exhausted, the error is recorded in the run log and raised. An empty block list indicates bad
    input, so it is logged as a failed check, no reports are exported, and earlier reports for that day are withdrawn.
    """
    rules = snapshot.rules
    run_concurrently(
        snapshot.spark, *(partial(snapshot.raw, name) for name in DAILY_SOURCES)
    )

    with _RunLog(warehouse, run_day) as log:
        features = log.run(
            "features",
            partial(build_features, snapshot, warehouse, rules.window_start(run_day)),
        )
        run_model = partial(
            detect_rings, warehouse, run_day.year, run_day.month, run_day.day, rules
        )
        publication = Publication(snapshot, warehouse, run_day)
        steps = partial(log.run, "model", run_model, retries), partial(
            _try_prepare_publication, publication
        )
        result, _ = run_concurrently(snapshot.spark, *steps)
        log.run(
            "publish",
            publication.of_all_days if standing else publication.of_run_day,
            retries,
        )
        block_list = read_archived_list(warehouse, run_day)
        outputs = {
            "build_member_features": features,
            "modelled_orders": warehouse.read(tables.MODELLED_ORDERS),
            "members_per_period": warehouse.read(tables.MEMBERS_PER_PERIOD),
            "member_whitelist": warehouse.read(tables.MEMBER_WHITELIST),
            "detect_rings": result,
            "publish_block_list": block_list,
            "daily_order_details": warehouse.read(tables.DAILY_ORDER_DETAILS),
        }
        if block_list.isEmpty():
            log.record("check", "the published block list is empty")
            reports.withdraw_reports(warehouse, run_day)
            return _row_counts(outputs)
        log.record("check", None)
        return _row_counts(outputs).union(
            log.run("reports", partial(_export_reports, snapshot, warehouse, run_day))
        )


def _try_prepare_publication(publication: Publication) -> None:
    """Prepare the publication. Errors are only logged, because the publishing stage prepares again with retries."""
    try:
        publication.prepare()
    except Exception as error:
        logger.warning(
            "The publication could not be prepared beside the model: %s", error
        )


def _export_reports(
    snapshot: Snapshot, warehouse: Warehouse, run_day: date
) -> DataFrame:
    exports = {
        "daily_flagged_report": partial(
            reports.export_flagged_members, warehouse, run_day
        ),
        "intercepted_orders_report": partial(
            reports.export_intercepted_orders,
            warehouse,
            run_day,
            snapshot.stopped_orders,
        ),
        "ring_statistics_report": partial(
            reports.export_ring_statistics, warehouse, run_day
        ),
    }
    return _row_counts(
        dict(zip(exports, run_concurrently(snapshot.spark, *exports.values())))
    )


def _row_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    counts = (
        df.selectExpr(f"'{name}' AS output_name", "count(*) AS row_count")
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, counts)
