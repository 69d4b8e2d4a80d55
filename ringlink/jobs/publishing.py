"""Jobs that publish the block list and maintain exemptions between runs."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringlink.concurrency import computed_once, run_concurrently
from ringlink.jobs.detection import (
    RESULT_RUN_DAY_EXPR,
    detect_rings,
    read_daily_result,
    read_all_results,
)
from ringlink.jobs.features import build_features
from ringlink.jobs.whitelists import trusted_phones
from ringlink.plans import lists
from ringlink.plans.list_changes import get_exclusion_reasons
from ringlink.plans.reports import order_details_on
from ringlink.plans.scoring import SCORE_COLUMNS
from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.scratch import materialise, scratch_scope
from ringlink.sources.warehouse import Warehouse


class _Allowlists(NamedTuple):
    phones: DataFrame
    whitelist: DataFrame
    exemptions: DataFrame


def read_archived_exemptions(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_partitions(tables.BLOCK_LIST_ARCHIVE, special=tables.EXEMPTED)


def add_exemptions(warehouse: Warehouse, exemptions: DataFrame) -> None:
    """Append typed exemptions to the archive, partitioned by entry day, skipping any that are already archived."""
    archived = read_archived_exemptions(warehouse)
    entries = exemptions.selectExpr(
        "*", "nullif(entry_day, '') AS day", f"'{tables.EXEMPTED}' AS special"
    )
    aligned_entries = archived.limit(0).unionByName(
        entries.drop("entry_day"), allowMissingColumns=True
    )
    warehouse.append(tables.BLOCK_LIST_ARCHIVE, aligned_entries.subtract(archived))


class Publication:
    """Build and publish a run day's block list from the stored model results and the allowlists.

    Source exemptions are appended to those archived by earlier runs, and all of them apply. If ``entered_before`` is
    set, only those with an earlier entry day apply. Exclusion reasons and the day's order lines are also written.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        warehouse: Warehouse,
        run_day: date,
        entered_before: date | None = None,
    ):
        self._snapshot = snapshot
        self._warehouse = warehouse
        self._run_day = run_day
        self._entered_before = entered_before

    @computed_once
    def prepare(self) -> None:
        """Archive new exemptions and write the order lines. Neither needs the model, so this can run alongside it."""
        snapshot = self._snapshot
        warehouse = self._warehouse
        details = order_details_on(self._run_day, snapshot.orders, snapshot.lines)
        run_concurrently(
            snapshot.spark,
            partial(
                add_exemptions,
                warehouse,
                snapshot.exemptions.where(self._in_time("entry_day")),
            ),
            partial(warehouse.replace, tables.DAILY_ORDER_DETAILS, details),
        )

    def of_run_day(self) -> DataFrame:
        """Build the block list from the run day's result, archive it, make it current, and return the archived copy."""
        snapshot = self._snapshot
        suspect_rows = lists.suspect_rows(
            read_daily_result(self._warehouse, self._run_day),
            snapshot.orders,
            snapshot.members,
        )
        with scratch_scope(snapshot.spark):
            suspects, allowlists = run_concurrently(
                snapshot.spark, partial(materialise, suspect_rows), self._sparing_lists
            )
            return self._make_current(
                suspects, lists.block_list(suspects, *allowlists), allowlists
            )

    def of_all_days(self) -> DataFrame:
        """Like :meth:`of_run_day`, but use all stored results so that inactive rings stay blocked.

        Also overwrites the scored suspects table and the cumulative block list, and returns the latter. Results after
        the snapshot's last day are ignored, so replaying a past run reproduces its original list.
        """
        snapshot = self._snapshot
        replace = self._warehouse.replace
        results = read_all_results(self._warehouse).selectExpr(
            "*", f"{RESULT_RUN_DAY_EXPR} AS run_day"
        )
        if snapshot.last_day:
            results = results.where(f"run_day <= DATE '{snapshot.last_day}'")
        scored_suspects = lists.suspect_rows(
            results, snapshot.orders, snapshot.members, "run_day", *SCORE_COLUMNS
        )
        write_suspects = partial(replace, tables.SCORED_SUSPECTS, scored_suspects)
        suspects, allowlists = run_concurrently(
            snapshot.spark, write_suspects, self._sparing_lists
        )
        cumulative_list = replace(
            tables.CUMULATIVE_BLOCK_LIST,
            lists.build_cumulative_list(lists.block_list(suspects, *allowlists)),
        )
        self._make_current(suspects, cumulative_list, allowlists)
        return cumulative_list

    def _in_time(self, day: str) -> str:
        bounds = {"<": self._entered_before, "<=": self._snapshot.last_day}
        predicates = (
            f"coalesce({day}, '') {operator} '{bound}'"
            for operator, bound in bounds.items()
            if bound
        )
        return " AND ".join(predicates) or "true"

    def _sparing_lists(self) -> _Allowlists:
        """Read the current allowlists, including any exemptions archived while the model was running."""
        self.prepare()
        return _Allowlists(
            trusted_phones(self._snapshot, self._warehouse),
            self._warehouse.read(tables.MEMBER_WHITELIST),
            read_archived_exemptions(self._warehouse).where(self._in_time("day")),
        )

    def _make_current(
        self, suspects: DataFrame, listed: DataFrame, allowlists: _Allowlists
    ) -> DataFrame:
        exemptions = allowlists.exemptions.selectExpr(
            "*", "coalesce(day, '') AS entry_day"
        )
        reasons = get_exclusion_reasons(suspects, allowlists.whitelist, exemptions)
        replace = self._warehouse.replace
        archived, _ = run_concurrently(
            self._warehouse.spark,
            partial(
                replace,
                tables.BLOCK_LIST_ARCHIVE,
                listed,
                tables.published_partition(self._run_day),
            ),
            partial(replace, tables.EXEMPTION_REASONS, reasons, {"day": self._run_day}),
        )
        replace(tables.CURRENT_BLOCK_LIST, archived)
        return archived


def publish(
    snapshot: Snapshot,
    warehouse: Warehouse,
    run_day: date,
    entered_before: date | None = None,
) -> DataFrame:
    """Publish the run day's stored result; see :meth:`Publication.of_run_day`."""
    return Publication(snapshot, warehouse, run_day, entered_before).of_run_day()


def run_model_and_publish(
    snapshot: Snapshot,
    warehouse: Warehouse,
    run_day: date,
    entered_before: date | None = None,
) -> DataFrame:
    """Run the feature and model jobs, then :func:`publish`, without the daily run's retries, check and reports."""
    build_features(snapshot, warehouse, snapshot.rules.window_start(run_day))
    detect_rings(warehouse, run_day.year, run_day.month, run_day.day, snapshot.rules)
    return publish(snapshot, warehouse, run_day, entered_before)


def publish_standing(
    snapshot: Snapshot, warehouse: Warehouse, latest_run_day: date
) -> DataFrame:
    """Publish the cumulative block list from all stored results; see :meth:`Publication.of_all_days`."""
    return Publication(snapshot, warehouse, latest_run_day).of_all_days()


def read_archived_list(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Read the block list as it was published on ``run_day``."""
    return warehouse.read(
        tables.BLOCK_LIST_ARCHIVE, tables.published_partition(run_day)
    )


def republish(
    warehouse: Warehouse, run_day: date, new_exemptions: DataFrame
) -> DataFrame:
    """Archive exemptions from complaints and immediately rebuild the current list from the run day's archived list."""
    add_exemptions(warehouse, new_exemptions)
    remaining = lists.drop_exempted(
        read_archived_list(warehouse, run_day), read_archived_exemptions(warehouse)
    )
    return warehouse.replace(tables.CURRENT_BLOCK_LIST, remaining)
