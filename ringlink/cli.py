"""Run ringlink's jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.jobs import (
    cases,
    daily,
    detection,
    features,
    history,
    indexes,
    legacy,
    publishing,
    training,
    whitelists,
)
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.catalogue import NAMED_QUERIES
from ringlink.rules import DEFAULT_RULES
from ringlink.session import create_session
from ringlink.sources import tables
from ringlink.sources.literals import literal_table
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.clusters import DeviceClusters
from ringlink.streaming.orders import (
    LiveInterception,
    OrderDevices,
    OrderInterception,
    PurchaseBursts,
)
from ringlink.streaming.rings import RingRefresh
from ringlink.streaming.sign_ins import LatestDevices, SharedDeviceAlerts

# Streaming job factories. Each takes the warehouse, a snapshot of the static tables, and the window start.
_STREAMS = {
    LatestDevices.name: lambda warehouse, *_: LatestDevices(warehouse),
    SharedDeviceAlerts.name: lambda warehouse, *_: SharedDeviceAlerts(warehouse),
    PurchaseBursts.name: lambda warehouse, *_: PurchaseBursts(warehouse),
    OrderDevices.name: lambda warehouse, standing, _: OrderDevices(
        warehouse, standing.checkout_ips, standing.line_devices
    ),
    OrderInterception.name: lambda warehouse, standing, _: OrderInterception(
        warehouse, warehouse.read(tables.CURRENT_BLOCK_LIST), standing.line_devices
    ),
    LiveInterception.name: lambda warehouse, standing, _: LiveInterception(
        warehouse, standing.line_devices
    ),
    RingRefresh.name: RingRefresh,
}

_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}

# A command's options are derived from its function signature; parameters without a default are required.
_OPTIONS = {
    "sources": {
        "help": "folder with one NAME.parquet per source table, or catalog:DATABASE"
    },
    "output": {"help": "folder for tables and reports, or catalog:DATABASE"},
    "run_day": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; the activity window starts 30 days earlier",
    },
    "run_days": {"type": date.fromisoformat, "nargs": "+", "help": "yyyy-mm-dd ..."},
    "earlier_day": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; a published day before the run day",
    },
    "standing": {
        "action": "store_true",
        "help": "publish from all stored days, so that lapsed rings stay blocked",
    },
    "keep_superseded": {
        "type": int,
        "help": "how many of the versions that this run writes and replaces are kept",
    },
    "table": {"choices": _TABLES, "metavar": "TABLE", "help": "one of: %(choices)s"},
    "version": {"help": "a name that the versions command shows"},
    "text_file": {
        "help": "one trusted phone per line, optionally followed by a space and a remark"
    },
    "members": {"type": int, "nargs": "+", "help": "member ids"},
    "phones": {"nargs": "+", "help": "receiver phones, exactly as stored"},
    "rings": {"type": int, "nargs": "+", "help": "ring ids of the run day"},
    "delivery": {
        "type": int,
        "help": "number of the delivery, from 0; one that is merged already is skipped",
    },
    "job": {"choices": _STREAMS},
    "arrivals": {
        "help": "folder in which new Parquet files of the streamed table land"
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    },
    "name": {
        "choices": NAMED_QUERIES,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _daily(
    spark: SparkSession,
    sources: str,
    output: str,
    run_day: date,
    standing: bool = False,
) -> DataFrame:
    """Build features, find rings, publish the block list and export the reports."""
    return daily.run_daily(spark, run_day, sources, output, standing=standing)


def _catch_up(
    spark: SparkSession,
    sources: str,
    output: str,
    run_days: list[date],
    keep_superseded: int | None = None,
) -> None:
    """Run the daily job with the standing list for several run days, each on the source data as of that day."""
    daily.catch_up(
        Snapshot.open(spark, sources),
        Warehouse(spark, output, keep_superseded),
        run_days,
    )


def _features(spark: SparkSession, sources: str, output: str, run_day: date) -> None:
    """Rebuild the feature table and its related tables."""
    window_start = DEFAULT_RULES.window_start(run_day)
    features.build_features(
        Snapshot.open(spark, sources), Warehouse(spark, output), window_start
    )


def _detect(spark: SparkSession, output: str, run_day: date) -> None:
    """Run the model on the stored features and replace the run day's result."""
    detection.detect_rings(
        Warehouse(spark, output), run_day.year, run_day.month, run_day.day
    )


def _publish(spark: SparkSession, sources: str, output: str, run_day: date) -> None:
    """Publish the current block list from the run day's stored result."""
    publishing.publish(Snapshot.open(spark, sources), Warehouse(spark, output), run_day)


def _publish_standing(
    spark: SparkSession, sources: str, output: str, run_day: date
) -> None:
    """Publish the current block list from the results of all stored days, of which the run day is the latest."""
    publishing.publish_standing(
        Snapshot.open(spark, sources), Warehouse(spark, output), run_day
    )


def _republish(spark: SparkSession, sources: str, output: str, run_day: date) -> None:
    """Apply new exemptions to the run day's archived list, without running the model."""
    publishing.republish(
        Warehouse(spark, output), run_day, Snapshot.open(spark, sources).exemptions
    )


def _backfill(
    spark: SparkSession, sources: str, output: str, run_days: list[date]
) -> None:
    """Replace the results of several run days."""
    detection.backfill(
        Snapshot.open(spark, sources), Warehouse(spark, output), run_days
    )


def _revise(spark: SparkSession, sources: str, output: str, run_day: date) -> DataFrame:
    """Rerun the model for a stored day and export the members whose results changed."""
    warehouse = Warehouse(spark, output)
    return warehouse.export(
        f"{run_day}/revisions",
        history.rerun_and_compare(Snapshot.open(spark, sources), warehouse, run_day),
    )


def _backtest(
    spark: SparkSession, sources: str, run_days: list[date], run_day: date
) -> DataFrame:
    """Backtest the block lists of past days against the rings detected on the run day."""
    return history.backtest(
        Snapshot.open(spark, sources), run_days, hindsight_day=run_day
    )


def _track_rings(spark: SparkSession, output: str) -> None:
    """Rebuild the table of ring changes between the stored run days."""
    warehouse = Warehouse(spark, output)
    history.track_rings(history.read_result_history(warehouse), warehouse)


def _list_changes(
    spark: SparkSession, output: str, earlier_day: date, run_day: date
) -> DataFrame:
    """Export block list additions and removals between two published days, with reasons."""
    warehouse = Warehouse(spark, output)
    changes = history.compare_lists(warehouse, earlier_day, run_day)
    return warehouse.export(f"{run_day}/list_changes_since_{earlier_day}", changes)


def _versions(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Export a table's live and superseded versions, newest first, with their folders."""
    warehouse = Warehouse(spark, output)
    versions = sorted(
        warehouse.versions(_TABLES[table]),
        key=lambda version: version.name,
        reverse=True,
    )
    versions_df = literal_table(
        spark,
        versions,
        "partition string, version string, is_live boolean, folder string",
    )
    return warehouse.export(f"versions/{table}", versions_df.coalesce(1))


def _diff(spark: SparkSession, output: str, table: str, version: str) -> DataFrame:
    """Export the rows added or removed since a given version of a table or partition."""
    warehouse = Warehouse(spark, output)
    return warehouse.export(
        f"changes/{table}", warehouse.changes_since(_TABLES[table], version)
    )


def _restore(spark: SparkSession, output: str, table: str, version: str) -> None:
    """Restore a superseded version of a table or partition."""
    Warehouse(spark, output).restore(_TABLES[table], version)


def _look_up(
    spark: SparkSession,
    sources: str,
    output: str,
    run_day: date,
    members: list[int] | None = None,
    phones: list[str] | None = None,
    rings: list[int] | None = None,
) -> DataFrame:
    """Look up members, phones or rings in the stored tables and export the details of any matches."""
    warehouse = Warehouse(spark, output)
    cases_df = cases.create_cases(spark, members or (), phones or (), rings or ())
    result = cases.look_up_cases(
        warehouse, run_day, cases_df, Snapshot.open(spark, sources).members
    )
    return cases.export_cases(warehouse, run_day, result)


def _load_phones(spark: SparkSession, output: str, text_file: str) -> None:
    """Load trusted phones from a text file; later runs use them in addition to those in the sources."""
    whitelists.load_trusted_phones(Warehouse(spark, output), text_file)


def _index(spark: SparkSession, sources: str, output: str) -> None:
    """Rebuild the indexes that map shared IPs and devices to members."""
    indexes.build_key_indexes(
        Snapshot.open(spark, sources).identities, Warehouse(spark, output)
    )


def _legacy(spark: SparkSession, sources: str, output: str, run_day: date) -> None:
    """Run the legacy similarity model and store its scores."""
    legacy.score_similarity_rings(
        Snapshot.open(spark, sources), Warehouse(spark, output), run_day
    )


def _train(spark: SparkSession, output: str, run_day: date) -> DataFrame:
    """Fit both classifiers on a stored run and show their held-out results."""
    return training.train_classifiers(Warehouse(spark, output), run_day)


def _merge_clusters(
    spark: SparkSession, sources: str, output: str, delivery: int | None = None
) -> None:
    """Merge the sign-ins from one batch of tracking_events into the stored device clusters."""
    clusters = DeviceClusters(Warehouse(spark, output))
    clusters.merge(
        clusters.next_delivery() if delivery is None else delivery,
        Snapshot.open(spark, sources).sign_ins,
    )


def _stream(
    spark: SparkSession,
    job: str,
    arrivals: str,
    sources: str,
    output: str,
    run_day: date,
    every: str | None = None,
) -> None:
    """Run a streaming job; it resumes from its checkpoint in the output folder."""
    stream = _STREAMS[job](
        Warehouse(spark, output),
        Snapshot.open(spark, sources),
        DEFAULT_RULES.window_start(run_day),
    )
    stream.start(arrivals, every=every).awaitTermination()


def _query(
    spark: SparkSession,
    name: str,
    sources: str,
    output: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Show the first rows of a named query and, given an output folder, export the full result."""
    query = NAMED_QUERIES[name]
    kwargs = {
        "output_dir": output,
        "run_day": run_day,
        "window_start": run_day and DEFAULT_RULES.window_start(run_day),
    }
    query_params = inspect.signature(query).parameters
    df = query(
        spark,
        sources,
        **{
            key: value for key, value in kwargs.items() if value and key in query_params
        },
    )
    return Warehouse(spark, output).export(name, df) if output else df


_COMMANDS = {
    "daily": _daily,
    "catch-up": _catch_up,
    "features": _features,
    "detect": _detect,
    "publish": _publish,
    "publish-standing": _publish_standing,
    "republish": _republish,
    "backfill": _backfill,
    "revise": _revise,
    "backtest": _backtest,
    "track-rings": _track_rings,
    "list-changes": _list_changes,
    "versions": _versions,
    "diff": _diff,
    "restore": _restore,
    "look-up": _look_up,
    "load-phones": _load_phones,
    "index": _index,
    "legacy": _legacy,
    "train": _train,
    "merge-clusters": _merge_clusters,
    "stream": _stream,
    "query": _query,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringlink", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                required=parameter.default is parameter.empty,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringlink").setLevel(logging.INFO)
    result = _COMMANDS[command](create_session(f"ringlink {command}"), **options)
    if result is not None:
        result.show(truncate=False)
