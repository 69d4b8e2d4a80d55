"""Update rings incrementally between nightly runs, recomputing only the members that a batch can affect."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from math import isqrt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ringlink.concurrency import run_concurrently
from ringlink.operators.joins import anti_join, bitmap_prefilter, skew_join
from ringlink.plans import devices
from ringlink.plans.behaviour import with_behaviour
from ringlink.plans.cleaning import RECEIVER_COLUMNS, member_purchases, clean_orders
from ringlink.plans.features import effective_dimension_sql, is_active_sql
from ringlink.plans.identities import (
    DIMENSIONS,
    build_identities,
    unpivot_keys,
    last_use_of_receivers,
)
from ringlink.plans.linkage import member_traits
from ringlink.plans.ring_model import linked_members, select_rings
from ringlink.plans.snapshot import Snapshot
from ringlink.sources.scratch import materialise, collect_aggregates
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.batch_table import (
    BatchTable,
    MergeFunction,
    upsert_by_key,
    sum_by_key,
)
from ringlink.streaming.job import StreamJob
from ringlink.streaming.keyed import PAGE_ROWS, LookupKeys, StaticTable
from ringlink.streaming.orders import OrderDeviceLookup

_KEY_COLUMNS = ("key_value", "dimension")

# Per dimension, the member count that a value must exceed to become a link key; None if no value qualifies.
_Thresholds = dict[str, int | None]


class RingRefresh(StreamJob):
    """Maintains the rings for all orders up to the latest batch. The ``standing`` tables are static.

    State tables store the member-to-value mapping and the member count of each value. A link can only change for a
    member whose values changed, or who has a value that crossed its threshold. Rings are recomputed for these members,
    their neighbours and the rest of their components, all fetched by index lookup. A full recompute is only needed when
    a batch changes the integer part of the street or name threshold, which is a statistic over all members.
    """

    name = "ring_refresh"
    source_table = "order_snap"

    def __init__(
        self,
        warehouse: Warehouse,
        standing: Snapshot,
        window_start: date,
        page_rows: int = PAGE_ROWS,
    ):
        super().__init__(warehouse)
        self._rules = standing.rules
        self._window_start = window_start
        behaviour = with_behaviour(
            standing.members.select("member_id"), standing.members, standing.coupons
        )
        self._tracer, self._tracked, self._traits = run_concurrently(
            self.spark,
            partial(
                OrderDeviceLookup,
                standing.checkout_ips,
                standing.line_devices,
                page_rows,
            ),
            partial(StaticTable, standing.tracked_devices, "member_id", page_rows),
            partial(
                StaticTable,
                member_traits(behaviour, self._rules),
                "member_id",
                page_rows,
            ),
        )

        def create_table(
            name: str, schema: str, merge: MergeFunction, **options: Any
        ) -> BatchTable:
            return BatchTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                merge,
                page_rows=page_rows,
                **options,
            )

        def create_counter_table(
            name: str,
            key_schema: str,
            counters: list[str],
            data_type: str = "bigint",
            **options: Any,
        ) -> BatchTable:
            schema = ", ".join(
                [key_schema, *(f"{counter} {data_type}" for counter in counters)]
            )
            return create_table(
                name,
                schema,
                sum_by_key(
                    [column.split()[0] for column in key_schema.split(",")], counters
                ),
                **options,
            )

        receiver_schema = ", ".join(
            [
                "member_id bigint",
                *(f"{column} string" for column in RECEIVER_COLUMNS),
                "sale_time timestamp",
            ]
        )
        self._receivers = create_table(
            "receivers", receiver_schema, last_use_of_receivers
        )
        order_device_schema = (
            "member_id bigint, ip string, device_id string, sale_time timestamp"
        )
        self._ordered = create_table(
            "ordered_from", order_device_schema, devices.latest_order_devices
        )
        # Counters per value: members, active identities, and active identities that use it for their street or name count.
        self._tallies = [
            "members",
            "active",
            *(f"{name}_rows" for name in self._rules.common_dimensions),
        ]
        self._holders = create_counter_table(
            "holders",
            "key_value string, dimension string, member_id bigint",
            ["active"],
        )
        self._values = create_counter_table(
            "values", "key_value string, dimension string", self._tallies
        )
        self._moments = create_counter_table(
            "moments", "dimension string, exponent int", ["total"], "decimal(38, 0)"
        )
        self._components = create_counter_table(
            "components",
            "member_id bigint, component_id bigint",
            ["members"],
            indexed_by=["member_id", "component_id"],
        )
        # Upsert by member; a row without a ring is a tombstone that removes the member.
        ring_schema = "ring_id bigint, ring_size bigint, member_id bigint"
        self.table = create_table(
            "table",
            ring_schema,
            upsert_by_key("member_id"),
            indexed_by=["member_id"],
            visible="ring_size > 0",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        order_columns = (
            "order_no",
            "parent_order_no",
            "member_id",
            "sale_time",
            "sale_time_text",
            "is_online",
            "is_valid",
        )
        return (
            clean_orders(source)
            .where("is_online AND member_id IS NOT NULL")
            .selectExpr(*order_columns, *RECEIVER_COLUMNS)
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        rows = materialise(rows)
        order_devices = self._tracer.order_devices(devices.traceable_orders(rows))
        self._commit(
            batch_id,
            (self._receivers, last_use_of_receivers(member_purchases(rows))),
            (self._ordered, devices.latest_order_devices(order_devices)),
        )
        snapshots = _read_signed_snapshots(
            partial(self._holdings, LookupKeys(rows, "member_id")), batch_id
        )
        signed_counts = snapshots.withColumns(
            {counter: expr(f"sign * {counter}") for counter in self._tallies}
        )
        deltas = materialise(
            sum_by_key([*_KEY_COLUMNS, "member_id"], self._tallies)(signed_counts)
        )
        changed_keys = LookupKeys(deltas, *_KEY_COLUMNS)
        value_counts = self._recount(
            deltas, changed_keys if changed_keys.are_few else None, batch_id
        )
        changed_counts = value_counts.where(self._is_changed)
        self._commit(
            batch_id,
            (self._holders, deltas.where("active <> 0")),
            (self._values, changed_counts),
            is_stored=True,
        )
        value_snapshots = self._tallies_after_and_before(changed_counts)
        self._moments.commit(batch_id, self._moment_changes(value_snapshots))

        thresholds = self._bars(batch_id)
        if batch_id and thresholds == self._bars(batch_id - 1):
            members_to_refresh = LookupKeys(
                self._affected(deltas, value_snapshots, thresholds, batch_id),
                "member_id",
            )
            link_keys = self._link_keys(members_to_refresh, thresholds, batch_id)
        else:
            members_to_refresh = LookupKeys(
                _get_distinct_members(self._receivers.read_unmerged(as_of=batch_id)),
                "member_id",
            )
            updated_counts = value_counts.withColumn(
                "members", expr("old_members + members")
            )
            link_keys = self._all_link_keys(
                self._values.read(batch_id) if changed_keys.are_few else updated_counts,
                thresholds,
                batch_id,
            )
        self._find_rings(members_to_refresh, link_keys, batch_id)

    def _commit(
        self,
        batch_id: int,
        *changes: tuple[BatchTable, DataFrame],
        is_stored: bool = False,
    ) -> None:
        run_concurrently(
            self.spark,
            *(
                partial(table.commit, batch_id, rows, is_stored)
                for table, rows in changes
            ),
        )

    @property
    def _is_changed(self) -> str:
        return " OR ".join(f"{counter} <> 0" for counter in self._tallies)

    def _recount(
        self, deltas: DataFrame, changed_keys: LookupKeys | None, batch_id: int
    ) -> DataFrame:
        """Materialise each counter's delta and previous total (``old_<counter>``) for every changed or shared value.

        A single aggregation sums the deltas and merges the state table, which is read in full unless ``changed_keys``
        is given.
        """
        previous = self._values.read_unmerged(changed_keys, batch_id - 1).selectExpr(
            *_KEY_COLUMNS, *self._tallies, "false AS is_new"
        )
        combined = previous.union(
            deltas.selectExpr(*_KEY_COLUMNS, *self._tallies, "true")
        )
        sums = combined.groupBy(*_KEY_COLUMNS).agg(
            *(
                expr(f"sum(if(is_new, {counter}, 0)) AS {counter}")
                for counter in self._tallies
            ),
            *(
                expr(f"sum(if(is_new, 0, {counter})) AS old_{counter}")
                for counter in self._tallies
            ),
        )
        return materialise(sums.where(f"{self._is_changed} OR old_members > 1"))

    def _tallies_after_and_before(self, value_counts: DataFrame) -> DataFrame:
        """Return each value's counters after the batch (``sign`` = 1) and before it (``sign`` = -1)."""
        after = ", ".join(f"old_{counter} + {counter}" for counter in self._tallies)
        before = ", ".join(f"old_{counter}" for counter in self._tallies)
        return value_counts.selectExpr(
            *_KEY_COLUMNS,
            f"stack(2, 1, {after}, -1, {before}) AS (sign, {', '.join(self._tallies)})",
        )

    def _holdings(self, members: LookupKeys, as_of: int) -> DataFrame:
        """Compute the counters per value and member for the given members."""
        receivers, order_devices = (
            table.read_unmerged(members, as_of)
            for table in (self._receivers, self._ordered)
        )
        common_dimensions = self._rules.common_dimensions
        identities = build_identities(
            receivers,
            devices.member_devices(self._tracked.matching(members), order_devices),
        )
        identities = identities.selectExpr(
            "*",
            f"{is_active_sql(self._window_start)} AS is_active",
            *(
                f"{effective_dimension_sql(name)} AS {name}_source"
                for name in common_dimensions
            ),
        )
        return (
            unpivot_keys(
                identities,
                DIMENSIONS,
                "member_id",
                "is_active",
                *(f"{name}_source" for name in common_dimensions),
            )
            .where("key_value IS NOT NULL")
            .groupBy(*_KEY_COLUMNS, "member_id")
            .agg(
                expr("1L AS members"),
                expr("count_if(is_active) AS active"),
                *(
                    expr(
                        f"count_if(is_active AND dimension = {name}_source) AS {name}_rows"
                    )
                    for name in common_dimensions
                ),
            )
        )

    def _moment_changes(self, value_snapshots: DataFrame) -> DataFrame:
        terms = ", ".join(
            f"struct('{name}', {exponent}, cast(sign * {name}_rows AS decimal(38, 0)){' * members' * exponent})"
            for name in self._rules.common_dimensions
            for exponent in range(3)
        )
        powers = value_snapshots.selectExpr(
            f"inline(array({terms})) AS (dimension, exponent, total)"
        )
        return sum_by_key(["dimension", "exponent"], ["total"])(powers)

    def _bars(self, as_of: int) -> _Thresholds:
        """Compute the link threshold for each dimension.

        Standard deviations are rounded down, since an integer count exceeds one if and only if it exceeds its floor.
        """
        moments = {
            (name, exponent): int(total)
            for name, exponent, total in self._moments.read(as_of).collect()
        }
        thresholds: _Thresholds = {
            kind.name: self._rules.shared_above for kind in self._rules.scoring.kinds
        }
        for name in self._rules.common_dimensions:
            count, total, sum_of_squares = (
                moments.get((name, exponent), 0) for exponent in range(3)
            )
            variance_numerator = count * sum_of_squares - total**2
            thresholds[name] = (
                isqrt(variance_numerator // (count * (count - 1)))
                if variance_numerator
                else None
            )
        return thresholds

    def _affected(
        self,
        deltas: DataFrame,
        value_snapshots: DataFrame,
        thresholds: _Thresholds,
        batch_id: int,
    ) -> DataFrame:
        """Return a set of members that includes both endpoints of every changed link and has no links to other members."""

        def lookup_holders(keys: DataFrame) -> DataFrame:
            return self._holders.read_matching(
                LookupKeys(keys, *_KEY_COLUMNS), batch_id
            )

        threshold_crossings = materialise(
            sum_by_key(_KEY_COLUMNS, ["sign"])(
                value_snapshots.where(_build_threshold_condition(thresholds))
            )
        )
        changed_members = _get_distinct_members(
            deltas.where("active <> 0"), lookup_holders(threshold_crossings)
        )
        link_keys = (
            self._link_keys(
                LookupKeys(changed_members, "member_id"), thresholds, batch_id
            )
            .select(*_KEY_COLUMNS, "key_size")
            .distinct()
        )
        link_keys = materialise(link_keys)
        candidates = self._with_partners(
            changed_members,
            materialise(skew_join(lookup_holders(link_keys), link_keys, _KEY_COLUMNS)),
        )
        affected_components = materialise(
            self._components.read_matching(
                LookupKeys(candidates, "member_id"), batch_id - 1
            )
        )
        return _get_distinct_members(
            candidates,
            self._components.read_matching(
                LookupKeys(affected_components, "component_id"), batch_id - 1
            ),
        )

    def _with_partners(
        self, changed_members: DataFrame, holders: DataFrame
    ) -> DataFrame:
        """Return ``changed_members`` and a superset of their neighbours among the ``holders`` of their values.

        One order through a shared gateway can pull in thousands of unchanged members. When they are the majority, they
        are grouped into one party, so that they are only compared with changed members and unlinked ones can be skipped.
        """
        unchanged_members = _get_distinct_members(
            anti_join(holders, changed_members, "member_id")
        )
        stats = collect_aggregates(
            unchanged_members, members="count(*)", party="min(member_id)"
        )
        candidates = changed_members.union(unchanged_members)
        if stats["members"] <= changed_members.count():
            return candidates
        parties = changed_members.selectExpr("*", "member_id AS party").union(
            unchanged_members.selectExpr("*", f"{stats['party']}L")
        )
        traits = self._traits.matching(candidates).join(parties, "member_id")
        return _get_distinct_members(
            changed_members, linked_members(holders, traits, self._rules)
        )

    def _link_keys(
        self, members: LookupKeys, thresholds: _Thresholds, batch_id: int
    ) -> DataFrame:
        member_keys = materialise(
            self._holdings(members, batch_id)
            .where("active > 0")
            .select(*_KEY_COLUMNS, "member_id")
        )
        shared_keys = self._values.read_matching(
            LookupKeys(member_keys, *_KEY_COLUMNS), batch_id
        ).where(_build_threshold_condition(thresholds))
        return skew_join(
            member_keys,
            shared_keys.selectExpr(*_KEY_COLUMNS, "members AS key_size"),
            _KEY_COLUMNS,
        )

    def _all_link_keys(
        self, value_counts: DataFrame, thresholds: _Thresholds, batch_id: int
    ) -> DataFrame:
        """Read all link keys from the holders table. ``value_counts`` has the ``members`` count of every shared value."""
        shared_keys = materialise(
            value_counts.where(_build_threshold_condition(thresholds)).selectExpr(
                *_KEY_COLUMNS, "members AS key_size"
            )
        )
        member_keys = skew_join(
            bitmap_prefilter(
                self._holders.read_unmerged(as_of=batch_id), shared_keys, *_KEY_COLUMNS
            ),
            shared_keys,
            _KEY_COLUMNS,
        )
        return sum_by_key([*_KEY_COLUMNS, "key_size", "member_id"], ["active"])(
            member_keys
        )

    def _find_rings(
        self, members: LookupKeys, link_keys: DataFrame, batch_id: int
    ) -> None:
        linked = linked_members(link_keys, self._traits.matching(members), self._rules)
        retractions = self._components.read_matching(members, batch_id - 1).withColumn(
            "members", lit(-1)
        )
        self._commit(
            batch_id,
            (
                self._components,
                retractions.union(linked.selectExpr("member_id", "component_id", "1")),
            ),
            (
                self.table,
                _get_distinct_members(retractions, linked).join(
                    select_rings(linked, self._rules), "member_id", "left"
                ),
            ),
        )


def _read_signed_snapshots(read: Callable[..., DataFrame], batch_id: int) -> DataFrame:
    """Union the results of ``read`` as of this batch (``sign`` = 1) and the previous batch (``sign`` = -1)."""
    return (
        read(as_of=batch_id)
        .selectExpr("*", "1 AS sign")
        .union(read(as_of=batch_id - 1).selectExpr("*", "-1"))
    )


def _build_threshold_condition(thresholds: _Thresholds) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {threshold}"
        for name, threshold in thresholds.items()
        if threshold is not None
    )
    return f"members > CASE dimension {cases} END"


def _get_distinct_members(*dfs: DataFrame) -> DataFrame:
    return materialise(
        reduce(DataFrame.union, (df.select("member_id") for df in dfs)).distinct()
    )
