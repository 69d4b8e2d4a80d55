"""The feature job: build the model, publishing and report inputs from the raw sources."""

from datetime import date

from pyspark.sql import DataFrame

from ringlink.concurrency import run_concurrently
from ringlink.jobs.whitelists import build_member_whitelist
from ringlink.plans.behaviour import BEHAVIOUR_DEFAULTS
from ringlink.plans.features import (
    COUNT_COLUMNS,
    modelled_orders_with_last_sale,
    is_active_sql,
    member_features,
    modelled_orders,
    with_key_counts,
)
from ringlink.plans.identities import COMPOSITE_DIMENSIONS, with_composite_keys
from ringlink.plans.reports import members_per_period
from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.scratch import materialise_all
from ringlink.sources.warehouse import Warehouse


def build_model_inputs(
    snapshot: Snapshot, warehouse: Warehouse, window_start: date
) -> DataFrame:
    """Rebuild both model input tables for members active on or after ``window_start``; return the features."""
    active_identities = snapshot.identities.where(is_active_sql(window_start))
    features, _ = run_concurrently(
        snapshot.spark,
        lambda: warehouse.replace(
            tables.MEMBER_FEATURES, snapshot.features(window_start)
        ),
        lambda: warehouse.replace(
            tables.MODELLED_ORDERS, modelled_orders(snapshot.orders, active_identities)
        ),
    )
    return features


class WidestWindowCache:
    """Model inputs materialised once for the earliest window start. Later windows are derived by filtering."""

    def __init__(self, snapshot: Snapshot, window_start: date):
        self._window_start = window_start
        with_counts = with_key_counts(
            snapshot.identities, snapshot.shared_values, window_start, "last_sale_time"
        )
        features = member_features(
            with_counts, *snapshot.behaviour_sources(window_start), "last_sale_time"
        )
        orders = modelled_orders_with_last_sale(
            snapshot.orders, snapshot.identities.where(is_active_sql(window_start))
        )
        self._features, self._orders = materialise_all(
            features.drop(*COMPOSITE_DIMENSIONS), orders
        )

    def build_model_inputs(self, warehouse: Warehouse, window_start: date) -> DataFrame:
        """Build the same tables as :func:`build_model_inputs` for the cached window or a later one, without joins."""
        if window_start < self._window_start:
            raise ValueError(
                f"The stored inputs only cover windows from {self._window_start} on"
            )
        features, orders = (
            df.where(is_active_sql(window_start))
            for df in (self._features, self._orders)
        )
        features = with_composite_keys(features, *BEHAVIOUR_DEFAULTS, *COUNT_COLUMNS)
        stored_features, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(tables.MEMBER_FEATURES, features),
            lambda: warehouse.replace(
                tables.MODELLED_ORDERS, orders.drop("last_sale_time")
            ),
        )
        return stored_features


def build_population(snapshot: Snapshot, warehouse: Warehouse) -> DataFrame:
    """Rebuild the members-per-period table, which provides the denominators for the statistics report."""
    return warehouse.replace(
        tables.MEMBERS_PER_PERIOD, members_per_period(snapshot.orders, snapshot.members)
    )


def build_features(
    snapshot: Snapshot, warehouse: Warehouse, window_start: date
) -> DataFrame:
    """Rebuild the model inputs, all identities, the population and the member whitelist; return the features."""
    features, *_ = run_concurrently(
        snapshot.spark,
        lambda: build_model_inputs(snapshot, warehouse, window_start),
        lambda: warehouse.replace(
            tables.MEMBER_IDENTITIES, with_composite_keys(snapshot.identities)
        ),
        lambda: build_population(snapshot, warehouse),
        lambda: build_member_whitelist(snapshot, warehouse),
    )
    return features
