"""A snapshot of the source tables and the derived stages shared by jobs and analyses."""

from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ringlink.concurrency import computed_once, run_concurrently, stage
from ringlink.operators.joins import bitmap_prefilter
from ringlink.operators.ranking import latest_rows
from ringlink.operators.threshold_join import ThresholdJoin
from ringlink.plans import cleaning, devices, features, identities, lists, similarity
from ringlink.plans.legacy_scoring import LegacyScoring
from ringlink.plans.ring_model import RingModel
from ringlink.rules import DEFAULT_RULES, RingRules
from ringlink.session import configure
from ringlink.sources.raw import read_source
from ringlink.sources.scratch import materialise


class Snapshot:
    """Typed source tables and derived stages, each built lazily and at most once per snapshot.

    Reuse a snapshot to run several queries on the same data, and open a new one when the sources have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        rules: RingRules = DEFAULT_RULES,
        last_day: date | None = None,
        phones_saved_on: date | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.rules = rules
        self.last_day = last_day
        self._phones_saved_on = phones_saved_on
        self._stored_history: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, rules: RingRules = DEFAULT_RULES
    ) -> Self:
        """Configure the session and open ``source_dir``: a directory of ``NAME.parquet`` tables, or ``catalog:NAME``."""
        return cls(configure(spark), source_dir, rules)

    def until(self, last_day: date, phones_saved_on: date | None = None) -> Self:
        """Return a snapshot as of ``last_day``, excluding later orders, events, coupons and exemptions.

        If ``phones_saved_on`` is set, use the phone whitelist saved on that date instead of the current one.
        """
        snapshot = type(self)(
            self.spark, self.source_dir, self.rules, last_day, phones_saved_on
        )
        if self.last_day is None:
            snapshot._stored_history = self._stored_history
        return snapshot

    def for_many_nights(self) -> Self:
        """Return a copy that materialises the join of orders to devices and IPs once, for reuse by :meth:`until`.

        The copy reads a table in the current scratch scope and must not be used after that scope exits.
        """
        snapshot = type(self)(
            self.spark,
            self.source_dir,
            self.rules,
            self.last_day,
            self._phones_saved_on,
        )
        snapshot._stored_history = materialise(
            self._with_ips(self._orders_with_devices().distinct())
        )
        return snapshot

    @computed_once
    def raw(self, name: str) -> DataFrame:
        """Read a raw source table and validate it against its declared schema."""
        df = read_source(self.spark, self.source_dir, name)
        return cleaning.filter_as_of(name, df, self.last_day) if self.last_day else df

    @stage
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("order_snap"))

    @stage
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw("order_details"))

    @stage
    def members(self) -> DataFrame:
        return cleaning.clean_members(self.raw("member_snap"))

    @stage
    def coupons(self) -> DataFrame:
        return cleaning.clean_coupons(self.raw("member_coupons"))

    @stage
    def sign_ins(self) -> DataFrame:
        return cleaning.sign_ins(self.raw("tracking_events"))

    @stage
    def exemptions(self) -> DataFrame:
        return cleaning.clean_exemptions(self.raw("exemptions"))

    @stage
    def stopped_orders(self) -> DataFrame:
        return cleaning.clean_abnormal_orders(self.raw("abnormal_orders"))

    @stage
    def trusted_phones(self) -> DataFrame:
        if self._phones_saved_on:
            whitelist_history = self.raw("phone_whitelist_history")
            return cleaning.trusted_phones(
                whitelist_history.where(f"saved_day = '{self._phones_saved_on}'")
            )
        return cleaning.trusted_phones(self.raw("phone_whitelist"))

    @stage
    def whitelist(self) -> DataFrame:
        return lists.member_whitelist(self.orders, self.members, self.trusted_phones)

    @stage
    def checkout_ips(self) -> DataFrame:
        return devices.checkout_ips(cleaning.clean_checkouts(self.raw("parent_orders")))

    @stage
    def line_devices(self) -> DataFrame:
        return devices.line_devices(self.lines)

    @stage
    def order_devices(self) -> DataFrame:
        return devices.order_devices(
            devices.traceable_orders(self.orders), self.checkout_ips, self.line_devices
        )

    @stage
    def tracked_devices(self) -> DataFrame:
        return devices.latest_sign_ins(self.sign_ins)

    @stage
    def member_devices(self) -> DataFrame:
        return devices.member_devices(self.tracked_devices, self._device_history())

    def _device_history(self) -> DataFrame:
        """Return orders that have a device, with their IPs. Includes at least each member's latest such orders."""
        if self._stored_history is None:
            return self._with_ips(
                latest_rows(
                    self._orders_with_devices().drop("order_no"),
                    "member_id",
                    "sale_time",
                )
            )
        return self._stored_history.where(
            f"date(sale_time) <= DATE '{self.last_day or date.max}'"
        )

    def _orders_with_devices(self) -> DataFrame:
        return devices.orders_with_devices(
            devices.traceable_orders(self.orders), self.lines
        )

    def _with_ips(self, orders: DataFrame) -> DataFrame:
        return devices.with_checkout_ips(
            orders, cleaning.clean_checkouts(self.raw("parent_orders"))
        )

    @stage
    def identities(self) -> DataFrame:
        return identities.materialise_identities(
            cleaning.member_purchases(self.orders), self.member_devices
        )

    @stage
    def shared_values(self) -> DataFrame:
        return features.materialise_shared_counts(self.identities)

    def store_common_stages(self) -> list[DataFrame]:
        """Eagerly materialise the stages shared by all run days, so they outlive each run's scratch scope."""
        return [self.identities, self.shared_values]

    def counted_identities(self, window_start: date) -> DataFrame:
        return features.with_key_counts(
            self.identities, self.shared_values, window_start
        )

    def behaviour_sources(self, window_start: date) -> list[DataFrame]:
        """Return members and coupons, prefiltered to drop most members with no activity on or after ``window_start``."""
        active_identities = self.identities.where(features.is_active_sql(window_start))
        return [
            bitmap_prefilter(df, active_identities, "member_id")
            for df in (self.members, self.coupons)
        ]

    def features(self, window_start: date) -> DataFrame:
        return features.member_features(
            self.counted_identities(window_start), *self.behaviour_sources(window_start)
        )

    def modelled_orders(self, window_start: date) -> DataFrame:
        return features.modelled_orders(
            self.orders, features.recent_purchases(self.orders, window_start)
        )

    @computed_once
    def model(self, run_day: date) -> RingModel:
        """Build the ring model for members who are active as of ``run_day``."""
        features_df = self.features(self.rules.window_start(run_day)).drop(
            *identities.COMPOSITE_DIMENSIONS
        )
        return RingModel(
            materialise(features_df), cleaning.member_purchases(self.orders), self.rules
        )

    def suspects(self, run_day: date) -> DataFrame:
        return lists.suspect_rows(
            self.model(run_day).ring_features, self.orders, self.members
        )

    def block_list(self, run_day: date) -> DataFrame:
        """Return the block list the publishing job would produce for ``run_day``, without writing to an output directory."""
        return lists.block_list(
            self.suspects(run_day), self.trusted_phones, self.whitelist, self.exemptions
        )

    @stage
    def spend_profiles(self) -> DataFrame:
        return similarity.spend_profiles(
            self.orders, self.lines, self.members, self.coupons
        )

    @stage
    def similarity_search(self) -> ThresholdJoin:
        materialised_inputs = run_concurrently(
            self.spark,
            lambda: self.identities,
            lambda: materialise(self.spend_profiles),
        )
        return similarity.similarity_search(*materialised_inputs, self.rules.tile_side)

    @stage
    def similarity_rings(self) -> DataFrame:
        return similarity.similarity_rings(self.similarity_search)

    @stage
    def legacy_scoring(self) -> LegacyScoring:
        return LegacyScoring(
            self.similarity_rings,
            self.identities,
            self.orders,
            self.members,
            self.coupons,
        )
