"""Queries for each stage of the feature pipeline, from raw sources to the feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.jobs.features import build_features
from ringlink.plans import behaviour, features, identities, reports
from ringlink.plans.cleaning import member_purchases
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import WINDOW_START
from ringlink.sources.scratch import materialise
from ringlink.sources.warehouse import Warehouse


def build_member_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    window_start: date = WINDOW_START,
) -> DataFrame:
    """Run the feature job and return its wide table of active members' identities, behaviour and key counts."""
    return build_features(
        Snapshot.open(spark, source_dir), Warehouse(spark, output_dir), window_start
    )


def latest_tracked_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the IPs and devices of each member's latest sign-in, keeping ties within the same second."""
    return Snapshot.open(spark, source_dir).tracked_devices


def order_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct (member, checkout IP, ordering device, sale time) rows for online orders since 2018."""
    return Snapshot.open(spark, source_dir).order_devices


def member_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tracked member's current devices and IPs, preferring the latest order over the latest sign-in."""
    return Snapshot.open(spark, source_dir).member_devices


def member_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every combination of each buyer's current devices and historical receivers, with its composite keys."""
    return identities.with_composite_keys(Snapshot.open(spark, source_dir).identities)


def key_member_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the buyers that share each value in each of the eleven link dimensions."""
    return identities.key_member_counts(Snapshot.open(spark, source_dir).identities)


def coupon_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's coupon claim count and the time and type of their latest claim."""
    return behaviour.coupon_features(Snapshot.open(spark, source_dir).coupons)


def member_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each buyer's registration, purchase and coupon features, with the model's defaults applied."""
    snapshot = Snapshot.open(spark, source_dir)
    buyers = member_purchases(snapshot.orders).select("member_id").distinct()
    return behaviour.with_behaviour(buyers, snapshot.members, snapshot.coupons)


def modelled_orders(
    spark: SparkSession, source_dir: str, window_start: date = WINDOW_START
) -> DataFrame:
    """Return the full history of valid orders for the members and receivers in the model."""
    return Snapshot.open(spark, source_dir).modelled_orders(window_start)


def scaled_key_counts(
    spark: SparkSession, source_dir: str, window_start: date = WINDOW_START
) -> DataFrame:
    """Scale each feature row's members-per-key counts by their standard deviation, to make dimensions comparable."""
    key_counts = Snapshot.open(spark, source_dir).counted_identities(window_start)
    return features.scaled_key_counts(materialise(key_counts))


def members_per_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the base population for ring statistics: registrations per year up to 2017, then buyers per month."""
    snapshot = Snapshot.open(spark, source_dir)
    return reports.members_per_period(snapshot.orders, snapshot.members)
