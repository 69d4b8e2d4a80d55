"""Queries for the legacy model, which compares buyers by weighted similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.jobs.legacy import score_similarity_rings
from ringlink.plans import legacy_scoring
from ringlink.plans.cleaning import clean_shipments
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import LEGACY_RUN_DAY
from ringlink.sources.warehouse import Warehouse


def spend_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the per-buyer spending and coupon metrics used by the similarity model."""
    return Snapshot.open(spark, source_dir).spend_profiles


def similar_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all buyer pairs above the similarity threshold. The search is exact but avoids a full cross join."""
    pairs_df = Snapshot.open(spark, source_dir).similarity_search.pairs()
    return pairs_df.selectExpr("member_a", "member_b", "total_points AS points")


def similarity_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the legacy model's rings: connected components of more than five similar buyers."""
    return Snapshot.open(spark, source_dir).similarity_rings


def legacy_ring_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the base rows for legacy scoring: all combinations of each ring member's devices, orders and claims."""
    return Snapshot.open(spark, source_dir).legacy_scoring.base_rows()


def legacy_register_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the legacy registration score, which is high for large rings with few registration dates and devices."""
    raw_scores_df = Snapshot.open(spark, source_dir).legacy_scoring.raw_register()
    return legacy_scoring.with_scaled_score(raw_scores_df, "register_score")


def legacy_money_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the legacy payment score from the size and uniformity of the share members pay without coupons."""
    raw_scores_df = Snapshot.open(spark, source_dir).legacy_scoring.raw_money()
    return legacy_scoring.with_scaled_score(raw_scores_df, "money_score")


def legacy_coupon_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the legacy coupon score, which is high when ring members claim and buy at the same times of day."""
    raw_scores_df = Snapshot.open(spark, source_dir).legacy_scoring.raw_coupon()
    return legacy_scoring.with_scaled_score(raw_scores_df, "coupon_score")


def legacy_ring_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = LEGACY_RUN_DAY,
) -> DataFrame:
    """Run the legacy scoring job: combine the three scores and write them with each ring member's identities."""
    return score_similarity_rings(
        Snapshot.open(spark, source_dir), Warehouse(spark, output_dir), run_day
    )


def legacy_member_receivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the legacy member table: each member's order devices, with every receiver and shipment phone."""
    snapshot = Snapshot.open(spark, source_dir)
    shipments_df = clean_shipments(snapshot.raw("sub_orders"))
    return legacy_scoring.member_receivers(
        snapshot.orders, shipments_df, snapshot.members, snapshot.order_devices
    )


def order_key_member_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count members per order device, IP and street over the full order history, not just their latest device."""
    snapshot = Snapshot.open(spark, source_dir)
    return legacy_scoring.order_key_member_counts(
        snapshot.orders, snapshot.order_devices
    )
