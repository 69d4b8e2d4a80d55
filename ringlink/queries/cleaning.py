"""Queries for source cleaning and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ringlink.plans.identities import with_placeholders
from ringlink.plans.quality import source_quality
from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one typed row per order, with missing strings as null, validity flags and the street of its address."""
    return Snapshot.open(spark, source_dir).orders.drop("sale_time_text").distinct()


def clean_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one typed row per member. Unparseable timestamps and codes become null instead of failing the job."""
    return Snapshot.open(spark, source_dir).members


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicates, unparseable timestamps, missing link values and orphaned IDs per source, as a pre-run check."""
    return source_quality(Snapshot.open(spark, source_dir).raw)


def sentinel_identity_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export buyer identities for consumers that expect string timestamps and sentinel values instead of nulls."""
    snapshot = Snapshot.open(spark, source_dir)
    export_df = with_placeholders(snapshot.identities, snapshot.members)
    return Warehouse(spark, output_dir).replace(tables.SENTINEL_IDENTITIES, export_df)
