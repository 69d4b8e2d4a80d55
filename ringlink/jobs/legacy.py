"""Legacy ring scoring job."""

from datetime import date

from pyspark.sql import DataFrame

from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse


def score_similarity_rings(
    snapshot: Snapshot, warehouse: Warehouse, run_day: date
) -> DataFrame:
    """Overwrite the ring scores table and the run day's per-member partition, and return that partition."""
    scoring = snapshot.legacy_scoring
    scores = warehouse.replace(tables.LEGACY_RING_SCORES, scoring.ring_scores())
    partition = tables.result_partition(run_day, tables.LEGACY_CATEGORY)
    return warehouse.replace(
        tables.LEGACY_RING_RESULTS, scoring.result(scores), partition
    )
