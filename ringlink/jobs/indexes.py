"""The index job: build lookup tables that map each shared IP or device to its members."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from ringlink.concurrency import run_concurrently
from ringlink.plans.identities import shared_key_index, shared_key_segments
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse

_INDEXES = {"ip": tables.IP_INDEX, "device": tables.DEVICE_INDEX}


def build_key_indexes(identities: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild both index tables and return their union, with a ``dimension`` column identifying the index."""

    def build_index(dimension: str) -> DataFrame:
        stored_index = warehouse.replace(
            _INDEXES[dimension], shared_key_index(identities, dimension)
        )
        return stored_index.selectExpr(f"'{dimension}' AS dimension", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, *(partial(build_index, name) for name in _INDEXES)
        ),
    )


def build_key_segments(identities: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the segmented index, which splits the same member lists to bound cell and task size for hot keys."""
    return warehouse.replace(
        tables.KEY_SEGMENTS, shared_key_segments(identities, _INDEXES)
    )
