"""Jobs that maintain the trusted phones table and the member whitelist derived from it."""

from pyspark.sql import DataFrame

from ringlink.plans import cleaning
from ringlink.plans.lists import member_whitelist
from ringlink.plans.snapshot import Snapshot
from ringlink.sources import tables
from ringlink.sources.text import read_whitelist_lines
from ringlink.sources.warehouse import Warehouse


def load_trusted_phones(warehouse: Warehouse, text_path: str) -> DataFrame:
    """Overwrite the trusted phones table from a space-delimited text file or a directory of such files."""
    lines = read_whitelist_lines(warehouse.spark, text_path)
    return warehouse.replace(tables.TRUSTED_PHONES, cleaning.trusted_phones(lines))


def trusted_phones(snapshot: Snapshot, warehouse: Warehouse) -> DataFrame:
    """Return the union of trusted phones from the sources and from the last loaded text file, if any."""
    if not warehouse.has(tables.TRUSTED_PHONES):
        return snapshot.trusted_phones
    return snapshot.trusted_phones.union(warehouse.read(tables.TRUSTED_PHONES))


def build_member_whitelist(snapshot: Snapshot, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table of members who must never be blocked."""
    whitelist = member_whitelist(
        snapshot.orders, snapshot.members, trusted_phones(snapshot, warehouse)
    )
    return warehouse.replace(tables.MEMBER_WHITELIST, whitelist)
