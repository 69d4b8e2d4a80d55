"""Build identities (one per buyer, current device and historical receiver) and derive their link values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.functions.parsing import (
    MISSING_TEXT,
    TIME_FORMAT,
    UNKNOWN_CODE,
    street_of,
)
from ringlink.operators.joins import skew_join
from ringlink.plans.cleaning import MEMBER_TIME_COLUMNS, RECEIVER_COLUMNS
from ringlink.sources.scratch import materialise

IDENTITY_COLUMNS = ("member_id", "ip", "device_id", *RECEIVER_COLUMNS)

# Plain (single-column) link dimensions mapped to their columns, followed by the pairs that form composite keys.
PLAIN_DIMENSIONS = {
    "device": "device_id",
    "phone": "recept_phone",
    "street": "street",
    "ip": "ip",
    "name": "recept_name",
}
COMPOSITE_DIMENSIONS = (
    "ip_name",
    "ip_phone",
    "ip_street",
    "ip_device",
    "device_name",
    "device_phone",
    "device_street",
    "phone_street",
    "phone_name",
    "name_street",
)
# The dimensions that the model counts and scores, in the order of the feature table's count columns.
DIMENSIONS = (
    "ip_phone",
    "ip_name",
    "ip_street",
    "device_name",
    "device_phone",
    "device_street",
    *PLAIN_DIMENSIONS,
)

_IDS_PER_SEGMENT_BITS = 16


def key_value(dimension: str) -> str:
    """Return a SQL expression for a dimension's value. Composites are ``|``-delimited, and null if either part is."""
    return " || '|' || ".join(PLAIN_DIMENSIONS[part] for part in dimension.split("_"))


def has_value_sql(dimension: str) -> str:
    """Return a SQL predicate that is true when :func:`key_value` evaluates to a non-null value."""
    return " AND ".join(
        f"{PLAIN_DIMENSIONS[part]} IS NOT NULL" for part in dimension.split("_")
    )


def last_use_of_receivers(purchases: DataFrame) -> DataFrame:
    """Return the latest ``sale_time`` for each member and receiver."""
    return purchases.groupBy("member_id", *RECEIVER_COLUMNS).agg(
        expr("max(sale_time) AS sale_time")
    )


def build_identities(receivers: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each buyer's distinct receiver and device combinations, with ``street`` and ``last_sale_time``.

    ``receivers`` can be purchases or the output of :func:`last_use_of_receivers`. Rows are deduplicated after the
    join, when they are already partitioned by member, so that addresses are shuffled only once.
    """
    joined = skew_join(
        receivers.select("member_id", *RECEIVER_COLUMNS, "sale_time"),
        devices,
        "member_id",
        "left",
    )
    deduplicated = joined.groupBy(*IDENTITY_COLUMNS).agg(
        expr("max(sale_time) AS last_sale_time")
    )
    return deduplicated.select(
        *IDENTITY_COLUMNS,
        street_of("recept_address_detail").alias("street"),
        "last_sale_time",
    )


def materialise_identities(purchases: DataFrame, devices: DataFrame) -> DataFrame:
    """Materialise all identities so that later stages can reuse them and their unique ``identity_id`` stays stable."""
    identities = build_identities(purchases, devices)
    return materialise(
        identities.selectExpr("*", "monotonically_increasing_id() AS identity_id")
    )


def with_composite_keys(identities: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the identity columns, the street and the ten composite keys, followed by ``extra_columns``."""
    composite_exprs = (
        f"{key_value(dimension)} AS {dimension}" for dimension in COMPOSITE_DIMENSIONS
    )
    return identities.selectExpr(
        *IDENTITY_COLUMNS, "street", *composite_exprs, *extra_columns
    )


def unpivot_keys(
    identities: DataFrame, dimensions: Iterable[str], *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per identity and dimension: ``extra_columns``, ``dimension`` and a nullable ``key_value``.

    Unlike ``unpivot``, ``stack`` preserves partitioning, so data already partitioned by member needs no extra shuffle.
    """
    stack_args = [f"'{dimension}', {key_value(dimension)}" for dimension in dimensions]
    return identities.selectExpr(
        *extra_columns,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, key_value)",
    )


def count_members_per_key(keys: DataFrame) -> DataFrame:
    """Count distinct members for each ``dimension`` and non-null ``key_value``."""
    return (
        keys.where("key_value IS NOT NULL")
        .groupBy("dimension", "key_value")
        .agg(expr("count(DISTINCT member_id) AS member_count"))
    )


def key_member_counts(identities: DataFrame) -> DataFrame:
    """Count distinct members per key value for all scored dimensions in a single aggregation."""
    return count_members_per_key(unpivot_keys(identities, DIMENSIONS, "member_id"))


def _member_segments(identities: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    member_keys = unpivot_keys(identities, dimensions, "member_id").where(
        "key_value IS NOT NULL"
    )
    return member_keys.groupBy(
        "dimension",
        "key_value",
        expr(f"shiftright(member_id, {_IDS_PER_SEGMENT_BITS})"),
    ).agg(
        expr("min(member_id) AS first_member_id"),
        expr("bigint(size(collect_set(member_id))) AS member_count"),
        expr(
            "array_join(cast(sort_array(collect_set(member_id)) AS array<string>), ',') AS member_list"
        ),
    )


def shared_key_segments(identities: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Return sorted, comma-separated member IDs for each shared key value, with one row per range of 65,536 IDs."""
    segments = _member_segments(identities, dimensions)
    shared_keys = (
        segments.groupBy("dimension", "key_value")
        .agg(expr("sum(member_count) AS members"))
        .where("members > 1")
    )
    return skew_join(segments, shared_keys, ["dimension", "key_value"], "left_semi")


def shared_key_index(identities: DataFrame, dimension: str) -> DataFrame:
    """Return the member count and sorted, comma-separated member IDs for each shared value of ``dimension``.

    IDs are sorted and formatted in segments distributed across the cluster, then concatenated in the task that writes
    the list. Use :func:`shared_key_segments` if a list is too long for a single column value.
    """
    sorted_segments_sql = (
        "sort_array(collect_list(struct(first_member_id, member_list))).member_list"
    )
    return (
        _member_segments(identities, [dimension])
        .groupBy("key_value")
        .agg(
            expr("sum(member_count) AS member_count"),
            expr(f"array_join({sorted_segments_sql}, ',') AS member_list"),
        )
        .where("member_count > 1")
    )


def with_placeholders(identities: DataFrame, members: DataFrame) -> DataFrame:
    """Join identities to member attributes in warehouse format: timestamps as strings and placeholders for nulls."""
    total_columns = [
        f"online_total_{amount}_amt" for amount in ("sale", "discount", "need")
    ]
    time_exprs = (
        f"date_format({column}, '{TIME_FORMAT}') AS {column}"
        for column in MEMBER_TIME_COLUMNS
    )
    joined = skew_join(identities, members, "member_id", "left")
    formatted = joined.selectExpr(
        *IDENTITY_COLUMNS, "street", *time_exprs, "ecp_ind", *total_columns
    )
    defaults = {"string": f"'{MISSING_TEXT}'", "int": UNKNOWN_CODE, "double": "0D"}
    return formatted.selectExpr(
        *(
            (
                f"coalesce({name}, {defaults[dtype]}) AS {name}"
                if dtype in defaults
                else name
            )
            for name, dtype in formatted.dtypes
        )
    )
