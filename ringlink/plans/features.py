"""Build the model's features: recently active identities with member behaviour and member counts per link value."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ringlink.functions.moments import Moments
from ringlink.functions.parsing import in_date_range
from ringlink.operators.joins import semi_join, bitmap_prefilter, skew_join
from ringlink.operators.scaling import sample_deviations
from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS, filter_shared_key_rows
from ringlink.plans.behaviour import BEHAVIOUR_DEFAULTS, with_behaviour
from ringlink.plans.cleaning import (
    ORDER_AMOUNT_COLUMNS,
    RECEIVER_COLUMNS,
    member_purchases,
)
from ringlink.plans.identities import (
    COMPOSITE_DIMENSIONS,
    DIMENSIONS,
    IDENTITY_COLUMNS,
    PLAIN_DIMENSIONS,
    has_value_sql,
    unpivot_keys,
    with_composite_keys,
)
from ringlink.sources.scratch import materialise

COUNT_COLUMNS = tuple(f"n_{dimension}" for dimension in DIMENSIONS)

_HAS_COMPLETE_RECEIVER = " AND ".join(
    f"{column} IS NOT NULL" for column in RECEIVER_COLUMNS
)
_MODELLED_ORDER_COLUMNS = (
    "order_no",
    "member_id",
    *RECEIVER_COLUMNS,
    "sale_time",
    "is_settled",
    *ORDER_AMOUNT_COLUMNS,
)

# When an identity's value is null, fall back to the count of the first non-null dimension listed here.
_FALLBACK_DIMENSIONS = ("device", "phone")


def is_active_sql(window_start: date) -> str:
    """Return a SQL predicate for modelled identities: a complete receiver used on or after ``window_start``."""
    return f"{_HAS_COMPLETE_RECEIVER} AND last_sale_time >= timestamp'{window_start}'"


def effective_dimension_sql(dimension: str) -> str:
    """Return a SQL expression for the name of the dimension that supplies ``n_<dimension>`` after fallbacks."""
    return f"CASE {' '.join(f'WHEN {has_value_sql(name)} THEN {name!r}' for name in (dimension, *_FALLBACK_DIMENSIONS))} END"


def materialise_shared_counts(
    identities: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Materialise ``shared_<dimension>`` per ``identity_id``: the member count of each value with multiple members.

    The counts do not depend on the activity window. Each identity is shuffled once per plain value, and its composite
    keys are expanded only in the partition that counts their first part. Equal composite keys share the same prefix
    up to the first ``|``, even if a part contains that delimiter.
    """
    suffix_columns = [
        name
        for name in PLAIN_DIMENSIONS
        if any(dimension.endswith(f"_{name}") for dimension in DIMENSIONS)
    ]

    def build_stack_args(prefix: str) -> str:
        suffix_exprs = (
            (
                PLAIN_DIMENSIONS[name]
                if f"{prefix}_{name}" in DIMENSIONS
                else "string(NULL)"
            )
            for name in suffix_columns
        )
        return f"'{prefix}', {PLAIN_DIMENSIONS[prefix]}, {', '.join(suffix_exprs)}"

    stack_args = ", ".join(map(build_stack_args, PLAIN_DIMENSIONS))
    packed = identities.selectExpr(
        "member_id",
        "identity_id",
        f"stack({len(PLAIN_DIMENSIONS)}, {stack_args}) AS (plain, head, {', '.join(suffix_columns)})",
    )
    composite_args = ", ".join(
        f"plain || '_{name}', head || '|' || {name}" for name in suffix_columns
    )

    def unpack_keys(df: DataFrame) -> DataFrame:
        keys = df.selectExpr(
            "*",
            f"stack({len(suffix_columns) + 1}, plain, head, {composite_args}) AS (dimension, key_value)",
        )
        return keys.where("key_value IS NOT NULL").drop(
            "plain", "head", *suffix_columns
        )

    shared_keys = filter_shared_key_rows(
        packed.where("head IS NOT NULL"),
        ["key_value", "dimension"],
        packed_by="plain, substring_index(head, '|', 1)",
        unpack=unpack_keys,
        hot_rows=hot_key_min_rows,
    )
    count_exprs = (
        F.expr(f"max(if(dimension = '{name}', member_count, NULL)) AS shared_{name}")
        for name in DIMENSIONS
    )
    return materialise(shared_keys.groupBy("identity_id").agg(*count_exprs))


def with_key_counts(
    identities: DataFrame,
    shared_counts: DataFrame,
    window_start: date,
    *extra_columns: str,
) -> DataFrame:
    """Return active identities with ``n_<dimension>``: the number of members, active or not, sharing each value.

    Null values fall back to the device count, then the phone count. ``shared_counts`` must come from
    :func:`materialise_shared_counts` on the same identities.
    """
    active_identities = identities.where(is_active_sql(window_start))
    raw_counts = {
        name: f"if({has_value_sql(name)}, coalesce(shared_{name}, 1), NULL)"
        for name in DIMENSIONS
    }
    count_exprs = (
        f"coalesce({raw_counts[name]}, stand_in) AS n_{name}" for name in DIMENSIONS
    )
    return (
        active_identities.join(shared_counts, "identity_id", "left")
        .selectExpr(
            "*",
            f"coalesce({', '.join(raw_counts[name] for name in _FALLBACK_DIMENSIONS)}) AS stand_in",
        )
        .selectExpr(*IDENTITY_COLUMNS, "street", *count_exprs, *extra_columns)
    )


def member_features(
    key_counts: DataFrame, members: DataFrame, coupons: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build feature rows by adding composite keys and member behaviour to the identities in ``key_counts``."""
    return with_composite_keys(
        with_behaviour(key_counts, members, coupons),
        *BEHAVIOUR_DEFAULTS,
        *COUNT_COLUMNS,
        *extra_columns,
    )


def recent_purchases(orders: DataFrame, window_start: date) -> DataFrame:
    """Return orders that qualify a member for the model: valid, with a complete receiver, since ``window_start``."""
    return (
        member_purchases(orders)
        .where(in_date_range("sale_time", window_start))
        .where(_HAS_COMPLETE_RECEIVER)
    )


def modelled_orders(orders: DataFrame, active_receivers: DataFrame) -> DataFrame:
    """Return all valid orders for each member and receiver in ``active_receivers`` (recent purchases or identities)."""
    history = semi_join(
        member_purchases(orders), active_receivers, "member_id", *RECEIVER_COLUMNS
    )
    return history.select(*_MODELLED_ORDER_COLUMNS).distinct()


def modelled_orders_with_last_sale(
    orders: DataFrame, active_identities: DataFrame
) -> DataFrame:
    """Return :func:`modelled_orders` for ``active_identities``, with ``last_sale_time`` per member and receiver."""
    receivers = active_identities.select(
        "member_id", *RECEIVER_COLUMNS, "last_sale_time"
    ).distinct()
    purchases = bitmap_prefilter(
        member_purchases(orders), active_identities, "member_id", *RECEIVER_COLUMNS
    )
    history = skew_join(purchases, receivers, ["member_id", *RECEIVER_COLUMNS])
    return history.select(*_MODELLED_ORDER_COLUMNS, "last_sale_time").distinct()


def scaled_key_counts(key_counts: DataFrame) -> DataFrame:
    """Divide each count column by its sample standard deviation, giving 0 if that is 0. Reads ``key_counts`` twice."""
    stddevs = sample_deviations(key_counts, COUNT_COLUMNS)
    scaled_exprs = (
        f"{column} / {stddev!r}D" if stddev else "0D"
        for column, stddev in stddevs.items()
    )
    return key_counts.selectExpr(
        *IDENTITY_COLUMNS,
        *(f"{expr} AS scaled_{name}" for name, expr in zip(DIMENSIONS, scaled_exprs)),
    )


def composite_counts(identities: DataFrame, window_start: date) -> DataFrame:
    """Count distinct members, active or not, for each composite key used by an active identity."""
    with_active_flag = identities.selectExpr(
        "*", f"{is_active_sql(window_start)} AS is_active"
    )
    return (
        unpivot_keys(with_active_flag, COMPOSITE_DIMENSIONS, "member_id", "is_active")
        .where("key_value IS NOT NULL")
        .groupBy("dimension", "key_value")
        .agg(
            F.expr("count(DISTINCT member_id) AS member_count"),
            F.expr("bool_or(is_active) AS is_active"),
        )
        .where("is_active")
        .drop("is_active")
    )


def with_z_scores(counts: DataFrame) -> DataFrame:
    """Add the z-score of ``member_count`` within each dimension, or null if variance is 0. Reads ``counts`` twice."""
    moments = Moments("members")
    dimension_stats = (
        counts.groupBy("dimension")
        .agg(*moments.of("member_count"))
        .selectExpr(
            "dimension",
            f"{moments.mean} AS mean",
            f"{moments.deviation(sample=True)} AS deviation",
        )
    )
    return counts.join(broadcast(dimension_stats), "dimension").selectExpr(
        *counts.columns, "try_divide(member_count - mean, deviation) AS z_score"
    )
