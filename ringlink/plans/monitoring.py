"""Model input and coverage metrics for tuning and drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ringlink.operators.joins import with_match_flag, skew_join
from ringlink.plans.identities import DIMENSIONS, unpivot_keys
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise

# Log2 of the HyperLogLog sketch sizes, for standard errors of 1.6% and 0.8%. Low cardinalities are nearly exact.
_KEY_SKETCH_BITS = 12
_MONTH_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def _join_dimension_summaries(*summaries: DataFrame) -> DataFrame:
    """Join summaries that have at most one row per dimension, filling in zeros for missing dimensions."""
    joined = literal_table(
        summaries[0].sparkSession, [(name,) for name in DIMENSIONS], "dimension string"
    )
    for summary in summaries:
        joined = joined.join(broadcast(summary), "dimension", "left")
    return joined.fillna(0)


def pair_load(link_keys: DataFrame) -> DataFrame:
    """Return key, member and candidate pair counts and the largest key for each dimension."""
    key_stats = (
        link_keys.groupBy("dimension", "key_value")
        .agg(expr("count(*) AS size"))
        .groupBy("dimension")
        .agg(
            expr("count(*) AS key_count"),
            expr("sum(size * (size - 1) div 2) AS pair_count"),
            expr("max(size) AS largest_size"),
            expr("min(struct(-size, key_value)).key_value AS largest_key"),
        )
    )
    member_counts = link_keys.groupBy("dimension").agg(
        expr("count(DISTINCT member_id) AS member_count")
    )
    return _join_dimension_summaries(key_stats, member_counts).select(
        "dimension",
        "key_count",
        "member_count",
        "pair_count",
        "largest_size",
        "largest_key",
    )


def feature_coverage(active_identities: DataFrame, sharing_threshold: int) -> DataFrame:
    """Count distinct and widely shared values per dimension, and active members with non-null, null or shared values."""
    member_keys = materialise(
        unpivot_keys(active_identities, DIMENSIONS, "member_id").distinct()
    )
    key_values = (
        member_keys.where("key_value IS NOT NULL")
        .groupBy("dimension", "key_value")
        .agg(expr(f"count(*) > {sharing_threshold} AS is_shared"))
    )
    member_counts = (
        skew_join(
            member_keys,
            key_values.where("is_shared"),
            ["dimension", "key_value"],
            "left",
        )
        .groupBy("dimension", "member_id")
        .agg(
            expr("bool_or(key_value IS NOT NULL) AS with_value"),
            expr("bool_or(key_value IS NULL) AS with_null"),
            expr("bool_or(is_shared) AS on_shared"),
        )
        .groupBy("dimension")
        .agg(
            *(
                expr(f"count_if({flag}) AS members_{flag}")
                for flag in ("with_value", "with_null", "on_shared")
            )
        )
    )
    value_counts = key_values.groupBy("dimension").agg(
        expr("count(*) AS distinct_values"),
        expr("count_if(is_shared) AS shared_values"),
    )
    return _join_dimension_summaries(member_counts, value_counts).select(
        "dimension",
        "members_with_value",
        "members_with_null",
        "distinct_values",
        "shared_values",
        "members_on_shared",
    )


def member_funnel(
    members: DataFrame,
    orders: DataFrame,
    features: DataFrame,
    rings: DataFrame,
    listed: DataFrame,
) -> DataFrame:
    """Flag the funnel stages each member reached: purchased, modelled, in a ring and on the block list."""
    funnel = members.select("member_id", "member_level_id", "ecp_ind")
    for flag, stage in {
        "has_bought": orders,
        "is_modelled": features,
        "in_ring": rings,
        "is_listed": listed,
    }.items():
        funnel = with_match_flag(funnel, stage, "member_id", flag)
    return funnel


def funnel_by_level(funnel: DataFrame) -> DataFrame:
    """Aggregate the funnel by membership level, with an ``all`` total row that is present even for empty input."""
    conditions = {
        "member_count": "true",
        "non_buyers": "NOT has_bought",
        "buyers": "has_bought",
        "marked_buyers": "has_bought AND ecp_ind = 1",
        "ordinary_buyers": "has_bought AND ecp_ind = 0",
        "modelled": "is_modelled",
        "in_rings": "in_ring",
        "listed": "is_listed",
    }
    level_counts = funnel.groupBy(
        expr("coalesce(string(member_level_id), 'unknown') AS member_level")
    ).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    total_row = literal_table(funnel.sparkSession, [("all",)], "member_level string")
    return (
        level_counts.selectExpr(
            "explode(array(member_level, 'all')) AS member_level", *conditions
        )
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("member_level")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in conditions))
    )


def flagged_by_street(features: DataFrame, rings: DataFrame) -> DataFrame:
    """Count modelled members, ring members and distinct rings per street."""
    street_members = (
        features.where("street IS NOT NULL").select("street", "member_id").distinct()
    )
    return (
        skew_join(street_members, rings, "member_id", "left")
        .groupBy("street")
        .agg(
            expr("count(*) AS modelled_members"),
            expr("count(ring_id) AS flagged_members"),
            expr("count(DISTINCT ring_id) AS ring_count"),
        )
    )


def count_by_register_year(modelled: DataFrame, members: DataFrame) -> DataFrame:
    """Count distinct ``modelled`` members by registration year, grouping unknown years under null."""
    return (
        modelled.select("member_id")
        .distinct()
        .join(members, "member_id", "left")
        .groupBy(expr("year(register_time) AS register_year"))
        .agg(expr("count(*) AS member_count"))
    )


def approx_members_per_key(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct members per IP and device, in a single shuffle of small HLL sketches."""
    return (
        unpivot_keys(
            events.where("member_id IS NOT NULL"), ["ip", "device"], "member_id"
        )
        .where("key_value IS NOT NULL")
        .groupBy("dimension", "key_value")
        .agg(
            expr("count(*) AS event_count"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(member_id, {_KEY_SKETCH_BITS})) AS approx_members"
            ),
        )
    )


def approx_attribute_cardinality(orders: DataFrame) -> DataFrame:
    """Count non-null values and estimate cardinality per sale month and attribute; ``all`` merges monthly sketches."""
    attributes = {
        "member": "member_id",
        "phone": "recept_phone",
        "name": "recept_name",
        "street": "street",
    }
    valid_orders = orders.where("is_valid AND sale_time IS NOT NULL").selectExpr(
        "order_no", "trunc(sale_time, 'month') AS month_start", *attributes.values()
    )
    agg_exprs = (
        expr(
            f"struct(count({column}) AS filled, hll_sketch_agg({column}, {_MONTH_SKETCH_BITS}) AS sketch) AS {name}"
        )
        for name, column in attributes.items()
    )
    return (
        valid_orders.distinct()
        .groupBy("month_start")
        .agg(*agg_exprs)
        .unpivot("month_start", list(attributes), "attribute", "summary")
        .selectExpr(
            "*",
            "summary.*",
            "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS sale_month",
        )
        .groupBy("sale_month", "attribute")
        .agg(
            expr("sum(filled) AS filled_orders"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
        )
    )


def approx_key_size_quantiles(counts: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Estimate ``member_count`` quantiles per dimension from one mergeable summary, with rank error within 0.01%."""
    fractions = ", ".join(str(permille / 1000) for permille in permilles)
    summaries = counts.groupBy("dimension").agg(
        expr("count(*) AS key_count"),
        expr(
            f"percentile_approx(member_count, array({fractions}), {_QUANTILE_ACCURACY}) AS sizes"
        ),
    )
    quantiles_expr = f"inline(arrays_zip(array({', '.join(map(str, permilles))}), sizes)) AS (permille, approx_size)"
    return summaries.selectExpr("*", quantiles_expr).select(
        "dimension", "permille", "key_count", "approx_size"
    )
