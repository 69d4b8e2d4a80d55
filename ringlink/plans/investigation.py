"""Analyst queries for investigating detected rings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.functions.measures import LINE_DISCOUNT, to_cents
from ringlink.functions.parsing import is_honorific
from ringlink.operators.joins import (
    anti_join,
    with_match_flag,
    semi_join,
    bitmap_prefilter,
    skew_join,
    with_group_size,
)
from ringlink.operators.ranking import top_n_per_group
from ringlink.operators.reach import count_reachable_items
from ringlink.plans.behaviour import BEHAVIOUR_DEFAULTS, with_behaviour
from ringlink.plans.cleaning import (
    ORDER_AMOUNT_COLUMNS,
    RECEIVER_COLUMNS,
    member_purchases,
)
from ringlink.plans.features import COUNT_COLUMNS
from ringlink.plans.identities import IDENTITY_COLUMNS
from ringlink.plans.lists import IS_ORDINARY, TOP_MEMBER_LEVEL
from ringlink.plans.reports import INTERCEPTED_CODE
from ringlink.plans.scoring import RING_COLUMNS
from ringlink.sources.scratch import materialise


def build_ring_member_details(
    rings: DataFrame,
    scores: DataFrame,
    identities: DataFrame,
    members: DataFrame,
    coupons: DataFrame,
) -> DataFrame:
    """Return all current and historical identities of ring members, with member behaviour and the ring's score."""
    scored_rings = skew_join(
        rings, scores.select("ring_id", "score"), "ring_id", "left"
    )
    details = skew_join(
        identities, with_behaviour(scored_rings, members, coupons), "member_id"
    )
    return details.selectExpr(
        *RING_COLUMNS, "score", *IDENTITY_COLUMNS, "street", *BEHAVIOUR_DEFAULTS
    )


def _with_register_time(rings: DataFrame, members: DataFrame) -> DataFrame:
    return rings.join(members.select("member_id", "register_time"), "member_id")


def new_member_orders(
    rings: DataFrame,
    orders: DataFrame,
    members: DataFrame,
    whitelist: DataFrame,
    registered_after: date,
) -> DataFrame:
    """Return the valid orders of ring members who registered after the given date and are not whitelisted."""
    new_members = _with_register_time(rings, members).where(
        f"date(register_time) > date'{registered_after}'"
    )
    purchases = skew_join(
        member_purchases(orders),
        anti_join(new_members, whitelist, "member_id"),
        "member_id",
    )
    return purchases.selectExpr(
        *RING_COLUMNS,
        "member_id",
        "register_time",
        "order_no",
        "sale_time",
        *RECEIVER_COLUMNS,
        *ORDER_AMOUNT_COLUMNS,
    ).distinct()


def recount_on_cohort(
    rings: DataFrame, members: DataFrame, month: date, size_above: int
) -> DataFrame:
    """Return ring members who registered in ``month``, for rings with more than ``size_above`` such members."""
    cohort = _with_register_time(rings, members).where(
        f"trunc(register_time, 'month') = trunc('{month}', 'month')"
    )
    large_cohorts = with_group_size(
        cohort, ["ring_id"], "cohort_size", above=size_above
    )
    return large_cohorts.selectExpr(
        *RING_COLUMNS, "cohort_size", "member_id", "register_time"
    )


def key_breakdown(flagged: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Count each ring's non-whitelisted members by device, falling back to receiver name when the device is null."""
    return (
        anti_join(flagged, whitelist, "member_id")
        .groupBy(
            *RING_COLUMNS,
            expr("if(device_id IS NULL, 'name', 'device') AS dimension"),
            expr("coalesce(device_id, recept_name) AS key_value"),
        )
        .agg(expr("count(DISTINCT member_id) AS member_count"))
    )


def key_profile(ring_features: DataFrame) -> DataFrame:
    """Compute each ring's share of ECP-flagged members and its maximum member count in each plain dimension."""
    return ring_features.groupBy(*RING_COLUMNS).agg(
        expr(
            "count(DISTINCT if(ecp_ind = 1, member_id, NULL)) / ring_size AS ecp_share"
        ),
        *(
            expr(f"max(n_{name}) AS max_{name}")
            for name in ("ip", "device", "street", "name", "phone")
        ),
    )


def expand_rings_by_receiver(rings: DataFrame, identities: DataFrame) -> DataFrame:
    """Find non-ring members who ship to a ring's receivers, with the ring count and first ring ID per match type."""

    def unpivot_receiver_keys(df: DataFrame, id_column: str) -> DataFrame:
        stack_sql = """stack(3, 'name', recept_name, 'address', recept_address_detail,
            'name_address', length(recept_name) || ':' || recept_name || recept_address_detail)"""
        return (
            df.selectExpr(id_column, f"{stack_sql} AS (match_kind, key_value)")
            .where("key_value IS NOT NULL")
            .distinct()
        )

    ring_keys = materialise(
        unpivot_receiver_keys(skew_join(identities, rings, "member_id"), "ring_id")
    )
    non_ring_keys = unpivot_receiver_keys(
        skew_join(identities, rings, "member_id", "left_anti"), "member_id"
    )
    matches = count_reachable_items(
        non_ring_keys,
        ring_keys,
        ["member_id", "match_kind"],
        ["match_kind", "key_value"],
        "ring_id",
    )
    return matches.withColumnsRenamed(
        {"item_count": "ring_count", "first_item": "first_ring_id"}
    )


def dominant_receiver_names(
    rings: DataFrame, orders: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each non-ordinary ring member's most frequent receiver name on valid orders, breaking ties by name."""
    non_ordinary_members = rings.join(
        members.where(IS_ORDINARY), "member_id", "left_anti"
    ).select("member_id")
    purchases = skew_join(
        member_purchases(orders).where("length(recept_name) > 1"),
        non_ordinary_members,
        "member_id",
    )
    name_counts = purchases.groupBy("member_id", "recept_name").agg(
        expr("count(DISTINCT order_no) AS order_count")
    )
    top_names = top_n_per_group(
        name_counts, ["member_id"], "order_count DESC, recept_name"
    )
    return top_names.withColumn("is_honorific", is_honorific("recept_name"))


def goods_exposure(
    rings: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compare line counts and discounts between ring orders and all valid orders, per goods code that rings bought."""
    valid_orders = orders.where("is_valid").select("order_no", "member_id").distinct()
    orders_with_rings = skew_join(
        valid_orders, rings.select("member_id", "ring_id"), "member_id", "left"
    )
    discounts = (
        order_lines.where("goods_code IS NOT NULL")
        .selectExpr(
            "order_no",
            "order_detail_no",
            "goods_code",
            f"coalesce({to_cents(LINE_DISCOUNT)}, 0) AS cents",
        )
        .distinct()
    )
    return (
        skew_join(discounts, orders_with_rings, "order_no")
        .groupBy("goods_code", "ring_id")
        .agg(
            expr("count(DISTINCT if(ring_id IS NULL, NULL, member_id)) AS members"),
            expr("count(*) AS line_count"),
            expr("sum(cents) AS cents"),
        )
        .groupBy("goods_code")
        .agg(
            expr("count(ring_id) AS ring_count"),
            expr("sum(members) AS ring_member_count"),
            expr("sum(if(ring_id IS NULL, 0, line_count)) AS ring_lines"),
            expr("sum(if(ring_id IS NULL, 0, cents)) AS ring_discount_cents"),
            expr("sum(line_count) AS all_lines"),
            expr("sum(cents) AS all_discount_cents"),
        )
        .where("ring_count > 0")
    )


def interception_outcomes(
    rings: DataFrame, orders: DataFrame, abnormal_orders: DataFrame
) -> DataFrame:
    """Aggregate intercepted or ring-placed online orders by ring, interception status and latest follow-up action."""
    latest_action_sql = "min(struct(-nvl(unix_seconds(create_time), -1e18), follow_up_action IS NULL, follow_up_action))"
    actions = (
        abnormal_orders.where(f"abn_code = '{INTERCEPTED_CODE}'")
        .groupBy("order_no")
        .agg(
            expr(f"{latest_action_sql}.follow_up_action AS follow_up_action"),
            expr("true AS was_stopped"),
        )
    )
    amount_columns = {
        "discount_cents": "discount_money_sum",
        "coupon_cents": "ticket_money",
    }
    online_orders = (
        orders.where("is_online")
        .select("order_no", "member_id", *amount_columns.values())
        .distinct()
    )
    return (
        skew_join(
            online_orders.join(actions, "order_no", "left"),
            rings.select("member_id", "ring_id"),
            "member_id",
            "left",
        )
        .where("was_stopped OR ring_id IS NOT NULL")
        .groupBy(
            "ring_id",
            expr("was_stopped IS NOT NULL AS is_intercepted"),
            "follow_up_action",
        )
        .agg(
            expr("count(*) AS order_count"),
            expr("count(DISTINCT member_id) AS member_count"),
            *(
                expr(f"coalesce(sum({to_cents(column)}), 0) AS {alias}")
                for alias, column in amount_columns.items()
            ),
        )
    )


def version_overlap(
    old_rings: DataFrame, new_rings: DataFrame, features: DataFrame
) -> DataFrame:
    """Return members flagged by either model version, with both ring IDs and whether they appear in ``features``."""
    old_members = old_rings.selectExpr("member_id", "ring_id AS old_ring_id")
    joined = old_members.join(
        new_rings.selectExpr("member_id", "ring_id AS new_ring_id"), "member_id", "full"
    )
    outcome_sql = "CASE WHEN new_ring_id IS NULL THEN 'lost' WHEN old_ring_id IS NULL THEN 'gained' ELSE 'both' END"
    modelled = bitmap_prefilter(
        features,
        old_rings.select("member_id").union(new_rings.select("member_id")),
        "member_id",
    )
    return with_match_flag(
        joined.selectExpr("*", f"{outcome_sql} AS outcome"),
        modelled,
        "member_id",
        "is_modelled",
    )


def dropped_member_features(
    old_rings: DataFrame, new_rings: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the old ring ID, identities and key counts of modelled members flagged only by the old model."""
    dropped_members = old_rings.join(new_rings, "member_id", "left_anti")
    return skew_join(features, dropped_members, "member_id").selectExpr(
        "ring_id AS old_ring_id", *IDENTITY_COLUMNS, *COUNT_COLUMNS
    )


def top_level_suspects(suspects: DataFrame, members: DataFrame) -> DataFrame:
    """Filter suspects to those at the highest membership level."""
    return semi_join(
        suspects, members.where(f"member_level_id = {TOP_MEMBER_LEVEL}"), "member_id"
    )


def component_regression_rows(
    components: DataFrame, regression_rows: DataFrame
) -> DataFrame:
    """Join ``regression_rows`` with no null dates to ``components``, excluding members whose ID is the component ID."""
    non_root_members = components.where("member_id <> component_id").select(
        "component_id", "member_id"
    )
    complete_rows = regression_rows.dropna(
        subset=["register_time", "first_sale_epoch", "last_sale_epoch"]
    )
    return non_root_members.join(complete_rows, "member_id").selectExpr(
        "component_id", *regression_rows.columns
    )
