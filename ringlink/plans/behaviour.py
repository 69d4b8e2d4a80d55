"""Member behaviour features for registration, purchases and coupon claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.functions.measures import PAID_SHARE
from ringlink.functions.parsing import UNKNOWN_CODE
from ringlink.operators.joins import skew_join
from ringlink.plans.cleaning import MEMBER_AMOUNT_COLUMNS, member_purchases

CLAIM_DELAY_EXPR = "unix_seconds(acquire_time) - unix_seconds(create_time)"

# Features compared by the model, mapped to their defaults for missing values. Missing timestamps stay null.
BEHAVIOUR_DEFAULTS = {
    "register_time": None,
    "ecp_ind": UNKNOWN_CODE,
    "online_first_sale_time": None,
    "online_last_sale_time": None,
    **dict.fromkeys(MEMBER_AMOUNT_COLUMNS, 0),
    "coupon_count": 0,
    "last_coupon_time": None,
    "last_coupon_type": 0,
}


def coupon_features(coupons: DataFrame) -> DataFrame:
    """Return each member's claim count (simultaneous claims count once), last claim time and its max coupon type."""
    claims = (
        coupons.where("acquire_time IS NOT NULL")
        .groupBy("member_id", "acquire_time")
        .agg(expr("max(coupon_type) AS coupon_type"))
    )
    return claims.groupBy("member_id").agg(
        expr("count(*) AS coupon_count"),
        expr("max(acquire_time) AS last_coupon_time"),
        expr("max_by(coupon_type, acquire_time) AS last_coupon_type"),
    )


def coupon_intervals(coupons: DataFrame) -> DataFrame:
    """Return each member's mean seconds from coupon issue to claim and number of distinct coupon codes."""
    return coupons.groupBy("member_id").agg(
        expr(f"avg({CLAIM_DELAY_EXPR}) AS mean_claim_seconds"),
        expr("count(DISTINCT coupon_code) AS coupon_codes"),
    )


def with_behaviour(df: DataFrame, members: DataFrame, coupons: DataFrame) -> DataFrame:
    """Join behaviour features to ``df`` on ``member_id``, filling missing values with defaults."""
    enriched = skew_join(
        skew_join(df, members, "member_id", "left"),
        coupon_features(coupons),
        "member_id",
        "left",
    )
    feature_exprs = (
        column if default is None else f"coalesce({column}, {default}) AS {column}"
        for column, default in BEHAVIOUR_DEFAULTS.items()
    )
    return enriched.selectExpr(*df.columns, *feature_exprs)


def payment_ratios(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return each valid order's share paid without coupons and its buyer's lifetime discount to last payment ratio."""
    paid_shares = (
        orders.where("is_valid")
        .selectExpr("order_no", "member_id", f"{PAID_SHARE} AS paid_share")
        .distinct()
    )
    discount_ratios = members.selectExpr(
        "member_id",
        "try_divide(online_total_discount_amt, online_last_need_amt) AS discount_ratio",
    )
    return skew_join(paid_shares, discount_ratios, "member_id", "left")


def regression_features(
    orders: DataFrame, members: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return one row of numeric features per buyer with coupons. Nulls are preserved for the model to handle."""
    buyers = members.join(
        member_purchases(orders).select("member_id").distinct(), "member_id"
    )
    return buyers.join(coupon_intervals(coupons), "member_id").selectExpr(
        "member_id",
        "bigint(member_level_id) AS member_level_id",
        "bigint(ecp_ind) AS ecp_ind",
        "register_time",
        "unix_seconds(online_first_sale_time) AS first_sale_epoch",
        "unix_seconds(online_last_sale_time) AS last_sale_epoch",
        *(
            column
            for column in MEMBER_AMOUNT_COLUMNS
            if not column.endswith("need_amt")
        ),
        "mean_claim_seconds",
        "coupon_codes",
    )
