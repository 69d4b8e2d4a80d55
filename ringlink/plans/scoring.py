"""Score rings by registration synchrony, purchase synchrony and device concentration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.functions.measures import second_of_day
from ringlink.functions.moments import Moments
from ringlink.operators.joins import bitmap_prefilter, skew_join
from ringlink.operators.ranking import top_n_per_group
from ringlink.operators.scaling import scale_min_max
from ringlink.plans.cleaning import RECEIVER_COLUMNS
from ringlink.plans.identities import IDENTITY_COLUMNS
from ringlink.sources.scratch import materialise

RING_COLUMNS = ("ring_id", "ring_size")

# Maps each subscore to the raw metric it scales. All five are weighted equally in the overall score.
SUBSCORES = {
    "register_score": "raw_register",
    "device_score": "raw_device",
    "sale_time_score": "raw_sale_time",
    "paid_score": "raw_paid",
    "discount_score": "raw_discount",
}
SCORE_COLUMNS = ("score", *SUBSCORES)
_SUBSCORE_WEIGHT = 0.2
# Fallback divisor for a standard deviation that is too small to divide by.
_MIN_STDDEV = 0.001
_ZERO_VARIANCE_SCORE = 0.5

_HOUR_KEY = ("ring_id", "activity", "hour_start")


def ring_orders(rings: DataFrame, features: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the scoring input: ring members' valid ``orders`` to active receivers, per IP and device."""
    member_columns = (*IDENTITY_COLUMNS, "street", "register_time")
    order_columns = (
        "order_no",
        "is_settled",
        "sale_time",
        "need_money",
        "ticket_money",
        "discount_money_sum",
    )
    features, orders = (
        bitmap_prefilter(df, rings, "member_id") for df in (features, orders)
    )
    identities = skew_join(features.selectExpr(*member_columns), rings, "member_id")
    matched_orders = skew_join(
        orders.selectExpr("member_id", *RECEIVER_COLUMNS, *order_columns),
        identities,
        ["member_id", *RECEIVER_COLUMNS],
    )
    return matched_orders.selectExpr(
        *RING_COLUMNS, *member_columns, *order_columns
    ).distinct()


def _activity_rows(ring_orders_df: DataFrame) -> DataFrame:
    """Unpivot each ring order into a registration row and a sale row. Peak hour selection ignores unsettled sales."""
    unpivot_expr = "stack(2, 'register', register_time, true, 'sale', sale_time, is_settled) AS (activity, moment, counts)"
    return (
        ring_orders_df.selectExpr(
            *RING_COLUMNS, "member_id", "need_money", "discount_money_sum", unpivot_expr
        )
        .where("moment IS NOT NULL")
        .selectExpr("*", "date_trunc('hour', moment) AS hour_start")
    )


def _peak_hours(activities: DataFrame, member_threshold: int) -> DataFrame:
    hourly_counts = (
        activities.where("counts")
        .groupBy(*_HOUR_KEY)
        .agg(expr("count(DISTINCT member_id) AS member_count"))
        .where(f"member_count > {member_threshold}")
    )
    return top_n_per_group(
        hourly_counts,
        ["ring_id", "activity", "date(hour_start)"],
        "member_count DESC, hour_start",
    )


def busiest_hours(ring_orders_df: DataFrame, member_threshold: int) -> DataFrame:
    """Return the clock hour with the most members for each ring, activity and date.

    Only hours with more than ``member_threshold`` members qualify. Ties go to the earliest hour.
    """
    return _peak_hours(_activity_rows(ring_orders_df), member_threshold).selectExpr(
        "ring_id",
        "activity",
        "date(hour_start) AS busy_date",
        "hour(hour_start) AS busy_hour",
        "member_count",
    )


def synchrony(ring_orders_df: DataFrame, member_threshold: int) -> DataFrame:
    """Compute registration and sale synchrony metrics for each ring that has a peak hour.

    Each raw score is the fraction of ring members active in peak hours, divided by the mean standard deviation within
    those hours, weighted by row count. The columns for an activity with no peak hours are null.
    """
    activities = _activity_rows(ring_orders_df)
    peak_activities = skew_join(
        activities,
        _peak_hours(activities, member_threshold).drop("member_count"),
        _HOUR_KEY,
    )
    time_moments = Moments("second")
    hourly_stats = peak_activities.groupBy(*_HOUR_KEY).agg(
        expr("count(*) AS weight"),
        *time_moments.of(second_of_day("moment")),
        expr("stddev_pop(need_money) AS paid"),
        expr("stddev_pop(discount_money_sum) AS discount"),
    )

    def weighted_mean_sql(stddev_column: str, activity: str) -> str:
        weight = (
            f"if(activity = '{activity}' AND {stddev_column} IS NOT NULL, weight, NULL)"
        )
        return f"sum({weight} * {stddev_column}) / sum({weight})"

    def sale_score_sql(stddev_column: str) -> str:
        return f"sale_members / (ring_size * if(round({stddev_column}, 9) < 1, {_MIN_STDDEV}D, {stddev_column}))"

    mean_stddevs = (
        hourly_stats.selectExpr("*", f"{time_moments.deviation()} AS timing")
        .groupBy("ring_id")
        .agg(
            expr(f"{weighted_mean_sql('timing', 'register')} AS register_deviation"),
            *(
                expr(f"{weighted_mean_sql(metric, 'sale')} AS {metric}")
                for metric in ("timing", "paid", "discount")
            ),
        )
    )
    member_counts = (
        peak_activities.select(*RING_COLUMNS, "activity", "member_id")
        .distinct()
        .groupBy("ring_id")
        .agg(
            expr("max(ring_size) AS ring_size"),
            expr("sum(if(activity = 'register', 1, NULL)) AS register_members"),
            expr("sum(if(activity = 'sale', 1, NULL)) AS sale_members"),
        )
    )
    register_divisor = (
        f"ring_size * if(register_deviation = 0, {_MIN_STDDEV}D, register_deviation)"
    )
    return member_counts.join(mean_stddevs, "ring_id").selectExpr(
        *member_counts.columns,
        "register_deviation",
        f"register_members / ({register_divisor}) AS raw_register",
        f"{sale_score_sql('timing')} AS raw_sale_time",
        f"{sale_score_sql('paid')} AS raw_paid",
        f"{sale_score_sql('discount')} AS raw_discount",
    )


def device_concentration(ring_orders_df: DataFrame) -> DataFrame:
    """Compute device concentration for each ring with a known device.

    The raw score is the squared fraction of members with a device, divided by the number of distinct devices.
    """
    return (
        ring_orders_df.where("device_id IS NOT NULL")
        .groupBy(*RING_COLUMNS)
        .agg(
            expr("count(DISTINCT member_id) AS device_members"),
            expr("count(DISTINCT device_id) AS device_count"),
        )
        .selectExpr(
            "*",
            "pow(device_members, 2) / (pow(ring_size, 2) * device_count) AS raw_device",
        )
    )


def ring_scores(ring_orders_df: DataFrame, member_threshold: int) -> DataFrame:
    """Compute the five subscores and their weighted sum, each min-max scaled to [0, 1] across rings that have all five."""
    raw_scores = synchrony(ring_orders_df, member_threshold).join(
        device_concentration(ring_orders_df).drop("ring_size"), "ring_id"
    )
    raw_scores = materialise(
        raw_scores.selectExpr(*RING_COLUMNS, *SUBSCORES.values()).dropna()
    )
    subscores = scale_min_max(raw_scores, SUBSCORES, _ZERO_VARIANCE_SCORE).selectExpr(
        *RING_COLUMNS, *SUBSCORES
    )
    weighted_sum = " + ".join(
        f"{_SUBSCORE_WEIGHT}D * {subscore}" for subscore in SUBSCORES
    )
    return scale_min_max(subscores, {"score": weighted_sum}, _ZERO_VARIANCE_SCORE)


def ring_result(ring_orders_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Build the model output: order counts and ring scores, if any, per ring member, IP, device and receiver name."""
    member_columns = ("member_id", "register_time", "device_id", "ip", "recept_name")
    order_counts = ring_orders_df.groupBy(*RING_COLUMNS, *member_columns).agg(
        expr("count(*) AS order_count")
    )
    scored_df = skew_join(order_counts, scores.drop("ring_size"), "ring_id", "left")
    return scored_df.selectExpr(
        *RING_COLUMNS, "score", *member_columns, "order_count", *SUBSCORES
    )
