"""Build the datasets for the daily reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.functions.measures import LINE_DISCOUNT
from ringlink.functions.parsing import in_date_range
from ringlink.operators.joins import skew_join
from ringlink.plans.cleaning import RECEIVER_COLUMNS
from ringlink.plans.features import recent_purchases
from ringlink.plans.identities import IDENTITY_COLUMNS
from ringlink.plans.lists import IS_ORDINARY
from ringlink.plans.scoring import RING_COLUMNS

INTERCEPTED_CODE = "123"
# Reporting periods are annual (sentinel month 99) up to and including this year, and monthly afterwards.
LAST_ANNUAL_PERIOD_YEAR = 2017
WHOLE_YEAR_SENTINEL = 99

_PERIOD_COLUMNS = ["period_year", "period_month"]


def members_per_period(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Count the denominator of the flagged share: registrations for annual periods and buyers for monthly periods."""
    registrations = members.selectExpr(
        "year(register_time) AS period_year",
        f"{WHOLE_YEAR_SENTINEL} AS period_month",
        "member_id",
    )
    monthly_period_orders = orders.where(
        in_date_range("sale_time", date(LAST_ANNUAL_PERIOD_YEAR + 1, 1, 1))
    )
    return (
        registrations.where(f"period_year <= {LAST_ANNUAL_PERIOD_YEAR}")
        .union(
            monthly_period_orders.selectExpr(
                "year(sale_time)", "month(sale_time)", "member_id"
            )
        )
        .groupBy(_PERIOD_COLUMNS)
        .agg(expr("count(DISTINCT member_id) AS member_count"))
    )


def ring_statistics(results: DataFrame, population: DataFrame) -> DataFrame:
    """Return the flagged member count and share, ring count and largest ring size per period, sorted by period."""
    period_stats = results.groupBy(
        expr("year AS period_year"),
        expr(
            f"if(year <= {LAST_ANNUAL_PERIOD_YEAR}, {WHOLE_YEAR_SENTINEL}, month) AS period_month"
        ),
    ).agg(
        expr("count(DISTINCT member_id) AS flagged_members"),
        expr("count(DISTINCT ring_id) AS ring_count"),
        expr("max(ring_size) AS largest_ring"),
    )
    share_expr = "try_divide(flagged_members, member_count) AS flagged_share"
    return (
        period_stats.join(population, _PERIOD_COLUMNS)
        .selectExpr(
            *_PERIOD_COLUMNS,
            "flagged_members",
            "member_count",
            share_expr,
            "ring_count",
            "largest_ring",
        )
        .orderBy(_PERIOD_COLUMNS)
    )


def order_details_on(
    run_day: date, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return the lines of modelled orders sold on ``run_day``, with each line's discount.

    The run day falls within the activity window, so filtering recent purchases to that day gives its modelled orders.
    """
    daily_orders = (
        recent_purchases(orders, run_day)
        .where(in_date_range("sale_time", run_day, run_day))
        .distinct()
    )
    return (
        skew_join(order_lines, daily_orders, "order_no")
        .selectExpr(
            "order_no",
            "order_detail_no",
            "member_id",
            *RECEIVER_COLUMNS,
            "goods_code",
            "goods_name",
            "item_amount",
            f"{LINE_DISCOUNT} AS line_discount",
            "sale_sum",
            "sale_money_sum",
            "discount_money_sum",
            "need_money",
            "sale_time",
            "order_source",
            "order_type",
        )
        .distinct()
    )


def flagged_members(result: DataFrame, features: DataFrame) -> DataFrame:
    """Return the ordinary members in a model ``result``, with the phone and address of each of their identities."""
    # Struct equality is null-safe on fields, so joining on a struct keeps members without a device.
    join_key = (
        "struct(member_id, ip, device_id, recept_name, register_time) AS result_key"
    )
    ordinary_members = features.where(IS_ORDINARY).selectExpr(
        *IDENTITY_COLUMNS, "register_time", join_key
    )
    return skew_join(
        ordinary_members, result.selectExpr(*RING_COLUMNS, join_key), "result_key"
    ).drop("result_key")


def filter_intercepted_on(day: date, abnormal_orders: DataFrame) -> DataFrame:
    return abnormal_orders.where(f"abn_code = '{INTERCEPTED_CODE}'").where(
        in_date_range("create_time", day, day)
    )


def intercepted_orders(
    day: date, abnormal_orders: DataFrame, details: DataFrame, listed: DataFrame
) -> DataFrame:
    """Return orders intercepted on ``day``, enriched with their lines and the buyer's ring and devices where known."""
    note_columns = ("abn_log_record", "follow_up_action")
    intercepted = (
        filter_intercepted_on(day, abnormal_orders)
        .selectExpr("order_no", *note_columns)
        .distinct()
    )
    intercepted_lines = skew_join(intercepted, details, "order_no", "left")
    rings = listed.selectExpr("member_id", *RING_COLUMNS, "device_id").distinct()
    return skew_join(intercepted_lines, rings, "member_id", "left").selectExpr(
        *RING_COLUMNS, "device_id", *details.columns, *note_columns
    )
