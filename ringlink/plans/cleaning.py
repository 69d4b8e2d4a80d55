"""Clean the raw source tables: parse timestamps and integers, and normalise missing-value placeholders to null.

These row-level transformations work on batch and streaming DataFrames and preserve duplicates. Consumers deduplicate
after filtering and projecting, which shuffles far less data than deduplicating whole rows first.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, to_date

from ringlink.functions.parsing import (
    code_or_null,
    street_of,
    text_or_null,
    parse_timestamp,
)

RECEIVER_COLUMNS = ("recept_name", "recept_phone", "recept_address_detail")
ORDER_AMOUNT_COLUMNS = (
    "need_money",
    "ticket_money",
    "discount_money_sum",
    "sale_money_sum",
)
MEMBER_TIME_COLUMNS = (
    "register_time",
    "online_first_sale_time",
    "online_last_sale_time",
)
MEMBER_AMOUNT_COLUMNS = tuple(
    f"online_{period}_{amount}_amt"
    for period in ("first", "last", "total")
    for amount in ("sale", "discount", "need")
)

SIGN_IN_EVENT = "76"

_TIME_COLUMN_BY_TABLE = {
    "order_snap": "sale_time",
    "tracking_events": "event_time",
    "member_coupons": "acquire_time",
}


def _clean_text_columns(*columns: str) -> dict[str, Column]:
    return {column: text_or_null(column) for column in columns}


def _parse_time_columns(*columns: str) -> dict[str, Column]:
    return {column: parse_timestamp(column) for column in columns}


def _parse_time_keeping_text(column: str) -> dict[str, Column]:
    return {**_parse_time_columns(column), f"{column}_text": expr(column)}


def clean_orders(order_snap: DataFrame) -> DataFrame:
    """Clean orders and add the street and three flags: online, valid (online and accepted) and settled.

    ``sale_time_text`` keeps the raw string for date filters; see :func:`ringlink.functions.parsing.in_date_range`.
    """
    parsed = order_snap.withColumns(
        {
            **_clean_text_columns(*RECEIVER_COLUMNS, "order_source", "order_type"),
            **_parse_time_keeping_text("sale_time"),
            "order_valid_ind": code_or_null("order_valid_ind"),
            "street": street_of("recept_address_detail"),
        }
    )
    return parsed.selectExpr(
        "order_no",
        "member_id",
        "parent_order_no",
        "sale_time",
        "online_order_ind <=> '1' AS is_online",
        "online_order_ind <=> '1' AND order_va_ind <=> '1' AS is_valid",
        "order_valid_ind <=> 1 AS is_settled",
        *RECEIVER_COLUMNS,
        "street",
        *ORDER_AMOUNT_COLUMNS,
        "order_source",
        "order_type",
        "sale_time_text",
    )


def member_purchases(orders: DataFrame) -> DataFrame:
    """Return valid orders with a non-null ``member_id``. A member with at least one such order is a *buyer*."""
    return orders.where("is_valid AND member_id IS NOT NULL")


def clean_members(member_snap: DataFrame) -> DataFrame:
    """Parse timestamps and codes in the member snapshot, which has one row per member."""
    codes = {column: code_or_null(column) for column in ("ecp_ind", "member_level_id")}
    parsed = member_snap.withColumns(
        {
            **_parse_time_columns(*MEMBER_TIME_COLUMNS),
            **_clean_text_columns("mobile"),
            **codes,
        }
    )
    register_time, *sale_times = MEMBER_TIME_COLUMNS
    return parsed.selectExpr(
        "member_id",
        register_time,
        "ecp_ind",
        "mobile",
        "member_level_id",
        *sale_times,
        *MEMBER_AMOUNT_COLUMNS,
    )


def typed_events(tracking_events: DataFrame) -> DataFrame:
    return tracking_events.withColumns(
        {**_clean_text_columns("ip", "device_id"), **_parse_time_columns("event_time")}
    )


def sign_ins(tracking_events: DataFrame) -> DataFrame:
    """Return sign-in events with a non-null member, device and timestamp. The IP may be null."""
    return (
        typed_events(tracking_events)
        .where(f"event_id = '{SIGN_IN_EVENT}'")
        .where(
            "member_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .drop("event_id")
    )


def clean_order_lines(order_details: DataFrame) -> DataFrame:
    return order_details.withColumns(
        _clean_text_columns("device_no", "goods_code", "goods_name")
    )


def clean_checkouts(parent_orders: DataFrame) -> DataFrame:
    """Select ``parent_order_no`` and the buyer's cleaned ``ip``."""
    return parent_orders.select(
        expr("order_parent_no AS parent_order_no"), text_or_null("user_ip").alias("ip")
    )


def clean_shipments(sub_orders: DataFrame) -> DataFrame:
    return sub_orders.withColumns(_clean_text_columns("recept_phone"))


def clean_coupons(member_coupons: DataFrame) -> DataFrame:
    """Drop coupons with a null ``member_id`` and parse the issue and claim timestamps."""
    return member_coupons.where("member_id IS NOT NULL").withColumns(
        _parse_time_columns("create_time", "acquire_time")
    )


def clean_abnormal_orders(abnormal_orders: DataFrame) -> DataFrame:
    text_columns = _clean_text_columns("abn_log_record", "follow_up_action")
    return abnormal_orders.withColumns(
        {**text_columns, **_parse_time_keeping_text("create_time")}
    )


def clean_exemptions(exemptions: DataFrame) -> DataFrame:
    """Normalise blank exemption fields to null so that they never match."""
    return exemptions.withColumns(
        _clean_text_columns(*RECEIVER_COLUMNS, "ip", "device_id")
    )


def trusted_phones(lines: DataFrame) -> DataFrame:
    """Parse distinct phones from a manually maintained list, taking each ``raw_line`` up to its first space."""
    return (
        lines.selectExpr(r"explode(split(raw_line, r'[\r\n]')) AS line")
        .select(text_or_null("substring_index(line, ' ', 1)").alias("phone"))
        .where("phone IS NOT NULL")
        .distinct()
    )


def is_not_after(table_name: str, last_day: date) -> Column:
    """Return a predicate for orders, events or coupons that are undated or dated on or before ``last_day``."""
    return coalesce(
        to_date(parse_timestamp(_TIME_COLUMN_BY_TABLE[table_name])) <= last_day,
        lit(True),
    )


def filter_as_of(table_name: str, df: DataFrame, last_day: date) -> DataFrame:
    """Filter out rows of source table ``table_name`` that are dated after ``last_day``."""
    if table_name in _TIME_COLUMN_BY_TABLE:
        return df.where(is_not_after(table_name, last_day))
    return df.where(f"entry_day <= '{last_day}'") if table_name == "exemptions" else df
