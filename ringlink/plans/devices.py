"""Resolve each member's current devices and IPs from tracking events and orders."""

from datetime import date

from pyspark.sql import DataFrame

from ringlink.functions.parsing import in_date_range
from ringlink.operators.joins import skew_join
from ringlink.operators.ranking import latest_rows

TRACKING_START = date(2018, 1, 1)


def latest_sign_ins(sign_ins: DataFrame) -> DataFrame:
    """Return each member's distinct IPs and devices at their latest sign-in timestamp."""
    return latest_rows(
        sign_ins.select("member_id", "ip", "device_id", "event_time"),
        "member_id",
        "event_time",
    )


def checkout_ips(checkouts: DataFrame) -> DataFrame:
    """Return the distinct non-null ``ip`` values for each ``parent_order_no``."""
    return checkouts.where("ip IS NOT NULL").distinct()


def line_devices(order_lines: DataFrame) -> DataFrame:
    """Return the distinct non-null ``device_id`` values for each ``order_no``."""
    return (
        order_lines.selectExpr("order_no", "device_no AS device_id")
        .where("device_id IS NOT NULL")
        .distinct()
    )


def traceable_orders(orders: DataFrame) -> DataFrame:
    """Return online orders, valid or not, placed since IP and device tracking began."""
    online_orders = orders.where("is_online").where(
        in_date_range("sale_time", TRACKING_START)
    )
    return online_orders.select("order_no", "parent_order_no", "member_id", "sale_time")


def order_devices(orders: DataFrame, ips: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the distinct member, IP, device and sale time of traceable ``orders``. Unknown values are null."""
    joined = skew_join(
        skew_join(orders, devices, "order_no", "left"), ips, "parent_order_no", "left"
    )
    return joined.select("member_id", "ip", "device_id", "sale_time").distinct()


def latest_order_devices(ordered: DataFrame) -> DataFrame:
    """Return each member's distinct IPs and devices at the timestamp of their latest order with a device."""
    with_device = ordered.where("member_id IS NOT NULL AND device_id IS NOT NULL")
    return latest_rows(
        with_device.select("member_id", "ip", "device_id", "sale_time"),
        "member_id",
        "sale_time",
    )


def orders_with_devices(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Join members' traceable ``orders`` to their devices, with one row per order line that has a ``device_id``."""
    devices = order_lines.selectExpr("order_no", "device_no AS device_id").where(
        "device_id IS NOT NULL"
    )
    return skew_join(orders.where("member_id IS NOT NULL"), devices, "order_no")


def with_checkout_ips(orders: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return member, IP (null if unknown), device and sale time for :func:`orders_with_devices`, keeping duplicates."""
    joined = skew_join(
        orders, checkouts.where("ip IS NOT NULL"), "parent_order_no", "left"
    )
    return joined.select("member_id", "ip", "device_id", "sale_time")


def member_devices(sign_in_devices: DataFrame, ordered: DataFrame) -> DataFrame:
    """Return the current IPs and devices of each member with a sign-in.

    The latest order with a device takes precedence over the latest sign-in. Both sides of the join contain only each
    member's latest timestamp, so there are no hot keys and the join reuses the partitioning from the ranking step.
    """
    latest_orders = latest_order_devices(ordered).selectExpr(
        "member_id", "ip AS order_ip", "device_id AS order_device"
    )
    return (
        sign_in_devices.join(latest_orders, "member_id", "left")
        .selectExpr(
            "member_id",
            "coalesce(order_ip, ip) AS ip",
            "coalesce(order_device, device_id) AS device_id",
        )
        .distinct()
    )
