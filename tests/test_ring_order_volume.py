"""Ring scoring does not shuffle the orders of members outside any ring."""

from ringlink.plans.cleaning import RECEIVER_COLUMNS
from ringlink.plans.scoring import ring_orders
from tests.support import count_shuffled_rows, settings, collect_distinct_values


def test_shuffles_only_ring_member_orders(spark):
    string_exprs = (
        f"string(id) AS {name}"
        for name in ("ip", "device_id", "street", *RECEIVER_COLUMNS)
    )
    time_exprs = (
        f"timestamp_seconds(id) AS {name}" for name in ("register_time", "sale_time")
    )
    amount_exprs = (
        f"1D AS {name}" for name in ("need_money", "ticket_money", "discount_money_sum")
    )
    base_exprs = ("id AS member_id", "id AS order_no", "true AS is_settled")
    member_orders_df = spark.range(2000).selectExpr(
        *base_exprs, *string_exprs, *time_exprs, *amount_exprs
    )
    rings_df = spark.range(10).selectExpr(
        "0L AS ring_id", "10L AS ring_size", "id AS member_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ring_orders_df = ring_orders(rings_df, member_orders_df, member_orders_df)
        assert count_shuffled_rows(spark, ring_orders_df.collect) < 200
        assert collect_distinct_values(ring_orders_df, "order_no") == set(range(10))
