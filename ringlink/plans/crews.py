"""Detect groups by purchase timing alone: members who buy in lockstep without sharing a device or receiver."""

from pyspark.sql import DataFrame

from ringlink.operators.joins import skew_join
from ringlink.operators.lockstep import lockstep_components
from ringlink.plans.cleaning import member_purchases
from ringlink.plans.ring_model import select_rings
from ringlink.rules import RingRules


def find_lockstep_groups(
    orders: DataFrame, order_lines: DataFrame, rules: RingRules
) -> DataFrame:
    """Return ``group_id``, ``group_size`` and ``member_id`` for lockstep groups that satisfy the model's ring rules.

    Two members are linked if they bought the same item within minutes of each other on at least two dates.
    """
    sales = (
        member_purchases(orders)
        .selectExpr("order_no", "member_id", "unix_seconds(sale_time) AS second")
        .dropna()
    )
    items = order_lines.selectExpr("order_no", "goods_code AS item").dropna()
    purchases = skew_join(items, sales.distinct(), "order_no")
    components = lockstep_components(
        purchases, rules.lockstep_seconds, rules.degree_above + 1, rules.tile_side
    )
    return select_rings(components, rules).toDF("group_id", "group_size", "member_id")
