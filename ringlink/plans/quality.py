"""Data quality checks for the raw source tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ringlink.functions.parsing import text_or_null, parse_timestamp
from ringlink.plans.cleaning import RECEIVER_COLUMNS


@dataclass(frozen=True)
class ForeignKey:
    check_name: str
    column: str
    parent_table: str


@dataclass(frozen=True)
class TableChecks:
    """Checks to run on a table: duplicate rows, unparseable timestamps, missing link values and orphaned foreign keys."""

    table: str
    count_repeats: bool = False
    time: str | None = None
    link_values: tuple[str, ...] = ()
    foreign_key: ForeignKey | None = None


_MEMBER_FOREIGN_KEY = ForeignKey("unknown_member", "member_id", "member_snap")
_ORDER_FOREIGN_KEY = ForeignKey("unknown_order", "order_no", "order_snap")

SOURCE_CHECKS = (
    TableChecks(
        "tracking_events", True, "event_time", ("device_id",), _MEMBER_FOREIGN_KEY
    ),
    TableChecks("order_snap", True, "sale_time", RECEIVER_COLUMNS, _MEMBER_FOREIGN_KEY),
    TableChecks(
        "order_details",
        True,
        link_values=("device_no",),
        foreign_key=_ORDER_FOREIGN_KEY,
    ),
    TableChecks(
        "member_coupons", True, "acquire_time", foreign_key=_MEMBER_FOREIGN_KEY
    ),
    TableChecks("member_snap", time="register_time"),
    TableChecks("parent_orders", link_values=("user_ip",)),
)


def source_quality(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return ``total_rows`` and ``failed_rows`` per table and check. A table's checks all run in a single scan."""
    return reduce(
        DataFrame.union, (_check_table(read_table, checks) for checks in SOURCE_CHECKS)
    )


def _check_table(
    read_table: Callable[[str], DataFrame], checks: TableChecks
) -> DataFrame:
    df, failure_exprs = read_table(checks.table), {}
    row_count = col("copies")
    if checks.count_repeats:
        df = df.groupBy(df.columns).agg(expr("count(*) AS copies"))
        failure_exprs["repeated"] = row_count - 1
    else:
        df = df.selectExpr("*", "1L AS copies")
    if checks.time:
        failure_exprs["unreadable_time"] = when(
            parse_timestamp(checks.time).isNull(), row_count
        )
    if checks.link_values:
        any_missing = reduce(
            or_, (text_or_null(column).isNull() for column in checks.link_values)
        )
        failure_exprs["missing_link_value"] = when(any_missing, row_count)
    df = df.withColumns(failure_exprs)
    check_names = list(failure_exprs)
    if fk := checks.foreign_key:
        counts_by_key = df.groupBy(fk.column).agg(
            *(expr(f"sum({name}) AS {name}") for name in ["copies", *check_names])
        )
        parent_keys = (
            read_table(fk.parent_table)
            .select(fk.column)
            .distinct()
            .selectExpr("*", "true AS is_known")
        )
        df = counts_by_key.join(parent_keys, fk.column, "left")
        df = df.selectExpr(
            "*", f"if({fk.column} IS NULL OR is_known, 0, copies) AS {fk.check_name}"
        )
        check_names.append(fk.check_name)
    totals = df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in ["copies", *check_names])
    )
    return totals.unpivot(
        "copies", check_names, "check_name", "failed_rows"
    ).selectExpr(
        f"'{checks.table}' AS table_name",
        "check_name",
        "copies AS total_rows",
        "failed_rows",
    )
