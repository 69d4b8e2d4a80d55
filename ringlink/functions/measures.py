"""SQL expressions for amounts and times of day."""

LINE_DISCOUNT = "sale_price * sale_sum - item_amount"
PAID_SHARE = "try_divide(need_money, ticket_money + need_money)"


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents, rounding half away from zero; null if not representable."""
    return f"try_cast(round(100 * ({amount})) AS bigint)"


def floor_mean(column: str) -> str:
    """Return a SQL aggregate for the exact mean of an integer column, rounded towards negative infinity."""
    total = f"sum(cast({column} AS decimal(20, 0)))"
    count = f"nullif(count({column}), 0)"
    return f"({total} - pmod({total}, {count})) div {count}"


def second_of_day(timestamp_col: str) -> str:
    """Return SQL for the number of seconds since midnight UTC."""
    return f"pmod(unix_seconds({timestamp_col}), 86400)"
