"""Build the block list from the model result by applying whitelists and exemptions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.joins import anti_join, with_match_flag, semi_join, skew_join
from ringlink.plans.cleaning import RECEIVER_COLUMNS
from ringlink.plans.scoring import SCORE_COLUMNS

# Suspicion levels expected by downstream consumers: "seriously suspected" for ordinary members, who can be blocked,
# and "highly suspected" for members whose retailer ECP flag is set or unknown, who are never blocked.
SERIOUSLY_SUSPECTED = "严重怀疑"
HIGHLY_SUSPECTED = "非常怀疑"
IS_ORDINARY = "ecp_ind <=> 0"
TOP_MEMBER_LEVEL = 40

# A match on any of these columns exempts a row; a match on name or IP does not.
EXEMPTION_COLUMNS = ("member_id", "recept_phone", "recept_address_detail", "device_id")
COMPLAINT_MATCHES = {
    "by_member": "member_id",
    "by_phone": "recept_phone",
    "by_name": "recept_name",
    "by_device": "device_id",
}
# An order is blocked if it matches the block list on any of these columns, or has a line from a listed device.
BLOCKING_MATCHES = {
    "by_member": "member_id",
    "by_phone": "recept_phone",
    "by_address": "recept_address_detail",
}
BLOCKING_FLAGS = (*BLOCKING_MATCHES, "by_device")

# Columns copied from the model result to the block list, in addition to member_id.
SUSPECT_COLUMNS = ("ip", "device_id", "register_time", "ring_id", "ring_size")


def member_whitelist(
    orders: DataFrame, members: DataFrame, trusted_phones: DataFrame
) -> DataFrame:
    """Return ``phone`` and ``member_id`` for top-tier members and those who ordered to or registered a trusted phone."""
    registered_phones = members.selectExpr("mobile AS phone", "member_id")
    member_phones = (
        orders.where("member_id IS NOT NULL")
        .selectExpr("recept_phone AS phone", "member_id")
        .union(registered_phones)
    )
    top_tier = members.where(f"member_level_id = {TOP_MEMBER_LEVEL}").selectExpr(
        "mobile AS phone", "member_id"
    )
    return (
        semi_join(member_phones.where("phone IS NOT NULL"), trusted_phones, "phone")
        .union(top_tier)
        .distinct()
    )


def suspect_rows(
    flagged: DataFrame, orders: DataFrame, members: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Join each ``flagged`` member's ring, IPs and devices to all their order receivers, and add a suspicion level."""
    suspects = flagged.selectExpr(
        "member_id", *SUSPECT_COLUMNS, *passthrough_columns
    ).distinct()
    receivers = semi_join(
        orders.select("member_id", *RECEIVER_COLUMNS), suspects, "member_id"
    ).distinct()
    suspects = skew_join(
        suspects, members.select("member_id", "ecp_ind"), "member_id", "left"
    )
    suspicion_expr = (
        f"if({IS_ORDINARY}, '{SERIOUSLY_SUSPECTED}', '{HIGHLY_SUSPECTED}') AS suspicion"
    )
    joined = skew_join(receivers, suspects, "member_id")
    return joined.selectExpr(
        "member_id",
        *RECEIVER_COLUMNS,
        *SUSPECT_COLUMNS,
        suspicion_expr,
        *passthrough_columns,
    )


def drop_exempted(df: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Drop rows that match an exemption on member, phone, address or device."""
    for column in EXEMPTION_COLUMNS:
        df = anti_join(df, exemptions, column)
    return df


def block_list(
    suspects: DataFrame,
    trusted_phones: DataFrame,
    whitelist: DataFrame,
    exemptions: DataFrame,
) -> DataFrame:
    """Return ordinary suspects' rows that have a phone, excluding trusted phones, whitelisted members and exemptions."""
    candidates = suspects.where(
        f"suspicion = '{SERIOUSLY_SUSPECTED}' AND recept_phone IS NOT NULL"
    )
    candidates = anti_join(
        candidates, trusted_phones.selectExpr("phone AS recept_phone"), "recept_phone"
    )
    return drop_exempted(anti_join(candidates, whitelist, "member_id"), exemptions)


def build_cumulative_list(listed: DataFrame) -> DataFrame:
    """Deduplicate ``listed`` rows across runs, keeping the first and last ``run_day`` and the latest scores."""
    return listed.groupBy(
        "member_id", *RECEIVER_COLUMNS, *SUSPECT_COLUMNS, "suspicion"
    ).agg(
        expr("min(run_day) AS first_run_day"),
        expr("max(run_day) AS last_run_day"),
        *(expr(f"max_by({score}, run_day) AS {score}") for score in SCORE_COLUMNS),
    )


def flag_matches(
    df: DataFrame, lookup: DataFrame, columns_by_flag: Mapping[str, str]
) -> DataFrame:
    """Add each flag in ``columns_by_flag``, true when the row's value in the mapped column exists in ``lookup``."""
    for flag, column in columns_by_flag.items():
        df = with_match_flag(df, lookup, column, flag)
    return df


def orders_from_listed_devices(line_devices: DataFrame, listed: DataFrame) -> DataFrame:
    return semi_join(line_devices, listed, "device_id").select("order_no")


def screen_orders(
    orders: DataFrame, listed: DataFrame, listed_device_orders: DataFrame
) -> DataFrame:
    """Deduplicate orders and add :data:`BLOCKING_FLAGS` showing how each matches the block list ``listed``."""
    distinct_orders = orders.select(
        "order_no", "sale_time", *BLOCKING_MATCHES.values()
    ).distinct()
    screened = flag_matches(distinct_orders, listed, BLOCKING_MATCHES)
    screened = with_match_flag(screened, listed_device_orders, "order_no", "by_device")
    return screened.select("order_no", "member_id", "sale_time", *BLOCKING_FLAGS)


def complaint_lookup(suspects: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return suspect rows that match any complaint, with a flag for each match type."""
    return flag_matches(suspects, complaints, COMPLAINT_MATCHES).where(
        " OR ".join(COMPLAINT_MATCHES)
    )


def summarise_exclusions(
    suspects: DataFrame,
    trusted_phones: DataFrame,
    whitelist: DataFrame,
    exemptions: DataFrame,
) -> DataFrame:
    """Count suspect rows and members by the first :func:`block_list` rule that excludes them, or ``listed`` if none."""
    exemption_flags = {f"exempted_{column}": column for column in EXEMPTION_COLUMNS}
    df = suspects.selectExpr(
        "*",
        f"suspicion = '{HIGHLY_SUSPECTED}' AS marked",
        "recept_phone IS NULL AS no_phone",
    )
    df = with_match_flag(
        df,
        trusted_phones.selectExpr("phone AS recept_phone"),
        "recept_phone",
        "trusted_phone",
    )
    df = flag_matches(
        with_match_flag(df, whitelist, "member_id", "whitelisted"),
        exemptions,
        exemption_flags,
    )
    rules = ("marked", "no_phone", "trusted_phone", "whitelisted", *exemption_flags)
    outcome_expr = f"CASE {' '.join(f'WHEN {rule} THEN {rule!r}' for rule in rules)} ELSE 'listed' END AS outcome"
    return df.groupBy(expr(outcome_expr)).agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT member_id) AS member_count")
    )
