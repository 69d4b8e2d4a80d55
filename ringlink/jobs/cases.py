"""Look up individual members, phones or rings in the stored tables, without running the model."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ringlink.concurrency import run_concurrently
from ringlink.jobs.detection import read_daily_result
from ringlink.operators.joins import with_match_flag, semi_join_stored, skew_join
from ringlink.sources import tables
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise
from ringlink.sources.warehouse import Warehouse

CASE_KEY = ("case_kind", "case_value")


class CaseLookupResult(NamedTuple):
    """One ``summary`` row per case and matched member, plus those members' ``identities`` and ``listed`` rows."""

    summary: DataFrame
    identities: DataFrame
    listed: DataFrame


def create_cases(
    spark: SparkSession,
    members: Iterable[int] = (),
    phones: Iterable[str] = (),
    rings: Iterable[int] = (),
) -> DataFrame:
    """Create a DataFrame of cases from member ids, receiver phones and ring ids."""
    values_by_kind = {"member": members, "phone": phones, "ring": rings}
    rows = (
        (kind, str(value))
        for kind, values in values_by_kind.items()
        for value in values
    )
    return literal_table(spark, rows, "case_kind string, case_value string")


def extract_cases(df: DataFrame, *passthrough_cols: str, **case_cols: str) -> DataFrame:
    """Unpivot ``case_cols`` (case kind to column) into one case per non-null value, keeping ``passthrough_cols``."""
    stack_args = ", ".join(
        f"'{kind}', string({column})" for kind, column in case_cols.items()
    )
    return df.selectExpr(
        f"stack({len(case_cols)}, {stack_args}) AS ({', '.join(CASE_KEY)})",
        *passthrough_cols,
    ).dropna(subset=CASE_KEY)


def look_up_cases(
    warehouse: Warehouse, run_day: date, cases: DataFrame, members: DataFrame
) -> CaseLookupResult:
    """Return each case's matching members, their ring on ``run_day``, and their whitelist and current block status.

    Member and phone cases match any buyer, flagged or not. An unmatched case gets one summary row of nulls.
    """
    cases = materialise(cases.select(*CASE_KEY).distinct())
    identities = warehouse.read(tables.MEMBER_IDENTITIES)
    rings = read_daily_result(warehouse, run_day).select(
        "member_id", "ring_id", "ring_size", "score"
    )
    candidates = extract_cases(
        identities, "member_id", member="member_id", phone="recept_phone"
    )
    candidates = candidates.union(extract_cases(rings, "member_id", ring="ring_id"))
    matches = materialise(semi_join_stored(candidates, cases, *CASE_KEY).distinct())

    identities, block_list, whitelist, rings, members = (
        semi_join_stored(df, matches, "member_id")
        for df in (
            identities,
            *map(warehouse.read, (tables.CURRENT_BLOCK_LIST, tables.MEMBER_WHITELIST)),
            rings,
            members,
        )
    )
    member_details = (
        matches.select("member_id")
        .distinct()
        .join(members.select("member_id", "register_time"), "member_id", "left")
        .join(rings.distinct(), "member_id", "left")
        .join(
            identities.groupBy("member_id").agg(expr("count(*) AS identity_rows")),
            "member_id",
            "left",
        )
        .join(
            block_list.groupBy("member_id").agg(expr("count(*) AS listed_rows")),
            "member_id",
            "left",
        )
        .fillna(0, ["identity_rows", "listed_rows"])
    )
    summary = skew_join(
        matches,
        with_match_flag(member_details, whitelist, "member_id", "is_whitelisted"),
        "member_id",
    )
    return CaseLookupResult(
        cases.join(summary, list(CASE_KEY), "left"), identities, block_list
    )


def export_cases(
    warehouse: Warehouse, run_day: date, result: CaseLookupResult
) -> DataFrame:
    """Replace the day's ``case_summary``, ``case_identities`` and ``case_listed`` reports; return the summary."""
    exports = (
        partial(warehouse.export, f"{run_day}/case_{name}", df)
        for name, df in result._asdict().items()
    )
    return run_concurrently(warehouse.spark, *exports)[0]
