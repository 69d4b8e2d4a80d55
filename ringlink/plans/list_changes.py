"""Explain block list changes between nightly runs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ringlink.operators.joins import anti_join, with_match_flag, semi_join, skew_join
from ringlink.plans.lists import EXEMPTION_COLUMNS, SUSPECT_COLUMNS

_MATCH_COLUMNS = ("matched_column", "matched_value")


class PublishedDay(NamedTuple):
    """A published snapshot: ``listed`` rows, the model ``result`` and the output of :func:`get_exclusion_reasons`."""

    listed: DataFrame
    result: DataFrame
    reasons: DataFrame


def get_exclusion_reasons(
    suspects: DataFrame, whitelist: DataFrame, exemptions: DataFrame
) -> DataFrame:
    """Return each suspect's whitelist phones or, if there are none, the exemption matches on their rows with a phone.

    Whitelists and exemptions change over time, so the reasons are recorded when a list is published. Each exemption
    match includes the earliest ``entry_day`` for the matched value.
    """
    whitelisted = semi_join(whitelist, suspects, "member_id").selectExpr(
        "member_id",
        "'whitelist' AS cause",
        "'phone' AS matched_column",
        "phone AS matched_value",
    )
    not_whitelisted = anti_join(
        suspects.where("recept_phone IS NOT NULL"), whitelist, "member_id"
    )
    exemption_values = (
        _unpivot_exemption_values(exemptions, "entry_day")
        .groupBy(*_MATCH_COLUMNS)
        .agg(expr("min(entry_day) AS entry_day"))
    )
    exempted = skew_join(
        _unpivot_exemption_values(not_whitelisted, "member_id"),
        exemption_values,
        _MATCH_COLUMNS,
    ).distinct()
    return whitelisted.unionByName(
        exempted.withColumn("cause", lit("exemption")), allowMissingColumns=True
    )


def _unpivot_exemption_values(df: DataFrame, passthrough_column: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{column}', string({column})" for column in EXEMPTION_COLUMNS
    )
    unpivoted = df.selectExpr(
        passthrough_column,
        f"stack({len(EXEMPTION_COLUMNS)}, {stack_args}) AS ({', '.join(_MATCH_COLUMNS)})",
    )
    return unpivoted.where("matched_value IS NOT NULL")


def diff_block_lists(earlier: PublishedDay, later: PublishedDay) -> DataFrame:
    """Return members on exactly one of two lists, with their old and new rings and why the other list omits them.

    ``cause`` is ``ring`` if the member was not a suspect on the other day; otherwise there is one row per exclusion
    reason. It is null for a suspect who had no row eligible for listing.
    """

    def get_members_only_in(
        snapshot: PublishedDay, other: PublishedDay, change_type: str
    ) -> DataFrame:
        members = anti_join(
            snapshot.listed.select("member_id").distinct(), other.listed, "member_id"
        )
        return skew_join(
            members.withColumn("change", lit(change_type)),
            other.reasons,
            "member_id",
            "left",
        )

    changes = get_members_only_in(later, earlier, "entered").union(
        get_members_only_in(earlier, later, "left")
    )
    for snapshot, ring_column in ((earlier, "old_ring_id"), (later, "new_ring_id")):
        rings = snapshot.result.selectExpr(
            "member_id", f"ring_id AS {ring_column}"
        ).distinct()
        changes = skew_join(changes, rings, "member_id", "left")
    is_ring_missing = "if(change = 'left', new_ring_id, old_ring_id) IS NULL"
    cause_expr = f"coalesce(cause, if({is_ring_missing}, 'ring', NULL)) AS cause"
    return changes.selectExpr(
        "member_id",
        "change",
        "old_ring_id",
        "new_ring_id",
        cause_expr,
        *_MATCH_COLUMNS,
        "entry_day",
    )


def trace_listed_rows(
    listed: DataFrame, results: DataFrame, current: DataFrame
) -> DataFrame:
    """Add ``last_run_day`` (the latest matching result on or before the row's ``run_day``) and ``is_current``."""
    suspect_key = f"struct(member_id, {', '.join(SUSPECT_COLUMNS)}) AS suspect"
    row_key = f"struct({', '.join(current.columns)}) AS whole_row"
    suspect_runs = results.groupBy(expr(suspect_key)).agg(
        expr("collect_set(run_day) AS run_days")
    )
    joined = skew_join(
        listed.selectExpr("*", suspect_key, row_key), suspect_runs, "suspect", "left"
    )
    return with_match_flag(
        joined, current.selectExpr(row_key), "whole_row", "is_current"
    ).selectExpr(
        *listed.columns,
        "array_max(filter(run_days, day -> day <= run_day)) AS last_run_day",
        "is_current",
    )
