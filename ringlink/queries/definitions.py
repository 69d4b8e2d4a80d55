"""Brute-force DuckDB reference SQL for each query, used by the tests to verify Spark results.

``sql/NAME.sql`` defines one relation and may reference source tables and other such relations by name.
``$run_day`` expands to the run day, and ``$NAME(yyyy-mm-dd)`` to a relation as of another run day.
``$NAME(until yyyy-mm-dd)`` also excludes source rows after that date, and ``$NAME(saved yyyy-mm-dd)``
additionally uses the phone whitelist saved on that date.
"""

import re
from datetime import date
from pathlib import Path

from ringlink.queries.defaults import RUN_DAY

_SQL_DIR = Path(__file__).with_name("sql")

_AS_OF_FILTER_TEMPLATE = r"""coalesce(try_strptime(regexp_extract({}, '^(\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
    '%Y-%m-%d %H:%M:%S')::DATE <= $run_day, true)"""
_AS_OF_FILTERS = {
    "order_snap": _AS_OF_FILTER_TEMPLATE.format("sale_time"),
    "tracking_events": _AS_OF_FILTER_TEMPLATE.format("event_time"),
    "member_coupons": _AS_OF_FILTER_TEMPLATE.format("acquire_time"),
    "exemptions": "entry_day <= $run_day::VARCHAR",
}
_SAVED_WHITELIST_SQL = (
    "FROM phone_whitelist_history WHERE saved_day = $run_day::VARCHAR"
)


def definition_sql(
    name: str, run_day: date = RUN_DAY, source_mode: str | None = None
) -> str:
    """Build a self-contained SQL statement for relation ``name``. ``source_mode`` may be ``until`` or ``saved``."""
    relations: dict[str, str] = {}
    _add_with_dependencies(name, relations)
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{body})" for relation, body in relations.items()
    )
    if source_mode:
        for table, as_of_filter in _AS_OF_FILTERS.items():
            ctes = re.sub(
                rf"\bFROM {table}\b",
                lambda match: f"FROM ({match[0]} WHERE {as_of_filter})",
                ctes,
            )
    if source_mode == "saved":
        ctes = re.sub(
            r"\bFROM phone_whitelist\b", f"FROM ({_SAVED_WHITELIST_SQL})", ctes
        )
    statement = f"WITH {ctes}\nSELECT * FROM {name}".replace(
        "$run_day", f"DATE '{run_day}'"
    )

    def expand_macro(match: re.Match) -> str:
        return f"({definition_sql(match[1], date.fromisoformat(match[3]), match[2])})"

    return re.sub(r"\$(\w+)\((?:(until|saved) )?([\d-]+)\)", expand_macro, statement)


def _add_with_dependencies(name: str, relations: dict[str, str]) -> None:
    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", body):
        if dependency not in relations and (_SQL_DIR / f"{dependency}.sql").exists():
            _add_with_dependencies(dependency, relations)
    relations[name] = body
