"""Link members that *co-occur*, by acting on the same item at nearly the same time, on at least two dates.

In a flash sale all members co-occur, giving far too many pairs to enumerate. Time is therefore bucketed into slots.
An event is assigned to its own slot with a positive ``reach``, its one-based offset into the slot, and to the previous
slot with that reach negated. Two members co-occur in a slot if and only if their reaches there sum to more than zero.
Each member then uses the cheaper of two strategies, as in Chiba and Nishizeki's quadrangle listing algorithm
(SIAM J. Comput. 14, 1985):

- A member that appears in many slots, or only in sparse ones, is compared directly with every member of those slots.
- The rest are grouped by each pair of their slots, which leaves only members that share both. A coordinated group can
  still be large, but only needs comparing with its anchors: the few members that are rarely dominated in both reaches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.components import connected_components
from ringlink.operators.joins import skew_join, with_group_size
from ringlink.operators.ranking import top_n_per_group
from ringlink.operators.shared_keys import filter_shared_key_rows
from ringlink.operators.tiles import TILE_SIDE, group_product
from ringlink.sources.scratch import materialise

_DAY_SECONDS = 86_400
_SLOT_COLUMNS = ("item", "slot")
_SLOT_PAIR_COLUMNS = ("item", "slot", "later_item", "later_slot")
_PAIR_EXPRS = (
    "least(member_id, partner) AS member_a",
    "greatest(member_id, partner) AS member_b",
)


def lockstep_components(
    events: DataFrame,
    within_seconds: int,
    min_degree: int = 1,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``member_id``, ``component_id`` and ``has_min_degree`` for every linked member.

    ``events`` has non-null ``member_id``, ``item`` and epoch ``second`` columns. Events co-occur if they are less than
    ``within_seconds`` apart, and the earlier one determines the date. High-volume items and members are never dropped.
    """
    components = connected_components(
        lockstep_links(events, within_seconds, min_degree, tile_side)
    )
    return components.selectExpr(
        "member_id", "component_id", f"degree >= {min_degree} AS has_min_degree"
    )


def lockstep_links(
    events: DataFrame, within_seconds: int, min_degree: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Materialise a subset of the links that preserves every component, and every degree up to ``min_degree``."""
    if within_seconds < 1 or _DAY_SECONDS % within_seconds:
        raise ValueError(
            "within_seconds must divide a day, so that no slot spans two dates"
        )
    visits = _build_slot_visits(events, within_seconds)
    direct_links = _direct_links(visits, tile_side)
    slot_pairs = _slot_pairs(visits.where("NOT is_direct"), tile_side)
    return materialise(direct_links.union(_anchor_links(slot_pairs, min_degree)))


def _build_slot_visits(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Return each member's maximum reach per slot where it may co-occur, if those slots span several dates."""
    slot_start = f"second - pmod(second, {slot_seconds})"
    reach = f"int(pmod(second, {slot_seconds}) + 1)"
    slots_expr = f"stack(2, {slot_start}, {reach}, {slot_start} - {slot_seconds}, -{reach}) AS (slot, reach)"
    events = materialise(events.select("member_id", "item", "second"))
    shared_slots = filter_shared_key_rows(
        events.selectExpr("member_id", "item", slots_expr),
        _SLOT_COLUMNS,
        {"best": "max(reach)"},
    )
    candidates = (
        shared_slots.where("best > 0 AND reach + best > 0")
        .groupBy("member_id", *_SLOT_COLUMNS, expr("member_count - 1 AS others"))
        .agg(expr("max(reach) AS reach"))
    )
    candidates = materialise(
        candidates.selectExpr("*", f"slot - pmod(slot, {_DAY_SECONDS}) AS day")
    )
    member_flags = candidates.groupBy("member_id").agg(
        expr("min(day) < max(day) AS comes_again"),
        expr("sum(others) <= pow(count(*), 2) AS is_direct"),
    )
    multi_day_visits = skew_join(
        candidates, member_flags.where("comes_again"), "member_id"
    )
    return materialise(
        multi_day_visits.select(
            "member_id", *_SLOT_COLUMNS, "reach", "day", "is_direct"
        )
    )


def _direct_links(visits: DataFrame, tile_side: int) -> DataFrame:
    """Return every link with at least one ``is_direct`` member."""
    partner_visits = visits.selectExpr(
        *_SLOT_COLUMNS,
        "member_id AS partner",
        "reach AS other_reach",
        "is_direct AS also_direct",
    )
    return (
        group_product(
            visits.where("is_direct"), partner_visits, _SLOT_COLUMNS, tile_side
        )
        .where("reach + other_reach > 0 AND (member_id < partner OR NOT also_direct)")
        .groupBy(*map(expr, _PAIR_EXPRS))
        .agg(expr("min(day) < max(day) AS is_linked"))
        .where("is_linked")
        .drop("is_linked")
    )


def _slot_pairs(visits: DataFrame, tile_side: int) -> DataFrame:
    """Return each member's pairs of slots on different dates, keeping only pairs shared with another member."""
    later_visits = visits.selectExpr(
        "member_id",
        *(f"{column} AS later_{column}" for column in (*_SLOT_COLUMNS, "reach", "day")),
    )
    pairs = group_product(visits, later_visits, ["member_id"], tile_side).where(
        "day < later_day"
    )
    pairs = pairs.select(*_SLOT_PAIR_COLUMNS, "member_id", "reach", "later_reach")
    return materialise(
        with_group_size(pairs, _SLOT_PAIR_COLUMNS, "members", above=1).drop("members")
    )


def _anchor_links(slot_pairs: DataFrame, min_degree: int) -> DataFrame:
    """Return the links to each group's anchors: the members dominated by at most ``min_degree`` other anchors.

    An anchor dominates a member if both of its reaches are at least as large. Anyone linked to a non-anchor is also
    linked to every anchor that dominates it, which preserves components and degrees up to ``min_degree``. Reaches are
    whole seconds, which bounds the number of anchor candidates even in a very large group.
    """
    candidates = top_n_per_group(
        slot_pairs,
        [*_SLOT_PAIR_COLUMNS, "reach"],
        "later_reach DESC, member_id",
        places=min_degree + 1,
    )
    ranked_expr = "sort_array(collect_list(struct(reach, later_reach, member_id)), false) AS ranked"
    is_dominated = f"size(filter(kept, other -> other.later_reach >= next.later_reach)) > {min_degree}"
    anchors_expr = f"aggregate(ranked, slice(ranked, 1, 0), (kept, next) -> if({is_dominated}, kept, kept || array(next)))"
    group_anchors = (
        candidates.groupBy(*_SLOT_PAIR_COLUMNS)
        .agg(expr(ranked_expr))
        .selectExpr(*_SLOT_PAIR_COLUMNS, f"{anchors_expr} AS anchors")
    )
    return (
        skew_join(slot_pairs, group_anchors, _SLOT_PAIR_COLUMNS)
        .selectExpr(
            "member_id",
            "reach",
            "later_reach",
            "inline(anchors) AS (first, second, partner)",
        )
        .where(
            "member_id <> partner AND reach + first > 0 AND later_reach + second > 0"
        )
        .selectExpr(*_PAIR_EXPRS)
        .distinct()
    )
