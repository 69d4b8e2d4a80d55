"""List or count all pairs of members that share a key.

The cost of a full listing follows its output, which is quadratic in the size of the largest hub. It is intended for
analysts; ring detection uses :mod:`ringlink.operators.threshold_join` instead. Counting stays linear.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.held_keys import (
    KEY_COLUMNS,
    PROBE_EXPR,
    HeldKeys,
    look_up_shared,
    merge_evidence,
)
from ringlink.operators.joins import skew_join
from ringlink.operators.pair_scoring import PairScoring
from ringlink.operators.tiles import TILE_SIDE, group_product, tiled_join
from ringlink.sources.scratch import materialise

_PAIR_EXPRS = ("a.member_id AS member_a", "b.member_id AS member_b")
_KIND_MASK_EXPR = "shiftleft(1L, a.kind) AS kinds"
_NO_OTHER_SHARED_KEYS = "(a.other_keys & b.other_keys) = 0"
_MAX_COUNTED_HUBS = 12


def list_pairs(keys: HeldKeys, min_points: int) -> DataFrame:
    """Return ``member_a`` < ``member_b`` and ``base_points`` for every pair with at least ``min_points``.

    Most pairs in a hub share no other key and are emitted from their tile without a shuffle. Hubs of kinds whose
    combined points are below ``min_points`` add no pairs, so they are only used for lookups.
    """
    if keys.has_hubs:
        is_weak_hub = f"{keys.is_hub} AND getbit({_weak_kinds_mask(keys.scoring, min_points)}L, kind) = 1"
        holders = materialise(
            _with_other_keys_mask(keys.rows, KEY_COLUMNS, is_weak_hub).where(
                f"NOT ({is_weak_hub})"
            )
        )
        matches = _self_join_on_key(holders, KEY_COLUMNS, keys.tile_side)
        multi_key_candidates = merge_evidence(
            matches.where(f"NOT {_NO_OTHER_SHARED_KEYS}").selectExpr(
                *_PAIR_EXPRS, PROBE_EXPR, _KIND_MASK_EXPR
            )
        )
        with_weak_hubs = look_up_shared(
            multi_key_candidates, keys.rows.where(is_weak_hub)
        )
        single_key_pairs = matches.where(_NO_OTHER_SHARED_KEYS).selectExpr(
            *_PAIR_EXPRS, _KIND_MASK_EXPR
        )
        pairs = single_key_pairs.union(
            with_weak_hubs.selectExpr("member_a", "member_b", "kinds | found_kinds")
        )
    else:
        pairs = _list_small_key_pairs(keys)
    scored = pairs.selectExpr(
        "member_a", "member_b", f"{keys.scoring.mask_points('kinds')} AS base_points"
    )
    return scored.where(f"base_points >= {min_points}")


def count_shared_keys(
    holders: DataFrame,
    key_columns: Sequence[str],
    count_column: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return every pair ``member_a`` < ``member_b`` that shares a key, with its shared key count as ``count_column``.

    ``holders`` is a materialised table with one row per ``member_id`` and key, and the key's row count as ``key_size``.
    """
    is_hub = f"key_size > {tile_side}"

    def count_per_pair(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*map(expr, _PAIR_EXPRS)).agg(
            expr(f"count(*) AS {count_column}")
        )

    if holders.where(is_hub).isEmpty():
        return count_per_pair(_self_join_on_key(holders, key_columns, tile_side))
    matches = _self_join_on_key(
        materialise(_with_other_keys_mask(holders, key_columns, is_hub)),
        key_columns,
        tile_side,
    )
    single_key_pairs = matches.where(_NO_OTHER_SHARED_KEYS).selectExpr(
        *_PAIR_EXPRS, f"1L AS {count_column}"
    )
    return single_key_pairs.union(
        count_per_pair(matches.where(f"NOT {_NO_OTHER_SHARED_KEYS}"))
    )


def with_bonus_points(
    pairs: DataFrame, traits: DataFrame, scoring: PairScoring
) -> DataFrame:
    """Add ``bonus_points`` and ``total_points`` to ``pairs``. ``traits`` must have one row per member."""
    with_traits = pairs
    for side in "ab":
        trait_structs = traits.selectExpr(
            f"member_id AS member_{side}",
            f"struct({', '.join(scoring.trait_columns)}) {side}",
        )
        with_traits = skew_join(with_traits, trait_structs, f"member_{side}")
    return with_traits.selectExpr(
        *pairs.columns, f"{scoring.bonus()} AS bonus_points"
    ).selectExpr("*", "base_points + bonus_points AS total_points")


def count_pairs(
    keys: HeldKeys, min_points: int, max_counted_hubs: int = _MAX_COUNTED_HUBS
) -> DataFrame:
    """Return the ``pair_count`` per ``base_points`` of :func:`list_pairs`, without listing pairs that share only hubs.

    Pairs are first counted by the hubs they share. Those that also share a small key are few enough to list, and
    each is then reassigned to the correct count. Members with more than ``max_counted_hubs`` hubs have too many
    combinations to count, so their pairs are listed as well.
    """
    if not keys.has_hubs:
        pair_counts = _list_small_key_pairs(keys).selectExpr("kinds", "1L AS pairs")
    else:
        holders = materialise(
            _with_other_keys_mask(keys.rows, KEY_COLUMNS, keys.is_hub)
        )
        hubs = holders.where(keys.is_hub)
        is_counted = f"hubs_held <= {max_counted_hubs}"
        small_key_pairs = _self_join_on_key(
            holders.where(f"NOT {keys.is_hub}"), KEY_COLUMNS, keys.tile_side
        ).selectExpr(
            *_PAIR_EXPRS,
            PROBE_EXPR,
            f"a.{is_counted} AND b.{is_counted} AS is_counted",
            _KIND_MASK_EXPR,
        )
        uncounted_pairs = _join_member_pairs(
            hubs.where(f"NOT {is_counted}"), hubs, keys.tile_side
        ).selectExpr(*_PAIR_EXPRS, PROBE_EXPR, "false", "0L")
        adjustments = look_up_shared(
            merge_evidence(small_key_pairs.union(uncounted_pairs)), hubs
        ).selectExpr(
            "stack(2, kinds | found_kinds, 1L, found_kinds, -bigint(is_counted)) AS (kinds, pairs)"
        )
        pair_counts = adjustments.union(_count_by_shared_kinds(hubs.where(is_counted)))
    return (
        pair_counts.groupBy(expr(f"{keys.scoring.mask_points('kinds')} AS base_points"))
        .agg(expr("bigint(sum(pairs)) AS pair_count"))
        .where(f"base_points >= {min_points} AND pair_count > 0")
    )


def _self_join_on_key(
    holders: DataFrame, key_columns: Sequence[str], tile_side: int
) -> DataFrame:
    """Self-join ``holders`` on ``key_columns`` as sides ``a`` and ``b``, with ``a.member_id`` < ``b.member_id``."""
    return tiled_join(
        holders,
        holders,
        key_columns,
        "key_size",
        "key_size",
        "a.member_id < b.member_id",
        tile_side,
    )


def _list_small_key_pairs(keys: HeldKeys) -> DataFrame:
    return merge_evidence(
        _self_join_on_key(keys.small, KEY_COLUMNS, keys.tile_side).selectExpr(
            *_PAIR_EXPRS, _KIND_MASK_EXPR
        )
    )


def _weak_kinds_mask(scoring: PairScoring, min_points: int) -> int:
    """Return a bit mask of the lowest-scoring kinds whose cumulative points stay below ``min_points``."""
    mask, cumulative_points = 0, 0
    for index, kind in sorted(
        enumerate(scoring.kinds), key=lambda item: item[1].points
    ):
        cumulative_points += kind.points
        if cumulative_points < min_points:
            mask |= 1 << index
    return mask


def _with_other_keys_mask(
    holders: DataFrame, key_columns: Sequence[str], is_hub: str
) -> DataFrame:
    """Add ``hubs_held``, the member's hub count, and ``other_keys``, its other keys hashed into a 64-bit mask."""
    with_key_bit = holders.selectExpr(
        "*", f"shiftleft(1L, pmod(hash({', '.join(key_columns)}), 64)) AS mark"
    )
    member_stats = (
        with_key_bit.groupBy("member_id", "mark")
        .agg(expr("count(*) AS keys"), expr(f"count_if({is_hub}) AS hubs"))
        .groupBy("member_id")
        .agg(
            expr("bit_or(mark) AS marks"),
            expr("bit_or(if(keys > 1, mark, 0)) AS repeated_marks"),
            expr("sum(hubs) AS hubs_held"),
        )
    )
    return skew_join(with_key_bit, member_stats, "member_id").selectExpr(
        *holders.columns, "hubs_held", "(marks & ~mark) | repeated_marks AS other_keys"
    )


def _join_member_pairs(left: DataFrame, right: DataFrame, tile_side: int) -> DataFrame:
    """Pair different members of ``left`` and ``right`` that share a key, as structs ``a`` and ``b`` ordered by id."""
    matches = group_product(
        left.selectExpr(*KEY_COLUMNS, "struct(member_id, hubs_held) AS one"),
        right.selectExpr(*KEY_COLUMNS, "struct(member_id, hubs_held) AS other"),
        KEY_COLUMNS,
        tile_side,
    )
    return matches.where("one <> other").selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    )


def _count_by_shared_kinds(holders: DataFrame) -> DataFrame:
    """Return signed ``pairs`` counts that sum, per ``kinds`` mask, to the number of pairs sharing exactly those kinds.

    If n members hold all keys of some set, n(n-1)/2 pairs share at least that set. Inclusion-exclusion over the
    sets turns "at least" into "exactly". Each member must hold few keys, because every subset is enumerated.
    """
    key_set_counts = (
        holders.groupBy("member_id")
        .agg(expr("sort_array(collect_list(struct(kind, key_value))) AS held"))
        .groupBy("held")
        .agg(expr("count(*) AS members"))
    )
    subset_counts = (
        key_set_counts.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(held)) - 1)) AS choice"
        )
        .groupBy(
            expr(
                "filter(held, (key, position) -> getbit(choice, position) = 1) AS held"
            )
        )
        .agg(expr("cast(sum(members) AS decimal(19, 0)) AS members"))
    )
    at_least_counts = subset_counts.groupBy(
        expr(
            "aggregate(held, 0L, (mask, key) -> mask | shiftleft(1L, key.kind)) AS held_kinds"
        )
    ).agg(
        expr(
            "sum(if(size(held) % 2 = 0, 1, -1) * members * (members - 1)) div 2 AS pairs"
        )
    )
    return (
        at_least_counts.selectExpr("*", "explode(sequence(1L, held_kinds)) AS kinds")
        .where("(kinds & held_kinds) = kinds")
        .selectExpr(
            "kinds",
            "cast(if(bit_count(kinds) % 2 = 0, pairs, -pairs) AS decimal(20, 0)) AS pairs",
        )
    )
