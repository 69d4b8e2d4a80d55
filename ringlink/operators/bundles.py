"""Resolve links between bundles of members from their trait ranges, avoiding pairwise member comparisons.

An account farm forms a clique with too many pairs to enumerate, and two farms that narrowly fail to match waste just as
many comparisons. Members with the same hub keys score the same base points against any other member, so they start in
one root bundle. The minimum and maximum of each trait then bound the bonus of all member pairs across two bundles. If
both bounds give the same result, it holds for every pair. Otherwise the bundles are split on an undecided trait and
only their children are re-evaluated. This is dual-tree range counting (Gray and Moore, "N-body problems in statistical
learning", NIPS 2000).

A bundle's name is its parent's name plus one character, so the name of a member's leaf bundle also encodes all its
ancestors.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.held_keys import KEY_COLUMNS
from ringlink.operators.joins import semi_join, skew_join
from ringlink.operators.pair_scoring import ProximityTest, PairScoring
from ringlink.sources.scratch import materialise

BUNDLE_PAIR = ("bundle_a", "bundle_b")

_MAX_PARTS = 8
_MAX_SPLITS = 12
_MAX_HUBS = 64


class Bundles(NamedTuple):
    """The leaf ``bundle`` of each ``member_id``, and bundle pairs that cover each member pair at most once.

    Each pair has ``base_points`` from hub keys, the minimum ``total_points`` of its member pairs, and a ``bundle``,
    ``size`` and ``head`` (smallest member ID) for sides ``a`` and ``b``. A bundle paired with itself is a clique.
    """

    placements: DataFrame
    pairs: DataFrame

    def where(self, condition: str) -> "Bundles":
        return self._replace(pairs=self.pairs.where(condition))

    @property
    def arcs(self) -> DataFrame:
        """Directed edges from ``bundle`` (with its ``head``) to ``other``, with ``partners`` neighbours per member."""
        forward, reverse = (
            f"bundle_{a}, head_{a}, bundle_{b}, size_{b} - int(is_clique)"
            for a, b in ("ab", "ba")
        )
        arcs_sql = f"stack(2, true, {forward}, NOT is_clique, {reverse}) AS (counts, bundle, head, other, partners)"
        return (
            self.pairs.selectExpr("*", "bundle_a = bundle_b AS is_clique")
            .selectExpr(arcs_sql)
            .where("counts")
        )

    @property
    def memberships(self) -> DataFrame:
        """One row per ``member_id`` and paired ``bundle`` containing it, with its leaf bundle as ``smallest``."""
        all_memberships = self.placements.selectExpr(
            "member_id", "bundle AS smallest", f"explode({lineage('bundle')}) AS bundle"
        )
        return semi_join(all_memberships, self.arcs, "bundle")


def root_bundle_name(head: str) -> str:
    """Return SQL for the name of the root bundle whose smallest member ID is ``head``."""
    return f"concat({head}, '/')"


def lineage(bundle: str) -> str:
    """Return SQL for the array of bundle names on the path from the root to ``bundle``, inclusive."""
    return f"transform(sequence(instr({bundle}, '/'), length({bundle})), stop -> left({bundle}, stop))"


def assign_root_bundles(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Assign each ``member_id`` a root ``bundle``, grouping ``members`` by ``team`` and their set of ``hubs``.

    A null team is treated as a regular value. A member whose ``hubs_held`` exceeds ``_MAX_HUBS`` gets its own bundle.
    """
    within_hub_limit = f"hubs_held <= {_MAX_HUBS}"
    member_hubs = skew_join(
        hubs, members.where(within_hub_limit).select("member_id", "team"), "member_id"
    )
    signature = expr(
        f"struct(team, sort_array(collect_list(struct({', '.join(KEY_COLUMNS)})))) AS portfolio"
    )
    signatures = member_hubs.groupBy("member_id", "team").agg(signature)
    heads = signatures.groupBy("portfolio").agg(expr("min(member_id) AS head"))
    singletons = members.where(f"NOT {within_hub_limit}").selectExpr(
        "member_id", "member_id AS head"
    )
    assignments = (
        skew_join(signatures, heads, "portfolio")
        .select("member_id", "head")
        .union(singletons)
    )
    return assignments.selectExpr("member_id", f"{root_bundle_name('head')} AS bundle")


def trait_ranges(
    members: DataFrame, scoring: PairScoring, *passthrough_cols: str
) -> DataFrame:
    """Aggregate ``size``, ``head`` and each trait's minimum and maximum per ``bundle``.

    ``gaps`` is a bitmask of the traits that are null or non-finite for at least one member.
    """
    trait_exprs = [_finite_or_null(test) for test in scoring.tests]
    null_mask = " | ".join(
        f"if({value} IS NULL, {1 << number}L, 0L)"
        for number, value in enumerate(trait_exprs)
    )
    return members.groupBy("bundle", *passthrough_cols).agg(
        expr("count(*) AS size"),
        expr("min(member_id) AS head"),
        expr(f"bit_or({null_mask}) AS gaps"),
        *(
            expr(f"coalesce({bound}({value}), double('NaN')) AS {bound}_{number}")
            for number, value in enumerate(trait_exprs)
            for bound in ("min", "max")
        ),
    )


def best_bonus(scoring: PairScoring, forbidden: str = "0") -> str:
    """Return SQL for an upper bound on :meth:`PairScoring.bonus` between the :func:`trait_ranges` ``a`` and ``b``."""
    bonus_terms = (
        f"if(({forbidden} & {1 << number}) = 0, if({_any_pair_passes_sql(number, test)}, {test.points}, 0), "
        f"if({_all_pairs_pass_sql(number, test)}, {-scoring.best_bonus() - 1}, 0))"
        for number, test in enumerate(scoring.tests)
    )
    return f"({' + '.join(bonus_terms)})"


def refine_bundle_pairs(
    members: DataFrame,
    pairs: DataFrame,
    scoring: PairScoring,
    required_bonuses: Sequence[str],
    leaf_size: int,
) -> Bundles:
    """Iteratively split root bundle ``pairs`` (with ``base_points``), pruning pairs that cannot reach any threshold.

    ``members`` has ``member_id``, ``bundle`` and the trait columns. ``required_bonuses`` holds SQL for the bonus needed
    to reach each threshold, in ascending order. A returned pair ``is_settled`` if all its member pairs reach the same
    thresholds. Unsettled pairs need pairwise comparison; their bundles usually have at most ``leaf_size`` members.
    """
    members = members.selectExpr(
        "member_id", "bundle", *scoring.trait_columns, "bundle AS parent", "0L AS tried"
    )
    ranges = materialise(trait_ranges(members, scoring, "parent", "tried"))
    finished = []
    while True:
        evaluated = materialise(
            _evaluate_bundle_pairs(pairs, ranges, scoring, required_bonuses)
        )
        splits = materialise(
            _choose_splits(
                evaluated.where("NOT is_settled"), ranges, scoring, leaf_size
            )
        )
        if len(finished) == _MAX_SPLITS or splits.isEmpty():
            all_pairs = materialise(reduce(DataFrame.union, finished, evaluated))
            return Bundles(members.select("member_id", "bundle"), all_pairs)
        members = materialise(_split_bundles(members, splits, scoring))
        ranges = materialise(trait_ranges(members, scoring, "parent", "tried"))
        refined = evaluated
        for side in "ab":
            children = ranges.where("bundle <> parent").selectExpr(
                f"parent AS bundle_{side}",
                "false AS is_settled",
                f"bundle AS part_{side}",
            )
            refined = skew_join(
                refined, children, [f"bundle_{side}", "is_settled"], "left"
            )
        is_split = "coalesce(part_a, part_b) IS NOT NULL"
        finished.append(refined.where(f"NOT {is_split}").select(*evaluated.columns))
        pairs = refined.where(
            f"{is_split} AND (bundle_a <> bundle_b OR part_a <= part_b)"
        ).selectExpr(
            *(
                f"coalesce(part_{side}, bundle_{side}) AS bundle_{side}"
                for side in "ab"
            ),
            "base_points",
        )


def _finite_or_null(test: ProximityTest) -> str:
    """Return SQL for a trait's value, replacing NaN and infinities with null since they never pass a proximity test."""
    return f"if(abs({test.column}) < double('Infinity'), {test.column}, NULL)"


def _any_pair_passes_sql(number: int, test: ProximityTest) -> str:
    return _compare_bounds_sql(f"min_{number}", f"max_{number}", test)


def _all_pairs_pass_sql(number: int, test: ProximityTest) -> str:
    return f"getbit(a.gaps | b.gaps, {number}) = 0 AND {_compare_bounds_sql(f'max_{number}', f'min_{number}', test)}"


def _compare_bounds_sql(bound: str, opposite_bound: str, test: ProximityTest) -> str:
    """Return SQL applying ``test`` to range bounds. Floating-point subtraction is monotonic, so they remain exact."""
    within_distance = f"greatest(a.{bound} - b.{opposite_bound}, b.{bound} - a.{opposite_bound}) < {test.distance}D"
    return (
        within_distance
        if test.ceiling is None
        else f"{within_distance} AND least(a.{bound}, b.{bound}) <= {test.ceiling}D"
    )


def _evaluate_bundle_pairs(
    pairs: DataFrame,
    ranges: DataFrame,
    scoring: PairScoring,
    required_bonuses: Sequence[str],
) -> DataFrame:
    def build_mask_sql(predicate: Callable[[int, ProximityTest], str]) -> str:
        return " | ".join(
            f"if({predicate(n, test)}, {1 << n}L, 0L)"
            for n, test in enumerate(scoring.tests)
        )

    def build_points_sql(mask_col: str) -> str:
        return f"({' + '.join(f'getbit({mask_col}, {n}) * {test.points}' for n, test in enumerate(scoring.tests))})"

    for side in "ab":
        pairs = skew_join(
            pairs,
            ranges.selectExpr(f"bundle AS bundle_{side}", f"struct(*) {side}"),
            f"bundle_{side}",
        )
    is_settled = " AND ".join(
        f"(least_bonus >= {required} OR best_bonus < {required})"
        for required in required_bonuses
    )
    return (
        pairs.where(
            f"(bundle_a <> bundle_b OR a.size > 1) AND {best_bonus(scoring)} >= {required_bonuses[0]}"
        )
        .selectExpr(
            "*",
            f"{build_mask_sql(_all_pairs_pass_sql)} AS by_all",
            f"{build_mask_sql(_any_pair_passes_sql)} AS by_some",
        )
        .selectExpr(
            "*",
            f"{build_points_sql('by_all')} AS least_bonus",
            f"{build_points_sql('by_some')} AS best_bonus",
        )
        .selectExpr(
            *BUNDLE_PAIR,
            *(
                f"{side}.{column} AS {column}_{side}"
                for column in ("size", "head")
                for side in "ab"
            ),
            "base_points",
            "base_points + least_bonus AS total_points",
            f"{is_settled} AS is_settled",
            "by_some & ~by_all AS open_tests",
        )
    )


def _choose_splits(
    unsettled_pairs: DataFrame, ranges: DataFrame, scoring: PairScoring, leaf_size: int
) -> DataFrame:
    """Choose an undecided ``test`` on which to split each large bundle of an unsettled pair into equal-width bins.

    Traits with more points and wider ranges take priority, but each is ``tried`` once before any is reused, so that an
    uninformative trait cannot exhaust the split budget.
    """
    endpoints = unsettled_pairs.selectExpr(
        "explode(array(bundle_a, bundle_b)) AS bundle", "open_tests"
    )
    open_tests = endpoints.groupBy("bundle").agg(
        expr("bit_or(open_tests) AS open_tests")
    )
    split_candidates = (
        f"""if(getbit(open_tests, {n}) = 1 AND (min_{n} < max_{n} OR getbit(gaps, {n}) = 1), struct(
            getbit(tried, {n}) = 0 AS is_new,
            {test.points} * least((max_{n} - min_{n}) / {test.distance}D + getbit(gaps, {n}), 2) AS merit,
            {n} AS test, min_{n} AS low, max_{n} AS high), NULL)"""
        for n, test in enumerate(scoring.tests)
    )
    large_bundles = ranges.where(f"size > {leaf_size}").join(open_tests, "bundle")
    best_splits = large_bundles.selectExpr(
        "bundle",
        "size",
        "tried",
        f"inline(array(array_max(array({', '.join(split_candidates)}))))",
    )
    return best_splits.where("test IS NOT NULL").selectExpr(
        *("bundle", "test", "low", "high"),
        f"least(ceil(size / {leaf_size}), {_MAX_PARTS}) AS parts",
        "if(is_new, tried, 0) | shiftleft(1L, test) AS now_tried",
    )


def _split_bundles(
    members: DataFrame, splits: DataFrame, scoring: PairScoring
) -> DataFrame:
    """Assign members to child bundles, with a separate child for missing values.

    Values are halved before subtraction to avoid overflow.
    """
    value = f"array({', '.join(map(_finite_or_null, scoring.tests))})[test]"
    bin_index = f"least(floor(({value} / 2 - low / 2) / greatest(high / 2 - low / 2, 1e-300) * parts), parts - 1)"
    return skew_join(members, splits, "bundle", "left").selectExpr(
        "member_id",
        f"if(test IS NULL, bundle, concat(bundle, if({value} IS NULL, '-', string({bin_index})))) AS bundle",
        *(test.column for test in scoring.tests),
        "bundle AS parent",
        "coalesce(now_tried, tried) AS tried",
    )
