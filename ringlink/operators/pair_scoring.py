"""Pair scoring rules: base points for shared keys and bonus points for numeric proximity."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class KeyKind:
    """A key type that scores ``points`` if a pair shares any such key. Only the top score in a ``group`` counts."""

    name: str
    points: int
    group: str | None = None


@dataclass(frozen=True)
class ProximityTest:
    """A rule that scores ``points`` if two ``column`` values differ by less than ``distance`` (seconds for timestamps).

    If ``ceiling`` is set, the smaller value must not exceed it. Nulls never match.
    """

    column: str
    distance: float
    points: int
    ceiling: float | None = None

    @property
    def passed(self) -> str:
        """SQL predicate for this test over the join aliases ``a`` and ``b``."""
        left = f"a.{self.column}"
        right = f"b.{self.column}"
        is_close = f"abs({left} - {right}) < {self.distance}D"
        return (
            is_close
            if self.ceiling is None
            else f"{is_close} AND least({left}, {right}) <= {self.ceiling}D"
        )

    @property
    def cell(self) -> str:
        """SQL for a grid cell index that differs by at most one between matching values; null if no match is possible.

        Cells are slightly wider than ``distance`` so floating-point error cannot put matching values two cells apart.
        """
        upper_bound = (
            "double('Infinity')"
            if self.ceiling is None
            else f"{self.ceiling + self.distance}D"
        )
        cell_index = f"floor(greatest(least({self.column} / {self.distance * 1.001}D, 1e12), -1e12))"
        return f"if({self.column} < {upper_bound}, {cell_index}, NULL)"


@dataclass(frozen=True)
class PairScoring:
    """Scoring model for a member pair, with base points from ``kinds`` and bonus points from ``tests``.

    Kinds and tests are indexed by position. List the most selective tests first: the order never affects results,
    but the search for high-scoring pairs relies on the early tests to prune candidates.
    """

    kinds: tuple[KeyKind, ...]
    tests: tuple[ProximityTest, ...]

    def kind_number(self, name_column: str) -> str:
        """Return SQL that maps the kind name in ``name_column`` to its index."""
        return f"CASE {name_column} {' '.join(f'WHEN {kind.name!r} THEN {i}' for i, kind in enumerate(self.kinds))} END"

    def kind_name(self, index_column: str) -> str:
        """Return SQL that maps the kind index in ``index_column`` to its name."""
        return f"array({', '.join(repr(kind.name) for kind in self.kinds)})[{index_column}]"

    def base_points(self, is_shared: Callable[[int], str]) -> str:
        """Return SQL for the base points. ``is_shared`` maps a kind index to a SQL predicate for sharing that kind."""
        groups = defaultdict(list)
        for index, kind in enumerate(self.kinds):
            groups[kind.group or kind.name].append(
                f"if({is_shared(index)}, {kind.points}, 0)"
            )
        group_scores = (
            f"greatest({', '.join(exprs)})" if exprs[1:] else exprs[0]
            for exprs in groups.values()
        )
        return f"({' + '.join(group_scores)})"

    def mask_points(self, mask: str) -> str:
        """Return SQL for the base points, given a bitmask of shared kinds."""
        return self.base_points(lambda index: f"({mask} & {1 << index}) <> 0")

    def bonus(self, forbidden: str = "0") -> str:
        """Return SQL for the bonus of aliases ``a`` and ``b``; negative if a test in bitmask ``forbidden`` passes."""
        test_scores = (
            f"if({test.passed}, if(({forbidden} & {1 << index}) <> 0, {-self.best_bonus() - 1}, {test.points}), 0)"
            for index, test in enumerate(self.tests)
        )
        return f"({' + '.join(test_scores)})"

    def best_bonus(self, start_index: int = 0) -> int:
        """Return the maximum bonus for a pair that fails every test before ``start_index``."""
        return sum(test.points for test in self.tests[start_index:])

    def own_best_bonus(self, start_index: int = 0) -> str:
        """Return SQL for a single member's :meth:`best_bonus`, excluding tests for which its cell is null."""
        test_scores = (
            f"if({test.cell} IS NULL, 0, {test.points})"
            for test in self.tests[start_index:]
        )
        return f"({' + '.join(test_scores) or 0})"

    @property
    def trait_columns(self) -> list[str]:
        """Select expressions that cast the tested columns to double and replace null with NaN, as the tests expect."""
        return [
            f"coalesce(double({test.column}), double('NaN')) AS {test.column}"
            for test in self.tests
        ]
