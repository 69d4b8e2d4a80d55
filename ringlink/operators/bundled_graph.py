"""A graph that stores dense subgraphs as a weighted quotient graph, so its size scales with members, not edges."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.bundles import BUNDLE_PAIR, Bundles, lineage
from ringlink.operators.components import connected_components
from ringlink.operators.joins import skew_join
from ringlink.operators.unlisted_links import LazyLinks
from ringlink.sources.scratch import materialise

_PAIR_KEY = ("member_a", "member_b")
_UNBUNDLED_COLUMNS = ("*", "int(NULL) AS bundled_base", "-1 AS bundled_total")


class HubLinks(NamedTuple):
    """Links between members that are derived from hub keys alone.

    In a pair of ``bundles`` marked ``is_settled``, every member pair is linked. Members of any unsettled pairs are
    compared pairwise, and the resulting links are in ``compared``.
    """

    bundles: Bundles
    compared: LazyLinks | None


@dataclass(frozen=True)
class BundledGraph:
    """A graph of links scoring at least ``min_total``. Each is explicit in ``edges`` or implied by ``bundles``."""

    _listed: DataFrame
    _bundles: Bundles | None
    _compared: LazyLinks | None
    _totals: Sequence[int]
    min_total: int

    @classmethod
    def of(
        cls, listed: DataFrame, hub_links: HubLinks | None, thresholds: Sequence[int]
    ) -> Self:
        """Build a graph from hub links and materialised member pairs with exact scores.

        Both inputs must have been computed for ``thresholds``. The returned graph uses the lowest threshold.
        """
        if hub_links is None or hub_links.bundles.pairs.isEmpty():
            return cls(
                listed.selectExpr(*_UNBUNDLED_COLUMNS),
                None,
                None,
                thresholds,
                min(thresholds),
            )
        annotated = materialise(_with_bundled_points(listed, hub_links.bundles))
        settled = hub_links.bundles.where("is_settled")
        return cls(
            annotated,
            None if settled.pairs.isEmpty() else settled,
            hub_links.compared,
            thresholds,
            min(thresholds),
        )

    def at_least(self, min_total: int) -> Self:
        """Return the graph at ``min_total``, which must be one of the thresholds it was computed for."""
        if min_total not in self._totals:
            raise ValueError(
                f"The graph was searched for the totals {list(self._totals)}, not for {min_total}"
            )
        return replace(self, min_total=min_total)

    @property
    def edges(self) -> DataFrame:
        """The links (``member_a``, ``member_b``) outside the bundles. Only this materialises the compared links."""
        if self._compared is None:
            return self._listed_edges
        return self._listed_edges.union(
            self._compared.listed.where(self._is_link).select(*_PAIR_KEY)
        )

    @property
    def _listed_edges(self) -> DataFrame:
        return self._listed.where(
            f"{self._is_link} AND bundled_total < {self.min_total}"
        ).select(*_PAIR_KEY)

    @property
    def bundles(self) -> Bundles | None:
        """The fully connected bundle pairs, or None if the graph has no dense subgraphs."""
        return self._bundles and self._bundles.where(self._is_link)

    @property
    def _is_link(self) -> str:
        return f"total_points >= {self.min_total}"

    def components(self) -> DataFrame:
        """Return the ``member_id``, ``component_id`` and exact ``degree`` of every linked member.

        A bundle pair connects all its members, so it is reduced to a star per bundle and one edge between the centres.
        Links from pairwise comparison are already reduced to stars.
        """
        sparse_edges = self._listed_edges
        if self.bundles is None and self._compared is None:
            return connected_components(sparse_edges)
        partial_degrees = sparse_edges.selectExpr(
            "explode(array(member_a, member_b)) AS member_id", "1L AS degree"
        )
        stars = []
        if self.bundles:
            bundle_degrees = self.bundles.arcs.groupBy(
                "bundle", expr("head AS centre")
            ).agg(expr("sum(partners) AS degree"))
            stars.append(
                materialise(
                    skew_join(self.bundles.memberships, bundle_degrees, "bundle").drop(
                        "bundle", "smallest"
                    )
                )
            )
            sparse_edges = sparse_edges.union(
                self.bundles.pairs.select("head_a", "head_b")
            )
        if self._compared:
            stars.append(self._compared.stars.where(f"min_total = {self.min_total}"))
        for star_edges in stars:
            sparse_edges = sparse_edges.union(star_edges.select("member_id", "centre"))
            partial_degrees = partial_degrees.union(
                star_edges.select("member_id", "degree")
            )
        degrees = partial_degrees.groupBy("member_id").agg(
            expr("sum(degree) AS degree")
        )
        return (
            connected_components(materialise(sparse_edges))
            .drop("degree")
            .join(degrees, "member_id")
        )

    def count_by_base_points(self) -> DataFrame:
        """Return the number of ``links`` for each ``base_points`` value."""
        listed = self._listed.where(self._is_link)
        overlap_corrections = listed.where(
            f"bundled_total >= {self.min_total}"
        ).selectExpr("bundled_base", "-1L")
        link_counts = listed.selectExpr("base_points", "1L AS links").union(
            overlap_corrections
        )
        if self.bundles:
            pair_count_sql = (
                "if(bundle_a = bundle_b, size_a * (size_a - 1) div 2, size_a * size_b)"
            )
            link_counts = link_counts.union(
                self.bundles.pairs.selectExpr("base_points", pair_count_sql)
            )
        if self._compared:
            link_counts = link_counts.union(
                self._compared.tallies.where(self._is_link).drop("total_points")
            )
        return (
            link_counts.groupBy("base_points")
            .agg(expr("sum(links) AS links"))
            .where("links > 0")
        )


def _with_bundled_points(listed: DataFrame, bundles: Bundles) -> DataFrame:
    """Add each listed pair's bundle-level scores, which exclude any rare keys the pair shares.

    These scores prevent a pair that is both listed and bundled from being double-counted at any threshold.
    """
    with_lineage = listed
    for side in "ab":
        member_lineage = bundles.placements.selectExpr(
            f"member_id AS member_{side}", f"{lineage('bundle')} AS {side}"
        )
        with_lineage = skew_join(with_lineage, member_lineage, f"member_{side}", "left")
    # Paired bundles are split to the same depth unless one reaches a leaf, so pad the shorter lineage with its leaf.
    bundle_a = "coalesce(one, element_at(a, -1))"
    bundle_b = "coalesce(other, element_at(b, -1))"
    candidates_sql = f"explode_outer(zip_with(a, b, (one, other) -> sort_array(array({bundle_a}, {bundle_b})))) AS cover"
    bundle_scores = bundles.pairs.selectExpr(
        f"sort_array(array({', '.join(BUNDLE_PAIR)})) AS cover",
        "base_points AS base",
        "if(is_settled, total_points, NULL) AS total",
    )
    scored_pairs = skew_join(
        with_lineage.selectExpr(*listed.columns, candidates_sql),
        bundle_scores,
        "cover",
        "left",
    )
    return scored_pairs.groupBy(*listed.columns).agg(
        expr("max(base) AS bundled_base"),
        expr("max(coalesce(total, base + bonus_points, -1)) AS bundled_total"),
    )
