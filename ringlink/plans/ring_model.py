"""Ring detection model: derive linked members, rings and ring scores from feature rows."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.concurrency import run_concurrently, stage
from ringlink.operators import pair_census
from ringlink.operators.bundled_graph import BundledGraph
from ringlink.operators.graph_walks import page_rank, propagate_labels
from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.joins import skew_join, with_group_size
from ringlink.operators.threshold_join import ThresholdJoin
from ringlink.plans import linkage, scoring
from ringlink.rules import DEFAULT_RULES, RingRules
from ringlink.sources.scratch import materialise


def linked_members(
    link_keys: DataFrame, traits: DataFrame, rules: RingRules
) -> DataFrame:
    """Compute :attr:`LinkGraph.linked_members` from link keys and traits instead of feature rows."""
    keys = HeldKeys(link_keys, rules.scoring, rules.tile_side)
    threshold_join = ThresholdJoin(
        keys,
        traits,
        rules.total_above + 1,
        rules.bonus_above + 1,
        rules.min_base_points,
    )
    return threshold_join.components(min_degree=rules.degree_above + 1)


def select_rings(linked_df: DataFrame, rules: RingRules) -> DataFrame:
    """Return ``ring_id``, ``ring_size`` and ``member_id`` for members that meet the minimum degree.

    A component forms a ring only if it has more than ``rules.size_above`` such members.
    """
    eligible_df = linked_df.where("has_min_degree").selectExpr(
        "component_id AS ring_id", "member_id"
    )
    return with_group_size(
        eligible_df, ["ring_id"], "ring_size", above=rules.size_above
    ).select(*scoring.RING_COLUMNS, "member_id")


class LinkGraph:
    """Member link graph and its rings, built from the materialised ``features`` table.

    Stages are computed lazily and materialised if several downstream stages read them.
    """

    def __init__(self, features: DataFrame, rules: RingRules = DEFAULT_RULES):
        self.features = features
        self.rules = rules

    @stage
    def _keys(self) -> HeldKeys:
        return HeldKeys(
            linkage.link_keys(self.features, self.rules),
            self.rules.scoring,
            self.rules.tile_side,
        )

    @property
    def _traits(self) -> DataFrame:
        return linkage.member_traits(self.features, self.rules)

    def _search(self, total_above: int, bonus_above: int) -> ThresholdJoin:
        return ThresholdJoin(
            self._keys,
            self._traits,
            total_above + 1,
            bonus_above + 1,
            self.rules.min_base_points,
        )

    @stage
    def _strong_search(self) -> ThresholdJoin:
        return self._search(self.rules.total_above, self.rules.bonus_above)

    @stage
    def _strong_graph(self) -> BundledGraph:
        return self._strong_search.graph()

    def links(self) -> DataFrame:
        """Return every linked pair with its base points. The rest of the model does not need this full enumeration."""
        return pair_census.list_pairs(self._keys, self.rules.min_base_points)

    def links_with_bonus(self) -> DataFrame:
        return pair_census.with_bonus_points(
            self.links(), self._traits, self.rules.scoring
        )

    def strong_links(self) -> DataFrame:
        return self._strong_search.pairs()

    def link_histogram(self) -> DataFrame:
        """Count all links and strong links, grouped by base points."""
        strong_counts = self._strong_graph.count_by_base_points().withColumnRenamed(
            "links", "strong_count"
        )
        link_counts = pair_census.count_pairs(self._keys, self.rules.min_base_points)
        return link_counts.join(strong_counts, "base_points", "left").fillna(
            {"strong_count": 0}
        )

    def components(self) -> DataFrame:
        """Return the connected component, component size and exact degree of each strongly linked member."""
        components_df = with_group_size(
            self._strong_graph.components(), ["component_id"], "component_size"
        )
        return components_df.select(
            "member_id", "component_id", "component_size", "degree"
        )

    @stage
    def linked_members(self) -> DataFrame:
        """``member_id``, ``component_id`` and ``has_min_degree``, computed without enumerating links in large cliques."""
        return self._strong_search.components(min_degree=self.rules.degree_above + 1)

    @stage
    def rings(self) -> DataFrame:
        return materialise(select_rings(self.linked_members, self.rules))

    @property
    def ring_features(self) -> DataFrame:
        """Feature rows of ring members, joined to their ring."""
        return skew_join(self.features, self.rings, "member_id")

    def explained_links(self) -> DataFrame:
        """Return the shared values and behaviour tests that contribute to each ring member's strong links."""
        # Compute the links first so that the rings are derived from them.
        links = self.strong_links()
        return linkage.explain_links(links, self.rings, self._keys, self._traits)

    def communities(self, steps: int) -> DataFrame:
        """Split components into densely linked communities using ``steps`` iterations of label propagation."""
        graph = self._strong_graph
        propagate = partial(propagate_labels, graph.edges, graph.bundles, steps=steps)
        components, labels = run_concurrently(
            self.features.sparkSession, graph.components, propagate
        )
        communities_df = with_group_size(
            labels.withColumnRenamed("label", "community_id"),
            ["community_id"],
            "community_size",
        )
        return components.drop("degree").join(communities_df, "member_id")

    def central_members(self, top_n: int) -> DataFrame:
        """Return the ``top_n`` members by PageRank over links above the total threshold, ignoring the bonus threshold."""
        graph = self._search(self.rules.total_above, bonus_above=-1).graph()
        ranks = page_rank(graph.edges, graph.bundles).selectExpr(
            "-round(page_rank, 9) AS position", "*"
        )
        top_members = ranks.orderBy("position", "member_id").limit(top_n)
        return top_members.selectExpr(
            "posexplode(sort_array(collect_list(struct(*)))) AS (index, leader)"
        ).selectExpr(
            "index + 1 AS place",
            "leader.member_id",
            "leader.page_rank",
            "leader.degree",
        )

    def threshold_sweep(self, thresholds: Sequence[int]) -> DataFrame:
        """Return one summary row per candidate ``total_above``. Links are computed once, at the lowest threshold."""
        graph = self._search(min(thresholds), self.rules.bonus_above).graph(
            [threshold + 1 for threshold in thresholds]
        )
        tasks = (
            partial(self._summary_at, graph, threshold) for threshold in thresholds
        )
        return reduce(
            DataFrame.union, run_concurrently(self.features.sparkSession, *tasks)
        )

    def _summary_at(self, graph: BundledGraph, threshold: int) -> DataFrame:
        components = (
            graph.at_least(threshold + 1)
            .components()
            .groupBy("component_id")
            .agg(
                expr("sum(degree) AS ends"),
                expr(f"count_if(degree > {self.rules.degree_above}) AS kept"),
            )
        )
        return components.selectExpr(
            "ends", f"if(kept > {self.rules.size_above}, kept, NULL) AS ring_size"
        ).selectExpr(
            f"{threshold} AS threshold",
            "coalesce(sum(ends) div 2, 0) AS edge_count",
            "count(*) AS component_count",
            "count(ring_size) AS ring_count",
            "coalesce(sum(ring_size), 0) AS ring_member_count",
            "coalesce(max(ring_size), 0) AS largest_ring",
        )


class RingModel(LinkGraph):
    """A link graph that scores its rings using valid ``orders``."""

    def __init__(
        self, features: DataFrame, orders: DataFrame, rules: RingRules = DEFAULT_RULES
    ):
        super().__init__(features, rules)
        self.orders = orders

    @stage
    def ring_orders(self) -> DataFrame:
        return materialise(scoring.ring_orders(self.rings, self.features, self.orders))

    @stage
    def scores(self) -> DataFrame:
        return scoring.ring_scores(self.ring_orders, self.rules.busy_above)

    @stage
    def result(self) -> DataFrame:
        return scoring.ring_result(self.ring_orders, self.scores)
