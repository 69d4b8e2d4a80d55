"""Find all member pairs that meet a score threshold, without a full self-join on hubs (high-frequency keys).

Members sharing a low-frequency key are compared directly. For a hub, such as a carrier gateway or a main street:

1. A pair that shares only hubs is searched for in the smallest one. There, its base points are bounded by each
   member's points from hubs at least as large, which determines the minimum bonus required.
2. The hub is split into blocks of members that could score that bonus; see :mod:`ringlink.operators.hub_blocks`.
3. Fixed-size fingerprints of each member's hubs prune pairs inside the join. The few remaining candidates get an exact
   lookup of their shared hubs. Low-frequency keys are ignored here, as the direct comparison covers those pairs.
4. If a block is still too large for one tile, its members can be processed in bundles instead of individually; see
   :mod:`ringlink.operators.bundles`.

No step drops a qualifying pair.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlink.concurrency import stage
from ringlink.operators import bundles
from ringlink.operators.bundled_graph import BundledGraph, HubLinks
from ringlink.operators.held_keys import (
    KEY_COLUMNS,
    PROBE_EXPR,
    HeldKeys,
    look_up_shared,
    merge_evidence,
)
from ringlink.operators.hub_blocks import (
    BLOCK_PAIR_CONDITION,
    hash_sample_sql,
    hub_blocks,
)
from ringlink.operators.joins import with_match_flag, bitmap_prefilter, skew_join
from ringlink.operators.shared_keys import with_member_profile
from ringlink.operators.tiles import repartition_join, tiled_join
from ringlink.operators.unlisted_links import LazyLinks
from ringlink.session import scoped_settings
from ringlink.sources.scratch import materialise

_PAIR_COLUMNS = ("member_a", "member_b")
_PAIR_EXPRS = (
    "least(a.member_id, b.member_id) AS member_a",
    "greatest(a.member_id, b.member_id) AS member_b",
)
_TOTAL_POINTS_EXPR = "base_points + bonus_points AS total_points"
_ANCHORS_PER_ROUND = (32, 256)
_LEAVES_PER_TILE = 4

# Constraint propagation is exponential in the number of columns in a condition, and pair scores reference dozens.
_OPTIMIZER_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}

# A fingerprint has one bit field per kind, in which each key sets one bit. Three fields fit in a 64-bit word.
_FIELD_BITS = 21
_FIELDS_PER_WORD = 3


def _fingerprints_overlap_sql(kind: int) -> str:
    """Return a SQL predicate for whether the fingerprints of ``a`` and ``b`` overlap in the bit field for ``kind``."""
    word, field = divmod(kind, _FIELDS_PER_WORD)
    mask = ((1 << _FIELD_BITS) - 1) << (field * _FIELD_BITS)
    return f"(a.marks_{word} & b.marks_{word} & {mask}L) <> 0"


class ThresholdJoin:
    """Similarity join for pairs with at least ``min_total`` total, ``min_bonus`` bonus and ``min_base`` base points.

    ``traits`` has one row per ``member_id`` with the columns used by the proximity tests. Paired members must
    share a key and, if ``traits`` has a ``party`` column, belong to different parties.
    """

    def __init__(
        self,
        keys: HeldKeys,
        traits: DataFrame,
        min_total: int,
        min_bonus: int = 0,
        min_base: int = 0,
    ):
        self._keys = keys
        self._scoring = keys.scoring
        party_expr = "party" if "party" in traits.columns else "member_id AS party"
        self._traits = traits.selectExpr(
            "member_id", party_expr, *(test.column for test in keys.scoring.tests)
        )
        self._min_total = min_total
        self._min_bonus = min_bonus
        self._min_base = min_base
        self._listed: DataFrame | None = None

    def pairs(self) -> DataFrame:
        """Materialise all matches: ``member_a`` < ``member_b``, ``base_points``, ``bonus_points``, ``total_points``."""
        with scoped_settings(self._traits.sparkSession, _OPTIMIZER_SETTINGS):
            self._listed = self._pairs(self._all_candidates)
        return self._listed

    def graph(self, higher_thresholds: Sequence[int] = ()) -> BundledGraph:
        """Return the exact graph of :meth:`pairs`, bundling oversized blocks. Also supports ``higher_thresholds``."""
        thresholds = sorted({self._min_total, *higher_thresholds})
        with scoped_settings(self._traits.sparkSession, _OPTIMIZER_SETTINGS):
            return BundledGraph.of(*self._listed_and_bundled(thresholds), thresholds)

    def components(self, min_degree: int = 1) -> DataFrame:
        """Return the connected components of :meth:`pairs` as ``member_id``, ``component_id`` and ``has_min_degree``.

        Skipping exact degrees keeps this cheap even for account farms too irregular to bundle. In blocks larger than
        one tile, members are first compared with a few sampled anchors. Members that reach ``min_degree`` in the same
        component need no further comparison with each other and are merged into one party. The search then repeats
        across parties, dropping single-party keys and blocking on the tests that distinguish the parties. If
        near-matching parties still leave a block oversized, they are pruned by their trait ranges.

        Reuses the materialised links if :meth:`pairs` has already been called.
        """
        with scoped_settings(self._traits.sparkSession, _OPTIMIZER_SETTINGS):
            labelled = (
                self._components_of([self._listed])
                if self._listed
                else self._searched_components(min_degree)
            )
        return labelled.selectExpr(
            "member_id", "component_id", f"degree >= {min_degree} AS has_min_degree"
        )

    def _searched_components(self, min_degree: int) -> DataFrame:
        search, pair_dfs = self, []
        for num_anchors in sorted(
            {min(count, self._keys.tile_side) for count in _ANCHORS_PER_ROUND}
        ):
            if not search._has_crowds:
                break
            pair_dfs.append(
                search._pairs(partial(search._anchor_candidates, num_anchors))
            )
            search = search._between_parties(
                self._components_of(pair_dfs).where(f"degree >= {min_degree}")
            )
        explicit_pairs, hub_links = search._listed_and_bundled([self._min_total])
        return self._components_of([*pair_dfs, explicit_pairs], hub_links)

    def _components_of(
        self, pair_dfs: list[DataFrame], hub_links: HubLinks | None = None
    ) -> DataFrame:
        explicit_pairs = (
            materialise(reduce(DataFrame.union, pair_dfs).distinct())
            if pair_dfs[1:]
            else pair_dfs[0]
        )
        return BundledGraph.of(
            explicit_pairs, hub_links, [self._min_total]
        ).components()

    @stage
    def _has_crowds(self) -> bool:
        return (
            self._keys.has_hubs and not self._blocks.where(self._is_crowded).isEmpty()
        )

    @property
    def _crowd(self) -> DataFrame:
        return self._blocks.where(self._is_crowded).select("member_id").distinct()

    @property
    def _is_crowded(self) -> str:
        return f"block_size > {self._keys.tile_side}"

    def _pairs(self, get_hub_evidence: Callable[[], DataFrame]) -> DataFrame:
        evidence = self._small_key_evidence()
        return materialise(
            self._qualifying(
                evidence.union(get_hub_evidence()) if self._keys.has_hubs else evidence
            )
        )

    def _all_candidates(self) -> DataFrame:
        return self._hub_candidates(
            self._blocks, chosen="true", chosen_count="block_size"
        )

    def _anchor_candidates(self, num_anchors: int) -> DataFrame:
        return self._hub_candidates(
            self._blocks,
            f"NOT {self._is_crowded} OR {hash_sample_sql(num_anchors)}",
            str(num_anchors),
        )

    def _listed_and_bundled(
        self, thresholds: Sequence[int]
    ) -> tuple[DataFrame, HubLinks | None]:
        """Return explicit pairs and bundled hub links for oversized blocks. They cover all links and may overlap."""
        if not self._has_crowds:
            return self._pairs(self._all_candidates), None

        bundled_members = self._bundled_crowd()
        bundle_pairs = self._meeting_bundles(bundled_members).where(
            f"base_points >= {self._min_base}"
        )
        required_bonuses = [
            f"greatest({self._min_bonus}, {threshold} - base_points)"
            for threshold in thresholds
        ]
        refined = bundles.refine_bundle_pairs(
            bundled_members,
            bundle_pairs,
            self._scoring,
            required_bonuses,
            max(self._keys.tile_side // _LEAVES_PER_TILE, 1),
        )
        small_blocks = with_match_flag(
            self._blocks.where(f"NOT {self._is_crowded}"),
            bundled_members,
            "member_id",
            "in_crowd",
        )
        get_candidates = partial(
            self._hub_candidates,
            small_blocks,
            chosen="NOT in_crowd",
            chosen_count="block_size",
        )
        unresolved = refined.where("NOT is_settled")
        lazy_links = (
            None
            if unresolved.pairs.isEmpty()
            else LazyLinks(self._compared(unresolved), thresholds, _OPTIMIZER_SETTINGS)
        )
        return self._pairs(get_candidates), HubLinks(refined, lazy_links)

    def _bundled_crowd(self) -> DataFrame:
        """Return profiles for oversized blocks with a root ``bundle`` and, for multi-member parties, a ``team``."""
        members = self._hub_profiles.join(self._crowd, "member_id")
        teams = (
            members.groupBy("party")
            .count()
            .where("count > 1")
            .selectExpr("party", "party AS team")
        )
        members = materialise(skew_join(members, teams, "party", "left"))
        return materialise(
            members.join(
                bundles.assign_root_bundles(members, self._keys.hubs), "member_id"
            )
        )

    def _meeting_bundles(self, bundled_members: DataFrame) -> DataFrame:
        """Return candidate bundle pairs within each block, with base points from one representative per bundle.

        Comparisons between bundles of a block's largest team are skipped.
        """
        ranges = bundles.trait_ranges(bundled_members, self._scoring).withColumnRenamed(
            "head", "member_id"
        )
        representatives = ranges.join(
            bundled_members.drop(
                "bundle", *(test.column for test in self._scoring.tests)
            ),
            "member_id",
        )
        block_bundles = materialise(
            skew_join(
                self._blocks,
                bundled_members.select("member_id", "bundle", "team"),
                "member_id",
            )
            .groupBy("block", "failed_tests", "bundle", "team")
            .agg(F.expr("bit_and(guest_tests) AS guest_tests"))
        )
        team_counts = (
            block_bundles.groupBy("block", "team")
            .count()
            .selectExpr("*", "nvl2(team, count, 0) AS together")
        )
        block_stats = team_counts.groupBy("block").agg(
            F.expr("max(struct(together, team)).team AS main"),
            F.expr("sum(count) AS filed"),
            F.expr("sum(count) - max(together) AS outsiders"),
        )
        join_input = skew_join(
            skew_join(
                block_bundles.drop("team"), block_stats.where("outsiders > 0"), "block"
            ),
            representatives,
            "bundle",
        )
        join_input = materialise(
            join_input.selectExpr("*", "nvl(team <> main, true) AS is_chosen")
        )
        max_bonus = bundles.best_bonus(self._scoring, forbidden="a.failed_tests")
        condition = (
            f"(a.member_id <= b.member_id OR NOT b.is_chosen) AND {BLOCK_PAIR_CONDITION} AND nvl(a.team <> b.team, true) "
            f"AND {max_bonus} >= {self._bonus_needed(self._scoring.base_points(_fingerprints_overlap_sql))}"
        )
        chosen = join_input.where("is_chosen")
        joined = tiled_join(
            chosen,
            join_input,
            ["block"],
            "outsiders",
            "filed",
            condition,
            self._keys.tile_side,
        )
        return look_up_shared(
            merge_evidence(joined.selectExpr(*_PAIR_EXPRS, PROBE_EXPR)), self._keys.hubs
        ).selectExpr(
            *(
                f"{bundles.root_bundle_name(f'member_{side}')} AS bundle_{side}"
                for side in "ab"
            ),
            f"{self._scoring.mask_points('found_kinds')} AS base_points",
        )

    def _compared(self, unresolved: bundles.Bundles) -> DataFrame:
        """Return the member pairs from ``unresolved`` bundle pairs that qualify through their shared hubs.

        Each pair is compared in a single tile that already has its base points, so no further shuffle is needed.
        """
        members = unresolved.placements.join(self._hub_profiles, "member_id")
        blocks = unresolved.pairs.selectExpr(
            "*", "concat_ws(' ', bundle_a, bundle_b) AS block"
        )
        block_columns = ("block", "size_a", "size_b", "base_points")
        a, b = (
            skew_join(
                blocks.selectExpr(*block_columns, f"bundle_{side} AS bundle"),
                members,
                "bundle",
            )
            for side in "ab"
        )
        meets_threshold = (
            f"{self._scoring.bonus()} >= {self._bonus_needed('a.base_points')}"
        )
        condition = (
            f"(a.bundle <> b.bundle OR a.member_id < b.member_id) AND {meets_threshold}"
        )
        joined = tiled_join(
            a, b, ["block"], "size_a", "size_b", condition, self._keys.tile_side
        )
        scored = joined.selectExpr(
            *_PAIR_EXPRS, "a.base_points", f"{self._scoring.bonus()} AS bonus_points"
        )
        return scored.selectExpr("*", _TOTAL_POINTS_EXPR)

    def _between_parties(self, resolved: DataFrame) -> "ThresholdJoin":
        """Build a join over oversized blocks that skips pairs of ``resolved`` members in the same component."""
        party_ids = resolved.groupBy("component_id").agg(
            F.expr("min(member_id) AS party")
        )
        labelled = skew_join(resolved, party_ids, "component_id")
        parties = self._crowd.join(labelled, "member_id", "left").selectExpr(
            "member_id", "nvl(party, member_id) AS party"
        )
        profiles = bitmap_prefilter(self._hub_profiles, self._crowd, "member_id")
        traits = materialise(parties.join(profiles.drop("party"), "member_id"))
        keys = self._keys.between(traits.select("member_id", "party"))
        return ThresholdJoin(
            keys, traits, self._min_total, self._min_bonus, self._min_base
        )

    @property
    def _key_summary(self) -> dict[str, str]:
        """SQL aggregates over a member's keys: the hub count and each word of the key fingerprint."""
        key_bit = f"shiftleft(1L, kind % {_FIELDS_PER_WORD} * {_FIELD_BITS} + pmod(hash(key_value), {_FIELD_BITS}))"
        words = range((len(self._scoring.kinds) - 1) // _FIELDS_PER_WORD + 1)
        fingerprint_exprs = {
            f"marks_{word}": f"bit_or(if(kind div {_FIELDS_PER_WORD} = {word}, {key_bit}, 0))"
            for word in words
        }
        return {"hubs_held": f"sum(int({self._keys.is_hub}))", **fingerprint_exprs}

    @property
    def _compared_columns(self) -> list[str]:
        """Comparison columns, made non-nullable to keep the generated loop small enough for the JVM to compile."""
        summary_exprs = (
            f"coalesce({column}, 0) AS {column}"
            for column in ("party", *self._key_summary)
        )
        return ["member_id", *summary_exprs, *self._scoring.trait_columns]

    @stage
    def _hub_profiles(self) -> DataFrame:
        """One row per hub member with its traits, hub count, hub fingerprint and largest hub size per kind."""
        hubs = self._keys.hubs
        kinds = range(len(self._scoring.kinds))
        max_size_exprs = {
            f"largest_{kind}": f"max(if(kind = {kind}, key_size, 0))" for kind in kinds
        }
        agg_exprs = (
            F.expr(f"{expr} AS {name}")
            for name, expr in (self._key_summary | max_size_exprs).items()
        )
        profiles = (
            hubs.groupBy("member_id")
            .agg(*agg_exprs)
            .join(bitmap_prefilter(self._traits, hubs, "member_id"), "member_id")
        )
        return materialise(profiles).selectExpr(
            *self._compared_columns, *max_size_exprs
        )

    @stage
    def _blocks(self) -> DataFrame:
        max_base_points = self._scoring.base_points(
            lambda kind: f"largest_{kind} >= key_size"
        )
        hub_members = skew_join(
            self._keys.hubs, self._hub_profiles, "member_id"
        ).selectExpr(
            "member_id",
            "xxhash64(kind, key_value) AS hub",
            "key_size AS hub_size",
            f"{self._bonus_needed(max_base_points)} AS needed",
            "party",
            *(test.column for test in self._scoring.tests),
        )
        return hub_blocks(
            hub_members, self._hub_profiles, self._scoring, self._keys.tile_side
        )

    def _small_key_evidence(self) -> DataFrame:
        member_keys = with_member_profile(
            self._keys.rows, self._key_summary, self._traits
        )
        small_keys = member_keys.where(f"NOT {self._keys.is_hub}").selectExpr(
            *KEY_COLUMNS, *self._compared_columns
        )
        condition = (
            f"a.member_id < b.member_id AND {self._is_hopeful(self._scoring.bonus())}"
        )
        return self._as_evidence(
            repartition_join(small_keys, small_keys, KEY_COLUMNS, condition),
            kinds="shiftleft(1L, a.kind)",
        )

    def _hub_candidates(
        self, blocks: DataFrame, chosen: str, chosen_count: str
    ) -> DataFrame:
        """Return candidate pairs in ``blocks`` with a ``chosen`` member, excluding pairs assigned to another block.

        Blocks that fit in one tile are self-joined. Both sides select the same columns, so Spark reuses the shuffle.
        """
        profiles = self._hub_profiles.selectExpr(*self._compared_columns)
        bonus = self._scoring.bonus(forbidden="a.failed_tests & b.failed_tests")
        is_candidate = f"{BLOCK_PAIR_CONDITION} AND {self._is_hopeful(bonus)}"

        def join_profiles(df: DataFrame) -> DataFrame:
            return skew_join(df, profiles, "member_id").selectExpr(
                "*", f"{chosen} AS is_chosen"
            )

        small_blocks = join_profiles(blocks.where(f"NOT {self._is_crowded}"))
        condition = f"a.member_id < b.member_id AND (a.is_chosen OR b.is_chosen) AND {is_candidate}"
        evidence = self._as_evidence(
            repartition_join(small_blocks, small_blocks, ["block"], condition),
            kinds="0L",
        )
        if not self._has_crowds:
            return evidence

        oversized_blocks = join_profiles(blocks.where(self._is_crowded))
        condition = f"(a.member_id < b.member_id OR NOT b.is_chosen) AND {is_candidate}"
        joined = tiled_join(
            oversized_blocks.where("is_chosen"),
            oversized_blocks,
            ["block"],
            chosen_count,
            "block_size",
            condition,
            self._keys.tile_side,
        )
        return evidence.union(self._as_evidence(joined, kinds="0L"))

    def _bonus_needed(self, base_points: str) -> str:
        return f"greatest({self._min_bonus}, {self._min_total} - {base_points})"

    def _is_hopeful(self, bonus: str) -> str:
        return f"a.party <> b.party AND {bonus} >= {self._bonus_needed(self._scoring.base_points(_fingerprints_overlap_sql))}"

    def _as_evidence(self, joined: DataFrame, kinds: str) -> DataFrame:
        """Project joined pairs to evidence rows. ``probe`` is null unless both members have a hub."""
        probe_expr = (
            "CASE WHEN a.hubs_held > b.hubs_held AND b.hubs_held > 0 THEN b.member_id "
        )
        probe_expr += (
            "WHEN a.hubs_held > 0 AND b.hubs_held > 0 THEN a.member_id END AS probe"
        )
        return joined.selectExpr(
            *_PAIR_EXPRS,
            probe_expr,
            f"{self._scoring.bonus()} AS bonus_points",
            f"{kinds} AS kinds",
        )

    def _qualifying(self, evidence: DataFrame) -> DataFrame:
        pairs = merge_evidence(evidence)
        shared_mask = "kinds"
        if self._keys.has_hubs:
            hub_pairs = look_up_shared(
                pairs.where("probe IS NOT NULL"), self._keys.hubs
            )
            pairs = hub_pairs.unionByName(
                pairs.where("probe IS NULL").selectExpr("*", "0L AS found_kinds")
            )
            shared_mask = "(kinds | found_kinds)"
        base_points = f"{self._scoring.mask_points(shared_mask)} AS base_points"
        return (
            pairs.selectExpr(*_PAIR_COLUMNS, base_points, "bonus_points")
            .selectExpr("*", _TOTAL_POINTS_EXPR)
            .where(
                f"base_points >= greatest({self._min_base}, {self._min_total} - bonus_points)"
            )
        )
