"""Group near-duplicate documents using a chosen-path similarity join on their word shingles.

Each tree node samples 1 / threshold MinHash functions on average and splits its documents by the resulting tokens. A
pair at the threshold is therefore expected to collide in one child per node, while dissimilar pairs separate quickly
(Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", ICDE 2018). Small nodes are compared
exhaustively, and independent trees raise recall to the target. Every link is verified exactly against the full texts.
Only texts whose words have the same SHA-256 digest count as exact duplicates; these are deduplicated before the trees
are built.

A dense cluster of near-duplicates never splits into small nodes, so splitting stops at any large node whose sketches
indicate one. Since only connected components are needed, its members are first compared with a single pivot, and then
only the outliers (members still outside its largest component) are compared with the rest. If there are many outliers,
the cluster is first split once more on its rarest shingles. If each text still needs many comparisons, for example when
a template is filled only with common values, candidates are prefiltered using small bitmaps of their shingle sets.
Neither the extra split nor the bitmap filter introduces false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    xxhash64,
)

from ringlink.llm.arrays import (
    GOLDEN_RATIO,
    change_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from ringlink.llm.frames import (
    with_lookup_columns,
    materialise_to_parquet,
    materialise_result,
)
from ringlink.llm.rare_shingles import rare_shingle_nodes
from ringlink.llm.texts import (
    SLICE_BYTES,
    Bytes,
    Words,
    binary_array,
    split_batches,
    rebatch_by_group,
)
from ringlink.operators.components import connected_components
from ringlink.operators.joins import broadcast_if_small, skew_join

NUM_MINHASHES = 128

# Tree depths at which node sizes are checked. Almost all unrelated documents have separated by the first one.
_DEPTHS = (5, 9, 12)
_SKETCH_FALSE_NEGATIVE_RATE = 1e-9
_SHINGLES_PER_WEIGHT = 2048
_TILE_SHINGLES = 300_000
_COLUMN_BATCH_SIZE = 4096
# Splitting a dense cluster on its shingles costs about as much as comparing it with this many leaves.
_OUTSIDE_MAIN_COMPONENT_LEAVES = 8
# Bitmap filtering costs about as much as replicating each text to this many tiles.
_TILES_PER_TEXT = 4
_BITS_PER_SHINGLE = 3
_IS_OUTSIDE_MAIN_COMPONENT = "component_id <> main_component"


@dataclass(frozen=True)
class ChosenPath:
    """Join settings: link documents whose ``shingle_words``-word shingle sets reach ``percent`` % Jaccard similarity.

    ``recall`` is the worst-case probability of finding a link: a pair exactly at the threshold, at maximum depth.
    ``leaf_size`` is the maximum size of an exhaustively compared node; a long document counts as several.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 50 <= self.percent <= 100
            or not 0 < self.recall < 1
            or self.leaf_size < 2
        ):
            raise ValueError(f"Out of range: {self}")

    def chance_of_meeting(self, num_trees: int, depth: int = _DEPTHS[-1]) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any of ``num_trees`` trees."""
        branches, extra_branch_prob = divmod(100 / self.percent, 1)
        match_rates = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        collision_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - match_rates * collision_prob
            collision_prob = 1 - miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return float(
            1 - _binomial_pmf(self.percent / 100) @ (1 - collision_prob) ** num_trees
        )

    @property
    def trees(self) -> int:
        return next(
            num_trees
            for num_trees in count(1)
            if self.chance_of_meeting(num_trees) >= self.recall
        )

    @property
    def sketch_distance(self) -> int:
        """Hamming distance cutoff for one-bit sketches, which a linked pair exceeds with probability at most 1e-9."""
        return int(
            np.searchsorted(
                np.cumsum(_binomial_pmf((1 - self.percent / 100) / 2)),
                1 - _SKETCH_FALSE_NEGATIVE_RATE,
            )
        )


def _binomial_pmf(prob: float) -> np.ndarray:
    return np.array(
        [
            math.comb(NUM_MINHASHES, n) * prob**n * (1 - prob) ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES + 1)
        ]
    )


def near_duplicate_groups(
    docs: DataFrame, join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle yields a single shingle
    of all its words. Null and blank texts have no shingles or links. Rows with a null id are never linked and are kept.
    Rows that share an id form one document, which has the links of all its texts. Empty input gives empty output.
    Text length is limited only by task memory: a task needs about thirty times the size of the text.
    """
    return materialise_result(
        docs.sparkSession,
        lambda: _compute_duplicate_groups(
            docs.select(col("doc_id").cast("bigint"), "text"), join
        ),
    )


def drop_near_duplicates(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all columns, deduplicated on id and text."""
    groups = near_duplicate_groups(docs, join)
    duplicate_ids = groups.where("NOT kept").select("doc_id")
    retained_docs = docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    # Unique ids imply unique rows, so check the ids first to avoid shuffling the texts.
    if groups.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        return retained_docs
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _compute_duplicate_groups(docs: DataFrame, join: ChosenPath) -> DataFrame:
    signatures = materialise_to_parquet(_compute_signatures(docs, join))
    first_doc = F.min(
        struct("doc_id", "n_shingles", "sketch_low", "sketch_high", "tokens")
    ).alias("first")
    linkable = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_signatures = materialise_to_parquet(
        linkable.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    canonical_ids = distinct_signatures.selectExpr("digest", "doc_id AS member_a")
    exact_duplicates = (
        linkable.join(canonical_ids, "digest")
        .where("doc_id <> member_a")
        .selectExpr("member_a", "doc_id AS member_b")
    )
    components = broadcast_if_small(
        _components(
            [
                materialise_to_parquet(exact_duplicates),
                *_links(docs, distinct_signatures, join),
            ]
        )
    )

    def derive_labels(lookup_row: Column) -> dict[str, Column]:
        component = coalesce(lookup_row["component_id"], "doc_id")
        return {"component_id": component, "kept": component.eqNullSafe(col("doc_id"))}

    return with_lookup_columns(
        signatures.select("doc_id", "n_shingles"),
        {"doc_id": col("doc_id")},
        components,
        derive_labels,
    )


def _components(links: list[DataFrame]) -> DataFrame:
    return connected_components(reduce(DataFrame.union, links)).selectExpr(
        "member_id AS doc_id", "component_id"
    )


def _links(docs: DataFrame, signatures: DataFrame, join: ChosenPath) -> list[DataFrame]:
    """Return materialised edge lists with enough links to connect every component."""

    def compare(bundles: DataFrame) -> DataFrame:
        return materialise_result(
            docs.sparkSession, lambda: _find_bundle_links(bundles, docs, join)
        )

    leaves, clusters = _build_trees(signatures, join)
    is_candidate_pair = expr(
        f"one.node = other.node AND one.doc_id <> other.doc_id AND {_sketch_filter_expr(join)}"
    )
    candidates = leaves.alias("one").join(
        leaves.alias("other"), is_candidate_pair, "left_semi"
    )
    pivot_bundles = _bundles(clusters.where("is_near_pivot"), "pivot", "doc_id = pivot")
    links = [compare(_bundles(candidates, "leaf", "true").union(pivot_bundles))]
    if (
        clusters.isEmpty()
        or (
            unresolved := _get_unresolved_members(clusters, _components(links))
        ).isEmpty()
    ):
        return links

    # Nodes that share a pivot are compared as one bundle, so count outliers per pivot.
    outlier_counts = (
        unresolved.where(_IS_OUTSIDE_MAIN_COMPONENT)
        .groupBy("pivot")
        .agg(approx_count_distinct("doc_id").alias("count"))
    )
    if not (
        pivots_to_split := materialise_to_parquet(
            outlier_counts.where(
                col("count") > _OUTSIDE_MAIN_COMPONENT_LEAVES * join.leaf_size
            )
        )
    ).isEmpty():
        pivots_to_split = broadcast_if_small(pivots_to_split)
        members_to_split, remaining = (
            unresolved.join(pivots_to_split, "pivot", how)
            for how in ("left_semi", "left_anti")
        )
        nodes = materialise_result(
            docs.sparkSession,
            lambda: rare_shingle_nodes(
                _materialise_shingle_sets(docs, members_to_split, join), join.percent
            ),
        )
        has_few_leaders = f"leaders <= {join.leaf_size}"
        links.append(
            compare(
                _bundles(
                    nodes,
                    "leaders",
                    f"doc_id = pivot OR is_leader AND {has_few_leaders}",
                )
            )
        )
        clusters = remaining.unionByName(
            nodes.where(f"NOT {has_few_leaders}"), allowMissingColumns=True
        )
        unresolved = _get_unresolved_members(clusters, _components(links))
    return [
        *links,
        compare(_bundles(unresolved, "outsiders", _IS_OUTSIDE_MAIN_COMPONENT)),
    ]


def _build_trees(
    signatures: DataFrame, join: ChosenPath
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the terminal nodes: small leaves, and dense clusters around a ``pivot``."""
    roots = [xxhash64(lit(join.seed), lit(tree)) for tree in range(join.trees)]
    frontier = signatures.withColumn("nodes", array(*roots))
    sketches = signatures.drop("digest", "tokens")
    leaves, clusters = [], []
    for prev_depth, depth in pairwise((0, *_DEPTHS)):
        members = materialise_to_parquet(
            _filter_shared_nodes(
                _expand_frontier(frontier, depth - prev_depth, join)
            ).join(sketches, "doc_id")
        )
        leaves.append(members.where(col("size") <= join.leaf_size))
        oversized = members.where(col("size") > join.leaf_size)
        pivots = broadcast_if_small(oversized.where("doc_id = pivot")).alias("other")
        with_pivots = oversized.alias("one").join(pivots, "node")
        oversized = materialise_to_parquet(
            with_pivots.selectExpr(
                "one.*", f"{_sketch_filter_expr(join)} AS is_near_pivot"
            )
        )
        dissimilar_counts = oversized.where("NOT is_near_pivot").groupBy("node").count()
        if (
            depth == _DEPTHS[-1]
            or (
                nodes_to_split := materialise_to_parquet(
                    dissimilar_counts.where(col("count") > join.leaf_size)
                )
            ).isEmpty()
        ):
            clusters.append(oversized)
            break
        nodes_to_split = broadcast_if_small(nodes_to_split)
        clusters.append(
            materialise_to_parquet(oversized.join(nodes_to_split, "node", "left_anti"))
        )
        nodes = (
            oversized.join(nodes_to_split, "node")
            .groupBy("doc_id")
            .agg(collect_set("node").alias("nodes"))
        )
        frontier = materialise_to_parquet(signatures.join(nodes, "doc_id"))
    return reduce(DataFrame.union, leaves), reduce(DataFrame.unionByName, clusters)


def _filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Keep the few ``members`` of non-singleton nodes, adding the node's ``size`` and its smallest id as ``pivot``."""
    aggregates = map(
        expr,
        ("sum(weight) AS size", "min(doc_id) AS pivot", "count(*) > 1 AS is_shared"),
    )
    shared_nodes = materialise_to_parquet(
        members.groupBy("node").agg(*aggregates).where("is_shared").drop("is_shared")
    )
    return members.drop("weight").join(shared_nodes, "node")


def _sketch_filter_expr(join: ChosenPath) -> str:
    """Return a SQL predicate testing whether the sketches of ``one`` and ``other`` are within the Hamming cutoff."""
    distance = "bit_count(one.sketch_low ^ other.sketch_low) + bit_count(one.sketch_high ^ other.sketch_high)"
    return f"{distance} <= {join.sketch_distance}"


def _bundles(members: DataFrame, kind: str, is_probe: str) -> DataFrame:
    """Build the input for :func:`_find_bundle_links`. Nodes that share a pivot overlap heavily, so they are merged."""
    return members.selectExpr(
        f"xxhash64('{kind}', pivot) AS bundle",
        "doc_id",
        "n_shingles",
        f"{is_probe} AS is_probe",
    )


def _get_unresolved_members(clusters: DataFrame, components: DataFrame) -> DataFrame:
    """Materialise the members of multi-component nodes, with the node's ``main_component`` and a ``pivot`` from it."""
    labelled = clusters.select("node", "doc_id", "n_shingles").join(
        broadcast_if_small(components), "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    component_stats = labelled.groupBy("node", "component_id").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    aggregates = map(
        expr,
        (
            "max(struct(size, component_id, pivot)) AS main",
            "count(*) > 1 AS is_divided",
        ),
    )
    nodes = component_stats.groupBy("node").agg(*aggregates).where("is_divided")
    unresolved_nodes = materialise_to_parquet(
        nodes.selectExpr("node", "main.component_id AS main_component", "main.pivot")
    )
    return materialise_to_parquet(
        labelled.join(broadcast_if_small(unresolved_nodes), "node")
    )


def _find_bundle_links(
    bundles: DataFrame, docs: DataFrame, join: ChosenPath
) -> DataFrame:
    """Compare each bundle's probes with all its members, and return enough links to connect all matching documents."""
    tiles = materialise_to_parquet(_tiles(bundles, join.leaf_size))
    if tiles.selectExpr(
        f"count(*) > {_TILES_PER_TEXT} * approx_count_distinct(doc_id)"
    ).first()[0]:
        tiles = materialise_to_parquet(_screened(tiles, docs, join))
    tiles = broadcast_if_small(tiles)
    texts = docs.where("text IS NOT NULL").join(tiles, "doc_id", "left_semi").distinct()
    partitioned = (
        texts.join(tiles, "doc_id").repartition("group").sortWithinPartitions("group")
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, SLICE_BYTES):
            shingles, offsets = _shingle_codes(
                _tokenise(batch["text"]), join.shingle_words
            )
            bounds = pairwise(
                [*np.flatnonzero(change_mask(batch["group"].to_numpy())), len(batch)]
            )
            labels = [
                start
                + _exact_component_labels(shingles, offsets[start : stop + 1], join)
                for start, stop in bounds
            ]
            ids = batch["doc_id"].to_numpy()
            root_ids = ids[np.concatenate(labels)]
            yield pa.record_batch({"member_a": root_ids, "member_b": ids}).filter(
                root_ids != ids
            )

    return partitioned.mapInArrow(find_links, "member_a bigint, member_b bigint")


def _screened(tiles: DataFrame, docs: DataFrame, join: ChosenPath) -> DataFrame:
    """Reduce each tile to the candidate groups that pass the bitmap filter, deduplicating groups across tiles.

    Each shingle flips one bit of its set's bitmap, so the Hamming distance never exceeds the symmetric difference size.
    """

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = _shingle_hashes(
                _tokenise(batch["text"]), join.shingle_words
            )
            sizes = np.diff(offsets)
            text_indices = parent_indices(offsets)
            widths = 64 << np.ceil(
                np.log2(np.maximum(_BITS_PER_SHINGLE * sizes / 64, 1))
            ).astype(np.int64)
            starts = lengths_to_offsets(widths)
            flip_counts = np.bincount(
                starts[text_indices] + hashes.view(np.int64) % widths[text_indices],
                minlength=starts[-1],
            )
            bitmap = binary_array(np.packbits(flip_counts & 1), starts // 8).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "bitmap": bitmap}
            ).filter(sizes > 0)

    def find_candidate_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, SLICE_BYTES, "bitmap"):
            bounds = pairwise(
                [*np.flatnonzero(change_mask(batch["group"].to_numpy())), len(batch)]
            )
            labels = np.concatenate(
                [
                    start + _candidate_component_labels(batch[start:stop], join)
                    for start, stop in bounds
                ]
            )
            group_hashes = np.zeros(len(batch), np.uint64)
            np.add.at(
                group_hashes,
                labels,
                mix64(batch["doc_id"].to_numpy().view(np.uint64) + GOLDEN_RATIO),
            )
            groups = pa.record_batch(
                {
                    "group": group_hashes[labels].view(np.int64),
                    "doc_id": batch["doc_id"],
                }
            )
            yield groups.filter(np.bincount(labels)[labels] > 1)

    candidate_ids = broadcast_if_small(
        materialise_to_parquet(tiles.select("doc_id").distinct())
    )
    bitmaps = docs.join(candidate_ids, "doc_id", "left_semi").mapInArrow(
        compute_bitmaps, "doc_id bigint, size bigint, bitmap binary"
    )
    partitioned = tiles.join(
        broadcast_if_small(materialise_to_parquet(bitmaps.distinct())), "doc_id"
    ).repartition("group")
    return (
        partitioned.sortWithinPartitions("group")
        .mapInArrow(find_candidate_groups, "group bigint, doc_id bigint")
        .distinct()
    )


def _candidate_component_labels(tile: pa.RecordBatch, join: ChosenPath) -> np.ndarray:
    """Approximate :func:`_exact_component_labels` using bitmaps.

    A bitmap twice as wide as another is XOR-folded for comparison. Pairs with a larger width ratio cannot match.
    """
    sizes = tile["size"].to_numpy()
    bitmaps = Bytes(tile["bitmap"])
    words = bitmaps.data.view(np.uint64)
    starts = bitmaps.offsets // 8
    widths = np.diff(starts)
    is_candidate_pair = np.zeros((len(tile), len(tile)), bool)
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        word_indices = starts[rows] + np.arange(width)[:, None]
        is_wide = widths[rows] > width
        distances = np.zeros((len(rows), len(rows)), np.int32)
        for column in (
            words[word_indices] ^ words[word_indices + width * is_wide] * is_wide
        ):
            distances += np.bitwise_count(column[:, None] ^ column)
        max_distances = (
            (100 - join.percent)
            * np.add.outer(sizes[rows], sizes[rows])
            // (100 + join.percent)
        )
        left, right = np.nonzero(distances <= max_distances)
        is_candidate_pair[rows[left], rows[right]] = True
    return _label_components(is_candidate_pair)


def _tiles(bundles: DataFrame, side: int) -> DataFrame:
    """Hash each bundle into bounded buckets, probes first. Each probe bucket forms a ``group`` with each later one."""
    members = bundles.groupBy("bundle", "doc_id").agg(
        *(F.max(name).alias(name) for name in ("n_shingles", "is_probe"))
    )
    weight_expr = (
        f"least(greatest(n_shingles, {_TILE_SHINGLES // side}), {_TILE_SHINGLES})"
    )
    bucket_counts = members.groupBy("bundle").agg(
        expr(f"ceil(sum(if(is_probe, {weight_expr}, 0)) / {_TILE_SHINGLES}) AS probes"),
        expr(f"ceil(sum(if(is_probe, 0, {weight_expr})) / {_TILE_SHINGLES}) AS others"),
    )
    bucket_expr = "if(is_probe, pmod(hash(doc_id), probes), probes + pmod(hash(doc_id), others)) AS part"
    paired_bucket_expr = (
        "explode(sequence(0, if(is_probe, probes + others, probes) - 1)) AS partner"
    )
    return (
        skew_join(members, bucket_counts, "bundle")
        .selectExpr(
            "bundle",
            "doc_id",
            "probes + others AS parts",
            bucket_expr,
            paired_bucket_expr,
        )
        .where("part <> partner OR parts = 1")
        .selectExpr(
            "xxhash64(bundle, least(part, partner), greatest(part, partner)) AS group",
            "doc_id",
        )
    )


def _exact_component_labels(
    shingles: np.ndarray, offsets: np.ndarray, join: ChosenPath
) -> np.ndarray:
    """Compare all sets in a tile by exact Jaccard similarity, and label each with its component's smallest index."""
    num_texts = len(offsets) - 1
    postings = np.sort(
        shingles[offsets[0] : offsets[-1]] * num_texts + parent_indices(offsets)
    )
    shingle_ids, text_indices = np.divmod(postings[change_mask(postings)], num_texts)
    sizes = np.bincount(text_indices, minlength=num_texts)
    is_first = change_mask(shingle_ids)
    is_shared = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_shared]) - 1
    text_indices = text_indices[is_shared]

    overlaps = np.zeros((num_texts, num_texts))
    for start, stop in pairwise(
        [*np.flatnonzero(change_mask(columns // _COLUMN_BATCH_SIZE)), len(columns)]
    ):
        incidence = np.zeros(
            (num_texts, columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[text_indices[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += incidence @ incidence.T
    return _label_components(
        (100 * overlaps >= join.percent * (sizes[:, None] + sizes - overlaps))
        & (overlaps > 0)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _shingle_columns(
    words: Words, values: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word ``values`` per shingle position, zero-padded for short texts, and per-text offsets."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    return [
        values.take(starts + n, mode="clip") * (starts + n < ends) for n in range(size)
    ], lengths_to_offsets(counts)


def _tokenise(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


def _shingle_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a collision-free integer code for each shingle, and per-text offsets."""
    columns, offsets = _shingle_columns(words, words.codes().astype(np.int64) + 1, size)
    return _factorise_rows(columns), offsets


def _factorise_rows(columns: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, column: pd.factorize(acc << 32 | column)[0], columns)


def _shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each distinct shingle of each text, and per-text offsets.

    Colliding shingles within a text are compared word by word, so hash collisions never affect set sizes.
    """
    columns, offsets = _shingle_columns(words, words.hashes(), size)
    hashes = mix64(reduce(lambda acc, word_hashes: mix64(acc) + word_hashes, columns))
    text_indices = parent_indices(offsets)
    buckets = (hashes + text_indices.view(np.uint64) * GOLDEN_RATIO).view(np.int64) & (
        4 << len(hashes).bit_length()
    ) - 1
    collisions = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    word_codes = [
        column[collisions]
        for column in _shingle_columns(words, words.codes() + 1, size)[0]
    ]
    is_first = np.ones(len(hashes), bool)
    is_first[collisions] = ~pd.Index(
        _factorise_rows([text_indices[collisions], *word_codes])
    ).duplicated()
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _materialise_shingle_sets(
    docs: DataFrame, members: DataFrame, join: ChosenPath
) -> DataFrame:
    """Materialise the ``shingles`` of each text ``version`` of the documents in ``members``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = _shingle_hashes(
                _tokenise(batch["text"]), join.shingle_words
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column(
                "shingles", pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            )

    doc_components = broadcast_if_small(
        materialise_to_parquet(members.select("doc_id", "component_id").distinct())
    )
    texts = (
        docs.join(doc_components, "doc_id")
        .distinct()
        .withColumn("version", xxhash64("text"))
    )
    schema = "doc_id bigint, component_id bigint, version bigint, n_shingles bigint, shingles array<bigint>"
    return materialise_to_parquet(texts.mapInArrow(compute_shingles, schema))


def _compute_signatures(docs: DataFrame, join: ChosenPath) -> DataFrame:
    """Compute each row's word digest, distinct shingle count, MinHash ``tokens`` and one-bit MinHash sketch."""
    multipliers = (
        np.random.default_rng(join.seed).integers(
            1 << 32, size=NUM_MINHASHES, dtype=np.uint32
        )
        | 1
    )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenise(batch["text"])
            hashes, offsets = _shingle_hashes(words, join.shingle_words)
            hashes32 = hashes.astype(np.uint32) | 1
            minhashes = np.stack(
                [
                    reduce_lists(np.minimum, hashes32 * multiplier, offsets)
                    for multiplier in multipliers
                ],
                axis=1,
            )
            tokens = mix64(minhashes.astype(np.uint64)).astype(np.uint16)
            sketch_low, sketch_high = np.packbits(tokens & 1, axis=1).view(np.int64).T
            digests = [sha256(text).digest() for text in words.joined().to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "tokens": _rows_to_binary(tokens),
                    "sketch_low": sketch_low,
                    "sketch_high": sketch_high,
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, tokens binary, sketch_low bigint, sketch_high bigint"
    return docs.mapInArrow(compute_batch_signatures, schema)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix, np.arange(len(matrix) + 1) * matrix[0].nbytes).cast(
        pa.binary()
    )


def _expand_frontier(frontier: DataFrame, levels: int, join: ChosenPath) -> DataFrame:
    """Descend ``levels`` levels from each document's ``nodes``. A node's hash functions depend only on its path."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[start : start + 1024]
            for input_batch in batches
            for start in range(0, len(input_batch), 1024)
        ):
            tokens = (
                Bytes(batch["tokens"]).data.view(np.uint16).reshape(-1, NUM_MINHASHES)
            )
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["nodes"]).to_numpy()
            )
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            for _ in range(levels):
                branches = (100 + (nodes % join.percent).view(np.int64)) // join.percent
                rows = np.repeat(rows, branches)
                branch_hashes = mix64(
                    np.repeat(nodes, branches)
                    + concat_ranges(1, branches).view(np.uint64) * GOLDEN_RATIO
                )
                nodes = mix64(
                    branch_hashes + tokens[rows, branch_hashes % NUM_MINHASHES]
                )
            yield batch.select(["doc_id", "weight"]).take(rows).append_column(
                "node", pa.array(nodes.view(np.int64))
            )

    weighted_frontier = frontier.selectExpr(
        "doc_id",
        f"n_shingles div {_SHINGLES_PER_WEIGHT} + 1 AS weight",
        "tokens",
        "nodes",
    )
    return weighted_frontier.mapInArrow(
        descend, "doc_id bigint, weight bigint, node bigint"
    )
