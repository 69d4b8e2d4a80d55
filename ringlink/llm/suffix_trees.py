"""Remove repeated word sequences, found with prefix-partitioned suffix trees.

Suffixes are partitioned by their leading words, and a prefix shared by too many suffixes is extended until its subtree
fits in memory (Mansour et al., "ERA", VLDB 2011). Each subtree is then built independently, top-down.

The tree is sparse: it holds only the suffixes that start at a shared anchor (see :mod:`ringlink.llm.repeats`), each
with its left context. The leaves under an internal node d words deep share a repeat that ends at that node. The repeat
counts if it reaches the window length when extended left as far as the contexts match. Tree depth is capped at the
window length; longer repeats are recovered in full when the overlapping spans are merged.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    nvl2,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from ringlink.llm.arrays import parent_indices
from ringlink.llm.frames import (
    document_key,
    let,
    with_lookup_columns,
    materialise_to_parquet,
    temp_column_name,
)
from ringlink.llm.repeats import (
    Runs,
    ScreeningConfig,
    find_anchored_runs,
    build_candidate_passages,
    corpus_positions,
    count_covered_units,
    is_repeat_occurrence,
    judge,
    extract_uncovered_parts,
    removed_spans,
    find_shared_anchors,
    spans_or_empty,
    documents_to_passages,
)
from ringlink.llm.texts import Words
from ringlink.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, group_suffixes: int = 4096, max_copies: int = 256
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Words are split on ASCII whitespace
    and compared exactly; sequences are matched against the original input, before any removal. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal, as 0-based word offsets) and ``kept_text``, the remaining words joined by
    single spaces.

    A null text has no words. Rows with the same id and text count as one document and get the same result. Null ids
    sort last, and different texts with the same id are ordered deterministically. ``group_suffixes`` and ``max_copies``
    control subtree size and do not affect the result. Empty input gives empty output. Text length is limited only by
    task memory, which must be about thirty times the text's size.
    """
    screen = ScreeningConfig(
        Words, window, anchor=(window + 2) // 3, max_copies=max_copies
    )
    spans = removed_spans(
        documents_to_passages(docs), screen, partial(_search, capacity=group_suffixes)
    )
    docs_with_spans = with_lookup_columns(
        docs,
        document_key(),
        spans,
        lambda lookup_row: {"removed_spans": spans_or_empty(lookup_row)},
    )

    def build_result(words: Column) -> Column:
        kept_parts = extract_uncovered_parts(
            col("removed_spans"), size(words), partial(F.slice, words)
        )
        return struct(
            size(words).cast("bigint").alias("count"),
            array_join(flatten(kept_parts), " ").alias("kept"),
        )

    result_col = temp_column_name()
    all_words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    output_columns = {
        "n_words": col(result_col)["count"],
        "n_removed": count_covered_units(col("removed_spans")),
        "kept_text": col(result_col)["kept"],
    }
    return (
        docs_with_spans.withColumn(result_col, let(all_words, build_result))
        .withColumns(output_columns)
        .drop(result_col)
    )


def _search(passages: DataFrame, screen: ScreeningConfig, capacity: int) -> DataFrame:
    prefix_lengths = [
        1 << exponent for exponent in range((screen.anchor - 1).bit_length())
    ]
    prefix_cols = [f"prefix_{length}" for length in prefix_lengths]
    runs = find_anchored_runs(passages, screen, prefix_lengths)
    anchors = materialise_to_parquet(
        find_shared_anchors(
            runs, screen, *(F.min(name).alias(name) for name in prefix_cols)
        )
    )
    routes = _group_by_prefix(anchors, [*prefix_cols, "anchor"], capacity)
    suffixes = materialise_to_parquet(
        build_candidate_passages(
            passages,
            runs,
            routes,
            partial(_extract_suffix_passages, window=screen.window),
            "lead int",
        )
    )
    return judge(
        suffixes, screen, partial(_find_repeated_windows, screen=screen), _BLOCK_BYTES
    )


def _group_by_prefix(
    anchors: DataFrame, prefix_cols: list[str], capacity: int
) -> DataFrame:
    """Assign each anchor a ``group``: its shortest prefix with at most ``capacity`` runs, or else its longest."""
    keys = [xxhash64(*prefix_cols[: level + 1]) for level in range(len(prefix_cols))]
    run_counts = (
        anchors.select(explode(array(*keys)).alias("crowded"), "copies")
        .groupBy("crowded")
        .sum("copies")
    )
    hot_keys = broadcast_if_small(
        materialise_to_parquet(
            run_counts.where(col("sum(copies)") > capacity).select("crowded")
        )
    )
    grouped = anchors.withColumn("group", keys[0])
    for next_key in keys[1:]:
        grouped = grouped.join(hot_keys, col("group") == col("crowded"), "left")
        grouped = grouped.withColumn("group", nvl2("crowded", next_key, "group")).drop(
            "crowded"
        )
    return grouped


def _extract_suffix_passages(
    batch: pa.RecordBatch, runs: Runs, window: int
) -> pa.RecordBatch:
    """Extract one passage per run, with the number of words before its anchor as ``lead``."""
    return pa.record_batch(
        {**runs.cut(batch, Words(batch["text"]), window), "lead": runs.at - runs.starts}
    )


def _find_repeated_windows(
    block: pa.RecordBatch, words: Words, screen: ScreeningConfig
) -> np.ndarray:
    codes = words.codes()
    rows, starts = _anchor_occurrences(
        codes, words.offsets, block["lead"].to_numpy(), screen.anchor
    )
    anchor_offsets = starts - words.offsets[rows]
    roots = pd.factorize(block["group"].to_numpy())[0][rows]
    subtrees = _build_trees(
        roots, codes, starts, 1, words.offsets[rows + 1] - starts, screen.window
    )
    contexts = _build_trees(
        subtrees[screen.anchor],
        codes,
        starts - 1,
        -1,
        anchor_offsets,
        screen.window - screen.anchor,
    )
    positions = corpus_positions(block)[rows] + anchor_offsets

    is_repeat = np.zeros(len(codes), bool)
    for extension, context in enumerate(contexts):
        nodes = subtrees[screen.window - extension]
        leaves = np.flatnonzero((nodes >= 0) & (context >= 0))
        class_ids = pd.factorize(
            nodes[leaves].astype(np.int64) << 32 | context[leaves]
        )[0]
        is_repeat[starts[leaves] - extension] |= is_repeat_occurrence(
            class_ids, positions[leaves]
        )
    return is_repeat


def _anchor_occurrences(
    codes: np.ndarray, offsets: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and start position of each suffix that begins with its passage's anchor."""
    rows = parent_indices(offsets)
    anchor_starts = offsets[:-1] + anchor_offsets
    starts = np.flatnonzero(codes == codes[anchor_starts][rows])
    starts = starts[starts + length <= offsets[rows[starts] + 1]]
    for i in range(1, length):
        starts = starts[codes[starts + i] == codes[anchor_starts[rows[starts]] + i]]
    return rows[starts], starts


def _build_trees(
    roots: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    direction: int,
    lengths: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Build tries of the word sequences read from ``starts`` in ``direction``, one level at a time.

    Row d of the result holds the id of the internal node at or below depth d on each sequence's path, or -1 once the
    sequence has ended or reached its own leaf.
    """
    nodes = np.full((depth + 1, len(roots)), -1, np.int32)
    nodes[0] = roots
    active = np.flatnonzero(roots >= 0)
    for level in range(depth):
        active = active[lengths[active] > level]
        edges = (
            nodes[level, active].astype(np.int64) << 32
            | codes[starts[active] + direction * level]
        )
        children = pd.factorize(edges)[0]
        is_internal = np.bincount(children)[children] > 1
        active = active[is_internal]
        nodes[level + 1, active] = children[is_internal]
    return nodes
