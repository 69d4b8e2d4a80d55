"""Remove repeated byte strings, found by interval expansion on a Burrows-Wheeler transform (BWT).

Suffixes that share a prefix form an interval of the suffix array. Extending intervals backwards through the BWT,
breadth first, gives the longest common prefixes (LCP) of adjacent suffixes in order of length (Beller et al.,
"Computing the longest common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the
minimum length: adjacent suffixes that still match at that length share a repeat.

One BWT is built per block of candidate passages (see :mod:`ringlink.llm.repeats`). Each anchor is routed by one of the
passages that contain it, so that copies of a long passage reach their block without being fragmented.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from ringlink.llm.arrays import change_mask, concat_ranges
from ringlink.llm.frames import document_key, let, with_lookup_columns
from ringlink.llm.repeats import (
    PASSAGE_KEY,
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
from ringlink.llm.texts import Bytes

_CHUNK_BITS = 16
_BLOCK_BYTES = 1 << 17


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    group_runs: int = 2048,
    max_copies: int = 256,
) -> DataFrame:
    """Remove every UTF-8 byte in a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Substrings may overlap but never cross
    documents, and are matched against the original input, before any removal. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal, as 0-based byte offsets) and ``kept_bytes``, which is binary because a span may end
    inside a character.

    A null text is treated as empty. Rows with the same id and text count as one document and get the same result. Null
    ids sort last, and different texts with the same id are ordered deterministically. ``group_runs`` and ``max_copies``
    control the size of each BWT and do not affect the result. Empty input gives empty output. Text length is limited
    only by task memory, which must be about thirty times the text's size.
    """
    screen = ScreeningConfig(
        Bytes, min_length, anchor=(2 * min_length + 4) // 5, max_copies=max_copies
    )
    chunks = _split_overlapping_chunks(documents_to_passages(docs), min_length)
    spans = removed_spans(chunks, screen, partial(_search, capacity=group_runs))
    text_bytes = coalesce("text", lit("")).cast("binary")

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        doc_spans = spans_or_empty(lookup_row)
        kept_parts = let(
            text_bytes,
            lambda text: extract_uncovered_parts(
                doc_spans, F.length(text), text.substr
            ),
        )
        return {
            "n_bytes": F.length(text_bytes).cast("bigint"),
            "n_removed": count_covered_units(doc_spans),
            "removed_spans": doc_spans,
            "kept_bytes": array_join(kept_parts.cast("array<string>"), "").cast(
                "binary"
            ),
        }

    return with_lookup_columns(docs, document_key(), spans, build_output_columns)


def _split_overlapping_chunks(passages: DataFrame, window: int) -> DataFrame:
    """Split long documents into overlapping chunks so that each window lies in exactly one chunk."""
    step = 1 << _CHUNK_BITS

    def split_text(text: Column) -> Column:
        def make_chunk(offset: Column) -> Column:
            return struct(
                offset.alias("offset"),
                text.substr(offset + 1, lit(step + window - 1)).alias("text"),
            )

        return transform(
            sequence(lit(0), greatest(F.length(text) - window, lit(0)), lit(step)),
            make_chunk,
        )

    return passages.select("doc", "version", inline(let(col("text"), split_text)))


def _search(passages: DataFrame, screen: ScreeningConfig, capacity: int) -> DataFrame:
    runs = find_anchored_runs(passages, screen)
    position = shiftleft(xxhash64(*PASSAGE_KEY), _CHUNK_BITS) + col("start")
    anchors = find_shared_anchors(runs, screen, F.min(position).alias("place"))
    passage_hash = shiftright("place", _CHUNK_BITS)
    cumulative_runs = F.sum(col("copies") / col("salts")).over(
        Window.partitionBy(passage_hash).orderBy("place")
    )
    routes = anchors.withColumn(
        "group", xxhash64(passage_hash, floor(cumulative_runs / capacity))
    )
    candidates = build_candidate_passages(
        passages, runs, routes, partial(_extract_merged_passages, window=screen.window)
    )
    return judge(
        candidates,
        screen,
        partial(_find_repeated_windows, window=screen.window),
        _BLOCK_BYTES,
    )


def _extract_merged_passages(
    batch: pa.RecordBatch, runs: Runs, window: int
) -> pa.RecordBatch:
    """Merge adjacent runs routed to the same group and extract one passage per merged run."""
    is_start = (
        change_mask(runs.rows)
        | change_mask(runs.groups)
        | (runs.starts != np.roll(runs.stops, 1))
    )
    merged_runs = Runs(*(field[is_start] for field in runs))._replace(
        stops=runs.stops[np.roll(is_start, -1)]
    )
    return pa.record_batch(merged_runs.cut(batch, Bytes(batch["text"]), window))


def _find_repeated_windows(
    block: pa.RecordBatch, passages: Bytes, window: int
) -> np.ndarray:
    """Flag repeated windows. No separators are needed: windows that cross passages are indexed but never counted."""
    suffix_array = sort_rotations(passages.data, window)
    lcp = lcp_from_bwt(passages.data[suffix_array - 1], window)
    class_ids = np.empty(len(suffix_array), np.int64)
    class_ids[suffix_array] = np.cumsum(lcp < window)

    window_counts = np.diff(passages.offsets) - window + 1
    starts = concat_ranges(passages.offsets[:-1], window_counts)
    is_repeat = np.zeros(len(suffix_array), bool)
    is_repeat[starts] = is_repeat_occurrence(
        class_ids[starts], concat_ranges(corpus_positions(block), window_counts)
    )
    return is_repeat


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of cyclic ``data`` by prefix doubling, sorted on at least the first ``depth`` bytes."""
    count = len(data)
    index_bits = count.bit_length()
    ranks = data.astype(np.int64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = max((63 - index_bits) // rank_bits, 2)
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        # np.sort is several times faster than np.argsort, so pack the index into the key when it fits.
        if ranks_per_key * rank_bits + index_bits <= 63:
            order = np.sort(keys << index_bits | np.arange(count)) & (
                (1 << index_bits) - 1
            )
        else:
            order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        is_new_key = change_mask(keys[order])
        if sorted_depth >= depth or is_new_key.all():
            return order
        ranks[order], rank_bits = np.cumsum(is_new_key) - 1, index_bits


def lcp_from_bwt(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute each row's common prefix length with the previous row from the BWT alone, capped at ``limit`` bytes."""
    count = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_symbol_start = change_mask(bwt[symbol_order])
    lf_mapping, previous_occurrence, next_occurrence = np.empty((3, count), np.int32)
    lf_mapping[symbol_order] = np.arange(count, dtype=np.int32)
    previous_occurrence[symbol_order] = np.where(
        is_symbol_start, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_symbol_start, -1), count, np.roll(symbol_order, -1)
    )

    lcp = np.full(count + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([count], np.int32)
    for length in range(limit):
        # LF-mapping the first and last row of each symbol in an interval gives the bounds of the extended interval.
        sizes = stops - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows[previous_occurrence[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(stops, sizes)]
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[stops] == limit
        starts, stops = starts[is_new], stops[is_new]
        if not len(stops):
            break
        lcp[stops] = length
    return lcp[:count]
