"""Find and collapse runs (maximal tandem repeats) of words, as seen in spam or the output of a model stuck in a loop.

Adjacent entries of a text's suffix array are joined by an edge weighted by their longest common prefix (LCP) length.
Kruskal's algorithm processes the edges by descending weight, keeping each component's positions sorted. When an edge
makes two positions adjacent, their LCP equals its weight; if their distance is at most that weight, the distance is a
period. It is the minimal period, since a smaller one would imply another position between them. Every run is seeded
this way at its first position.
"""

from bisect import bisect
from collections.abc import Iterator
from itertools import chain
from math import inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ringlink.llm.arrays import change_mask, parent_indices
from ringlink.llm.frames import with_struct_fields
from ringlink.llm.texts import Words, slices_by_bytes

_BLOCK_SIZE = 1024
_FIRST = itemgetter(0)
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text binary"


class Runs(NamedTuple):
    """Runs sorted by start, then period. ``start`` is a word index within the whole batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, all ``runs`` in ``text``, and ``collapsed_text``, which reduces each run to a single period.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a minimal ``period``, and a ``length``
    of at least two periods and ``min_length`` words, and cannot be extended in either direction. Runs may overlap and
    nest; they are sorted by start and period. A word is dropped if it falls after the first period of any run that
    contains it, and the remaining words are joined by single spaces.

    A null or blank text has no words, no runs and an empty result. Rows are processed independently, so duplicate rows
    and null ids need no special handling, and empty input yields empty output. No shuffle is required. Text length is
    limited only by task memory, at about 400 bytes per word.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words")

    @arrow_udf(_RESULT_SCHEMA)
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices_by_bytes(texts):
                yield _collapse_batch(Words(texts[batch_slice]), min_length)

    collapsed_df = with_struct_fields(docs, collapse(col("text").cast("binary")))
    return collapsed_df.withColumn(
        "collapsed_text", col("collapsed_text").cast("string")
    )


def find_runs(words: Words, min_length: int) -> Runs:
    """Find the runs in all texts of a batch. Runs never cross text boundaries."""
    text_indices = np.arange(len(words.offsets) - 1)
    # Give each text a disjoint alphabet and terminate it with a unique sentinel.
    symbols = np.insert(
        parent_indices(words.offsets) << 32 | words.codes(),
        words.offsets[1:],
        -1 - text_indices,
    )
    # A run shifted by one period overlaps itself by at least half its length, so lower-weight edges cannot seed one.
    edges = _suffix_edges(symbols, min_weight=(min_length + 1) // 2)
    start, period, overlap = np.fromiter(
        _find_run_seeds(*edges), np.dtype((np.int64, 3))
    ).T
    is_run = (symbols[start - 1] != symbols[start + period - 1]) & (
        period + overlap >= min_length
    )
    run_indices = np.flatnonzero(is_run)[np.lexsort((period[is_run], start[is_run]))]
    sentinels_before = np.searchsorted(
        words.offsets[1:] + text_indices, start[run_indices]
    )
    return Runs(
        start[run_indices] - sentinels_before,
        (period + overlap)[run_indices],
        period[run_indices],
    )


def _collapse_batch(words: Words, min_length: int) -> pa.StructArray:
    runs = find_runs(words, min_length)
    run_offsets = np.searchsorted(runs.start, words.offsets)
    relative_runs = runs._replace(
        start=runs.start - words.offsets[parent_indices(run_offsets)]
    )

    num_bounds = len(words.starts) + 1
    drop_starts, drop_ends = (
        np.bincount(runs.start + offset, minlength=num_bounds)
        for offset in (runs.period, runs.length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    fields = {
        "n_words": pa.array(np.diff(words.offsets)),
        "runs": pa.ListArray.from_arrays(
            run_offsets, pa.StructArray.from_arrays(relative_runs, Runs._fields)
        ),
        "collapsed_text": words.joined(keep_mask).cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _suffix_edges(
    symbols: np.ndarray, min_weight: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the endpoints and LCP weights of edges weighing at least ``min_weight``, by descending weight."""
    suffix_array, ranks = _sort_suffixes(symbols)
    prefix_rank = ranks[min(min_weight.bit_length(), len(ranks)) - 1]
    candidates = np.flatnonzero(~change_mask(prefix_rank[suffix_array]))
    src = suffix_array[candidates - 1]
    dst = suffix_array[candidates]
    weight = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        weight[rank[src + weight] == rank[dst + weight]] += 1 << level
    edge_indices = np.argsort(-weight)[: np.count_nonzero(weight >= min_weight)]
    return src[edge_indices], dst[edge_indices], weight[edge_indices]


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array, built by prefix doubling, and for each k the rank of each suffix's ``2**k`` prefix."""
    suffix_array = np.argsort(symbols)
    tied = np.arange(len(symbols))
    keys = symbols[suffix_array]
    rank, ranks = np.empty(len(symbols), np.int32), []
    while len(tied):
        is_group_start = change_mask(keys)
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32 | rank[suffixes + (1 << len(ranks))]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[sort_order], keys[sort_order]
        ranks.append(rank.copy())
    return suffix_array, ranks


class _SortedPositionSet:
    """A sorted set, stored in blocks so that an insertion moves a bounded number of entries."""

    __slots__ = ("blocks", "size")

    def __init__(self, position: int):
        self.blocks, self.size = [[position]], 1

    def insert(self, position: int) -> tuple[float, float]:
        """Insert a new position and return its predecessor and successor, or ``-inf`` and ``inf`` where missing."""
        blocks = self.blocks
        next_block = bisect(blocks, position, 1, key=_FIRST)
        block = blocks[next_block - 1]
        index = bisect(block, position)
        predecessor = block[index - 1] if index else -inf
        successor = (
            block[index]
            if index < len(block)
            else blocks[next_block][0] if next_block < len(blocks) else inf
        )
        block.insert(index, position)
        if len(block) == 2 * _BLOCK_SIZE:
            blocks[next_block - 1 : next_block] = (
                block[:_BLOCK_SIZE],
                block[_BLOCK_SIZE:],
            )
        self.size += 1
        return predecessor, successor


def _find_run_seeds(
    sources: np.ndarray, destinations: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (position, distance, weight) for each pair that an edge makes adjacent and that is at most its weight apart.

    Components are merged using union by size, and each moved position is mapped directly to its new component.
    """
    component_of: dict[int, _SortedPositionSet] = {}
    for src, dst, weight in zip(
        sources.tolist(), destinations.tolist(), weights.tolist()
    ):
        larger = component_of.get(src) or component_of.setdefault(
            src, _SortedPositionSet(src)
        )
        smaller = component_of.get(dst)
        if smaller and smaller.size > larger.size:
            larger, smaller = smaller, larger
        moved = (
            [-inf, *chain.from_iterable(smaller.blocks), inf]
            if smaller
            else [-inf, dst, inf]
        )
        for prev_moved, position, next_moved in zip(moved, moved[1:], moved[2:]):
            component_of[position] = larger
            predecessor, successor = larger.insert(position)
            if predecessor > prev_moved and position - predecessor <= weight:
                yield predecessor, position - predecessor, weight
            if successor < next_moved and successor - position <= weight:
                yield position, successor - position, weight
