"""Shared stages of the two exact substring deduplication methods: screening, bounded grouping and span merging.

A *window* is a fixed number of consecutive units (words or bytes). Its *anchor* is its minimizer, the shorter n-gram in
it with the lowest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Equal windows have equal anchors, so a window whose anchor is unique in the corpus cannot repeat and need not be
indexed, and an index over all windows of an anchor finds all their repeats. Hashes are used only to select and route
candidates; the index compares the actual text.

A frequent anchor is salted across several groups. Repeats within a group are resolved immediately. The remaining
windows go into another round that uses the whole window as the anchor, so each further round leaves one window per
group.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ringlink.llm.arrays import GOLDEN_RATIO, change_mask, mix64
from ringlink.llm.frames import document_key, materialise_to_parquet, materialise_result
from ringlink.llm.texts import Bytes, Words, split_batches, rebatch_by_group
from ringlink.operators.joins import broadcast_if_small

# A passage is a contiguous part of one document, stored as a binary ``text`` that starts ``offset`` units into it.
PASSAGE_KEY = ("doc", "version", "offset")
_PASSAGE_KEY_SCHEMA = "doc bigint, version bigint, offset int"
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_SALT_BLOCK_SIZE = 4096

# Takes a batch of candidates and its units; returns whether the window at each unit also occurs earlier in the batch.
Index = Callable[[pa.RecordBatch, Bytes | Words], np.ndarray]


@dataclass(frozen=True)
class ScreeningConfig:
    """Window and anchor sizes for one round. A group holds at most about ``max_copies`` occurrences of an anchor."""

    units: type[Bytes] | type[Words]
    window: int
    anchor: int
    max_copies: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window or self.max_copies < 4:
            raise ValueError(
                "An anchor must fit into a window, and a group must hold at least 4 copies"
            )


def documents_to_passages(docs: DataFrame) -> DataFrame:
    """Convert each document to a single passage."""
    keys = [key.alias(name) for name, key in document_key().items()]
    # Avoid a literal: Spark prunes constants from join keys but not grouping keys, and would shuffle the texts twice.
    offset = when(col("text").isNotNull(), 0)
    return docs.select(
        *keys, offset.alias("offset"), col("text").cast("binary").alias("text")
    )


def find_anchored_runs(
    passages: DataFrame, screen: ScreeningConfig, prefix_lengths: Sequence[int] = ()
) -> DataFrame:
    """Find each passage's runs of consecutive windows, ``[start, stop)``, that share an ``anchor``.

    ``at`` is the anchor's first position, and ``recurs`` is true if it occurs again within the run, as in periodic
    text. For each n in ``prefix_lengths``, ``prefix_n`` is a hash of the anchor's first n words.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 17):
            units = screen.units(batch["text"])
            if units.offsets[-1] >= screen.window:
                rows, columns = _find_batch_runs(units, screen, prefix_lengths)
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(rows) for name in PASSAGE_KEY},
                        **columns,
                    }
                )

    schema = [
        _PASSAGE_KEY_SCHEMA,
        "start int, stop int, at int, anchor bigint, recurs boolean",
    ]
    return passages.mapInArrow(
        find_runs,
        ", ".join(schema + [f"prefix_{length} int" for length in prefix_lengths]),
    )


def _find_batch_runs(
    units: Bytes | Words, screen: ScreeningConfig, prefix_lengths: Sequence[int]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    parts = units.gram_parts(screen.anchor)
    minimizers = (parts[0] * GOLDEN_RATIO + parts[-1]) * GOLDEN_RATIO & ~_LOW_32_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    grams_per_window = screen.window - screen.anchor + 1
    covered = 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    rows, starts, stops = _find_equal_value_runs(
        minimizers, units.offsets, screen.window
    )
    anchor_starts = (minimizers[starts] & _LOW_32_MASK).view(np.int64)
    hashes = list(
        accumulate(
            parts,
            lambda acc, part: mix64(acc + part[anchor_starts]),
            initial=GOLDEN_RATIO,
        )
    )
    is_run_start = change_mask(rows) | change_mask(hashes[-1])
    is_run_end, rows = np.roll(is_run_start, -1), rows[is_run_start]
    positions = {
        "start": starts[is_run_start],
        "stop": stops[is_run_end],
        "at": anchor_starts[is_run_start],
    }
    return rows, {
        **{
            name: (position - units.offsets[rows]).astype(np.int32)
            for name, position in positions.items()
        },
        "anchor": hashes[-1][is_run_start].view(np.int64),
        "recurs": ~is_run_end[is_run_start],
        **{
            f"prefix_{length}": hashes[length][is_run_start].astype(np.int32)
            for length in prefix_lengths
        },
    }


def _find_equal_value_runs(
    values: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of each run of equal-valued windows within a single text."""
    is_run_start = change_mask(values)
    is_run_start[offsets[offsets < len(values)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(values)), offsets[rows + 1] - window + 1
    )
    has_full_window = starts < stops
    return rows[has_full_window], starts[has_full_window], stops[has_full_window]


def find_shared_anchors(
    runs: DataFrame, screen: ScreeningConfig, *aggregates: Column
) -> DataFrame:
    """Find anchors that occur more than once, with their run count (``copies``) and ``salts`` (a power of two)."""
    counts = runs.groupBy("anchor").agg(
        count("*").alias("copies"), bool_or("recurs").alias("recurs"), *aggregates
    )
    salt_bits = greatest(ceil(log2(col("copies") / screen.max_copies)), lit(0))
    return counts.where("copies > 1 OR recurs").withColumn(
        "salts", F.pow(2, salt_bits).cast("bigint")
    )


class Runs(NamedTuple):
    """Runs of windows in the passages at ``rows`` of a batch. ``is_partial`` marks runs whose anchor is salted."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    at: np.ndarray
    groups: np.ndarray
    is_partial: np.ndarray

    def cut(
        self, batch: pa.RecordBatch, units: Bytes | Words, window: int
    ) -> dict[str, pa.Array | np.ndarray]:
        """Extract one candidate passage per run, as a dict of columns."""
        row_offsets = units.offsets[self.rows]
        texts = units.cut(
            row_offsets + self.starts, row_offsets + self.stops + window - 1
        )
        keys = _shift_passage_keys(batch, self.rows, self.starts)
        return {
            **keys,
            "text": texts,
            "group": self.groups,
            "is_partial": self.is_partial,
        }


def build_candidate_passages(
    passages: DataFrame,
    runs: DataFrame,
    routes: DataFrame,
    extract: Callable[[pa.RecordBatch, Runs], pa.RecordBatch],
    *extra_fields: str,
) -> DataFrame:
    """Build passages with ``extract`` from the runs whose ``anchor`` has a ``group`` and ``salts`` in ``routes``."""
    salt = pmod(
        xxhash64(*PASSAGE_KEY, floor(col("start") / _SALT_BLOCK_SIZE)), col("salts")
    )
    group = xxhash64("group", "salts", salt).alias("group")
    is_partial = (col("salts") > 1).alias("is_partial")
    routed_runs = runs.join(
        materialise_to_parquet(routes.select("anchor", "group", "salts")), "anchor"
    )
    sorted_runs = sort_array(
        collect_set(struct("start", "stop", "at", group, is_partial))
    )
    runs_by_passage = materialise_to_parquet(
        routed_runs.groupBy(*PASSAGE_KEY).agg(sorted_runs.alias("runs"))
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy()
            )
            yield extract(
                batch, Runs(rows, *map(np.asarray, batch["runs"].flatten().flatten()))
            )

    schema = ", ".join(
        [
            _PASSAGE_KEY_SCHEMA,
            "text binary, group bigint, is_partial boolean",
            *extra_fields,
        ]
    )
    # Salting cannot separate rows with the same id and text, so deduplicate them before the shuffle.
    return (
        passages.dropDuplicates(list(PASSAGE_KEY))
        .join(runs_by_passage, list(PASSAGE_KEY))
        .mapInArrow(extract_candidates, schema)
    )


def _shift_passage_keys(
    batch: pa.RecordBatch, rows: np.ndarray, shifts: np.ndarray
) -> dict[str, pa.Array]:
    offsets = pa.array(batch["offset"].to_numpy()[rows] + shifts, pa.int32())
    return {
        "doc": batch["doc"].take(rows),
        "version": batch["version"].take(rows),
        "offset": offsets,
    }


def corpus_positions(batch: pa.RecordBatch) -> np.ndarray:
    """Return a corpus-order sort key for each passage's first unit; add n for the unit n positions later."""
    docs = batch["doc"].to_numpy()
    versions = batch["version"].to_numpy()
    order = np.lexsort((versions, docs))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(change_mask(docs[order]) | change_mask(versions[order]))
    return (ranks << 32) + batch["offset"].to_numpy()


def is_repeat_occurrence(class_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position comes after the first in its class. Class ids are small non-negative integers."""
    first_positions = np.full(class_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_positions, class_ids, positions)
    return positions > first_positions[class_ids]


def judge(
    grouped: DataFrame, screen: ScreeningConfig, index: Index, block_bytes: int
) -> DataFrame:
    """Detect repeats by indexing candidates in blocks of about ``block_bytes``, without splitting groups.

    Returns spans of ``length`` units. Spans covered by repeated windows have a null ``text``. Unresolved spans, whose
    windows are the first in their group but may also occur in another, are returned as passages.
    """

    def classify_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, block_bytes):
            units = screen.units(block["text"])
            is_repeat = index(block, units)
            rows, starts, stops = _find_equal_value_runs(
                is_repeat, units.offsets, screen.window
            )
            should_emit = is_repeat[starts] | np.asarray(block["is_partial"])[rows]
            rows = rows[should_emit]
            starts = starts[should_emit]
            stops = stops[should_emit] + screen.window - 1
            yield pa.record_batch(
                {
                    **_shift_passage_keys(block, rows, starts - units.offsets[rows]),
                    "length": pa.array(stops - starts, pa.int32()),
                    "text": pc.if_else(
                        is_repeat[starts], None, units.cut(starts, stops)
                    ),
                }
            )

    partitioned = grouped.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(
        classify_spans, f"{_PASSAGE_KEY_SCHEMA}, length int, text binary"
    )


def removed_spans(
    passages: DataFrame,
    screen: ScreeningConfig,
    search: Callable[[DataFrame, ScreeningConfig], DataFrame],
) -> DataFrame:
    """Run ``search``, which returns the output of :func:`judge`, until no unresolved passages remain.

    Returns the maximal ``spans``, as ``[start, stop)``, for each ``doc`` and ``version`` that has repeats.
    """
    spark, resolved = passages.sparkSession, []
    while True:
        results = materialise_result(spark, lambda: search(passages, screen))
        resolved.append(results.where("text IS NULL"))
        unresolved = results.where("text IS NOT NULL").select(*PASSAGE_KEY, "text")
        if unresolved.isEmpty():
            return broadcast_if_small(
                materialise_to_parquet(
                    _merge_overlapping_spans(reduce(DataFrame.union, resolved))
                )
            )
        passages, screen = unresolved.distinct(), replace(screen, anchor=screen.window)


def _merge_overlapping_spans(repeats: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc", "version").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.selectExpr(
            "doc", "version", "offset AS start", "offset + length AS stop"
        )
        .distinct()
        .withColumn("opens", col("start") > coalesce(previous_max_stop, lit(-1)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "version", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc", "version")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def spans_or_empty(lookup_row: Column) -> Column:
    """Return the spans of a :func:`removed_spans` row, or an empty array if the row is null."""
    return coalesce(
        lookup_row["spans"], array().cast("array<struct<start: int, stop: int>>")
    )


def count_covered_units(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def extract_uncovered_parts(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(1-based position, count)`` to each range of the ``length`` units not covered by ``spans``."""
    starts = array_prepend(spans["stop"], 0)
    return zip_with(
        starts,
        spans["start"],
        lambda start, stop: extract(start + 1, coalesce(stop, length) - start),
    )
