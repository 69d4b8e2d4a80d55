"""Align two tokenisations of the same texts, as required for distillation between models with different vocabularies.

A is a byte-level BPE and B a SentencePiece model. The text is split at every byte offset where both have a token
boundary. The tokens between two shared boundaries form a *group*, in which every A token is *linked* with every B
token. The merge is vectorised across all documents in a batch, so the number of Python iterations depends on the
longest segment rather than the batch size.
"""

import os
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nvl,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ringlink.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from ringlink.llm.frames import (
    with_lookup_columns,
    materialise_to_parquet,
    temp_column_name,
    with_struct_fields,
)
from ringlink.llm.pieces import PieceModel
from ringlink.llm.texts import Bytes, binary_array, slices_by_bytes
from ringlink.operators.joins import skew_join

MAX_BROADCAST_PAIRS = 500_000

_ID_BITS = 21
_SLICE_BYTES = 1 << 20
_LEXICON_BYTES = 48 << 20
_LINE_WORDS = 64
_LANE_TOKENS = 250
_WIDE_GROUP = 16
_RESULT_SCHEMA = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    links array<struct<id_pair: bigint, occurrences: bigint>>"""


class Tokens(NamedTuple):
    """Flattened token ``ids`` for several texts. The ids of text i start at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.ListArray) -> "Tokens":
        return cls(
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()),
        )

    def spelling(self, surfaces: pa.Array) -> pa.Array:
        """Decode each text by concatenating the surface forms of its token ids."""
        decoded = Bytes(surfaces.take(self.ids))
        return binary_array(decoded.data, decoded.offsets[self.offsets])


class ByteLevelModel:
    """A byte-level BPE in the tokenizers JSON format, with regex pre-tokenisation and no normaliser.

    A relative ``path`` is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | os.PathLike):
        self._serialised = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        tokenizer = self.library()
        if tokenizer.normalizer or not (
            isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
        ):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if None in map(tokenizer.token_to_id, ByteLevel.alphabet()):
            raise ValueError(f"{path} lacks entries for some bytes")
        # The vocabulary stores printable Latin-1 bytes as is and maps the rest, in order, to code points from U+0100.
        printable = {ord(char) for char in ByteLevel.alphabet()}
        to_latin = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        added_tokens = {
            i: token.content.encode()
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        vocab = enumerate(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        surfaces = [
            added_tokens.get(i) or token.translate(to_latin).encode("latin-1")
            for i, token in vocab
        ]
        self.surfaces = pa.array(surfaces, pa.large_binary())

    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._serialised)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
        """Return the token ids of each word.

        The ``tokenizer`` is faster on longer inputs, so words are joined into lines wherever it will split them again.
        """
        raw = Bytes(words)
        is_line_start = ~_split_mask(raw.data)[raw.offsets]
        is_line_start[::_LINE_WORDS] = True
        lines = (
            binary_array(raw.data, raw.offsets[is_line_start])
            .view(pa.large_string())
            .to_pylist()
        )
        encoded = (
            tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(_byte_lengths(self.surfaces)[ids]), raw.offsets
            ),
            ids,
        )


def _split_mask(data: np.ndarray) -> np.ndarray:
    """Mark offsets where both tokenizers always split: the first space of a run, if adjacent to visible ASCII."""
    is_space = data == 0x20
    is_visible = data - np.uint8(0x21) <= 0x7E - 0x21
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (
        is_space[1:-1] & ~is_space[:-2] & (is_visible[:-2] | is_visible[2:])
    )
    return is_split


def align_documents(docs_df: DataFrame, a: ByteLevelModel, b: PieceModel) -> DataFrame:
    """Tokenise the full ``text`` with both models (leading space, no special tokens) and add alignment columns.

    ``groups`` lists the token ids, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds each distinct linked ``id_pair`` with
    its ``occurrences``; :func:`count_id_pairs` unpacks a pair into its ids. ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` count tokens, groups and links.

    Texts that are null, empty or fail to round-trip through either tokenizer get zero counts and an empty ``groups``.
    Invalid UTF-8 is treated as U+FFFD. Rows are processed independently of each other and of their ids, and empty input
    yields empty output. Text length is limited only by task memory; a task needs about 100 times the text's size.
    """
    if max(len(a.surfaces), len(b.surfaces)) > 1 << _ID_BITS:
        raise ValueError(f"A vocabulary may have at most {1 << _ID_BITS} ids")

    @arrow_udf(_RESULT_SCHEMA)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _Aligner(a, b)
        for texts in batches:
            for batch_slice in slices_by_bytes(texts, _SLICE_BYTES):
                yield aligner.align(texts[batch_slice])

    return with_struct_fields(docs_df, align(make_valid_utf8("text")))


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the translation table: each ``id_pair``, its ``a_id`` and ``b_id``, and how many ``documents`` contain it.

    ``is_best`` marks the most frequent pairs for each A id, including ties. Duplicate rows are counted separately.
    """
    counts_df = (
        aligned_df.select(explode("links.id_pair").alias("id_pair"))
        .groupBy("id_pair")
        .count()
    )
    id_exprs = (
        f"shiftright(id_pair, {_ID_BITS}) AS a_id",
        f"id_pair % {1 << _ID_BITS} AS b_id",
    )
    # Each A id has at most one row per B id, so window partitions are bounded by the vocabulary size.
    is_best_expr = "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
    return counts_df.selectExpr("id_pair", *id_exprs, "count AS documents").selectExpr(
        "*", is_best_expr
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with corpus-wide frequency scores. The input is materialised, so drop large columns first.

    ``count_sum`` sums the document frequency of each link's id pair, and ``n_best`` counts the links whose pair
    is marked ``is_best``; see :func:`count_id_pairs`. Both are 0 for rows without links.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. They cover every hot key and resolve
    nearly all links map-side. Only the remaining links need a shuffle join to get their counts.
    """
    row_id_col = temp_column_name()
    aligned_df = materialise_to_parquet(
        aligned_df.withColumn(row_id_col, monotonically_increasing_id()),
        dictionaries=True,
    )
    pairs_df = materialise_to_parquet(
        count_id_pairs(aligned_df).select("id_pair", "documents", "is_best")
    )
    frequent_df = pairs_df.where(
        col("documents") >= _min_broadcast_count(pairs_df, max_broadcast_pairs)
    )

    links_df = aligned_df.selectExpr(f"{row_id_col} AS row", "inline(links)").join(
        broadcast(frequent_df), "id_pair", "left"
    )
    score_exprs = {
        "n_best": "if(is_best, occurrences, 0)",
        "count_sum": "nvl(documents * occurrences, 0)",
    }
    # Pre-aggregate each row's matched links under a sentinel join key that is unique to the row and matches no pair.
    partial_df = links_df.groupBy(
        "row", expr("if(documents IS NULL, id_pair, -1 - row) AS id_pair")
    ).agg(
        expr("sum(occurrences) AS occurrences"),
        *(expr(f"sum({sql}) AS {name}") for name, sql in score_exprs.items()),
    )
    total_exprs = (
        expr(f"sum({name} + {sql}) AS {name}") for name, sql in score_exprs.items()
    )
    scores_df = (
        skew_join(partial_df, pairs_df, "id_pair", "left")
        .groupBy("row")
        .agg(*total_exprs)
    )
    result_df = with_lookup_columns(
        aligned_df,
        {"row": col(row_id_col)},
        scores_df,
        lambda matched: {name: nvl(matched[name], lit(0)) for name in score_exprs},
    )
    return result_df.drop(row_id_col, "links")


def _min_broadcast_count(pairs: DataFrame, most: int) -> int:
    """Return a power-of-two document count threshold that selects no more than ``most`` pairs."""
    histogram = sorted(
        pairs.groupBy(expr("length(bin(documents))")).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    return next(
        (
            1 << bits
            for (bits, _), total in zip(histogram, running_totals)
            if total > most
        ),
        1,
    )


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group offsets into the A tokens and the B tokens, including the final end offset.

    ``a_ends`` and ``b_ends`` are the byte offsets at which tokens end within the batch, and ``a_offsets`` indexes the
    first A token of each text. Each text is one segment of a two-pointer merge; long texts are split into several at
    shared boundaries found by probing. In each iteration, every segment advances the pointer whose token ends first.
    If both end at the same byte, it records a group boundary and advances both. Finished segments are then dropped.
    """
    a_probes = (
        np.union1d(
            a_offsets[a_offsets > 0], np.arange(_LANE_TOKENS, len(a_ends), _LANE_TOKENS)
        )
        - 1
    )
    b_probes = np.searchsorted(b_ends, a_ends[a_probes])
    is_boundary = a_ends[a_probes] == b_ends[b_probes]
    a_bounds, b_bounds = (
        np.append(0, probes[is_boundary] + 1) for probes in (a_probes, b_probes)
    )
    state = np.stack([a_bounds[:-1], b_bounds[:-1], a_bounds[1:]])

    # Maps each group's end offset in A to its end offset in B; all other entries stay 0.
    b_group_ends = np.zeros(len(a_ends) + 1, np.int64)
    while state.size:
        a_pos, b_pos, a_stop = state
        end_diff = a_ends[a_pos] - b_ends[b_pos]
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        aligned_segments = np.flatnonzero(end_diff == 0)
        b_group_ends[a_pos[aligned_segments]] = b_pos[aligned_segments]
        if (is_finished := a_pos == a_stop).any():
            state = state.compress(~is_finished, axis=1)
    a_group_offsets = np.append(0, np.flatnonzero(b_group_ends))
    return a_group_offsets, b_group_ends[a_group_offsets]


class _CachingEncoder:
    """Encodes texts word by word, reusing token ids across batches through a size-bounded cache."""

    def __init__(self, a: ByteLevelModel, b: PieceModel):
        self._a = a
        self._b = b
        self._library = a.library()
        self._known = self._entries(pa.array([b" a"], pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the A and B tokens of each space-prefixed text, or no tokens if either side fails to round-trip."""
        raw = Bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_word_start = _split_mask(raw.data)
        # Keep a trailing space attached to its word, since B cannot encode a lone space.
        is_word_start[raw.offsets - 1] = False
        is_word_start[raw.offsets] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = binary_array(raw.data, word_bounds).dictionary_encode()
        cache_rows, text_offsets = self._rows_of(words.dictionary)[
            words.indices
        ], np.searchsorted(word_bounds, raw.offsets)

        is_lossless = (
            np.diff(
                lengths_to_offsets(np.asarray(self._known["is_misspelt"])[cache_rows])[
                    text_offsets
                ]
            )
            == 0
        )
        cache_rows, text_offsets = cache_rows[
            np.repeat(is_lossless, np.diff(text_offsets))
        ], lengths_to_offsets(np.diff(text_offsets) * is_lossless)
        a, b = (Tokens.of(self._known[side].take(cache_rows)) for side in "ab")
        return Tokens(a.ids, a.offsets[text_offsets]), Tokens(
            b.ids, b.offsets[text_offsets]
        )

    def _rows_of(self, unique_words: pa.Array) -> np.ndarray:
        if self._known.nbytes > _LEXICON_BYTES:
            self._known = self._known[:1]
        word_indices = pc.index_in(self._known["word"], unique_words)
        cache_rows = np.full(len(unique_words), -1)
        cache_rows[word_indices.drop_null()] = np.flatnonzero(word_indices.is_valid())
        if len(cache_misses := np.flatnonzero(cache_rows < 0)):
            cache_rows[cache_misses] = len(self._known) + np.arange(len(cache_misses))
            self._known = pa.concat_batches(
                [self._known, self._entries(unique_words.take(cache_misses))]
            )
        return cache_rows

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        """Build cache entries. B adds its own leading space and EOS id, so strip the input's space and drop the EOS."""
        a = self._a.encode(words, self._library)
        ids, offsets = Tokens.of(
            self._b.encode(pc.utf8_slice_codeunits(words.view(pa.large_string()), 1))
        )
        b = pa.ListArray.from_arrays(
            offsets - np.arange(len(offsets)), np.delete(ids, offsets[1:] - 1)
        )
        decodings = Tokens.of(a).spelling(self._a.surfaces), Tokens.of(b).spelling(
            self._b.surfaces
        )
        is_lossy = pc.or_(*(pc.not_equal(decoded, words) for decoded in decodings))
        return pa.record_batch({"word": words, "a": a, "b": b, "is_misspelt": is_lossy})


class _Aligner:
    """Aligns batches of texts, using an encoder and lookup tables built once per task."""

    _SEPARATORS = (",", "|", ";", "")

    def __init__(self, a: ByteLevelModel, b: PieceModel):
        self._lexicon = _CachingEncoder(a, b)
        self._a_widths = _byte_lengths(a.surfaces)
        self._b_widths = _byte_lengths(b.surfaces)
        ids = range(max(len(a.surfaces), len(b.surfaces)))
        self._numerals = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in self._SEPARATORS],
            pa.large_binary(),
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        a, b = self._lexicon.encode(texts.cast(pa.string()))
        a_group_offsets, b_group_offsets = merge_in_lockstep(
            self._a_widths[a.ids].cumsum(), self._b_widths[b.ids].cumsum(), a.offsets
        )
        a_groups = Tokens(a.ids, a_group_offsets)
        b_groups = Tokens(b.ids, b_group_offsets)
        text_offsets = np.searchsorted(a_group_offsets, a.offsets)
        fields = {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(text_offsets),
            "n_links": np.diff(
                lengths_to_offsets(np.diff(a_group_offsets) * np.diff(b_group_offsets))[
                    text_offsets
                ]
            ),
            "groups": self._written(a_groups, b_groups, a.offsets + b.offsets),
            "links": _distinct_links(a_groups, b_groups, text_offsets),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def _written(self, a: Tokens, b: Tokens, text_offsets: np.ndarray) -> pa.Array:
        """Format each text's ``groups`` string by looking up every id together with its trailing separator."""
        num_separators = len(self._SEPARATORS)
        separator_index = self._SEPARATORS.index
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        lookup_indices[
            np.arange(len(a.ids)) + np.repeat(b.offsets[:-1], np.diff(a.offsets))
        ] = (a.ids * num_separators)
        lookup_indices[
            np.arange(len(b.ids)) + np.repeat(a.offsets[1:], np.diff(b.offsets))
        ] = (b.ids * num_separators)
        lookup_indices[a.offsets[1:] + b.offsets[:-1] - 1] += separator_index("|")
        lookup_indices[a.offsets[1:] + b.offsets[1:] - 1] += separator_index(";")
        lookup_indices[np.unique(text_offsets)[1:] - 1] += separator_index(
            ""
        ) - separator_index(";")
        return (
            Tokens(lookup_indices, text_offsets)
            .spelling(self._numerals)
            .view(pa.large_string())
            .cast(pa.string())
        )


def _byte_lengths(surfaces: pa.Array) -> np.ndarray:
    return pc.binary_length(surfaces).to_numpy()


def _distinct_links(a: Tokens, b: Tokens, text_offsets: np.ndarray) -> pa.ListArray:
    """Return each text's distinct linked id pairs, sorted, with their occurrence counts.

    The offsets of ``a`` and ``b`` delimit groups, and ``text_offsets`` indexes the first group of each text.
    """
    (a, a_counts), (b, b_counts) = _deduplicate_wide_groups(
        a
    ), _deduplicate_wide_groups(b)
    group_indices = parent_indices(a.offsets)
    fanout = np.diff(b.offsets)[group_indices]
    b_indices = concat_ranges(b.offsets[group_indices], fanout)
    keys = (
        np.repeat(
            (parent_indices(text_offsets)[group_indices] << _ID_BITS | a.ids)
            << _ID_BITS,
            fanout,
        )
        | b.ids[b_indices]
    )
    link_counts = np.repeat(a_counts, fanout) * b_counts[b_indices]

    sorted_keys = np.sort(keys)
    run_starts = np.flatnonzero(change_mask(sorted_keys))
    unique_keys = sorted_keys[run_starts]
    occurrences = np.diff(run_starts, append=len(keys))
    repeated_indices = np.flatnonzero(link_counts > 1)
    np.add.at(
        occurrences,
        np.searchsorted(unique_keys, keys[repeated_indices]),
        link_counts[repeated_indices] - 1,
    )
    links = pa.StructArray.from_arrays(
        [unique_keys & (1 << 2 * _ID_BITS) - 1, occurrences], ["id_pair", "occurrences"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_keys, np.arange(len(text_offsets)) << 2 * _ID_BITS),
        links,
    )


def _deduplicate_wide_groups(groups: Tokens) -> tuple[Tokens, np.ndarray]:
    """Deduplicate ids within wide groups. Return the groups and the number of tokens each entry represents.

    In long repetitive text the two tokenisations may never share a boundary. The number of links is then quadratic in
    the length, although few of them are distinct.
    """
    sizes = np.diff(groups.offsets)
    token_counts = np.ones(len(groups.ids), np.int64)
    wide_groups = np.flatnonzero(sizes > _WIDE_GROUP)
    if not len(wide_groups):
        return groups, token_counts
    token_indices = concat_ranges(groups.offsets[wide_groups], sizes[wide_groups])
    keys = (
        np.repeat(wide_groups, sizes[wide_groups]) << _ID_BITS
        | groups.ids[token_indices]
    )
    _, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    token_counts[token_indices] = 0
    token_counts[token_indices[first_indices]] = key_counts
    return (
        Tokens(
            groups.ids[token_counts > 0],
            lengths_to_offsets(token_counts > 0)[groups.offsets],
        ),
        token_counts[token_counts > 0],
    )
