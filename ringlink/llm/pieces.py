"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) vocabulary.

Each word is first split into characters. Adjacent pairs that form a piece are merge candidates, prioritised by score
and then leftmost position. The best pair is merged and the resulting new pairs are added, until no candidates remain.
No piece has a space after a non-space character, so words can be encoded independently, and each distinct word is
encoded only once per batch.
"""

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from ringlink.llm.arrays import lengths_to_offsets, concat_ranges
from ringlink.llm.frames import temp_column_name
from ringlink.llm.texts import Bytes, binary_array, slices_by_bytes

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SLICE_BYTES = 3 << 20
_DECODE_BATCH_SIZE = 512
_SHORT_WORD_LENGTH = 48
_NO_MERGE_RANK = np.iinfo(np.int32).max


class PieceMismatchError(RuntimeError):
    """Raised when an encoded or decoded result differs from that of the sentencepiece library."""


class PieceModel:
    """A BPE model with no text normalisation, a dummy prefix space, and byte fallback for unknown characters.

    A relative ``path`` is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | os.PathLike):
        self._serialised = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        processor = self.library()
        ids = list(range(processor.get_piece_size()))
        self.end_id = processor.eos_id()
        self._is_control = np.array(processor.is_control(ids))
        self._is_byte = np.array(processor.is_byte(ids))
        self._byte_ids = np.flatnonzero(self._is_byte)
        is_text = ~(
            self._is_control | self._is_byte | np.array(processor.is_unknown(ids))
        )
        pieces = {
            processor.id_to_piece(n).replace(_SPACE_MARK, " "): n
            for n in ids
            if is_text[n]
        }

        probe = " Ａﬁ  \t"
        if (
            processor.normalize(probe).replace(_SPACE_MARK, " ") != f" {probe}"
            or len(self._byte_ids) != 256
        ):
            raise ValueError(f"{path} normalises its input or lacks byte pieces")
        if any(processor.is_unused(ids)) or any(
            " " in piece.lstrip(" ") for piece in pieces
        ):
            raise ValueError(f"{path} has pieces that are unused or span words")

        surfaces = {n: piece.encode() for piece, n in pieces.items()}
        surfaces |= {n: bytes([byte]) for byte, n in enumerate(self._byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array([surfaces.get(n, b"") for n in ids], pa.large_binary())
        self._has_space = is_text & np.asarray(pc.starts_with(self.surfaces, " "))

        # A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
        self._characters = {
            ord(piece): n for piece, n in pieces.items() if len(piece) == 1
        }
        symbols = {
            character: len(ids) + ord(character) for character in "".join(pieces)
        } | pieces
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: n
            for piece, n in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[1]
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), -1], np.int32)
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)

    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised, num_threads=1)

    def encode(
        self, texts: pa.Array, processor: SentencePieceProcessor | None = None
    ) -> pa.ListArray:
        """Encode each text as token ids plus EOS. Validate all words and the first text against ``processor``, if given."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = Bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(unescaped, ""), "", " "), unescaped, ""
            )
        )
        is_space = prefixed.data == 0x20
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[prefixed.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = binary_array(prefixed.data, bounds).dictionary_encode()
        distinct_words = words.dictionary.view(pa.large_string())
        word_token_ids = self._encode_words(distinct_words)

        word_offsets = np.searchsorted(bounds, prefixed.offsets)
        indices_with_eos = np.insert(
            words.indices.to_numpy(), word_offsets[1:], len(distinct_words)
        )
        id_lists = pa.concat_arrays(
            [word_token_ids, pa.array([[self.end_id]], word_token_ids.type)]
        ).take(indices_with_eos)
        ids = pa.ListArray.from_arrays(
            id_lists.offsets.take(word_offsets + np.arange(len(word_offsets))),
            id_lists.values,
        )
        if processor is not None:
            _check_words(distinct_words, word_token_ids, processor)
            if ids[0].as_py() != processor.encode(texts[0].as_py() or "", add_eos=True):
                raise PieceMismatchError("A text is not encoded as its words are")
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            Bytes(words).data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_indices, alphabet = pd.factorize(code_points)
        vocab_size = len(self.surfaces)
        symbols = np.array(
            [self._characters.get(cp, vocab_size + cp) for cp in alphabet.tolist()],
            np.int32,
        )[char_indices]
        lengths = pc.utf8_length(words).to_numpy().copy()
        starts = lengths_to_offsets(lengths)[:-1]
        long_words = np.flatnonzero(lengths > _SHORT_WORD_LENGTH)
        self._merge_short(symbols, starts, lengths)
        merges = (
            dict(zip(self._pairs.tolist(), self._merged.tolist()))
            if len(long_words)
            else {}
        )
        for word in long_words:
            merged = self._merge_long(
                symbols[starts[word] : starts[word] + lengths[word]].tolist(), merges
            )
            symbols[starts[word] : starts[word] + len(merged)], lengths[word] = (
                merged,
                len(merged),
            )
        return self._spell_unknown(
            symbols[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorised BPE merges to all short words, in place.

        Words with the same symbol count form the rows of a matrix. Each merge moves a word to the next narrower matrix.
        """
        max_width = min(lengths.max(initial=1), _SHORT_WORD_LENGTH)
        words_by_width = {
            width: np.flatnonzero(lengths == width) for width in range(max_width, 0, -1)
        }
        words, rows, candidates = np.empty(0, np.int64), *np.empty(
            (2, 0, max_width), np.int32
        )
        for width, new_words in words_by_width.items():
            new_rows = symbols[starts[new_words, None] + np.arange(width)]
            new_candidates = np.full_like(new_rows, -1)
            new_candidates[:, :-1] = self._piece_of(new_rows[:, :-1], new_rows[:, 1:])
            words, rows = np.concatenate([words, new_words]), np.concatenate(
                [rows, new_rows]
            )
            candidates = np.concatenate([candidates, new_candidates])

            best = self._ranks[candidates].argmin(axis=1)
            pieces = candidates[np.arange(len(words)), best]
            can_merge = pieces >= 0
            (
                symbols[starts[words[~can_merge], None] + np.arange(width)],
                lengths[words[~can_merge]],
            ) = (rows[~can_merge], width)

            keep_mask = can_merge[:, None] & (np.arange(width) != best[:, None] + 1)
            words, best, pieces = words[can_merge], best[can_merge], pieces[can_merge]
            rows, candidates = (
                matrix[keep_mask].reshape(len(words), width - 1)
                for matrix in (rows, candidates)
            )
            (
                rows[np.arange(len(words)), best],
                candidates[np.arange(len(words)), best],
            ) = (pieces, -1)
            for left in (best - 1, best):
                row = np.flatnonzero((left >= 0) & (left < width - 2))
                candidates[row, left[row]] = self._piece_of(
                    rows[row, left[row]], rows[row, left[row] + 1]
                )

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_long(self, symbols: list[int], merges: dict[int, int]) -> list[int]:
        """Apply BPE merges to one long word using a heap, since scanning all candidates per merge would be quadratic."""
        end, tombstone = len(symbols), -1
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def lookup_merge(left: int) -> int | None:
            return (
                merges.get(symbols[left] << 32 | symbols[next_pos[left]])
                if left >= 0 and next_pos[left] < end
                else None
            )

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (int(self._ranks[piece]), left, piece))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece:
                symbols[left], symbols[next_pos[left]] = piece, tombstone
                next_pos[left] = next_pos[next_pos[left]]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != tombstone]

    def _spell_unknown(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        unknown = np.flatnonzero(symbols >= len(self.surfaces))
        utf8_chars = [
            chr(cp).encode() for cp in (symbols[unknown] - len(self.surfaces)).tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[unknown] = [len(utf8_char) for utf8_char in utf8_chars]
        ids = np.repeat(symbols, widths)
        id_offsets = lengths_to_offsets(widths)
        ids[concat_ranges(id_offsets[unknown], widths[unknown])] = self._byte_ids[
            np.frombuffer(b"".join(utf8_chars), np.uint8)
        ]
        return pa.ListArray.from_arrays(id_offsets[offsets], ids)

    def decode(
        self, ids: pa.ListArray, processor: SentencePieceProcessor | None = None
    ) -> pa.Array:
        """Decode each list of token ids to text. Validate the first text against ``processor``, if given."""
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if (
            flat_ids.null_count
            or len(flat_ids)
            and not 0
            <= pc.min(flat_ids).as_py()
            <= pc.max(flat_ids).as_py()
            < len(self.surfaces)
        ):
            raise ValueError("An id is null or not in the vocabulary")
        flat_ids = flat_ids.to_numpy()
        surfaces = Bytes(self.surfaces.take(flat_ids))
        bounds = surfaces.offsets[offsets]
        starts = bounds[:-1][np.diff(bounds) > 0]
        prefix_spaces = starts[
            self._has_space[
                flat_ids[np.searchsorted(surfaces.offsets, starts, "right") - 1]
            ]
        ]
        texts = binary_array(
            np.delete(surfaces.data, prefix_spaces),
            bounds - np.searchsorted(prefix_spaces, bounds),
        )
        try:
            has_byte_after_control = (
                self._is_control[flat_ids[:-1]] & self._is_byte[flat_ids[1:]]
            ).any()
            texts = (
                self._decode_broken(ids)
                if has_byte_after_control
                else texts.cast(pa.string())
            )
        except pa.ArrowInvalid:
            texts = self._decode_broken(ids)
        if processor is not None and texts[0].as_py() != processor.decode(
            ids[0].as_py() or [self.end_id]
        ):
            raise PieceMismatchError("A text is decoded differently")
        return texts

    def _decode_broken(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids that may contain invalid UTF-8, such as model output, replacing each invalid byte with U+FFFD."""

        def decode_row(row: list[int]) -> str:
            runs = (
                self.surfaces.take(list(run)).to_pylist()
                for _, run in groupby(row, self._is_byte.__getitem__)
            )
            text = "".join(
                b"".join(run).decode(errors="surrogateescape") for run in runs
            )
            prefix_length = next(
                (int(self._has_space[n]) for n in row if not self._is_control[n]), 0
            )
            return re.sub(
                "[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text[prefix_length:]
            )

        return pa.array([decode_row(row or []) for row in ids.to_pylist()], pa.string())


def _check_words(
    words: pa.Array, ids: pa.ListArray, processor: SentencePieceProcessor
) -> None:
    """Validate the token ids of ``words`` against the sentencepiece library.

    The library adds the leading space itself, but not to empty input, so a word that is a single space is skipped.
    """
    is_checkable = pc.not_equal(words, " ")
    expected = processor.encode(
        pc.utf8_slice_codeunits(words.filter(is_checkable), 1).to_pylist()
    )
    if not np.array_equal(
        np.fromiter(chain.from_iterable(expected), np.int32),
        ids.filter(is_checkable).flatten(),
    ):
        raise PieceMismatchError(
            "A word is encoded differently; is the model of the BPE type?"
        )


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    round_trip: bool = False,
    validate: bool = True,
) -> DataFrame:
    """Add ``token_ids``, the fully encoded ``text`` plus EOS. With ``round_trip``, also add the ``decoded`` text.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows are processed independently. With
    ``validate``, a batch whose result differs from the sentencepiece library's raises :class:`PieceMismatchError`.
    """
    output_fields = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_fields.items())
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.library() if validate else None
        for texts in batches:
            for batch_slice in slices_by_bytes(texts, _SLICE_BYTES):
                ids = model.encode(texts[batch_slice], processor)
                yield pa.StructArray.from_arrays(
                    [ids, model.decode(ids, processor)] if round_trip else [ids],
                    [*output_fields],
                )

    result_col = temp_column_name()
    encoded_df = docs.withColumn(result_col, encode(make_valid_utf8("text")))
    return encoded_df.withColumns(
        {name: col(result_col)[name] for name in output_fields}
    ).drop(result_col)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null or empty lists give empty text; out-of-vocabulary ids raise an error."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield model.decode(ids[start : start + _DECODE_BATCH_SIZE])

    return encoded_df.withColumn("decoded", decode("token_ids"))
