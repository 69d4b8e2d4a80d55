"""Vectorised byte and word views of text batches within a task, avoiding a Python object per text."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringlink.llm.arrays import (
    GOLDEN_RATIO,
    change_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
)

SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of whole texts, about ``target_bytes`` each, so that task memory does not depend on batch size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(change_mask(starts // target_bytes)).tolist(), len(texts)]
        )
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slices_by_bytes` to its ``text`` column."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` to about ``target_bytes`` of ``column`` per batch, without splitting groups."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = np.flatnonzero(change_mask(batch["group"].to_numpy()))
        boundaries = group_starts[
            change_mask(
                lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
                    group_starts
                ]
                // target_bytes
            )
        ].tolist()
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        remainder = batch[boundaries[-1] :]
    if remainder is not None:
        yield remainder


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings between consecutive ``offsets`` in ``data``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class Bytes:
    """The UTF-8 bytes of texts, concatenated in ``data``. Text i starts at ``offsets[i]``; null is treated as empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the bytes in each ``[start, stop)`` range."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
            pa.binary(),
        )

    def gram_parts(self, length: int) -> list[np.ndarray]:
        """Return uint64 arrays whose i-th entries together represent the n-gram of ``length`` bytes starting at i."""
        width = min(length, 8)
        packed = _sliding_uint64_view(self.data) & _LOW_BYTE_MASKS[width]
        num_grams = max(len(packed) - length + 1, 0)
        return [
            packed[offset : offset + num_grams]
            for offset in (*range(0, length - width, width), length - width)
        ]


class Words:
    """The words of texts, split on ASCII whitespace. Text i starts at word index ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        self.bytes = Bytes(texts)
        data = self.bytes.data
        self._in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.bytes.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bytes.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, stable across tasks."""
        packed = _sliding_uint64_view(self.bytes.data)

        def hash_chunks(chunk_starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            remaining = stops - chunk_starts
            return mix64(
                mix64(packed[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_RATIO
            )

        hashes = hash_chunks(self.starts, self.stops)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        starts = self.starts[long_words]
        stops = self.stops[long_words]
        num_tail_chunks = (stops - starts - 1) // 8
        tail_hashes = hash_chunks(
            np.repeat(starts, num_tail_chunks) + 8 * concat_ranges(1, num_tail_chunks),
            np.repeat(stops, num_tail_chunks),
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + reduce_lists(np.add, tail_hashes, lengths_to_offsets(num_tail_chunks))
        )
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``length`` bytes of each word. ``length`` must be at most eight."""
        packed = _sliding_uint64_view(self.bytes.data)[self.starts]
        return mix64(
            ~(packed & _LOW_BYTE_MASKS[np.minimum(self.stops - self.starts, length)])
        )

    @cached_property
    def _array(self) -> pa.Array:
        """The words as an Arrow binary array."""
        return binary_array(
            self.bytes.data[self._in_word], lengths_to_offsets(self.stops - self.starts)
        )

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``keep_mask``."""
        words, offsets = self._array, self.offsets
        if keep_mask is not None:
            words = words.filter(keep_mask)
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words),
            pa.scalar(b" ", pa.large_binary()),
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as small integers. Codes are comparable only within this batch."""
        return self._array.dictionary_encode().indices.to_numpy()

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the bytes spanned by each ``[start, stop)`` range of words."""
        return self.bytes.cut(self.starts[starts], self.stops[stops - 1])

    def gram_parts(self, length: int) -> list[np.ndarray]:
        """Return uint64 arrays whose i-th entries together represent the n-gram of ``length`` words starting at i."""
        hashes = self.hashes()
        num_grams = max(len(hashes) - length + 1, 0)
        return [hashes[offset : offset + num_grams] for offset in range(length)]
