"""Score the quality of documents with a factorisation machine (Rendle, "Factorization machines", ICDM 2010).

Each feature has a weight and a latent vector, and each pair of a document's features adds the dot product of their
vectors. This interaction term is half of "square of the sum minus sum of the squares", so scoring is linear in the
number of features. The features are hashed words, binned text structure statistics, and hashed metadata.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ringlink.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from ringlink.llm.texts import Bytes, Words, split_batches, slices_by_bytes

_WORD_FEATURES = 1 << 16
_METADATA_FEATURES = 1 << 10
_BINS = 12
_BATCH_ROWS = 64
_MIN_EPOCHS = 3

# Byte classes: uppercase letters, digits, spaces and tabs, newlines, punctuation, other ASCII symbols, and non-ASCII.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
NUM_FEATURES = _WORD_FEATURES + _METADATA_FEATURES + _NUM_STATISTICS * _BINS


class SparseRows(NamedTuple):
    """A CSR matrix: row i has the ``features`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )


@dataclass
class FactorisationMachine:
    """Row f of ``parameters`` is feature f's weight, then its latent vector. ``metadata`` lists the metadata columns."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = reduce_lists(np.add, terms, rows.offsets)
        sum_of_squares = reduce_lists(
            np.add, np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.08,
        l2_penalty: float = 2e-3,
    ) -> None:
        """Minimise logistic loss with AdaGrad, applying ``l2_penalty`` per feature occurrence.

        Each epoch visits every row once in shuffled order. Runs at least three epochs and at least ``steps`` updates.
        """
        rng = np.random.default_rng(0)
        width = self.parameters.shape[1]
        squared_gradients = np.full_like(self.parameters, 0.1)
        n_batches = math.ceil(len(labels) / _BATCH_ROWS)
        epochs = (
            rng.permutation(len(labels))
            for _ in range(max(_MIN_EPOCHS, math.ceil(steps / n_batches)))
        )
        for batch_indices in (
            indices for order in epochs for indices in np.array_split(order, n_batches)
        ):
            batch = rows.take(batch_indices)
            probabilities, terms, sums = self._forward(batch)
            row_indices = parent_indices(batch.offsets)
            entry_gradients = sums[row_indices] - terms
            entry_gradients[:, 0] = 1
            entry_gradients = (
                entry_gradients
                * ((probabilities - labels[batch_indices])[row_indices] * batch.values)[
                    :, None
                ]
                + l2_penalty * terms
            )
            active_features, inverse_indices = np.unique(
                batch.features, return_inverse=True
            )
            gradients = np.stack(
                [
                    np.bincount(inverse_indices, entry_gradients[:, column])
                    for column in range(width)
                ],
                axis=1,
            )
            squared_gradients[active_features] += np.square(gradients)
            self.parameters[active_features] -= (
                learning_rate * gradients / np.sqrt(squared_gradients[active_features])
            )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    rank: int = 7,
    steps: int = 400,
) -> FactorisationMachine:
    """Train a model to predict ``labels.quality`` (0 or 1, by ``doc_id``) from the text and ``metadata`` of ``docs``.

    Trains for at least ``steps`` updates on the ``max_training_rows`` labelled documents with the lowest id hashes.
    Only their features are collected to the driver. Null ids and labels are skipped. For duplicate ids, labels are
    averaged and the text that sorts first is used. Without training data, the model scores everything 0.5.
    """
    mean_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = mean_labels.join(docs.select("doc_id").distinct(), "doc_id").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    inputs = docs.select(
        "doc_id",
        struct("text", _metadata_hashes(docs, metadata).alias("metadata")).alias(
            "input"
        ),
    )
    labelled = inputs.join(broadcast(sample.limit(max_training_rows)), "doc_id")
    examples = labelled.groupBy("doc_id", "label").agg(F.min("input").alias("input"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            offsets, *flat_arrays = document_features(batch["text"], batch["metadata"])
            features, values = (
                pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
            )
            yield batch.select(["doc_id", "label"]).append_column(
                "features", features
            ).append_column("values", values)

    schema = "doc_id bigint, label double, features array<int>, values array<float>"
    table = (
        examples.selectExpr("bigint(doc_id)", "label", "input.*")
        .mapInArrow(featurise, schema)
        .toArrow()
    )
    model = FactorisationMachine(
        np.zeros((NUM_FEATURES, 1 + rank), np.float32), tuple(metadata)
    )
    if len(table):
        table = table.sort_by("doc_id")
        flat_arrays = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        rows = SparseRows(
            lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
            *flat_arrays,
        )
        active_features = np.flatnonzero(np.bincount(rows.features))
        model.parameters[active_features, 1:] = np.random.default_rng(0).normal(
            0, 0.01, (len(active_features), rank)
        )
        model.fit(rows, table["label"].to_numpy(), steps)
    return model


def quality_score(docs: DataFrame, model: FactorisationMachine) -> Column:
    """Return a column for ``docs`` with the predicted probability that the full text is labelled 1.

    Null text is scored as empty text, and null metadata is treated as a distinct value. Rows are scored independently,
    and empty input gives empty output. Text length is limited only by task memory, at about 30 times the text's size.
    """

    @arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        chunk_scores = [
            model.probabilities(document_features(texts[chunk], metadata[chunk]))
            for chunk in slices_by_bytes(texts)
        ]
        return pa.array(np.concatenate(chunk_scores))

    return score("text", _metadata_hashes(docs, model.metadata))


def _metadata_hashes(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's name and value. Numeric values are first bucketed by sign and order of magnitude."""

    def bucket_if_numeric(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return signum(name) * rint(log2(F.abs(col(name).cast("double")) + 1))
        return col(name)

    return F.array(
        *(xxhash64(lit(name), bucket_if_numeric(name)) for name in columns)
    ).cast("array<bigint>")


def document_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse feature rows. Words take the square root of their relative frequency; other features take 1."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    row_indices = parent_indices(words.offsets)
    entry_keys = np.sort(
        row_indices * NUM_FEATURES + (hashes % _WORD_FEATURES).view(np.int64)
    )
    run_starts = np.flatnonzero(change_mask(entry_keys))
    counts = np.diff(run_starts, append=len(entry_keys))
    word_offsets = np.searchsorted(run_starts, words.offsets)

    n_words = np.diff(words.offsets)
    n_bytes = np.maximum(np.diff(words.bytes.offsets), 1)
    inv_n_words = 1 / np.maximum(n_words, 1)
    repeats_previous = ~(change_mask(hashes) | change_mask(row_indices))
    ratios = [
        *(_count_byte_classes(texts) / n_bytes[:, None]).T,
        np.diff(lengths_to_offsets(repeats_previous)[words.offsets]) * inv_n_words,
        reduce_lists(np.maximum, counts, word_offsets) * inv_n_words,
        n_words / n_bytes,
    ]
    statistics = np.stack(
        [
            *np.sqrt(ratios),
            np.diff(word_offsets) * inv_n_words,
            np.log2(n_words + 1) / 16,
        ],
        axis=1,
    )
    bins = (
        np.minimum((statistics * _BINS).astype(np.int64), _BINS - 1)
        + np.arange(_NUM_STATISTICS) * _BINS
    )
    metadata_features = (
        metadata.flatten().to_numpy().reshape(len(texts), -1) % _METADATA_FEATURES
    )
    indicator_features = _WORD_FEATURES + np.hstack(
        [metadata_features, _METADATA_FEATURES + bins]
    )

    insert_positions = np.repeat(word_offsets[1:], indicator_features.shape[1])
    features = np.insert(
        (entry_keys[run_starts] - row_indices[run_starts] * NUM_FEATURES).astype(
            np.int32
        ),
        insert_positions,
        indicator_features.ravel(),
    )
    values = np.insert(
        np.sqrt(counts * inv_n_words[row_indices[run_starts]]).astype(np.float32),
        insert_positions,
        1,
    )
    return SparseRows(
        word_offsets + np.arange(len(word_offsets)) * indicator_features.shape[1],
        features,
        values,
    )


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_index, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_index
    text_bytes = Bytes(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        parent_indices(text_bytes.offsets) * n_classes + byte_to_class[text_bytes.data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes)[:, :-1]
