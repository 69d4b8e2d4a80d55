"""Score toxicity with a convolutional network (Kim, "Convolutional neural networks for sentence classification", 2014).

Each word vector is the sum of two embeddings, looked up by the hashes of the word and of its stem. Filters of several
widths are applied to the full text, followed by global max pooling so that a single insult is not diluted in a long
document. A logistic layer turns the pooled activations into the score. Scoring does not use the language; thresholds
are calibrated per language afterwards.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    nvl,
    pmod,
    xxhash64,
)

from ringlink.llm.frames import with_lookup_columns, materialise_to_parquet
from ringlink.llm.texts import Bytes, Words, binary_array, slices_by_bytes
from ringlink.operators.joins import broadcast_if_small
from ringlink.sources.literals import literal_table

DEFAULT_THRESHOLD = 0.5

_STEM_BYTES = 6
_HASHES_PER_WORD = 2
_WINDOWS_AT_ONCE = 1 << 14
_BATCH_ROWS = 32
_CALIBRATION_FOLDS = 8
_THRESHOLD_STEPS = 200

# Maps every non-alphanumeric ASCII byte to a space.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)

# (pattern, replacement) pairs for non-ASCII text: remove invisible characters; treat each pictograph and each character
# of a script written without spaces as a separate word; replace other punctuation and whitespace with a space.
_NORMALISATION_RULES = (
    (r"[\p{Cf}\x{FE00}-\x{FE0F}]+", ""),
    (
        r"[\p{So}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*",
        r" \0 ",
    ),
    (r"[^\x00-\x7F\p{L}\p{M}\p{N}\p{So}]+", " "),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and size limits for the training sample."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    dimensions: int = 12
    epochs: int = 4
    """Number of passes over the sample. Increased for small samples to reach ``min_updates``."""
    min_updates: int = 200
    min_documents: int = 4
    """Minimum document frequency in the sample for a hash to get an embedding; rarer hashes would only overfit."""
    max_rows: int = 8_000
    """Maximum labelled documents in the sample, split evenly between the classes because toxic documents are rare."""
    max_words: int = 8_000_000
    """Maximum words in the sample, to bound memory use. The longest documents are dropped first; none is truncated."""


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def word_hashes(texts: pa.Array) -> pa.ListArray:
    """Return the interleaved 31-bit word and stem hashes of each text, in word order.

    Hashes ignore case, surrounding punctuation, invisible characters and compatibility variants (NFKC) such as
    full-width or bold letters. In scripts without spaces each character is treated as a word, leaving the wider
    filters to detect multi-character words.
    """
    texts = pa.array(
        [unicodedata.normalize("NFKC", text or "") for text in texts.to_pylist()],
        pa.large_string(),
    )
    for pattern, replacement in _NORMALISATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    lowercased = Bytes(pc.utf8_lower(texts))
    words = Words(
        binary_array(_PUNCTUATION_TO_SPACE[lowercased.data], lowercased.offsets)
    )
    hashes = np.stack([words.hashes(), words.stem_hashes(_STEM_BYTES)], axis=1) >> 33
    return pa.ListArray.from_arrays(
        words.offsets * _HASHES_PER_WORD, hashes.astype(np.int32).ravel()
    )


class TextConvolution:
    """A text CNN. Each hash in ``vocab`` has a row in ``embeddings``; unknown hashes map to the last, all-zero row.

    ``filters`` has shape (filter, window position, embedding dimension). Narrower filters are zero-padded on the right.
    """

    def __init__(
        self, vocab: np.ndarray, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
    ):
        rng = np.random.default_rng(0)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.known = pd.Index(vocab)
        self.trained_on: list[int] = []
        self._in_use = (np.arange(widths.max()) < widths[:, None])[..., None]
        self.embeddings = rng.normal(
            0, 0.05, (len(vocab) + 1, config.dimensions)
        ).astype(np.float32)
        self.embeddings[-1] = 0
        shape = (*self._in_use.shape[:2], config.dimensions)
        self.filters = (rng.normal(0, 0.3, shape) * self._in_use).astype(np.float32)
        self.filter_biases, self.weights = np.zeros((2, len(widths)), np.float32)
        self.bias = np.zeros(1, np.float32)

    def rows_of(self, hashes: pa.ListArray) -> list[np.ndarray]:
        """Map the output of :func:`word_hashes` to ``embeddings`` row indices, one (word, stem) array per text."""
        rows = (
            self.known.get_indexer(hashes.flatten().to_numpy())
            .astype(np.int32)
            .reshape(-1, _HASHES_PER_WORD)
        )
        return np.split(
            rows,
            np.cumsum(pc.list_value_length(hashes).to_numpy())[:-1] // _HASHES_PER_WORD,
        )

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        return self._output(np.stack([self._pool(words)[0] for words in texts]))[0]

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation and the window that produced it. Both text ends are zero-padded."""
        num_filters, width, _ = self.filters.shape
        padding = np.full((width, _HASHES_PER_WORD), -1, np.int32)
        padded = np.concatenate([padding, words, padding])
        filter_indices = np.arange(num_filters)
        max_activations = np.full(num_filters, -np.inf)
        max_positions = np.zeros(num_filters, np.int64)
        for start in range(0, len(padded) - width + 1, _WINDOWS_AT_ONCE):
            chunk = padded[start : start + _WINDOWS_AT_ONCE + width - 1]
            vectors = reduce(
                np.add, (self.embeddings.take(rows, axis=0) for rows in chunk.T)
            )
            windows = np.hstack(
                [
                    vectors[offset : len(chunk) - width + 1 + offset]
                    for offset in range(width)
                ]
            )
            activations = self.filters.reshape(num_filters, -1) @ windows.T
            chunk_argmax = activations.argmax(axis=1)
            max_positions = np.where(
                activations[filter_indices, chunk_argmax] > max_activations,
                start + chunk_argmax,
                max_positions,
            )
            max_activations = np.maximum(
                max_activations, activations[filter_indices, chunk_argmax]
            )
        return max_activations, padded[max_positions[:, None] + np.arange(width)]

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        return (
            1 + np.tanh(((hidden * self.weights).sum(axis=1) + self.bias) / 2)
        ) / 2, hidden

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the embedding rows used and the gradients of the summed logistic loss, keyed by parameter name.

        The ``embeddings`` gradient is sparse and covers only the returned rows.
        """
        pooled, windows = map(np.stack, zip(*map(self._pool, texts)))
        probabilities, hidden = self._output(pooled)
        errors = probabilities - labels
        pooled_grads = errors[:, None] * self.weights * (hidden > 0)
        used_rows, inverse_indices = np.unique(windows, return_inverse=True)
        word_grads = (pooled_grads[..., None, None] * self.filters).reshape(
            -1, self.filters.shape[2]
        )
        embedding_grads = [
            np.bincount(inverse_indices.ravel(), np.repeat(grads, _HASHES_PER_WORD))
            for grads in word_grads.T
        ]
        return used_rows, {
            "embeddings": np.stack(embedding_grads, axis=1) * (used_rows >= 0)[:, None],
            "filters": np.einsum(
                "tf,tfpd->fpd", pooled_grads, self.embeddings[windows].sum(axis=3)
            )
            * self._in_use,
            "filter_biases": pooled_grads.sum(axis=0),
            "weights": errors @ hidden,
            "bias": errors.sum(keepdims=True),
        }

    def fit(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int,
        learning_rate: float = 0.05,
    ) -> None:
        """Minimise the logistic loss with mini-batch AdaGrad, using every text once per epoch."""
        self._seed_embeddings(texts, labels)
        rng = np.random.default_rng(0)
        squared_grad_sums: dict[str, np.ndarray] = {}
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(texts)), -(-len(texts) // _BATCH_ROWS)
            ):
                used_rows, gradients = self.gradients(
                    [texts[i] for i in batch], labels[batch]
                )
                for name, gradient in gradients.items():
                    parameter = getattr(self, name)
                    rows = used_rows if name == "embeddings" else slice(None)
                    if name not in squared_grad_sums:
                        squared_grad_sums[name] = np.ones_like(parameter)
                    squared_grad_sums[name][rows] += np.square(gradient)
                    parameter[rows] -= (
                        learning_rate
                        * gradient
                        / np.sqrt(squared_grad_sums[name][rows])
                    )

    def _seed_embeddings(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Initialise the first embedding dimension from each hash's association with toxic texts.

        Max pooling backpropagates only to the top windows, which would seldom contain a rare insult under random
        initialisation. The association is the amount by which the Wilson lower bound on the toxic rate of texts
        containing the hash exceeds the base rate over all hashes.
        """
        rows_per_text = [np.unique(words[words >= 0]) for words in texts]
        rows = np.concatenate(rows_per_text)
        row_labels = np.repeat(labels, list(map(len, rows_per_text)))
        if not len(rows):
            return
        n_docs = np.bincount(rows)
        n_toxic = np.bincount(rows, row_labels)
        z = 3.0
        lower_bound = (
            n_toxic
            + z * z / 2
            - z * np.sqrt(n_toxic * (n_docs - n_toxic) / n_docs + z * z / 4)
        ) / (n_docs + z * z)
        self.embeddings[:-1, 0] = 4 * np.maximum(lower_bound - row_labels.mean(), 0)


def train_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> TextConvolution:
    """Train a model to predict ``labels.toxic`` (0 or 1, joined on ``doc_id``) from the text alone.

    Documents are sampled by id hash, within the limits in ``config``, and their word hashes are collected to the driver
    instead of their text. One id in eight is held out for threshold calibration. Null ids and labels are skipped, an id
    is toxic if any of its labels is, and duplicate ids use their lexicographically smallest text. Without training
    data, the model scores everything 0.5.
    """
    candidates_df = _deduplicate_labels(labels).where(
        pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) > 0
    )
    candidates_df = candidates_df.join(
        docs_df.select("doc_id").distinct(), "doc_id"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels_df = reduce(
        DataFrame.union,
        (
            candidates_df.where(f"toxic = {label}").limit(config.max_rows // 2)
            for label in (0, 1)
        ),
    )
    grouped_examples = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
    )

    @arrow_udf("array<int>")
    def hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            word_hashes(texts[batch_slice])
            for texts in batches
            for batch_slice in slices_by_bytes(texts)
        )

    deduplicated_df = grouped_examples.agg(make_valid_utf8(F.min("text")).alias("text"))
    sample_df = materialise_to_parquet(
        deduplicated_df.select("doc_id", "toxic", hash_words("text").alias("hashes"))
    )
    word_count_rows = sample_df.selectExpr(
        f"size(hashes) div {_HASHES_PER_WORD}", "doc_id"
    ).collect()
    word_counts, doc_ids = np.array(sorted(word_count_rows), np.int64).reshape(-1, 2).T
    excluded_ids = doc_ids[np.cumsum(word_counts) > config.max_words].tolist()
    train_table = (
        sample_df.where(~col("doc_id").isin(excluded_ids)).toArrow().sort_by("doc_id")
    )
    model = fit_network(
        train_table["hashes"].combine_chunks(), train_table["toxic"].to_numpy(), config
    )
    model.trained_on = train_table["doc_id"].to_pylist()
    return model


def fit_network(
    hashes: pa.ListArray,
    labels: np.ndarray,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> TextConvolution:
    """Build the vocabulary and fit a network that predicts ``labels`` from the output of :func:`word_hashes`."""
    if not len(labels):
        return TextConvolution(np.empty(0, np.int32), config)
    unique_hashes, doc_counts = np.unique(
        np.concatenate([pc.unique(text.values) for text in hashes]), return_counts=True
    )
    model = TextConvolution(unique_hashes[doc_counts >= config.min_documents], config)
    epochs = max(config.epochs, config.min_updates // -(-len(labels) // _BATCH_ROWS))
    model.fit(model.rows_of(hashes), labels, epochs)
    return model


def toxicity_score(model: TextConvolution) -> Column:
    """Return a column that scores the full ``text`` from 0 to 1, where higher means more likely toxic.

    Null text is scored as an empty string, and rows are scored independently. Text length is limited only by task
    memory; a task needs about 20 times the text's size.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices_by_bytes(texts):
                yield pa.array(
                    model.probabilities(model.rows_of(word_hashes(texts[batch_slice])))
                )

    return score(make_valid_utf8("text"))


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    model: TextConvolution,
    min_examples: int = 10,
) -> DataFrame:
    """Return, per ``lang``, the ``threshold`` on ``score`` that maximises ``f1`` and the number of ``examples`` used.

    Calibration uses all labelled rows outside the training sample. Thresholds are searched in steps of 0.005, with ties
    broken by proximity to the default. Null languages and those with fewer than ``min_examples`` of either class are
    omitted. Examples are pre-aggregated by score bucket, so a dominant language does not become a hot key.
    """
    train_ids_df = literal_table(
        scored_df.sparkSession, zip(model.trained_on), "doc_id bigint"
    )
    holdout_df = _deduplicate_labels(labels).join(
        broadcast(train_ids_df), "doc_id", "left_anti"
    )
    bucketed_df = scored_df.where("lang IS NOT NULL").selectExpr(
        "doc_id", "lang", f"floor(score * {_THRESHOLD_STEPS}) AS step"
    )
    counts_df = (
        bucketed_df.join(holdout_df, "doc_id").groupBy("lang", "step", "toxic").count()
    )
    candidates_df = (
        counts_df.selectExpr(
            "*", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS tried"
        )
        .groupBy("lang", expr(f"tried / {_THRESHOLD_STEPS} AS threshold"))
        .agg(
            expr("sum(count) AS examples"),
            expr("sum(count * toxic) AS toxic"),
            expr("sum(if(step >= tried, count, 0)) AS flagged"),
            expr("sum(if(step >= tried, count * toxic, 0)) AS caught"),
        )
        .where(f"least(toxic, examples - toxic) >= {max(min_examples, 1)}")
    )
    ranking_expr = f"struct(2 * caught / (flagged + toxic) AS f1, -abs(threshold - {DEFAULT_THRESHOLD}), threshold, examples)"
    best_df = candidates_df.groupBy("lang").agg(expr(f"max({ranking_expr}) AS best"))
    return best_df.select("lang", "best.threshold", "best.f1", "best.examples")


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default) and set ``flagged`` to ``score >= threshold``.

    All rows are preserved, including duplicates, and empty input yields empty output.
    """

    def build_flag_columns(matched: Column) -> dict[str, Column]:
        threshold = nvl(matched["threshold"], lit(DEFAULT_THRESHOLD))
        return {"threshold": threshold, "flagged": col("score") >= threshold}

    return with_lookup_columns(
        scored_df,
        {"lang": col("lang")},
        broadcast_if_small(materialise_to_parquet(thresholds_df)),
        build_flag_columns,
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_df.groupBy(expr("bigint(doc_id) AS doc_id")).agg(
        expr("max(int(toxic)) AS toxic")
    )
