"""Tests for the factorisation machine quality model: scoring, training and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ringlink.llm import quality
from ringlink.llm.quality import (
    NUM_FEATURES,
    FactorisationMachine,
    document_features,
    quality_score,
    train_quality_model,
)
from ringlink.sources.literals import literal_table
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_words

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_score_matches_pairwise_sum():
    parameters = (
        np.random.default_rng(1).normal(0, 0.2, (NUM_FEATURES, 5)).astype(np.float32)
    )
    rows = document_features(
        pa.array(["to be or not To be", "", None, "?! 7"]),
        pa.array([[1], [2], [3], [-4]]),
    )
    logits = []
    for start, stop in zip(rows.offsets, rows.offsets[1:]):
        terms = parameters[rows.features[start:stop]] * rows.values[start:stop, None]
        logits.append(
            terms[:, 0].sum()
            + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
        )
    expected = 1 / (1 + np.exp(-np.array(logits)))
    assert FactorisationMachine(parameters).probabilities(rows) == pytest.approx(
        expected, abs=1e-5
    )


def test_word_features_are_sqrt_of_case_insensitive_term_frequency():
    rows = document_features(
        pa.array(["to be or not To be", "BE"]), pa.array([[1], [1]])
    )
    long_doc_features, short_doc_features = (
        dict(zip(*rows.take(np.array([i]))[1:])) for i in (0, 1)
    )
    assert sorted(
        value**2 for value in long_doc_features.values() if value < 1
    ) == pytest.approx([1 / 6, 1 / 6, 2 / 6, 2 / 6])
    assert long_doc_features[min(short_doc_features)] ** 2 == pytest.approx(2 / 6)


def test_each_epoch_uses_all_training_rows_even_with_few_steps(monkeypatch):
    rows = document_features(pa.array(["a"] * 1000), pa.array([[1]] * 1000))
    used_indices = []
    original_take = quality.SparseRows.take
    monkeypatch.setattr(
        quality.SparseRows,
        "take",
        lambda self, indices: used_indices.extend(indices)
        or original_take(self, indices),
    )
    FactorisationMachine(np.zeros((NUM_FEATURES, 3), np.float32)).fit(
        rows, np.ones(1000), steps=1
    )
    assert (
        np.sort(np.reshape(used_indices, (3, -1))).tolist() == [list(range(1000))] * 3
    )


def test_learns_interaction_between_word_and_source(spark):
    rng = random.Random(2)
    cases = [(doc_id, rng.randrange(2), rng.randrange(2)) for doc_id in range(800)]
    rows = [
        (n, f"cue{word} " * 5 + " ".join(generate_words(rng, 10, 50)), f"site{site}")
        for n, word, site in cases
    ]
    docs_df = literal_table(spark, rows, "doc_id bigint, text string, source string")
    labels_df = literal_table(
        spark, [(n, word ^ site) for n, word, site in cases[:600]], LABEL_SCHEMA
    )
    model = train_quality_model(
        docs_df, labels_df, metadata=["source"], max_training_rows=500
    )
    scores = dict(docs_df.select("doc_id", quality_score(docs_df, model)).collect())
    assert (
        np.mean([(scores[n] > 0.5) == word ^ site for n, word, site in cases[600:]])
        > 0.97
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            (
                " ".join(generate_words(rng, 50, 300))
                if n % 2
                else "$$$ !!! " * rng.randrange(5, 50)
            ),
        )
        for n in range(60)
    ]
    long_text = " ".join(generate_words(rng, 100_000, 300))
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            (100, long_text),
            (101, long_text + " $$$ !!!" * 900_000),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *((n, n % 2) for n in range(60)),
        (0, 0),
        (2, None),
        (None, 1),
        (900, 0),
        (903, 1),
        (903, 0),
        (5555, 1),
    ]
    model = train_quality_model(
        docs_df, literal_table(spark, labels, LABEL_SCHEMA), steps=100
    )
    scored_rows = docs_df.select("doc_id", quality_score(docs_df, model)).collect()
    assert [0 <= score <= 1 for _, score in scored_rows] == [True] * docs_df.count()
    scores = dict(scored_rows)
    assert scores[900] == scores[901]
    assert scores[100] > 0.5 > scores[101]

    retrained_model = train_quality_model(
        docs_df.repartition(5),
        literal_table(spark, labels[::-1], LABEL_SCHEMA),
        steps=100,
    )
    assert np.array_equal(model.parameters, retrained_model.parameters)


def test_scores_default_to_half_without_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    model = train_quality_model(
        docs_df.limit(0), literal_table(spark, [], LABEL_SCHEMA)
    )
    assert {
        score for (score,) in docs_df.select(quality_score(docs_df, model)).collect()
    } == {0.5}
