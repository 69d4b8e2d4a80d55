"""Tests for the convolutional toxicity classifier: scoring, training, threshold calibration and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ringlink.llm import toxicity
from ringlink.llm.toxicity import (
    TextConvolution,
    TrainingConfig,
    toxicity_score,
    train_toxicity_model,
    word_hashes,
)
from ringlink.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, rows_of

LABEL_SCHEMA = "doc_id bigint, toxic int"


def build_random_network():
    hashes = word_hashes(
        pa.array(["to be, or not To be: that is the question", "", None, "unheard of"])
    )
    model = TextConvolution(
        np.unique(hashes[0].values), TrainingConfig(filters_per_width=2, dimensions=3)
    )
    rng = np.random.default_rng(1)
    for name in ("embeddings", "filters", "filter_biases", "weights", "bias"):
        initial_values = getattr(model, name).astype(np.float64)
        setattr(
            model,
            name,
            (
                initial_values * 8
                if initial_values.any()
                else rng.normal(0, 0.2, initial_values.shape)
            ),
        )
    return model, model.rows_of(hashes)


def generate_text_with_phrase(rng, phrase, length=30):
    words = generate_words(rng, length, 200)
    words.insert(rng.randrange(length), phrase)
    return " ".join(words)


@pytest.mark.parametrize("windows_at_once", [2, 1000])
def test_scores_match_reference_convolution(monkeypatch, windows_at_once):
    monkeypatch.setattr(toxicity, "_WINDOWS_AT_ONCE", windows_at_once)
    model, encoded_texts = build_random_network()
    logits = []
    for words in encoded_texts:
        vectors = [
            *np.zeros((3, 3)),
            *(model.embeddings[w] + model.embeddings[s] for w, s in words),
            *np.zeros((3, 3)),
        ]
        pooled = [
            max(
                sum(kernel[offset] @ vectors[start + offset] for offset in range(width))
                for start in range(len(vectors) - 2)
            )
            for kernel, width in zip(model.filters, (1, 1, 2, 2, 3, 3))
        ]
        logits.append(
            np.maximum(pooled + model.filter_biases, 0) @ model.weights + model.bias[0]
        )
    assert model.probabilities(encoded_texts) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradients_match_finite_differences():
    (model, encoded_texts), labels = build_random_network(), np.array([1, 0, 1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(encoded_texts))).sum()

    embedding_ids, gradients = model.gradients(encoded_texts, labels)
    for name, gradient in gradients.items():
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            base_loss = compute_loss()
            param_index = (
                (embedding_ids[index[0]], index[1]) if name == "embeddings" else index
            )
            getattr(model, name)[param_index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_wide_filters_learn_word_order():
    rng, labels = random.Random(2), np.arange(900) % 2
    hashes = word_hashes(
        pa.array(
            [
                generate_text_with_phrase(rng, "shut up" if is_toxic else "up shut", 6)
                for is_toxic in labels
            ]
        )
    )

    def compute_held_out_accuracy(*widths):
        model = toxicity.fit_network(
            hashes[:700], labels[:700], TrainingConfig(widths=widths, min_updates=400)
        )
        return np.mean(
            (model.probabilities(model.rows_of(hashes[700:])) >= 0.5) == labels[700:]
        )

    assert (
        compute_held_out_accuracy(1, 2, 3) > 0.95 > 0.65 > compute_held_out_accuracy(1)
    )


@pytest.mark.parametrize(
    "disguised",
    # "Gröbble" and its obfuscated variants are insults made up for this test.
    [
        "you «GRÖBBLE»…",
        "you\u00a0“gröbble”",
        "¡you—gröbble!",
        "you gro\u0308bble",
        "you gr\u200bö\u00adbb\u2060le",
        "ｙｏｕ\u3000ｇｒöｂｂｌｅ！",
        "you 𝐆𝐫ö𝐛𝐛𝐥𝐞",
    ],
)
def test_word_hashes_normalise_punctuation_invisible_characters_and_unicode_variants(
    disguised,
):
    expected, actual = word_hashes(pa.array(["you gröbble", disguised])).to_pylist()
    assert len(expected) == 4
    assert actual == expected


def test_emoji_is_tokenized_as_separate_word():
    unspaced_hashes, spaced_hashes = word_hashes(
        pa.array(["bad☠\ufe0f☠day", "bad ☠ ☠ day"])
    ).to_pylist()
    assert len(unspaced_hashes) == 8
    assert unspaced_hashes == spaced_hashes


def test_learns_word_in_script_without_spaces():
    rng, labels = random.Random(4), np.arange(900) % 2
    # Texts are random ideographs, with "山羊" (goat) treated as an insult for this test. Its characters occur in both classes.
    ideographs = [chr(0x4E00 + n) for n in range(200)]
    texts = [
        ("山羊" if is_toxic else "羊山").join(
            "".join(rng.choices(ideographs, k=4)) for _ in "ab"
        )
        for is_toxic in labels
    ]
    hashes = word_hashes(pa.array(texts))
    model = toxicity.fit_network(
        hashes[:700], labels[:700], TrainingConfig(min_updates=400)
    )
    assert (
        np.mean(
            (model.probabilities(model.rows_of(hashes[700:])) >= 0.5) == labels[700:]
        )
        > 0.95
    )


def test_scores_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(spark):
    rng = random.Random(3)
    # "Grobble" is an insult made up for this test.
    rows = [
        (n, generate_text_with_phrase(rng, "grobble" if n % 2 else "friend"))
        for n in range(200)
    ]
    long_text = " ".join(generate_words(rng, 300_000, 200))
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            (500, long_text),
            (501, f"{long_text} GROBBLE!!!"),
            (502, "grobblers"),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 0),
        (2, None),
        (None, 1),
        (900, 0),
        (903, 0),
        (5555, 1),
    ]
    model = train_toxicity_model(docs_df, literal_table(spark, labels, LABEL_SCHEMA))
    scored_rows = docs_df.select("doc_id", toxicity_score(model)).collect()
    assert [0 <= score <= 1 for _, score in scored_rows] == [True] * docs_df.count()
    scores = dict(scored_rows)
    assert scores[900] == scores[901] < 0.5
    assert scores[500] < 0.5 < scores[501]
    assert scores[502] > scores[901]

    retrained_model = train_toxicity_model(
        docs_df.repartition(5), literal_table(spark, labels[::-1], LABEL_SCHEMA)
    )
    assert np.array_equal(model.embeddings, retrained_model.embeddings)


def test_training_sample_respects_row_and_word_limits(spark):
    docs_df = create_documents_df(
        spark, [(n, "word " * (1000 if n % 3 == 0 else 10)) for n in range(120)]
    )
    labels_df = literal_table(
        spark, [(n, int(n < 20)) for n in range(120)], LABEL_SCHEMA
    )
    sampled_ids = train_toxicity_model(
        docs_df, labels_df, TrainingConfig(max_rows=20, min_updates=1)
    ).trained_on
    assert (len(sampled_ids), sum(n < 20 for n in sampled_ids)) == (20, 10)
    word_limited_model = train_toxicity_model(
        docs_df, labels_df, TrainingConfig(max_rows=20, max_words=999, min_updates=1)
    )
    assert word_limited_model.trained_on == [n for n in sampled_ids if n % 3]


def test_calibrates_per_language_thresholds_on_held_out_examples(spark):
    model = TextConvolution(np.empty(0, np.int32))
    model.trained_on = [0]
    cases = [
        ("en", 0.99, 0),
        *[
            ("en", 0.701, 0),
            ("en", 0.9, 1),
            ("de", 0.1, 0),
            ("de", 0.302, 1),
            (None, 0.6, 0),
            (None, 0.8, 1),
        ]
        * 3,
        *[("de", 0.9, 0), ("fr", 0.6, 0), ("fr", 0.7, 1)],
    ]
    rows = [(n, lang, score) for n, (lang, score, _) in enumerate(cases)]
    scored_df = with_clashing_columns(
        literal_table(spark, rows, "doc_id bigint, lang string, score double")
    )
    labels_df = literal_table(
        spark, [(n, is_toxic) for n, (*_, is_toxic) in enumerate(cases)], LABEL_SCHEMA
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, labels_df, model, min_examples=3
    )
    assert_rows_equal(thresholds_df, [("en", 0.705, 1.0, 6), ("de", 0.3, 6 / 7, 7)])

    flagged_df = toxicity.flag_toxic(scored_df, thresholds_df)
    expected_thresholds = {"en": 0.705, "de": 0.3}
    assert dict(rows_of(flagged_df, "doc_id", "flagged")) == {
        n: score >= expected_thresholds.get(lang, 0.5) for n, lang, score in rows
    }
    assert_other_columns_pass_through(flagged_df.collect())
    assert toxicity.flag_toxic(
        scored_df.limit(0),
        toxicity.calibrate_thresholds(scored_df.limit(0), labels_df, model),
    ).isEmpty()


def test_scores_default_to_half_without_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(
        docs_df.limit(0), literal_table(spark, [], LABEL_SCHEMA)
    )
    assert {score for (score,) in docs_df.select(toxicity_score(model)).collect()} == {
        0.5
    }
