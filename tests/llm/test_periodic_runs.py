"""Test periodic run detection against a brute-force search over every period and position."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlink.llm.periodic_runs import collapse_runs, find_runs
from ringlink.llm.texts import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
    generate_words,
)


def find_runs_naively(words, min_length):
    """Return ``(start, length, period)`` per run, trying periods in ascending order to find the smallest."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, span in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(span))
            if is_match and count + period >= max(min_length, 2 * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_collapse_runs(words, min_length=12):
    runs = find_runs_naively(words, min_length)
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        b" ".join(
            word for position, word in enumerate(words) if position not in dropped
        ).decode(),
    )


def collect_runs(texts, min_length):
    runs = find_runs(
        Words(pa.array([" ".join(words) for words in texts], pa.string())), min_length
    )
    return list(zip(*(column.tolist() for column in runs)))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.text("ab", max_size=5), st.integers(1, 5))), min_size=1
    ),
    st.integers(2, 13),
)
def test_batch_runs_match_per_text_brute_force(text_specs, min_length):
    texts = [
        "".join(pattern * repeats for pattern, repeats in spec) for spec in text_specs
    ]
    expected, offset = [], 0
    for words in texts:
        expected += [
            (offset + start, *rest)
            for start, *rest in find_runs_naively(words, min_length)
        ]
        offset += len(words)
    assert collect_runs(texts, min_length) == expected


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = "a", "ab"
    while len(word) < 900:
        previous, word = word, word + previous
    assert collect_runs([word], 2) == find_runs_naively(word, 2)
    assert len(collect_runs([word], 2)) > 0.7 * len(word)


def test_large_equivalence_classes_preserve_block_order():
    words = ["a"] * 150_000 + ["b"] + ["a"] * 100_000 + ["c", "d"] * 25_000
    assert collect_runs([words], 12) == [
        (0, 150_000, 1),
        (150_001, 100_000, 1),
        (250_001, 50_000, 2),
    ]


def test_collapse_runs_matches_brute_force(spark):
    rng = random.Random(4)
    repeated_phrase = generate_words(rng, 3) + ["la"] * 13
    texts = [
        generate_words(rng, 300),
        ["ha"] * 11,
        ["ha"] * 12,
        generate_words(rng, 20)
        + repeated_phrase * 3
        + repeated_phrase[:5]
        + generate_words(rng, 20),
        *(
            generate_words(rng, 9) + (generate_words(rng, period) * 9)[:length]
            for period in (5, 7)
            for length in range(10, 16)
        ),
    ]
    rows = [
        *(
            (n, rng.choice([" ", "\n", " \t "]).join(words))
            for n, words in enumerate(texts)
        ),
        *EDGE_CASE_ROWS,
    ]
    collapsed = collapse_runs(create_documents_df(spark, rows)).collect()
    assert [
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed_text)
        for row in collapsed
    ] == [
        (doc_id, *brute_force_collapse_runs((text or "").encode().split()))
        for doc_id, text in rows
    ]
    assert [row.collapsed_text for row in collapsed[1:3]] == [
        " ".join(["ha"] * 11),
        "ha",
    ]
    assert_other_columns_pass_through(collapsed)


def test_finds_run_at_end_of_very_long_text(spark):
    words = [f"w{index}" for index in range(300_000)]
    (row,) = collapse_runs(
        create_documents_df(spark, [(1, " ".join(words + words[-40_000:] * 2))])
    ).collect()
    assert (list(map(tuple, row.runs)), row.collapsed_text) == (
        [(260_000, 120_000, 40_000)],
        " ".join(words),
    )


def test_collapse_runs_handles_empty_input_and_does_not_shuffle(spark):
    collapsed = collapse_runs(
        create_documents_df(spark, []).selectExpr("*", "1 AS runs")
    )
    assert collapsed.collect() == []
    assert (
        "Exchange"
        not in collapse_runs(create_documents_df(spark, EDGE_CASE_ROWS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(collapsed, min_length=1)
