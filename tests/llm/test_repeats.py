"""Test word-level and byte-level substring deduplication against a brute-force sliding-window scan."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlink.llm import suffix_trees
from ringlink.llm.suffix_arrays import (
    lcp_from_bwt,
    remove_repeated_bytes,
    sort_rotations,
)
from ringlink.llm.suffix_trees import remove_repeated_passages
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
    generate_words,
)


def brute_force_remove_repeats(rows, tokenize, window):
    """Return a Counter of (doc_id, token count, maximal removed spans, kept tokens), one tuple per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens = tokenize((text or "").encode())
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if tokens[start : start + window] in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(tokens[start : start + window])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        )
        kept_tokens = tuple(
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            tuple((run[0], run[-1] + 1) for run in runs),
            kept_tokens,
        )
    return Counter(results[row] for row in rows)


def corpus(seed):
    """Generate documents with exact duplicates, a common passage and short line, periodic text and a long internal repeat."""
    rng = random.Random(seed)
    passage = generate_words(rng, 45)
    line = generate_words(rng, 9)
    long_doc = generate_words(rng, 9000)
    texts = [
        generate_words(rng, rng.randrange(30)) + passage[rng.randrange(25) :]
        for _ in range(40)
    ]
    texts += [
        generate_words(rng, 15, vocabulary=2)
        + line
        + generate_words(rng, 15, vocabulary=2)
        for _ in range(40)
    ]
    texts += [passage] * 30 + [
        ["la"] * 300,
        ["la", "di"] * 50,
        long_doc + long_doc[4000:8000] + passage,
    ]
    rng.shuffle(texts)
    return [
        (i - 50, rng.choice([" ", " ", "\n\t"]).join(words))
        for i, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(20, {}), (12, {"group_suffixes": 5, "max_copies": 8}), (1, {})],
)
def test_remove_repeated_passages_matches_brute_force(spark, window, sizes):
    rows = corpus(window) + corpus(window)[:3] + EDGE_CASE_ROWS
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window, **sizes
    ).collect()
    assert brute_force_remove_repeats(
        rows, lambda data: tuple(data.split()), window
    ) == Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.removed_spans)),
            tuple(row.kept_text.encode().split()),
        )
        for row in actual
    )
    assert all(
        row.n_removed == row.n_words - len(row.kept_text.encode().split())
        for row in actual
    )
    assert_other_columns_pass_through(actual)


@pytest.mark.parametrize(
    ("length", "sizes"), [(100, {}), (60, {"group_runs": 10, "max_copies": 8}), (7, {})]
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, sizes):
    rows = corpus(length) + corpus(length)[:3] + [(800, "\0" * 70_000)] + EDGE_CASE_ROWS
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows), length, **sizes
    ).collect()
    assert brute_force_remove_repeats(rows, bytes, length) == Counter(
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            tuple(row.kept_bytes),
        )
        for row in actual
    )
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in actual)
    assert_other_columns_pass_through(actual)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_deduplicates_shared_text_across_rows_with_same_id(spark, remove):
    shared_text = " ".join(generate_words(random.Random(1), 30))
    actual = remove(
        create_documents_df(
            spark, [(1, f"{shared_text} one"), (1, f"{shared_text} two")]
        )
    ).collect()
    assert sorted(row.n_removed > 0 for row in actual) == [False, True]
    assert remove(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("remove", "window"), [(remove_repeated_passages, 3), (remove_repeated_bytes, 15)]
)
def test_distinguishes_texts_with_null_ids_despite_hash_collision(
    spark, remove, window
):
    duplicate_text, colliding_text = HASH_COLLISION_TEXTS
    result_df = remove(
        create_documents_df(
            spark, [(1, duplicate_text), (None, duplicate_text), (None, colliding_text)]
        ),
        window,
    )
    assert result_df.where("n_removed > 0").select("doc_id", "text").collect() == [
        (None, duplicate_text)
    ]


def test_extends_prefixes_until_subtrees_fit_size_limit(spark, monkeypatch):
    max_group_sizes = []
    original_judge = suffix_trees.judge

    def judge_spy(grouped_df, *args):
        max_group_sizes.append(
            grouped_df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_judge(grouped_df, *args)

    monkeypatch.setattr(suffix_trees, "judge", judge_spy)
    text = " ".join(generate_words(random.Random(2), 20_000, vocabulary=6))
    result_df = remove_repeated_passages(
        create_documents_df(spark, [(1, text), (2, text)]), group_suffixes=40
    )
    assert dict(result_df.select("doc_id", "n_removed").collect()) == {1: 0, 2: 20_000}
    assert 10 < max(max_group_sizes) <= 40


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 20),
)
def test_lcp_from_bwt_matches_common_prefixes_of_sorted_rotations(data, limit):
    symbols = np.frombuffer(data, np.uint8)
    order = sort_rotations(symbols, limit)
    rotations = [(data[start:] + data * limit)[:limit] for start in order]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert lcp_from_bwt(symbols[order - 1], limit).tolist() == expected
