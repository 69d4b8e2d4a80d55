"""Tests that compare winnowing with a brute-force sliding-window search."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from ringlink.llm import winnowing
from ringlink.llm.winnowing import (
    drop_contaminated,
    fingerprints,
    mark_contamination,
    tokenise,
)
from ringlink.sources.literals import literal_table
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_find_matches(rows, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        item_tokens = split_words(text)
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            item_ids_by_ngram.setdefault(
                item_tokens[start : start + window], set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        doc_tokens = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(doc_tokens) - length + 1):
                if doc_tokens[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[
                        doc_tokens[start : start + length]
                    ]
        yield doc_id, len(doc_tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


@pytest.mark.parametrize(
    ("vocabulary", "gram", "is_small"), [(5000, 5, True), (3, 2, False)]
)
def test_finds_all_matching_windows(spark, monkeypatch, vocabulary, gram, is_small):
    if not is_small:
        monkeypatch.setattr(
            winnowing, "broadcast_if_small", lambda df: df.hint("merge")
        )
    rng = random.Random(gram)
    passages = [
        generate_words(rng, length, vocabulary) for length in (40, 25, 11, 10, 9, 6)
    ]
    passages += [["x"] * 12, ["Solo"], ["É", "a"]]
    items = [(i * 5, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        (0, "one more, under an old id"),
        items[1],
        (None, "without an id"),
        (98, None),
        (99, "?!"),
    ]
    texts = []
    for _ in range(150):
        passage, offset = rng.choice(passages), rng.randrange(3)
        excerpt = (
            rng.choice([" ", ",\n", "_"])
            .join(passage[offset : offset + rng.randrange(8, 30)])
            .replace("w", "W")
        )
        prefix = generate_words(rng, rng.choice([0, 3, 120, 125, 130]), vocabulary)
        suffix = generate_words(rng, offset, vocabulary)
        texts.append(" ".join([*prefix, excerpt, *suffix]))
    texts += [
        "é a",
        "x " * 3000,
        " ".join(generate_words(rng, 30_000, vocabulary) + passages[0]),
    ]
    rows = [*enumerate(texts), (0, "One more under an old ID"), *EDGE_CASE_ROWS]
    benchmark_df = with_clashing_columns(literal_table(spark, items, ITEM_SCHEMA))
    assert_rows_equal(
        mark_contamination(create_documents_df(spark, rows), benchmark_df, gram=gram),
        brute_force_find_matches(rows, items),
    )


def test_fingerprint_density_is_about_two_sevenths(spark):
    docs_df = create_documents_df(
        spark, [(1, " ".join(generate_words(random.Random(1), 7000)))]
    )
    assert (
        1900
        < fingerprints(docs_df, tokenise(col("text")), lit([10]), 5).distinct().count()
        < 2100
    )


def test_drop_contaminated_keeps_clean_rows_with_the_same_id(spark):
    benchmark_df = literal_table(spark, [(1, "a leaked answer")], ITEM_SCHEMA)
    docs_df = create_documents_df(
        spark,
        [
            (1, "A leaked answer!"),
            (1, "clean"),
            (None, "a leaked answer"),
            (None, None),
        ],
    )
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert {row[:2] for row in clean_rows} == {(1, "clean"), (None, None)}
    assert_other_columns_pass_through(clean_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    assert mark_contamination(docs_df.limit(0), benchmark_df).isEmpty()


@pytest.mark.parametrize("operator", [mark_contamination, drop_contaminated])
def test_shared_preamble_is_joined_once_per_window_not_per_item(
    spark, monkeypatch, operator
):
    preamble = " ".join(generate_words(random.Random(2), 30))
    rows, items = (
        [(n, f"{preamble} {kind} {n}") for n in range(200)]
        for kind in ("page", "question")
    )
    docs_df = create_documents_df(spark, rows)
    join_row_counts = []
    original_join = type(docs_df).join

    def counting_join(left, right, on, *how):
        if isinstance(on, str) and on in ("words", "item_set"):
            join_row_counts.append(original_join(left, right, on, *how).count())
        return original_join(left, right, on, *how)

    monkeypatch.setattr(type(docs_df), "join", counting_join)
    result_df = operator(docs_df, literal_table(spark, items, ITEM_SCHEMA))
    assert_rows_equal(
        result_df,
        brute_force_find_matches(rows, items) if operator is mark_contamination else [],
    )
    assert (
        join_row_counts
        == [21 * len(rows), len(rows)][: 2 if operator is mark_contamination else 1]
    )


def test_distinguishes_null_id_documents_with_colliding_hashes(spark):
    contaminated_text, clean_text = HASH_COLLISION_TEXTS
    docs_df = create_documents_df(
        spark, [(None, contaminated_text), (None, clean_text)]
    )
    assert_rows_equal(
        drop_contaminated(
            docs_df, literal_table(spark, [(1, contaminated_text)], ITEM_SCHEMA)
        ).select("text"),
        [(clean_text,)],
    )
