"""Test the queries on the supplied corpus against brute force, the tokenizer library and held-out labels."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from ringlink.llm import queries
from ringlink.llm.pieces import PieceModel
from tests.llm import (
    test_chosen_path,
    test_repeats,
    test_token_alignment,
    test_winnowing,
)
from tests.support import assert_rows_equal


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_parquet_rows(data_dir, "documents", "doc_id", "text")


def test_pseudonymised_documents_replaces_pii_and_preserves_other_texts(
    spark, data_dir, texts
):
    pseudonymised_texts = dict(
        queries.pseudonymised_documents(spark, data_dir)
        .select("doc_id", "text")
        .collect()
    )
    pii_values = [
        (n, value)
        for n, text in texts
        for value in re.findall(r"\S+@\S+|\+1 \S+ \S+|(?:\d+\.){3}\d+", text)
    ]
    assert pii_values and not any(
        value in pseudonymised_texts[n] for n, value in pii_values
    )
    assert all(
        pseudonymised_texts[n] == text
        for n, text in texts
        if not re.search(r"\d", text)
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = test_repeats.brute_force_remove_repeats(
        texts, lambda data: tuple(data.split()), 20
    )
    assert_rows_equal(
        queries.repeated_passages(spark, data_dir),
        [
            (doc_id, n_words, n_words - len(kept_words), digest(b" ".join(kept_words)))
            for doc_id, n_words, _, kept_words in expected
        ],
    )


def test_repeated_bytes(spark, data_dir, texts):
    expected = test_repeats.brute_force_remove_repeats(texts, bytes, 100)
    assert_rows_equal(
        queries.repeated_bytes(spark, data_dir),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                digest(bytes(kept_bytes)),
            )
            for doc_id, n_bytes, spans, kept_bytes in expected
        ],
    )


def test_piece_round_trip(spark, data_dir, texts):
    tokenizer = PieceModel(queries.VOCABULARY).library()
    encoded = [(doc_id, tokenizer.encode(text, add_eos=True)) for doc_id, text in texts]
    assert_rows_equal(
        queries.piece_round_trip(spark, data_dir),
        [
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(tokenizer.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )


def test_shard_placement(spark, data_dir, texts):
    rows = queries.shard_placement(spark, data_dir).collect()
    assert {row[:4] for row in rows} == {
        (n, len(text.encode()) + 16, crc32(text.encode()), "key") for n, text in texts
    }
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(40) for slot in range(shard_sizes[n])
    ]
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_quality_scores_predict_held_out_labels(spark, data_dir, texts):
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (n, crc32(str(n).encode()) % 5 == 0) for n, _ in texts
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_archived_pages(spark, data_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        read_parquet_rows(data_dir, "pages", "page_id", "html")
    ):
        payload = html.encode()
        record_type_and_ref = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html and len(payload) >= 100
            else ("response", None)
        )
        first_id_by_html.setdefault(html, page_id)
        expected.append(
            (page_id, len(payload), digest(payload), *record_type_and_ref, None)
        )
    assert_rows_equal(
        queries.archived_pages(spark, data_dir).drop("segments"), expected
    )


def test_benchmark_overlap(spark, data_dir, texts):
    expected = test_winnowing.brute_force_find_matches(
        texts, read_parquet_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert_rows_equal(
        queries.benchmark_overlap(spark, data_dir),
        [
            (*counts, len(items), digest(",".join(sorted(map(str, items)))), hit)
            for *counts, items, hit in expected
        ],
    )


def test_near_duplicates(spark, data_dir, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir),
        test_chosen_path.brute_force_deduplicate(texts, 2),
    )


def test_aligned_tokens(spark, data_dir, texts):
    expected = [
        (*row, groups and digest(groups))
        for *row, groups in test_token_alignment.brute_force_align(texts)
    ]
    assert_rows_equal(queries.aligned_tokens(spark, data_dir), expected)


def test_toxicity_scores_predict_held_out_labels(spark, data_dir, texts):
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (n, crc32(str(n).encode()) % 5 == 0) for n, _ in texts
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        > 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > max(confusion_matrix[1, 0], confusion_matrix[0, 1])
