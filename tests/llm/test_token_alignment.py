"""Test token alignment against a reference that encodes full texts with both tokenizer libraries and merges offsets."""

import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ringlink.llm import token_alignment
from ringlink.llm.pieces import PieceModel
from ringlink.llm.queries import BYTE_VOCABULARY, VOCABULARY
from ringlink.llm.token_alignment import (
    ByteLevelModel,
    align_documents,
    count_id_pairs,
    merge_in_lockstep,
    score_links,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
    generate_words,
)
from tests.support import assert_rows_equal, rows_of

RESULT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
EDGE_CASE_TEXTS = [
    "it's  two,   three\n\n spaces ",
    " <|endoftext|> <s> </s> <unk> <0x41>",
    "a marker \N{LOWER ONE EIGHTH BLOCK} that reads as a space",
    "tab\t \t　 　路由器 😀😀 \x85 é",
    " ",
    "=" * 333 + "a" * 1001,
]


@cache
def models():
    return ByteLevelModel(BYTE_VOCABULARY), PieceModel(VOCABULARY)


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    )
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def get_alignment_groups(text):
    """Group token IDs by shared byte boundaries, relying on byte-level tokens having one character per byte."""
    a_tokenizer, b_tokenizer = libraries()
    b_ids = b_tokenizer.encode(text or "")
    pieces = zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    offset_maps = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids)), dict(
        zip(accumulate(map(len, piece_bytes)), b_ids)
    )
    groups = [([], [])]
    for end in sorted(offset_maps[0] | offset_maps[1]):
        for ids, id_by_offset in zip(groups[-1], offset_maps):
            ids += [id_by_offset[end]] if end in id_by_offset else []
        if all(end in id_by_offset for id_by_offset in offset_maps):
            groups.append(([], []))
    return groups[:-1]


def get_alignment_links(groups):
    links = Counter()
    for group in groups:
        for (a_id, a_count), (b_id, b_count) in product(
            *(Counter(ids).items() for ids in group)
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def serialise_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_align(rows):
    alignments = [
        (doc_id, groups := get_alignment_groups(text), get_alignment_links(groups))
        for doc_id, text in rows
    ]
    doc_freq = Counter(pair for *_, links in alignments for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                link_count
                for pair, link_count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(link_count * doc_freq[pair] for pair, link_count in links.items()),
            serialise_groups(groups),
        )
        for doc_id, groups, links in alignments
    ]


def test_merge_splits_exactly_at_shared_token_boundaries():
    rng = np.random.default_rng(1)
    text_ends = np.array([0, 0, 1, 40, 40, 9000, 9003])
    a_ends, b_ends = (
        np.union1d(rng.integers(1, 9003, size), text_ends[2:]) for size in (4000, 700)
    )
    a_splits, b_splits = merge_in_lockstep(
        a_ends, b_ends, np.searchsorted(a_ends, text_ends, "right")
    )
    shared_ends = np.intersect1d(a_ends, b_ends).tolist()
    assert (
        a_ends[a_splits[1:] - 1].tolist()
        == b_ends[b_splits[1:] - 1].tolist()
        == shared_ends
    )


@cache
def aligner():
    return token_alignment._Aligner(*models())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \n\t'sa1é路\xa0▁.", max_size=24) | st.text(max_size=8),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    alignments = aligner().align(pa.array(texts, pa.string()))
    assert alignments.field("groups").to_pylist() == [
        serialise_groups(get_alignment_groups(text)) for text in texts
    ]


def test_alignment_is_correct_after_lexicon_cache_overflow(monkeypatch):
    monkeypatch.setattr(token_alignment, "_LEXICON_BYTES", 200)
    for text in EDGE_CASE_TEXTS * 2:
        assert aligner().align(pa.array([text]))[0][
            "groups"
        ].as_py() == serialise_groups(get_alignment_groups(text))


@pytest.mark.parametrize("max_broadcast_pairs", [0, 60, 10**6])
def test_scores_match_brute_force_for_any_broadcast_limit(spark, max_broadcast_pairs):
    rng = random.Random(5)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(generate_words(rng, 60, 90)) for _ in range(20)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_links(
        align_documents(create_documents_df(spark, rows), *models()),
        max_broadcast_pairs,
    )
    assert_rows_equal(scored_df.select(*RESULT_COLUMNS), brute_force_align(rows))
    assert_other_columns_pass_through(scored_df.collect())


def test_counts_links_in_large_group_without_materialising_them(spark):
    rows = [(1, "bn" * 200_000), (2, "x" + "a" * 400_000)]
    expected = brute_force_align(rows)
    assert max(n_links for _, _, _, _, n_links, *_ in expected) > 2**31
    assert_rows_equal(
        score_links(
            align_documents(create_documents_df(spark, rows), *models())
        ).select(*RESULT_COLUMNS),
        expected,
    )


def test_count_id_pairs_marks_all_ties_as_best(spark):
    aligned_df = align_documents(
        create_documents_df(spark, [(1, "the the"), (2, "the 42")]), *models()
    )
    (a_tokenizer, b_tokenizer), pair_rows = libraries(), rows_of(
        count_id_pairs(aligned_df), "a_id", "b_id", "documents", "is_best"
    )
    decoded_pairs = {
        (a_tokenizer.decode([a_id]), b_tokenizer.id_to_piece(b_id), *rest)
        for a_id, b_id, *rest in pair_rows
    }
    assert decoded_pairs == {
        (" the", "▁the", 2, True),
        *((" 42", piece, 1, True) for piece in "▁42"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        score_links(
            align_documents(create_documents_df(spark, []), *models())
        ).collect()
        == []
    )


def test_byte_level_model_rejects_tokenizer_with_normalisation():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelModel("word_bpe_49k.json")
