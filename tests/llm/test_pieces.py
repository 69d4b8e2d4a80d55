"""Test encoding and decoding against the SentencePiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlink.llm.pieces import (
    PieceMismatchError,
    PieceModel,
    decode_documents,
    encode_documents,
)
from ringlink.llm.queries import VOCABULARY
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
)

TEXT_FRAGMENTS = [
    "the",
    "in",
    "a",
    "ing",
    " ",
    "   ",
    "▁",
    "\n",
    "\t",
    "=",
    "----",
    "<s>",
    "<0x41>",
    "7",
    "é",
    "路",
    "🧬",
    "\0",
]
TEXT_STRATEGY = st.one_of(
    st.none(),
    st.text(),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=120).map("".join),
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(VOCABULARY)


@pytest.fixture(scope="module")
def library(model):
    return model.library()


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(
    model, library, texts
):
    token_ids = model.encode(pa.array(texts, pa.string()), library)
    expected = library.encode([text or "" for text in texts], add_eos=True)
    assert token_ids.to_pylist() == expected
    assert model.decode(token_ids, library).to_pylist() == library.decode(expected)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 100, 172, 198, 231, 259, 264, 28705, 31999])
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_token_ids_matches_sentencepiece(model, library, token_ids):
    assert model.decode(pa.array(token_ids, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(row or [2]) for row in token_ids
    ]


def test_edge_case_and_very_long_documents_round_trip(spark, model, library):
    long_texts = [
        " " * 1000 + "x",
        "a" * 100_000,
        "路の" * 20_000,
        "thermodynamics" * 3000,
        "many short words " * 250_000,
    ]
    encoded = encode_documents(
        create_documents_df(spark, [*enumerate(long_texts), *EDGE_CASE_ROWS]), model
    )
    rows = decode_documents(encoded, model).collect()
    assert len(rows) == len(long_texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == (row.text or "")
    assert_other_columns_pass_through(rows)
    assert encode_documents(
        create_documents_df(spark, []), model, round_trip=True
    ).isEmpty()


def test_raises_on_sentencepiece_mismatch_in_any_row(library):
    corrupted_model = PieceModel(VOCABULARY)
    corrupted_model._merged[corrupted_model._merged == library.piece_to_id("▁dog")] = -1
    with pytest.raises(PieceMismatchError):
        corrupted_model.encode(pa.array(["the cat", "the dog"]), library)


def test_rejects_out_of_vocabulary_token_id(model):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        model.decode(pa.array([[5, 32_000]]))
