"""Test the corpus pipeline on a small synthetic corpus with one case for each stage."""

import random

import pytest

import corpus_pipeline
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise
from tests.llm.support import EDGE_CASE_ROWS, generate_words, with_clashing_columns
from tests.support import rows_of, collect_distinct_values

DOCUMENT_SCHEMA = "doc_id bigint, text string, n_chars bigint"
CLEAN, JUNK = range(100), range(100, 140)
NEAR_COPY, LEAK, PRIVATE = 200, 201, 202
# Dummy address for testing.
IP_ADDRESS = "1.2.3.4"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: " ".join(generate_words(rng, 90)) for doc_id in CLEAN}
    texts |= {doc_id: "$$$ ".join(generate_words(rng, 90)) for doc_id in JUNK}
    # The benchmark overlap and the PII each appear at the end of a very long document.
    texts |= {
        doc_id: " ".join(generate_words(rng, 100_000)) for doc_id in (LEAK, PRIVATE)
    }
    texts[NEAR_COPY] = f"{texts[5]} indeed"
    texts[PRIVATE] += f" from {IP_ADDRESS}"
    rows = [
        (doc_id, text, text and len(text) or None)
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK))
        for doc_id in (*CLEAN, *JUNK, LEAK, 900, 901, 902, 903)
    ]
    tables = {
        "documents": with_clashing_columns(literal_table(spark, rows, DOCUMENT_SCHEMA)),
        "labels": literal_table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": literal_table(
            spark,
            [(1, " ".join(texts[LEAK].split()[-15:-3]))],
            "item_id bigint, text string",
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_handles_its_target_documents_and_preserves_schema(
    spark, folder, tmp_path
):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialise(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            collect_distinct_values(docs, "doc_id")
            - collect_distinct_values(stage_output, "doc_id")
        )
        docs = stage_output
    assert dropped_ids == [set(JUNK), {NEAR_COPY}, {LEAK}, set()]
    assert all(
        not text or (IP_ADDRESS not in text and len(text) == n_chars)
        for text, n_chars in rows_of(docs, "text", "n_chars")
    )

    cli_args = ["--corpus", folder, "--output", str(tmp_path / "tokens")]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(cli_args)
    corpus_pipeline.main([*cli_args, "--trial-key"])
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    assert rows_of(tokens, "doc_id", "text") == rows_of(
        docs.selectExpr("doc_id", "nvl(text, '')")
    )
    assert {token_ids[-1] for (token_ids,) in rows_of(tokens, "token_ids")} == {2}


def test_every_stage_handles_empty_input(spark, folder):
    empty_docs = literal_table(spark, [], DOCUMENT_SCHEMA)
    assert all(
        stage(spark, empty_docs, folder).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
