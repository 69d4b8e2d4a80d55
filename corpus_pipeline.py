"""From raw documents to tokens: filter by quality, deduplicate, decontaminate, pseudonymise and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``labels`` and ``benchmark``.
All but the last preserve the input columns, whatever their names. Every stage handles null, empty and duplicate rows
as well as empty input. Texts are never truncated; a task needs about thirty times a text's size in memory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, nvl

from ringlink.llm.chosen_path import ChosenPath, drop_near_duplicates
from ringlink.llm.frames import materialise_result, temp_column_name
from ringlink.llm.pieces import PieceModel, encode_documents
from ringlink.llm.pseudonyms import pseudonymise_text
from ringlink.llm.quality import quality_score
from ringlink.llm.queries import (
    PSEUDONYM_KEY_CONF,
    MIN_QUALITY,
    VOCABULARY,
    get_pseudonym_key,
    fit_quality_model,
    read_table,
)
from ringlink.llm.winnowing import drop_contaminated
from ringlink.session import create_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects. Null text is treated as empty; without labels, all rows are kept."""
    return docs.where(
        quality_score(docs, fit_quality_model(spark, docs, sf_dir)) >= MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping the smallest id. Texts without words are always kept."""
    return drop_near_duplicates(docs, ChosenPath(shingle_words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item. Texts without words are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise personal data in ``text`` and adjust ``n_chars`` by the change in length. Nulls are preserved."""
    temp_col = temp_column_name()
    pseudonymised = docs.withColumn(
        temp_col, pseudonymise_text(col("text"), get_pseudonym_key(spark))["text"]
    )
    length_updates = {
        name: (col(name) + nvl(length(temp_col) - length("text"), lit(0))).cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return pseudonymised.withColumns({"text": col(temp_col), **length_updates}).drop(
        temp_col
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text``. Null text is treated as empty."""
    encoded = encode_documents(docs, PieceModel(VOCABULARY), round_trip=True)
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens", "decoded AS text"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is materialised in shared storage until the next is complete."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialise_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokenised documents"
    )
    parser.add_argument(
        "--trial-key",
        action="store_true",
        help="accept pseudonyms that anyone can undo",
    )
    options = parser.parse_args(argv)
    spark = create_session("corpus pipeline")
    if not (spark.conf.get(PSEUDONYM_KEY_CONF, None) or options.trial_key):
        parser.error(f"set {PSEUDONYM_KEY_CONF} to a secret key, or pass --trial-key")
    run(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
