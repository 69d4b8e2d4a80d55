"""Queries that apply each operator to a full corpus table, replacing large outputs with digests.

The corpus directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``NAME.parquet``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit, sha2

from ringlink.llm import toxicity
from ringlink.llm.chosen_path import ChosenPath, near_duplicate_groups
from ringlink.llm.frames import materialise_to_parquet, materialise_result
from ringlink.llm.pieces import PieceModel, encode_documents
from ringlink.llm.pseudonyms import pseudonymise
from ringlink.llm.quality import (
    FactorisationMachine,
    quality_score,
    train_quality_model,
)
from ringlink.llm.sharding import Shard, assign_shards, build_balanced_tree, shard_of
from ringlink.llm.suffix_arrays import remove_repeated_bytes
from ringlink.llm.suffix_trees import remove_repeated_passages
from ringlink.llm.token_alignment import ByteLevelModel, align_documents, score_links
from ringlink.llm.warc import read_archives, with_originals, write_archives
from ringlink.llm.winnowing import mark_contamination
from ringlink.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

PSEUDONYM_KEY_CONF = "spark.ringlink.pseudonym.secret"
# Fallback for sessions with no key configured. It is public, so it provides no protection.
DEMO_PSEUDONYM_KEY = "ringlink trial key"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        logger.warning(
            "Anyone can undo these pseudonyms; set %s to a secret key.",
            PSEUDONYM_KEY_CONF,
        )
    return key


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> FactorisationMachine:
    """Fit the quality model on the training split, using only ``n_chars`` as metadata to avoid source bias."""
    labels = read_table(spark, corpus_dir, "labels").where(~is_held_out())
    return train_quality_model(
        docs, labels, metadata=[name for name in docs.columns if name == "n_chars"]
    )


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms and count the replacements."""
    return pseudonymise(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and summarise each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), window=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, corpus_dir, "documents"),
        PieceModel(VOCABULARY),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_placement(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot by key, and report its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size")
    records = read_table(spark, corpus_dir, "documents").select(
        "doc_id", size, crc32(text_bytes).alias("text_crc32")
    )
    tree = build_balanced_tree(NUM_SHARDS)
    assignments = assign_shards(records.withColumn("law", lit("key")), tree)
    return assignments.withColumn(
        "grown_shard", shard_of(col("doc_id"), tree.with_shard(Shard(NUM_SHARDS)))
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets ``MIN_QUALITY``, and whether its label was held out."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = docs.withColumn(
        "score", quality_score(docs, fit_quality_model(spark, docs, corpus_dir))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise each document's remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, corpus_dir, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's payload size, digest and revisit target."""

    def archive_and_index() -> DataFrame:
        archive_path = new_scratch_path(spark)
        write_archives(read_table(spark, corpus_dir, "pages"), archive_path)
        payload_columns = {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha2("payload", 256),
        }
        records = materialise_to_parquet(
            read_archives(spark, archive_path)
            .withColumns(payload_columns)
            .drop("payload", "url", "captured_at")
        )
        return with_originals(records, "page_id", *payload_columns).select(
            "page_id",
            *(
                coalesce(name, f"original.{name}").alias(name)
                for name in payload_columns
            ),
            "record_type",
            col("original.page_id").alias("refers_to"),
            "segments",
            "problem",
        )

    return materialise_result(spark, archive_and_index)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matching items."""
    docs = read_table(spark, corpus_dir, "documents")
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return mark_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and select one to keep per group."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"),
        ChosenPath(shingle_words=2, percent=80),
    )


def summarise_runs(collapsed_docs: DataFrame) -> DataFrame:
    """Return each collapsed document's run count, first longest run, and digests of its runs and collapsed text."""
    run_lines_expr = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10)))"
    return collapsed_docs.selectExpr(
        "*",
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest",
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def aligned_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by corpus frequency."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    aligned = align_documents(
        docs, ByteLevelModel(BYTE_VOCABULARY), PieceModel(VOCABULARY)
    )
    digest = expr("if(n_groups = 0, '', sha2(groups, 256))")
    scored = score_links(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it with both the default and per-language thresholds."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels").where(~is_held_out())
    model = toxicity.train_toxicity_model(docs, labels)
    scored = materialise_to_parquet(
        docs.select("doc_id", "lang", toxicity.toxicity_score(model).alias("score"))
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    flagged = toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels, model)
    )
    return flagged.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )
