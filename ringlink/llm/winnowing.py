"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

In every span of t words, the k-gram with the minimum hash is selected as a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). Two texts that share t consecutive words therefore share a fingerprint at the same offset in
that span, while most k-grams are filtered out before the join. Each fingerprint match is expanded to the candidate
windows around it, which are then verified by exact comparison.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from ringlink.llm.frames import (
    document_key,
    let,
    with_lookup_columns,
    materialise_to_parquet,
    materialise_result,
    temp_column_name,
)
from ringlink.operators.joins import broadcast_if_small

# Matches runs of ASCII alphanumerics and non-ASCII characters. Java regex tests listed characters faster than ranges.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_SPANS_PER_ROW = 128


def tokenise(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text returns an empty array."""
    return regexp_extract_all(
        translate(nvl(text, lit("")), ascii_uppercase, ascii_lowercase), lit(WORD), 0
    )


def _window_starts(values: Column, length: Column | int, step: int = 1) -> Column:
    """Return the 1-based start positions of sliding windows of ``length`` elements."""
    last_start = size(values) - length + 1
    return when(last_start > 0, sequence(lit(1), last_start, lit(step))).otherwise(
        array().cast("array<int>")
    )


def fingerprints(
    rows: DataFrame, words: Column, spans: Column, gram: int, *passthrough_cols: str
) -> DataFrame:
    """Return the ``position`` and ``fingerprint`` of the minimum-hash k-gram in every span of ``words``.

    ``spans`` lists the span lengths to use. Ties go to the leftmost k-gram. The hashes are split into short chunks, one
    per row, so that the sliding window runs in Spark's generated code.
    """

    def build_hash_chunks(words: Column, span: Column) -> Column:
        length = least(span, lit(gram))
        grams_per_span = span - length + 1

        def split_into_chunks(hashes: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                chunk = F.slice(hashes, start, grams_per_span + _SPANS_PER_ROW - 1)
                return struct(
                    start.alias("first"),
                    grams_per_span.alias("width"),
                    chunk.alias("hashes"),
                )

            return transform(
                _window_starts(hashes, grams_per_span, _SPANS_PER_ROW), build_chunk
            )

        def hash_grams(length: Column) -> Column:
            return transform(
                _window_starts(words, length),
                lambda start: xxhash64(F.slice(words, start, length)),
            )

        return let(let(length, hash_grams), split_into_chunks)

    hash_chunks = let(
        words,
        lambda bound_words: flatten(
            transform(spans, lambda span: build_hash_chunks(bound_words, span))
        ),
    )
    span_hashes = "slice(hashes, at + 1, width)"
    overlap_min = "array_min(slice(hashes, at + 1, width - 1))"
    return (
        rows.select(*passthrough_cols, inline(hash_chunks))
        .selectExpr("*", "explode(sequence(0, size(hashes) - width)) AS at")
        .where(
            f"if(at = 0 OR width = 1, true, hashes[at - 1] <= {overlap_min} OR hashes[at + width - 1] < {overlap_min})"
        )
        .selectExpr(
            "*", "first + at - 1 AS passed", f"array_min({span_hashes}) AS fingerprint"
        )
        .selectExpr(
            *passthrough_cols,
            f"int(passed + array_position({span_hashes}, fingerprint)) AS position",
            "fingerprint",
        )
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated`` for each row.

    A window is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is
    shorter. ``n_hit`` counts the document's words covered by a matching window. Every match is found; ``gram`` only
    trades off the number of fingerprints against the number of false-positive candidates.

    Null text is treated as empty. Items with a null ID match but are omitted from ``item_ids``, which is deduplicated.
    Each row of ``docs`` is evaluated on its own text, even if its ID is null or duplicated. Empty ``docs`` returns no
    rows, and an empty benchmark matches nothing. A text can be any length as long as its words fit in task memory.
    """
    join_keys = document_key()
    n_words = (
        regexp_count(nvl(col("text"), lit("")), lit(WORD))
        .cast("bigint")
        .alias("n_words")
    )
    word_counts = docs.select(
        "doc_id", n_words, *(key.alias(name) for name, key in join_keys.items())
    )

    def build_contamination_columns(matched: Column) -> dict[str, Column]:
        n_hit = coalesce(matched["n_hit"], lit(0))
        item_ids = coalesce(matched["item_ids"], array())
        return {
            "n_hit": n_hit.cast("bigint"),
            "item_ids": item_ids,
            "contaminated": matched.isNotNull(),
        }

    overlaps = materialise_result(
        docs.sparkSession,
        lambda: _confirm_overlaps(
            *_find_candidate_windows(docs, benchmark, window, gram)
        ),
    )
    return with_lookup_columns(
        word_counts,
        {name: col(name) for name in join_keys},
        overlaps,
        build_contamination_columns,
    ).drop(*join_keys)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        candidates, benchmark_windows = _find_candidate_windows(
            docs, benchmark, window, gram
        )
        distinct_windows = broadcast_if_small(
            materialise_to_parquet(benchmark_windows.select("words").distinct())
        )
        return (
            candidates.join(distinct_windows, "words", "left_semi")
            .select(*join_keys)
            .distinct()
        )

    join_keys = document_key()
    match_col = temp_column_name()
    overlaps = broadcast_if_small(
        materialise_result(docs.sparkSession, find_contaminated_keys)
    )
    join_conditions = [key == col(match_col)[name] for name, key in join_keys.items()]
    return docs.join(
        overlaps.select(struct(*join_keys).alias(match_col)),
        join_conditions,
        "left_anti",
    )


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate document windows found by fingerprint matching, and the benchmark windows."""
    if window < 1 or gram < 1:
        raise ValueError("A window and a gram need at least one word")
    texts = docs.select(
        *(key.alias(name) for name, key in document_key().items()), "text"
    )
    benchmark_windows = materialise_to_parquet(_item_windows(benchmark, window))
    spans = sorted(benchmark_windows.agg(collect_set("span")).first()[0]) or [window]
    return (
        _extract_window_words(
            _match_fingerprints(
                texts,
                materialise_to_parquet(
                    _window_fingerprints(benchmark_windows, spans, gram)
                ),
                spans,
                gram,
            ),
            texts,
        ),
        benchmark_windows,
    )


def _confirm_overlaps(candidates: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Verify candidates and return ``n_hit`` and ``item_ids`` for each contaminated ``doc`` and ``version``.

    Many items can share a preamble, so each distinct window is verified once and carries only a hash of its item set.
    Each set is then expanded to item IDs once per document.
    """
    window_items = benchmark_windows.groupBy("words").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    window_items = materialise_to_parquet(
        window_items.withColumn("item_set", unhex(sha2(to_json("item_ids"), 256)))
    )
    covered_positions = collect_set(sequence("start", col("start") + col("length") - 1))
    matches = (
        candidates.join(
            broadcast_if_small(window_items.select("words", "item_set")), "words"
        )
        .groupBy("doc", "version")
        .agg(
            size(array_distinct(flatten(covered_positions))).alias("n_hit"),
            collect_set("item_set").alias("item_sets"),
        )
        .select("doc", "version", "n_hit", explode("item_sets").alias("item_set"))
    )
    item_sets = broadcast_if_small(
        materialise_to_parquet(window_items.select("item_set", "item_ids").distinct())
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
        "item_ids"
    )
    return (
        matches.join(item_sets, "item_set")
        .groupBy("doc", "version", "n_hit")
        .agg(item_ids)
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's windows. Short windows round ``span`` down to a power of 3 to limit distinct span lengths."""

    def build_windows(words: Column) -> Column:
        length = greatest(least(size(words), lit(window)), lit(1))
        return transform(
            _window_starts(words, length), lambda start: F.slice(words, start, length)
        )

    exploded = benchmark.select(
        "item_id", explode(let(tokenise(col("text")), build_windows)).alias("window")
    )
    spans = [
        3**power for power in range(window.bit_length()) if 3**power < window
    ] + [window]
    span = array_max(F.filter(lit(spans), lambda span: span <= size("window")))
    return exploded.select(
        "item_id", array_join("window", " ").alias("words"), span.alias("span")
    ).distinct()


def _window_fingerprints(windows: DataFrame, spans: list[int], gram: int) -> DataFrame:
    """Return each window's ``fingerprint``, its word offset in the window (``lead``) and the window's ``length``."""
    tokenised = windows.selectExpr("span", "split(words, ' ') AS words").selectExpr(
        "*", "size(words) AS length"
    )
    window_fingerprints = fingerprints(
        tokenised, F.slice("words", 1, "span"), array("span"), gram, "length"
    )
    return window_fingerprints.selectExpr(
        "fingerprint", "position - 1 AS lead", "length"
    ).distinct()


def _match_fingerprints(
    texts: DataFrame, benchmark_fingerprints: DataFrame, spans: list[int], gram: int
) -> DataFrame:
    doc_fingerprints = fingerprints(
        texts, tokenise(col("text")), lit(spans), gram, "doc", "version"
    )
    matches = doc_fingerprints.join(
        broadcast_if_small(benchmark_fingerprints), "fingerprint"
    ).where("position > lead")
    return matches.selectExpr("doc", "version", "position - lead AS start", "length")


def _extract_window_words(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``words`` of each candidate window, skipping windows that run past the end of the text."""
    join_keys = ["doc", "version"]
    window_bounds = materialise_to_parquet(
        matches.groupBy(*join_keys).agg(
            collect_set(struct("start", "length")).alias("places")
        )
    )
    candidate_docs = texts.join(
        broadcast_if_small(window_bounds.select(*join_keys)), join_keys, "left_semi"
    ).join(window_bounds, join_keys)

    def extract_windows(words: Column) -> Column:
        def add_words(bounds: Column) -> Column:
            return bounds.withField(
                "words",
                array_join(F.slice(words, bounds["start"], bounds["length"]), " "),
            )

        return transform(
            F.filter(
                "places",
                lambda bounds: bounds["start"] + bounds["length"] - 1 <= size(words),
            ),
            add_words,
        )

    return candidate_docs.select(
        *join_keys, inline(let(tokenise(col("text")), extract_windows))
    )
