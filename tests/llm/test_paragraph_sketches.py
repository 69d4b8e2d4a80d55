"""Test paragraph sketch decoding against exact set differences."""

import random

from pyspark.sql.functions import col

from ringlink.llm import paragraph_sketches as sketches
from ringlink.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    assert_no_python_execution,
    create_documents_df,
    with_clashing_columns,
)


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_exact_paragraph_differences_of_any_size(spark):
    rng = random.Random(1)
    pairs = [
        tuple(lines(rng.sample(range(60), rng.randrange(40))) for _ in "ab")
        for _ in range(150)
    ]
    pairs += [
        (None, ""),
        (None, "a"),
        ("a\r\n\n a \nb", "b\na"),
        (lines(range(3000)), lines(range(2000, 9000))),
    ]
    pairs.append((lines(range(20_000)), lines(range(1, 20_002))))
    versions = with_clashing_columns(
        literal_table(spark, pairs, "text string, other string")
    )
    digest_columns = {
        f"{name}_digests": sketches.paragraph_digests(col(name))
        for name in ("text", "other")
    }
    rows = (
        sketches.compare_versions(versions, "other")
        .withColumns(digest_columns)
        .collect()
    )
    for row in rows:
        old = set(row.text_digests)
        new = set(row.other_digests)
        changes = row.other_changes
        assert (changes.removed, changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.fingerprint == row.other_fingerprint) == (old == new)
    assert [row.other_changes.likeness for row in rows[-5:-1]] == [1, 0, 1, 1 / 9]
    assert rows[-2].other_changes.cells > 8000
    assert rows[-1].other_changes.cells == sketches.DEFAULT_NUM_CELLS
    assert_other_columns_pass_through(rows)


def test_reconciles_very_long_disjoint_texts(spark):
    versions = literal_table(
        spark,
        [(lines(range(40_000)), lines(range(40_000, 90_000)))],
        "text string, other string",
    )
    changes = (
        sketches.compare_versions(versions, "other").select("other_changes.*").first()
    )
    assert (len(changes.removed), len(changes.added), changes.likeness) == (
        40_000,
        50_000,
        0,
    )


def test_stored_fingerprints_decode_small_differences_and_return_null_for_large_ones(
    spark,
):
    docs = create_documents_df(
        spark,
        [(1, lines(range(500))), (2, lines(range(1, 502))), (3, lines(range(300)))],
    )
    fingerprints = [
        row.fingerprint for row in sketches.fingerprint_documents(docs).collect()
    ]
    pairs = literal_table(
        spark,
        [(fingerprints[0], other) for other in fingerprints],
        "old string, new string",
    )
    difference = sketches.decode_difference(
        *(sketches.from_fingerprint(col(name)) for name in pairs.columns)
    )
    sizes = [
        changes and tuple(map(len, changes))
        for (changes,) in pairs.select(difference).collect()
    ]
    assert sizes == [(0, 0), (1, 2), None]


def test_blank_texts_share_fingerprint_without_python_execution(spark):
    fingerprinted = sketches.fingerprint_documents(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, " \t\r\n")]).repartition(2)
    )
    assert_no_python_execution(fingerprinted)
    by_text = dict(fingerprinted.select("text", "fingerprint").collect())
    assert (
        by_text[None]
        == by_text[""]
        == by_text[" \t\r\n"]
        != by_text["a row without an id"]
    )
    assert fingerprinted.count() == len(EDGE_CASE_ROWS) + 1
    assert sketches.fingerprint_documents(create_documents_df(spark, [])).isEmpty()
