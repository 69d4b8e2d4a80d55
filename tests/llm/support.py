"""Synthetic documents and assertion helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringlink.sources.literals import literal_table

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    *(
        "doc",
        "version",
        "group",
        "offset",
        "spans",
        "start",
        "stop",
        "count",
        "words",
        "digest",
        "node",
        "size",
    ),
    *("label", "metadata", "input", "lane", "payload", "x", "a.b"),
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "NUL \0 and no-break\xa0space, 路 and 😀"),
    (903, "a row that comes twice"),
    (903, "a row that comes twice"),
]

# Two texts that collide under Spark's 32-bit hash.
HASH_COLLISION_TEXTS = ("text number 100005", "text number 7020")


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words of varying length, some with non-ASCII characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        f"{'é' * (word_id % 3)}w{word_id}{'x' * (word_id % 11)}" for word_id in word_ids
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in :data:`CLASHING_COLUMNS`."""
    return with_clashing_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def assert_other_columns_pass_through(rows: list) -> None:
    assert {
        row[name] == f"own {name}" for row in rows for name in CLASHING_COLUMNS
    } == {True}


def assert_no_python_execution(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
