"""Tests for column expressions on edge-case values."""

from datetime import datetime
from statistics import pstdev, stdev

import pytest

from ringlink.functions.measures import to_cents, floor_mean
from ringlink.functions.moments import Moments
from ringlink.functions.parsing import (
    code_or_null,
    is_honorific,
    street_of,
    text_or_null,
    parse_timestamp,
)
from ringlink.sources.literals import literal_table

NOON = datetime(2016, 2, 29, 12, 0, 59)
INVALID_TIMESTAMPS = (
    None,
    "",
    "999999",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:60",
    "0000-01-01 00:00:00",
    "2018-1-1 10:00:00",
    "2018-01-01T10:00:00",
    "2018-01-01",
    " 2018-01-01 10:00:00",
    "2018-01-01 10:00:00\n",
    "2018-01-01 10:00:00.",
    "2018-01-01 10:00:00Z",
)
# The addresses and names are synthetic test data.
PARSER_CASES = {
    text_or_null: {
        **dict.fromkeys((None, "", "   ", "999999")),
        " 999999": " 999999",
        "\t": "\t",
        "　": "　",
    },
    code_or_null: {
        "040": 40,
        "999999999": 999999999,
        **dict.fromkeys((None, "", "-1", " 1", "1\n", "１", "1" * 10)),
    },
    street_of: {
        "甲市 乙路12号": "甲市 乙路",
        " 乙路 B座": " 乙路 ",
        "乙路yz(东)": "乙路yz(东)",
        "路😀" * 2000 + "1": "路😀" * 2000,
        **dict.fromkeys((None, "12号", "  12号", "999999", " ")),
    },
    is_honorific: {
        "乙先生": True,
        "丙 小姐收": True,
        "先生": False,
        "A女士": False,
        "乙丙": False,
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsing(spark, parse):
    text_df = literal_table(
        spark, [(text,) for text in PARSER_CASES[parse]], "text string"
    )
    assert dict(text_df.select("text", parse("text")).collect()) == PARSER_CASES[parse]


def test_parse_timestamp_accepts_only_valid_times_in_expected_format(spark):
    expected = {
        str(NOON): str(NOON),
        f"{NOON}.9999999999": str(NOON),
        **dict.fromkeys(INVALID_TIMESTAMPS),
    }
    text_df = literal_table(spark, [(text,) for text in expected], "text string")
    assert (
        dict(text_df.select("text", parse_timestamp("text").cast("string")).collect())
        == expected
    )


def test_to_cents_rounds_half_away_from_zero_and_never_raises(spark):
    amounts = literal_table(
        spark,
        [(0.125,), (-0.125,), (19.99,), (None,), (float("inf"),)],
        "amount double",
    )
    assert [row[0] for row in amounts.selectExpr(to_cents("amount")).collect()] == [
        13,
        -13,
        1999,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([1, 2], 1), ([-1, -2, None], -2), ([None], None), ([2**62] * 3, 2**62)],
)
def test_floor_mean(spark, values, mean):
    assert (
        literal_table(spark, zip(values), "x bigint")
        .selectExpr(floor_mean("x"))
        .first()[0]
        == mean
    )


def test_stddev_of_constant_values_is_exactly_zero_across_partitions(spark):
    moments = Moments("m")
    sums = spark.range(0, 343, numPartitions=7).agg(*moments.of("86399"))
    assert sums.selectExpr(moments.deviation()).first()[0] == 0.0


def test_merged_weighted_moments_match_repeated_rows(spark):
    rows = [(1, 86399, 1000), (1, 86398, 1), (2, 86390, 3), (2, None, 9)]
    repeated = [value for _, value, weight in rows if value for _ in range(2 * weight)]
    moments = Moments("m")
    groups = (
        literal_table(spark, rows, "g int, x int, w int")
        .groupBy("g")
        .agg(*moments.of("x", "w"))
    )
    pooled = groups.agg(*moments.merged("2")).selectExpr(
        moments.deviation(), moments.deviation(sample=True)
    )
    assert tuple(pooled.first()) == pytest.approx(
        (pstdev(repeated), stdev(repeated)), rel=1e-13
    )
