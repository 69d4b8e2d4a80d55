"""Tests for format-preserving, consistent pseudonymisation. All PII in this file is synthetic."""

import re
from datetime import datetime
from hashlib import sha256
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from ringlink.llm.pseudonyms import feistel, pseudonymise
from ringlink.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    assert_no_python_execution,
    create_documents_df,
)

CARDS = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
PHONES = [
    "+1 (013) 555-0142",
    "(013) 555-0142",
    "013-555-0142",
    "+10135550142",
    "013 555 0142",
]
DATES = {
    "2020-02-29": "%Y-%m-%d",
    "2020/02/29": "%Y/%m/%d",
    "29.02.2020": "%d.%m.%Y",
    "02/29/2020": "%m/%d/%Y",
}
DATES |= {"29/02/2020": "%d/%m/%Y", "2/29/2020": "%m/%d/%Y", "29/2/2020": "%d/%m/%Y"}
MONTH_NAME_DATES = {"29 February 2020": "%d %B %Y", "February 29, 2020": "%B %d, %Y"}
SINGLE_DIGIT_DAY_DATES = {
    "05 March 2020": "%d %B %Y",
    "5 March 2020": "%d %B %Y",
    "3/5/2020": "%m/%d/%Y",
}
IBANS = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]
IBANS += [value.lower() for value in IBANS]
LONG_CARDS = ["6011000000000000001", "6011 0000 0000 0000 001"]
EMAILS = ["jo.doe+7@mail.example.com", "Al_9@mail.example.com", "x@mail.example.com"]
OTHER_PII = [
    "192.0.2.1",
    "123-45-6789",
    "+49 30 901820",
    "3782 822463 10005",
    "1900-01-01",
    "2099-12-31",
]
INTERNATIONAL_PII = [
    "BE68 5390 0754 7034",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    "иван@пример.com",
    "çéñá@example.com",
]
VALID_PII = [
    *CARDS,
    *PHONES,
    *DATES,
    *MONTH_NAME_DATES,
    *SINGLE_DIGIT_DAY_DATES,
    *IBANS,
    *LONG_CARDS,
    *EMAILS,
    *OTHER_PII,
    *INTERNATIONAL_PII,
]
INVALID_PII = [
    *(
        "4111111111111112",
        "2021-02-29",
        "2020-13-01",
        "256.1.1.1",
        "1.2.3.4.5",
        "666-12-3456",
        "123-00-4567",
    ),
    *(
        "GB83WEST12345698765432",
        "Version 2.0",
        "0.4111111111111111",
        "a4111111111111111",
        "+2 3",
        "@home",
        "12345",
    ),
    *(
        "30 February 2020",
        "April 31, 2020",
        "May 2020",
        "31.04.2020",
        "2020 4111 1111 1111 1112",
    ),
]

# (template, *values) cases where a PII match could extend into the adjacent text.
ADJACENT_TEXT_CASES = [
    ("in 2020 {}", CARDS[1]),
    ("{} 2020", CARDS[1]),
    ("2020 1999 {}", CARDS[1]),
    ("1999 {} {} 123", CARDS[1], CARDS[1]),
    ("{} {}", CARDS[1], PHONES[-1]),
    ("{} {}", CARDS[1], CARDS[1]),
    ("{} {}", CARDS[1], "2020-02-29"),
    ("{} BANK", INTERNATIONAL_PII[0]),
    ("{} 250 EUR", INTERNATIONAL_PII[0]),
    *(
        ("{} {}", "+49 30 901820", value)
        for value in (CARDS[1], PHONES[2], "192.0.2.1", "29 February 2020")
    ),
    ("卡号{}或{}联系", CARDS[0], EMAILS[0]),
]


def shape(text):
    for char_range in ("0-9", "A-Z", "a-z", "ß-ö", "а-џ"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rows(spark):
    adjacent_pii = " ".join([PHONES[0], CARDS[0], OTHER_PII[0], EMAILS[0]])
    stress_texts = [
        "; ".join(VALID_PII * 20),
        adjacent_pii,
        "7" * 200_000 + "a@" * 9999,
    ]
    texts = [
        *(f"see {value}." for value in VALID_PII + INVALID_PII),
        *stress_texts,
        "at 2020-02-29T10:00:00",
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS]
    ).withColumn("original", col("text"))
    return pseudonymise(docs_df, "key").collect()


@pytest.fixture(scope="module")
def pseudonym(rows):
    return {row.original[4:-1]: row.text[4:-1] for row in rows if row.text}


@pytest.mark.parametrize("radices", [[7], [3, 5], [2, 3, 2, 4, 3]])
def test_feistel_is_invertible_permutation_of_domain(spark, radices):
    domain = [list(point) for point in product(*map(range, radices))]
    points_df = literal_table(spark, zip(domain), "point array<int>")
    permuted_df = points_df.withColumn(
        "image", feistel(col("point"), lit(radices), lit("key"))
    )
    actual = permuted_df.withColumn(
        "back", feistel(col("image"), lit(radices), lit("key"), inverse=True)
    ).collect()
    assert (
        sorted(row.image for row in actual) == domain != [row.image for row in actual]
    )
    assert all(row.back == row.point for row in actual)


def test_replaces_only_valid_pii_and_preserves_format(rows, pseudonym):
    assert all(pseudonym[value] != value for value in VALID_PII)
    variable_length_pii = (
        "192.0.2.1",
        *MONTH_NAME_DATES,
        "05 March 2020",
        "5 March 2020",
    )
    assert all(
        shape(pseudonym[value]) == shape(value)
        for value in VALID_PII
        if value not in variable_length_pii
    )
    assert [pseudonym[value] for value in INVALID_PII] == INVALID_PII
    expected_counts = (
        [1] * len(VALID_PII)
        + [0] * len(INVALID_PII)
        + [20 * len(VALID_PII), 4, 0, 1]
        + [0] * len(EDGE_CASE_ROWS)
    )
    assert [row.n_pseudonyms for row in rows] == expected_counts
    assert all(row.text == row.original for row in rows if not row.n_pseudonyms)
    assert_other_columns_pass_through(rows)


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonym):
    (card,) = {extract_digits(pseudonym[value]) for value in CARDS}
    assert (
        sum(sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(card[::-1]))
        % 10
        == 0
    )
    (iban,) = {pseudonym[value].replace(" ", "").upper() for value in IBANS}
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    (parsed_date,) = {
        datetime.strptime(pseudonym[value], fmt)
        for value, fmt in (DATES | MONTH_NAME_DATES).items()
    }
    assert 1900 <= parsed_date.year <= 2099
    assert (
        len(
            {
                datetime.strptime(pseudonym[value], fmt)
                for value, fmt in SINGLE_DIGIT_DAY_DATES.items()
            }
        )
        == 1
    )
    assert len({extract_digits(pseudonym[value]) for value in LONG_CARDS}) == 1
    assert pseudonym["+49 30 901820"].startswith("+49 ")
    assert len({extract_digits(pseudonym[value])[-10:] for value in PHONES}) == 1
    assert len({pseudonym[value].partition("@")[2] for value in EMAILS}) == 1
    assert ip_address(pseudonym["192.0.2.1"])
    assert not any(
        pseudonym[value].startswith(value[:4])
        for value in INTERNATIONAL_PII
        if "@" in value
    )


def reference_feistel(state, radices, pii_type):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    state = list(state)
    for round_index in range(10):
        seed = sha256_hex(
            f"{sha256_hex(f'{pii_type}/key')}/{round_index}/{radices}/{state[1 - round_index % 2 :: 2]}"
        )
        for i in range(round_index % 2, len(state), 2):
            state[i] = (state[i] + int(sha256_hex(f"{seed}{i}")[:15], 16)) % radices[i]
    return state


def test_pseudonyms_match_reference_feistel(pseudonym):
    def permute_digits(digits, pii_type):
        return "".join(
            map(str, reference_feistel(map(int, digits), [10] * len(digits), pii_type))
        )

    assert pseudonym["192.0.2.1"] == ".".join(
        map(str, reference_feistel([192, 0, 2, 1], [256] * 4, "ipv4"))
    )
    assert extract_digits(pseudonym["+49 30 901820"]) == "49" + permute_digits(
        "30901820", "phone"
    )
    assert pseudonym[CARDS[0]][:-1] == "4" + permute_digits(CARDS[0][1:-1], "card")
    year, month, day = reference_feistel([120, 2, 4], [200, 9, 9], "date")
    assert pseudonym["3/5/2020"] == f"{month + 1}/{day + 1}/{year + 1900}"


def test_month_ends_map_to_distinct_valid_dates_and_round_trip(spark):
    month_end_expr = (
        "date_format(last_day(add_months(date'2000-01-01', int(id))), 'dd/MM/yyyy')"
    )
    dates_df = spark.range(0, 240, numPartitions=1).selectExpr(
        f"{month_end_expr} AS text", f"{month_end_expr} AS original"
    )
    pseudonymised_rows = pseudonymise(dates_df, "key").collect()
    assert (
        len({datetime.strptime(row.text, "%d/%m/%Y") for row in pseudonymised_rows})
        == 240
    )
    pseudonymised_df = literal_table(
        spark, [row[:2] for row in pseudonymised_rows], "text string, original string"
    )
    assert all(
        row.text == row.original
        for row in pseudonymise(pseudonymised_df, "key", restore=True).collect()
    )


def test_pseudonyms_are_independent_of_adjacent_text(spark, pseudonym):
    texts = [template.format(*values) for template, *values in ADJACENT_TEXT_CASES]
    actual = pseudonymise(
        create_documents_df(spark, list(enumerate(texts))), "key"
    ).collect()
    assert [row.text for row in actual] == [
        template.format(*map(pseudonym.get, values))
        for template, *values in ADJACENT_TEXT_CASES
    ]


def test_restore_requires_same_key(spark, rows):
    pseudonymised_df = create_documents_df(
        spark, [(row.doc_id, row.text) for row in rows]
    )
    assert [
        row.text
        for row in pseudonymise(pseudonymised_df, "key", restore=True).collect()
    ] == [row.original for row in rows]
    assert (
        pseudonymise(pseudonymised_df, "another", restore=True).first().text
        != rows[0].original
    )


def test_uses_no_python_udfs_and_rejects_empty_key(spark):
    pseudonymised_df = pseudonymise(
        spark.range(0, 1).selectExpr("string(id) AS text").where("text = 'none'"), "key"
    )
    assert_no_python_execution(pseudonymised_df)
    assert pseudonymised_df.collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(create_documents_df(spark, []), "")
