"""Format-preserving pseudonymisation of PII, using only built-in Spark functions.

Each value that passes its format's validation is encoded as mixed-radix digits. A keyed Feistel network permutes the
digit string (Bellare, Rogaway and Spies, "The FFX mode of operation", 2010), and the result is rendered in the original
format with recomputed check digits. For a given key, the mapping is deterministic across documents regardless of
spacing or punctuation, collision-free, and reversible by anyone who has the key.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_format,
    day,
    format_string,
    get,
    greatest,
    left,
    lit,
    lower,
    lpad,
    month,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from ringlink.llm.frames import let, temp_column_name

_FEISTEL_ROUNDS = 10
_ALPHANUMERIC = "[0-9A-Za-z]"

# The first and last code point of each range within which a character is permuted: ASCII, Latin, Greek and Cyrillic.
_ALPHABETS = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "ßö",
    "øÿ",
    "Āɏ",
    "ΑΡ",
    "ΣΩ",
    "άώ",
    "ЀЯ",
    "аџ",
)
_PERMUTABLE_CHAR = f"[{''.join(f'{first}-{last}' for first, last in _ALPHABETS)}]"

# Country codes in the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# The first matching format wins, so a slash-separated date is parsed day-first only if it cannot be month-first.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "MM/dd/yyyy": rf"(?:0\d|1[0-2])/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"(?:[1-9]|1[0-2])/[1-9]\d?/{_YEAR}",
    "d/M/yyyy": rf"[1-3]\d/[1-9]/{_YEAR}",
    "dd MMMM yyyy": rf"\d\d {_MONTH} {_YEAR}",
    "d MMMM yyyy": rf"[1-9] {_MONTH} {_YEAR}",
    "MMMM dd, yyyy": rf"(?=[A-Z]){_MONTH} \d\d, {_YEAR}",
    "MMMM d, yyyy": rf"(?=[A-Z]){_MONTH} [1-9], {_YEAR}",
}

# Months and days are permuted within these ranges, which preserves their width and any day/month ambiguity.
_FIRST_YEAR, _YEARS = 1900, 200
_DATE_RANGES = ((1, 9), (10, 12), (13, 31))
# About 1 in 30 permuted dates is invalid and is permuted again (cycle walking), so this limit suffices in practice.
_MAX_DATE_ATTEMPTS = 32

# One- and two-digit international calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)

_CARD_INDUSTRY_DIGIT = "[2-6]"
# Lengths in characters of a digit group with its separator, and of grouped 16- and 19-digit card numbers.
_GROUP_WIDTH = 5
_GROUPED_CARD = 19
_LONG_GROUPED_CARD = 23

# Maps (digits, radices) to permuted digits.
_Permutation = Callable[[Column, Column], Column]


def feistel(
    digits: Column, radices: Column, key: Column, *, inverse: bool = False
) -> Column:
    """Permute an array of mixed-radix digits with a keyed Feistel network.

    The two halves are the even and odd indices. Each round adds to one half a SHA-256 hash of the key, the radices
    and the other half.
    """
    rounds = (
        sequence(lit(_FEISTEL_ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(_FEISTEL_ROUNDS - 1))
    )

    def permute(radices: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            other_half = F.filter(
                state, lambda _, index: (index + round_index) % 2 == 1
            )
            seed = sha2(
                concat_ws(
                    "/",
                    key,
                    *(
                        part.cast("string")
                        for part in (round_index, radices, other_half)
                    ),
                ),
                256,
            )

            def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
                shift = conv(
                    sha2(concat(seed, index.cast("string")), 256).substr(1, 15), 16, 10
                ).cast("bigint")
                shifted = pmod(
                    digit - shift if inverse else digit + shift, radices[index]
                ).cast("int")
                return when((index + round_index) % 2 == 0, shifted).otherwise(digit)

            return let(
                seed,
                lambda seed: transform(
                    state, lambda digit, index: shift_digit(digit, index, seed)
                ),
            )

        return aggregate(rounds, digits.cast("array<int>"), apply_round)

    return let(radices, permute)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _case_when(cases: Iterator[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    return reduce(lambda acc, case: acc.when(*case), cases, when(*next(cases)))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    return array_join(
        zip_with(split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)),
        "",
    )


def _permute_characters(text: Column, permute: _Permutation) -> Column:
    """Permute the digits and letters of ``text`` within their alphabets, leaving other characters unchanged."""

    def lookup_by_alphabet(character: Column, values: list[int]) -> Column:
        return _case_when(
            (character <= last, lit(value))
            for (_, last), value in zip(_ALPHABETS, values)
        )

    def get_offset(character: Column) -> Column:
        return lookup_by_alphabet(character, [ord(first) for first, _ in _ALPHABETS])

    def get_radix(character: Column) -> Column:
        return lookup_by_alphabet(
            character, [ord(last) - ord(first) + 1 for first, last in _ALPHABETS]
        )

    def permute_array(characters: Column) -> Column:
        digits = transform(
            characters, lambda character: F.ascii(character) - get_offset(character)
        )
        permuted = permute(digits, transform(characters, get_radix))
        return zip_with(
            characters,
            permuted,
            lambda original, digit: format_string("%c", get_offset(original) + digit),
        )

    return _replace_matches(
        text,
        _PERMUTABLE_CHAR,
        let(_extract_matches(text, _PERMUTABLE_CHAR), permute_array),
    )


def _pseudonymise_email(value: Column, permute: _Permutation) -> Column:
    """Permute the local part and domain separately, so addresses that share a domain still do. Preserve the TLD."""
    local_part, domain, tld = (
        regexp_extract(value, r"(.*@)(.*)(\..*)", group) for group in (1, 2, 3)
    )
    return concat(
        array_join(
            transform(
                array(local_part, domain),
                lambda part: _permute_characters(part, permute),
            ),
            "",
        ),
        tld,
    )


def _iban_remainder(country_and_check: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(
        _extract_matches(concat(account, country_and_check), _ALPHANUMERIC),
        lit(0),
        update_remainder,
    )


def _pseudonymise_iban(value: Column, permute: _Permutation) -> Column:
    """Pseudonymise an IBAN, preserving its country code and letter case."""
    country = upper(value.substr(1, 2))
    account = upper(substr(value, lit(5)))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00")), account)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    def restore_case(iban: Column) -> Column:
        return when(value.startswith(country), iban).otherwise(lower(iban))

    return when(
        build_iban(account) == upper(value),
        let(let(_permute_characters(account, permute), build_iban), restore_case),
    )


def _with_luhn_digit(head: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(
        reverse(_extract_matches(head, r"\d")).cast("array<int>"), weight_digit
    )
    return concat(
        head,
        pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast("string"),
    )


def _pseudonymise_card(value: Column, permute: _Permutation) -> Column:
    """Pseudonymise card numbers, preserving the leading industry digit. Digit groups are scanned left to right."""

    def is_valid(number: Column) -> Column:
        return number.rlike(f"^{_CARD_INDUSTRY_DIGIT}") & (
            _with_luhn_digit(left(number, F.length(number) - 1)) == number
        )

    def pseudonymise_number(number: Column) -> Column:
        middle = _permute_characters(
            substr(number, lit(2), F.length(number) - 2), permute
        )
        return when(
            number.isNotNull(),
            let(concat(number.substr(1, 1), middle), _with_luhn_digit),
        )

    def replace_card_at(acc: Column, start: Column) -> Column:
        remaining = substr(value, start + 1, lit(_LONG_GROUPED_CARD + 1))
        candidates = array(
            remaining.substr(1, _GROUPED_CARD),
            when(F.length(remaining) == _LONG_GROUPED_CARD, remaining),
        )
        card = when(
            F.length(acc) <= start,
            get(F.filter(array_compact(candidates), is_valid), 0),
        )
        skipped = substr(value, F.length(acc) + 1, start - F.length(acc))
        return nvl(concat(acc, skipped, let(card, pseudonymise_number)), acc)

    def append_suffix(acc: Column) -> Column:
        return when(acc != "", concat(acc, substr(value, F.length(acc) + 1)))

    starts = sequence(
        lit(0), greatest(F.length(value) - _GROUPED_CARD, lit(0)), lit(_GROUP_WIDTH)
    )
    return aggregate(starts, lit(""), replace_card_at, append_suffix)


def _pseudonymise_phone(value: Column, permute: _Permutation) -> Column:
    """Preserve the calling code and permute at most ten digits, so a number maps consistently with or without it."""
    pattern = rf"^((?:{_CALLING_CODE})?+.*?)((?:\D*\d){{1,10}})$"
    prefix, suffix = (regexp_extract(value, pattern, group) for group in (1, 2))
    return when(
        regexp_count(value, lit(r"\d")).between(8, 15),
        concat(prefix, _permute_characters(suffix, permute)),
    )


def _pseudonymise_ssn(value: Column, permute: _Permutation) -> Column:
    """Permute within the valid SSNs: no part is zero, and the area is neither 666 nor above 899."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    digits = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + when(parts[0] < 665, 1).otherwise(2),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permute(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymise_ipv4(value: Column, permute: _Permutation) -> Column:
    return array_join(
        permute(split(value, r"\."), lit([256] * 4)).cast("array<string>"), "."
    )


def _pseudonymise_date(value: Column, permute: _Permutation) -> Column:
    """Pseudonymise a date consistently across all supported formats."""

    def apply_matching_format(func: Callable[[str], Column]) -> Column:
        return _case_when(
            (value.rlike(f"^{pattern}$"), func(fmt))
            for fmt, pattern in _DATE_LAYOUTS.items()
        )

    def lookup_by_range(number: Column, func: Callable[[int, int], int]) -> Column:
        return _case_when(
            (number <= last, lit(func(first, last))) for first, last in _DATE_RANGES
        )

    def permute_date(date: Column) -> Column:
        year, *month_and_day = F.year(date), month(date), day(date)
        offsets = array(
            lit(_FIRST_YEAR),
            *(lookup_by_range(part, lambda first, _: first) for part in month_and_day),
        )
        radices = array(
            lit(_YEARS),
            *(
                lookup_by_range(part, lambda first, last: last - first + 1)
                for part in month_and_day
            ),
        )

        def decode_date(digits: Column) -> Column:
            parts = zip_with(
                digits, offsets, lambda digit, offset: (digit + offset).cast("string")
            )
            return array_join(parts, "-").try_cast("date")

        def cycle_walk(digits: Column, attempt: Column) -> Column:
            return when(
                (attempt > 1) & decode_date(digits).isNotNull(), digits
            ).otherwise(permute(digits, radices))

        digits = zip_with(
            array(year, *month_and_day), offsets, lambda part, offset: part - offset
        )
        new_date = aggregate(
            sequence(lit(1), lit(_MAX_DATE_ATTEMPTS)), digits, cycle_walk, decode_date
        )
        return when(
            date.isNotNull(),
            let(
                new_date,
                lambda permuted: apply_matching_format(
                    lambda fmt: date_format(permuted, fmt)
                ),
            ),
        )

    return let(apply_matching_format(lambda fmt: try_to_date(value, fmt)), permute_date)


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. ``rewrite`` returns the pseudonym for a match of ``pattern``, or null if it fails validation."""

    name: str
    pattern: str
    rewrite: Callable[[Column, _Permutation], Column]


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
_DATE = rf"(?=[\dA-S])(?:{'|'.join(_DATE_LAYOUTS.values())})"
_SSN = r"\d{3}-\d\d-\d{4}"
_DIGIT_GROUP = r"(?:[ -]\d{4})"
_REGISTERED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# Lowercase IBANs must use standard spacing, to avoid matching ordinary words.
_LOWER_CASE_IBAN = "|".join(
    rf"(?:{countries.lower().replace(' ', '|')})\d\d(?:[a-z\d]{{{length - 4}}}"
    rf"|(?: [a-z\d]{{4}}){{{(length - 5) // 4}}} [a-z\d]{{{(length - 5) % 4 + 1}}})"
    for length, countries in _IBAN_COUNTRIES.items()
)
_OTHER_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"

# Stops a variable-length match from consuming the start of the next PII value.
_NOT_FOLLOWED_BY_PII = rf"(?! (?:{_IPV4}|{_DATE}|{_SSN}|\d{{3}}-\d{{3}}-\d{{4}}|\d{{4}}{_DIGIT_GROUP}{{3}}(?!{_DIGIT_GROUP})))"

# If several formats match at the same position, the first takes precedence.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\p{LC}\w][\p{LC}\w.%+-]{0,63}@(?:[\p{LC}\d-]{1,63}\.){1,8}\p{LC}{2,24}",
        _pseudonymise_email,
    ),
    _PiiFormat(
        "iban",
        rf"(?=[A-Za-z]{{2}}\d)(?:{_REGISTERED_IBAN}|{_OTHER_IBAN}|{_LOWER_CASE_IBAN})",
        _pseudonymise_iban,
    ),
    _PiiFormat("ipv4", _IPV4, _pseudonymise_ipv4),
    _PiiFormat("date", _DATE, _pseudonymise_date),
    _PiiFormat("ssn", _SSN, _pseudonymise_ssn),
    _PiiFormat(
        "card",
        rf"(?<!\d\.)(?:{_CARD_INDUSTRY_DIGIT}\d{{3}}(?:\d{{9,15}}|[ -]\d{{6}}[ -]\d{{4,5}})"
        rf"|\d{{4}}{_DIGIT_GROUP}{{3}}(?:{_DIGIT_GROUP}(?![-./@]\w| \d{{6}} )){{0,252}}(?:[ -]\d{{3}}(?![-./@]\w| \d))?)",
        _pseudonymise_card,
    ),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
        rf"|\+[2-9]\d{{0,2}}(?: ?\(\d{{1,4}}\))?(?:[ .-]?\d){{5}}(?:{_NOT_FOLLOWED_BY_PII}[ .-]?\d){{0,7}}",
        _pseudonymise_phone,
    ),
)

# A match must not be adjacent to a digit or cased letter, except for the T between a date and its time. Uncased
# letters are allowed because scripts such as Chinese often put no spaces around a value.
_PII_CANDIDATE = rf"(?<![\p{{LC}}\d])(?:{'|'.join(fmt.pattern for fmt in _PII_FORMATS)})(?:(?![\p{{LC}}\d])|(?=T\d\d:))"


def pseudonymise_text(text: Column, key: str, *, restore: bool = False) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``count`` of PII values replaced.

    Supports email addresses in Latin, Greek or Cyrillic letters, IPv4 addresses, IBANs (modulo 97), payment cards
    (Luhn), North American and international phone numbers, US social security numbers, and valid dates from 1900 to
    2099 as 2020-12-31, 2020/12/31, 31.12.2020, 12/31/2020, 31/12/2020, 31 December 2020 or December 31, 2020, the last
    four with or without leading zeros. Invalid values and all other text are left unchanged. Card numbers in one
    contiguous sequence of digit groups count as a single value.

    ``restore`` reverses pseudonymisation with the same key, with one exception: each digit group adjacent to a grouped
    card number has a one in ten chance of being mistaken for part of it.

    Null text stays null, with a count of 0. The query plan contains keys derived from ``key``, so event logs are as
    sensitive as the key itself.
    """
    if not key:
        raise ValueError("A pseudonym key must not be empty")

    def pseudonymise_value(value: Column) -> Column:
        def build_case(fmt: _PiiFormat) -> tuple[Column, Column]:
            derived_key = lit(hashlib.sha256(f"{fmt.name}/{key}".encode()).hexdigest())
            pseudonym = fmt.rewrite(
                value,
                lambda digits, radices: feistel(
                    digits, radices, derived_key, inverse=restore
                ),
            )
            return value.rlike(f"^(?:{fmt.pattern})$"), pseudonym

        return _case_when(map(build_case, _PII_FORMATS))

    def replace_candidates(candidates: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            new_text = _replace_matches(
                text,
                _PII_CANDIDATE,
                zip_with(pseudonyms, candidates, lambda new, old: nvl(new, old)),
            )
            return struct(
                new_text.alias("text"), size(array_compact(pseudonyms)).alias("count")
            )

        return when(
            size(candidates) > 0,
            let(transform(candidates, pseudonymise_value), build_result),
        )

    unchanged = struct(text.alias("text"), lit(0).alias("count"))
    return coalesce(
        when(
            text.rlike("[0-9@]"),
            let(_extract_matches(text, _PII_CANDIDATE), replace_candidates),
        ),
        unchanged,
    )


def pseudonymise(docs: DataFrame, key: str, *, restore: bool = False) -> DataFrame:
    """Apply :func:`pseudonymise_text` to the ``text`` column and add ``n_pseudonyms``.

    Rows are processed independently, and empty input gives empty output. Text length is limited only by task memory,
    which must hold a few copies of the text.
    """
    result_col = temp_column_name()
    updates = {
        "text": col(result_col)["text"],
        "n_pseudonyms": col(result_col)["count"].cast("bigint"),
    }
    return (
        docs.withColumn(
            result_col, pseudonymise_text(col("text"), key, restore=restore)
        )
        .withColumns(updates)
        .drop(result_col)
    )
