"""Parse the warehouse's loosely typed string columns. Malformed values become null instead of raising errors."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The warehouse's sentinel values for missing text and unknown codes, and its timestamp format.
MISSING_TEXT = "999999"
UNKNOWN_CODE = 999999
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"
_CODE = r"^\d{1,9}\z"
# The house number starts at the first character in the range U+0030 to U+0078; the prefix must not be blank.
_STREET = "^ *+[^0-x]+"
# A family name followed by Mr, Ms or Miss.
_HONORIFIC = "[^0-x](先生|女士|小姐)"


def text_or_null(text: str) -> Column:
    """Return the text unchanged, or null if it is empty, only spaces or the missing-value sentinel."""
    return expr(f"if(trim({text}) <> '' AND {text} <> '{MISSING_TEXT}', {text}, NULL)")


def parse_timestamp(text: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp, truncating fractional seconds."""
    return expr(
        f"if({text} RLIKE r'{_TIME}', try_cast(left({text}, 19) AS timestamp), NULL)"
    )


def in_date_range(
    timestamp_col: str, start_date: date, end_date: date | None = None
) -> str:
    """Return a SQL predicate for ``timestamp_col`` between ``start_date`` and an optional ``end_date``, inclusive.

    Valid timestamp strings sort chronologically, so the predicate uses the raw ``<timestamp_col>_text`` column.
    This allows predicate pushdown to the Parquet scan, which skips files outside the date range.
    """
    end_filter = (
        f" AND {timestamp_col}_text < '{end_date + timedelta(days=1)}'"
        if end_date
        else ""
    )
    return f"{timestamp_col}_text >= '{start_date}'{end_filter} AND {timestamp_col} IS NOT NULL"


def code_or_null(text: str) -> Column:
    """Parse a string of one to nine ASCII digits as an integer; return null otherwise."""
    return expr(f"if({text} RLIKE r'{_CODE}', try_cast({text} AS int), NULL)")


def street_of(address: str) -> Column:
    """Extract the untrimmed address prefix before the house number; null if the prefix is empty or only spaces."""
    return expr(f"regexp_substr({address}, '{_STREET}')")


def is_honorific(name: str) -> Column:
    """Check whether a receiver name contains an honorific, which makes it a weak identifier."""
    return expr(f"{name} RLIKE '{_HONORIFIC}'")
