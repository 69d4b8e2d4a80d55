"""Text file I/O for TSV reports and manually maintained lists."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringlink.functions.parsing import TIME_FORMAT
from ringlink.sources.raw import SOURCE_SCHEMAS

# Receiver fields and log text contain tabs, newlines, quotes and surrounding whitespace, which must all round-trip.
_REPORT_FORMAT = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIME_FORMAT,
}


def write_report(df: DataFrame, path: str) -> None:
    """Write TSV files, each with a header, to the new folder ``path``."""
    df.write.options(**_REPORT_FORMAT, extension="tsv").csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    # Unquoted empty fields are always null. A unique nullValue stops quoted empty strings from being read as null too.
    return (
        spark.read.schema(schema)
        .options(**_REPORT_FORMAT, multiLine=True, nullValue=uuid4().hex)
        .csv(path)
    )


def read_whitelist_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 phone whitelist into a ``raw_line`` column. Accepts CR, LF and CRLF line endings."""
    return spark.read.schema(SOURCE_SCHEMAS["phone_whitelist"]).text(path)
