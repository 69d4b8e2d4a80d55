"""Write web pages to WARC 1.1 archives and read them back, reassembling segmented records.

An archive is a sequence of gzip members, one per record. A large response is stored as a first segment followed by
continuation records, which may be in other files, and its HTTP body may use chunked transfer encoding. All I/O goes
through Spark's built-in data sources, so any file system Spark supports works and failed tasks leave no partial files.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    nvl,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    when,
)

from ringlink.llm.frames import with_lookup_columns, materialise_to_parquet
from ringlink.operators.joins import broadcast_if_small
from ringlink.session import clone_session

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_MAX_BATCH_RECORDS = 512
_MAX_BATCH_BYTES = 8 << 20
_MAX_HEADER_BYTES = 1 << 20
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each record column to its WARC header field. The last one, page-id, is a custom field.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
    "page_id": "page-id",
}
_PARSED_SCHEMA = (
    ", ".join(f"{name} string" for name in (*_FIELDS, "problem")) + ", block binary"
)

# Disable file splitting and packing, so Spark's text source reads each file as its own partition.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 8 << 10,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC archives to ``folder``, which must not exist yet.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest ID is written as a response and the others as revisits of it. Payloads over ``chunk_bytes`` are
    chunked, blocks over ``segment_bytes`` are segmented, and each file holds at most ``archive_bytes`` of blocks.

    Null HTML is treated as empty, null URLs are omitted, and other URLs are percent-encoded. A page with a null ID is
    always a response and is never referenced. Every row, including duplicates, gets a unique record ID. Rows that tie
    for the smallest ID are all responses, and the revisits refer to one with the smallest URL.
    """
    if not 0 < segment_bytes <= archive_bytes or chunk_bytes < 1:
        raise ValueError(
            "A chunk and a segment need at least one byte, and a segment must fit into an archive"
        )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BATCH_RECORDS):
                rows = batch[start : start + _MAX_BATCH_RECORDS].to_pylist()
                records = (
                    record
                    for page in rows
                    for record in _build_page_records(
                        page, warc_date, segment_bytes, chunk_bytes
                    )
                )
                yield pa.record_batch(
                    {
                        "member": pa.array(
                            map(_gzip_without_last_byte, records), pa.binary()
                        )
                    }
                )

    gzip_members = _with_references(pages, min_revisit_bytes).mapInArrow(
        build_gzip_members, "member binary"
    )
    writer = gzip_members.selectExpr("cast(member AS string)").write
    writer.option("maxRecordsPerFile", archive_bytes // segment_bytes).text(
        folder, lineSep="\0"
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text sink restores as the line separator.

    A gzip member under 16 MiB uncompressed always ends in zero. Otherwise an empty member is appended to provide one.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _with_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign a ``record_id`` to one response per duplicate payload, and set it as ``refers_to`` on the revisits."""
    payloads = pages.selectExpr(
        "page_id", "url", "cast(nvl(html, '') AS binary) AS payload"
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    originals = materialise_to_parquet(
        _find_duplicate_payloads(
            payloads.where(F.length("payload") >= min_revisit_bytes)
        )
    )

    def build_reference_columns(original: Column) -> dict[str, Column]:
        is_original = nvl(col("page_id") == original["page_id"], lit(False))
        return {
            "record_id": when(is_original, original["record_id"]),
            "refers_to": when(
                col("page_id") > original["page_id"], original["record_id"]
            ),
            "is_tied": is_original & original["is_tied"],
        }

    annotated = with_lookup_columns(
        payloads,
        {"digest": col("digest")},
        broadcast_if_small(originals),
        build_reference_columns,
    )
    if originals.where("is_tied").isEmpty():
        return annotated
    return annotated.where("NOT is_tied").unionByName(
        _break_ties(annotated.where("is_tied"))
    )


def _find_duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Return the smallest ``page_id``, a ``record_id`` and a tie flag for each ``digest`` shared by several pages."""
    page_counts = (
        payloads.where("page_id IS NOT NULL").groupBy("digest", "page_id").count()
    )
    agg_exprs = map(
        expr,
        (
            "min(page_id) AS page_id",
            "min_by(count, page_id) > 1 AS is_tied",
            "count(*) AS pages",
        ),
    )
    id_hash = md5(concat_ws("/", col("page_id").cast("string"), "digest"))
    record_id = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return (
        page_counts.groupBy("digest")
        .agg(*agg_exprs)
        .where("pages > 1")
        .drop("pages")
        .withColumn("record_id", record_id)
    )


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Keep each ``record_id`` on one row only. Row numbers are materialised so that retries pick the same row."""
    numbered = materialise_to_parquet(
        tied_rows.withColumn("number", monotonically_increasing_id())
    )
    selected = numbered.groupBy("record_id").agg(
        F.min(struct("url", "number"))["number"].alias("number")
    )
    join_keys = {"number": col("number")}
    return with_lookup_columns(
        numbered,
        join_keys,
        selected,
        lambda matched: {"record_id": matched["record_id"]},
    ).drop("number")


def _new_record_id() -> str:
    return f"<{uuid4().urn}>"


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    payload = page["payload"]
    if len(payload) > chunk_bytes:
        chunks = [
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ]
        framing_header = b"Transfer-Encoding: chunked"
        body = b"".join(
            b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
        )
    else:
        framing_header = b"Content-Length: %d" % len(payload)
        body = payload
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        + framing_header
        + _BLANK_LINE
    )

    record_id = page["record_id"] or _new_record_id()
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], _URL_SAFE_CHARS),
    }
    record_fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    block = http_headers + body
    if page["refers_to"]:
        yield _serialise_record(
            "revisit",
            record_fields
            | {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": page["refers_to"]},
            http_headers,
        )
    elif len(block) <= segment_bytes:
        yield _serialise_record("response", record_fields, block)
    else:
        yield _serialise_record(
            "response",
            record_fields | {"WARC-Segment-Number": 1},
            block[:segment_bytes],
        )
        for segment_number, start in enumerate(
            range(segment_bytes, len(block), segment_bytes), 2
        ):
            continuation_fields = {
                "WARC-Record-ID": _new_record_id(),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + segment_bytes >= len(block) else None
                ),
            }
            yield _serialise_record(
                "continuation",
                continuation_fields,
                block[start : start + segment_bytes],
            )


def _serialise_record(
    record_type: str, fields: dict[str, object], block: bytes
) -> bytes:
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\n{field_lines}Content-Length: {len(block)}"
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_archives(
    spark: SparkSession, folder: str, whole_file_bytes: int = 128 << 20
) -> DataFrame:
    """Read the plain or gzipped archives in ``folder`` into one row per reassembled record, parsing each file once.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``refers_to`` (a record ID),
    ``segments``, ``payload`` (the de-chunked HTTP body, or the raw block of a non-HTTP record) and ``problem``.

    Corrupt data is reported as a row with a ``problem`` and a null payload. This covers missing or conflicting
    segments, a total length mismatch, an MD5 or SHA digest mismatch (hex or Base32), malformed chunked encoding, and
    the unreadable remainder of a file. Identical segments are deduplicated. A folder without records returns no rows.

    Files of up to ``whole_file_bytes`` are loaded into memory whole. Larger files are streamed, so only individual
    records must fit in memory. Spark itself decompresses a streamed file whose name ends in ``.gz``; a broken gzip
    stream in such a file is the only kind of corruption that fails the job.
    """

    @arrow_udf("payload binary, problem string")
    def extract_payloads(
        blocks: pa.Array, content_types: pa.Array, digests: pa.Array
    ) -> pa.Array:
        results = map(
            _extract_payload,
            (block.as_py() for block in blocks),
            content_types.to_pylist(),
            digests.to_pylist(),
        )
        return pa.array(
            results, pa.struct({"payload": pa.binary(), "problem": pa.string()})
        )

    records = _materialise_records(spark, folder, whole_file_bytes)
    is_segment = col("segment").isNotNull() | col("origin_id").isNotNull()
    assembled = records.where(~is_segment).withColumn("segments", lit(1))
    assembled = assembled.unionByName(_reassemble_segments(records.where(is_segment)))
    block = when(
        col("problem").isNull() & (col("record_type") != "revisit"), col("block")
    )
    return assembled.withColumn(
        "body", extract_payloads(block, "content_type", "stated_digest")
    ).selectExpr(
        "record_id",
        "record_type",
        "try_cast(page_id AS bigint) AS page_id",
        "url",
        "try_cast(captured_at AS timestamp) AS captured_at",
        "refers_to",
        "segments",
        "body.payload",
        "coalesce(problem, body.problem) AS problem",
    )


def _materialise_records(
    spark: SparkSession, folder: str, whole_file_bytes: int
) -> DataFrame:
    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _batch_records(
                    _parse_archive(path.as_py(), io.BytesIO(content.as_py()))
                )

    def parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (path, size), lines in groupby(rows, itemgetter(0, 1)):
            content = _LineStream(
                (line for *_, line in lines), None if path.endswith(".gz") else size
            )
            yield from _batch_records(_parse_archive(path, content))

    files = spark.read.format("binaryFile").load(folder)
    is_small = col("length") <= whole_file_bytes
    records = materialise_to_parquet(
        files.where(is_small)
        .select("path", "content")
        .mapInArrow(parse_files, _PARSED_SCHEMA)
    )
    if files.where(~is_small).isEmpty():
        return records
    lines = clone_session(spark, _NO_FILE_SPLIT_CONF).read.text(folder, lineSep="\n")
    lines = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size AS length", "binary(value)"
    ).where(~is_small)
    return records.union(
        materialise_to_parquet(
            lines.mapInArrow(parse_lines, _PARSED_SCHEMA), read_in=spark
        )
    )


class _LineStream(io.RawIOBase):
    """A byte stream that rejoins ``lines``. The total ``size``, if known, determines whether it ends in a newline."""

    def __init__(self, lines: Iterator[bytes], size: int | None):
        self._pieces = (line + b"\n" for line in lines)
        self._left = size
        self._piece = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._piece = self._piece or memoryview(next(self._pieces, b""))[: self._left]
        bytes_read = min(len(buffer), len(self._piece))
        buffer[:bytes_read], self._piece = (
            self._piece[:bytes_read],
            self._piece[bytes_read:],
        )
        self._left = self._left and self._left - bytes_read
        return bytes_read


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {**dict.fromkeys([*_FIELDS, "problem"], pa.string()), "block": pa.binary()}
    )
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("block", b""))
        if len(batch) == _MAX_BATCH_RECORDS or batch_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each origin record's segments in order, validating their numbering and total length."""
    numbered_segment = struct(col("segment").try_cast("int").alias("number"), "*")
    origin = coalesce("origin_id", "record_id").alias("origin")
    # Spark compares and concatenates strings bytewise, so the cast is safe for binary data.
    segments = segments.withColumn("block", col("block").cast("string"))
    grouped = segments.groupBy(origin).agg(
        sort_array(collect_set(numbered_segment)).alias("parts")
    )
    validation_sql = """CASE
        WHEN NOT parts.number <=> sequence(1, size(parts)) THEN 'segments are missing or clash'
        WHEN element_at(parts, -1).total_length IS NULL THEN 'the last segment is missing'
        WHEN NOT try_cast(element_at(parts, -1).total_length AS bigint) <=> length(block) THEN 'wrong total length'
        END AS problem"""
    return grouped.withColumn(
        "block", array_join("parts.block", "").cast("binary")
    ).selectExpr(
        "origin AS record_id",
        *(f"parts[0].{name} AS {name}" for name in _FIELDS if name != "record_id"),
        "block",
        "size(parts) AS segments",
        validation_sql,
    )


def _parse_archive(path: str, content: BinaryIO) -> Iterator[dict]:
    stream = io.BufferedReader(content)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record begins here")
            fields = _parse_fields(_read_header(stream))
            block = _read_block(stream, int(fields["content-length"]))
            yield {column: fields.get(field) for column, field in _FIELDS.items()} | {
                "block": block
            }
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": f"the rest of {path} is unreadable: {error}"}


def _read_header(stream: BinaryIO) -> bytes:
    header = bytearray()
    while (line := stream.readline(_MAX_HEADER_BYTES)).strip():
        header += line
        if len(header) > _MAX_HEADER_BYTES:
            raise ValueError("a header does not end")
    return bytes(header)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so that a corrupt length cannot allocate memory beyond the file's actual size."""
    if not 0 <= length < 2**31:
        raise ValueError(f"no cell can hold a block of {length} bytes")
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _MAX_BATCH_BYTES)))
        if not chunks[-1]:
            raise ValueError("a block is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_payload(
    block: bytes | None, content_type: str | None, digest: str | None
) -> tuple[bytes | None, str | None]:
    if block is not None and (content_type or "").startswith("application/http"):
        http_headers, _, block = block.partition(_BLANK_LINE)
        if (
            re.search(rb"(?im)^transfer-encoding:.*chunked", http_headers)
            and (block := _decode_chunked_body(block)) is None
        ):
            return None, "broken chunked framing"
    if block is not None and digest and _is_digest_mismatch(digest, block):
        return None, "wrong payload digest"
    return block, None


def _is_digest_mismatch(digest: str, payload: bytes) -> bool:
    """Return whether the digest check fails. Unknown algorithms and encodings other than hex or Base32 are skipped."""
    algorithm, _, expected = digest.lower().rstrip("=").partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGESTS:
        return False
    actual = hashlib.new(algorithm, payload, usedforsecurity=False).digest()
    encoded_digests = actual.hex(), base64.b32encode(actual).decode().lower().rstrip(
        "="
    )
    return expected not in encoded_digests and len(expected) in map(
        len, encoded_digests
    )


def _decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, ignoring extensions and trailers. Return None if it is malformed or truncated."""
    chunk_size_pattern = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
    chunks, offset = [], 0
    while size_match := chunk_size_pattern.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(_LINE_END, chunk_end):
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + len(_LINE_END)
    return None


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to materialised records: ``columns`` of the response a revisit refers to, or null."""
    responses = (
        records.where("record_type = 'response'")
        .select("record_id", *columns)
        .distinct()
    )
    revisits = records.where("refers_to IS NOT NULL")
    revisits = with_lookup_columns(
        revisits,
        {"record_id": col("refers_to")},
        responses,
        lambda matched: {"original": matched},
    )
    return revisits.unionByName(
        records.where("refers_to IS NULL").drop("original"), allowMissingColumns=True
    )
