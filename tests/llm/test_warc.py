"""Tests for WARC round trips and corruption reporting. All pages and corrupt records are synthetic."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from ringlink.llm.warc import read_archives, with_originals, write_archives
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise
from tests.llm.support import generate_words, with_clashing_columns
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n3;note=x\r\n\xff\x00\xfe\r\nA\r\n0\r\n\r\nWARC/\r\n"
CHUNKED_TRAILER = b"0\r\nExpires: never\r\n\r\n"


def record(kind, name, block, **fields):
    extra_headers = "".join(
        f"WARC-{field.replace('_', '-')}: {value}\r\n"
        for field, value in fields.items()
    )
    base_headers = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id:\r\n <{name}>\r\nContent-Type: application/http\r\n"
    return (
        f"{base_headers}{extra_headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(name, block, total=None):
    first, *rest = (block[start : start + 7] for start in range(0, len(block), 7))
    records = [record("response", name, first, Segment_Number=1)]
    for segment_number, part in enumerate(rest, 2):
        final_fields = (
            {"Segment_Total_Length": total or len(block)}
            if segment_number == len(rest) + 1
            else {}
        )
        segment_fields = {
            "Segment_Origin_ID": f"<{name}>",
            "Segment_Number": segment_number,
        }
        records.append(
            record(
                "continuation",
                f"{name} {segment_number}",
                part,
                **segment_fields,
                **final_fields,
            )
        )
    return records


@pytest.mark.parametrize(
    "sizes", [{}, {"segment_bytes": 300, "chunk_bytes": 37, "archive_bytes": 30_000}]
)
def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, tmp_path, sizes
):
    long_html = " ".join(generate_words(random.Random(1), 30_000))
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0😀" * 9
    htmls = [long_html, warc_like_html, "x" * 99, "é" * 50, "", None] * 2
    pages = [(i - 3, f"http://example.com/{i}", html) for i, html in enumerate(htmls)]
    pages += [
        (20, None, "no url"),
        (21, "http://é/a b\r\nWARC-Type: x", "odd url"),
        (None, "u", long_html),
    ]
    pages += [pages[0], pages[2]]
    archive_dir = str(tmp_path / "archives")
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    write_archives(
        with_clashing_columns(literal_table(spark, pages, PAGE_SCHEMA)),
        archive_dir,
        captured_at=captured_at,
        **sizes,
    )

    records_df = with_originals(
        materialise(read_archives(spark, archive_dir)), "page_id", "payload"
    )
    resolved_df = records_df.selectExpr(
        "page_id",
        "string(nvl(payload, original.payload))",
        "original.page_id",
        "problem",
    )
    expected_revisits = {3: -3, 4: -2, 6: 0}
    assert_rows_equal(
        resolved_df,
        [
            (page_id, html or "", expected_revisits.get(page_id), None)
            for page_id, _, html in pages
        ],
    )
    rows_by_id = {row.page_id: row for row in records_df.collect()}
    assert {
        page_id for page_id, row in rows_by_id.items() if row.record_type == "revisit"
    } == set(expected_revisits)
    assert (rows_by_id[20].url, rows_by_id[21].url) == (
        None,
        "http://%C3%A9/a%20b%0D%0AWARC-Type:%20x",
    )
    assert rows_by_id[-3].segments > 20
    for archive in (tmp_path / "archives").glob("part-*"):
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: "
        )


def test_rows_with_duplicate_or_null_ids_get_separate_complete_records(spark, tmp_path):
    html = "x" * 1000
    archive_dir = str(tmp_path / "archives")
    pages = [
        (page_id, url, html)
        for page_id, url in zip([1, 1, 1, 2, 2, None, None], "baaccde")
    ]
    write_archives(
        literal_table(spark, pages, PAGE_SCHEMA).repartition(3),
        archive_dir,
        segment_bytes=300,
    )

    records_df = with_originals(
        materialise(read_archives(spark, archive_dir)), "url", "payload"
    )
    assert_rows_equal(
        records_df.selectExpr(
            "page_id",
            "url",
            "string(nvl(payload, original.payload))",
            "original.url",
            "problem",
        ),
        [(*page, "a" if page[0] == 2 else None, None) for page in pages],
    )
    assert records_df.select("record_id").distinct().count() == len(pages)


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 500], ids=["fetched", "streamed"]
)
def test_reassembles_segments_across_files_and_reports_each_corruption_type(
    spark, tmp_path, whole_file_bytes
):
    block = CHUNKED_RESPONSE + CHUNKED_TRAILER
    payload = b"\xff\x00\xfe0\r\n\r\nWARC/"
    raw_records = [
        *segments("whole", block) * 2,
        *segments("gap", block)[::2],
        *segments("headless", block)[1:],
        *segments("unended", block)[:-1],
        *segments("short", block, total=9999),
        *segments("clash", block),
        segments("clash", block.swapcase())[2],
        record("response", "unframed", CHUNKED_RESPONSE),
        record("response", "forged", block, Payload_Digest="sha256:" + "0" * 64),
        record(
            "response",
            "altered",
            block,
            Payload_Digest=f"sha1:{b32encode(sha1(b'other').digest()).decode()}",
        ),
        record(
            "response",
            "sound",
            block,
            Payload_Digest=f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        ),
    ]
    random.Random(2).shuffle(raw_records)
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records[::3]) + b"not a record")
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records[1::3]))
    )
    (tmp_path / "b.txt").write_bytes(b"".join(map(gzip.compress, raw_records[2::3])))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(record("response", "torn", block))[:-30]
    )
    for length in (900_000_000_000_000, 2**31 - 1, -1):
        (tmp_path / f"{length}.warc.gz").write_bytes(
            gzip.compress(b"WARC/1.0\r\nContent-Length: %d\r\n\r\nx" % length)
        )
    (tmp_path / "endless.warc").write_bytes(b"WARC/1.0\r\n" + b"x" * (3 << 20))
    records_df = read_archives(spark, str(tmp_path), whole_file_bytes)
    assert not any(str(tmp_path) in file for file in records_df.inputFiles())
    rows = records_df.collect()
    assert {
        row.record_id: row.problem or row.payload for row in rows if row.record_id
    } == {
        **dict.fromkeys(("<whole>", "<sound>"), payload),
        **dict.fromkeys(
            ("<gap>", "<headless>", "<clash>"), "segments are missing or clash"
        ),
        "<unended>": "the last segment is missing",
        "<short>": "wrong total length",
        "<unframed>": "broken chunked framing",
        **dict.fromkeys(("<forged>", "<altered>"), "wrong payload digest"),
    }
    assert Counter("unreadable" in (row.problem or "") for row in rows) == {
        False: 10,
        True: 6,
    }
    assert all(row.payload is None for row in rows if row.problem)


def test_empty_input_writes_archives_without_records(spark, tmp_path):
    write_archives(literal_table(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).isEmpty()
