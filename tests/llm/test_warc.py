"""Test lossless WARC round trips and record recovery from deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from paceline.llm import warc
from tests.building import frame, rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [f"<p>{prose(n, 60)}</p>".encode() for n in range(5)]
DATE = "2025-06-02T09:00:00Z"
RECORDS = [
    warc.encode_record(f"urn:test:{n}", "http://a.example/", DATE, body)
    for n, body in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def scan_payloads_and_errors(
    data: bytes,
) -> tuple[list[bytes], list[warc.ArchiveEntry]]:
    entries = list(warc.scan_archive(data))
    byte_ranges = sorted({(entry.offset, entry.length) for entry in entries})
    assert (
        b"".join(data[offset : offset + length] for offset, length in byte_ranges)
        == data
    ), "every byte is accounted for"
    return [entry.payload for entry in entries if not entry.problem], [
        entry for entry in entries if entry.problem
    ]


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path, at_scale):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "".join(random.Random(1).choices("ab \r\n", k=17 << 20))
    nested_record = RECORDS[0].decode()
    pages = [(n, f"http://a.example/{n}", large_html) for n in range(150)] + [
        (200, None, small_html),
        (201, "http://a.example/\r\nWARC-Type: x ü", small_html),
        (202, "", None),
        (203, "u", ""),
        (204, "u", huge_html),
        (205, "u", nested_record),
        (206, "u", "y" * 1000),
        (206, "u", "y" * 1000),
        (None, "u", large_html),
    ]
    archive_dir = str(tmp_path / "archives")
    pages_df = frame(spark, pages, PAGE_SCHEMA).withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMNS}
    )
    warc.write_archives(pages_df, archive_dir, records_per_file=40)
    entries_df = warc.read_archives(spark, archive_dir)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = page_id is not None and page_id < 149
        payload_fields = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if is_revisit else payload,
        )
        type_fields = ("revisit", "urn:page:149") if is_revisit else ("response", None)
        expected.append(
            (
                f"urn:page:{'' if page_id is None else page_id}",
                None,
                *type_fields,
                *payload_fields,
            )
        )
    columns = (
        "record_id",
        "problem",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert rows_of(entries_df, *columns) == sorted(expected, key=lambda row: row[0])
    files = list(Path(archive_dir).glob("*.warc.gz"))
    assert len(files) > 3 and all(
        gzip.decompress(file.read_bytes())[:8] in (b"WARC/1.1", b"") for file in files
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert warc.read_archives(spark, str(tmp_path / "archives")).isEmpty()


@pytest.mark.parametrize(
    ("second", "problem"),
    [
        (RECORDS[1].replace(b"<p>", b"<q>"), "block digest mismatch"),
        (RECORDS[1].replace(b"<p>", b""), "wrong content length"),
        (
            RECORDS[1].replace(b"response", b"resource").replace(b"application/", b""),
            "payload digest mismatch",
        ),
        (RECORDS[1].replace(b"WARC-Type:", b"WARC-Type"), "malformed header"),
        (RECORDS[1].replace(b"Content-Type", b"WARC-Type", 1), "malformed header"),
        (RECORDS[1].replace(b"WARC/", b"WRAC/"), "no record starts here"),
        (
            RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 99", 1),
            "truncated record",
        ),
        (GZIP_MEMBERS[1][:-8] + b"\0" * 8, "corrupt gzip member"),
        (gzip.compress(b"not a record"), "no record starts here"),
    ],
)
@pytest.mark.parametrize("others", [RECORDS, GZIP_MEMBERS])
def test_corrupt_record_is_reported_as_single_gap(others, second, problem):
    payloads, (gap,) = scan_payloads_and_errors(
        b"".join([others[0], second, *others[2:]])
    )
    assert payloads == [PAYLOADS[0], *PAYLOADS[2:]]
    assert (gap.offset, gap.length, gap.problem, gap.payload) == (
        len(others[0]),
        len(second),
        problem,
        second,
    )


def test_response_with_corrupt_content_type_preserves_payload():
    assert scan_payloads_and_errors(
        RECORDS[0].replace(b": application/http", b":pplication/http")
    ) == ([PAYLOADS[0]], [])


def test_chunked_payload_is_validated_by_block_digest():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    header = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:test:0>\r\nContent-Length: {len(block)}\r\n"
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'hi').hexdigest()}\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\n\r\n"
    )
    assert scan_payloads_and_errors(header.encode() + block + b"\r\n\r\n") == (
        [b"2\r\nhi\r\n0\r\n\r\n"],
        [],
    )


@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    st.integers(0, 4),
    st.integers(0, 500),
    st.integers(1, 400),
    st.binary(),
)
def test_corruption_drops_at_most_the_affected_record(
    parts, index, start, length, replacement
):
    corrupted = parts[index][:start] + replacement + parts[index][start + length :]
    payloads, _ = scan_payloads_and_errors(
        b"".join([*parts[:index], corrupted, *parts[index + 1 :]])
    )
    assert payloads in (PAYLOADS, PAYLOADS[:index] + PAYLOADS[index + 1 :])


def test_reads_single_member_gzip_archive():
    assert scan_payloads_and_errors(gzip.compress(b"".join(RECORDS))) == (PAYLOADS, [])


@pytest.mark.parametrize("level", [0, 1, 9])
def test_recovers_records_before_truncation_in_single_member_gzip(level):
    archive = gzip.compress(b"".join(RECORDS), level, mtime=0)
    for offset in range(4, len(archive)):
        decompressed = zlib.decompressobj(wbits=31).decompress(archive[:offset])
        intact_count = max(decompressed.count(b"WARC/1.1\r\n") - 1, 0)
        payloads, gaps = scan_payloads_and_errors(archive[:offset])
        assert payloads == PAYLOADS[: len(payloads)] and len(payloads) >= intact_count
        assert gaps[0].problem == "truncated gzip member"


@pytest.mark.parametrize("window", [1, 7, 700, 2000])
def test_reads_all_records_from_gzip_member_spanning_multiple_windows(
    monkeypatch, window
):
    monkeypatch.setattr(warc, "_WINDOW_BYTES", window)
    monkeypatch.setattr(warc, "_INFLATE_STEP", 8)
    monkeypatch.setattr(warc, "MAX_RECORD_BYTES", 2000)
    outer_record = warc.encode_record("urn:test:9", None, DATE, RECORDS[0])
    content = b"".join([*RECORDS[:2], outer_record, b"junk", *RECORDS[2:4]])
    payloads, (gap,) = scan_payloads_and_errors(
        gzip.compress(content, mtime=0) + GZIP_MEMBERS[4]
    )
    assert (payloads, gap.payload) == (
        [*PAYLOADS[:2], RECORDS[0], *PAYLOADS[2:]],
        b"junk",
    )


def test_recovers_records_before_corrupt_byte_in_single_member_gzip():
    bodies = [prose(n, 60).encode() for n in range(200)]
    content = b"".join(
        warc.encode_record(f"urn:test:{n}", None, DATE, body)
        for n, body in enumerate(bodies)
    )
    archive = gzip.compress(content, mtime=0)
    for offset in [
        len(archive) - 2,
        len(archive) - 200,
        *range(2000, len(archive), 1500),
    ]:
        corrupted = (
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        )
        intact_count = (
            zlib.decompressobj(wbits=31)
            .decompress(archive[:offset])
            .count(b"WARC/1.1\r\n")
            - 1
        )
        payloads, gaps = scan_payloads_and_errors(corrupted)
        assert (
            payloads[:intact_count] == bodies[:intact_count]
            and set(payloads) <= set(bodies)
            and gaps
        )
        assert all(
            entry.rescued for entry in warc.scan_archive(corrupted) if not entry.problem
        )


def test_salvage_archives_logs_gaps_and_returns_valid_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.warc.gz").write_bytes(
        b"junk" + b"".join(GZIP_MEMBERS)[:-20]
    )
    (tmp_path / "in" / "empty.warc").write_bytes(b"")
    records_df = warc.salvage_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "gaps")
    )
    assert [
        payload for _, payload in rows_of(records_df, "offset", "payload")
    ] == PAYLOADS[:4]
    assert rows_of(
        spark.read.parquet(str(tmp_path / "gaps")), "offset", "problem", "content"
    ) == [
        (0, "no record starts here", b"junk"),
        (
            4 + sum(map(len, GZIP_MEMBERS[:4])),
            "truncated gzip member",
            GZIP_MEMBERS[4][:-20],
        ),
    ]
