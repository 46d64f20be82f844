"""Write pages to WARC archives (ISO 28500) and read archives back, tolerating corruption.

The reader validates every gzip member and record. After a validation failure it resynchronizes at the next valid
member or version line and reports the skipped bytes as a *gap*. Together, records and gaps cover every input byte.
Members of any size are scanned with streaming decompression. A truncated or corrupt member that contains multiple
records still yields those that pass their own validation.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.filesystem import HadoopPath
from paceline.llm.batches import chunk_by_size
from paceline.llm.rows import to_utf8_bytes
from paceline.operators.skew import lookup_join_with_counts
from paceline.session import materialise, scratch_scope

RECORD_ID_PREFIX = "urn:page:"
# Each record is stored as a single value, which Spark limits to 2 GB. Larger declared lengths are treated as corrupt.
MAX_RECORD_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/[01]\.\d+\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)
_ENCODING_HEADER_PATTERN = re.compile(
    rb"\r\n(?:transfer|content)-encoding:", re.IGNORECASE
)
_REQUIRED_UNIQUE_HEADERS = ("warc-type", "warc-record-id", "content-length")
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_STEP = 1 << 13
_WINDOW_BYTES = 16 << 20
_TRUNCATED_ERROR = "truncated record"
_OUTPUT_BYTES = 4 << 20

_ENTRY_SCHEMA = (
    "archive string, offset long, length long, problem string, record_type string, record_id string, url string, "
    "date string, refers_to string, payload_digest string, payload_bytes long, payload binary, has_digest boolean, "
    "rescued boolean"
)


class ArchiveEntry(NamedTuple):
    """A WARC record, or a gap if ``problem`` is set. A gap's payload is its raw bytes.

    A ``rescued`` record was recovered from a gzip member with a missing or bad checksum, so its header is unverified.
    """

    offset: int
    length: int
    problem: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    url: str | None = None
    date: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    has_digest: bool = False
    rescued: bool = False

    def weight(self) -> int:
        """Estimate the entry's in-memory size in bytes."""
        return len(self.payload or b"") + 500


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


class _ParseResult(NamedTuple):
    """The ``entries`` parsed from the next ``length`` bytes, and any error (``problem``) in the bytes that follow."""

    length: int
    entries: Iterable[ArchiveEntry]
    problem: str | None = None


def _format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    record_id: str,
    url: str | None,
    date: str,
    payload: bytes,
    refers_to: str | None = None,
) -> bytes:
    """Serialize a response record or, if ``refers_to`` is set, a revisit record with HTTP headers but no payload."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if refers_to else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"
        ),
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
            if refers_to
            else {}
        ),
        "WARC-Payload-Digest": _format_sha1_digest(payload),
        "WARC-Block-Digest": _format_sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_digest(field: str | None) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into ``(algorithm, value)``. Return None if the algorithm is unsupported."""
    label, _, encoded = (field or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        if (
            len(encoded) == 2 * hashlib.new(algorithm).digest_size
            and "=" not in encoded
        ):
            return algorithm, bytes.fromhex(encoded)
        return algorithm, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError:
        raise _CorruptRecordError("malformed digest") from None


def _parse_header_fields(lines: bytes) -> dict[str, str]:
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = [line.partition(":") for line in unfolded.split("\r\n")]
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    names = [name.lower() for name, _, _ in pairs]
    well_formed = all(colon for _, colon, _ in pairs) and all(
        names.count(name) == 1 for name in _REQUIRED_UNIQUE_HEADERS
    )
    if not well_formed or not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _is_encoded_or_partial(fields: dict[str, str], http_headers: bytes) -> bool:
    """Return whether the payload is encoded or partial, in which case its declared digest may cover different bytes."""
    return (
        "warc-truncated" in fields
        or "warc-segment-number" in fields
        or bool(_ENCODING_HEADER_PATTERN.search(http_headers))
    )


def _parse_record(data: bytes, start: int) -> ArchiveEntry:
    version = _VERSION_LINE_PATTERN.match(data, start)
    if not version:
        raise _CorruptRecordError("no record starts here")
    header_end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise _CorruptRecordError(
            _TRUNCATED_ERROR
            if len(data) < start + _MAX_HEADER_BYTES
            else "malformed header"
        )
    fields = _parse_header_fields(data[version.end() : header_end])
    block_end = header_end + len(_BLANK_LINE) + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError(
            _TRUNCATED_ERROR
            if block_end + len(_BLANK_LINE) > len(data)
            else "wrong content length"
        )
    block = data[header_end + len(_BLANK_LINE) : block_end]
    http_headers, payload = b"", block
    # The WARC header is not covered by a digest, so also detect HTTP responses by their status line.
    has_status_line = fields["warc-type"] == "response" and block.startswith(b"HTTP/")
    if has_status_line or fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)

    block_digest, payload_digest = (
        _parse_digest(fields.get(f"warc-{part}-digest"))
        for part in ("block", "payload")
    )
    if block_digest and hashlib.new(block_digest[0], block).digest() != block_digest[1]:
        raise _CorruptRecordError("block digest mismatch")
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        sha1 = (
            payload_digest[1].hex()
            if payload_digest and payload_digest[0] == "sha1"
            else None
        )
        size = int(length_match[1]) if length_match else None
        payload = None
    else:
        sha1 = hashlib.sha1(payload).hexdigest()
        size = len(payload)
        if payload_digest and not (
            block_digest and _is_encoded_or_partial(fields, http_headers)
        ):
            actual_digest = (
                sha1
                if payload_digest[0] == "sha1"
                else hashlib.new(payload_digest[0], payload).hexdigest()
            )
            if actual_digest != payload_digest[1].hex():
                raise _CorruptRecordError("payload digest mismatch")
    field_names = (
        "warc-type",
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    values = [
        fields[name].strip("<>") if name in fields else None for name in field_names
    ]
    length = block_end + len(_BLANK_LINE) - start
    return ArchiveEntry(
        start,
        length,
        None,
        *values,
        sha1,
        size,
        payload,
        has_digest=bool(block_digest or payload_digest),
    )


def _inflate(
    data: bytes, start: int, bytewise_from: int | None = None
) -> Iterator[tuple[bytes, int]]:
    """Decompress a gzip member, yielding each chunk with the input position reached. A failed step yields no output."""
    decompressor = zlib.decompressobj(wbits=31)
    position = start
    while not decompressor.eof:
        size = _INFLATE_STEP if bytewise_from is None or position < bytewise_from else 1
        if not (compressed := data[position : position + size]):
            raise _CorruptRecordError("truncated gzip member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        position += len(compressed) - len(decompressor.unused_data)
        yield chunk, position


def _scan_chunks(chunks: Iterable[bytes]) -> Iterator[ArchiveEntry]:
    """Yield entries from a stream of uncompressed chunks, buffering only one window and any incomplete record."""
    remainder = b""
    base_offset = 0
    buffered = []
    buffered_bytes = 0
    for chunk in chain(chunks, [None]):
        buffered.append(chunk or b"")
        buffered_bytes += len(buffered[-1])
        if chunk is None or buffered_bytes >= max(_WINDOW_BYTES, len(remainder) // 2):
            window = b"".join([remainder, *buffered])
            consumed = 0
            for entry in _scan_entries(
                window,
                gzipped=False,
                is_whole=chunk is None or len(remainder) > MAX_RECORD_BYTES,
            ):
                consumed = entry.offset + entry.length
                yield (
                    entry._replace(offset=base_offset + entry.offset)
                    if base_offset
                    else entry
                )
            remainder = window[consumed:]
            base_offset = base_offset + consumed
            buffered = []
            buffered_bytes = 0


def _compressed_bytes_needed(data: bytes, start: int, size: int) -> int:
    """Return how many bytes of a gzip member must be read to produce ``size`` decompressed bytes."""
    decompressor = zlib.decompressobj(wbits=31)
    position = start
    while size:
        compressed = data[position : position + _INFLATE_STEP]
        size -= len(decompressor.decompress(compressed, size))
        position += len(compressed) - len(decompressor.unconsumed_tail)
    return position - start


def _recover_records(
    data: bytes, start: int, failed_at: int, error: str
) -> _ParseResult:
    """Recover records from a corrupt gzip member. Their offset and length span the bytes needed to decompress them.

    The member's checksum cannot be verified, so a record must pass its digest check and not be alone in the member.
    A record without a digest must precede any detected corruption and be followed by the start of another record.
    """

    def iter_chunks() -> Iterator[bytes]:
        with suppress(_CorruptRecordError):
            yield from (chunk for chunk, _ in _inflate(data, start, failed_at))

    def iter_records() -> Iterator[ArchiveEntry]:
        is_intact = True
        for entry, next_entry in pairwise(chain(_scan_chunks(iter_chunks()), [None])):
            has_next_record = next_entry and (
                not next_entry.problem
                or _VERSION_LINE_PATTERN.match(next_entry.payload)
            )
            is_intact = is_intact and not entry.problem
            if not entry.problem and (
                has_next_record or entry.offset
                if entry.has_digest
                else has_next_record and is_intact
            ):
                yield entry

    decompressed_size = max(
        (record.offset + record.length - 1 for record in iter_records()), default=0
    )
    length = min(
        _compressed_bytes_needed(data, start, decompressed_size), len(data) - start - 1
    )
    recovered = (
        record._replace(offset=start, length=length, rescued=True)
        for record in iter_records()
    )
    return _ParseResult(length, recovered, error)


def _read_gzip_member(data: bytes, start: int) -> _ParseResult:
    """Parse the entries in a gzip member. All get the member's offset and length, as they are not seekable within it.

    Large members are decompressed twice: once to find the end and verify the checksum, and again to scan the records.
    """
    chunks, size, end = [], 0, start
    try:
        for chunk, end in _inflate(data, start):
            size += len(chunk)
            chunks += [chunk] if size <= _WINDOW_BYTES else []
    except _CorruptRecordError as exc:
        return _recover_records(data, start, end, str(exc))
    entries = _scan_chunks(
        chunks
        if size <= _WINDOW_BYTES
        else (chunk for chunk, _ in _inflate(data, start))
    )
    if (
        size <= _WINDOW_BYTES
        and (entries := list(entries))
        and all(entry.problem for entry in entries)
    ):
        return _ParseResult(0, [], entries[0].problem)
    return _ParseResult(
        end - start,
        (entry._replace(offset=start, length=end - start) for entry in entries),
    )


def _read_plain_record(data: bytes, start: int) -> _ParseResult:
    try:
        record = _parse_record(data, start)
    except _CorruptRecordError as exc:
        return _ParseResult(0, [], str(exc))
    return _ParseResult(record.length, [record])


def _scan_entries(data: bytes, gzipped: bool, is_whole: bool) -> Iterator[ArchiveEntry]:
    """Yield records and gaps. If ``is_whole`` is false, stop before any entry that may extend past ``data``."""
    start_pattern = _RECORD_START_PATTERN if gzipped else _VERSION_LINE_PATTERN
    position = 0
    gap = None
    while position < len(data):
        read_func = (
            _read_gzip_member
            if gzipped and data.startswith(_GZIP_MAGIC, position)
            else _read_plain_record
        )
        length, entries, error = read_func(data, position)
        if length:
            if gap:
                yield gap._replace(
                    length=position - gap.offset, payload=data[gap.offset : position]
                )
            yield from entries
            position, gap = position + length, None
        if error == _TRUNCATED_ERROR and not is_whole:
            return
        if error:
            gap = gap or ArchiveEntry(position, 0, error)
            next_match = start_pattern.search(data, position + 1)
            position = next_match.start() if next_match else len(data)
    if gap and is_whole:
        yield gap._replace(length=len(data) - gap.offset, payload=data[gap.offset :])


def scan_archive(data: bytes) -> Iterator[ArchiveEntry]:
    """Yield an archive's records and gaps in order. Gzip members and uncompressed records may be mixed."""
    return _scan_entries(data, gzipped=True, is_whole=True)


def _encode_gzip_members(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each record as a gzip member with its trailing zero byte removed.

    Spark's text writer restores that byte as the line separator, so archives are written and committed like any other
    table, on any file system. The byte is the most significant byte of the record's length and is nonzero for records
    of 16 MiB or more, so an empty member is appended to those.
    """
    for batch in batches:
        members = []
        for record_id, url, payload, refers_to in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            member = gzip.compress(
                encode_record(record_id, url, date, payload, refers_to),
                compresslevel=4,
                mtime=0,
            )
            members.append(
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            )
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    records_per_file: int = 20_000,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.gz`` files in the new directory ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisit records. Rows tied for the largest id and rows with a null id are all responses.
    Null html is written as an empty payload and a null url as ``about:blank``. Other columns are ignored, and empty
    input produces no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content_hash = when(F.length("payload") >= min_revisit_bytes, sha2("payload", 256))
    hashed_df = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    ).withColumn("content", content_hash)

    def build_record_id(id_col: str):
        return concat(
            lit(RECORD_ID_PREFIX), coalesce(col(id_col).cast("string"), lit(""))
        )

    with scratch_scope(spark):
        groups_df = hashed_df.groupBy("content").agg(
            F.max("page_id").alias("original"), count("*").alias("count")
        )
        duplicates_df = materialise(
            groups_df.where(col("content").isNotNull() & (col("count") > 1))
        )
        refers_to = when(
            col("page_id") != col("original"), build_record_id("original")
        ).alias("refers_to")
        records_df = lookup_join_with_counts(
            hashed_df, duplicates_df, "content", "count", "left"
        )
        records_df = records_df.select(
            build_record_id("page_id").alias("record_id"), "url", "payload", refers_to
        )
        members_df = records_df.mapInArrow(
            partial(_encode_gzip_members, date), "member binary"
        ).select(col("member").cast("string"))
        members_df.write.options(
            lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
        ).text(folder)
    output_dir = HadoopPath(spark, folder)
    for name in output_dir.children():
        if name.endswith(".txt"):
            (output_dir / name).rename_to(
                output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(spark: SparkSession, input_path: str) -> DataFrame:
    """Read every record and gap, with its offset and length, from the plain or gzipped archives at ``input_path``.

    Gaps have ``problem`` set and their raw bytes in ``payload``. Revisit records have no payload, but include its SHA-1
    and size if declared. Each archive is read by a single task and is limited to 2 GB. Empty files produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for entries in chunk_by_size(
                    scan_archive(content.as_py()), ArchiveEntry.weight, _OUTPUT_BYTES
                ):
                    yield pa.record_batch(
                        [[path] * len(entries), *zip(*entries)], schema=schema
                    )

    return (
        spark.read.format("binaryFile")
        .load(input_path)
        .select("path", "content")
        .mapInArrow(parse_archives, _ENTRY_SCHEMA)
    )


def salvage_archives(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    with_payloads: bool = True,
) -> DataFrame:
    """Return the valid records at ``input_path`` and write the gaps to a new table at ``quarantine_path``."""
    is_gap = col("problem").isNotNull()
    payload = when(is_gap | lit(with_payloads), col("payload"))
    entries_df = materialise(
        read_archives(spark, input_path).withColumn("payload", payload)
    )
    gaps_df = entries_df.where(is_gap).select(
        "archive", "offset", "length", "problem", col("payload").alias("content")
    )
    gaps_df.write.parquet(quarantine_path)
    return entries_df.where(~is_gap).drop(
        "problem", *([] if with_payloads else ["payload"])
    )
