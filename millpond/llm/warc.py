"""Read plain or gzipped WARC files into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName
from millpond.functions.times import iso_time

DAMAGED = "damaged"

_BATCH_BYTES = 4 * 2**20
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_PARTS_SCHEMA = pa.schema(
    {"warc_head": pa.string(), "http_head": pa.string(), "payload": pa.binary()}
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at ``path``, which may be a directory or glob, and parse them with ``parse_warc_records``."""
    return parse_warc_records(spark.read.format("binaryFile").load(path))


def parse_warc_records(
    archives: DataFrame, content_column: str = "content"
) -> DataFrame:
    """Parse archives into records: ``record_id``, ``record_type``, ``url``, ``date``, ``profile``, ``payload_digest``,
    ``truncated``, ``status`` and ``http_head`` (both for HTTP responses only), and ``payload``.

    Each archive is read by one task, a record at a time. A truncated or corrupt archive yields the records before the
    error, followed by one of type 'damaged'. A null or empty archive yields no records; other columns are ignored.
    """
    record_parts = archives.select(content_column).mapInArrow(
        _split_archives, "warc_head string, http_head string, payload binary"
    )
    return record_parts.select(
        get_header("warc_head", "WARC-Record-ID").alias("record_id"),
        F.nvl2(
            "warc_head", F.lower(get_header("warc_head", "WARC-Type")), F.lit(DAMAGED)
        ).alias("record_type"),
        F.btrim(get_header("warc_head", "WARC-Target-URI"), F.lit("<>")).alias("url"),
        iso_time(get_header("warc_head", "WARC-Date")).alias("date"),
        get_header("warc_head", "WARC-Profile").alias("profile"),
        get_header("warc_head", "WARC-Payload-Digest").alias("payload_digest"),
        F.isnotnull(get_header("warc_head", "WARC-Truncated")).alias("truncated"),
        F.regexp_extract("http_head", r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        "http_head",
        "payload",
    )


def get_header(header_block: ColumnOrName, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive) after the start line, or null if there is none."""
    return F.get(
        F.regexp_extract_all(
            header_block, F.lit(rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])")
        ),
        0,
    )


def headers(header_block: ColumnOrName) -> Column:
    """Parse the headers after the start line into ``name`` (lowercased) and ``value``, keeping order and duplicates."""
    lines = F.regexp_extract_all(header_block, F.lit(r"\n([^\s:]+:[^\r\n]*)"))

    def parse_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(F.coalesce(lines, F.array()), parse_line)


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (
        scalar.as_buffer()
        for batch in batches
        for scalar in batch.column(0)
        if scalar.is_valid
    )
    buffered_records, buffered_size = [], 0
    for record in (record for archive in archives for record in _records(archive)):
        buffered_records.append(record)
        buffered_size += sum(map(len, filter(None, record)))
        if buffered_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_records)), _RECORD_PARTS_SCHEMA)
            buffered_records, buffered_size = [], 0
    if buffered_records:
        yield pa.record_batch(list(zip(*buffered_records)), _RECORD_PARTS_SCHEMA)


def _records(
    archive: pa.Buffer,
) -> Iterator[tuple[str | None, str | None, bytes | None]]:
    stream = io.BytesIO(archive)
    if archive[:2].to_pybytes() == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while warc_header := _read_next_header(stream):
            length_match = _CONTENT_LENGTH.search(warc_header)
            if not (warc_header.startswith(b"WARC/") and length_match):
                raise ValueError("Not the head of a record")
            block = _read_exactly(stream, int(length_match[1]))
            if block.startswith(b"HTTP/"):
                http_header, *payload = _BLANK_LINE.split(block, maxsplit=1)
                yield _unfold_headers(warc_header), _unfold_headers(
                    http_header
                ), b"".join(payload)
            else:
                yield _unfold_headers(warc_header), None, block
    except (ValueError, EOFError, OSError, zlib.error):
        yield None, None, None


def _read_next_header(stream: BinaryIO) -> bytes:
    lines = []
    for line in stream:
        if line not in (b"\r\n", b"\n"):
            lines.append(line)
        elif lines:
            break
    return b"".join(lines)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in chunks, so that a corrupt length cannot allocate more than the archive contains."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("The archive ends inside a record")
        size -= len(chunks[-1])
    return b"".join(chunks)


def _unfold_headers(header_block: bytes) -> str:
    """Decode a header block and join each continuation line to the previous line."""
    text = header_block.decode(errors="replace")
    return (
        re.sub(r"\r?\n[ \t]+", " ", text) if "\n " in text or "\n\t" in text else text
    )
