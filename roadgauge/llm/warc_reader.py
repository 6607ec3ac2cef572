"""Read gzipped WARC archives in byte-range splits, so many tasks can read one file in parallel.

A task owns the records that start inside its split, and reads past the end of the split to finish
the last one. It finds the first by scanning for the gzip magic bytes and decoding what follows.

A payload may itself be an archive whose nested gzip members also decode successfully. These can
only appear verbatim within one stored (uncompressed) block of the outer member, and such a block is
shorter than 64 KiB. A candidate offset is therefore accepted only if consecutive valid members
span that length or reach the end of the file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from roadgauge.llm.batches import MAX_TASKS
from roadgauge.llm.shared_files import open_file

SPLIT_BYTES = 8 << 20
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_STORED_BLOCK_BYTES = 1 << 16
_READ_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at a path into a DataFrame with one row per record.

    Each record must be a separate gzip member. ``offset`` and ``length`` locate the member in the
    file at ``path``. Names in ``headers`` and ``http_headers`` are lowercased, and duplicate headers
    keep their last value. ``payload`` is the raw body for HTTP messages, and the entire content
    block for other records.

    Records may be longer than a split. Empty files and folders produce no rows. Corruption anywhere
    in a file raises an error unless ``skip_damaged`` is set, in which case reading resumes at the
    next sequence of valid members.
    """
    warc_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    splits = warc_files.where("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    num_tasks = -(-splits.count() // max(SPLIT_BYTES // split_bytes, 1))
    return splits.repartition(min(max(num_tasks, 1), MAX_TASKS)).mapInArrow(
        partial(_read_ranges, split_bytes, skip_damaged),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _read_ranges(
    split_bytes: int, skip_damaged: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, start = split["path"], split["start"]
        for record in read_range(path, start, start + split_bytes, skip_damaged):
            records.append(record)
            buffered_bytes += record["length"] + len(record["payload"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_range(
    path: str, start: int, end: int, skip_damaged: bool = False
) -> Iterator[dict]:
    """Yield the records of one file that start in the byte range ``[start, end)``."""
    with open_file(path) as source:
        end = min(end, source.size())
        offset = _find_first_member(source, start, end) if start else 0
        if offset >= end:
            return
        while offset < end:
            if record := _read_member(source, offset):
                yield {"path": path, **record}
                offset += record["length"]
            elif skip_damaged:
                offset = _find_first_member(source, offset + 1, end)
            else:
                break
        # Check here: the next task cannot distinguish corruption from starting mid-record.
        if not skip_damaged and not _is_member_boundary(source, offset):
            raise ValueError(f"{path} is damaged at or soon after byte {offset}")


def _find_first_member(source: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first gzip member in a byte range, or ``end`` if there is none."""
    for offset in range(start, end, _READ_BYTES):
        chunk = source.read_at(
            min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        for magic_match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_member_boundary(source, offset + magic_match.start()):
                return offset + magic_match.start()
    return end


def _is_member_boundary(source: pa.NativeFile, offset: int) -> bool:
    """Return whether valid members continue from ``offset`` far enough to rule out nested ones."""
    check_end = min(offset + _STORED_BLOCK_BYTES, source.size())
    while offset < check_end:
        if not (record := _read_member(source, offset)):
            return False
        offset += record["length"]
    return True


def _read_member(source: pa.NativeFile, offset: int) -> dict | None:
    """Read the record at ``offset``.

    Return ``None`` unless a gzip member with a valid checksum and exactly one record starts there.
    """
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    position = offset
    while not decompressor.eof:
        chunk = source.read_at(_READ_BYTES, position)
        position += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
            return None
    headers, body = _parse_message(bytes(content))
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or body[int(content_length) :] != _BLANK_LINE:
        return None
    http_headers = {}
    payload = body[: int(content_length)]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_message(payload)
    return {
        "offset": offset,
        "length": position - len(decompressor.unused_data) - offset,
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body, skipping the start line."""
    header_bytes, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
