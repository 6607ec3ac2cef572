"""Write pages as WARC 1.1 archives, with one gzip member per record."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from roadgauge.llm.batches import slice_batches
from roadgauge.llm.shared_files import new_file
from roadgauge.operators.joins import dimension_join
from roadgauge.sources import files
from roadgauge.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
# Standard WARC profile for revisit records whose payload duplicates an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3


def write_warc(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Archive pages in a new or empty folder, and return each file's ``path`` and ``records``.

    A page (``page_id``, ``url``, ``html``) becomes a response record with the HTML as its payload.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: only the page with the smallest id
    is stored in full, and the others become revisit records that refer to it. Page ids are written
    to the ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and pages may have any
    size. A null id is omitted from the headers, and counts as the smallest only if all its
    duplicates also have null ids. Rows that tie for the smallest id are all written as responses.
    Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(coalesce(url, 'about:blank')) AS url",
        "coalesce(binary(html), X'') AS payload",
    ).withColumn("digest", sha2("payload", 256))
    by_digest = payloads.filter(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    canonical_ids = by_digest.agg(
        F.min("page_id").alias("first"), count("*").alias("pages")
    )
    canonical_ids = materialize(canonical_ids.filter("pages > 1").drop("pages"))
    records = dimension_join(payloads, canonical_ids, ["digest"], "left").selectExpr(
        *payloads.columns, "nullif(first, page_id) AS refers_to"
    )
    captured_utc = (captured or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_file,
        files.make_folder(spark, folder),
        f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}",
    )
    return materialize(records.mapInArrow(write_partition, "path string, records long"))


def _write_file(
    folder: str, captured: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    num_records = 0
    with new_file(folder, file_name) as stream:
        for page in chain([first_page], pages):
            stream.write(
                gzip.compress(
                    _serialize_record(page, captured), _COMPRESSION_LEVEL, mtime=0
                )
            )
            num_records += 1
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "records": [num_records]})


def _build_record_id(page_id: int | None, digest: str, captured: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a record without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{captured} {page_id} {digest}').urn}>"


def _serialize_record(page: dict, captured: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    refers_to = page["refers_to"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _build_record_id(page["page_id"], digest, captured),
        "WARC-Date": captured,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _build_record_id(refers_to, digest, captured)
        headers["Refers-To-Page-ID"] = refers_to
    headers["Content-Length"] = len(block)
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"
