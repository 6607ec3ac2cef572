"""Test that WARC archives round-trip exactly for any split size. All pages are synthetic."""

import gzip
from datetime import datetime, timezone
from random import Random

import pytest

from roadgauge.llm.warc_reader import read_range, read_warc
from roadgauge.llm.warc_writer import write_warc
from tests.llm.corpus import make_df, read_rows


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def read_in_ranges(path, split_bytes: int, **options) -> list[bytes]:
    starts = range(0, path.stat().st_size, split_bytes)
    splits = (
        read_range(path.as_uri(), start, start + split_bytes, **options)
        for start in starts
    )
    return [record["payload"] for records in splits for record in records]


@pytest.mark.parametrize("split_bytes", [301, 1 << 20])
def test_pages_round_trip(spark, samples, tmp_path, split_bytes):
    pages = read_rows(samples / "sf0.001", "pages")
    output_dir = str(tmp_path / "two words")
    summary_df = write_warc(make_df(spark, pages, "pages"), output_dir)
    records_df = read_warc(spark, output_dir, split_bytes).selectExpr(
        "bigint(headers['page-id'])", "headers['warc-target-uri']", "string(payload)"
    )
    assert sorted(records_df.collect()) == sorted(pages)
    assert sum(row.records for row in summary_df.collect()) == len(pages)
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, pages, "pages"), output_dir)


def test_revisit_record_references_response_and_has_no_payload(spark, tmp_path):
    pages = [
        (2, "http://b.example/", "x" * 100),
        (1, "http://a.example/ é\r\n", "x" * 100),
    ]
    captured_at = datetime(2020, 1, 2, tzinfo=timezone.utc)
    write_warc(make_df(spark, pages, "pages").coalesce(1), str(tmp_path), captured_at)
    revisit, response = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert (revisit.payload, response.payload) == (b"", b"x" * 100)
    assert response.headers["warc-target-uri"] == "http://a.example/%20%C3%A9%0D%0A"
    assert response.headers["warc-date"] == "2020-01-02T00:00:00Z"
    (archive,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()[response.offset :]).startswith(
        b"WARC/1.1\r\n"
    )


def test_records_are_read_exactly_once_across_split_boundaries(tmp_path):
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        make_gzip_member(b"nested"),
        b"last",
    ]
    archive = tmp_path / "small.warc.gz"
    archive.write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    for split_bytes in (1, 2, 3, 50, 77, 10_000):
        assert read_in_ranges(archive, split_bytes) == payloads


@pytest.mark.parametrize("level", [0, 6])
def test_nested_archive_is_not_parsed_as_records(tmp_path, level):
    rng = Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(70))
    payloads = [
        b"first",
        nested_archive,
        *(rng.randbytes(9000) for _ in range(20)),
        nested_archive,
    ]
    archive = tmp_path / "nested.warc.gz"
    archive.write_bytes(
        b"".join(make_gzip_member(payload, level) for payload in payloads)
    )
    assert read_in_ranges(archive, 40_000) == payloads


@pytest.mark.parametrize("size", [700, 1 << 20])
def test_corrupt_records_raise_unless_skip_damaged_is_set(tmp_path, size):
    payloads = [Random(n).randbytes(1000) for n in range(9)]
    members = [make_gzip_member(payload) for payload in payloads]
    # Simulate corruption by removing bytes from the middle of a gzip member.
    members[0] = members[0][:300] + members[0][600:]
    archive = tmp_path / "damaged.warc.gz"
    archive.write_bytes(b"".join(members))
    with pytest.raises(ValueError, match="damaged"):
        read_in_ranges(archive, size)
    assert read_in_ranges(archive, size, skip_damaged=True) == payloads[1:]
    archive.write_bytes(b"".join(members[1:])[:-5])
    with pytest.raises(ValueError, match="damaged"):
        read_in_ranges(archive, size)
