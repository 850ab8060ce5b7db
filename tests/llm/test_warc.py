import base64
import gzip
import random
from hashlib import sha1

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, sorted_rows, with_conflicting_columns
from tests.support import assert_matches_sql
from zonekit.llm import jobs, warc
from zonekit.llm.warc import read_archives, resolve_revisits, write_archives
from zonekit.llm.warc_records import Archive, compress_record
from zonekit.storage import StoragePath, materialize

SCHEMA = "page_id long, url string, html string"
# A synthetic page that mimics a WARC record boundary.
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    *(
        (i, f"https://example.com/{i}", html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, FAKE_WARC_RECORD])
    ),
    *((i, None, "<p>common</p>") for i in range(-40, -10)),
    (None, "https://example.com/é x\r\nWARC-Type: forged", "<p>common</p>"),
    *[(50, "https://example.com/twice", "twice")] * 2,
]


def record(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def read_in_splits(content: bytes, size: int) -> list:
    archive = Archive(pa.BufferReader(content))
    return [
        m
        for start in range(0, len(content), size)
        for m in archive.owned(start, start + size)
    ]


def test_job_deduplicates_payloads_and_round_trips_all_pages(spark, tmp_path):
    pages_df = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        max_id = max(
            i
            for i, _, other in PAGES
            if (other or "") == (html or "") and i is not None
        )
        type_and_ref = ("response", None) if page_id == max_id else ("revisit", max_id)
        digest = base64.b32encode(sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    actual = jobs.archive_round_trip(spark, str(tmp_path)).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_job_matches_reference_sql(spark, shared_tables):
    corpus_dir = str(shared_tables / "sf0.01")
    assert_matches_sql(
        jobs.archive_round_trip(spark, corpus_dir), corpus_dir, jobs.ARCHIVED_PAGES_SQL
    )


def test_small_payloads_skip_deduplication_and_are_read_once_across_splits(
    spark, tmp_path
):
    output_dir = StoragePath(spark, str(tmp_path / "a b%20c"))
    files_df = write_archives(
        spark.createDataFrame(PAGES, SCHEMA), output_dir, least_revisit_bytes=100
    )
    assert sum(row.records for row in files_df.collect()) == len(PAGES)
    records = read_archives(output_dir, split_bytes=700).collect()
    actual = [
        (row.page_id, row.record_type, bytes(row.payload).decode()) for row in records
    ]
    assert sorted_rows(actual) == sorted_rows(
        (i, "response", x or "") for i, _, x in PAGES
    )
    assert "https://example.com/é%20x%0D%0AWARC-Type:%20forged" in {
        row.url for row in records
    }
    [archive_dir] = (tmp_path / "a b%20c").iterdir()
    for file in archive_dir.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )


def test_interrupted_write_exposes_no_records_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    output_dir = StoragePath(spark, str(tmp_path))
    pages_df = spark.createDataFrame(PAGES, SCHEMA)

    def materialize_then_fail(df):
        materialize(df)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warc, "materialize", materialize_then_fail)
        write_archives(pages_df, output_dir)
    assert list(tmp_path.rglob("*.warc.gz")) and read_archives(output_dir).count() == 0
    written_paths = {row.path for row in write_archives(pages_df, output_dir).collect()}
    records = read_archives(output_dir).select("path").collect()
    assert len(records) == len(PAGES) and {row.path for row in records} == written_paths


def test_empty_input_produces_no_records(spark, tmp_path):
    output_dir = StoragePath(spark, str(tmp_path / "archives"))
    write_archives(spark.createDataFrame([], SCHEMA), output_dir)
    assert resolve_revisits(read_archives(output_dir)).collect() == []


@pytest.mark.parametrize("size", [997, 10_000, 70_000, 10**7])
def test_nested_archives_and_corrupt_records_read_consistently_across_split_sizes(size):
    rng = random.Random(0)

    def generate_block() -> bytes:
        return (
            rng.randbytes(900) + b"\x1f\x8b\x08" + gzip.compress(rng.randbytes(2_000))
        )

    nested_records = [record(rng.randbytes(3_000)) for _ in range(60)]
    blocks = [generate_block() for _ in range(120)]
    blocks[40] = blocks[-1] = b"".join(nested_records)
    members = [
        gzip.compress(gzip.decompress(record(block)), compresslevel=0)
        for block in blocks
    ]
    assert sum(member in members[40] for member in nested_records) > 20
    # Deliberately corrupt three records by truncating them.
    for i in (0, 80, 83):
        members[i], blocks[i] = members[i][:-20], None
    actual = read_in_splits(b"".join(members), size)
    assert [member.block if member.headers else None for member in actual] == blocks
    assert [member.end - member.offset for member in actual] == list(map(len, members))


def test_reads_third_party_records_and_reports_malformed_ones():
    valid = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: a\r\n b\r\n"
    valid += b"CONTENT-LENGTH:2\r\n\r\nhi\r\n\r\n"
    [member] = read_in_splits(gzip.compress(valid), 1)
    assert member.block == b"hi" and member.headers["note"] == "a b"
    for malformed in (
        valid + valid,
        valid[:-1],
        valid.replace(b":2", b":x"),
        b"",
        b"text",
    ):
        assert [
            member.headers for member in read_in_splits(gzip.compress(malformed), 9)
        ] == [None]
