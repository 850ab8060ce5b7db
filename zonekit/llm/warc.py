"""Write web pages to WARC archives and read archives in parallel by byte range."""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonekit.frames import join_spread, get_shuffle_partitions, with_group_extremum
from zonekit.llm.arrays import SLICE_BYTES, slice_batches
from zonekit.llm.documents import text_or_empty
from zonekit.llm.warc_records import Archive, Member, compress_record, digest
from zonekit.storage import StoragePath, materialize
from zonekit.task_files import create_file, open_file

SPLIT_BYTES = 32 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_BYTES = 512
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: StoragePath,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the new files.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``least_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response
    and the rest as revisits. Null IDs rank lowest and the larger URL wins ties; exact duplicate
    rows produce identical records. The ID is stored in the ``WARC-Page-ID`` header. A missing URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.

    Each call writes to a hidden staging subfolder and publishes it once all files are complete, so
    an interrupted call can be retried without duplicating records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_name = f"pages-{uuid4().hex[:12]}"
    staging_dir, output_dir = (
        str(folder.qualified() / name) for name in (f".{run_name}", run_name)
    )
    payload = text_or_empty("html").cast("binary")
    url = F.col("url").cast("string").alias("url")
    rows = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), url).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    rows = with_group_extremum(
        rows, "original", F.col("page"), ["content"], ["page"], F.max
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if first_row := next(row_iter, None):
            file_name = f"{run_name}-{TaskContext.get().partitionId():06d}.warc.gz"
            count = 0
            with create_file(f"{staging_dir}/{file_name}") as file:
                for row in chain([first_row], row_iter):
                    file.write(_build_page_record(row, least_revisit_bytes, date))
                    count += 1
            yield pa.record_batch(
                {"path": [f"{output_dir}/{file_name}"], "records": [count]}
            )

    staging_path = StoragePath(folder.spark, staging_dir)
    staging_path.make_folder()
    files = materialize(rows.mapInArrow(write_partition, "path string, records long"))
    staging_path.move_to(StoragePath(folder.spark, output_dir))
    return files


def read_archives(folder: StoragePath, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the ``.warc.gz`` files under a folder into one row per record. No index is required.

    Files are divided into splits of ``split_bytes``, and each task reads the records that start in
    its split. ``payload`` is the content block without its HTTP headers, and ``payload_digest`` is
    computed from it. Revisits have a null payload and use their declared digest. A corrupt byte
    range produces a row of type ``damaged``, and reading resumes at the next valid record.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
    files = folder.spark.read.format("binaryFile").options(**options).load(str(folder))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.select("path", F.explode(starts).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as file:
                for member in Archive(file).owned(
                    split["start"], split["start"] + split_bytes
                ):
                    yield {"path": split["path"], **_member_to_row(member)}

    repartitioned = splits.repartition(get_shuffle_partitions(folder.spark))
    return repartitioned.mapInArrow(
        lambda batches: _to_record_batches(read_splits(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and digest of its full payload.

    For a revisit, ``refers_to`` is the ``page_id`` of the referenced response. Both ``refers_to``
    and ``payload_bytes`` are null if that response is missing from ``records``.
    """
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    columns = [
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "payload_digest",
        size,
    ]
    captures = materialize(records.select(*columns))
    responses = captures.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = join_spread(
        revisits, originals, ["refers_to_record"], ["record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _target(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, content: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], content, date))).urn}>"


def _build_page_record(row: dict, least_revisit_bytes: int, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, row["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload)
    if page == original or len(payload) < least_revisit_bytes:
        return compress_record(headers, http_headers + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, row["content"], date),
        "WARC-Refers-To-Target-URI": _target(original),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return compress_record(headers, http_headers)


def _member_to_row(member: Member) -> dict:
    byte_range = {"offset": member.offset, "stored_bytes": member.end - member.offset}
    if (headers := member.headers) is None:
        return byte_range | {"record_type": "damaged"}
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = member.block.partition(b"\r\n\r\n")[2] if is_http else member.block
    is_revisit = headers["warc-type"] == "revisit"
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    page_id = headers.get("warc-page-id", "")
    is_valid_id = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return byte_range | {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(page_id) if is_valid_id else None,
        "headers": headers,
        "payload": None if is_revisit else payload,
        "payload_digest": declared_digest if is_revisit else digest(payload),
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
