"""Convert the XML files and workbooks in a filesystem folder in place, and archive the originals.

Nothing is deleted. An existing file at a conversion's output key or archive key is moved under
``.replaced-gen-raw`` in its bucket, which all jobs ignore.
"""

import posixpath
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.frames import shuffle_join, latest, with_match_flag
from zonekit.functions import keys
from zonekit.functions.columns import first_match
from zonekit.operators.conversion import STANDARD_CONVERTERS, convert_files
from zonekit.sources.folders import with_file_content
from zonekit.sources.objects import OBJECT_ID, data_files
from zonekit.storage import materialize
from zonekit.task_files import create_file, resolve_uri

REPLACED_FOLDER = f".replaced{keys.ARCHIVE_SUFFIX}"


def plan_conversions(listing: DataFrame) -> DataFrame:
    """Return each source file's converted ``text`` and ``outcome`` without modifying any files.

    If several files share a converted key, keep the latest, breaking ties by greatest object key.
    """
    originals = with_file_content(data_files(listing, *STANDARD_CONVERTERS))
    results = materialize(convert_files(originals, STANDARD_CONVERTERS).drop("content"))
    valid = results.filter("reason IS NULL").select(
        *OBJECT_ID, "converted_key", "modified_at"
    )
    deduped = latest(valid, ["bucket", "converted_key"], ["modified_at", "object_key"])
    # The plan is read several times. If few files are superseded, flagging them shuffles no text.
    superseded = materialize(
        shuffle_join(valid.select(*OBJECT_ID), deduped, OBJECT_ID, "left_anti")
    )
    outcome = F.coalesce(
        "reason", first_match([(F.col("_loses"), "replaced")], "converted")
    )
    return with_match_flag(results, "_loses", superseded, OBJECT_ID).withColumn(
        "outcome", outcome
    )


def apply_conversions(plan: DataFrame) -> None:
    """Write the selected conversions and archive all successfully converted source files.

    Superseded files are archived first, and a selected file only after its output is written, so a
    run or task interrupted at any point can be retried idempotently.
    """
    backup_prefix = f"{REPLACED_FOLDER}/{uuid4().hex}"

    def move_if_exists(fs: FileSystem, src: str, dst: str) -> None:
        if fs.get_file_info(src).is_file:
            fs.create_dir(posixpath.dirname(dst))
            fs.move(src, dst)

    def write_and_archive(row: dict) -> None:
        bucket_uri = row["address"].removesuffix(row["object_key"])
        fs, source_path = resolve_uri(row["address"])
        bucket = source_path.removesuffix(row["object_key"])
        if not fs.get_file_info(source_path).is_file:
            return
        backup_dir = f"{bucket}{backup_prefix}/{uuid4().hex[:8]}/"
        if row["outcome"] == "converted":
            move_if_exists(
                fs, bucket + row["converted_key"], backup_dir + row["converted_key"]
            )
            with create_file(bucket_uri + row["converted_key"]) as file:
                file.write(row["text"].encode())
        move_if_exists(fs, bucket + row["archive_key"], backup_dir + row["archive_key"])
        move_if_exists(fs, source_path, bucket + row["archive_key"])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                write_and_archive(row)
            yield batch.select(["address"])

    columns = [
        "address",
        "object_key",
        "converted_key",
        "archive_key",
        "outcome",
        "text",
    ]
    for outcome in ("replaced", "converted"):
        files = plan.filter(F.col("outcome") == outcome).select(*columns)
        files.mapInArrow(process_batches, "address string").write.format("noop").mode(
            "append"
        ).save()
