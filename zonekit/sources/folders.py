"""Read a file system folder or bucket as rows in the ``lake_objects`` format.

Spark's built-in file listing skips empty files and names that start with a dot or an underscore,
which excludes control folders. To include every file, tasks list and read the folder directly.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonekit.frames import single_row_df, get_shuffle_partitions
from zonekit.storage import StoragePath, materialize
from zonekit.task_files import resolve_uri, open_file

# The listing is repartitioned at the source, dataset and first partition folder levels. Below
# those, a single task lists each subtree recursively.
_DISTRIBUTED_LISTING_LEVELS = 3
_BATCH_BYTES = 16 << 20
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "micros": pa.int64(), "size_bytes": pa.int64()}
)


def list_folder(root: StoragePath, bucket: str | None = None) -> DataFrame:
    """Recursively list the files under ``root``, each with its ``address`` instead of its content.

    If ``bucket`` is not given, each top-level folder is treated as a bucket.
    """
    root_uri = str(root.qualified() / "")
    num_partitions = get_shuffle_partitions(root.spark)

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Pass files through and replace each folder (a row with a null size) with its entries."""
        fs, root_path = resolve_uri(root_uri)
        root_path = root_path.rstrip("/") + "/"
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING_SCHEMA)
            for folder in (
                batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                selector = FileSelector(
                    root_path + folder, allow_not_found=True, recursive=recursive
                )
                rows = [
                    (
                        entry.path[len(root_path) :],
                        (entry.mtime_ns or 0) // 1_000,
                        entry.size,
                    )
                    for entry in fs.get_file_info(selector)
                    if entry.is_file
                    or (entry.type == FileType.Directory and not recursive)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_LISTING_SCHEMA))
                )

    entries = (
        single_row_df(root.spark)
        .selectExpr("''", "0L", "bigint(NULL)")
        .toDF(*_LISTING_SCHEMA.names)
    )
    schema = from_arrow_schema(_LISTING_SCHEMA)
    for _ in range(_DISTRIBUTED_LISTING_LEVELS + (bucket is None)):
        entries = entries.mapInArrow(partial(expand_folders, recursive=False), schema)
        entries = entries.repartition(num_partitions, "path")
    path = F.col("path")
    top_folder = F.substring_index("path", "/", 1)
    since_epoch = F.make_dt_interval(
        secs=F.col("micros").cast("decimal(20,0)") / 1_000_000
    )
    return materialize(
        entries.mapInArrow(partial(expand_folders, recursive=True), schema)
    ).select(
        (F.lit(bucket) if bucket else top_folder).alias("bucket"),
        (path if bucket else F.substr(path, F.length(top_folder) + 2)).alias(
            "object_key"
        ),
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("modified_at"),
        "size_bytes",
        F.concat(F.lit(root_uri), path).alias("address"),
    )


def with_file_content(listing: DataFrame) -> DataFrame:
    """Read each listed file in full into a ``content`` column. Filter the listing first."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for end, uri in enumerate(batch["address"].to_pylist(), 1):
                with open_file(uri) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[start:end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    start, contents, buffered_bytes = end, [], 0

    schema = listing.withColumn("content", F.lit(None).cast("binary")).schema
    repartitioned_df = listing.repartition(
        get_shuffle_partitions(listing.sparkSession), "address"
    )
    return repartitioned_df.mapInArrow(read_contents, schema)
