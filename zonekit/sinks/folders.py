"""Write rows with the ``lake_objects`` schema to a filesystem, one file per object key."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from zonekit.storage import StoragePath, materialize
from zonekit.task_files import resolve_uri


def write_folder(objects: DataFrame, root: StoragePath) -> DataFrame:
    """Write each object to ``root/bucket/key`` on the executors and return its ``error``, if any.

    Task retries are idempotent. An invalid key doesn't prevent other objects from being written.
    """
    root_uri = str(root.qualified())

    def write_object(
        fs: FileSystem, root_path: str, relative_path: str, content: bytes
    ) -> str | None:
        if {"", ".", ".."} & set(relative_path.split("/")):
            return "the key isn't the name of a file inside the folder"
        path = posixpath.join(root_path, relative_path)
        try:
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(path, compression=None) as file:
                file.write(content)
        except (OSError, ValueError) as error:
            return str(error)
        return None

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_uri(root_uri)
        for batch in batches:
            errors = [
                write_object(
                    fs,
                    root_path,
                    f"{row['bucket']}/{row['object_key']}",
                    row["content"],
                )
                for row in batch.to_pylist()
            ]
            yield batch.drop_columns("content").append_column(
                "error", pa.array(errors, "string")
            )

    files = objects.select("bucket", "object_key", "content")
    results = files.mapInArrow(
        write_batches, "bucket string, object_key string, error string"
    )
    return materialize(results)
