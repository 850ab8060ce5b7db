"""Executor-side I/O for shared files in formats that have no Spark data source."""

import posixpath
import sys
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_uri(address: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style (unescaped) URI to a file system and path. A scheme is required."""
    return FileSystem.from_uri(quote(address, safe=":/@"))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_uri(address)
    return fs.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so failed or duplicate task attempts are safe."""
    fs, path = resolve_uri(address)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".draft-{uuid4().hex}")
    fs.create_dir(parent_dir)
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            yield file
        fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
