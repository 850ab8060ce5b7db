"""Paths on the cluster's file system, and scratch space in its shared checkpoint folder."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_scratch_scope: ContextVar[StoragePath | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class StoragePath:
    """A file or folder on any file system that Spark can read."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> StoragePath:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._locate()
        return StoragePath(self.spark, fs.makeQualified(path).toString())

    def glob(self, pattern: str) -> list[str]:
        fs, path = (self / pattern)._locate()
        return [status.getPath().toString() for status in fs.globStatus(path) or []]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def move_to(self, destination: StoragePath) -> None:
        """Rename the file or folder to a path that doesn't exist yet."""
        (fs, path), (_, new_path) = self._locate(), destination._locate()
        fs.mkdirs(new_path.getParent())
        if fs.exists(new_path) or not fs.rename(path, new_path):
            raise OSError(f"cannot move {self} to {destination}")

    def read_text(self) -> str:
        fs, path = self._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        fs, path = self._locate()
        temp_path = path.suffix(f".{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"cannot create {self.path}")


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder for scratch data that every executor can reach: ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder, which ends with the process.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return StoragePath(spark, root or _temporary_folder())


@cache
def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="zonekit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_folder(spark: SparkSession) -> StoragePath:
    """Create a shared folder, deleted when the current :func:`scratch_scope` or application exits."""
    scope = _scratch_scope.get()
    folder = (
        (scope or get_shared_folder(spark)) / f"zonekit-{uuid4().hex}"
    ).qualified()
    folder.make_folder()
    if scope is None:
        fs, path = folder._locate()
        fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit. They must not be read afterwards."""
    folder = new_scratch_folder(spark)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, path = folder._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a new scratch folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so that it broadcasts the rows only if they are small.
    """
    folder = new_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
