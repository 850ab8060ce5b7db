"""Access to a job's input tables and output locations."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonekit.sinks.spark_catalog import SparkDatabase
from zonekit.sinks.tables import TableWithQuarantine, Table
from zonekit.sources.schemas import SCHEMAS
from zonekit.storage import StoragePath, get_shared_folder

# Minimum input split size: Spark creates at most one scan task per this many bytes.
_MIN_SPLIT_BYTES = 4 << 20
_IDENTITY_FILE = "identity.txt"


class Lake:
    """Immutable input tables in ``data_dir`` and writable tables in ``work_dir``.

    Jobs with the same ``work_dir`` share a catalog, bookmarks and outputs, and each run resumes
    from the previous one. Without a ``work_dir``, a job starts fresh in shared scratch space.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data = StoragePath(spark, str(data_dir))
        self._work_dir = work_dir
        self._scratch_name = f"zonekit-{uuid4().hex}"

    @cached_property
    def work(self) -> StoragePath:
        if self._work_dir is None:
            return (get_shared_folder(self.spark) / self._scratch_name).qualified()
        return StoragePath(self.spark, str(self._work_dir)).qualified()

    def identity(self) -> str:
        """Return a persistent random ID that identifies writes from this work directory."""
        if not self.work.glob(_IDENTITY_FILE):
            (self.work / _IDENTITY_FILE).write_text(uuid4().hex)
        return (self.work / _IDENTITY_FILE).read_text()

    def read(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read an input table. ``spread`` repartitions one too small to split, to use all cores."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            str(self.data / f"{name}.parquet")
        )
        return self._spread(name, df) if spread else df

    def stream(self, name: str, batch_bytes: int, *, spread: bool = False) -> DataFrame:
        """Read an input table as a file stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The braces make the path a glob, which matches either a single file or a directory.
        pattern = self.data / f"{{{name}.parquet}}"
        df = reader.option("maxBytesPerTrigger", batch_bytes).parquet(str(pattern))
        return self._spread(name, df) if spread else df

    def table(self, name: str, **options) -> Table:
        """Return a table in the work directory. ``options`` are passed to :class:`Table`."""
        return Table(self.work / name, **options)

    def screened_table(self, name: str, **options) -> TableWithQuarantine:
        return TableWithQuarantine(self.work / name, **options)

    def database(self, layer: str) -> SparkDatabase:
        """Return a layer's Spark database, named so lakes in the same session don't collide."""
        name = f"{layer}_{sha256(str(self.work).encode()).hexdigest()[:12]}"
        return SparkDatabase(name, self.work / layer)

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (self.data / f"{name}.parquet").size() < num_cores * _MIN_SPLIT_BYTES
        return df.repartition(num_cores) if is_small else df
