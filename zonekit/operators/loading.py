"""Idempotent incremental loads for stored tables."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_null_safe, latest, build_range_filter
from zonekit.functions.columns import named
from zonekit.sinks.tables import Table
from zonekit.storage import StoragePath, materialize


def read_since_bookmark(
    source: DataFrame,
    log: Table,
    bookmark: str | None,
    arrival_col: str,
    until: str | None = None,
) -> tuple[DataFrame, str | None]:
    """Return the source rows not yet processed as of ``bookmark``, and a bookmark covering them.

    A bookmark identifies a manifest of source files in ``log``, so new files are read regardless of
    their row timestamps. If ``until`` is set, only rows that arrived before it are read, and the
    manifest records that cutoff. A manifest takes effect only once its bookmark is committed with
    the rows. If no files are pending, the bookmark is returned unchanged.
    """
    if bookmark and not log.has(bookmark):
        raise LookupError(
            f"{log.folder} doesn't know the bookmark {bookmark}: is it another's?"
        )
    time_type = source.schema[arrival_col].dataType
    start = F.col("_start")
    end = F.col("_end")
    file = F.regexp_extract(
        "_metadata.file_path", r"[^/]*\.parquet(?:/.*)?\z", 0
    ).alias("_file")
    written_at = F.col("_metadata.file_modification_time")
    cutoff = F.lit(until).cast(time_type)
    files = source.select(
        file, F.unix_micros(written_at).alias("_written_at")
    ).distinct()
    # ``_end`` is null for fully processed files.
    empty_manifest = files.select("_file", cutoff.alias("_end")).filter("false")
    previous_manifest = (log.appended(bookmark) if bookmark else empty_manifest).select(
        "_file", end.alias("_start"), F.lit(True).alias("_is_known")
    )
    has_more = (start < cutoff).eqNullSafe(True) if until else start.isNotNull()
    is_pending = F.col("_is_known").isNull() | has_more
    manifest = materialize(
        files.join(previous_manifest, "_file", "left").withColumn(
            "_is_open", is_pending
        )
    )
    pending_files = manifest.filter("_is_open")
    min_written_at = pending_files.agg(F.min("_written_at")).first()[0]
    if min_written_at is None:
        return source.filter("false"), bookmark
    new_bookmark = uuid4().hex
    watermark = F.when(F.col("_is_open"), cutoff).otherwise(start).alias("_end")
    log.append(manifest.select("_file", watermark), tag=new_bookmark)
    recent_df = source.filter(
        written_at >= F.timestamp_micros(F.lit(min_written_at))
    ).select("*", file)
    recent_df = recent_df.filter(F.col(arrival_col) < cutoff) if until else recent_df
    candidate_df = recent_df.join(pending_files.select("_file", start), "_file")
    is_processed = (F.col(arrival_col) < start).eqNullSafe(True)
    return (
        candidate_df.filter(~is_processed).select(*map(named, source.columns)),
        new_bookmark,
    )


def filter_new_keys(
    rows: DataFrame, table: Table, keys: Sequence[str], among: Column | str = "true"
) -> DataFrame:
    """Return rows whose keys are not yet in the table. The ``among`` predicate limits the scan."""
    if not table.exists:
        return rows
    return join_null_safe(
        rows, table.unmerged().filter(among).select(*keys), keys, "left_anti"
    )


def insert_new(
    table: Table, rows: DataFrame, keys: Sequence[str], *, tag: str = ""
) -> Table:
    """Append rows whose keys are not yet in the table."""
    return table.append(filter_new_keys(rows, table, keys), tag=tag)


class KeyedTable(Table):
    """A table that keeps the latest row per key by the ``order`` columns, regardless of arrival order.

    If the first key is numeric or temporal, an upsert skips row groups outside its key ranges.
    """

    def __init__(self, folder: StoragePath, keys: Sequence[str], order: Sequence[str]):
        super().__init__(
            folder, merge=partial(latest, keys=keys, order=order), cluster_by=keys
        )
        self.keys, self.order = list(keys), list(order)

    def changes(self, rows: DataFrame) -> DataFrame:
        """Preview an upsert: return each row to write as ``new`` and any row it replaces as ``old``."""
        row_struct = F.struct(*rows.columns)
        incoming_df = latest(rows, self.keys, self.order).select(
            *self.keys, row_struct.alias("new")
        )
        if not self.exists:
            null_struct = F.lit(None).cast(incoming_df.schema["new"].dataType)
            return incoming_df.select("new", null_struct.alias("old"))
        in_range_df = self.unmerged().filter(build_range_filter(rows, self.keys[0]))
        matched_df = join_null_safe(
            in_range_df, incoming_df.select(*self.keys), self.keys, "left_semi"
        )
        existing_df = latest(matched_df, self.keys, self.order).select(
            *self.keys, row_struct.alias("old")
        )
        new, old = (
            F.struct(*(f"{side}.{name}" for name in self.order))
            for side in ("new", "old")
        )
        joined_df = join_null_safe(incoming_df, existing_df, self.keys, "left")
        return joined_df.filter(F.col("old").isNull() | (new > old)).select(
            "new", "old"
        )

    def upsert(self, rows: DataFrame, *, tag: str = "") -> Table:
        """Write rows that have a new key or are newer than the existing row for their key."""
        return self.append(self.changes(rows).select("new.*"), tag=tag)
