"""Process an input table in micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonekit.lake import Lake
from zonekit.sinks.tables import Table
from zonekit.storage import StoragePath, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval for a streaming query.

    Without an ``interval``, the query stops after processing all available input.
    """

    batch_bytes: int = 64 << 30
    interval: str | None = None


AVAILABLE_NOW = Pace()


def for_each_batch(
    lake: Lake,
    job_name: str,
    table_name: str,
    handler: Callable[[DataFrame, str], object],
    config: Pace,
    *,
    columns: Sequence[str] = ("*",),
    spread: bool = False,
    also: Table | None = None,
) -> None:
    """Call ``handler(batch_df, tag)`` for each batch. A replayed batch has the same rows and tag.

    Spark advances the job's checkpoint only after the handler returns, and the handler's scratch
    folders are deleted after each batch. Only ``columns`` are read. Rows written to the table
    ``also``, which must have the same columns, are unioned into the stream with at-least-once
    delivery.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    checkpoint = lake.work / "checkpoints" / job_name

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        _require_original_checkpoint(lake, job_name, checkpoint)
        with scratch_scope(lake.spark):
            handler(batch_df, f"{job_name}_{batch_id}")

    stream = lake.stream(table_name, config.batch_bytes, spread=spread)
    if also is not None:
        stream = stream.unionByName(also.stream(stream.schema))
    query = (
        stream.select(*columns)
        .writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not checkpoint.glob("commits/*"):
        # No input files have arrived yet, so run an empty batch to create the job's tables.
        handler(
            lake.read(table_name).select(*columns).filter("false"), f"{job_name}_start"
        )


def _require_original_checkpoint(
    lake: Lake, job_name: str, checkpoint: StoragePath
) -> None:
    """Reject a new checkpoint for existing tables, since its batches would reuse committed tags."""
    metadata = (checkpoint / "metadata").read_text()
    registry_dir = lake.work / "streams"
    if not registry_dir.glob(job_name):
        (registry_dir / job_name).write_text(metadata)
    elif (registry_dir / job_name).read_text() != metadata:
        raise ValueError(
            f"the tables in {lake.work} were written under another checkpoint"
        )
