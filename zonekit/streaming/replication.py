"""Incrementally replicate a JSON table as new files arrive."""

from pyspark.sql import DataFrame, SparkSession

from zonekit.lake import Lake
from zonekit.operators.mapping import ColumnLayout
from zonekit.sinks.jdbc import JdbcTable
from zonekit.sources.records import read_json_lines
from zonekit.streaming.batches import AVAILABLE_NOW, Pace, for_each_batch

# Use a fixed layout, since the replica's schema must not depend on a micro-batch's contents.
PORTAL_LAYOUT = ColumnLayout(
    {
        "id": ["bigint"],
        "visitor": ["bigint", "string"],
        "action": ["string"],
        "amount": ["bigint", "double", "string"],
        "ok": ["boolean", "string"],
        "coupon": [],
        "device": ["struct", "string"],
        "tags": ["array", "string"],
    }
)


def replicate_incremental(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    target: JdbcTable | None = None,
    layout: ColumnLayout = PORTAL_LAYOUT,
) -> DataFrame:
    """Replicate the portal logs with one column per field and type, and return the replica.

    Each micro-batch is appended to a table directory, and lines that don't match the layout are
    quarantined. If ``target`` is set, the appended rows are then written to that database.
    Progress is tracked by the streaming checkpoint.
    """
    if target and not work_dir:
        raise ValueError(
            "replicating to a database needs a work_dir, which keeps the bookmark"
        )
    lake = Lake(spark, data_dir, work_dir)
    replica = lake.screened_table("replica/portal_logs", evidence=["line"])
    if target:
        target.claim(lake.identity())

    def replicate_batch(lines: DataFrame, tag: str) -> None:
        replica.append(layout.split(read_json_lines(lines), lines.columns), tag=tag)
        if target:
            target.append(replica.appended(tag), tag=tag)

    columns = ["line_id", "dt", "line"]
    for_each_batch(
        lake,
        "replicate",
        "portal_logs",
        replicate_batch,
        pace,
        columns=columns,
        spread=True,
    )
    return target.read("line_id") if target else replica.read()
