"""Update grants incrementally as policy files arrive."""

from pyspark.sql import DataFrame, SparkSession

from zonekit.lake import Lake
from zonekit.operators.grants import GRANT, extract_grant_events
from zonekit.operators.loading import KeyedTable
from zonekit.sources.control_files import (
    COMMAND_ORDER,
    FORWARDED_TABLE,
    deduplicate_uploads,
    parse_policy_lines,
)
from zonekit.streaming.batches import AVAILABLE_NOW, Pace, for_each_batch


def stream_access_commands(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest command for each grant, even if policy files arrive out of order.

    Revoked grants are retained as tombstones, so that an older, late-arriving GRANT cannot restore
    access. The stream also includes policy files forwarded by ingestion.
    """
    lake = Lake(spark, data_dir, work_dir)
    state_table = KeyedTable(lake.work / "grant_states", GRANT, COMMAND_ORDER)
    forwarded_table = lake.table(FORWARDED_TABLE)

    def upsert_batch(uploads: DataFrame, tag: str) -> None:
        state_table.upsert(
            extract_grant_events(
                parse_policy_lines(deduplicate_uploads(uploads, lake))
            ),
            tag=tag,
        )

    for_each_batch(
        lake,
        "access_commands",
        "control_files",
        upsert_batch,
        pace,
        also=forwarded_table,
    )
    return state_table.read().drop("uploaded_at")
