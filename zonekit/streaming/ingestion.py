"""Streaming jobs that ingest objects, generate notifications and count arrivals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import build_range_filter
from zonekit.functions import keys
from zonekit.lake import Lake
from zonekit.operators.ingestion import SUCCESS_OUTCOMES, ingest
from zonekit.operators.loading import insert_new, filter_new_keys
from zonekit.sources import notifications, objects
from zonekit.sources.objects import OBJECT_ID
from zonekit.streaming.batches import AVAILABLE_NOW, Pace, for_each_batch

_PARTITION_KEYS = ["location", "partition_path", "database_name", "table_name"]
_DAILY_KEYS = ["tenant", "sent_day"]
_COUNT_COLUMNS = ["notices", "objects", "datasets"]


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest objects in micro-batches as their queue messages arrive.

    Returns one row per dataset partition with its accepted file counts. Invalid messages are
    written to ``bad_messages``, and failed objects to the quarantine of ``streamed_outcomes``.
    """
    lake = Lake(spark, data_dir, work_dir)
    outcomes = lake.screened_table("streamed_outcomes")
    bad_messages = lake.table("bad_messages", compact=True)

    def ingest_batch(messages: DataFrame, tag: str) -> None:
        if outcomes.has(tag):
            return
        sent_at_aggs = _sent_at_bounds("sent_at", "sent_at")
        arrivals = (
            notifications.explode_notifications(messages)
            .groupBy(*OBJECT_ID)
            .agg(*sent_at_aggs)
        )
        invalid_df = (
            notifications.with_errors(messages).dropna(subset="error").distinct()
        )
        results, _ = run_concurrently(
            spark,
            lambda: ingest(lake, arrivals),
            lambda: insert_new(bad_messages, invalid_df, ["message_id"], tag=tag),
        )
        reason = F.when(~F.col("outcome").isin(*SUCCESS_OUTCOMES), F.col("outcome"))
        results = results.withColumns(
            {"partition_path": objects.partition_path(), "reason": reason}
        )
        outcomes.append(
            results.select(
                *arrivals.columns, *_PARTITION_KEYS, "route", "outcome", "reason"
            ),
            tag=tag,
        )

    for_each_batch(lake, "ingest", "queue_messages", ingest_batch, pace, spread=True)
    sent_at_aggs = _sent_at_bounds("first_sent_at", "last_sent_at")
    return (
        outcomes.read()
        .filter(F.col("outcome") == "accepted")
        .groupBy(*_PARTITION_KEYS, "object_key", "route")
        .agg(*sent_at_aggs)
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("route") == keys.ROUTE_CONVERT).alias("converted_files"),
            *sent_at_aggs,
        )
    )


def _sent_at_bounds(min_col: str, max_col: str) -> list[Column]:
    return [F.min(min_col).alias("first_sent_at"), F.max(max_col).alias("last_sent_at")]


def list_arrivals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill notifications for existing objects, so that they can be ingested without a queue.

    Writes one message per object to ``arrival_events`` and returns each message's event fields.
    """
    lake = Lake(spark, data_dir, work_dir)
    events = lake.table("arrival_events")

    def backfill_batch(listing: DataFrame, tag: str) -> None:
        insert_new(
            events,
            notifications.with_notification_message(listing),
            ["message_id"],
            tag=tag,
        )

    columns = [*OBJECT_ID, "modified_at", "size_bytes"]
    for_each_batch(
        lake, "list_arrivals", "lake_objects", backfill_batch, pace, columns=columns
    )
    event_time = F.col("modified_at").alias("event_time")
    return events.read().select(*OBJECT_ID, "encoded_key", event_time, "size_bytes")


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exact distinct counts of notifications, objects and datasets per tenant and day.

    Each item is persisted on its first occurrence of the day, and only first occurrences increment
    the counts. A batch reads only the persisted items within its own date range.
    """
    lake = Lake(spark, data_dir, work_dir)
    seen = lake.table("arrivals_seen", compact=True, cluster_by=["sent_day"])
    counts = lake.table("arrival_counts", merge=_sum_counts)

    def count_batch(messages: DataFrame, tag: str) -> None:
        daily_items = _distinct_daily_items(
            notifications.explode_notifications(messages)
        )
        date_filter = build_range_filter(
            messages.select(F.to_date("sent_at").alias("sent_day")), "sent_day"
        )
        new_items = filter_new_keys(
            daily_items, seen, daily_items.columns, among=date_filter
        )
        appended_items = seen.append(
            new_items.sortWithinPartitions("sent_day"), tag=tag
        ).appended(tag)
        increments = (
            F.count_if(F.col("kind") == kind).alias(kind) for kind in _COUNT_COLUMNS
        )
        counts.append(appended_items.groupBy(*_DAILY_KEYS).agg(*increments), tag=tag)

    for_each_batch(
        lake, "arrival_counts", "queue_messages", count_batch, pace, spread=True
    )
    return counts.read()


def _distinct_daily_items(notifications_df: DataFrame) -> DataFrame:
    def build_item(kind: str, *key_cols: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.array(*key_cols).alias("identity"))

    bucket, key = F.col("bucket"), F.col("object_key")
    is_data = objects.is_data_route(objects.route(key))
    items = F.array(
        build_item("notices", F.col("message_id"), F.col("record_no").cast("string")),
        build_item("objects", bucket, key),
        F.when(is_data, build_item("datasets", keys.location(bucket, key))),
    )
    group_cols = keys.tenant(bucket).alias("tenant"), F.to_date("sent_at").alias(
        "sent_day"
    )
    return (
        notifications_df.select(*group_cols, F.inline(items))
        .dropna(subset="kind")
        .distinct()
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
