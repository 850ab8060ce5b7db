"""Publish rows as they arrive, for topic, queue and stream channels."""

from pyspark.sql import DataFrame, SparkSession

from zonekit.lake import Lake
from zonekit.operators.publishing import MessageFeed, parse_payload
from zonekit.plans import wealth
from zonekit.sinks.spark_catalog import escape_name
from zonekit.streaming.batches import AVAILABLE_NOW, Pace, for_each_batch


def publish_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    user: str = "partner_feed",
) -> DataFrame:
    """Publish each account change a subscriber is authorized to read, once, as a keyed JSON message.

    Grants are reloaded for every micro-batch, so a REVOKE takes effect while the stream runs.
    Returns the messages, with selected fields parsed from their payload.
    """
    lake = Lake(spark, data_dir, work_dir)
    feed_name = f"accounts_for_{user}"
    feed = MessageFeed(lake, feed_name, key="account_id", identity="change_id")

    def publish_batch(changes: DataFrame, tag: str) -> None:
        feed.send(changes, wealth.access(lake, user, "crm_accounts"), tag)

    for_each_batch(lake, escape_name(feed_name), "crm_accounts", publish_batch, pace)
    parsed_payload = parse_payload(lake.read("crm_accounts").schema)
    messages = feed.outbox.read().withColumn("row", parsed_payload)
    fields = [
        "change_id",
        "account_name",
        "segment",
        "country",
        "is_deleted",
        "changed_at",
    ]
    return messages.select(
        "message_key", "payload", *(f"row.{field}" for field in fields)
    )
