"""Parse and build queue messages that carry object-created notifications.

A message body has the form ``{"Records": [...]}``. A record is a valid notification if its bucket
name and object key are strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import computed_once
from zonekit.functions import json_text, keys
from zonekit.functions.columns import applied, first_match, hash_key

# A message that still fails after this many deliveries is dead-lettered.
MAX_DELIVERIES = 10

# JSON paths of the fields in an S3 event record.
_BUCKET_PATH = "$.s3.bucket.name"
_KEY_PATH = "$.s3.object.key"
_REGION_PATH = "$.awsRegion"
_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _records(body: Column) -> Column:
    return F.try_variant_get(body, "$.Records", "array<variant>")


def _is_notification(record: Column) -> Column:
    bucket, key = (
        json_text.typed_at(record, path, "string") for path in (_BUCKET_PATH, _KEY_PATH)
    )
    return bucket.isNotNull() & key.isNotNull()


def explode_notifications(messages: DataFrame) -> DataFrame:
    """Return one row per notification per delivery, for callers that tolerate duplicates."""
    records = _records(applied(json_text.parse_for_lookup, "body"))
    record = F.col("_record")
    return (
        messages.select(
            "message_id", "sent_at", F.posexplode(records).alias("_at", "_record")
        )
        .filter(_is_notification(record))
        .select(
            "message_id",
            (F.col("_at") + 1).alias("record_no"),
            "sent_at",
            F.try_variant_get(record, _BUCKET_PATH, "string").alias("bucket"),
            json_text.typed_at(record, _REGION_PATH, "string").alias("region"),
            keys.decode_key(F.try_variant_get(record, _KEY_PATH, "string")).alias(
                "object_key"
            ),
        )
    )


def notices(messages: DataFrame) -> DataFrame:
    """Return distinct notifications. Deduplicating after parsing avoids shuffling message bodies."""
    return explode_notifications(messages).distinct()


def with_errors(messages: DataFrame) -> DataFrame:
    """Add each delivery's notification count (``notices``) and its ``error``, if any."""
    body, records = F.col("_body"), F.col("_records")
    error_cases = [
        (body.isNull() | ~json_text.is_object(F.col("body")), "malformed_body"),
        (records.isNull() | (F.size(records) == 0), "no_records"),
        (F.col("notices") < F.size(records), "bad_record"),
    ]
    return (
        computed_once(messages, _body=applied(json_text.parse_for_lookup, "body"))
        .withColumn("_records", _records(body))
        .withColumn(
            "notices", F.zeroifnull(F.array_size(F.filter(records, _is_notification)))
        )
        .transform(computed_once, error=first_match(error_cases))
        .drop("_body", "_records")
    )


def get_message_states(messages: DataFrame) -> DataFrame:
    """Return one row per message with its state: ``done``, ``retry`` or ``dead_letter``.

    The body is retained only for failed messages.
    """
    failed = F.col("error").isNotNull()
    state_cases = [
        (~failed, "done"),
        (F.col("deliveries") >= MAX_DELIVERIES, "dead_letter"),
    ]
    return (
        with_errors(messages)
        .groupBy(
            "message_id",
            "sent_at",
            F.when(failed, F.col("body")).alias("body"),
            F.col("notices").cast("bigint").alias("notices"),
            "error",
        )
        .agg(F.count("*").alias("deliveries"))
        .withColumns(
            {
                "status_code": status_code(failed),
                "state": first_match(state_cases, "retry"),
            }
        )
    )


def status_code(failed: Column) -> Column:
    return F.when(failed, 400).otherwise(200)


def with_notification_message(objects: DataFrame) -> DataFrame:
    """Add a synthetic object-created queue message to each listed object."""
    record = F.struct(
        F.col("modified_at").alias("eventTime"),
        F.lit("ObjectCreated:Put").alias("eventName"),
        F.struct(
            F.struct(F.col("bucket").alias("name")).alias("bucket"),
            F.struct(
                F.col("encoded_key").alias("key"), F.col("size_bytes").alias("size")
            ).alias("object"),
        ).alias("s3"),
    )
    body = F.struct(F.array(record).alias("Records"))
    return objects.withColumn(
        "encoded_key", keys.encode_key(F.col("object_key"))
    ).withColumns(
        {
            "message_id": hash_key("bucket", "object_key", "modified_at"),
            "sent_at": F.col("modified_at"),
            "body": F.to_json(body, {"timestampNTZFormat": _EVENT_TIME_FORMAT}),
        }
    )
