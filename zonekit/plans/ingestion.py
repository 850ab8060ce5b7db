"""Process arrival notifications, route objects by key, resolve their tenants and ingest them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.functions import keys
from zonekit.functions.columns import first_match
from zonekit.lake import Lake
from zonekit.operators.dropped_folder import DropFolder
from zonekit.operators.ingestion import ingest
from zonekit.operators.loading import insert_new
from zonekit.operators.registration import DATASET_KEY, with_names
from zonekit.operators.tenants import TenantRegistry
from zonekit.sources import notifications, objects
from zonekit.sources.objects import OBJECT_ID
from zonekit.storage import materialize


def ingest_arrivals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest every object referenced by a queue notification. This is the lake's main job.

    Each object is routed by its key. XML files and workbooks are converted and archived, new
    datasets and partitions are registered, and control files are passed to the access and purge
    jobs. Returns one outcome row per object, also written to ``outcomes``, so that a bad file is
    reported without blocking the others.
    """
    lake = Lake(spark, data_dir, work_dir)
    notifications_df = notifications.explode_notifications(
        lake.read("queue_messages", spread=True)
    )
    outcomes = ingest(lake, notifications_df.select(*OBJECT_ID).distinct()).select(
        *OBJECT_ID,
        "route",
        "outcome",
        "status_code",
        "data_key",
        "database_name",
        "table_name",
    )
    return lake.table("outcomes").replace(outcomes).read()


def ingest_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest files from the data directory, laid out as ``bucket/source/dataset/...``.

    XML files and workbooks are converted in place and archived, and every dataset becomes a table.
    Returns one row per data file with its outcome and the number of rows its table reads from it.
    """
    lake = Lake(spark, data_dir, work_dir)
    return DropFolder(lake.data, lake.work).ingest()


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the queue notifications so that they can be joined to the object store.

    Returns one row per notification in a message, deduplicated across redeliveries, with the object
    key decoded to match the store.
    """
    return notifications.notices(
        Lake(spark, data_dir).read("queue_messages", spread=True)
    )


def dead_letter_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify queue messages as done, retryable or dead-lettered, to prevent infinite retries.

    Returns one row per message with its delivery count and error. Failed messages are written with
    their body to ``messages_to_retry``, or to ``dead_letters`` once they reach ten deliveries.
    """
    lake = Lake(spark, data_dir, work_dir)
    states = materialize(
        notifications.get_message_states(lake.read("queue_messages", spread=True))
    )
    dead_letter_df, retry_df = (
        states.filter(F.col("state") == state).select(
            "message_id", "sent_at", "body", "error"
        )
        for state in ("dead_letter", "retry")
    )
    run_concurrently(
        spark,
        lambda: insert_new(lake.table("dead_letters"), dead_letter_df, ["message_id"]),
        lambda: lake.table("messages_to_retry").replace(retry_df),
    )
    return states.select(
        "message_id", "deliveries", "notices", "error", "status_code", "state"
    )


def reconcile_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the queue with the object store to find lost messages and missing files.

    Returns one row per object with its state: ``live`` (in both), ``gone`` (queue only) or
    ``unannounced`` (store only).
    """
    lake = Lake(spark, data_dir)
    notification_stats = (
        notifications.notices(lake.read("queue_messages", spread=True))
        .groupBy(*OBJECT_ID)
        .agg(F.count("*").alias("notices"), F.max("sent_at").alias("last_sent_at"))
    )
    states = [
        (F.col("notices").isNull(), "unannounced"),
        (F.col("size_bytes").isNull(), "gone"),
    ]
    return notification_stats.join(lake.read("lake_objects"), OBJECT_ID, "full").select(
        *OBJECT_ID,
        first_match(states, "live").alias("state"),
        F.zeroifnull("notices").alias("notices"),
        "last_sent_at",
        "size_bytes",
    )


def route_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ingestion route of each stored object, based only on its key.

    Returns one row per object with the parts of its key and its route. No content is read.
    """
    routed_df = objects.with_key_parts(Lake(spark, data_dir).read("lake_objects"))
    return routed_df.select(
        *OBJECT_ID, "source_name", "dataset", "file_name", "extension", "route"
    )


def extract_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partition names and values from the path of each data file.

    Returns one row per file and folder below its dataset. Values remain strings, so ``01`` and
    ``1`` are distinct.
    """
    files = objects.data_files(Lake(spark, data_dir).read("lake_objects"))
    folders = files.select(
        *OBJECT_ID, F.posexplode("partition_folders").alias("folder_no", "folder")
    )
    return folders.select(
        *OBJECT_ID,
        "folder_no",
        keys.partition_name(F.col("folder"), F.col("folder_no")).alias(
            "partition_name"
        ),
        keys.partition_value(F.col("folder")).alias("partition_value"),
    )


def resolve_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage: one row per bucket with its tenant, object count and total bytes.

    Buckets with an unregistered tenant are flagged, because ingestion will reject their files.
    """
    lake = Lake(spark, data_dir)
    buckets = (
        objects.with_key_parts(lake.read("lake_objects"))
        .groupBy("bucket", "tenant")
        .agg(
            F.count("*").alias("objects"),
            F.count_if(objects.is_data_route(F.col("route"))).alias("data_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    columns = [
        "bucket",
        "tenant",
        "is_known",
        "account_id",
        "objects",
        "data_files",
        "total_bytes",
    ]
    return TenantRegistry.of(lake).with_account(buckets).select(*columns)


def resolve_bucket_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective settings for each dataset and flag invalid bucket configs.

    Returns one row per dataset with its database and its replication target. A bucket's config
    overrides the central settings, unless it is invalid.
    """
    columns = [
        "location",
        "config_status",
        "replicate",
        "db_name",
        "db_schema",
        "database_name",
    ]
    return _load_datasets(Lake(spark, data_dir)).select(*columns)


def derive_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the names that each dataset would be registered under, one row per dataset."""
    columns = [
        "location",
        "tenant",
        "account_id",
        "database_name",
        "table_name",
        "crawler_name",
    ]
    return _load_datasets(Lake(spark, data_dir)).select(*columns, "files")


def _load_datasets(lake: Lake) -> DataFrame:
    files = objects.data_files(lake.read("lake_objects"))
    datasets = files.groupBy("bucket", *DATASET_KEY).agg(F.count("*").alias("files"))
    return with_names(TenantRegistry.of(lake).with_owner(datasets))
