"""Create a catalog table for each new dataset, and add partitions to existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import join_null_safe, union_all, with_match_flag
from zonekit.functions import keys
from zonekit.functions.columns import entry_id, first_match
from zonekit.lake import Lake
from zonekit.operators import crawling
from zonekit.operators.catalog import Catalog, find_missing_partitions
from zonekit.operators.loading import insert_new
from zonekit.sources.objects import OBJECT_ID, filter_by_dataset_locations
from zonekit.storage import materialize

ENVIRONMENT = "prd"
DATASET_KEY = ["location", "tenant", "source_name", "dataset"]
REJECTION_REASONS = ("unknown_tenant", "name_taken")

_OWNER_COLUMNS = ["is_known", "database_name"]
_ORIGIN_COLUMNS = ["bucket", "origin_key"]
_TABLE_KEY = ["database_name", "table_name"]


def with_names(datasets: DataFrame, environment: str = ENVIRONMENT) -> DataFrame:
    """Add each dataset's ``table_name`` and ``crawler_name``."""
    tenant = F.col("tenant")
    source = F.col("source_name")
    dataset = F.col("dataset")
    crawler = keys.crawler_name(tenant, source, dataset, environment)
    return datasets.withColumns(
        {"table_name": keys.table_name(dataset), "crawler_name": crawler}
    )


def with_actions(datasets: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the registration ``action`` for each dataset.

    Table names omit the source, so they can collide. The oldest dataset gets the name.
    """
    flagged_df = with_match_flag(datasets, "is_registered", tables, ["location"])
    flagged_df = with_match_flag(flagged_df, "is_taken", tables, _TABLE_KEY)
    candidates = flagged_df.filter(
        F.col("is_known") & ~F.col("is_registered") & ~F.col("is_taken")
    )
    oldest_location = F.min(F.struct("created_at", "location"))["location"].alias(
        "_winner"
    )
    actions = [
        (~F.col("is_known"), "unknown_tenant"),
        (F.col("is_registered"), "add_partitions"),
        (F.col("location") == F.col("_winner"), "create_table"),
    ]
    return (
        join_null_safe(
            flagged_df,
            candidates.groupBy(*_TABLE_KEY).agg(oldest_location),
            _TABLE_KEY,
            "left",
        )
        .withColumn("action", first_match(actions, "name_taken"))
        .drop("_winner", "is_registered", "is_taken")
    )


def with_unregistered_partition_counts(
    datasets: DataFrame, folders: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Add each accepted dataset's count of distinct partitions missing from the catalog."""
    registered_partitions = partitions.select("table_id", "partition_values").join(
        tables, "table_id"
    )
    missing_counts = (
        folders.filter(F.size("partition_values") > 0)
        .join(registered_partitions, ["location", "partition_values"], "left_anti")
        .groupBy("location")
        .agg(F.count_distinct("partition_values").alias("unlisted_partitions"))
    )
    count_if_accepted = F.when(
        ~F.col("action").isin(*REJECTION_REASONS), F.col("unlisted_partitions")
    )
    joined_df = datasets.join(missing_counts, "location", "left")
    return joined_df.withColumn("unlisted_partitions", F.zeroifnull(count_if_accepted))


def register(lake: Lake, listing: DataFrame, contents: DataFrame) -> DataFrame:
    """Register the listed files' datasets and partitions, and return the outcome per dataset.

    ``listing`` holds the files and their owners. ``contents`` holds the file contents, with each
    file's listing key as ``origin_key``. Contents are fetched by that key, and only for tables that
    are new or have no records yet. IDs are deterministic, so registries can be written in any order.
    """
    catalog = Catalog(lake)
    tables = catalog.tables()
    partitions = catalog.partitions()
    folders = materialize(
        crawling.list_dataset_folders(listing, *DATASET_KEY[1:], *_OWNER_COLUMNS)
    )
    dataset_stats = folders.groupBy(*DATASET_KEY, *_OWNER_COLUMNS).agg(
        F.sum("files").alias("files"), F.min("first_modified_at").alias("created_at")
    )
    datasets = materialize(with_actions(with_names(dataset_stats), tables))
    tables_to_create = datasets.filter(F.col("action") == "create_table").select(
        entry_id("location").alias("table_id"), "location", "created_at", *_TABLE_KEY
    )
    new_tables = tables_to_create.join(crawling.partition_keys(folders), "location")

    def register_tables() -> None:
        schemaless_tables = filter_by_dataset_locations(
            tables.filter(F.col("file_format") == crawling.UNKNOWN_FORMAT), datasets
        )
        tables_to_crawl = union_all([tables_to_create, schemaless_tables])
        if tables_to_crawl.isEmpty():
            return
        file_keys = (
            filter_by_dataset_locations(listing, tables_to_crawl)
            .select(*OBJECT_ID)
            .toDF(*_ORIGIN_COLUMNS)
        )
        columns = crawling.data_columns(
            contents.join(materialize(file_keys), _ORIGIN_COLUMNS, "left_semi")
        )
        pending_tables = new_tables.unionByName(
            schemaless_tables.select(*new_tables.columns)
        )
        tables_with_schemas = crawling.with_schemas(pending_tables, columns)
        if schemaless_tables.isEmpty():
            catalog.table_registry.add(tables_with_schemas)
        else:
            unchanged_tables = catalog.table_registry.read().join(
                schemaless_tables, "table_id", "left_anti"
            )
            catalog.table_registry.replace(
                union_all([unchanged_tables, tables_with_schemas])
            )

    def add_partitions() -> None:
        missing_partitions = find_missing_partitions(
            folders, union_all([tables, new_tables]), partitions
        )
        catalog.partition_registry.add(missing_partitions)

    def report_rejections() -> None:
        rejected_df = datasets.filter(F.col("action").isin(*REJECTION_REASONS))
        report = rejected_df.select(
            "location", *_TABLE_KEY, F.col("action").alias("reason")
        )
        insert_new(
            lake.table("rejected_datasets", compact=True),
            report,
            ["location", "reason"],
        )

    run_concurrently(lake.spark, register_tables, add_partitions, report_rejections)
    return with_unregistered_partition_counts(datasets, folders, tables, partitions)
