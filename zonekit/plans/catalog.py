"""Discover tables and keep the catalog in sync with the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import union_all
from zonekit.functions.delimited_text import delimiter_name
from zonekit.functions.keys import CONVERTIBLE_EXTENSIONS
from zonekit.lake import Lake
from zonekit.operators import crawling
from zonekit.operators.catalog import (
    Catalog,
    compute_dataset_lifetimes,
    find_empty_entries,
    find_missing_partitions,
    compute_purge_outcomes,
    detect_schema_changes,
    apply_schema_changes,
)
from zonekit.operators.conversion import ObjectStore
from zonekit.operators.registration import register
from zonekit.operators.tenants import TenantRegistry
from zonekit.sources.control_files import parse_cleanup_lines, control_files
from zonekit.sources.objects import OBJECT_ID, data_files, registrable_files
from zonekit.sources.records import RECORD_EXTENSIONS, read_files
from zonekit.storage import materialize


def detect_file_formats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect each data file's format from its content, since the extension alone is not enough.

    Returns one row per file with its format and record count. For delimited text, the row also has
    the delimiter, a header flag and the column names.
    """
    store = ObjectStore(Lake(spark, data_dir, work_dir))
    unconverted = data_files(store.listing(), *CONVERTIBLE_EXTENSIONS)
    files = union_all([data_files(store.contents()), unconverted])
    return read_files(files).select(
        *OBJECT_ID,
        "file_format",
        delimiter_name(F.col("delimiter")).alias("delimiter"),
        "has_header",
        F.array_join("column_names", ",").alias("column_names"),
        F.size("lines").cast("bigint").alias("records"),
    )


def crawl_datasets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer a table definition for every dataset, ignoring the existing catalog.

    Returns one row per dataset and column, with a type wide enough for all values. The definitions
    are written to ``crawled_tables`` and ``crawled_partitions``.
    """
    lake = Lake(spark, data_dir, work_dir)
    listing = data_files(ObjectStore(lake).listing(), *RECORD_EXTENSIONS)
    files = ObjectStore(lake).record_files()
    columns, folders = run_concurrently(
        spark,
        lambda: materialize(crawling.data_columns(files, count_files=True)),
        lambda: materialize(crawling.list_dataset_folders(listing)),
    )
    partitions = folders.filter(F.size("partition_values") > 0).select(
        "location", "partition_names", "partition_values", "folder_location", "files"
    )
    tables = crawling.with_schemas(crawling.partition_keys(folders), columns)
    run_concurrently(
        spark,
        lambda: lake.table("crawled_tables").replace(tables),
        lambda: lake.table("crawled_partitions").replace(partitions),
    )
    partition_metadata = {"is_partition": F.lit(True), "data_type": F.lit("string")}
    return union_all(
        [
            columns.withColumns(
                {"is_partition": F.lit(False), "files": F.col("seen_in")}
            ),
            crawling.partition_columns(folders).withColumns(partition_metadata),
        ]
    ).select("location", "is_partition", "column_name", "data_type", "files")


def infer_nested_schemas(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer nested JSON schemas, returning one row per dataset and field path at any depth.

    ``is_choice`` flags paths with mixed types that can't be represented by a single column type.
    """
    files = data_files(ObjectStore(Lake(spark, data_dir, work_dir)).contents(), "json")
    return crawling.infer_json_fields(files)


def register_datasets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register all datasets in the object store for querying, with or without a notification.

    Returns one row per dataset with the action taken: table created, partitions added to an
    existing table, or rejected due to an unknown tenant or a name conflict. Rejections are written
    to ``rejected_datasets``.
    """
    lake = Lake(spark, data_dir, work_dir)
    contents = (
        ObjectStore(lake).record_files().withColumn("origin_key", F.col("object_key"))
    )
    listing = TenantRegistry.of(lake).with_owner(
        registrable_files(ObjectStore(lake).listing())
    )
    datasets = register(lake, listing, contents)
    name_columns = ["database_name", "table_name", "crawler_name"]
    return datasets.select(
        "location", *name_columns, "action", "files", "unlisted_partitions"
    )


def register_partitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register missing partitions of existing tables so that their new files can be queried.

    Returns the added partitions. Files whose partition depth doesn't match their table's
    partition keys are listed in ``misplaced_files``.
    """
    lake = Lake(spark, data_dir, work_dir)
    catalog = Catalog(lake)
    files = registrable_files(ObjectStore(lake).listing())
    tables = catalog.tables().filter(F.size("partition_keys") > 0)
    layouts = tables.select("table_id", "location", "partition_keys")
    misplaced = files.join(layouts, "location").filter(
        F.size("partition_folders") != F.size("partition_keys")
    )
    folders = crawling.list_dataset_folders(files)
    new_partitions, _ = run_concurrently(
        spark,
        lambda: materialize(
            find_missing_partitions(folders, tables, catalog.partitions())
        ),
        lambda: lake.table("misplaced_files").replace(
            misplaced.select("table_id", *OBJECT_ID)
        ),
    )
    catalog.partition_registry.add(new_partitions)
    values = F.array_join("partition_values", "/").alias("partition_values")
    return new_partitions.select("table_id", values, "location", "file_format", "files")


def sync_table_schemas(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evolve registered schemas to accommodate all values in their data files.

    Returns one row per table and column: unchanged, widened, or appended to the existing columns.
    """
    lake = Lake(spark, data_dir, work_dir)
    catalog = Catalog(lake)
    tables = catalog.raw_tables()
    inferred_columns = crawling.data_columns(ObjectStore(lake).record_files())
    changes = materialize(detect_schema_changes(tables, inferred_columns))
    registry = catalog.table_registry
    registry.replace(apply_schema_changes(registry.read(), changes))
    return changes.drop("position")


def sync_remove_missing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove stale catalog entries that no longer have any data files.

    Returns one row per removed table or partition.
    """
    lake = Lake(spark, data_dir, work_dir)
    catalog = Catalog(lake)
    files = data_files(ObjectStore(lake).listing())
    empty_entries = materialize(
        find_empty_entries(catalog.raw_tables(), catalog.partitions(), files)
    )
    is_table = F.col("entry_type") == "table"
    partitions = empty_entries.filter(~is_table).select(
        F.col("entry_id").alias("partition_id")
    )
    catalog.remove(empty_entries.filter(is_table), partitions)
    return empty_entries


def purge_datasets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop the datasets listed in tenant cleanup files from the catalog. Data files are kept.

    Returns one row per cleanup line with what it dropped.
    """
    lake = Lake(spark, data_dir, work_dir)
    catalog = Catalog(lake)
    cleanup_lines = parse_cleanup_lines(control_files(lake))
    tables = catalog.tables()
    outcomes = compute_purge_outcomes(cleanup_lines, tables, catalog.partitions())
    catalog.remove(tables.join(cleanup_lines.select("location").distinct(), "location"))
    return outcomes


def replay_dataset_lifecycle(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay file arrivals and cleanups to explain each dataset's registration status.

    A file that arrives after a cleanup recreates the dataset. Returns one row per dataset with
    the number of times it was created and dropped.
    """
    lake = Lake(spark, data_dir, work_dir)
    lifetimes = compute_dataset_lifetimes(
        registrable_files(ObjectStore(lake).listing()),
        parse_cleanup_lines(control_files(lake)),
    )
    return lifetimes.groupBy("location").agg(
        F.count("*").alias("times_created"),
        F.count("dropped_at").alias("times_dropped"),
        F.bool_or(F.col("dropped_at").isNull()).alias("is_registered"),
        F.max("created_at").alias("last_created_at"),
    )
