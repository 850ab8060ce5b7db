"""Query and compact raw files as tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.frames import computed_once, get_shuffle_partitions
from zonekit.lake import Lake
from zonekit.operators import scanning
from zonekit.operators.catalog import Catalog
from zonekit.operators.conversion import ObjectStore
from zonekit.sources.objects import (
    OBJECT_ID,
    data_files,
    filter_by_dataset,
    partition_names,
    with_content,
)
from zonekit.sources.records import RECORD_EXTENSIONS, sound

FUND_PRICES_SCHEMA = {
    "price_id": "bigint",
    "ticker": "string",
    "nav": "double",
    "volume": "double",
    "remark": "string",
}


def scan_catalog_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all raw tables in a single scan, using their catalog definitions.

    Returns one row per table and valid record in a registered partition. Values follow the table's
    column order and are null when missing or incompatible with the column type.
    """
    lake = Lake(spark, data_dir, work_dir)
    catalog = Catalog(lake)
    listing = data_files(ObjectStore(lake).listing(), *RECORD_EXTENSIONS)
    files = scanning.list_registered_files(
        listing, catalog.raw_tables(), catalog.partitions()
    )
    return scanning.scan_tables(
        with_content(files, ObjectStore(lake).contents())
    ).select(
        "table_id",
        "object_key",
        "record_no",
        "column_values",
        F.array_join("partition_values", "/").alias("partition_values"),
    )


def query_partition_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: str = "2024-02-15",
    last_day: str = "2024-05-15",
) -> DataFrame:
    """Aggregate fund prices by ticker over a date range, directly from the raw files.

    Files are pruned by partition path, so those outside the range are never parsed.
    """
    in_range = (F.get(partition_names(), 0) == "dt") & F.col("dt").between(
        first_day, last_day
    )
    files = _price_files(
        ObjectStore(Lake(spark, data_dir, work_dir)).contents()
    ).filter(in_range)
    return (
        sound(scanning.read_typed_records(files, FUND_PRICES_SCHEMA))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("dt").alias("days"),
            F.min("nav").alias("min_nav"),
            F.max("nav").alias("max_nav"),
            F.avg("nav").alias("mean_nav"),
            F.sum("volume").alias("total_volume"),
        )
    )


def rewrite_evolving_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact small fund price files with differing schemas into one Parquet table.

    Returns ``curated/fund_prices``, partitioned by day, with one typed row per valid record.
    Malformed records and unreadable files are quarantined.
    """
    lake = Lake(spark, data_dir, work_dir)
    # Range partitioning keeps a small day in one output file and splits a large one across tasks.
    files = _price_files(ObjectStore(lake).listing("content"))
    partitioned_files = files.repartitionByRange(
        get_shuffle_partitions(spark), "dt", *OBJECT_ID
    )
    partition_date = F.when(F.col("reason").isNull(), F.col("dt")).alias("dt")
    records = scanning.read_typed_records(partitioned_files, FUND_PRICES_SCHEMA)
    df = records.select(
        *OBJECT_ID, "record_no", partition_date, *FUND_PRICES_SCHEMA, "reason", "line"
    )
    table = lake.screened_table(
        "curated/fund_prices", partition_by=["dt"], evidence=["line"]
    )
    return table.replace(df).read()


def _price_files(objects: DataFrame) -> DataFrame:
    files = data_files(
        filter_by_dataset(objects, "custody", "fund-prices"), *RECORD_EXTENSIONS
    )
    return computed_once(files, dt=scanning.get_partition_value("dt"))
