"""Infer the schemas of all datasets in a single full scan, without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions import json_outline
from zonekit.functions.columns import applied, let
from zonekit.functions.values import TypedValue, type_bit, type_names, widest_type
from zonekit.sources import objects
from zonekit.sources.documents import read_xml_fields
from zonekit.sources.records import read_file_cells, read_records, sound

# Format assigned to a dataset that has no valid records yet.
UNKNOWN_FORMAT = "unknown"

_DIALECT_COLUMNS = ["file_format", "delimiter", "has_header"]


def list_dataset_folders(files: DataFrame, *dataset_columns: str) -> DataFrame:
    """Return one row per folder containing files, with its partition names and values."""
    return (
        files.groupBy("location", "partition_folders", *dataset_columns)
        .agg(
            F.count("*").alias("files"), F.min("modified_at").alias("first_modified_at")
        )
        .withColumns(
            {
                "partition_names": objects.partition_names(),
                "partition_values": objects.partition_values(),
                "folder_location": F.concat("location", objects.partition_path()),
            }
        )
    )


def partition_columns(folders: DataFrame) -> DataFrame:
    """Count files per dataset and partition column."""
    names = F.explode(F.array_distinct("partition_names")).alias("column_name")
    exploded = folders.select("location", "files", names)
    return exploded.groupBy("location", "column_name").agg(
        F.sum("files").alias("files")
    )


def partition_keys(folders: DataFrame) -> DataFrame:
    """Return each dataset's partition keys, taken from the layout with the most files."""
    layouts = folders.groupBy("location", "partition_names").agg(
        F.sum("files").alias("files")
    )
    most_common_layout = F.max(F.struct("files", "partition_names"))["partition_names"]
    return layouts.groupBy("location").agg(most_common_layout.alias("partition_keys"))


def data_columns(files: DataFrame, *, count_files: bool = False) -> DataFrame:
    """Return one row per dataset and column in valid records, matching columns by name.

    ``types`` lists the observed value types and ``data_type`` is their common supertype.
    ``seen_in`` counts the records containing the column, or the files if ``count_files`` is set,
    which costs an extra shuffle. ``dialect`` is the most common file dialect among them.
    """
    seen_in = F.count_distinct("object_key") if count_files else F.count("*")
    return (
        read_file_cells(files)
        .groupBy("location", "column_name", *_DIALECT_COLUMNS)
        .agg(
            F.bit_or(type_bit(F.col("value_type"))).alias("bits"),
            F.min("column_no").alias("column_no"),
            seen_in.alias("seen_in"),
        )
        .groupBy("location", "column_name")
        .agg(
            type_names(F.bit_or("bits")).alias("types"),
            F.min("column_no").alias("column_no"),
            F.max(F.struct("seen_in", F.struct(*_DIALECT_COLUMNS).alias("it")))[
                "it"
            ].alias("dialect"),
            F.sum("seen_in").alias("seen_in"),
        )
        .withColumn("data_type", widest_type(F.col("types")))
    )


def collect_columns(
    position: Column | str, name_column: str, type_column: str
) -> Column:
    """Aggregate a table's columns into the catalog's ordered array of (name, type) structs."""
    column = F.struct(
        F.col(name_column).alias("name"), F.col(type_column).alias("type")
    )
    return F.sort_array(F.collect_list(F.struct(position, column.alias("column"))))[
        "column"
    ]


def with_schemas(datasets: DataFrame, columns: DataFrame) -> DataFrame:
    """Add each dataset's ``data_columns`` and dialect (file format, delimiter and header flag)."""
    schemas = columns.groupBy("location").agg(
        collect_columns("column_no", "column_name", "data_type").alias("data_columns"),
        F.max(F.struct("seen_in", "dialect"))["dialect"].alias("dialect"),
    )
    return datasets.join(schemas, "location", "left").select(
        *datasets.columns,
        F.coalesce("dialect.file_format", F.lit(UNKNOWN_FORMAT)).alias("file_format"),
        "dialect.delimiter",
        "dialect.has_header",
        F.coalesce("data_columns", F.array()).alias("data_columns"),
    )


def infer_json_fields(files: DataFrame) -> DataFrame:
    """Return one row per dataset and field path in valid JSON records, including nested fields."""
    data_type = F.col("data_type")
    types = F.col("types")
    return (
        sound(read_records(files))
        .select("location", F.inline(applied(_extract_all_fields, "line")))
        .withColumn("data_type", TypedValue.of_json(F.col("start")).type)
        .groupBy("location", F.col("path").alias("field_path"))
        .agg(
            F.count(data_type).alias("value_count"),
            F.count_if(data_type.isNull()).alias("null_count"),
            type_names(F.bit_or(type_bit(data_type))).alias("types"),
        )
        .withColumns(
            {"data_types": F.array_join(types, ","), "is_choice": F.size(types) > 1}
        )
        .drop("types")
    )


def _extract_all_fields(line: Column) -> Column:
    return let(json_outline.outline(line), json_outline.fields)


def infer_xml_fields(files: DataFrame) -> DataFrame:
    """Return one row per dataset and field path in the JSON representation of its XML documents."""
    return (
        read_xml_fields(files)
        .groupBy("location", "field_path")
        .agg(
            F.count("*").alias("documents"),
            F.sum("occurrences").alias("occurrences"),
            F.bool_or("is_array").alias("is_array"),
            F.bool_or("is_struct").alias("is_struct"),
        )
    )
