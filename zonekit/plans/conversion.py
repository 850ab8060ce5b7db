"""Bulk-convert XML, workbook and Markdown files, or read them directly into DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.frames import with_match_flag
from zonekit.functions.keys import CONVERTIBLE_EXTENSIONS
from zonekit.lake import Lake
from zonekit.operators import conversion, crawling
from zonekit.operators.conversion import Converter, ObjectStore
from zonekit.sinks.delimited import DelimitedTable
from zonekit.sources import documents
from zonekit.sources.objects import (
    OBJECT_ID,
    data_files,
    filter_by_dataset,
    partition_path,
)
from zonekit.storage import StoragePath

# Expected cell type per budget workbook column. Other columns accept any type and are read as text.
BUDGET_TYPES = {"amount": "number", "booked_on": "date", "approved": "boolean"}


def convert_xml_to_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert each XML file to a single JSON record for cataloging, and archive the original.

    Returns one row per file with its status, output and archive keys, and JSON text. Values remain
    strings. Malformed files are reported and left in place.
    """
    report = _convert(Lake(spark, data_dir, work_dir), conversion.XML, "xml").drop(
        "record_count"
    )
    return report.withColumnsRenamed({"converted_key": "json_key", "text": "json_text"})


def convert_workbooks_to_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the first sheet of each workbook to pipe-delimited text for cataloging.

    Returns one row per workbook with its status, output and archive keys, and text. Converted
    workbooks are archived. Corrupt and legacy ``.xls`` workbooks are reported and left in place.
    """
    report = _convert(
        Lake(spark, data_dir, work_dir), conversion.WORKBOOK_CONVERTERS, "xlsx", "xls"
    )
    renames = {
        "converted_key": "csv_key",
        "record_count": "row_count",
        "text": "csv_text",
    }
    return report.withColumnsRenamed(renames)


def convert_markdown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert Markdown files to JSON Lines for cataloging, with one record per section.

    Returns one row per file with its status, output and archive keys, section count and text.
    """
    report = _convert(
        Lake(spark, data_dir, work_dir), conversion.MARKDOWN_CONVERTERS, "md"
    )
    renames = {
        "converted_key": "json_key",
        "record_count": "sections",
        "text": "json_text",
    }
    return report.withColumnsRenamed(renames)


def read_markdown_sections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the runbooks and notes in ``markdown_objects`` into one searchable row per section.

    Each row has the section's heading, parent headings and text. The result is written to
    ``markdown_sections``; files that aren't valid UTF-8 are quarantined.
    """
    lake = Lake(spark, data_dir, work_dir)
    files = data_files(lake.read("markdown_objects", spread=True), "md")
    columns = [
        *OBJECT_ID,
        "section_no",
        "level",
        "heading",
        "parents",
        "text",
        "reason",
    ]
    sections = documents.markdown_sections(files).select(*columns)
    return lake.screened_table("markdown_sections").replace(sections).read()


def _convert(
    lake: Lake, converters: Mapping[str, Converter], *extensions: str
) -> DataFrame:
    store = ObjectStore(lake)
    store.convert(_read_data_files(lake, *extensions), converters)
    return store.report(*extensions)


def _read_data_files(lake: Lake, *extensions: str) -> DataFrame:
    return data_files(lake.read("lake_objects", spread=True), *extensions)


def convert_and_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    converters: Mapping[str, Converter] = conversion.STANDARD_CONVERTERS,
    export_dir: str | None = None,
) -> DataFrame:
    """Convert and archive all pending files, across all convertible formats.

    Returns the updated store listing: one row per object with its origin and, except for converted
    output, a checksum to verify that it is unchanged. If ``export_dir`` is set, the new objects are
    also exported there as files.
    """
    lake = Lake(spark, data_dir, work_dir)
    store = ObjectStore(lake)
    store.convert(
        _read_data_files(lake, *CONVERTIBLE_EXTENSIONS, *converters), converters
    )
    if export_dir:
        store.export(StoragePath(spark, export_dir))
    checksum = F.when(F.col("state") != "converted", F.md5("content")).alias(
        "content_md5"
    )
    return store.listing(checksum).drop("modified_at")


def derive_output_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a conversion: return each file's output and archive keys, and whether they exist."""
    listing = Lake(spark, data_dir).read("lake_objects")
    converters = conversion.STANDARD_CONVERTERS
    planned = conversion.with_output_keys(data_files(listing, *converters), converters)
    planned = planned.select(*OBJECT_ID, "converted_key", "archive_key")
    for key in ("converted_key", "archive_key"):
        existing = listing.withColumnRenamed("object_key", key)
        planned = with_match_flag(planned, f"{key}_taken", existing, ["bucket", key])
    return planned


def read_xml_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten the clinic's visit records into a table with one row per observation.

    Values remain strings to preserve leading zeros in codes. The result is written to
    ``observations``; malformed files are quarantined.
    """
    lake = Lake(spark, data_dir, work_dir)
    value = documents.first_child("value")
    observations = documents.read_xml_rows(
        _read_data_files(lake, "xml"), "VisitRecord", "observation"
    ).select(
        *OBJECT_ID,
        F.col("row_no").alias("observation_no"),
        F.col("root_attributes")["id"].alias("visit_id"),
        F.col("attributes")["code"].alias("code"),
        value["text"].alias("value_text"),
        value["attributes"]["xsi:type"].alias("value_type"),
        value["attributes"]["unit"].alias("unit"),
        documents.first_child("takenOn")["text"].alias("taken_on"),
        "reason",
    )
    return lake.screened_table("observations").replace(observations).read()


def crawl_converted_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each XML dataset's schema after JSON conversion, with one row per dataset and path.

    An element can be a single value in one document and an array in another. ``is_array`` flags
    the paths where consumers of the converted files should expect this.
    """
    return crawling.infer_xml_fields(_read_data_files(Lake(spark, data_dir), "xml"))


def read_workbook_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read each workbook's first sheet as one row per non-empty cell, with its column header.

    Preserves the cell types that are lost in delimited text. The result is written to
    ``workbook_cells``; corrupt workbooks are quarantined.
    """
    lake = Lake(spark, data_dir, work_dir)
    sheet_rows = documents.read_sheet_rows(_read_data_files(lake, "xlsx"))
    cell = F.col("cell")
    cells = sheet_rows.withColumn("cell", F.explode_outer("cells")).select(
        *OBJECT_ID,
        "row_no",
        "cell.column_no",
        F.col("headings")[cell["column_no"]].alias("heading"),
        "cell.cell_type",
        documents.typed_cell(cell, "text").alias("text_value"),
        documents.typed_cell(cell, "boolean").alias("boolean_value"),
        documents.typed_cell(cell, "date").alias("time_value"),
        documents.typed_cell(cell, "number").alias("number_value"),
        "reason",
    )
    return lake.screened_table("workbook_cells").replace(cells).read()


def query_converted_workbooks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the budget lines in workbooks by partition path and cost center.

    Workbooks are converted to pipe-delimited files, registered as ``budget_lines`` and queried.
    Cell types are applied before serialization, which makes ``12`` and ``"12"`` indistinguishable.
    Corrupt workbooks go to the quarantine of ``raw/budget_sheets``.
    """
    lake = Lake(spark, data_dir, work_dir)
    sheet_rows = documents.read_sheet_rows(
        filter_by_dataset(_read_data_files(lake, "xlsx"), "ledger", "budget-lines")
    )
    passthrough_columns = [*OBJECT_ID, "partition_path"]
    sheet_rows = sheet_rows.withColumn("partition_path", partition_path())
    sheets = lake.screened_table("raw/budget_sheets")
    sheets.replace(
        sheet_rows.select(*passthrough_columns, "headings", "cells", "reason")
    )
    budget_table = DelimitedTable(
        lake.work / "raw/budget_lines", partition_by=["partition_path"]
    )
    budget_table.replace(
        documents.pivot_sheet_rows(
            sheets.read(), passthrough_columns, BUDGET_TYPES, ["cost_center"]
        )
    )
    return (
        lake.database("raw")
        .register("budget_lines", budget_table)
        .fillna({"partition_path": ""})
        .groupBy("partition_path", "cost_center")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(*OBJECT_ID).alias("workbooks"),
            F.count_if("approved").alias("approved_lines"),
            F.sum("amount").alias("total_amount"),
        )
    )
