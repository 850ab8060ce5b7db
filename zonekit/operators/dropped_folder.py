"""Ingest a filesystem folder of buckets into tables. Datasets may mix formats and folder layouts.

Each file is parsed with its own dialect, so it must fit in a single task. For very large files in a
single format, see :mod:`zonekit.operators.landing`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.frames import shuffle_join, join_spread, union_all, with_match_flag
from zonekit.functions import keys
from zonekit.functions.columns import first_match
from zonekit.operators import crawling
from zonekit.operators.conversion import STANDARD_CONVERTERS, UNSUPPORTED
from zonekit.operators.folder_conversion import apply_conversions, plan_conversions
from zonekit.operators.loading import insert_new
from zonekit.operators.scanning import get_partition_value, read_typed_columns
from zonekit.sinks.tables import Table
from zonekit.sources.folders import list_folder, with_file_content
from zonekit.sources.objects import OBJECT_ID, data_files
from zonekit.sources.records import IS_SHEET, RECORD_EXTENSIONS, read_records
from zonekit.storage import StoragePath, materialize

_FOLDER_KEY = ["location", "partition_folders"]
_READER_COLUMNS = ["address", "extension", "_sheet_versions"]


class DropFolder:
    """A drop folder of ``root/bucket/source/dataset/[folders/]name`` files, cataloged in ``work``."""

    def __init__(self, root: StoragePath, work: StoragePath):
        self._root = root
        self.tables = Table(work / "folder_tables")
        self.partitions = Table(work / "folder_partitions")
        self.outcomes = Table(work / "folder_outcomes")
        # Track files converted from worksheets, since their first row is always the header.
        self._sheets = Table(work / "converted_sheets", compact=True)

    def ingest(self) -> DataFrame:
        """Convert, archive and register the data files, and report the outcome of each one.

        A file's ``outcome`` is unsupported_format, replaced, unreadable, converted or cataloged.
        The last two include the ``data_key`` that the table reads and its count in ``table_rows``.
        Unusable files are left in place. A rerun reports previously converted files as cataloged.
        """
        landed = list_folder(self._root)
        conversions = plan_conversions(landed)
        converted = conversions.filter(F.col("outcome") == "converted")
        sheets = converted.filter(F.col("extension") == "xlsx").select(
            "bucket",
            F.col("converted_key").alias("object_key"),
            F.md5("text").alias("sheet_md5"),
        )
        insert_new(self._sheets, sheets, sheets.columns)
        apply_conversions(conversions)

        listing = materialize(self._record_files(list_folder(self._root)))
        self._register(listing)
        counts = (
            read_records(self._registered_files(listing, *OBJECT_ID))
            .groupBy("bucket", F.col("object_key").alias("data_key"))
            .agg(
                F.count("record").alias("table_rows"),
                F.bool_or(F.col("file_format") == "unreadable").alias("is_unreadable"),
            )
        )
        return self.outcomes.replace(
            _build_file_report(data_files(landed), conversions, counts)
        ).read()

    def read(self, location: str) -> DataFrame:
        """Read a dataset's typed data columns, followed by its partition columns as strings."""
        table = self.tables.read().filter(F.col("location") == location).first()
        if table is None:
            raise LookupError(f"no table is registered at {location}")
        bucket = location.split("/")[2]
        listing = self._record_files(list_folder(self._root / bucket, bucket))
        dataset_listing = listing.filter(F.col("location") == location)
        files = self._registered_files(dataset_listing, "partition_folders")
        partitions = {
            key: get_partition_value(key).alias(key) for key in table.partition_keys
        }
        schema = {
            name: dtype for name, dtype in table.data_columns if name not in partitions
        }
        return read_typed_columns(files, schema, *partitions.values())

    def _record_files(self, objects: DataFrame) -> DataFrame:
        """List files in a record format, with checksums of any sheets converted to their keys."""
        versions = F.collect_list("sheet_md5").alias("_sheet_versions")
        sheets = self._sheets.read().groupBy(*OBJECT_ID).agg(versions)
        files = data_files(objects, *RECORD_EXTENSIONS).join(sheets, OBJECT_ID, "left")
        return files.select(
            *OBJECT_ID, *_FOLDER_KEY, "dataset", "modified_at", *_READER_COLUMNS
        )

    def _register(self, listing: DataFrame) -> None:
        folders = self.partitions.replace(
            crawling.list_dataset_folders(listing, "dataset")
        ).read()
        names = folders.select(
            "location", "dataset", F.posexplode_outer("partition_names")
        )
        ordered_keys = F.sort_array(F.collect_list(F.struct("pos", "col")))["col"]
        datasets = (
            names.groupBy(
                "location", keys.table_name(F.col("dataset")).alias("table_name"), "col"
            )
            .agg(F.min("pos").alias("pos"))
            .groupBy("location", "table_name")
            .agg(F.array_compact(ordered_keys).alias("partition_keys"))
        )
        columns = crawling.data_columns(self._with_content(listing, "location"))
        self.tables.replace(crawling.with_schemas(datasets, columns))

    def _registered_files(self, listing: DataFrame, *columns: str) -> DataFrame:
        registered = self.partitions.read().join(
            self.tables.read(), "location", "left_semi"
        )
        folders = materialize(registered.select(*_FOLDER_KEY))
        return self._with_content(
            join_spread(listing, folders, _FOLDER_KEY, ["object_key"]), *columns
        )

    def _with_content(self, listing: DataFrame, *columns: str) -> DataFrame:
        """Read file contents, keeping ``columns``. Spark can't prune columns passed to Python."""
        is_sheet = F.array_contains("_sheet_versions", F.md5("content")).eqNullSafe(
            True
        )
        files = with_file_content(listing.select(*columns, *_READER_COLUMNS))
        return files.withColumn(IS_SHEET, is_sheet)


def _build_file_report(
    landed: DataFrame, conversions: DataFrame, counts: DataFrame
) -> DataFrame:
    outputs = conversions.filter(F.col("outcome") == "converted").select(
        "bucket", "converted_key"
    )
    unconverted = landed.filter(~F.col("extension").isin(*STANDARD_CONVERTERS))
    is_supported = F.col("extension").isin(*RECORD_EXTENSIONS)
    outcome_rules = [(~is_supported, UNSUPPORTED), (F.col("_lost"), "replaced")]
    unconverted = with_match_flag(
        unconverted, "_lost", outputs.toDF(*OBJECT_ID), OBJECT_ID
    ).withColumns(
        {
            "outcome": first_match(outcome_rules, "cataloged"),
            "converted_key": F.col("object_key"),
        }
    )
    columns = [
        *OBJECT_ID,
        "location",
        "outcome",
        F.col("converted_key").alias("data_key"),
    ]
    outcome = F.col("outcome")
    is_ingested = outcome.isin("converted", "cataloged")
    is_unreadable = is_ingested & F.col("is_unreadable")
    all_files = union_all(
        files.select(*columns) for files in (conversions, unconverted)
    )
    return (
        shuffle_join(all_files, counts, ["bucket", "data_key"], "left")
        .withColumn("outcome", F.when(is_unreadable, "unreadable").otherwise(outcome))
        .select(
            *OBJECT_ID,
            "location",
            outcome,
            *(
                F.when(is_ingested, F.col(name)).alias(name)
                for name in ("data_key", "table_rows")
            ),
        )
    )
