"""Expose the files in a landing zone folder as governed Spark SQL tables.

Spark's native readers scan the files in place, so they can be any size. Only table definitions and
partition locations are collected to the driver, in batches, to be written to the catalog. A Spark
table has a single file format and partition depth; for datasets that mix them, see
:mod:`zonekit.operators.dropped_folder`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from zonekit.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from zonekit.frames import join_spread
from zonekit.functions import delimited_text, keys
from zonekit.functions.columns import first_match, named
from zonekit.operators.conversion import STANDARD_CONVERTERS, UNSUPPORTED
from zonekit.operators.crawling import list_dataset_folders
from zonekit.operators.folder_conversion import apply_conversions, plan_conversions
from zonekit.operators.governance import Policy
from zonekit.operators.governed_sql import extract_candidate_names, run_sql
from zonekit.operators.loading import filter_new_keys
from zonekit.sinks.delimited import RFC_4180_QUOTING
from zonekit.sinks.spark_catalog import SparkDatabase, escape_name
from zonekit.sinks.tables import Table
from zonekit.sources.control_files import (
    CONTROL_ROUTES,
    UPLOAD_KEY,
    as_uploads,
    parse_cleanup_lines,
)
from zonekit.sources.folders import list_folder, with_file_content
from zonekit.sources.objects import data_files, partition_names, route
from zonekit.storage import StoragePath, materialize

# Maps each file extension to its Spark data source format.
FORMATS = {
    "csv": "csv",
    "tsv": "csv",
    "txt": "csv",
    "json": "json",
    "parquet": "parquet",
    "orc": "orc",
}

_NARROW_TYPES = ("bigint", "double", "boolean")


@dataclass(frozen=True)
class LandingZone:
    """A bucket's landing folder, laid out as ``source/dataset/[partition folders/]name``."""

    root: StoragePath
    bucket: str
    database: SparkDatabase

    def refresh(self, *, crawl_again: bool = False) -> list[str]:
        """Sync the database with the folder and return its table names.

        XML files and workbooks are converted and archived first. New datasets are crawled, existing
        tables only gain partitions, and a table is dropped if a cleanup file has listed its dataset
        since its latest file arrived. Each table uses the most common format and partition layout
        among its files, and is recreated when those change or ``crawl_again`` is set.
        :meth:`left_out` lists the excluded files. If a dataset can't be read, the error is raised
        after all other datasets have been processed.
        """
        listing = list_folder(self.root, self.bucket)
        if not data_files(listing, *STANDARD_CONVERTERS).isEmpty():
            apply_conversions(plan_conversions(listing))
            listing = list_folder(self.root, self.bucket)
        files = materialize(
            _with_rejection_reasons(data_files(listing), self._uploads(listing))
        )
        self._state("left_out").replace(files.select("object_key", "reason").dropna())
        valid_files = files.filter(F.col("reason").isNull())
        file_info = F.struct(
            "modified_at", "location", "object_key", "file_format", "keys"
        )
        oldest_files = valid_files.groupBy("table_name").agg(F.min(file_info))
        existing_tables = set(self.database.table_names())
        table_names = []
        errors = []

        def sync_table(name: str, oldest_file: Row) -> None:
            table_names.append(name)
            layout = oldest_file.file_format, oldest_file.keys
            if (
                crawl_again
                or name not in existing_tables
                or self.database.layout(name) != layout
            ):
                self._create(name, oldest_file)
            self.database.add_partitions(
                name, self._partitions(valid_files, oldest_file)
            )

        for batch in batched(oldest_files.toLocalIterator(), MAX_CONCURRENT_ACTIONS):
            try:
                run_concurrently(
                    self.root.spark,
                    *(partial(sync_table, *dataset) for dataset in batch),
                )
            except Exception as error:
                errors.append(error)
        for name in existing_tables - set(table_names):
            self.database.drop(name)
        if errors:
            raise errors[0]
        return sorted(table_names)

    def left_out(self) -> DataFrame:
        """Return the ``object_key`` and rejection ``reason`` of each excluded data file."""
        return self._state("left_out").read()

    def table(self, name: str) -> DataFrame:
        """Read a table, excluding files of other formats that Spark would scan in its partitions."""
        file_format, _ = self.database.layout(name)
        extension = keys.extension(F.col("_metadata.file_name"))
        return self.database.read(name).filter(_format_of(extension) == file_format)

    def query_as(self, user: str, sql: str) -> DataFrame:
        """Run a query as ``user``, enforcing the grants in the folder's policy files."""
        uploads = self._uploads(list_folder(self.root, self.bucket))
        policy = Policy(uploads, self.bucket.partition(keys.TENANT_SEPARATOR)[0])
        candidate_names = extract_candidate_names(sql)
        referenced_tables = [
            name
            for name in self.database.table_names()
            if name.lower() in candidate_names
        ]
        views = policy.views(
            user, {name: self.table(name) for name in referenced_tables}
        )
        return run_sql(self.root.spark, sql, views)

    def _state(self, name: str) -> Table:
        return Table(
            self.database.home / f"{escape_name(self.bucket)}-{name}", compact=True
        )

    def _uploads(self, listing: DataFrame) -> DataFrame:
        """Log and return all control file versions seen, so overwrites don't undo earlier commands."""
        log = self._state("control_files")
        control_files = listing.filter(route(F.col("object_key")).isin(*CONTROL_ROUTES))
        current_uploads = as_uploads(with_file_content(control_files))
        new_uploads = materialize(
            filter_new_keys(current_uploads, log, [*UPLOAD_KEY, "body"])
        )
        return (
            log if log.exists and new_uploads.isEmpty() else log.append(new_uploads)
        ).read()

    def _path(self, uri: str) -> str:
        return str(
            self.root.qualified() / uri.removeprefix(f"{keys.SCHEME}{self.bucket}/")
        )

    def _create(self, name: str, sample_file: Row) -> None:
        file_format = sample_file.file_format
        folder = self._path(sample_file.location)
        options = {"pathGlobFilter": _format_glob(file_format)}
        reader = self.root.spark.read.format(file_format).option(
            "recursiveFileLookup", True
        )
        if file_format == "csv":
            dialect, column_names = self._dialect(sample_file.object_key)
            options |= dialect
            string_schema = StructType(
                [StructField(column, StringType()) for column in column_names]
            )
            schema = _infer_lossless_schema(
                reader.options(**options).schema(string_schema).load(folder)
            )
        else:
            schema = reader.options(mergeSchema=True, **options).load(folder).schema
        columns = [column for column in schema if column.name not in sample_file.keys]
        columns += [StructField(key, StringType()) for key in sample_file.keys]
        self.database.create(
            name, StructType(columns), file_format, options, folder, sample_file.keys
        )

    def _dialect(self, object_key: str) -> tuple[dict[str, str], list[str]]:
        lines = self.root.spark.read.text(str(self.root / object_key)).filter(
            F.col("value") != ""
        )
        line = F.col("value")
        delimiter = F.col("delimiter")
        fields = F.col("fields")
        has_header = delimited_text.is_header(fields)
        dialect_df = (
            lines.withColumn("delimiter", delimited_text.detect_delimiter(line))
            .withColumn("fields", delimited_text.fields(line, delimiter))
            .select(
                delimiter, has_header, delimited_text.column_names(fields, has_header)
            )
        )
        separator, header, column_names = dialect_df.first() or (",", False, ["col0"])
        options = {**RFC_4180_QUOTING, "sep": separator, "header": str(header)}
        # Spark maps CSV columns by position, so fail on a reordered header instead of misreading it.
        return options | {"enforceSchema": "false"}, column_names

    def _partitions(
        self, files: DataFrame, sample_file: Row
    ) -> Iterator[tuple[dict[str, str], str]]:
        if not sample_file.keys:
            return
        folders = list_dataset_folders(
            files.filter(F.col("location") == sample_file.location)
        )
        folders = folders.select("partition_values", "folder_location")
        for values, uri in folders.toLocalIterator():
            yield dict(zip(sample_file.keys, values)), self._path(uri)


def _format_of(extension: Column) -> Column:
    return first_match(
        (extension == ext, file_format) for ext, file_format in FORMATS.items()
    )


def _with_rejection_reasons(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each file's ``table_name``, and a rejection ``reason`` if that table can't read it."""
    files = files.withColumns(
        {
            "table_name": keys.table_name(F.col("dataset")),
            "file_format": _format_of(F.col("extension")),
            "keys": partition_names(),
        }
    )
    file_rules = [
        (F.col("extension").isin(*STANDARD_CONVERTERS), "not_converted"),
        (F.col("file_format").isNull(), UNSUPPORTED),
        (F.col("file_name").rlike(r"\A[._]"), "hidden_name"),
        (F.col("size_bytes") == 0, "empty"),
    ]
    layout = F.struct("file_format", "keys")
    layout_stats = (
        files.filter(first_match(file_rules).isNull())
        .groupBy("location", "table_name", layout.alias("layout"))
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
        )
    )
    purges = (
        parse_cleanup_lines(uploads)
        .groupBy("location")
        .agg(F.max("uploaded_at").alias("purged_at"))
    )
    most_common_layout = F.min(F.struct(-F.col("files"), "first_at", "layout"))[
        "layout"
    ].alias("layout")
    datasets = (
        layout_stats.groupBy("location", "table_name")
        .agg(
            most_common_layout,
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .join(purges, "location", "left")
        .filter("purged_at IS NULL OR purged_at < last_at")
    )
    # Resolve table name collisions in favour of the oldest dataset.
    oldest_location = F.min(F.struct("first_at", "location"))["location"].alias("owner")
    datasets_with_owner = datasets.join(
        datasets.groupBy("table_name").agg(oldest_location), "table_name"
    )
    rejection_rules = [
        *file_rules,
        (F.col("owner").isNull(), "purged"),
        (F.col("owner") != F.col("location"), "name_taken"),
        (F.col("file_format") != F.col("layout.file_format"), "other_format"),
        (F.size("keys") != F.size("layout.keys"), "misplaced"),
    ]
    dataset_lookup = materialize(
        datasets_with_owner.select("location", "layout", "owner")
    )
    return join_spread(
        files, dataset_lookup, ["location"], ["object_key"], "left"
    ).withColumns(
        {"reason": first_match(rejection_rules), "keys": F.col("layout.keys")}
    )


def _format_glob(file_format: str) -> str:
    """Build a case-insensitive glob pattern matching a format's file extensions."""
    extensions = [ext for ext, fmt in FORMATS.items() if fmt == file_format]
    patterns = [
        "".join(f"[{char}{char.upper()}]" for char in ext) for ext in extensions
    ]
    return "*.{" + ",".join(patterns) + "}"


def _infer_lossless_schema(df: DataFrame) -> StructType:
    """Infer a type for each string column such that all its values round-trip unchanged.

    For example, ``007`` and ``1.50`` stay strings.
    """
    cells = df.select(
        F.posexplode(F.array(*map(named, df.columns))).alias("at", "field")
    )
    field = F.col("field")
    type_rules = [
        (
            F.bool_and(field.try_cast(data_type).cast("string").eqNullSafe(field)),
            data_type,
        )
        for data_type in _NARROW_TYPES
    ]
    inferred_types = dict(
        cells.dropna().groupBy("at").agg(first_match(type_rules, "string")).collect()
    )
    data_types = [
        DataType.fromDDL(inferred_types.get(i, "string"))
        for i in range(len(df.columns))
    ]
    return StructType(list(map(StructField, df.columns, data_types)))
