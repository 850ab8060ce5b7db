"""Table and partition registries, and transformations that sync them with the object store.

Both registries are DataFrames, so maintaining millions of entries takes a few joins rather than a
call per entry. All operations are metadata-only and never touch data files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import union_all
from zonekit.functions import keys
from zonekit.functions.columns import entry_id, first_match
from zonekit.functions.values import widest_type
from zonekit.lake import Lake
from zonekit.operators.crawling import collect_columns
from zonekit.operators.sequences import Sequences
from zonekit.sources.control_files import COMMAND_ORDER

# Table formats whose files appear in the object store listing.
RAW_FORMATS = ("csv", "json")


class Registry:
    """An input table maintained by jobs. After the first write, it is read from the work folder."""

    def __init__(self, lake: Lake, name: str):
        self._given = lake.read(name)
        self._stored = lake.table(name, compact=True)

    def read(self) -> DataFrame:
        return self._stored.read() if self._stored.exists else self._given

    def replace(self, entries: DataFrame) -> None:
        self._stored.replace(entries.select(*self._given.columns))

    def add(self, entries: DataFrame) -> None:
        entries = entries.select(*self._given.columns)
        self._stored.append(
            entries if self._stored.exists else self._given.unionByName(entries)
        )


class Catalog:
    """The current table and partition metadata of the lake."""

    def __init__(self, lake: Lake):
        self.table_registry = Registry(lake, "catalog_tables")
        self.partition_registry = Registry(lake, "catalog_partitions")

    def tables(self) -> DataFrame:
        """Return tables with their bucket and tenant, dropping unnamed and duplicate columns."""
        names = F.col("data_columns.name")
        columns = F.transform(
            F.filter(
                "data_columns",
                lambda column, i: F.array_position(names, column["name"]) == i + 1,
            ),
            lambda column: column.withField(
                "type", F.coalesce(column["type"], F.lit("string"))
            ),
        )
        bucket = F.get(F.split("location", "/"), 2)
        return self.table_registry.read().withColumns(
            {
                "data_columns": columns,
                "partition_keys": F.array_distinct(F.array_compact("partition_keys")),
                "bucket": bucket,
                "tenant": keys.tenant(bucket),
            }
        )

    def raw_tables(self) -> DataFrame:
        return self.tables().filter(F.col("file_format").isin(*RAW_FORMATS))

    def partitions(self) -> DataFrame:
        return self.partition_registry.read()

    def remove(self, tables: DataFrame, partitions: DataFrame | None = None) -> None:
        """Unregister ``tables`` and all their partitions, plus any additional ``partitions``.

        Partitions are removed first, so an interrupted run can still find the tables on retry.
        """
        remaining = self.partitions().join(
            tables.select("table_id"), "table_id", "left_anti"
        )
        if partitions is not None:
            remaining = remaining.join(partitions, "partition_id", "left_anti")
        self.partition_registry.replace(remaining)
        entries = self.table_registry.read()
        self.table_registry.replace(entries.join(tables, "table_id", "left_anti"))


def explode_table_columns(tables: DataFrame) -> DataFrame:
    """Explode ``data_columns`` into rows of ``column_no``, ``column_name`` and ``column_type``."""
    return (
        tables.select("*", F.posexplode("data_columns").alias("column_no", "_column"))
        .withColumns(
            {"column_name": F.col("_column.name"), "column_type": F.col("_column.type")}
        )
        .drop("_column", "data_columns")
    )


def match_folders_to_tables(folders: DataFrame, tables: DataFrame) -> DataFrame:
    """Join folders to tables on location. ``is_partition`` flags a matching partition depth."""
    table_metadata = tables.select(
        "table_id", "location", "file_format", "partition_keys"
    )
    is_partition = F.size("partition_keys") == F.size("partition_values")
    return folders.join(table_metadata, "location").withColumn(
        "is_partition", is_partition
    )


def find_missing_partitions(
    folders: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return new registry entries for partitions that have files but are not registered."""
    join_keys = ["table_id", "partition_values"]
    return (
        match_folders_to_tables(folders, tables)
        .filter(F.col("is_partition") & (F.size("partition_values") > 0))
        .join(partitions, join_keys, "left_anti")
        .groupBy(*join_keys, "file_format")
        .agg(
            F.min("folder_location").alias("location"),
            F.sum("files").alias("files"),
            F.min("first_modified_at").alias("created_at"),
        )
        .withColumn("partition_id", entry_id(*join_keys))
    )


def detect_schema_changes(tables: DataFrame, crawled_columns: DataFrame) -> DataFrame:
    """Return one row per existing or new column. Types only widen and columns are never dropped."""
    join_keys = ["table_id", "column_name"]
    existing = explode_table_columns(tables).select(
        *join_keys,
        F.col("column_no").alias("old_no"),
        F.col("column_type").alias("old_type"),
    )
    inferred = crawled_columns.join(tables.select("table_id", "location"), "location")
    old, new = F.col("old_type"), F.col("new_type")
    types = F.array_union(F.coalesce("types", F.array()), F.array_compact(F.array(old)))
    return (
        existing.join(
            inferred.select(*join_keys, "types", "column_no"), join_keys, "full"
        )
        .withColumn("new_type", widest_type(types))
        .select(
            *join_keys,
            old,
            new,
            first_match(
                [(old.isNull(), "added"), (new != old, "widened")], "kept"
            ).alias("change_kind"),
            F.struct(
                old.isNull().alias("is_added"),
                F.coalesce("old_no", "column_no").alias("column_no"),
            ).alias("position"),
        )
    )


def apply_schema_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the table registry with updated schemas. Partitions inherit their table's schema."""
    schemas = changes.groupBy("table_id").agg(
        collect_columns("position", "column_name", "new_type").alias("_columns")
    )
    updated = entries.join(schemas, "table_id", "left")
    return updated.withColumn("data_columns", F.coalesce("_columns", "data_columns"))


def _uri_prefixes(files: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the distinct file URI prefixes that end in a slash or have one of ``lengths``."""
    uri, slash = F.col("address"), F.lit("/")
    uris = files.select(
        keys.address(F.col("bucket"), F.col("object_key")).alias("address")
    )
    folders = uris.select(keys.folder(uri).alias("address")).distinct()
    ancestors = F.transform(
        F.split(uri, "/"),
        lambda _, i: F.concat(
            F.call_function("substring_index", uri, slash, i + 1), slash
        ),
    )
    truncated = [
        uris.select(uri.substr(1, length).alias("prefix")) for length in lengths
    ]
    return union_all(
        [folders.select(F.explode(ancestors).alias("prefix")), *truncated]
    ).distinct()


def find_empty_entries(
    tables: DataFrame, partitions: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the tables and partitions with no files under their location.

    Prefix matching is rewritten as an equi-join by truncating each URI at every slash, and at the
    length of each table location that has no trailing slash.
    """
    no_trailing_slash = tables.filter(~F.col("location").endswith("/"))
    lengths = no_trailing_slash.agg(F.collect_set(F.length("location"))).first()[0]
    prefixes = _uri_prefixes(files, lengths)

    def flag_non_empty(
        entries: DataFrame, prefix: Column, flag_column: str
    ) -> DataFrame:
        flagged = prefixes.withColumn(flag_column, F.lit(True))
        return (
            entries.withColumn("prefix", prefix)
            .join(flagged, "prefix", "left")
            .drop("prefix")
        )

    tables = flag_non_empty(tables, F.col("location"), "table_found")
    partitions = flag_non_empty(
        partitions.join(tables.select("table_id", "table_found"), "table_id"),
        F.concat("location", F.lit("/")),
        "partition_found",
    )
    is_table_empty = F.col("table_found").isNull()
    empty_entries = {
        "table": tables.filter(is_table_empty),
        "partition": partitions.filter(
            is_table_empty | F.col("partition_found").isNull()
        ),
    }
    return union_all(
        entries.select(
            F.lit(entry_type).alias("entry_type"),
            F.col(f"{entry_type}_id").alias("entry_id"),
            "table_id",
            "location",
        )
        for entry_type, entries in empty_entries.items()
    )


def compute_purge_outcomes(
    lines: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return the outcome of each cleanup line. Only the first line per location drops entries."""
    partition_counts = partitions.groupBy("table_id").agg(
        F.count("*").alias("partitions")
    )
    location_counts = (
        tables.join(partition_counts, "table_id", "left")
        .groupBy("location")
        .agg(
            F.count("*").alias("tables_dropped"),
            F.sum("partitions").alias("partitions_dropped"),
        )
    )
    first_lines = lines.groupBy("location").agg(
        F.min(F.struct(*COMMAND_ORDER)).alias("first")
    )
    drop_counts = first_lines.join(location_counts, "location").select(
        "first.upload_id", "first.line_no", "tables_dropped", "partitions_dropped"
    )
    outcomes = [
        (F.col("location").isNull(), "malformed"),
        (F.col("tables_dropped") > 0, "dropped"),
    ]
    return lines.join(drop_counts, ["upload_id", "line_no"], "left").select(
        "upload_id",
        "line_no",
        "location",
        first_match(outcomes, "not_found").alias("outcome"),
        F.zeroifnull("tables_dropped").alias("tables_dropped"),
        F.zeroifnull("partitions_dropped").alias("partitions_dropped"),
    )


def compute_dataset_lifetimes(files: DataFrame, cleanup_lines: DataFrame) -> DataFrame:
    """Return one row per dataset registration period, from file arrival to the next cleanup."""
    arrivals = files.select("location", F.col("modified_at").alias("at"))
    purges = cleanup_lines.select("location", F.col("uploaded_at").alias("at")).dropna()
    events = union_all(
        [
            arrivals.withColumn("is_purge", F.lit(False)),
            purges.withColumn("is_purge", F.lit(True)),
        ]
    )
    by_location = Sequences(events, ["location"], ["at", "is_purge"])
    return by_location.periods(
        events.distinct(), F.when(~F.col("is_purge"), True), "at"
    ).select(
        "location",
        "period_no",
        F.col("at").alias("created_at"),
        F.col("closed_at").alias("dropped_at"),
    )
