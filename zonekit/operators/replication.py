"""Replicate tables to a relational database or a table directory with exactly-once semantics."""

import logging
from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonekit.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from zonekit.frames import computed_once
from zonekit.functions.columns import applied
from zonekit.functions.values import storage_type
from zonekit.lake import Lake
from zonekit.operators.catalog import Catalog
from zonekit.operators.conversion import ObjectStore
from zonekit.operators.loading import filter_new_keys, read_since_bookmark
from zonekit.operators.mapping import drop_null_columns, target_type_name
from zonekit.operators.scanning import (
    fitted_values,
    partition_columns,
    rejection_reason,
)
from zonekit.operators.tenants import parse_bucket_configs
from zonekit.sinks.jdbc import Database, JdbcTable
from zonekit.sinks.tables import Table
from zonekit.sources import objects
from zonekit.sources.records import read_records
from zonekit.storage import materialize

_FILE_KEY = ["table_id", "object_key"]

_log = logging.getLogger(__name__)


def copy_new_rows(
    source: DataFrame,
    log: Table,
    target: Table | JdbcTable,
    arrival_time_col: str,
    until: str | None = None,
) -> None:
    """Append rows added since the target's bookmark, and advance the bookmark in the same commit.

    A column is not added to the target until it has a non-null value.
    """
    previous_bookmark = target.bookmark
    new_df, bookmark = read_since_bookmark(
        source, log, previous_bookmark, arrival_time_col, until
    )
    if bookmark != previous_bookmark:
        existing_cols = target.read().columns if target.exists else []
        target.append(drop_null_columns(new_df, keep=existing_cols), bookmark=bookmark)


class TenantReplicas:
    """Replicas of all raw tables in buckets that have replication enabled.

    New files for all tables are parsed and mapped in one job. Rows are partitioned by target
    database and sorted by table, so that many small tables don't produce many small files. A
    table's bookmark is the list of its files that have already been copied.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._rows = lake.screened_table(
            "replicas",
            partition_by=["db_name"],
            sort_by=["table_id"],
            evidence=["line"],
        )
        self._bookmarks = lake.table("replica_bookmarks")
        targets = parse_bucket_configs(lake.read("bucket_configs")).filter("replicate")
        self._tables = materialize(Catalog(lake).raw_tables().join(targets, "bucket"))

    def copy_new_files(self) -> None:
        """Load files that are not yet bookmarked, quarantining invalid records and files."""
        if self._rows.has(self._next_run):
            self._move_bookmarks()
        mapped_df = _read_mapped_rows(self._new_files())
        self._rows.append(mapped_df.hint("rebalance", "db_name"), tag=self._next_run)
        self._move_bookmarks()

    def _new_files(self) -> DataFrame:
        store = ObjectStore(self._lake)
        tables = self._tables.select("db_name", "table_id", "location", "data_columns")
        files = filter_new_keys(
            store.listed_records(tables), self._bookmarks, _FILE_KEY
        )
        return objects.with_content(materialize(files), store.contents())

    @property
    def _next_run(self) -> str:
        return _run_tag(self._bookmarks.version)

    def _move_bookmarks(self) -> None:
        """Bookmark a run's files based on its committed rows, so an interrupted run can resume."""
        self._bookmarks.append(
            _aggregate_file_metrics(self._rows.screened(self._next_run))
        )

    def summary(self) -> DataFrame:
        """Return one row per table with its target, cumulative load metrics and ``columns``."""
        metric_cols = ["rows_copied", "rows_rejected", "values_nulled"]
        file_metrics = self._bookmarks.read()
        totals = file_metrics.groupBy("table_id").agg(
            F.count("*").alias("files"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        populated_columns = (
            file_metrics.select("table_id", F.explode("filled").alias("name"))
            .groupBy("table_id")
            .agg(F.collect_set("name").alias("filled"))
        )
        is_empty = F.col("rows_copied") == 0
        return (
            self._tables.join(totals, "table_id", "left")
            .join(populated_columns, "table_id", "left")
            .fillna(0, ["files", *metric_cols])
            .withColumn(
                "columns",
                F.filter(
                    "data_columns",
                    lambda column: is_empty
                    | F.array_contains("filled", column["name"]),
                ),
            )
        )

    def read(self, table_id: int) -> DataFrame:
        """Read a table's replica, with typed data columns followed by its partition columns."""
        table = self.summary().filter(F.col("table_id") == table_id).first()
        if table is None:
            raise LookupError(f"table {table_id} isn't replicated")
        return _cast_to_target_schema(self._rows.read(), table)

    def deliver(self, connect: Callable[[str], Database]) -> dict[int, str]:
        """Write pending runs to each target table, and return any errors keyed by table ID.

        ``connect`` resolves a database name from a bucket's config to a ``Database``.
        """
        tags = map(_run_tag, range(self._bookmarks.version))
        lake_id = self._lake.identity()
        runs = {tag: self._rows.appended(tag) for tag in tags}

        def deliver_table(table: Row) -> str | None:
            try:
                database = connect(table.db_name)
                target = JdbcTable(
                    self._lake.spark, database, table.db_schema, table.table_name
                )
                target.claim(lake_id)
                for tag, run_df in runs.items():
                    target.append(
                        _cast_to_target_schema(run_df, table),
                        tag=f"table_{table.table_id}_{tag}",
                    )
            except Exception as error:
                _log.exception("table %s wasn't delivered", table.table_id)
                return f"{type(error).__name__}: {error}"
            return None

        errors = {}
        for tables in batched(self.summary().toLocalIterator(), MAX_CONCURRENT_ACTIONS):
            results = run_concurrently(
                self._lake.spark, *(partial(deliver_table, row) for row in tables)
            )
            errors |= {
                row.table_id: error for row, error in zip(tables, results) if error
            }
        return errors


def format_target_columns() -> Column:
    """Format a :meth:`TenantReplicas.summary` row's target columns as ``name:type`` strings."""

    def format_column(column: Column) -> Column:
        mapped_type = F.when(column["type"] == "bigint", target_type_name("bigint"))
        return F.concat_ws(":", column["name"], F.coalesce(mapped_type, column["type"]))

    partition_cols = F.transform(
        "partition_keys", lambda key: F.concat(key, F.lit(":string"))
    )
    return F.concat(F.transform("columns", format_column), partition_cols)


def _run_tag(earlier_runs: int) -> str:
    return f"run_{earlier_runs + 1}"


def _read_mapped_rows(files: DataFrame) -> DataFrame:
    files = computed_once(files, partition_values=objects.partition_values())
    coerced_values = F.when(
        F.col("record").isNotNull(), applied(fitted_values, "record")
    )
    values = F.map_from_arrays("data_columns.name", "_fitted.text")
    return computed_once(read_records(files), _fitted=coerced_values).select(
        "db_name",
        *_FILE_KEY,
        "record_no",
        F.map_filter(values, lambda _, value: value.isNotNull()).alias("column_values"),
        "partition_values",
        F.array_size(F.array_remove("_fitted.misfits", False)).alias("values_nulled"),
        rejection_reason().alias("reason"),
        "line",
    )


def _aggregate_file_metrics(df: DataFrame) -> DataFrame:
    return df.groupBy(*_FILE_KEY).agg(
        F.count_if(F.col("reason").isNull()).alias("rows_copied"),
        F.count_if(F.col("reason") == "broken_record").alias("rows_rejected"),
        F.sum("values_nulled").alias("values_nulled"),
        F.array_distinct(F.flatten(F.collect_set(F.map_keys("column_values")))).alias(
            "filled"
        ),
    )


def _cast_to_target_schema(df: DataFrame, table: Row) -> DataFrame:
    values = F.col("column_values")
    in_database = F.coalesce("db_name", F.lit("")) == table.db_name
    return df.filter(in_database & (F.col("table_id") == table.table_id)).select(
        *(
            values[name].cast(storage_type(dtype)).alias(name)
            for name, dtype in table.columns
        ),
        *partition_columns(table),
    )
