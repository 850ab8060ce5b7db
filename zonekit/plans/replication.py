"""Map JSON records to a relational schema and replicate tables to a database."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.frames import empty_df, union_all
from zonekit.functions.columns import before, to_comma_separated
from zonekit.lake import Lake
from zonekit.operators import mapping
from zonekit.operators.mapping import FieldMapping, ColumnLayout
from zonekit.operators.replication import (
    TenantReplicas,
    copy_new_rows,
    format_target_columns,
)
from zonekit.plans.wealth import LOAD_CUTOFFS
from zonekit.sinks.jdbc import Database, JdbcTable
from zonekit.sources.records import read_json_lines, sound
from zonekit.storage import materialize

PORTAL_MAPPING = (
    FieldMapping("id", "event_id", "bigint"),
    FieldMapping("visitor", "visitor", "string"),
    FieldMapping("action", "action", "string"),
    FieldMapping("amount", "amount", "double"),
    FieldMapping("ok", "succeeded", "boolean"),
    FieldMapping(("device", "os"), "device_os", "string"),
    FieldMapping(("device", "build"), "device_build", "bigint"),
)


def apply_mapping(
    spark: SparkSession,
    data_dir: str,
    mappings: Sequence[FieldMapping] = PORTAL_MAPPING,
) -> DataFrame:
    """Rename and cast the portal's JSON fields to match a target schema.

    Returns one row per valid line. Values that can't be cast safely become null.
    """
    mapped_df = mapping.map_fields(
        _read_portal_records(Lake(spark, data_dir)), mappings
    )
    target_columns = [field.target for field in mappings]
    return mapped_df.select("line_id", *target_columns, F.col("dt").alias("log_day"))


def resolve_choice(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write portal records with one column per field and type, avoiding type coercion.

    Records go to ``portal_resolved`` and column name collisions to ``portal_name_clashes``.
    The table's schema depends on the data, so this returns one row per populated cell instead.
    """
    lake = Lake(spark, data_dir, work_dir)
    records = _read_portal_records(lake)
    key_columns = ["line_id"]
    field_types = materialize(mapping.infer_member_types(records))
    layout = ColumnLayout.of(field_types)
    resolved = lake.table("portal_resolved").replace(
        layout.split(records, key_columns).drop("reason")
    )
    lake.table("portal_name_clashes").replace(layout.name_clashes(spark, key_columns))
    return mapping.resolve_cells(records, field_types, key_columns)


def drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop portal record fields that are always null and therefore have no inferable type.

    Returns one row per valid line, with its retained and dropped paths and the remaining JSON.
    """
    lines = _read_portal_records(Lake(spark, data_dir)).select("line_id", "line")
    return mapping.drop_null_members(lines).select(
        "line_id",
        to_comma_separated("kept").alias("kept_fields"),
        to_comma_separated("dropped").alias("dropped_fields"),
        "record_json",
    )


def replica_schema_drift(
    spark: SparkSession, data_dir: str, frozen_at: str = "2024-03-01"
) -> DataFrame:
    """Report schema drift against a replica whose schema was fixed at ``frozen_at``.

    Returns one row per field and type, with line counts before and since, and whether it is new.
    """
    is_before_freeze = before("landed_at", frozen_at)
    return mapping.schema_drift(
        _read_portal_records(Lake(spark, data_dir)), "landed_at", is_before_freeze
    )


def _read_portal_records(lake: Lake) -> DataFrame:
    return sound(read_json_lines(lake.read("portal_logs", spread=True)))


def replicate_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target: JdbcTable | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Maintain an exact replica of the trade records by appending rows loaded since the last run.

    Writes to ``target`` if provided, otherwise to a lake table. Returns the replica's totals per
    load day, which must match the source's.
    """
    if target and not work_dir:
        raise ValueError(
            "replicating to a database needs a work_dir, which keeps the bookmarks"
        )
    lake = Lake(spark, data_dir, work_dir)
    source_df = lake.read("fund_trades")
    replica = target or lake.table("replica/fund_trades")
    for cutoff in (*sorted(cutoffs), None):
        copy_new_rows(
            source_df, lake.table("bookmarks/replica"), replica, "loaded_at", cutoff
        )
    replica_df = empty_df(spark, source_df.schema)
    if replica.exists:
        replica_df = union_all(
            [replica_df, target.read("record_id") if target else replica.read()]
        )
    return replica_df.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_id").alias("record_count"),
        F.sum("net").cast("decimal(38,2)").alias("net_total"),
        F.count("note").alias("note_count"),
        F.zeroifnull(F.sum(F.length("note"))).alias("note_length"),
    )


def replicate_tenant_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    connect: Callable[[str], Database] | None = None,
) -> DataFrame:
    """Replicate new raw table files from every bucket that has replication enabled.

    Returns one row per table with its target, columns and cumulative counts. Rows are written to a
    lake table. If ``connect`` is provided, it resolves each configured name to a database that also
    receives the rows. Tables that fail are recorded in ``replica_failures`` and catch up on the
    next run.
    """
    if connect and not work_dir:
        raise ValueError(
            "replicating to a database needs a work_dir, which keeps the bookmarks"
        )
    lake = Lake(spark, data_dir, work_dir)
    replicas = TenantReplicas(lake)
    replicas.copy_new_files()
    if connect:
        errors = list(replicas.deliver(connect).items())
        failures = spark.createDataFrame(errors, "table_id bigint, error string")
        lake.table("replica_failures").replace(failures)
    return replicas.summary().select(
        "table_id",
        F.col("db_name").alias("target_database"),
        F.concat_ws(".", "db_schema", "table_name").alias("target_table"),
        *("files", "rows_copied", "rows_rejected", "values_nulled"),
        F.array_join(format_target_columns(), ",").alias("target_columns"),
    )
