"""Apply tenant policy files and audit the resulting grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.functions.columns import to_comma_separated
from zonekit.lake import Lake
from zonekit.operators import grants
from zonekit.operators.catalog import Catalog, explode_table_columns
from zonekit.operators.learning import COLUMN_KEY, PII_LABELS, get_latest_labels
from zonekit.sinks.tables import TableWithQuarantine
from zonekit.sources.control_files import (
    COMMAND_ORDER,
    parse_cleanup_lines,
    control_files,
    parse_policy_lines,
)
from zonekit.storage import materialize

_COMMAND_COLUMNS = ["verb", "permission", "table_name", "user_name", "scope"]


def access_command_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Show data stewards how each line of their policy files was parsed.

    Returns one row per line with its status and parsed fields. Valid commands are written to
    ``command_log`` with their order; other lines are quarantined with their raw text.
    """
    lines = _write_command_log(Lake(spark, data_dir, work_dir)).screened()
    target = to_comma_separated("targets").alias("target")
    return lines.select(
        "upload_id", "line_no", "tenant", "status", *_COMMAND_COLUMNS, target
    )


def apply_access_commands(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the active grants after applying all policy files.

    Returns one row per active grant with its originating command, and writes them to ``grants``.
    Tables that are no longer open to everyone are written to ``governed_tables``.
    """
    lake = Lake(spark, data_dir, work_dir)
    commands = _write_command_log(lake).read()
    active_grants = (
        grants.grant_states(commands)
        .filter("in_force")
        .select(
            *grants.GRANT,
            F.col("uploaded_at").alias("granted_at"),
            "upload_id",
            "line_no"
        )
    )
    grants_table, _ = run_concurrently(
        spark,
        lambda: lake.table("grants").replace(active_grants),
        lambda: lake.table("governed_tables").replace(grants.governed_tables(commands)),
    )
    return grants_table.read()


def list_grants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate each LIST command against the grants active at that point in the command log.

    Returns one row per LIST and grant, or one row of nulls for a LIST with no matches.
    """
    return grants.evaluate_list_commands(
        _materialize_commands(Lake(spark, data_dir, work_dir))
    )


def grant_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the access history: one row per grant and validity period, from GRANT to REVOKE."""
    return grants.compute_grant_periods(
        _materialize_commands(Lake(spark, data_dir, work_dir))
    )


def table_governance_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify tables by read access, to find those readable by everyone or by no one.

    Returns one row per catalog table (``open``, ``shared`` or ``locked``) with its reader counts.
    """
    lake = Lake(spark, data_dir, work_dir)
    count_columns = ["readers", "table_readers", "column_readers", "row_readers"]
    tables = grants.with_governance_status(
        Catalog(lake).tables(), _materialize_grant_states(lake)
    )
    return tables.select("table_id", "tenant", "table_name", "status", *count_columns)


def stale_grants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List active grants that are stale, with the reason, for data stewards to clean up.

    A grant is stale if its table or column isn't in the catalog, or a cleanup file lists the table.
    """
    lake = Lake(spark, data_dir, work_dir)
    states = grants.grant_states(_read_commands(lake))
    return grants.find_stale_grants(
        states, Catalog(lake).tables(), parse_cleanup_lines(control_files(lake))
    )


def audit_sensitive_access(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Audit PII access, returning one row per PII-labeled column and user who can read it.

    The wildcard user ``*`` represents all users on a table that is still open.
    """
    lake = Lake(spark, data_dir, work_dir)
    labels = get_latest_labels(lake.read("column_labels")).filter(
        F.col("label").isin(*PII_LABELS)
    )
    pii_columns = explode_table_columns(Catalog(lake).tables()).join(labels, COLUMN_KEY)
    pii_columns, states = run_concurrently(
        spark,
        lambda: materialize(pii_columns.select(*COLUMN_KEY, "label", *grants.TABLE)),
        lambda: _materialize_grant_states(lake),
    )
    readers = grants.column_readers(pii_columns, states, [*COLUMN_KEY, "label"])
    return readers.select(*COLUMN_KEY, "user_name", "label", "access")


def _read_commands(lake: Lake) -> DataFrame:
    return parse_policy_lines(control_files(lake, spread=True))


def _materialize_commands(lake: Lake) -> DataFrame:
    commands = _read_commands(lake).filter(F.col("status") == "ok")
    return materialize(
        commands.select(*COMMAND_ORDER, "tenant", *_COMMAND_COLUMNS, "targets")
    )


def _materialize_grant_states(lake: Lake) -> DataFrame:
    return materialize(grants.grant_states(_read_commands(lake)))


def _write_command_log(lake: Lake) -> TableWithQuarantine:
    lines = _read_commands(lake).withColumn("reason", F.nullif("status", F.lit("ok")))
    return lake.screened_table("command_log", evidence=["line"]).replace(lines)
