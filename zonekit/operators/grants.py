"""Derive grants from the command log, using command order rather than arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_null_safe, latest, union_all, with_match_flag
from zonekit.functions.columns import first_match
from zonekit.operators.sequences import (
    Sequences,
    count_after,
    count_before,
    next_non_null,
)
from zonekit.sources.control_files import COMMAND_ORDER

TABLE = ["tenant", "table_name"]
GRANT = [*TABLE, "user_name", "permission", "scope", "target"]
READ_PERMISSIONS = ("SELECT", "ALL")
EVERYONE = "*"

_LISTS_PER_CHUNK = 10_000


def extract_grant_events(commands: DataFrame) -> DataFrame:
    """Explode GRANT and REVOKE commands into one row per grant; ``in_force`` is true for GRANT."""
    return commands.select(
        *GRANT[:-1],
        F.explode("targets").alias("target"),
        (F.col("verb") == "GRANT").alias("in_force"),
        *COMMAND_ORDER,
    )


def grant_states(commands: DataFrame) -> DataFrame:
    """Return the latest event for each grant, including revoked grants."""
    return latest(extract_grant_events(commands), GRANT, COMMAND_ORDER)


def allows_reading() -> Column:
    return F.col("in_force") & F.col("permission").isin(*READ_PERMISSIONS)


def governed_tables(commands: DataFrame) -> DataFrame:
    """Return the tables under access control and the time each became governed."""
    changes = commands.filter(F.col("targets").isNotNull())
    return changes.groupBy(*TABLE).agg(F.min("uploaded_at").alias("governed_since"))


def compute_grant_periods(commands: DataFrame) -> DataFrame:
    """Return one row per grant and period in which it was active."""
    events = extract_grant_events(commands)
    by_grant = Sequences(events, GRANT, COMMAND_ORDER)
    return by_grant.periods(
        events, F.when(F.col("in_force"), True), "uploaded_at"
    ).select(
        *GRANT,
        "period_no",
        F.col("uploaded_at").alias("granted_at"),
        F.col("closed_at").alias("revoked_at"),
    )


def evaluate_list_commands(commands: DataFrame) -> DataFrame:
    """Return one row per LIST command and grant active at that point, or one row if none is.

    LIST commands for the same table and audience are numbered in order. Each GRANT covers a range
    of those numbers, so the cost scales with the output size rather than LISTs times commands.
    """
    list_key = [*TABLE, "audience"]
    audiences = F.explode(F.array("user_name", F.lit(None))).alias("audience")
    list_commands = commands.filter(F.col("verb") == "LIST").select(
        *TABLE, F.col("user_name").alias("audience"), *COMMAND_ORDER
    )
    events = extract_grant_events(commands).select("*", audiences)
    timeline = union_all([events, list_commands])
    is_list = F.col("in_force").isNull()
    numbered = Sequences(timeline, list_key, COMMAND_ORDER).scan(
        timeline, list_no=count_before(is_list), lists_left=count_after(is_list)
    )
    start = F.col("list_no")
    stop = F.col("stop")
    chunk = F.col("chunk")
    active_grants = (
        Sequences(events, [*GRANT, "audience"], COMMAND_ORDER)
        .scan(numbered.filter(~is_list), next_list_no=next_non_null(start))
        .withColumn("stop", F.coalesce("next_list_no", start + F.col("lists_left")))
        .filter(F.col("in_force") & (stop > start))
        .withColumn(
            "chunk", F.explode(F.sequence(start, stop - 1, F.lit(_LISTS_PER_CHUNK)))
        )
        .select(
            *GRANT,
            "audience",
            F.explode(
                F.sequence(chunk, F.least(chunk + _LISTS_PER_CHUNK, stop) - 1)
            ).alias("list_no"),
        )
    )
    list_requests = numbered.filter(is_list).select(
        "upload_id", "line_no", *list_key, "list_no"
    )
    results = join_null_safe(
        list_requests, active_grants, [*list_key, "list_no"], "left"
    )
    return results.select("upload_id", "line_no", *GRANT)


def readers(states: DataFrame) -> DataFrame:
    """Return one row per table and user with read access, with a flag for each grant scope."""
    scope = F.col("scope")
    flags = [
        F.bool_or(scope == name).alias(f"by_{name}")
        for name in ("table", "column", "rows")
    ]
    return states.filter(allows_reading()).groupBy(*TABLE, "user_name").agg(*flags)


def with_governance_status(tables: DataFrame, states: DataFrame) -> DataFrame:
    """Add each table's governance status (open, shared or locked) and reader counts."""
    counts = {
        "readers": F.count("*"),
        "table_readers": F.count_if("by_table"),
        "column_readers": F.count_if("by_column"),
        "row_readers": F.count_if("by_rows"),
    }
    reader_counts = (
        readers(states)
        .groupBy(*TABLE)
        .agg(*(n.alias(name) for name, n in counts.items()))
    )
    status_rules = [(~F.col("is_governed"), "open"), (F.col("readers") > 0, "shared")]
    return (
        join_null_safe(
            with_match_flag(tables, "is_governed", states, TABLE),
            reader_counts,
            TABLE,
            "left",
        )
        .fillna(0, list(counts))
        .withColumn("status", first_match(status_rules, "locked"))
    )


def find_stale_grants(
    states: DataFrame, tables: DataFrame, cleanup_lines: DataFrame
) -> DataFrame:
    """Return active grants on unknown or purged tables or unknown columns, with the ``problem``."""
    tables = with_match_flag(tables, "is_purged", cleanup_lines, ["location"])
    purge_status = tables.groupBy(*TABLE).agg(
        F.bool_and("is_purged").alias("is_purged")
    )
    column_names = F.explode(F.concat("data_columns.name", "partition_keys")).alias(
        "target"
    )
    columns = tables.filter(~F.col("is_purged")).select(*TABLE, column_names)
    problems = [
        (F.col("is_purged").isNull(), "unknown_table"),
        (F.col("is_purged"), "purged_table"),
        ((F.col("scope") == "column") & ~F.col("is_column"), "unknown_column"),
    ]
    grants = join_null_safe(states.filter("in_force"), purge_status, TABLE, "left")
    flagged = with_match_flag(grants, "is_column", columns, [*TABLE, "target"])
    return flagged.select(*GRANT, first_match(problems).alias("problem")).dropna(
        subset="problem"
    )


def column_readers(
    columns: DataFrame, states: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return each column's readers: everyone, or individual users with access to all or some rows.

    ``columns`` must have a tenant, table name and column name. Its ``keep`` columns identify a row.
    """
    open_columns = join_null_safe(
        columns, states.select(*TABLE).distinct(), TABLE, "left_anti"
    )
    table_wide = readers(states).filter(F.col("by_table") | F.col("by_rows"))
    column_grants = states.filter(
        allows_reading() & (F.col("scope") == "column")
    ).select(
        *TABLE,
        "user_name",
        F.col("target").alias("column_name"),
        F.lit(True).alias("all_rows"),
    )
    granted_columns = [
        join_null_safe(
            columns,
            table_wide.withColumnRenamed("by_table", "all_rows"),
            TABLE,
            "inner",
        ),
        join_null_safe(columns, column_grants, [*TABLE, "column_name"], "inner"),
    ]
    access = (
        F.when(F.bool_or("all_rows"), "all_rows").otherwise("some_rows").alias("access")
    )
    return union_all(
        [
            union_all(granted_columns).groupBy(*keep, "user_name").agg(access),
            open_columns.select(
                *keep, F.lit(EVERYONE).alias("user_name"), F.lit("open").alias("access")
            ),
        ]
    )
