"""Compile a user's grants into a filter and a projection that Spark optimizes with the query.

Access control applies only to data read through a view. Anyone with direct access to the Spark
session can still read the underlying files.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonekit.frames import computed_once, join_spread, latest
from zonekit.functions.columns import any_of, named
from zonekit.operators.grants import (
    GRANT,
    allows_reading,
    extract_grant_events,
    grant_states,
)
from zonekit.operators.predicates import compile_predicates
from zonekit.sources.control_files import COMMAND_ORDER, parse_policy_lines
from zonekit.storage import materialize, new_scratch_folder

PREDICATES_PER_SCAN = 250

_COUNT_COLUMNS = ["total", "covered_rows", "invalid_predicates"]


@dataclass(frozen=True)
class TableAccess:
    """A user's read access to a table. Grants are additive: a cell is visible if any covers it."""

    whole_table: bool = False
    columns: frozenset[str] = frozenset()
    predicates: frozenset[str] = frozenset()
    table_name: str = field(default="table", compare=False)

    def whole_columns(self, table: DataFrame) -> list[str]:
        """Return the columns that are visible in every row."""
        return [
            name for name in table.columns if self.whole_table or name in self.columns
        ]

    def view(self, table: DataFrame) -> DataFrame:
        """Return the rows with at least one visible cell, masking the other cells with null."""
        if self.whole_table:
            return table
        visible_columns = self.whole_columns(table)
        is_covered = any_of(
            list(compile_predicates(table, self.table_name, self.predicates).values())
        )
        if not visible_columns:
            return table.filter(is_covered)
        masked_columns = [name for name in table.columns if name not in visible_columns]
        mask_exprs = {
            name: F.when(F.col("_covered"), named(name)) for name in masked_columns
        }
        return (
            table.withColumn("_covered", is_covered)
            .withColumns(mask_exprs)
            .drop("_covered")
        )

    def sealed_view(self, table: DataFrame) -> DataFrame:
        """Return a secure view that prevents user SQL from being evaluated on hidden values.

        Spark may apply the user's filter before the grants, so a failing cast could leak a hidden
        value in its error message. To block this predicate pushdown, every column that isn't fully
        visible depends on a flag that is computed only after the grants are applied.
        """
        if self.whole_table:
            return table
        restricted_columns = set(table.columns) - self.columns
        guard_exprs = {
            name: F.when(F.col("_granted"), named(name)) for name in restricted_columns
        }
        flagged = computed_once(self.view(table), _granted=F.lit(True))
        return flagged.withColumns(guard_exprs).drop("_granted")

    def relation(self, table: DataFrame, name: str) -> DataFrame:
        """Return the view without the columns that are hidden in every row."""
        exposed_columns = (
            table.columns if self.predicates else self.whole_columns(table)
        )
        # Without the alias, Spark would let a downstream filter resolve a dropped column.
        return self.view(table).select(*map(named, exposed_columns)).alias(name)


@dataclass(frozen=True)
class Policy:
    """The access policy for one tenant's tables, as defined by the policy files."""

    control_files: DataFrame
    tenant: str

    def access(
        self, user: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, TableAccess]:
        """Resolve the user's access to each table. A table with no GRANT or REVOKE is open to all.

        Only this user's read grants are collected to the driver, since they go into the query plan.
        """
        is_current_user = F.col("user_name") == user
        known_columns = sorted(
            {name for table in tables.values() for name in table.columns}
        )
        is_usable = (F.col("scope") != "column") | F.col("target").isin(known_columns)
        # Other users' commands only show that a table is governed, so collapse them into one key.
        events = extract_grant_events(self._on(tables)).withColumns(
            {name: F.when(is_current_user, F.col(name)) for name in GRANT[2:]}
        )
        grant = F.when(allows_reading() & is_usable, F.struct("scope", "target")).alias(
            "grant"
        )
        rows = (
            latest(events, GRANT, COMMAND_ORDER)
            .select("table_name", grant)
            .distinct()
            .collect()
        )

        def resolve_access(name: str) -> TableAccess:
            grants = [row.grant for row in rows if row.table_name == name]
            table_grants, columns, predicates = (
                frozenset(
                    grant.target for grant in grants if grant and grant.scope == scope
                )
                for scope in ("table", "column", "rows")
            )
            return TableAccess(
                bool(table_grants) or not grants, columns, predicates, name
            )

        return {name: resolve_access(name) for name in tables}

    def views(self, user: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the user's secure view of each table, for use with user-supplied SQL."""
        access_by_table = self.access(user, tables)
        return {
            name: access_by_table[name].sealed_view(table)
            for name, table in tables.items()
        }

    def coverage(self, name: str, table: DataFrame) -> DataFrame:
        """Count the rows and cells visible to each user named in a GRANT or REVOKE on the table.

        Users with the same predicates share one count. Counts are batched to limit the size of the
        query plan, with one table scan per batch.
        """
        scope = F.col("scope")
        target = F.when(allows_reading(), F.col("target"))
        is_visible_column = (scope == "column") & target.isin(table.columns)
        predicates = F.sort_array(F.collect_set(F.when(scope == "rows", target)))
        users = materialize(
            grant_states(self._on([name]))
            .groupBy("user_name")
            .agg(
                F.bool_or(allows_reading() & (scope == "table")).alias("whole_table"),
                F.size(F.collect_set(F.when(is_visible_column, target))).alias("shown"),
                predicates.alias("predicates"),
            )
        )
        counts = _count_by_predicates(
            table, name, users.select("predicates").distinct()
        )
        total = F.col("total")
        full_rows = F.col("whole_rows")
        visible_cols = F.col("shown")
        full_rows_expr = F.when(F.col("whole_table"), total).otherwise(
            F.col("covered_rows")
        )
        return (
            join_spread(users, counts, ["predicates"], ["user_name"])
            .withColumn("whole_rows", full_rows_expr)
            .select(
                "user_name",
                F.when(visible_cols > 0, total)
                .otherwise(full_rows)
                .alias("visible_rows"),
                full_rows,
                (
                    full_rows * len(table.columns) + (total - full_rows) * visible_cols
                ).alias("visible_cells"),
                "invalid_predicates",
            )
        )

    def _on(self, names: Collection[str]) -> DataFrame:
        """Return the commands for the given tables, parsing only files that mention one of them."""
        files = self.control_files.filter(
            any_of([F.col("body").contains(name) for name in names])
        )
        is_requested = F.col("table_name").isin(*names)
        return parse_policy_lines(files).filter(
            (F.col("tenant") == self.tenant) & is_requested
        )


def _count_by_predicates(
    table: DataFrame, name: str, predicate_lists: DataFrame
) -> DataFrame:
    """Count total rows, rows matching any predicate, and invalid predicates per predicate list."""
    spark = table.sparkSession
    scratch_path = str(new_scratch_folder(spark))
    for batch in _batch_predicate_lists(predicate_lists.toLocalIterator()):
        valid = compile_predicates(
            table, name, {pred for preds in batch for pred in preds}
        )
        flags = {pred: f"meets{i}" for i, pred in enumerate(valid)}
        filters = [
            any_of([F.col(flags[pred]) for pred in preds if pred in valid])
            for preds in batch
        ]
        flagged = table.select(
            *(valid[pred].alias(flag) for pred, flag in flags.items())
        )
        total, *covered = flagged.agg(F.count("*"), *map(F.count_if, filters)).first()
        invalid = [len(set(preds) - set(valid)) for preds in batch]
        columns = [
            pa.array(batch, pa.list_(pa.string())),
            [total] * len(batch),
            covered,
            invalid,
        ]
        counts = spark.createDataFrame(
            pa.table(columns, ["predicates", *_COUNT_COLUMNS])
        )
        counts.coalesce(1).write.mode("append").parquet(scratch_path)
    schema = ", ".join(
        ["predicates array<string>", *(f"{column} bigint" for column in _COUNT_COLUMNS)]
    )
    return spark.read.schema(schema).parquet(scratch_path)


def _batch_predicate_lists(predicate_lists: Iterable[Row]) -> Iterator[list[list[str]]]:
    batch, size = [], 0
    for (predicates,) in predicate_lists:
        if batch and size + len(predicates) > PREDICATES_PER_SCAN:
            yield batch
            batch, size = [], 0
        batch.append(predicates)
        size += len(predicates)
    if batch:
        yield batch
