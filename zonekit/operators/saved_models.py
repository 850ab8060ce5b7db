"""Create and load user-defined data models, in which each table selects rows from a source.

A model definition has a list of ``tables``. Each table filters its ``source`` by ``where``,
computes its ``columns``, and drops rows with a null in its ``key``. Rows with the same key are
sorted by ``order`` and then by the id of the originating raw row. The ``kind`` determines the
deduplication strategy. ``references`` look up the latest row of a deduplicated table by key,
optionally as of ``at``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import join_spread, union_all
from zonekit.lake import Lake
from zonekit.operators.sequences import Sequences, previous_non_null
from zonekit.sinks.spark_catalog import escape_name
from zonekit.storage import materialize

# Raw tables available as model sources, mapped to their row id columns.
RAW_ID_COLUMNS = {"fund_trades": "record_id", "crm_accounts": "change_id"}
# Rows to keep per key, by table kind. "changed" keeps the first row and each row that differs
# from the previous one.
DEDUP_STRATEGIES = {
    **dict.fromkeys(["dimension", "fact", "entity"], "last"),
    **dict.fromkeys(["hub", "link"], "first"),
    **dict.fromkeys(["history", "satellite"], "changed"),
}
# User-defined names can't start with an underscore, so this column can't collide with them.
# A resolved reference stores the source id of the matched row.
SOURCE_ID = "_source_id"


class InvalidModel(ValueError):
    """Raised when a model definition fails validation."""


class Reference(NamedTuple):
    table: str
    columns: list[str]
    at: str | None


class TableSpec(NamedTuple):
    name: str
    kind: str
    source: str
    where: str
    columns: dict[str, str]
    key: list[str]
    order: list[str]
    references: list[Reference]

    @property
    def needs(self) -> set[str]:
        """Names of the upstream model tables that must be loaded before this one."""
        referenced = {reference.table for reference in self.references} - {self.name}
        return ({self.source} | referenced) - set(RAW_ID_COLUMNS)

    def candidates(self, source_df: DataFrame) -> DataFrame:
        columns = [
            F.expr(f"({expr}\n)").alias(name) for name, expr in self.columns.items()
        ]
        df = source_df.alias(self.source).filter(self.where).select(*columns, SOURCE_ID)
        return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in self.key))

    def kept(self, source_df: DataFrame) -> DataFrame:
        df = self.candidates(source_df)
        order_cols = list(dict.fromkeys([*self.order, SOURCE_ID]))
        key_cols = list(dict.fromkeys(self.key))
        if agg_fn := {"last": F.max_by, "first": F.min_by}.get(
            DEDUP_STRATEGIES[self.kind]
        ):
            selected_row = agg_fn(F.struct(*df.columns), F.struct(*order_cols)).alias(
                "_row"
            )
            return df.groupBy(*key_cols).agg(selected_row).select("_row.*")
        state = F.struct(
            F.lit(0), *(name for name in self.columns if name not in order_cols)
        )
        lagged_df = Sequences(df, key_cols, order_cols).scan(
            df.distinct(), _before=previous_non_null(state)
        )
        return lagged_df.filter(~state.eqNullSafe(F.col("_before"))).drop("_before")


@dataclass(frozen=True)
class SavedModel:
    """A validated model, with tables grouped into stages that depend only on earlier stages."""

    name: str
    stages: Sequence[Sequence[TableSpec]]

    @classmethod
    def from_json(cls, name: str, body: str, lake: Lake) -> SavedModel:
        """Parse and validate a JSON model definition without modifying any table."""
        try:
            table_defs = _require_list_of(
                dict, _require_type(dict, json.loads(body)).get("tables")
            )
            specs = {spec.name: spec for spec in map(_table_spec, table_defs)}
            _require(
                0 < len(table_defs) == len(specs.keys() - RAW_ID_COLUMNS),
                "names must be unique",
            )
            dependencies = {spec.name: spec.needs for spec in specs.values()}
            _require(
                set().union(*dependencies.values()) <= set(specs),
                "it names an unknown table",
            )
            sorter = TopologicalSorter(dependencies)
            stages = []
            sorter.prepare()
            while ready := sorter.get_ready():
                stages.append([specs[table] for table in sorted(ready)])
                sorter.done(*ready)
            model = cls(name, stages)
            model._check_sql_and_types(lake)
        except (json.JSONDecodeError, CycleError, PySparkException) as error:
            raise InvalidModel(str(error).partition("\n")[0]) from error
        return model

    def deploy(self, lake: Lake) -> DataFrame:
        """Load and register all tables, and return row and resolved reference counts per table."""
        layer = f"model_{escape_name(self.name)}"
        dfs = _read_raw_tables(lake)
        metrics_dfs = []
        output_tables = {
            name: lake.table(f"{layer}/{escape_name(name)}") for name in self._specs
        }

        def load_table(stage_no: int, spec: TableSpec) -> DataFrame:
            deduped_df = spec.kept(dfs[spec.source])
            dfs[spec.name] = resolved_df = (
                materialize(deduped_df) if spec.references else deduped_df
            )
            refs = {
                f"_ref{i}_{ref.table}": ref for i, ref in enumerate(spec.references, 1)
            }
            for column, ref in refs.items():
                resolved_df = _resolve_reference(
                    resolved_df, ref, self._specs[ref.table], dfs[ref.table], column
                )
            loaded_df = output_tables[spec.name].replace(resolved_df).read()
            dfs[spec.name] = loaded_df.drop(*refs)
            return loaded_df.agg(
                F.lit(spec.name).alias("table_name"),
                F.lit(stage_no).alias("stage_no"),
                F.count("*").alias("row_count"),
                sum(map(F.count, refs), F.lit(0).cast("bigint")).alias(
                    "references_found"
                ),
            )

        for stage_no, specs in enumerate(self.stages, start=1):
            metrics_dfs += run_concurrently(
                lake.spark, *(partial(load_table, stage_no, spec) for spec in specs)
            )
        for name, table in output_tables.items():
            lake.database(layer).register(name, table)
        return union_all(metrics_dfs)

    @property
    def _specs(self) -> dict[str, TableSpec]:
        return {spec.name: spec for stage in self.stages for spec in stage}

    def _check_sql_and_types(self, lake: Lake) -> None:
        dfs, specs = _read_raw_tables(lake), self._specs
        for spec in specs.values():
            dfs[spec.name] = spec.candidates(dfs[spec.source])
            for ref in spec.references:
                _require(ref.table in specs, f"{ref.table} isn't a table of the model")
                dtypes, target_dtypes = dict(dfs[spec.name].dtypes), dict(
                    dfs[ref.table].dtypes
                )
                pairs = [(ref.columns, specs[ref.table].key)]
                pairs += [([ref.at], specs[ref.table].order[:1])] if ref.at else []
                types_match = all(
                    [*map(dtypes.get, left)] == [*map(target_dtypes.get, right)]
                    for left, right in pairs
                )
                _require(
                    types_match, f"a reference of {spec.name} doesn't fit {ref.table}"
                )


def _read_raw_tables(lake: Lake) -> dict[str, DataFrame]:
    return {
        name: lake.read(name).withColumn(SOURCE_ID, F.col(RAW_ID_COLUMNS[name]))
        for name in RAW_ID_COLUMNS
    }


def _resolve_reference(
    df: DataFrame,
    ref: Reference,
    target: TableSpec,
    target_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the source id of the matching row in ``target_df``, if any."""
    join_keys = [f"_key{i}" for i in range(len(target.key))]
    keyed_df = df.withColumns(dict(zip(join_keys, map(F.col, ref.columns))))
    group_cols = [
        F.col(column).alias(alias) for column, alias in zip(target.key, join_keys)
    ]
    latest_id = F.max_by(SOURCE_ID, F.struct(*target.order, SOURCE_ID))
    if ref.at is None:
        lookup_df = materialize(
            target_df.groupBy(*group_cols).agg(latest_id.alias(output_col))
        )
        return join_spread(keyed_df, lookup_df, join_keys, [SOURCE_ID], "left").drop(
            *join_keys
        )
    valid_from = F.col(target.order[0])
    versions = target_df.filter(valid_from.isNotNull()).groupBy(
        *group_cols, valid_from.alias("_at")
    )
    # Version rows have a null source id here, so they sort before referencing rows with the same
    # timestamp, which makes the as-of join inclusive.
    union_df = union_all(
        [
            keyed_df.withColumn("_at", F.col(ref.at)),
            versions.agg(latest_id.alias("_id")),
        ]
    )
    sequences = Sequences(union_df, join_keys, ["_at", SOURCE_ID])
    filled_df = sequences.scan(
        union_df, **{output_col: previous_non_null(F.col("_id"))}
    )
    return filled_df.filter("_id IS NULL").select(*df.columns, output_col)


def _table_spec(table: Mapping) -> TableSpec:
    def get_or_default(field: str, default: object) -> object:
        return default if table.get(field) is None else table[field]

    column_defs = _require_list_of(dict, table.get("columns"))
    columns = {
        _name(column.get("name")): _require_type(str, column.get("expression"))
        for column in column_defs
    }
    references = [
        Reference(
            _name(ref.get("table")),
            _require_list_of(str, ref.get("columns")),
            _require_type(str | None, ref.get("at")),
        )
        for ref in _require_list_of(dict, get_or_default("references", []))
    ]
    key_cols = _require_list_of(str, table.get("key"))
    order_cols = _require_list_of(str, get_or_default("order", []))
    required_cols = {
        *key_cols,
        *order_cols,
        *(name for ref in references for name in (*ref.columns, ref.at)),
    }
    name = _name(table.get("name"))
    kind = _require_type(str, table.get("kind"))
    _require(kind in DEDUP_STRATEGIES, f"{name} has the unknown kind {kind}")
    _require(
        key_cols and len(columns) == len(column_defs),
        f"{name} needs a key and unique column names",
    )
    _require(
        required_cols <= {None, *columns}, f"{name} names a column that it doesn't have"
    )
    source = _name(table.get("source"))
    where = _require_type(str, get_or_default("where", "true"))
    return TableSpec(
        name, kind, source, where, columns, key_cols, order_cols, references
    )


def _require(condition: object, message: str) -> None:
    if not condition:
        raise InvalidModel(message)


def _require_type[T](expected_type: type[T], value: object) -> T:
    _require(
        isinstance(value, expected_type), f"expected {expected_type}, not {value!r}"
    )
    return value


def _require_list_of[T](item_type: type[T], values: object) -> list[T]:
    return [_require_type(item_type, value) for value in _require_type(list, values)]


def _name(value: object) -> str:
    _require(
        re.fullmatch("[a-z][a-z0-9_]*", _require_type(str, value)),
        f"{value!r} isn't a valid name",
    )
    return value
