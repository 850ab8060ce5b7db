"""Create and load the tables of a data model from its JSON definition.

A definition has a ``name`` and ``tables`` keyed by name, in any order. Each table has a ``kind``,
kind-specific settings (the parameters of its builder below) and optional ``tests``. A ``source`` is
another table in the model or an input table in the lake. See ``zonekit/plans/models`` for examples.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import latest, union_all
from zonekit.lake import Lake
from zonekit.operators import dimensional, integrity, vault
from zonekit.operators.normalized import Entity, count_attribute_values
from zonekit.sinks.tables import Table
from zonekit.sources.schemas import SCHEMAS

TableReader = Callable[[str], DataFrame]


def _build_staging(
    table: Table,
    read: TableReader,
    source: str,
    columns: Sequence[str] = ("*",),
    where: str = "true",
    key: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Filter and project the source with SQL. If ``key`` is set, keep the latest row per key."""
    df = read(source).filter(where).selectExpr(*columns)
    table.replace(latest(df, key, order) if key else df)


def _build_date_dimension(
    table: Table, read: TableReader, source: str, time: str
) -> None:
    table.replace(dimensional.date_dimension(read(source), time))


def _build_dimension(
    table: Table,
    read: TableReader,
    source: str,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
    surrogate: str,
) -> None:
    table.replace(
        dimensional.build_current_dimension(
            read(source), key, attributes, order, surrogate
        )
    )


def _build_history_dimension(
    table: Table,
    read: TableReader,
    source: str,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
    deleted: str,
    surrogate: str,
) -> None:
    df = dimensional.history_dimension(
        read(source), key, attributes, order, deleted, surrogate
    )
    table.replace(dimensional.with_unknown_member(df, surrogate))


def _build_fact(
    table: Table,
    read: TableReader,
    source: str,
    columns: Sequence[str],
    dimensions: Sequence[Mapping],
) -> None:
    """Build a fact table, resolving dimensions by ``key``, ``time`` (date) or both (SCD Type 2)."""
    df = read(source)
    for dimension in dimensions:
        key = dimension.get("key")
        time = dimension.get("time")
        surrogate = dimension["surrogate"]
        if key and time:
            versions = read(dimension["source"])
            df = dimensional.with_version_key(df, versions, key, time, surrogate)
        else:
            key_expr = (
                dimensional.member_surrogate_key(key)
                if key
                else dimensional.date_key(time)
            )
            df = df.withColumn(surrogate, key_expr)
    table.replace(
        df.select(*(dimension["surrogate"] for dimension in dimensions), *columns)
    )


def _entity(
    table: Table, read: TableReader, source: str, key: str, attributes: Sequence[str]
) -> None:
    entity = Entity(key, key, tuple(attributes))
    table.replace(entity.table(count_attribute_values(read(source), [entity])[entity]))


def _build_hub(
    table: Table, read: TableReader, hub: str, sources: Sequence[Mapping]
) -> None:
    keys = [
        vault.KeySource(spec["source"], read(spec["source"]), spec["keys"])
        for spec in sources
    ]
    vault.load_hub(table, hub, keys)


def _build_link(
    table: Table, read: TableReader, source: str, ends: Sequence[Mapping]
) -> None:
    vault.load_link(table, read(source), [vault.HubReference(**spec) for spec in ends])


def _satellite(
    table: Table,
    read: TableReader,
    source: str,
    hub: str,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
) -> None:
    vault.Satellite(hub, key, attributes, order).load(table, read(source))


BUILDERS = {
    "staging": _build_staging,
    "date_dimension": _build_date_dimension,
    "dimension": _build_dimension,
    "history_dimension": _build_history_dimension,
    "fact": _build_fact,
    "entity": _entity,
    "hub": _build_hub,
    "link": _build_link,
    "satellite": _satellite,
}


def _build_test(read: TableReader, test_spec: Mapping) -> integrity.Test:
    match test_spec:
        case {"not_null": str(column)}:
            return integrity.not_null(column)
        case {"unique": list(columns)}:
            return integrity.unique(*columns)
        case {"accepted": list(values), "column": str(column)}:
            return integrity.accepted_values(F.col(column), values)
        case {"source": str(parent), "column": str(column)}:
            return integrity.relationship(column, read(parent), test_spec.get("key"))
    raise ValueError(f"unknown test: {test_spec}")


def _find_source_tables(settings: object) -> Iterator[str]:
    """Recursively yield every table referenced as a ``source`` in the settings."""
    if isinstance(settings, Mapping):
        if "source" in settings:
            yield settings["source"]
        settings = list(settings.values())
    if isinstance(settings, list):
        for item in settings:
            yield from _find_source_tables(item)


@dataclass(frozen=True)
class Model:
    """A data model and its table definitions. ``name`` is also its folder and database name."""

    name: str
    tables: Mapping[str, Mapping]

    @classmethod
    def from_json(cls, definition: str) -> Model:
        """Parse a JSON definition, rejecting an invalid one before any table is modified."""
        model = cls(**json.loads(definition))
        for name, table in model.tables.items():
            if not re.fullmatch(r"\w+/\w+", f"{model.name}/{name}", re.ASCII):
                raise ValueError(
                    f"{model.name}/{name}: use letters, digits and underscores"
                )
            if table.get("kind") not in BUILDERS:
                raise ValueError(
                    f"{name}: the kind must be one of {', '.join(BUILDERS)}"
                )
            if unknown := set(_find_source_tables(table)) - {*model.tables, *SCHEMAS}:
                raise ValueError(f"{name}: unknown sources {sorted(unknown)}")
            try:
                signature(BUILDERS[table["kind"]]).bind(
                    None, None, **model._settings(name)
                )
            except TypeError as error:
                raise ValueError(f"{name}: {error}") from error
        model.stages()
        return model

    def stages(self) -> list[list[str]]:
        """Topologically sort the tables into stages that depend only on earlier stages."""
        dependencies = {
            name: set(_find_source_tables(table)) & set(self.tables)
            for name, table in self.tables.items()
        }
        sorter = TopologicalSorter(dependencies)
        stages = []
        sorter.prepare()
        while ready := sorter.get_ready():
            stages.append(sorted(ready))
            sorter.done(*ready)
        return stages

    def deploy(self, lake: Lake) -> DataFrame:
        """Load and test all tables before registering any. Return one report row per table."""
        targets = {name: lake.table(f"{self.name}/{name}") for name in self.tables}

        def read(name: str) -> DataFrame:
            return targets[name].read() if name in targets else lake.read(name)

        def build(stage_no: int, name: str) -> DataFrame:
            kind = self.tables[name]["kind"]
            sources = sorted(set(_find_source_tables(self.tables[name])))
            BUILDERS[kind](targets[name], read, **self._settings(name))
            return read(name).agg(
                F.lit(self.name).alias("model"),
                F.lit(name).alias("table_name"),
                F.lit(kind).alias("kind"),
                F.lit(stage_no).alias("stage_no"),
                F.lit(",".join(sources)).alias("depends_on"),
                F.count("*").alias("row_count"),
            )

        report = []
        for stage_no, names in enumerate(self.stages(), start=1):
            report += run_concurrently(
                lake.spark, *(partial(build, stage_no, name) for name in names)
            )
        checks = [
            (
                read(name),
                {
                    f"{name} {json.dumps(test)}": _build_test(read, test)
                    for test in table["tests"]
                },
            )
            for name, table in self.tables.items()
            if table.get("tests")
        ]
        if checks:
            integrity.enforce_tests(*checks)
        database = lake.database(self.name)
        for name, table in targets.items():
            database.register(name, table)
        return union_all(report)

    def _settings(self, name: str) -> dict:
        return {
            key: value
            for key, value in self.tables[name].items()
            if key not in ("kind", "tests")
        }
