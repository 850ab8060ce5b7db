"""Map JSON records with mixed-type fields to a fixed relational schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonekit.frames import computed_once, join_spread, single_row_df
from zonekit.functions import json_outline, json_text
from zonekit.functions.columns import applied, first_match, let, quoted
from zonekit.functions.values import TypedValue, storage_type, type_bit, type_names
from zonekit.sources.records import cell_value, cells, extract_values
from zonekit.storage import materialize

_DECIMAL_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"


def target_type_name(data_type: str) -> str:
    """Return the type name used in replica column names."""
    return "long" if data_type == "bigint" else data_type


class FieldMapping(NamedTuple):
    """Maps a JSON member or nested member path to a target column name and type."""

    source: str | tuple[str, ...]
    target: str
    data_type: str


def safe_cast(value: TypedValue, data_type: str) -> Column:
    """Cast a value to the target type if the conversion is unambiguous, otherwise return null."""
    text = value.only("string")
    conversions = {
        "string": value.only("bigint"),
        "double": F.when(
            (value.type == "bigint") | text.rlike(_DECIMAL_PATTERN), value.text
        ),
        "boolean": F.when(F.lower(text).isin("true", "false"), text),
    }
    converted = conversions.get(data_type, F.lit(None)).cast(storage_type(data_type))
    return F.coalesce(value.only(data_type), converted)


def map_fields(records: DataFrame, mappings: Sequence[FieldMapping]) -> DataFrame:
    """Add the target columns to JSON records. Uncastable values become null instead of failing."""
    extracted_df, values = extract_values(
        records, [field.source for field in mappings], TypedValue.of_json
    )
    return extracted_df.withColumns(
        {
            field.target: safe_cast(values[field.source], field.data_type)
            for field in mappings
        }
    )


class SplitColumn(NamedTuple):
    """The column for a (member, type) pair. ``stored_name`` differs from ``name`` on a collision."""

    member: str
    data_type: str
    name: str
    stored_name: str


@dataclass(frozen=True)
class ColumnLayout:
    """The allowed types of each JSON member, with one column per (member, type) pair.

    A single-type member keeps its name, a mixed-type member is split into ``<name>_<type>``
    columns, and an all-null member gets no column.
    """

    types: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, member_types: DataFrame) -> ColumnLayout:
        """Build a layout from :func:`infer_member_types` output. Only schema metadata is collected."""
        return cls(dict(sorted(member_types.toLocalIterator())))

    def columns(self, keep: Sequence[str]) -> list[SplitColumn]:
        """Return the columns in order, with stored names that are unique ignoring case."""
        names = {
            (member, data_type): (
                f"{member}_{target_type_name(data_type)}" if len(types) > 1 else member
            )
            for member, types in self.types.items()
            for data_type in types
        }
        used_names = {"", "reason", *(name.lower() for name in keep)}
        stored_names = {}
        for pair in sorted(names, key=lambda pair: names[pair] != pair[0]):
            candidates = (
                f"{names[pair]}_{n}" if n > 1 else names[pair] for n in count(1)
            )
            stored_names[pair] = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(stored_names[pair].lower())
        return [
            SplitColumn(*pair, name, stored_names[pair]) for pair, name in names.items()
        ]

    def name_clashes(self, spark: SparkSession, keep: Sequence[str]) -> DataFrame:
        """Return the columns that were renamed to avoid a name collision."""
        collisions = [
            column for column in self.columns(keep) if column.stored_name != column.name
        ]
        fields = ", ".join(f"{name} string" for name in SplitColumn._fields)
        entries = F.array(*(F.struct(*map(F.lit, column)) for column in collisions))
        return single_row_df(spark).select(
            F.inline(entries.cast(f"array<struct<{fields}>>"))
        )

    def split(self, records: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` and layout columns, placing each value only in the column for its type.

        ``reason`` is set for malformed records and for records with a value that fits no column.
        """
        extracted_df, values = extract_values(records, self.types, TypedValue.of_json)
        unmapped_reasons = [
            F.when(~value.type.isin("", *self.types[member]), f"no_column:{member}")
            for member, value in values.items()
        ]
        reasons = F.concat_ws(
            ",", F.when(F.col("record").isNull(), "malformed"), *unmapped_reasons
        )
        return extracted_df.select(
            *keep,
            *(
                values[column.member].only(column.data_type).alias(column.stored_name)
                for column in self.columns(keep)
            ),
            F.nullif(reasons, F.lit("")).alias("reason"),
        )


def infer_member_types(records: DataFrame) -> DataFrame:
    """Return one row per member with its observed ``types``, omitting all-null members."""
    types = type_names(F.bit_or(type_bit(F.col("value_type")))).alias("types")
    member_types = cells(records, TypedValue.of_json).groupBy("column_name").agg(types)
    return member_types.filter(F.size("types") > 0)


def resolve_cells(
    records: DataFrame, member_types: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per value, with its target column name and the value in ``<type>_value``."""
    value, member = cell_value(), F.col("column_name")
    type_suffix = F.replace(
        value.type, F.lit("bigint"), F.lit(target_type_name("bigint"))
    )
    name = F.when(F.size("types") > 1, F.concat_ws("_", member, type_suffix)).otherwise(
        member
    )
    scalar_values = [
        value.only(data_type).alias(f"{target_type_name(data_type)}_value")
        for data_type in ("bigint", "double", "string", "boolean")
    ]
    json_value = F.when(value.type.isin("struct", "array"), value.text).alias(
        "json_value"
    )
    non_null_cells = cells(records, TypedValue.of_json).dropna(subset="value_type")
    return join_spread(non_null_cells, member_types, ["column_name"], keep).select(
        *keep,
        member.alias("field_name"),
        name.alias("column_name"),
        *scalar_values,
        json_value,
    )


def schema_drift(
    records: DataFrame, arrival_col: str, is_baseline: Column
) -> DataFrame:
    """Report schema drift per member and type against the baseline records that froze the layout."""
    baseline_count = F.col("frozen_lines")
    is_known_member = F.max(baseline_count).over(Window.partitionBy("field_name")) > 0
    drift = first_match(
        [(baseline_count > 0, "none"), (is_known_member, "new_type")], "new_field"
    )
    return (
        cells(records, TypedValue.of_json)
        .groupBy(
            F.col("column_name").alias("field_name"),
            F.col("value_type").alias("data_type"),
        )
        .agg(
            F.count_if(is_baseline).alias("frozen_lines"),
            F.count_if(~is_baseline).alias("later_lines"),
            F.min(arrival_col).alias(f"first_{arrival_col}"),
        )
        .dropna(subset="data_type")
        .withColumn("drift", drift)
    )


def drop_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns and struct fields that are null in every row, except for the ``keep`` columns.

    An empty DataFrame is left unchanged, as is a struct that would lose all its fields.
    """
    candidates = StructType([column for column in df.schema if column.name not in keep])
    paths = list(_field_paths(candidates))
    row_count, *counts = df.agg(F.count("*"), *map(F.count, paths)).first()
    null_paths = {
        path
        for path, non_null_count in zip(paths, counts)
        if row_count and not non_null_count
    }

    def prune_fields(schema: StructType, prefix: str) -> list[Column]:
        columns = []
        for field in schema:
            path = prefix + quoted(field.name)
            is_struct = isinstance(field.dataType, StructType)
            if is_struct and (children := prune_fields(field.dataType, f"{path}.")):
                columns.append(
                    F.when(F.col(path).isNotNull(), F.struct(*children)).alias(
                        field.name
                    )
                )
            elif path not in null_paths:
                columns.append(F.col(path).alias(field.name))
        return columns

    return df.select(*prune_fields(df.schema, ""))


def _field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield (path := prefix + quoted(field.name))
        if isinstance(field.dataType, StructType):
            yield from _field_paths(field.dataType, f"{path}.")


def drop_null_members(lines: DataFrame) -> DataFrame:
    """Drop members, at any depth, that are null in every line. Lines must be well-formed JSON.

    Adds each line's ``kept`` and ``dropped`` paths and its pruned ``record_json``. Lines that
    differ only in their values share a shape, and each distinct shape is parsed only once.
    """
    lines_with_shape = materialize(
        lines.withColumn("_shape", json_text.shape(F.col("line")))
    )
    pruned_shapes = materialize(
        _prune_shapes(lines_with_shape.select("_shape").distinct())
    )
    line = F.col("line")
    dropped = F.coalesce("dropped", F.array())
    pruned_json = json_text.fill_placeholders(F.col("_stretches"), line)
    return join_spread(
        lines_with_shape, pruned_shapes, ["_shape"], lines.columns, "left"
    ).select(
        *lines.columns,
        "kept",
        dropped.alias("dropped"),
        F.when(F.size(dropped) > 0, pruned_json).otherwise(line).alias("record_json"),
    )


def _prune_shapes(shapes: DataFrame) -> DataFrame:
    """Return each shape's ``kept`` and ``dropped`` paths, and its pruned template if any are dropped."""
    tokenized_df = computed_once(
        shapes, _pieces=applied(json_outline.outline, "_shape")
    )
    parsed_df = materialize(
        computed_once(tokenized_df, _members=applied(_nested_members, "_pieces"))
    )
    null_members = F.filter("_members", lambda member: member["start"] == "null")
    non_null_df = parsed_df.select(F.inline("_members")).filter(
        F.col("start") != "null"
    )
    null_paths_df = computed_once(
        parsed_df, _empty=F.array_distinct(null_members["path"])
    )
    # Shapes with the same null members share one lookup row, which keeps the lookup small.
    drop_lookup = (
        null_paths_df.select("_empty")
        .distinct()
        .select("_empty", F.explode("_empty").alias("path"))
        .join(non_null_df.select("path").distinct(), "path", "left_anti")
        .groupBy("_empty")
        .agg(F.collect_list("path").alias("dropped"))
    )
    dropped = F.coalesce("dropped", F.array())
    members_to_drop = F.filter(
        null_members, lambda member: F.array_contains(dropped, member["path"])
    )
    pruned_shape = let(
        members_to_drop,
        lambda members: json_outline.drop_fields(F.col("_pieces"), members),
    )
    return join_spread(
        null_paths_df, materialize(drop_lookup), ["_empty"], ["_shape"], "left"
    ).select(
        "_shape",
        F.array_except("_members.path", dropped).alias("kept"),
        "dropped",
        F.when(
            F.size(dropped) > 0, json_text.split_on_placeholders(pruned_shape)
        ).alias("_stretches"),
    )


def _nested_members(pieces: Column) -> Column:
    return json_outline.fields(pieces, enter_arrays=False)
