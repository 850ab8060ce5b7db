"""Validate files and records against a schema, without type coercion, and report every error."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import with_column_steps
from zonekit.functions.columns import built_once, to_comma_separated, first_match, let
from zonekit.functions.values import NUMBER_TYPES, TypedValue
from zonekit.operators.scanning import fitted_values
from zonekit.sources.objects import partition_names
from zonekit.sources.records import parse_line, extract_values, read_files


class FieldSpec(NamedTuple):
    """The allowed types of a JSON field, and whether a value is required."""

    types: Sequence[str]
    required: bool = False

    @property
    def column_type(self) -> str:
        """The common supertype of the field's allowed types."""
        if len(self.types) == 1:
            return self.types[0]
        return "double" if set(self.types) == set(NUMBER_TYPES) else "string"


def check_records(records: DataFrame, schema: Mapping[str, FieldSpec]) -> DataFrame:
    """Add a typed column per schema field, and a ``reason`` listing all validation errors."""
    extracted, values = extract_values(records, schema, TypedValue.of_json)
    errors = []
    for name, field in schema.items():
        actual_type = values[name].type
        error = F.when(~actual_type.isin(*field.types), f"type:{name}")
        errors.append(
            error.when(actual_type.isNull(), f"missing:{name}")
            if field.required
            else error
        )
    unknown_fields = F.array_except("record.names", F.lit(list(schema)))
    unknown_field_errors = F.transform(
        unknown_fields, lambda name: F.concat(F.lit("unknown:"), name)
    )
    error_summary = F.nullif(
        to_comma_separated(F.concat(F.array(*errors), unknown_field_errors)), F.lit("")
    )
    return extracted.withColumns(
        {
            **{
                name: values[name].fitting(field.column_type)
                for name, field in schema.items()
            },
            "reason": F.when(F.col("record").isNull(), "malformed").otherwise(
                error_summary
            ),
        }
    )


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file against the ``data_columns`` and ``partition_keys`` on its row.

    Adds record counts, ``unknown_columns``, ``status`` and ``faults`` (each invalid record with
    its number and reason). Each file is validated within a single row, so there is no shuffle.
    """
    return with_column_steps(read_files(files), _validation_steps()).drop("lines")


def _validate_record(record: Column) -> Column:
    """Return a record's error reason, if any, and its columns that aren't in the table schema."""
    reasons = [
        (record.isNull(), "broken"),
        (F.array_max(fitted_values(record)["misfits"]), "mistyped"),
    ]
    unknown_columns = F.coalesce(
        F.array_except(record["names"], "data_columns.name"), F.array()
    )
    return F.struct(
        first_match(reasons).alias("reason"), unknown_columns.alias("unknown")
    )


def _error_struct(reason: Column, at: Column) -> Column:
    record_no = (at + 1).alias("record_no")
    line = F.get("lines", at).alias("line")
    return F.when(reason.isNotNull(), F.struct(record_no, reason.alias("reason"), line))


@built_once
def _validation_steps() -> list[dict[str, Column]]:
    def count_errors(error_type: str) -> Column:
        return F.size(
            F.filter("faults.reason", lambda reason: reason == error_type)
        ).cast("bigint")

    header_differs = F.col("column_names") != F.col("data_columns.name")
    status_rules = [
        (F.col("file_format") == "unreadable", "unreadable"),
        (F.size("lines") == 0, "empty"),
        (partition_names() != F.col("partition_keys"), "wrong_partitions"),
        ((F.size("unknown_columns") > 0) | header_differs, "schema_drift"),
        (F.size("faults") > 0, "bad_records"),
    ]
    return [
        {
            "_findings": F.transform(
                "lines", lambda line: let(parse_line(line), _validate_record)
            )
        },
        {
            "faults": F.array_compact(F.transform("_findings.reason", _error_struct)),
            "unknown_columns": F.array_distinct(F.flatten("_findings.unknown")),
        },
        {
            "records": F.size("lines").cast("bigint"),
            "broken_records": count_errors("broken"),
            "mistyped_records": count_errors("mistyped"),
            "status": first_match(status_rules, "valid"),
        },
    ]
