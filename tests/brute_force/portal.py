"""Reference implementations of the jobs that process the portal's JSON Lines logs."""

import json
import re
from collections import Counter
from datetime import datetime

from tests.brute_force import files as lake
from tests.brute_force.files import NULL, NUMBERS


def _parse_log_lines(data_dir):
    return [
        (row, lake.parse_json_record(row["line"]))
        for row in lake.table(data_dir, "portal_logs")
    ]


def _valid_records(data_dir):
    return [
        (row, record)
        for row, record in _parse_log_lines(data_dir)
        if record is not None
    ]


def _value_if_type(value: tuple, *types: str) -> object:
    if value[0] not in types:
        return None
    return {"bigint": int, "double": float, "boolean": json.loads}.get(value[0], str)(
        value[1]
    )


def apply_mapping(data_dir):
    def cast_to_string(value):
        return (
            str(_value_if_type(value, value[0]))
            if value[0] in ("string", "bigint")
            else None
        )

    for row, record in _valid_records(data_dir):
        device = lake.parse_json_record(
            _value_if_type(record.get("device", NULL), "struct") or "{}"
        )
        event_id, visitor, action, amount, ok = (
            record.get(name, NULL)
            for name in ("id", "visitor", "action", "amount", "ok")
        )
        is_numeric_string = amount[0] == "string" and re.fullmatch(
            r" *-?[0-9]+(\.[0-9]+)? *", amount[1]
        )
        yield (
            row["line_id"],
            _value_if_type(event_id, "bigint"),
            cast_to_string(visitor),
            cast_to_string(action),
            float(amount[1]) if amount[0] in NUMBERS or is_numeric_string else None,
            {"true": True, "false": False}.get((ok[1] or "").lower()),
            cast_to_string(device.get("os", NULL)),
            _value_if_type(device.get("build", NULL), "bigint"),
            row["dt"],
        )


def resolve_choice(data_dir):
    cells = [
        (row["line_id"], name, value)
        for row, record in _valid_records(data_dir)
        for name, value in record.items()
        if value != NULL
    ]
    type_counts = Counter(
        name for name, _ in {(name, value[0]) for _, name, value in cells}
    )
    type_groups = [["bigint"], ["double"], ["string"], ["boolean"], ["struct", "array"]]
    for line_id, name, value in cells:
        column = (
            f"{name}_{value[0].replace('bigint', 'long')}"
            if type_counts[name] > 1
            else name
        )
        yield line_id, name, column, *(
            _value_if_type(value, *types) for types in type_groups
        )


def without_null_fields(data_dir):
    """Drop all-null fields. Unlike the job, yield parsed records, as JSON formatting may vary."""

    def walk_fields(record, prefix=""):
        for name, value in record.items():
            yield prefix + name, value
            if isinstance(value, dict):
                yield from walk_fields(value, f"{prefix}{name}.")

    def prune_null_fields(value, prefix=""):
        if not isinstance(value, dict):
            return value
        retained_names = (name for name in value if prefix + name in populated_paths)
        return {
            name: prune_null_fields(value[name], f"{prefix}{name}.")
            for name in retained_names
        }

    records = {
        row["line_id"]: json.loads(row["line"]) for row, _ in _valid_records(data_dir)
    }
    populated_paths = {
        path
        for row in records.values()
        for path, value in walk_fields(row)
        if value is not None
    }
    for line_id, record in records.items():
        paths = set(dict(walk_fields(record)))
        retained_paths = sorted(paths & populated_paths)
        dropped_paths = sorted(paths - populated_paths)
        yield line_id, ",".join(retained_paths), ",".join(
            dropped_paths
        ), prune_null_fields(record)


def replica_schema_drift(data_dir):
    arrival_times = lake.group_by_key(
        ((name, dtype), row["landed_at"])
        for row, record in _valid_records(data_dir)
        for name, (dtype, _) in record.items()
        if dtype
    )
    baseline_counts = {
        typed_field: sum(landed_at < datetime(2024, 3, 1) for landed_at in times)
        for typed_field, times in arrival_times.items()
    }
    baseline_fields = {name for (name, _), count in baseline_counts.items() if count}
    for typed_field, times in arrival_times.items():
        drift = (
            "none"
            if baseline_counts[typed_field]
            else "new_type" if typed_field[0] in baseline_fields else "new_field"
        )
        yield *typed_field, baseline_counts[typed_field], len(times) - baseline_counts[
            typed_field
        ], min(times), drift


def replicate_incremental(data_dir):
    schema = {
        "id": ["bigint"],
        "visitor": ["bigint", "string"],
        "action": ["string"],
        "amount": ["bigint", "double", "string"],
        "ok": ["boolean", "string"],
        "coupon": [],
        "device": ["struct", "string"],
        "tags": ["array", "string"],
    }
    for row, record in _valid_records(data_dir):
        values = [(record.get(name, NULL), types) for name, types in schema.items()]
        if all(value[0] in (None, *types) for value, types in values):
            cells = [
                _value_if_type(value, dtype)
                for value, types in values
                for dtype in types
            ]
            yield row["line_id"], row["dt"], *cells


def validate_records(data_dir):
    schema = {
        "id": ["bigint"],
        "visitor": ["bigint", "string"],
        "action": ["string"],
        "amount": ["bigint", "double", None],
        "ok": ["boolean", None],
        "coupon": ["string", None],
        "device": ["struct", None],
        "tags": ["array", None],
    }
    for row, record in _parse_log_lines(data_dir):
        errors = ["malformed"]
        if record is not None:
            observed_types = {name: record.get(name, NULL)[0] for name in schema}
            errors = [f"unknown:{name}" for name in record if name not in schema] + [
                f"{'type' if dtype else 'missing'}:{name}"
                for name, dtype in observed_types.items()
                if dtype not in schema[name]
            ]
        yield row["line_id"], not errors, ",".join(sorted(errors))


def stream_profile_partitions(data_dir):
    records_by_day = lake.group_by_key(
        (row["dt"], record) for row, record in _valid_records(data_dir)
    )
    for day, records in records_by_day.items():
        for name in {name for record in records for name in record}:
            values = [record.get(name, NULL) for record in records]
            numbers = [float(text) for dtype, text in values if dtype in NUMBERS]
            counts = len(records), values.count(NULL), len(numbers)
            yield day, name, *counts, *lake.min_max(numbers), lake.mean(numbers)
