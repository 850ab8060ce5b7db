"""Reference implementations of the jobs that process records from raw files."""

import json
import re
from collections import Counter

from tests.brute_force import files as lake
from tests.brute_force.files import NULL, NUMBERS

PATTERNS = {
    "email": r"[^@ ]+@[^@ ]+\.[A-Za-z]{2,}",
    "phone": r"(\+[0-9]{1,3}[ -])?\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}",
    "ip_address": r"([0-9]{1,3}\.){3}[0-9]{1,3}",
    "url": r"https?://[^ ]+",
}


def _widest_type(types) -> str:
    types = set(types) - {None}
    return (
        types.pop()
        if len(types) == 1
        else "double" if types == set(NUMBERS) else "string"
    )


def _is_type_compatible(value: tuple, column_type: str) -> bool:
    can_widen = (value[0], column_type) == NUMBERS
    return value[0] in (None, column_type) or column_type == "string" or can_widen


def _values_by_column(files) -> dict:
    return lake.group_by_key(
        ((file.location, name), value)
        for file in files
        for _, record in file.sound
        for name, value in record.items()
    )


def _as_number(value: tuple) -> float | None:
    return float(value[1]) if value[0] in NUMBERS else None


def _tables(data_dir: str, formats=("csv", "json")):
    files_by_location = lake.group_by_key(
        (file.location, file) for file in lake.record_files(data_dir)
    )
    for table in lake.table(data_dir, "catalog_tables"):
        columns = {}
        for column in table["data_columns"]:
            if column and column["name"] is not None:
                columns.setdefault(column["name"], column["type"] or "string")
        partition_keys = list(
            dict.fromkeys(key for key in table["partition_keys"] if key is not None)
        )
        if not formats or table["file_format"] in formats:
            yield table, columns, partition_keys, files_by_location.get(
                table["location"], []
            )


def detect_file_formats(data_dir):
    delimiter_names = {",": "comma", "|": "pipe", "\t": "tab", ";": "semicolon"}
    for file in lake.data_files(data_dir):
        parsed = file.parsed
        columns = parsed.names and ",".join(parsed.names)
        dialect = delimiter_names.get(parsed.delimiter), parsed.has_header, columns
        yield *file.id, parsed.file_format, *dialect, len(parsed.records)


def crawl_datasets(data_dir):
    files = lake.record_files(data_dir)
    file_counts = Counter(
        column for file in files for column in _values_by_column([file])
    )
    for (location, name), values in _values_by_column(files).items():
        yield location, False, name, _widest_type(
            dtype for dtype, _ in values
        ), file_counts[location, name]
    partition_key_counts = Counter(
        (file.location, name) for file in files for name in set(file.partition_names)
    )
    for (location, name), count in partition_key_counts.items():
        yield location, True, name, "string", count


def infer_nested_schemas(data_dir):
    def walk(location, path, value):
        yield (location, path), lake.json_type(value)
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(location, f"{path}.{name}", child)
        if isinstance(value, list):
            for child in value:
                yield from walk(location, f"{path}[]", child)

    types_by_field = lake.group_by_key(
        typed_field
        for column, values in _values_by_column(
            lake.data_files(data_dir, "json")
        ).items()
        for dtype, text in values
        for typed_field in walk(
            *column, text if dtype in (None, "string") else json.loads(text)
        )
    )
    for field, types in types_by_field.items():
        distinct_types = sorted(set(types) - {None})
        null_count = types.count(None)
        yield *field, len(types) - null_count, null_count, ",".join(
            distinct_types
        ), len(distinct_types) > 1


def sync_table_schemas(data_dir):
    for table, columns, _, files in _tables(data_dir):
        observed_types = {
            name: [dtype for dtype, _ in values]
            for (_, name), values in _values_by_column(files).items()
        }
        for name in columns | observed_types:
            old_type = columns.get(name)
            new_type = _widest_type([old_type, *observed_types.get(name, [])])
            change = (
                "added"
                if old_type is None
                else "kept" if old_type == new_type else "widened"
            )
            yield table["table_id"], name, old_type, new_type, change


def scan_catalog_tables(data_dir):
    partitions = lake.table(data_dir, "catalog_partitions")
    registered = {(row["table_id"], *row["partition_values"]) for row in partitions}
    for table, columns, partition_keys, files in _tables(data_dir):
        for file in files:
            if (
                partition_keys
                and (table["table_id"], *file.partition_values) not in registered
            ):
                continue
            for record_number, record in file.sound:
                values = [
                    (record.get(name, NULL), dtype) for name, dtype in columns.items()
                ]
                texts = [
                    value[1] if _is_type_compatible(value, dtype) else None
                    for value, dtype in values
                ]
                partition_path = (
                    "/".join(file.partition_values) if partition_keys else ""
                )
                yield table[
                    "table_id"
                ], file.object_key, record_number, texts, partition_path


def validate_files(data_dir):
    for table, columns, partition_keys, files in _tables(data_dir, formats=None):
        for file in files:
            parsed, records = file.parsed, [record for _, record in file.sound]
            malformed_count = len(parsed.records) - len(records)
            type_mismatch_count = sum(
                not all(
                    _is_type_compatible(record.get(name, NULL), dtype)
                    for name, dtype in columns.items()
                )
                for record in records
            )
            unknown_columns = sorted(
                {name for record in records for name in record} - set(columns)
            )
            status_conditions = {
                "unreadable": parsed.file_format == "unreadable",
                "empty": not parsed.records,
                "wrong_partitions": file.partition_names != partition_keys,
                "schema_drift": unknown_columns
                or parsed.names not in (None, list(columns)),
                "bad_records": malformed_count or type_mismatch_count,
                "valid": True,
            }
            status = next(
                name for name, applies in status_conditions.items() if applies
            )
            counts = len(parsed.records), malformed_count, type_mismatch_count
            yield table["table_id"], file.object_key, *counts, ",".join(
                unknown_columns
            ), status


def replicate_tenant_tables(data_dir):
    targets = {}
    for row in lake.table(data_dir, "bucket_configs"):
        try:
            config = json.loads(row["body"])
            target_names = (
                config["repl_db_info"]["db_name"],
                config["repl_db_info"]["db_schema"],
            )
            if config["replicate"] is True and all(
                isinstance(name, str) for name in target_names
            ):
                targets[row["bucket"]] = target_names
        except (ValueError, KeyError, TypeError):
            continue
    for table, columns, partition_keys, files in _tables(data_dir):
        if not (target := targets.get(table["location"].split("/")[2])):
            continue
        records = [record for file in files for _, record in file.sound]
        cells = [
            (name, record.get(name, NULL)) for record in records for name in columns
        ]
        compatible_cells = [
            (name, value)
            for name, value in cells
            if _is_type_compatible(value, columns[name])
        ]
        populated_columns = {name for name, value in compatible_cells if value != NULL}
        column_definitions = [
            f"{name}:{'long' if dtype == 'bigint' else dtype}"
            for name, dtype in columns.items()
            if name in populated_columns or not records
        ]
        yield (
            table["table_id"],
            target[0],
            f"{target[1]}.{table['table_name']}",
            len(files),
            len(records),
            sum(file.parsed.records.count(None) for file in files),
            len(cells) - len(compatible_cells),
            ",".join(column_definitions + [f"{key}:string" for key in partition_keys]),
        )


def profile_lake_columns(data_dir):
    return compute_column_profiles(lake.record_files(data_dir))


def compute_column_profiles(files):
    row_counts = Counter(file.location for file in files for _ in file.sound)
    for (location, name), values in _values_by_column(files).items():
        texts = [text for dtype, text in values if dtype]
        counts = (
            row_counts[location],
            row_counts[location] - len(texts),
            len(set(texts)),
        )
        average = lake.mean([float(text) for dtype, text in values if dtype in NUMBERS])
        yield location, name, *counts, *lake.min_max(texts), *lake.min_max(
            list(map(len, texts))
        ), average


def classify_lake_columns(data_dir):
    return classes(lake.record_files(data_dir))


def classes(files):
    sensitivity_levels = {
        "ip_address": "Confidential",
        "url": "Public",
        "none": "Internal",
    }
    for column, values in _values_by_column(files).items():
        texts = [text for _, text in values if text]
        match_counts = {
            label: sum(bool(re.fullmatch(pattern, text)) for text in texts)
            for label, pattern in PATTERNS.items()
        }
        best_label = max(match_counts, key=match_counts.get)
        label = (
            best_label
            if match_counts[best_label]
            and 5 * match_counts[best_label] >= 4 * len(texts)
            else "none"
        )
        yield *column, len(texts), match_counts[
            best_label
        ], label, sensitivity_levels.get(label, "Highly Confidential")


def _price_files(data_dir):
    files = lake.record_files(data_dir)
    return [file for file in files if file.segments[:2] == ["custody", "fund-prices"]]


def rewrite_evolving_dataset(data_dir):
    for file in _price_files(data_dir):
        partition_keys = file.partition_names
        day = (
            file.partition_values[partition_keys.index("dt")]
            if "dt" in partition_keys
            else None
        )
        for record_number, record in file.sound:
            price_id, ticker, nav, volume, remark = (
                record.get(name, NULL)
                for name in ("price_id", "ticker", "nav", "volume", "remark")
            )
            price_id = int(price_id[1]) if price_id[0] == "bigint" else None
            values = price_id, ticker[1], _as_number(nav), _as_number(volume), remark[1]
            yield *file.id, record_number, day, *values


def query_partition_range(data_dir):
    rows_by_ticker = lake.group_by_key(
        (record.get("ticker", NULL)[1], (file.partition_values[0], record))
        for file in _price_files(data_dir)
        if file.partition_names[:1] == ["dt"]
        if "2024-02-15" <= file.partition_values[0] <= "2024-05-15"
        for _, record in file.sound
    )
    for ticker, rows in rows_by_ticker.items():
        navs, volumes = (
            [
                float(row[name][1])
                for _, row in rows
                if row.get(name, NULL)[0] in NUMBERS
            ]
            for name in ("nav", "volume")
        )
        aggregates = (
            *lake.min_max(navs),
            lake.mean(navs),
            sum(volumes) if volumes else None,
        )
        yield ticker, len(rows), len({day for day, _ in rows}), *aggregates


def populated_catalog_columns(data_dir) -> set[tuple[int, str]]:
    return {
        (table["table_id"], name)
        for table, columns, _, files in _tables(data_dir, formats=None)
        for (_, name), values in _values_by_column(files).items()
        if name in columns and any(value != NULL for value in values)
    }
