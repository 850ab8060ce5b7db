"""Helpers for loading stored objects and parsing their records character by character."""

import json
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

from tests.support import connect_duckdb, fetch_dicts

NULL = (None, None)
NUMBERS = ("bigint", "double")
NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return fetch_dicts(connect_duckdb(data_dir), f"FROM {name}")


def json_type(value: object) -> str | None:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        bool: "boolean",
        float: "double",
        str: "string",
        dict: "struct",
        list: "array",
    }
    return type_names.get(type(value))


def parse_json_record(line: str) -> dict | None:
    """Return each field's (type, text) pair, or None if the JSON line is malformed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict) or len(
        json.loads(line, object_pairs_hook=list)
    ) != len(parsed):
        return None
    record, remaining = {}, line.strip()
    for name, value in parsed.items():
        for _ in ("name", "value"):
            remaining = remaining[1:].lstrip()
            end = json.JSONDecoder().raw_decode(remaining)[1]
            raw_text = remaining[:end]
            remaining = remaining[end:].lstrip()
        record[name] = (
            json_type(value),
            value if isinstance(value, str | None) else raw_text,
        )
    return record


def field_value(text: str) -> tuple:
    if NUMBER_PATTERN.fullmatch(text):
        return json_type(json.loads(text)), text
    return (
        ("boolean" if text.lower() in ("true", "false") else "string", text)
        if text
        else NULL
    )


def parse_delimited_rows(text: str, delimiter: str) -> list[list[str]] | None:
    """Split text into rows of fields, or return None if a quoted field is unterminated."""
    rows, row, state = [], [""], "row start"
    for token in re.findall(r"(?s)\r\n|.", text):
        if state == "quoted":
            state = "closed" if token == '"' else "quoted"
            row[-1] += token if state == "quoted" else ""
        elif token in ("\n", "\r\n"):
            rows += [] if state == "row start" else [row]
            row, state = [""], "row start"
        elif token == delimiter:
            row, state = [*row, ""], "field start"
        elif token == '"' and state != "plain":
            row[-1] += token if state == "closed" else ""
            state = "quoted"
        else:
            row[-1], state = row[-1] + token, "plain"
    return None if state == "quoted" else rows + ([] if state == "row start" else [row])


@dataclass
class ParsedFile:
    file_format: str
    records: list[dict | None]
    delimiter: str | None = None
    has_header: bool | None = None
    names: list[str] | None = None


def parse(content: bytes, extension: str) -> ParsedFile:
    if extension not in ("csv", "tsv", "txt", "json"):
        return ParsedFile("other", [])
    try:
        text = content.decode().removeprefix("\N{BYTE ORDER MARK}")
    except UnicodeDecodeError:
        return ParsedFile("unreadable", [])
    lines = [line for line in re.split(r"\r?\n", text) if line]
    if not lines:
        return ParsedFile("empty", [])
    if extension == "json":
        return ParsedFile("json", [parse_json_record(line) for line in lines])
    delimiter = max(",|\t;", key=lines[0].count)
    rows = parse_delimited_rows(text, delimiter)
    if rows is None:
        return ParsedFile("unreadable", [])
    columns = [field.lower() for field in rows[0]]
    has_header = len(set(columns)) == len(columns) and all(
        re.fullmatch(r"[A-Za-z_][A-Za-z0-9_ ]*", field) for field in rows[0]
    )
    columns = (
        columns if has_header else [f"col{index}" for index in range(len(columns))]
    )
    records = [
        dict(zip(columns, map(field_value, row))) if len(row) == len(columns) else None
        for row in rows[has_header:]
    ]
    return ParsedFile("csv", records, delimiter, has_header, columns)


@dataclass
class StoredObject:
    bucket: str
    object_key: str
    modified_at: datetime
    size_bytes: int
    content: bytes

    def __post_init__(self):
        *folders, filename = self.segments = self.object_key.split("/")
        self.id = (self.bucket, self.object_key)
        self.extension = filename.split(".")[-1].lower()
        self.location = f"s3://{self.bucket}/{'/'.join(folders[:2])}/"
        in_reserved_folder = any(
            "." in folder or "-gen-raw" in folder for folder in folders
        )
        self.is_data = len(folders) >= 2 and bool(filename) and not in_reserved_folder
        self.path = "/".join(folders[2:])
        self.partition_values = [
            folder.partition("=")[2] or folder for folder in folders[2:]
        ]
        self.partition_names = [
            folder.split("=")[0] if "=" in folder else f"partition_{index}"
            for index, folder in enumerate(folders[2:])
        ]

    @cached_property
    def parsed(self) -> ParsedFile:
        return parse(self.content, self.extension)

    @property
    def sound(self) -> list[tuple[int, dict]]:
        numbered_records = enumerate(self.parsed.records, start=1)
        return [
            (number, record)
            for number, record in numbered_records
            if record is not None
        ]


@cache
def stored_objects(data_dir: str) -> list[StoredObject]:
    return [StoredObject(**row) for row in table(data_dir, "lake_objects")]


def data_files(data_dir: str, *extensions: str) -> list[StoredObject]:
    files = [file for file in stored_objects(data_dir) if file.is_data]
    return [file for file in files if not extensions or file.extension in extensions]


def record_files(data_dir: str) -> list[StoredObject]:
    return data_files(data_dir, "csv", "tsv", "txt", "json")


def group_by_key(pairs) -> dict:
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def mean(numbers: list) -> float | None:
    return sum(numbers) / len(numbers) if numbers else None


def min_max(values: list) -> tuple:
    return min(values, default=None), max(values, default=None)
