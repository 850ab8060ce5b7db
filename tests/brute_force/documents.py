"""DOM-based reference implementations of the XML and workbook jobs."""

import io
import json
import re
import zipfile
from datetime import datetime, timedelta
from functools import cache
from hashlib import md5
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from tests.brute_force import files as lake


@cache
def _root(content: bytes):
    try:
        return expatbuilder.parseString(content, namespaces=False).documentElement
    except ExpatError:
        return None


def _raw_text(element) -> str:
    text_node_types = (element.TEXT_NODE, element.CDATA_SECTION_NODE)
    return "".join(
        node.data for node in element.childNodes if node.nodeType in text_node_types
    )


def _children(element, name=None) -> list:
    children = [
        node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE
    ]
    return [child for child in children if name in (None, child.tagName)]


def _flatten_prefix(name: str) -> str:
    return re.sub(r"^(xmlns|xsi|sdtc):", r"\1_", name)


def _value(element) -> object:
    text = _raw_text(element).strip()
    if not element.attributes.length and not _children(element):
        return text or None
    children = lake.group_by_key(
        (_flatten_prefix(child.tagName), _value(child)) for child in _children(element)
    )
    fields = {
        name: values if len(values) > 1 else values[0]
        for name, values in children.items()
    }
    fields |= {"text": text} if text else {}
    attributes = {
        _flatten_prefix(name): value for name, value in element.attributes.items()
    }
    attribute_fields = {
        name + "_attr" * (name in fields): value for name, value in attributes.items()
    }
    return attribute_fields | fields


def _documents(data_dir):
    files = lake.data_files(data_dir, "xml")
    return [(file, root) for file in files if (root := _root(file.content))]


@cache
def _read_cells(content: bytes) -> dict | None:
    """Return the first sheet's cells as (type, value, text), keyed by (row, column)."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, name):
        part_exists = f"xl/{part}" in package.namelist()
        return (
            _root(package.read(f"xl/{part}")).getElementsByTagName(name)
            if part_exists
            else []
        )

    def get_text(element, name):
        return "".join(map(_raw_text, element.getElementsByTagName(name)))

    def build_lookup(part, name, key_attr, value_attr):
        return {
            item.getAttribute(key_attr): item.getAttribute(value_attr)
            for item in find_elements(part, name)
        }

    relationships = build_lookup(
        "_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )
    sheet_path = relationships[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    custom_formats = build_lookup("styles.xml", "numFmt", "numFmtId", "formatCode")
    format_ids = [
        style.getAttribute("numFmtId")
        for group in find_elements("styles.xml", "cellXfs")
        for style in _children(group)
    ]
    cells = {}
    for cell in find_elements(sheet_path, "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        position = int(row), sum(
            (ord(c) - 64) * 26**power for power, c in enumerate(letters[::-1])
        )
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        raw_value = shared_strings[int(raw_value)] if cell_type == "s" else raw_value
        format_id = format_ids[int(cell.getAttribute("s") or 0)] if format_ids else "0"
        if cell_type == "e" or not raw_value:
            continue
        if cell_type in ("s", "str", "inlineStr"):
            cells[position] = "text", raw_value, raw_value
        elif cell_type == "b":
            cells[position] = "boolean", raw_value == "1", str(raw_value == "1")
        elif 14 <= int(format_id) <= 22 or "yy" in custom_formats.get(format_id, ""):
            timestamp = datetime(1899, 12, 30) + timedelta(
                seconds=round(float(raw_value) * 86400)
            )
            cells[position] = "date", timestamp, str(timestamp).replace(" 00:00:00", "")
        else:
            cells[position] = "number", float(raw_value), raw_value
    return cells


def get_failure_reason(file: lake.StoredObject) -> str | None:
    if file.extension in ("xls", "md"):
        return "unsupported_format"
    reader = {"xml": _root, "xlsx": _read_cells}.get(file.extension)
    return "unreadable" if reader and reader(file.content) is None else None


def output_keys(file: lake.StoredObject) -> tuple[str, str]:
    source, dataset, *rest = file.segments
    stem = file.object_key[: -len(file.extension)]
    archive_key = "/".join([source, f"{dataset}-gen-raw", *rest])
    return stem + {"xml": "json", "xlsx": "csv"}[file.extension], archive_key


def convert_xml_to_json(data_dir):
    for file in lake.data_files(data_dir, "xml"):
        if root := _root(file.content):
            text = json.dumps({_flatten_prefix(root.tagName): _value(root)})
            yield *file.id, "converted", *output_keys(file), text
        else:
            yield *file.id, "unreadable", None, None, None


def convert_workbooks_to_csv(data_dir):
    def format_field(cell):
        text = cell[2] if cell else ""
        return (
            '"{}"'.format(text.replace('"', '""'))
            if set(text) & set('|"\r\n')
            else text
        )

    for file in lake.data_files(data_dir, "xlsx", "xls"):
        if get_failure_reason(file):
            yield *file.id, get_failure_reason(file), None, None, None, None
            continue
        cells = _read_cells(file.content)
        rows, columns = (
            range(1, max((position[axis] for position in cells), default=0) + 1)
            for axis in (0, 1)
        )
        text = "".join(
            "|".join(format_field(cells.get((r, c))) for c in columns) + "\n"
            for r in rows
        )
        yield *file.id, "converted", *output_keys(file), len(rows[1:]), text


def convert_and_archive(data_dir):
    object_states = {
        file.id: ("untouched", file.object_key, md5(file.content).hexdigest())
        for file in lake.stored_objects(data_dir)
    }
    pending_files = [
        file
        for file in lake.data_files(data_dir, "xml", "xlsx")
        if not get_failure_reason(file)
    ]
    for file in sorted(
        pending_files, key=lambda file: (file.modified_at, file.object_key)
    ):
        converted_key, archive_key = output_keys(file)
        object_states[file.bucket, converted_key] = "converted", file.object_key, None
        object_states[file.bucket, archive_key] = (
            "archived",
            *object_states.pop(file.id)[1:],
        )
    return [(*key, *state) for key, state in object_states.items()]


def read_xml_observations(data_dir):
    def get_attribute(element, name):
        return dict(element.attributes.items()).get(name) if element else None

    def get_text(element):
        return (_raw_text(element).strip() or None) if element else None

    for file, root in _documents(data_dir):
        observations = (
            root.getElementsByTagName("observation")
            if root.tagName == "VisitRecord"
            else []
        )
        for record_number, observation in enumerate(observations, start=1):
            value, taken_on = (
                next(iter(_children(observation, name)), None)
                for name in ("value", "takenOn")
            )
            measurement = (
                get_text(value),
                get_attribute(value, "xsi:type"),
                get_attribute(value, "unit"),
            )
            identifiers = get_attribute(root, "id"), get_attribute(observation, "code")
            yield *file.id, record_number, *identifiers, *measurement, get_text(
                taken_on
            )


def crawl_converted_xml(data_dir):
    def walk(path, value):
        for item in value if isinstance(value, list) else [value]:
            yield path, isinstance(value, list), isinstance(item, dict)
            for name, child in item.items() if isinstance(item, dict) else []:
                yield from walk(f"{path}.{name}", child)

    occurrences_by_field = lake.group_by_key(
        ((file.location, path), (file.id, *flags))
        for file, root in _documents(data_dir)
        for path, *flags in walk(_flatten_prefix(root.tagName), _value(root))
    )
    for field, occurrences in occurrences_by_field.items():
        file_ids, array_flags, struct_flags = zip(*occurrences)
        yield *field, len(set(file_ids)), len(file_ids), any(array_flags), any(
            struct_flags
        )


def read_workbook_cells(data_dir):
    for file in lake.data_files(data_dir, "xlsx"):
        cells = _read_cells(file.content) or {}
        for (row, column), (cell_type, value, _) in cells.items():
            header = cells.get((1, column), [None])
            typed_values = [
                value if cell_type == dtype else None
                for dtype in ("text", "boolean", "date", "number")
            ]
            if row > 1:
                yield *file.id, row, column, (
                    header[1] if header[0] == "text" else None
                ), cell_type, *typed_values


def query_converted_workbooks(data_dir):
    groups = {}
    for file in lake.data_files(data_dir, "xlsx"):
        cells = (
            file.segments[:2] == ["ledger", "budget-lines"]
            and _read_cells(file.content)
        ) or {}
        column_indexes = {
            cells[position][1]: position[1]
            for position in sorted(cells, reverse=True)
            if position[0] == 1
        }
        for row in {row for row, _ in cells} - {1}:
            cost_center, approved, amount = (
                cells.get((row, column_indexes.get(name)), (None, None, None))
                for name in ("cost_center", "approved", "amount")
            )
            budget_line = (
                file.id,
                approved[1] is True,
                amount[1] if amount[0] == "number" else None,
            )
            groups.setdefault((file.path, cost_center[2]), []).append(budget_line)
    for group_key, budget_lines in groups.items():
        file_ids, approvals, amounts = zip(*budget_lines)
        valid_amounts = [amount for amount in amounts if amount is not None]
        yield *group_key, len(budget_lines), len(set(file_ids)), sum(approvals), (
            sum(valid_amounts) if valid_amounts else None
        )
