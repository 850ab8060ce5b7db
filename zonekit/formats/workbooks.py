"""Read the first sheet of an Office Open XML workbook (ECMA-376) as cells or delimited text."""

import io
import posixpath
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime, timedelta
from xml.etree import ElementTree

from zonekit.formats import UnreadableContentError

# (row, column, type, text). Row and column are 1-based; type is text, number, boolean or date.
Cell = tuple[int, int, str, str]

# IDs of the built-in number formats for dates and times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+])[^]]*]|[\\_*].', re.IGNORECASE)
_NEEDS_QUOTES = re.compile(r'[|"\r\n]')
_MAX_SPARK_VALUE_SIZE = 2**31 - 1
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def cells(content: bytes) -> list[Cell]:
    """Return the sheet's cells, skipping blanks and errors. Formulas use their cached result."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            return _Workbook(package).first_sheet()
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableContentError(str(error)) from error


def to_delimited(content: bytes) -> tuple[str | None, int]:
    """Return the sheet as pipe-delimited text, along with its row count excluding the header.

    The text covers A1 through the last populated row and column. It is None if the delimiters
    alone would exceed Spark's maximum value size.
    """
    sheet_cells = cells(content)
    num_rows = max((cell[0] for cell in sheet_cells), default=0)
    num_columns = max((cell[1] for cell in sheet_cells), default=0)
    if num_rows * num_columns > _MAX_SPARK_VALUE_SIZE:
        return None, num_rows - 1
    grid = defaultdict(lambda: [""] * num_columns)
    for row, column, _, text in sheet_cells:
        needs_quotes = _NEEDS_QUOTES.search(text)
        grid[row - 1][column - 1] = (
            '"' + text.replace('"', '""') + '"' if needs_quotes else text
        )
    blank_row = [""] * num_columns
    lines = ("|".join(grid.get(row, blank_row)) + "\n" for row in range(num_rows))
    return "".join(lines), max(num_rows - 1, 0)


def sheet(content: bytes) -> tuple[dict[int, str], list[tuple]]:
    """Return the text headers by column number, and the cells of each non-empty data row."""
    all_cells = cells(content)
    headers = {
        column: text
        for row, column, kind, text in all_cells
        if (row, kind) == (1, "text")
    }
    cells_by_row = defaultdict(list)
    for row, column, kind, text in all_cells:
        if row > 1:
            cells_by_row[row].append((column, kind, text))
    return headers, list(cells_by_row.items())


class _Workbook:
    def __init__(self, package: zipfile.ZipFile):
        self._package = package
        workbook = self._part("workbook.xml")
        rels = self._part("_rels/workbook.xml.rels")
        targets_by_id = {rel.get("Id"): rel.attrib["Target"] for rel in rels}
        targets_by_type = {
            rel.get("Type", "").split("/")[-1]: rel.attrib["Target"] for rel in rels
        }
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        attributes = {name.split("}")[-1]: value for name, value in first_sheet.items()}
        self._sheet = self._part(targets_by_id[attributes["id"]])
        self._strings = [
            _text(item) for item in self._part(targets_by_type.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._part(targets_by_type.get("styles")))
        properties = workbook.findall("{*}workbookPr")
        self._from_1904 = any(
            item.get("date1904") in ("1", "true") for item in properties
        )

    def _part(self, target: str | None) -> ElementTree.Element:
        if target is None:
            return ElementTree.Element("absent")
        path = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        return ElementTree.fromstring(self._package.read(path))

    def first_sheet(self) -> list[Cell]:
        namespace = self._sheet.tag[: self._sheet.tag.find("}") + 1]
        sheet_cells, row_no = [], 0
        for row in self._sheet.iter(f"{namespace}row"):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            for cell in row.iter(f"{namespace}c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if row_no < 1 or column_no < 1:
                    raise ValueError("a cell lies outside the sheet")
                kind, text = self._value(cell, cell.findtext(f"{namespace}v"))
                if text:
                    sheet_cells.append((row_no, column_no, kind, text))
        return sheet_cells

    def _value(
        self, cell: ElementTree.Element, raw_value: str | None
    ) -> tuple[str, str | None]:
        match cell.get("t", "n"):
            case "inlineStr":
                return "text", "".join(
                    _text(item) for item in cell if item.tag.endswith("is")
                )
            case kind if kind == "e" or not raw_value:
                return "blank", None
            case "s":
                return "text", self._strings[int(raw_value)]
            case "str":
                return "text", raw_value
            case "b":
                return "boolean", str(raw_value in ("1", "true"))
            case "d":
                return "date", _format_timestamp(
                    datetime.fromisoformat(raw_value).replace(tzinfo=None)
                )
        number = float(raw_value)
        if int(cell.get("s", 0)) in self._date_styles and (
            timestamp := self._time(number)
        ):
            return "date", _format_timestamp(timestamp)
        return "number", raw_value

    def _time(self, serial_date: float) -> datetime | None:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = datetime(1899, 12, 31 if 0 < serial_date < 60 else 30)
        try:
            elapsed = timedelta(seconds=round(serial_date * 86400))
            return (datetime(1904, 1, 1) if self._from_1904 else epoch) + elapsed
        except OverflowError:
            return None


def _text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, skipping phonetic runs."""
    nodes = (
        node for child in item if not child.tag.endswith("rPh") for node in child.iter()
    )
    return "".join(
        node.text or "" for node in nodes if node.tag.rpartition("}")[2] == "t"
    )


def _date_styles(styles: ElementTree.Element) -> set[int]:
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for num_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_format.get("formatCode", ""))
        is_date[int(num_format.attrib["numFmtId"])] = any(
            char in code.lower() for char in "ymdhs"
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        style_id
        for style_id, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "seconds").removesuffix(" 00:00:00")
