"""Read XML, Markdown and workbook files as rows. Files are decoded in parallel, each by one task."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.formats import decoded, markdown, workbooks, xml_documents
from zonekit.frames import computed_once
from zonekit.functions.columns import first_match
from zonekit.sinks.spark_catalog import escape_name

CELL_TYPES = {
    "text": "string",
    "boolean": "boolean",
    "date": "timestamp_ntz",
    "number": "double",
}

_XML_ROWS_SCHEMA = """
    root_name string, root_attributes map<string, string>,
    rows array<struct<
        attributes: map<string, string>,
        children: array<struct<name: string, attributes: map<string, string>, text: string>>>>"""
_XML_FIELDS_SCHEMA = """
    array<struct<field_path: string, occurrences: bigint, is_array: boolean, is_struct: boolean>>"""
_SHEET_SCHEMA = """
    headings map<int, string>,
    rows array<struct<
        row_no: int, cells: array<struct<column_no: int, cell_type: string, text: string>>>>"""
_SECTIONS_SCHEMA = """
    rows array<struct<
        section_no: int, level: int, heading: string, parents: array<string>, text: string>>"""


def markdown_sections(files: DataFrame) -> DataFrame:
    """Return one row per Markdown section. A non-UTF-8 file yields one row with a ``reason``."""
    sections = decoded(
        lambda content: (markdown.sections(content),), _SECTIONS_SCHEMA, "content"
    )
    return (
        _decode_files(files, sections).select("*", F.inline_outer("rows")).drop("rows")
    )


def read_xml_rows(files: DataFrame, root_name: str, row_name: str) -> DataFrame:
    """Return one row per ``row_name`` element, at any depth, in documents rooted at ``root_name``.

    Each row has ``row_no`` (in document order), ``root_attributes``, ``attributes`` and
    ``children``. A malformed file yields one row with a ``reason``.
    """
    parse = partial(xml_documents.row_elements, row_name=row_name)
    documents = _decode_files(files, decoded(parse, _XML_ROWS_SCHEMA, "content"))
    return (
        documents.filter(
            F.col("reason").isNotNull() | (F.col("root_name") == root_name)
        )
        .select("*", F.posexplode_outer("rows").alias("_at", "_row"))
        .select("*", (F.col("_at") + 1).alias("row_no"), "_row.*")
        .drop("rows", "_at", "_row")
    )


def _decode_files(files: DataFrame, decoded_file: Column) -> DataFrame:
    """Return the decoded fields of files that have ``rows``, and a ``reason`` for unreadable files."""
    parts = F.col("_parts")
    return (
        computed_once(files, _parts=decoded_file)
        .filter(parts.isNull() | (F.size(parts["rows"]) > 0))
        .select("*", "_parts.*", F.when(parts.isNull(), "unreadable").alias("reason"))
        .drop("content", "_parts")
    )


def first_child(name: str) -> Column:
    """Return the first child called ``name`` in a row from :func:`read_xml_rows`.

    The result is a struct that includes the child's ``attributes`` and ``text``.
    """
    position = F.array_position(F.col("children.name"), name)
    return F.get("children", (position - 1).cast("int"))


def read_xml_fields(files: DataFrame) -> DataFrame:
    """Return one row per field path in the JSON representation of each well-formed document."""
    fields = decoded(xml_documents.field_paths, _XML_FIELDS_SCHEMA, "content")
    return files.select("*", F.inline(fields)).drop("content")


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """Return the non-empty rows below the header row in the first sheet of each workbook.

    Each row has the sheet's ``headings`` keyed by column number, its ``row_no`` and its ``cells``.
    A corrupt workbook yields one row with a ``reason``.
    """
    sheets = _decode_files(files, decoded(workbooks.sheet, _SHEET_SCHEMA, "content"))
    return sheets.select("*", F.inline_outer("rows")).drop("rows")


def pivot_sheet_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    types: Mapping[str, str],
    expected: Sequence[str] = (),
) -> DataFrame:
    """Pivot rows from :func:`read_sheet_rows` into one table with a column per distinct heading.

    All cells are preserved. Cells with a missing or duplicate heading go to ``col<N>``. A heading
    in ``types`` holds cells of the declared type, and mismatched cells go to ``<heading>_other``
    as text. Headings in ``types`` or ``expected`` get a column even if no sheet contains them.
    """

    def resolve_target(cell: Column) -> Column:
        heading = F.col("headings")[cell["column_no"]]
        matches = F.map_filter("headings", lambda _, text: text == heading)
        target_heading = F.when(
            F.array_min(F.map_keys(matches)) == cell["column_no"], heading
        )
        declared_type = first_match(
            (target_heading == name, dtype) for name, dtype in types.items()
        )
        is_other = (cell["cell_type"] != declared_type).eqNullSafe(True)
        return _target_column(
            target_heading, F.when(target_heading.isNull(), cell["column_no"]), is_other
        )

    mapped_df = computed_once(df, _places=F.transform("cells", resolve_target))
    headings = F.transform(
        F.map_values("headings"), lambda text: _target_column(text, None, False)
    )
    targets_df = mapped_df.select(F.inline(F.concat("_places", headings))).distinct()
    required_targets = [(heading, None, False) for heading in (*expected, *types)]
    columns = {name: F.col(name) for name in keep_cols}
    for heading, column_no, is_other in dict.fromkeys(
        [
            *required_targets,
            *map(
                tuple, targets_df.orderBy("is_other", "column_no", "heading").collect()
            ),
        ]
    ):
        index = (
            F.array_position("_places", _target_column(heading, column_no, is_other))
            - 1
        )
        cell = F.get("cells", index.cast("int"))
        name = (
            f"col{column_no - 1}"
            if column_no
            else escape_name(heading) + "_other" * is_other
        )
        while name in columns:
            name += "_"
        is_typed = heading in types and not is_other
        columns[name] = typed_cell(cell, types[heading]) if is_typed else cell["text"]
    return mapped_df.select(*(column.alias(name) for name, column in columns.items()))


def _target_column(heading: object, column_no: object, is_other: object) -> Column:
    """Build the struct that identifies a cell's output column."""
    return F.struct(
        F.lit(heading).cast("string").alias("heading"),
        F.lit(column_no).cast("int").alias("column_no"),
        F.lit(is_other).alias("is_other"),
    )


def typed_cell(cell: Column, cell_type: str) -> Column:
    """Return the cell's typed value if its type is ``cell_type``, otherwise null."""
    return F.when(cell["cell_type"] == cell_type, cell["text"]).try_cast(
        CELL_TYPES[cell_type]
    )
