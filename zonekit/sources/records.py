"""Parse records from delimited and JSON Lines files inside the JVM.

Each file has its own format, delimiter and header, and thousands of datasets are read in one scan,
so each record carries its own column names. See :mod:`zonekit.functions.values` for its schema.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import computed_once, with_column_steps
from zonekit.functions import delimited_text, json_text
from zonekit.functions.columns import applied, built_once, first_match, let
from zonekit.functions.values import TypedValue, get_column_token

RECORD_EXTENSIONS = ("csv", "tsv", "txt", "json")
# Optional column that flags files converted from sheets, which need no dialect detection.
IS_SHEET = "is_sheet"

_BYTE_ORDER_MARK = "\ufeff"


def is_json() -> Column:
    return F.col("extension") == "json"


def file_value(token: Column) -> TypedValue:
    """Parse a token into a typed value according to its source file's format."""
    return TypedValue.of(token, is_json())


def read_files(files: DataFrame) -> DataFrame:
    """Replace each data file's content with its format metadata and its raw records as ``lines``.

    ``file_format`` is csv, json, empty, unreadable (invalid UTF-8 or an unclosed quote) or other.
    ``delimiter``, ``has_header`` and ``column_names`` are set for csv only.
    """
    return with_column_steps(
        files, _file_parsing_steps(IS_SHEET in files.columns)
    ).drop("content")


@built_once
def _file_parsing_steps(marks_sheets: bool) -> list[dict[str, Column]]:
    def override_for_sheet(detected: Column, sheet_value: object) -> Column:
        return (
            F.when(F.col(IS_SHEET), sheet_value).otherwise(detected)
            if marks_sheets
            else detected
        )

    raw = F.col("content").cast("string")
    text = F.col("_text")
    rows = F.col("_rows")
    delimiter = F.col("_delimiter")
    first_row = F.col("_first_row")
    has_header = F.col("has_header")
    file_format = F.col("file_format")
    is_record_file = F.col("extension").isin(*RECORD_EXTENSIONS)
    is_csv = file_format == "csv"
    without_bom = F.when(
        raw.startswith(_BYTE_ORDER_MARK), F.substr(raw, F.lit(2))
    ).otherwise(raw)
    json_lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    format_cases = [
        (~is_record_file, "other"),
        (rows.isNull(), "unreadable"),
        (F.size(rows) == 0, "empty"),
        (is_json(), "json"),
        (
            delimited_text.has_unclosed_quote(F.get(rows, F.size(rows) - 1), delimiter),
            "unreadable",
        ),
    ]
    line_cases = [
        (has_header, F.slice(rows, 2, F.size(rows))),
        (file_format.isin("csv", "json"), rows),
    ]
    csv_rows = override_for_sheet(
        delimited_text.rows(text, delimiter), delimited_text.split_sheet_rows(text)
    )
    names = delimited_text.column_names(first_row, has_header)
    return [
        {"_text": F.when(is_record_file & F.is_valid_utf8(raw), without_bom)},
        {"_line": F.when(~is_json(), delimited_text.first_line(text))},
        {
            "_delimiter": override_for_sheet(
                delimited_text.detect_delimiter(F.col("_line")), "|"
            )
        },
        {"_rows": F.when(is_json(), json_lines).otherwise(csv_rows)},
        {"file_format": first_match(format_cases, "csv")},
        {
            "delimiter": F.when(is_csv, delimiter),
            "_first_row": F.when(
                is_csv, delimited_text.fields(F.get(rows, 0), delimiter)
            ),
        },
        {
            "has_header": override_for_sheet(
                delimited_text.is_header(first_row), F.when(is_csv, True)
            )
        },
        {
            "column_names": override_for_sheet(
                names, delimited_text.sheet_column_names(first_row)
            ),
            "lines": first_match(line_cases, F.array()),
        },
    ]


def parse_line(line: Column) -> Column:
    """Parse one of a file's ``lines`` into a record, or null if it is malformed."""
    names = F.col("column_names")

    def build_record(fields: Column) -> Column:
        return F.when(
            F.array_size(fields) == F.array_size(names), json_text.record(names, fields)
        )

    csv_record = let(delimited_text.fields(line, F.col("delimiter")), build_record)
    return F.when(is_json(), json_text.members(line)).otherwise(csv_record)


def read_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with its ``record_no``, raw ``line`` and parsed ``record``.

    ``record`` is null if malformed. A file without records yields one row with all three null.
    """
    lines = read_files(files).select(
        "*", F.posexplode_outer("lines").alias("_at", "line")
    )
    numbered_lines = lines.withColumn("record_no", F.col("_at") + 1).drop(
        "lines", "_at"
    )
    return computed_once(numbered_lines, record=applied(parse_line, "line"))


def read_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each row's JSON ``line`` into a ``record`` column, which is null if malformed."""
    return computed_once(lines, record=applied(json_text.members, "line"))


def sound(records: DataFrame) -> DataFrame:
    """Filter to rows with a successfully parsed record."""
    return records.filter(F.col("record").isNotNull())


def cells(
    records: DataFrame,
    parse_value: Callable[[Column], TypedValue],
    *,
    with_marker: bool = False,
) -> DataFrame:
    """Explode records to one row per cell: ``column_no``, ``column_name``, ``value_type``, ``value``.

    ``with_marker`` adds a row with a null name for every valid record, so that a single pass over
    the cells can also count the records.
    """
    record = F.col("record")
    pairs = F.arrays_zip(record["names"].alias("name"), record["tokens"].alias("token"))
    if with_marker:
        pairs = F.concat(pairs, F.array(F.lit(None)))
    value = applied(parse_value, "_pair.token")
    return (
        records.select("*", F.posexplode(pairs).alias("column_no", "_pair"))
        .withColumns(
            {
                "column_name": F.col("_pair.name"),
                "value_type": value.type,
                "value": value.text,
            }
        )
        .drop("record", "line", "_pair")
    )


def cell_value() -> TypedValue:
    """Return the typed value of a row from :func:`cells`."""
    return TypedValue(F.col("value_type"), F.col("value"))


def read_file_cells(files: DataFrame, *, with_marker: bool = False) -> DataFrame:
    """Return one row per cell of the valid records in the data files."""
    return cells(sound(read_records(files)), file_value, with_marker=with_marker)


def extract_values(
    records: DataFrame,
    paths: Iterable[str | tuple[str, ...]],
    parse_value: Callable[[Column], TypedValue],
) -> tuple[DataFrame, dict]:
    """Look up columns by name, or nested JSON fields by a tuple of names.

    Returns the records with intermediate columns added, and the :class:`TypedValue` of each path.
    """
    paths = {path: (path,) if isinstance(path, str) else path for path in paths}
    parents = {(): F.col("record")}
    for parent in sorted(
        {names[:end] for names in paths.values() for end in range(1, len(names))}
    ):
        token, name = (
            get_column_token(parents[parent[:-1]], parent[-1]),
            f"_parent{len(parents)}",
        )
        records = computed_once(records, _object=F.when(token.startswith("{"), token))
        records = computed_once(
            records, **{name: applied(json_text.members, "_object")}
        )
        records, parents[parent] = records.drop("_object"), F.col(name)
    tokens = F.array(
        *(get_column_token(parents[names[:-1]], names[-1]) for names in paths.values())
    )
    records = computed_once(records, _tokens=tokens.cast("array<string>"))
    # A single transform over all columns keeps the generated code small enough for the JVM to compile.
    typed_values = F.transform("_tokens", lambda token: F.array(*parse_value(token)))
    extracted = F.col("_picked")
    values = {
        path: TypedValue(extracted[i][0], extracted[i][1])
        for i, path in enumerate(paths)
    }
    return computed_once(records, _picked=typed_values), values
