"""Parse delimited text whose delimiter and schema vary between DataFrame rows.

Quoting follows RFC 4180, and a quote inside an unquoted field is a literal. The patterns use
possessive quantifiers, so they run in linear time and constant stack space on input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonekit.functions.columns import first_match, let

# Supported delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "pipe": "|", "tab": "\t", "semicolon": ";"}

_HEADER_NAME = r"\A[A-Za-z_][A-Za-z0-9_ ]*+\z"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def _row(closing_quote: str) -> str:
    field = rf'(?:"{_QUOTED_CONTENT}{closing_quote}|(?!"))(?:[^<d>\r\n]++|\r(?!\n))*+'
    return rf"{field}(?:[<d>]{field})*+"


_UNQUOTED_ROW = r'[^"\r\n]++(?=\r?\n|\z)'
_LENIENT_ROW = _row(r'(?:"|\z)')
_ANY_ROW = rf"{_UNQUOTED_ROW}|(?!\r?\n|\z){_LENIENT_ROW}"
_COMPLETE_ROW = r"\A" + _row('"') + r"\z"
_FIELD = rf'((?:"{_QUOTED_CONTENT}")?+[^<d>]*+)[<d>]'


def _pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<d>"), delimiter)


def first_line(text: Column) -> Column:
    """Return the first non-empty line."""
    return F.regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*+)", 1)


def detect_delimiter(line: Column) -> Column:
    """Return the supported delimiter that occurs most often in the line."""
    candidates = [
        F.struct(
            F.octet_length(F.replace(line, F.lit(delimiter))).alias("rest"),
            F.lit(rank).alias("rank"),
            F.lit(delimiter).alias("delimiter"),
        )
        for rank, delimiter in enumerate(DELIMITERS.values())
    ]
    return F.least(*candidates)["delimiter"]


def delimiter_name(delimiter: Column) -> Column:
    return first_match(
        (delimiter == character, name) for name, character in DELIMITERS.items()
    )


def rows(text: Column, delimiter: Column) -> Column:
    """Split text into raw rows, skipping empty lines. Quoted fields can span multiple lines."""
    return F.regexp_extract_all(text, _pattern(_ANY_ROW, delimiter), 0)


def split_sheet_rows(text: Column) -> Column:
    """Split a converted sheet into rows. Empty lines are blank rows of a single-column sheet."""
    return F.regexp_extract_all(text, F.lit(r'((?:"[^"]*+"|[^"\n]++)*+)\n'), 1)


def has_unclosed_quote(row: Column, delimiter: Column) -> Column:
    """Check whether a row was truncated before a field's closing quote."""
    return row.contains('"') & ~F.rlike(row, _pattern(_COMPLETE_ROW, delimiter))


def fields(row: Column, delimiter: Column) -> Column:
    """Split a row into unquoted fields, preserving whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(row, delimiter), _pattern(_FIELD, delimiter), 1
    )
    simple_split = F.split(row, F.concat(F.lit("\\"), delimiter))
    return F.when(row.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        simple_split
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return first_match(
        [(~field.startswith('"'), field), (inner_text.contains('"'), unquoted)],
        inner_text,
    )


def is_header(first_row: Column) -> Column:
    """Check whether all fields look like column names and are unique, ignoring case."""
    all_unique = F.size(F.array_distinct(F.transform(first_row, F.lower))) == F.size(
        first_row
    )
    return F.forall(first_row, lambda field: field.rlike(_HEADER_NAME)) & all_unique


def column_names(first_row: Column, has_header: Column) -> Column:
    """Return the lowercased header, or ``col0``, ``col1``, etc. if there is no header."""
    defaults = F.transform(
        first_row, lambda _, idx: F.concat(F.lit("col"), idx.cast("string"))
    )
    return F.when(has_header, F.transform(first_row, F.lower)).otherwise(defaults)


def sheet_column_names(first_row: Column) -> Column:
    """Return a sheet's lowercased headers, using positional names for blanks and duplicates."""

    def deduplicate(headers: Column) -> Column:
        def resolve_name(header: Column, idx: Column) -> Column:
            is_first = F.array_position(headers, header) == idx + 1
            is_valid = is_first & ~header.rlike(r"\A(?:col[0-9]+)?\z")
            return F.when(is_valid, header).otherwise(
                F.concat(F.lit("col"), idx.cast("string"))
            )

        return F.transform(headers, resolve_name)

    return let(F.transform(first_row, F.lower), deduplicate)
