"""Pipe-delimited files with a header, quoted so that arbitrary text round-trips unchanged."""

from zonekit.sinks.tables import Table

RFC_4180_QUOTING = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}

# Preserves surrounding whitespace and line breaks. Empty strings and nulls become empty fields.
PIPE_DELIMITED = {
    **RFC_4180_QUOTING,
    "sep": "|",
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files can't be split across read tasks, so limit their size.
    "maxRecordsPerFile": "1000000",
}


class DelimitedTable(Table):
    """A table stored as pipe-delimited files for compatibility with external tools."""

    file_format = "csv"
    options = PIPE_DELIMITED
