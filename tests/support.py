"""Helpers to build small input tables and to compare results."""

import io
import json
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import quote_plus
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonekit import Lake
from zonekit.sources.schemas import SCHEMAS
from zonekit.storage import StoragePath

Rows = DataFrame | pa.Table

BUCKET = "wealth-s3-raw"
START = datetime(2024, 1, 1)

# Default values for non-nullable columns, used unless a test overrides them.
_REQUIRED_COLUMN_DEFAULTS = {
    "bucket": BUCKET,
    "revision": 1,
    "is_deleted": False,
    "dt": "2024-01-01",
    "file_format": "csv",
    "database_name": "hub_wealth_raw",
    "data_columns": [],
    "partition_keys": [],
    **dict.fromkeys(
        ["modified_at", "sent_at", "uploaded_at", "created_at", "labelled_at"], START
    ),
    **dict.fromkeys(["loaded_at", "changed_at", "landed_at", "saved_at"], START),
}


class TinyLake:
    """Input tables in a temporary directory. Each ``add`` writes a new file for streams to read."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.data_dir = str(folder / "data")
        self.work_dir = str(folder / "work")
        self._numbers = count(1)
        for name in SCHEMAS:
            self.add(name)

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.data_dir, self.work_dir)

    def add(self, table: str, *rows: Mapping) -> None:
        """Append rows to a table. An integer first column defaults to an auto-incrementing ID."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        id_cols = [schema.names[0]] if pa.types.is_integer(schema.types[0]) else []
        records = [
            _REQUIRED_COLUMN_DEFAULTS
            | {name: next(self._numbers) for name in id_cols}
            | row
            for row in rows
        ]
        table_dir = Path(self.data_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"{next(self._numbers)}.parquet",
        )

    def add_objects(self, files: Mapping[str, str | bytes], **columns: object) -> None:
        contents = {
            key: c.encode() if isinstance(c, str) else c for key, c in files.items()
        }
        rows = [
            dict(object_key=key, content=c, size_bytes=len(c))
            for key, c in contents.items()
        ]
        self.add("lake_objects", *(row | columns for row in rows))

    def add_policy(
        self, *lines: str, name: str = "access-config.txt", **columns: object
    ) -> None:
        self.add(
            "control_files",
            dict(object_key=f".config/{name}", body="\n".join(lines), **columns),
        )

    def add_lines(self, *lines: str, **columns: object) -> None:
        self.add(
            "portal_logs",
            *(dict(line=line, object_key="log.json", **columns) for line in lines),
        )

    def run(self, job: Callable, **settings: object) -> DataFrame:
        """Run a stateful job in this lake's work directory."""
        return job(self.spark, self.data_dir, self.work_dir, **settings)

    def stored(self, table: str) -> DataFrame:
        return self.lake.table(table).read()

    def query(self, job: Callable, **settings: object) -> DataFrame:
        return job(self.spark, self.data_dir, **settings)


def day(month: int, day_of_month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month)


def make_queue_message(
    message_id: str, *keys: str, bucket: str = BUCKET, **columns: object
) -> dict:
    """Build a queue message containing an S3 event notification for the given object keys."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": quote_plus(k)}}}
        for k in keys
    ]
    return dict(message_id=message_id, body=json.dumps({"Records": records}), **columns)


def workbook(*rows: str, strings: Iterable[str] = (), settings: str = "") -> bytes:
    """Build an XLSX workbook with ``rows`` in its first sheet. Styles 1 and 2 are date formats."""
    relationships = {
        "worksheets/sheet1.xml": "worksheet",
        "/xl/worksheets/sheet2.xml": "worksheet",
        "styles.xml": "styles",
        "sharedStrings.xml": "sharedStrings",
    }
    parts = {
        "workbook.xml": f"""<workbook xmlns="urn:main" xmlns:r="urn:links">{settings}<sheets>
            <sheet name="Data" r:id="id1"/><sheet name="Cover" r:id="id0"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": "<Relationships>{}</Relationships>".format(
            "".join(
                f'<Relationship Id="id{i}" Type="urn:links/{kind}" Target="{target}"/>'
                for i, (target, kind) in enumerate(relationships.items())
            )
        ),
        "styles.xml": """<styleSheet xmlns="urn:main"><numFmts>
            <numFmt numFmtId="164" formatCode="yyyy\\-mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
        "sharedStrings.xml": f'<sst xmlns="urn:main">{"".join(strings)}</sst>',
        "worksheets/sheet1.xml": '<worksheet><row><c r="A1"><v>0</v></c></row></worksheet>',
        "worksheets/sheet2.xml": f'<worksheet xmlns="urn:main">{"".join(rows)}</worksheet>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as package:
        for name, text in parts.items():
            package.writestr(f"xl/{name}", text)
    return content.getvalue()


def sheet_row(row_number: int, *values: object) -> str:
    """Build worksheet row XML. None skips a cell, and a tuple is (attributes, content)."""

    def render_cell(column_letter: str, value: object) -> str:
        if isinstance(value, str):
            value = 't="inlineStr"', f"<is><t>{escape(value)}</t></is>"
        elif not isinstance(value, tuple):
            value = 't="b"' * isinstance(value, bool), f"<v>{value + 0}</v>"
        return f'<c r="{column_letter}{row_number}" {value[0]}>{value[1]}</c>'

    cells = [
        render_cell(chr(65 + i), value)
        for i, value in enumerate(values)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


@contextmanager
def stopping_before_commit(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing a table's rows, and expect the job to raise."""
    write_text = StoragePath.write_text

    def fail_or_write(path: StoragePath, text: str) -> None:
        if f"/{table}/" in path.path:
            raise InterruptedError("stopped by the test")
        write_text(path, text)

    with mock.patch.object(StoragePath, "write_text", fail_or_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_dicts(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def to_dicts(rows: Rows) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    selected = rows.select(list(columns)) if columns else rows
    return sorted(
        (tuple(row.values()) for row in to_dicts(selected)), key=_row_sort_key
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable[str]
) -> list:
    """Apply a column function to each input string and collect the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [result for (result,) in df.select(column_fn(df["text"])).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _row_sort_key(row: Iterable) -> list:
    return [(value is not None, _sortable(value)) for value in row]


def _sortable(value: object) -> object:
    if isinstance(value, float):
        return (math.isnan(value), 0 if math.isnan(value) else float(f"{value:.6g}"))
    return repr(value) if isinstance(value, (list, dict)) else value


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or repr(
            left
        ) == repr(right)
    return left == right


def assert_same_rows(actual: Rows | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = (
        to_sorted_tuples(actual)
        if isinstance(actual, Rows)
        else sorted(actual, key=_row_sort_key)
    )
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: Rows, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert_same_rows(to_sorted_tuples(result, *expected.columns), expected.fetchall())
