"""Tests for ingesting an on-disk folder of mixed-format files. All test files are synthetic."""

import os

from tests.support import BUCKET, sheet_row, to_sorted_tuples, workbook
from zonekit.operators.dropped_folder import DropFolder
from zonekit.storage import StoragePath

# Ordered by modification time, oldest first.
FILES = {
    "a/t/y=1/_first 100%.csv": b"id,name\n1,x\nbroken\n",
    "a/t/y=1/m=2/second.json": b'{"id":2.5}',
    "a/t/empty.txt": b"",
    "a/t/latin.csv": b"\xe9",
    "a/t/old.xls": b"",
    "a/docs/v.xml": b"<v>older</v>",
    "a/docs/v.XML": b"<v>newer</v>",
    "a/docs/v.json": b'{"v":"by hand"}',
    "a/docs/cut.xml": b"<v>",
    "a/docs-gen-raw/v.xml": b"<v>archived before</v>",
    "a/sheets/s.xlsx": workbook(
        sheet_row(1, "Cost, in EUR"), sheet_row(2, "1,5"), sheet_row(4, 2)
    ),
}


def test_ingest_reports_every_file_and_is_idempotent(spark, tmp_path):
    bucket = tmp_path / "dropped" / BUCKET
    for mtime, (key, content) in enumerate(FILES.items()):
        (bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket / key).write_bytes(content)
        os.utime(bucket / key, (0, mtime))

    def read_bucket_files():
        files = (path for path in bucket.rglob("*") if path.is_file())
        return {str(path.relative_to(bucket)): path.read_bytes() for path in files}

    folder = DropFolder(
        *(StoragePath(spark, str(tmp_path / x)) for x in ("dropped", "work"))
    )
    assert to_sorted_tuples(
        folder.ingest(), "object_key", "outcome", "data_key", "table_rows"
    ) == [
        ("a/docs/cut.xml", "unreadable", None, None),
        ("a/docs/v.XML", "converted", "a/docs/v.json", 1),
        ("a/docs/v.json", "replaced", None, None),
        ("a/docs/v.xml", "replaced", None, None),
        ("a/sheets/s.xlsx", "converted", "a/sheets/s.csv", 3),
        ("a/t/empty.txt", "cataloged", "a/t/empty.txt", 0),
        ("a/t/latin.csv", "unreadable", None, None),
        ("a/t/old.xls", "unsupported_format", None, None),
        ("a/t/y=1/_first 100%.csv", "cataloged", "a/t/y=1/_first 100%.csv", 1),
        ("a/t/y=1/m=2/second.json", "cataloged", "a/t/y=1/m=2/second.json", 1),
    ]
    snapshot = read_bucket_files()
    assert set(FILES.values()) <= set(snapshot.values())
    assert set(FILES) - set(snapshot) == {
        "a/docs/v.xml",
        "a/docs/v.XML",
        "a/sheets/s.xlsx",
    }
    assert snapshot["a/docs-gen-raw/v.xml"] == b"<v>older</v>"

    rerun_df = folder.ingest()
    assert (
        read_bucket_files() == snapshot
        and rerun_df.filter("outcome = 'converted'").isEmpty()
    )
    assert to_sorted_tuples(rerun_df.groupBy().sum("table_rows")) == [(6,)]
    mixed_df, docs_df, sheets_df = (
        folder.read(f"s3://{BUCKET}/a/{x}/") for x in ("t", "docs", "sheets")
    )
    assert to_sorted_tuples(mixed_df, "id", "name", "y", "m") == [
        (1.0, "x", "1", None),
        (2.5, None, "1", "2"),
    ]
    assert to_sorted_tuples(docs_df) == [("newer",)]
    assert to_sorted_tuples(sheets_df, "cost, in eur") == [(None,), ("1,5",), ("2",)]


def test_key_conflicts_and_input_files_are_computed_once(
    spark, tmp_path, written_plans
):
    bucket = tmp_path / "dropped" / BUCKET
    for key, content in (FILES | {"a/t/twice.json": b'{"id":null}\n' * 2}).items():
        (bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket / key).write_bytes(content)
        os.utime(bucket / key, (0, 0))
    folder = DropFolder(
        *(StoragePath(spark, str(tmp_path / x)) for x in ("dropped", "work"))
    )
    assert set(
        to_sorted_tuples(folder.ingest(), "object_key", "outcome", "table_rows")
    ) >= {
        ("a/docs/cut.xml", "unreadable", None),
        ("a/docs/v.XML", "replaced", None),
        ("a/docs/v.xml", "converted", 1),
        ("a/t/empty.txt", "cataloged", 0),
        ("a/t/twice.json", "cataloged", 2),
    }
    assert sum("max_by(" in plan for plan in written_plans) == 1
    assert sum("collect_list(sheet_md5" in plan for plan in written_plans) == 1


def test_empty_folder_produces_no_outcomes_or_tables(spark, tmp_path):
    (tmp_path / "dropped").mkdir()
    folder = DropFolder(
        *(StoragePath(spark, str(tmp_path / x)) for x in ("dropped", "work"))
    )
    assert folder.ingest().isEmpty() and folder.tables.read().isEmpty()
