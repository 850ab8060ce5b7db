"""Tests for state persisted by ingestion, conversion and catalog jobs, using synthetic files."""

import pytest

from tests.support import (
    BUCKET,
    day,
    make_queue_message,
    stopping_before_commit,
    to_sorted_tuples,
)
from zonekit.operators.catalog import Catalog
from zonekit.operators.conversion import Converter, ObjectStore
from zonekit.operators.governed_sql import AccessDenied
from zonekit.plans import access, catalog, conversion, governed, ingestion, raw_tables
from zonekit.sources.folders import list_folder, with_file_content
from zonekit.storage import StoragePath

FILES = {
    "erp/sales-orders/y=2024/a.csv": "id|total\n1|2\n",
    "erp/sales-orders/y=2025/b.csv": "total|id|note\n2.5|2|x\n",
    "erp/sales-orders/y=2025/deep/c.csv": "id\n3\n",
    "wards/visits/v.xml": "<visit>1</visit>",
    "wards/visits/cut.xml": "<visit>",
    ".config/access-config.txt": "GRANT SELECT ON visits TO nurse",
}


@pytest.fixture
def landed(tiny):
    tiny.add("tenant_registry", dict(acronym="wealth", id="001"))
    tiny.add("lake_settings", dict(code="gluedb", acronym="hub"))
    tiny.add_objects(FILES)
    tiny.add("queue_messages", make_queue_message("m", *FILES))
    return tiny


def get_catalog_state(tiny):
    lake_catalog = Catalog(tiny.lake)
    columns_expr = (
        "array_join(transform(data_columns, c -> c.name || ':' || c.type), ' ')"
    )
    tables_df = lake_catalog.tables().selectExpr(
        "table_name", "file_format", columns_expr, "partition_keys"
    )
    partitions = to_sorted_tuples(lake_catalog.partitions(), "partition_values")
    return to_sorted_tuples(tables_df), [values for (values,) in partitions]


ORDERS = ("sales_orders", "csv", "id:bigint total:double note:string", ["y"])
VISITS = ("visits", "json", "visit:string", [])


@pytest.mark.parametrize("stopped_at", ["output_objects", "catalog_tables", "outcomes"])
def test_ingestion_recovers_from_interrupted_run(landed, stopped_at):
    landed.add_objects({"erp/sales-orders/y=1999/unannounced.csv": "other\n1"})
    with stopping_before_commit(stopped_at):
        landed.run(ingestion.ingest_arrivals)
    outcomes_df = landed.run(ingestion.ingest_arrivals)
    counts = to_sorted_tuples(outcomes_df.groupBy("outcome").count())
    assert counts == [("accepted", 4), ("forwarded", 1), ("unreadable", 1)]
    assert get_catalog_state(landed) == ([ORDERS, VISITS], [["2024"], ["2025"]])
    visits_df = (
        ObjectStore(landed.lake).listing("content").filter("object_key LIKE 'wards%'")
    )
    assert to_sorted_tuples(visits_df, "object_key", "content") == [
        ("wards/visits-gen-raw/v.xml", b"<visit>1</visit>"),
        ("wards/visits/cut.xml", b"<visit>"),
        ("wards/visits/v.json", b'{"visit": "1"}'),
    ]
    assert to_sorted_tuples(landed.run(access.access_command_log), "user_name") == [
        ("nurse",)
    ]


def test_downstream_jobs_read_converted_and_registered_data(landed):
    landed.run(ingestion.ingest_arrivals)
    assert to_sorted_tuples(
        landed.run(raw_tables.scan_catalog_tables), "object_key", "column_values"
    ) == [
        ("erp/sales-orders/y=2024/a.csv", ["1", "2", None]),
        ("erp/sales-orders/y=2025/b.csv", ["2", "2.5", "x"]),
        ("wards/visits/v.json", ["1"]),
    ]
    assert landed.run(catalog.sync_remove_missing).isEmpty()
    sql = "SELECT total, y FROM sales_orders WHERE id IN (SELECT visit FROM visits)"
    assert to_sorted_tuples(
        landed.run(governed.governed_sql, user="nurse", sql=sql)
    ) == [(2.0, "2024")]
    assert landed.run(governed.governed_sql, user="clerk", sql=sql).isEmpty()
    with pytest.raises(AccessDenied):
        landed.run(governed.governed_sql, user="nurse", sql=sql, tenant="clinic")


def test_data_and_policy_files_from_unknown_tenants_are_ignored(tiny):
    tiny.add_objects(FILES)
    tiny.add("queue_messages", make_queue_message("m", *FILES))
    tiny.run(ingestion.ingest_arrivals)
    assert set(to_sorted_tuples(ObjectStore(tiny.lake).listing(), "state")) == {
        ("untouched",)
    }
    assert get_catalog_state(tiny) == ([], [])
    assert tiny.run(access.access_command_log).isEmpty()


def test_conversion_overwrites_target_key_and_reprocesses_new_uploads(tiny):
    tiny.add_objects({"a/b/c.xml": "<first>1</first>", "a/b/c.json": '{"replaced":1}'})
    tiny.run(conversion.convert_and_archive)
    assert to_sorted_tuples(tiny.run(catalog.infer_nested_schemas), "field_path") == [
        ("first",)
    ]
    tiny.add_objects({"a/b/c.xml": "<second>2</second>"}, modified_at=day(2))
    formats = to_sorted_tuples(
        tiny.run(catalog.detect_file_formats), "object_key", "file_format"
    )
    assert formats == [("a/b/c.json", "json"), ("a/b/c.xml", "other")]
    tiny.run(conversion.convert_and_archive)
    assert to_sorted_tuples(tiny.run(catalog.infer_nested_schemas), "field_path") == [
        ("second",)
    ]


def test_supports_custom_converters(tiny):
    tiny.add_objects({"a/b/c.log": "quiet", "a/b/d.xls": ""})
    uppercase_converter = Converter(
        "txt", lambda content: (content.decode().upper(), 1)
    )
    tiny.run(conversion.convert_and_archive, converters={"log": uppercase_converter})
    store = ObjectStore(tiny.lake)
    assert to_sorted_tuples(store.converted(), "object_key", "content") == [
        ("a/b/c.txt", b"QUIET")
    ]
    assert to_sorted_tuples(store.failures(), "object_key", "reason") == [
        ("a/b/d.xls", "unsupported_format")
    ]


def test_new_objects_are_exported_to_filesystem(tiny, tmp_path):
    tiny.add_objects({"a/b/k=1/c d%.xml": "<c/>", "a//e.xml": "<e/>"})
    tiny.add_objects({"a/b/escaping.xml": "<f/>"}, bucket="..")
    export_dir = tmp_path / "my files"
    for _ in range(2):
        tiny.run(conversion.convert_and_archive, export_dir=str(export_dir))
    exported_df = with_file_content(
        list_folder(StoragePath(tiny.spark, str(export_dir)))
    )
    assert to_sorted_tuples(exported_df, "object_key", "content") == [
        ("a/-gen-raw/e.xml", b"<e/>"),
        ("a/b-gen-raw/k=1/c d%.xml", b"<c/>"),
        ("a/b/k=1/c d%.json", b'{"c": null}'),
    ]
    assert to_sorted_tuples(tiny.stored("export_failures"), "bucket", "object_key") == [
        ("..", "a/b-gen-raw/escaping.xml"),
        ("..", "a/b/escaping.json"),
        (BUCKET, "a//e.json"),
    ]
    assert not (tmp_path / "a").exists()


def test_markdown_skipped_by_default_converters_is_converted_to_json_lines(tiny):
    tiny.add_objects({"a/b/c.MD": "# One\ntext\n## Two", "a/b/d.md": b"\xff"})
    tiny.run(conversion.convert_and_archive)
    assert to_sorted_tuples(
        tiny.run(conversion.convert_markdown), "status", "json_key", "sections"
    ) == [
        ("converted", "a/b/c.json", 2),
        ("unreadable", None, None),
    ]


def test_dead_letters_are_deduplicated(tiny):
    tiny.add(
        "queue_messages",
        *[dict(message_id="dead", body="{")] * 10,
        make_queue_message("fine", "a/b/c"),
    )
    tiny.add("queue_messages", *[dict(message_id="young", body="{}")] * 9)
    for _ in range(2):
        tiny.run(ingestion.dead_letter_messages)
    assert to_sorted_tuples(tiny.stored("dead_letters"), "body", "error") == [
        ("{", "malformed_body")
    ]
    assert to_sorted_tuples(tiny.stored("messages_to_retry"), "message_id") == [
        ("young",)
    ]


def test_catalog_tracks_dataset_lifecycle(landed):
    landed.add_objects({"pos/sales_orders/rival.csv": "a\n1"}, modified_at=day(2))
    for _ in range(2):
        landed.run(catalog.register_datasets)
        assert get_catalog_state(landed) == ([ORDERS], [["2024"], ["2025"]])
    rejected = to_sorted_tuples(
        landed.stored("rejected_datasets"), "location", "reason"
    )
    assert rejected == [(f"s3://{BUCKET}/pos/sales_orders/", "name_taken")]

    landed.add_objects({"erp/sales-orders/y=2026/d.csv": "paid,id\ntrue,A7\n"})
    assert [landed.run(catalog.register_partitions).count() for _ in range(2)] == [1, 0]
    misplaced = to_sorted_tuples(landed.stored("misplaced_files"), "object_key")
    assert misplaced == [("erp/sales-orders/y=2025/deep/c.csv",)]

    schema_changes = [
        landed.run(catalog.sync_table_schemas).filter("change_kind <> 'kept'")
        for _ in range(2)
    ]
    assert [df.count() for df in schema_changes] == [2, 0]
    assert (
        get_catalog_state(landed)[0][0][2]
        == "id:string total:double note:string paid:boolean"
    )

    landed.add_policy("no slash", "erp/sales-orders", name="cleanup.txt")
    first_run_df, rerun_df = (landed.run(catalog.purge_datasets) for _ in range(2))
    assert to_sorted_tuples(first_run_df, "outcome", "partitions_dropped") == [
        ("dropped", 3),
        ("malformed", 0),
    ]
    assert to_sorted_tuples(rerun_df, "outcome", "partitions_dropped") == [
        ("malformed", 0),
        ("not_found", 0),
    ]
    assert get_catalog_state(landed) == ([], [])


def test_schema_is_inferred_from_later_file_when_first_is_empty(tiny):
    tiny.add("tenant_registry", dict(acronym="wealth"))
    tiny.add_objects({"a/t/_SUCCESS": ""})
    tiny.run(catalog.register_datasets)
    assert get_catalog_state(tiny) == ([("t", "unknown", "", [])], [])
    tiny.add_objects({"a/t/f.json": '{"id":1}'})
    tiny.run(catalog.register_datasets)
    assert get_catalog_state(tiny) == ([("t", "json", "id:bigint", [])], [])


def test_sync_removes_tables_and_partitions_without_data(landed):
    prefix = f"s3://{BUCKET}/erp/"
    landed.add(
        "catalog_tables",
        dict(table_id=1, table_name="kept", location=f"{prefix}sales-orders/"),
        dict(table_id=2, table_name="gone", location=f"{prefix}sales_orders/"),
        dict(
            table_id=3,
            table_name="typed",
            location=f"{prefix}typed/",
            file_format="parquet",
        ),
    )
    partition_rows = [
        dict(partition_values=[y], location=f"{prefix}sales-orders/y={y}")
        for y in ("2024", "202")
    ]
    landed.add(
        "catalog_partitions",
        *(row | {"table_id": n} for row in partition_rows for n in (1, 2)),
    )
    assert [landed.run(catalog.sync_remove_missing).count() for _ in range(2)] == [4, 0]
    tables, partitions = get_catalog_state(landed)
    assert ([table[0] for table in tables], partitions) == (
        ["kept", "typed"],
        [["2024"]],
    )


def test_crawl_stores_format_and_partition_metadata(landed):
    landed.run(catalog.crawl_datasets)
    metadata = to_sorted_tuples(
        landed.stored("crawled_tables"), "delimiter", "has_header", "partition_keys"
    )
    assert metadata == [("|", True, ["y"])]
    assert landed.stored("crawled_partitions").count() == 3
