"""Tests for the tables and quarantines that jobs write as side outputs. All input is synthetic."""

from tests.support import (
    BUCKET,
    make_queue_message,
    sheet_row,
    to_sorted_tuples,
    workbook,
)
from zonekit.plans import conversion, curation, modelling, raw_tables, vault
from zonekit.streaming.ingestion import ingest_stream


def get_quarantined_rows(tiny, table_name, *columns):
    return to_sorted_tuples(
        tiny.lake.screened_table(table_name).quarantine(),
        "object_key",
        "reason",
        *columns
    )


def test_ingest_stream_stores_bad_messages_and_quarantines_failed_objects(tiny):
    tiny.add("tenant_registry", dict(acronym="wealth"))
    tiny.add_objects({"a/b/cut.xml": "<a>", "a/b/fine.csv": "id\n1"})
    bad_message = dict(message_id="bad", body="{")
    tiny.add(
        "queue_messages",
        make_queue_message("m", "a/b/cut.xml", "a/b/fine.csv"),
        bad_message,
        bad_message,
    )
    tiny.run(ingest_stream)
    assert to_sorted_tuples(tiny.stored("bad_messages"), "body", "error") == [
        ("{", "malformed_body")
    ]
    assert get_quarantined_rows(tiny, "streamed_outcomes") == [
        ("a/b/cut.xml", "unreadable")
    ]


def test_readers_quarantine_unreadable_files_and_malformed_records(tiny):
    price_files = {
        "custody/fund-prices/a.csv": "nav\n1\n2,3",
        "custody/fund-prices/b.csv": b"\xff",
    }
    tiny.add_objects(
        {"a/b/cut.xml": "<VisitRecord>", "a/b/cut.xlsx": "PK", **price_files}
    )
    tiny.run(conversion.read_xml_observations)
    tiny.run(conversion.read_workbook_cells)
    tiny.run(raw_tables.rewrite_evolving_dataset)
    assert get_quarantined_rows(tiny, "observations") == [("a/b/cut.xml", "unreadable")]
    assert get_quarantined_rows(tiny, "workbook_cells") == [
        ("a/b/cut.xlsx", "unreadable")
    ]
    assert get_quarantined_rows(tiny, "curated/fund_prices", "line") == [
        ("custody/fund-prices/a.csv", "broken_record", "2,3"),
        ("custody/fund-prices/b.csv", "unreadable_file", None),
    ]


def test_markdown_is_stored_by_section_excluding_archived_and_unreadable_files(tiny):
    files = {"w/b/a.md": b"# One\n~~~\n# code\n~~~\n### Deep ##", "w/b/b.md": b"\xff"}
    files |= {"w/b/empty.md": b"", "w/b-gen-raw/a.md": b"# Old"}
    tiny.add(
        "markdown_objects",
        *(dict(object_key=key, content=content) for key, content in files.items())
    )
    assert to_sorted_tuples(
        tiny.run(conversion.read_markdown_sections).drop("bucket", "object_key")
    ) == [
        (1, 1, "One", [], "~~~\n# code\n~~~"),
        (2, 3, "Deep", ["One"], None),
    ]
    assert get_quarantined_rows(tiny, "markdown_sections") == [
        ("w/b/b.md", "unreadable")
    ]


def test_budget_table_preserves_all_cells_and_corrupt_workbooks_are_quarantined(tiny):
    sheet = workbook(
        sheet_row(1, "amount", "currency", "currency", None, "bucket", "unused"),
        sheet_row(2, 1.5, "EUR", "repeated", "no heading", "own"),
        sheet_row(3, "n/a"),
    )
    tiny.add_objects(
        {"ledger/budget-lines/a.xlsx": sheet, "ledger/budget-lines/b.xlsx": "PK"}
    )
    tiny.run(conversion.query_converted_workbooks)
    columns = [
        "amount",
        "amount_other",
        "currency",
        "col2",
        "col3",
        "bucket",
        "bucket_",
        "unused",
    ]
    assert to_sorted_tuples(
        tiny.lake.database("raw").read("budget_lines"), *columns
    ) == [
        (None, "n/a", None, None, None, BUCKET, None, None),
        (1.5, None, "EUR", "repeated", "no heading", BUCKET, "own", None),
    ]
    assert get_quarantined_rows(tiny, "raw/budget_sheets") == [
        ("ledger/budget-lines/b.xlsx", "unreadable")
    ]


def test_account_jobs_store_cycles_keyless_changes_hubs_and_links(tiny):
    parent_by_account = {1: 2, 2: 1, 3: 1, 4: None}
    accounts = [
        dict(account_id=child, parent_id=parent)
        for child, parent in parent_by_account.items()
    ]
    tiny.add("crm_accounts", *accounts, dict(account_name="keyless"))
    tiny.run(modelling.build_hierarchy_bridge)
    tiny.run(curation.merge_account_changes, cutoffs=())
    tiny.run(vault.build_data_vault, cutoffs=())
    assert to_sorted_tuples(tiny.stored("star/account_cycles")) == [(1, 2), (2, 2)]
    assert to_sorted_tuples(tiny.stored("curated/keyless_changes"), "account_name") == [
        ("keyless",)
    ]
    hubs = dict(
        to_sorted_tuples(
            tiny.stored("crm_vault/hub_account"), "hub_key", "business_key"
        )
    )
    assert sorted(hubs.values()) == ["1", "2", "3", "4"]
    links = to_sorted_tuples(
        tiny.stored("crm_vault/link_parent"), "account_key", "parent_key"
    )
    assert sorted(hubs[child] + hubs[parent] for child, parent in links) == [
        "12",
        "21",
        "31",
    ]


def test_normalization_stores_value_counts_for_conflicting_attributes(tiny):
    names = enumerate(["Alpha", "Alpha", "Alfa"])
    tiny.add(
        "fund_trades",
        *(dict(trade_id=i, ticker="A", fund_name=name) for i, name in names)
    )
    tiny.run(modelling.build_normalized_model)
    conflicts_df = tiny.stored("normalized/conflicts")
    assert to_sorted_tuples(conflicts_df) == to_sorted_tuples(
        tiny.query(modelling.normalized_key_conflicts)
    )
    assert to_sorted_tuples(conflicts_df, "trades") == [(1,), (2,)]
