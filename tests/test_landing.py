"""Tests for registering on-disk landing zone folders as governed tables."""

import os
from itertools import count

import pytest

from tests.support import to_sorted_tuples
from zonekit.operators.landing import LandingZone
from zonekit.storage import StoragePath


@pytest.fixture
def root(tmp_path):
    return tmp_path / "a bucket"


@pytest.fixture
def zone(spark, tiny, root):
    return LandingZone(
        StoragePath(spark, str(root)), "sales-s3-raw", tiny.lake.database("raw")
    )


@pytest.fixture
def drop(root):
    mtimes = count(1_700_000_000)

    def write_file(key, text):
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(text)
        os.utime(root / key, (0, next(mtimes)))

    return write_file


def test_dataset_is_discovered_governed_purged_and_reregistered(zone, drop, root):
    drop("erp/sales-orders/m=01/a.csv", 'Id|code|note\n1|007|"two\nlines"\n2|8| x \n')
    drop("erp/sales-orders/m=01/_SUCCESS", "")
    drop("erp/sales-orders/m=01/stray.md", "# Notes\nnot a row\n")
    assert zone.refresh() == ["sales_orders"]
    orders_df = zone.table("sales_orders")
    assert (
        orders_df.schema.simpleString()
        == "struct<id:bigint,code:string,note:string,m:string>"
    )

    drop("erp/sales-orders/late/b.CSV", "Id|code|note\n3|9|\n")
    drop(
        "erp/.config/access-config.txt",
        "GRANT SELECT ON sales_orders ROWS id <> 2 TO ann",
    )
    zone.refresh()
    assert to_sorted_tuples(zone.query_as("ann", "TABLE sales_orders")) == [
        (1, "007", "two\nlines", "01"),
        (3, "9", None, "late"),
    ]
    assert zone.query_as("bob", "TABLE sales_orders").isEmpty()

    drop(".config/cleanup.txt", "erp/sales-orders")
    assert zone.refresh() == zone.database.table_names() == []
    assert (root / "erp/sales-orders/m=01/a.csv").exists()

    drop("erp/sales-orders/m=02/c.csv", "Id|code|note\n4|9|\n")
    zone.refresh()
    assert zone.table("sales_orders").count() == 4


def test_each_file_format_uses_matching_reader(spark, zone, drop, root):
    drop("a/bare/f.tsv", "1\ttrue\n")
    drop("a/nested/f.json", '{"a": {"b": 1}}\n')
    spark.range(1).write.parquet(str(root / "a/columnar/k=v"))
    spark.range(1).write.orc(str(root / "a/striped"))
    schemas = {name: zone.table(name).schema.simpleString() for name in zone.refresh()}
    assert schemas == {
        "bare": "struct<col0:bigint,col1:boolean>",
        "nested": "struct<a:struct<b:bigint>>",
        "columnar": "struct<id:bigint,k:string>",
        "striped": "struct<id:bigint>",
    }


def test_recrawl_widens_types_without_reformatting_values(zone, drop):
    drop("a/t/1.csv", "id,qty,rate\n1,2,0.5\n")
    zone.refresh()
    drop("a/t/2.csv", "id,qty,rate\n2,1.50,2.0\n")
    zone.refresh(crawl_again=True)
    assert to_sorted_tuples(zone.table("t")) == [(1, "2", 0.5), (2, "1.50", 2.0)]


def test_policy_applies_at_any_depth_and_stays_enforced_after_overwrite(zone, drop):
    drop("a/t/y=1/f.csv", "id\n1\n")
    for policy in ("GRANT SELECT ON t TO ann", ""):
        drop("a/t/y=1/deep/.config/access-config.txt", policy)
        zone.refresh()
        assert [zone.query_as(user, "TABLE t").count() for user in ("ann", "bob")] == [
            1,
            0,
        ]


def test_refresh_uses_majority_layout_and_reports_excluded_files(zone, drop, root):
    excluded_files = {
        "a/t/misplaced.csv": "misplaced",
        "a/t/y=1/f.json": "other_format",
        "a/t/y=1/_f.csv": "hidden_name",
        "a/t/y=1/f.pdf": "unsupported_format",
        "a/visits/cut.xml": "not_converted",
        "b/t/f.csv": "name_taken",
    }
    for key in (*excluded_files, "a/t/y=1/f.csv", "a/t/y=2/f.csv"):
        drop(key, "id\n1\n")
    drop("a/visits/v.xml", "<visit>1</visit>")
    assert zone.refresh() == ["t", "visits"]
    assert dict(to_sorted_tuples(zone.left_out())) == excluded_files
    assert to_sorted_tuples(zone.table("t")) == [(1, "1"), (1, "2")]
    assert (
        to_sorted_tuples(zone.table("visits")) == [("1",)]
        and (root / "a/visits-gen-raw/v.xml").exists()
    )


def test_reordered_csv_header_raises_on_read(zone, drop):
    drop("a/t/1.csv", "id,qty\n1,2\n")
    zone.refresh()
    drop("a/t/2.csv", "qty,id\n3,4\n")
    zone.refresh()
    with pytest.raises(Exception, match="header"):
        zone.table("t").collect()


def test_grants_apply_to_dataset_with_sanitized_name(zone, drop):
    drop("a/Big-Deals/1.csv", "id\n1\n2\n")
    drop(".config/access-config.txt", "GRANT SELECT ON Big_Deals ROWS id = 1 TO ann")
    zone.refresh()
    assert to_sorted_tuples(zone.query_as("ann", "TABLE Big_Deals")) == [(1,)]
