"""Tests for replication to table directories and to Derby databases embedded in the test JVM."""

import json
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.support import BUCKET, day, stopping_before_commit, to_sorted_tuples
from zonekit.operators.mapping import drop_null_columns
from zonekit.operators.replication import TenantReplicas
from zonekit.plans.replication import (
    replicate_snapshot,
    replicate_tenant_tables,
    resolve_choice,
)
from zonekit.sinks.jdbc import Database, JdbcTable
from zonekit.streaming.replication import replicate_incremental


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true", max_connections=2)


@pytest.fixture
def target(spark, database):
    return JdbcTable(spark, database, "landing", 'odd "name"')


@pytest.mark.parametrize("to_database", [False, True])
def test_snapshot_replication_is_idempotent_and_adds_column_on_first_non_null_value(
    tiny, target, to_database
):
    first_record = dict(record_id=1, net=Decimal("1.10"))
    tiny.add(
        "fund_trades",
        first_record,
        first_record,
        dict(record_id=2, note="late", loaded_at=day(4)),
    )
    for _ in range(2):
        totals_df = tiny.run(replicate_snapshot, target=target if to_database else None)
        assert to_sorted_tuples(totals_df.drop("load_day")) == [
            (1, 1, None, 1, 4),
            (2, 1, Decimal("2.20"), 0, 0),
        ]
    replica_df = target.read() if to_database else tiny.stored("replica/fund_trades")
    assert set(replica_df.columns) == {
        "record_id",
        "revision",
        "net",
        "note",
        "loaded_at",
    }


def test_late_rows_with_any_timestamp_are_replicated_exactly_once_after_interruption(
    tiny,
):
    tiny.add("fund_trades", dict(record_id=1, loaded_at=day(5)))
    tiny.run(replicate_snapshot)
    tiny.add("fund_trades", dict(record_id=2, loaded_at=day(5)), dict(record_id=3))
    with stopping_before_commit("replica/fund_trades"):
        tiny.run(replicate_snapshot)
    tiny.run(replicate_snapshot)
    assert to_sorted_tuples(tiny.stored("replica/fund_trades"), "record_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_rejects_target_written_from_another_work_dir(tiny, target, tmp_path):
    tiny.add_lines('{"id":1}')
    tiny.run(replicate_incremental, target=target)
    with pytest.raises(ValueError, match="another work folder"):
        tiny.query(
            replicate_incremental, work_dir=str(tmp_path / "other"), target=target
        )


def test_interruption_between_write_and_bookmark_creates_no_duplicates(
    tiny, target, monkeypatch
):
    original_append = target.append

    def append_then_fail(df, tag):
        original_append(df, tag=tag)
        raise InterruptedError("stopped by the test")

    tiny.add_lines('{"id":1,"amount":"5"}', '{"id":2,"coupon":"x"}', "{")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target, "append", append_then_fail)
        tiny.run(replicate_incremental, target=target)
    tiny.add_lines('{"id":3,"amount":5,"tags":[1]}')
    replica_df = tiny.run(replicate_incremental, target=target)
    replicated_rows = to_sorted_tuples(
        replica_df, "id", "amount_long", "amount_string", "tags_array"
    )
    assert replicated_rows == [(1, None, "5", None), (3, 5, None, "[1]")]
    quarantine_df = tiny.lake.screened_table("replica/portal_logs").quarantine()
    assert to_sorted_tuples(quarantine_df, "reason", "line") == [
        ("malformed", "{"),
        ("no_column:coupon", '{"id":2,"coupon":"x"}'),
    ]


def test_rejects_database_target_without_persistent_bookmark(tiny, target):
    with pytest.raises(ValueError, match="work_dir"):
        tiny.query(replicate_incremental, target=target)


def test_duplicates_staged_by_task_retry_do_not_reach_target(
    spark, target, monkeypatch
):
    original_write, repeat_counts = target._write, [2]

    def duplicate_first_append(df, table, mode, **options):
        for _ in range(
            repeat_counts.pop() if mode == "append" and repeat_counts else 1
        ):
            original_write(df, table, mode, **options)

    monkeypatch.setattr(target, "_write", duplicate_first_append)
    target.append(spark.range(2).selectExpr("id", "struct(id) AS nested"))
    assert to_sorted_tuples(target.read()) == [(0, '{"id":0}'), (1, '{"id":1}')]


@pytest.fixture
def asking(tiny):
    config = dict(
        replicate=True, repl_db_info=dict(db_name="warehouse", db_schema="landing")
    )
    tiny.add("bucket_configs", dict(body=json.dumps(config)))
    columns = [dict(name="id", type="bigint"), dict(name="unused", type="string")]
    for table_id, (name, keys) in enumerate(
        {"good": ["dt"], "clashing": ["id"]}.items()
    ):
        metadata = dict(location=f"s3://{BUCKET}/erp/{name}/", partition_keys=keys)
        tiny.add(
            "catalog_tables",
            dict(table_id=table_id, table_name=name, data_columns=columns, **metadata),
        )
    tiny.add_objects(
        {
            "erp/good/dt=1/a.csv": "x,id\na,1\nb,two\nc\n",
            "erp/clashing/id=1/a.csv": "id\n1",
        }
    )
    return tiny


def test_tenant_files_are_replicated_exactly_once_after_interruption(asking):
    with stopping_before_commit("replica_bookmarks"):
        asking.run(replicate_tenant_tables)
    asking.add_objects({"erp/good/dt=2/b.json": '{"id":3}'})
    for _ in range(2):
        report_df = asking.run(replicate_tenant_tables).filter("table_id = 0")
        assert to_sorted_tuples(report_df) == [
            (0, "warehouse", "landing.good", 2, 3, 1, 1, "id:long,dt:string")
        ]
    assert to_sorted_tuples(TenantReplicas(asking.lake).read(0)) == [
        (None, "1"),
        (1, "1"),
        (3, "2"),
    ]


def test_failing_table_does_not_block_other_tables(spark, asking, database):
    for _ in range(2):
        asking.run(replicate_tenant_tables, connect={"warehouse": database}.get)
    assert to_sorted_tuples(JdbcTable(spark, database, "landing", "good").read()) == [
        (None, "1"),
        (1, "1"),
    ]
    assert to_sorted_tuples(asking.stored("replica_failures"), "table_id") == [(1,)]


def test_split_column_name_collision_is_reported_without_data_loss(tiny):
    tiny.add_lines('{"v":5,"v_long":"own","gap":null}', '{"v":"5"}')
    tiny.run(resolve_choice)
    resolved_df = tiny.stored("portal_resolved").drop("line_id")
    assert resolved_df.columns == ["v_long_2", "v_string", "v_long"]
    assert to_sorted_tuples(resolved_df) == [(None, "5", None), (5, None, "own")]
    assert to_sorted_tuples(tiny.stored("portal_name_clashes")) == [
        ("v", "bigint", "v_long", "v_long_2")
    ]


def test_drops_all_null_struct_fields_and_preserves_null_structs(spark):
    schema = "device struct<os: string, serial: int>, hollow struct<gap: int>"
    df = spark.createDataFrame([(("a", None), (None,)), (None, None)], schema)
    assert to_sorted_tuples(drop_null_columns(df)) == [
        (None, None),
        ({"os": "a"}, {"gap": None}),
    ]


def test_drops_all_null_columns_but_preserves_empty_table_schema(spark):
    df = spark.createDataFrame([("", None)], "`a.b` string, gap int")
    assert drop_null_columns(df).columns == ["a.b"]
    assert drop_null_columns(df.filter("false")).columns == ["a.b", "gap"]
