from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import stopping_before_commit, to_sorted_tuples
from zonekit.operators.loading import KeyedTable
from zonekit.sinks import tables
from zonekit.sinks.delimited import DelimitedTable
from zonekit.storage import materialize, get_shared_folder


def test_uncommitted_write_is_invisible_and_tagged_write_is_idempotent(spark, tiny):
    tiny.lake.table("t").append(spark.range(1), tag="first", bookmark="a")
    with stopping_before_commit("t"):
        tiny.lake.table("t").append(spark.range(1, 2), tag="second", bookmark="b")
    assert (to_sorted_tuples(tiny.stored("t")), tiny.lake.table("t").bookmark) == (
        [(0,)],
        "a",
    )
    for _ in range(2):
        tiny.lake.table("t").append(spark.range(1, 2), tag="second", bookmark="b")
    assert (to_sorted_tuples(tiny.stored("t")), tiny.lake.table("t").bookmark) == (
        [(0,), (1,)],
        "b",
    )


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, tiny):
    table = tiny.lake.table("t").replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (to_sorted_tuples(table.read()), to_sorted_tuples(snapshot_df)) == (
        [(10,), (11,)],
        [(0,), (1,)],
    )
    assert len(table.superseded()) == 1


def test_empty_partitioned_table_keeps_schema_and_partition_values_stay_strings(
    spark, tiny
):
    df = spark.createDataFrame(
        [("01", 1), (None, 2), ("a/b=c", 3)], "`m.n` string, id int"
    )
    table = tiny.lake.table("t", partition_by=["m.n"])
    assert table.replace(df.filter("false")).read().dtypes == df.dtypes
    assert to_sorted_tuples(table.append(df).read()) == to_sorted_tuples(df)


def test_evidence_columns_are_stored_only_for_rejected_rows(spark, tiny):
    df = spark.createDataFrame(
        [(1, None, "a"), (2, "bad", "b")], "id int, reason string, line string"
    )
    table = tiny.lake.screened_table("t", evidence=["line"]).replace(df)
    assert (to_sorted_tuples(table.read()), to_sorted_tuples(table.quarantine())) == (
        [(1,)],
        [(2, "bad", "b")],
    )
    assert to_sorted_tuples(table.screened(), "line") == [(None,), ("b",)]


def test_upserts_ignore_older_rows_and_survive_compaction(spark, tiny, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNMERGED_COMMITS", 2)
    batches = [
        [(1, 2, "new"), (None, 1, "a")],
        [(1, 1, "late")],
        [(None, 2, "b")],
        [(2, 1, "c")],
    ]
    for batch_id, batch in enumerate(batches):
        table = KeyedTable(tiny.lake.work / "t", ["id"], ["at"])
        table.upsert(
            spark.createDataFrame(batch, "id int, at int, text string"),
            tag=f"b{batch_id}",
        )
    assert to_sorted_tuples(table.read()) == [
        (None, 2, "b"),
        (1, 2, "new"),
        (2, 1, "c"),
    ]
    assert len(table.superseded()) == 3 and table.has("b0")


def test_arbitrary_text_round_trips_through_delimited_files(spark, tiny):
    rng, tokens = Random(0), [
        *'|""\\\r\n #a\t\'\0',
        "NULL",
        "\\N",
        "\U0001f600",
        "\r\n",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(10_000)]
    rows = [*zip(texts, reversed(texts)), (None, None), ("long" * 100_000, None)]
    source_df = spark.createDataFrame(rows, "a string, b string")
    table = DelimitedTable(tiny.lake.work / "t").replace(source_df)
    assert to_sorted_tuples(
        tiny.lake.database("raw").register("t", table)
    ) == to_sorted_tuples(source_df)


def test_dropping_registered_table_never_deletes_files(spark, tiny):
    database = tiny.lake.database("raw")
    table = tiny.lake.table("t").replace(spark.range(3))
    database.register("t", table)
    database.drop("t")
    assert (database.table_names(), table.read().count()) == ([], 3)
    spark.range(1).write.saveAsTable(f"{database.name}.managed")
    with pytest.raises(ValueError, match="would delete"):
        database.drop("managed")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialize(spark.range(3)).inputFiles()[0].startswith(checkpoint_uri)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_reuses_fallback_dir_and_leaves_conf_unchanged():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    [shared_dir] = {Path(str(get_shared_folder(session))) for _ in range(2)}
    assert shared_dir.is_dir() and session.conf == {}
