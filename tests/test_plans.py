"""Tests for the query plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import BUCKET, make_queue_message, physical_plan, to_sorted_tuples
from zonekit.__main__ import main
from zonekit.frames import (
    join_null_safe,
    join_spread,
    build_range_filter,
    with_group_extremum,
)
from zonekit.plans import catalog, governed, ingestion, quality, raw_tables, replication


@pytest.mark.parametrize(
    "job",
    [
        ingestion.route_objects,
        ingestion.resolve_tenants,
        ingestion.reconcile_notifications,
        catalog.replay_dataset_lifecycle,
    ],
)
def test_metadata_only_jobs_prune_content_column(tiny, job):
    assert "content" not in "".join(
        re.findall("ReadSchema.*", physical_plan(tiny.query(job)))
    )


@pytest.mark.parametrize(
    "job",
    [
        raw_tables.scan_catalog_tables,
        raw_tables.query_partition_range,
        replication.replica_schema_drift,
    ],
)
def test_records_are_parsed_once_without_python_udfs(tiny, job):
    plan = physical_plan(tiny.query(job))
    assert plan.count("jsonObjectKeys") == 1 and "Python" not in plan


def test_row_grant_and_dataset_prefix_filters_are_pushed_down(tiny):
    tiny.add_policy("GRANT SELECT ON fund_trades ROWS desk = 'east' TO desk_analyst")
    assert "EqualTo(desk,east)" in physical_plan(
        tiny.query(governed.governed_sql_rollup)
    )
    pushed_filter = "StringStartsWith(object_key,custody/fund-prices/)"
    assert pushed_filter in physical_plan(tiny.query(raw_tables.query_partition_range))


def test_partition_filter_is_applied_before_parsing(tiny):
    columns = [dict(name="id", type="bigint")]
    location = f"s3://{BUCKET}/a/t/"
    table = dict(
        table_name="t", location=location, data_columns=columns, partition_keys=["dt"]
    )
    tiny.add("catalog_tables", table)
    df = tiny.query(
        governed.governed_sql, user="ann", sql="SELECT id FROM t WHERE dt = 'today'"
    )
    plan = physical_plan(df)
    assert plan.index("today") < plan.index("regexp_extract")


def test_top_values_apply_partial_limit_before_ranking(tiny):
    assert re.search(
        "row_number.*10, Partial", physical_plan(tiny.query(quality.profile_top_values))
    )


def test_join_with_aggregate_splits_skewed_partition(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(100_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_null_safe(df, df.groupBy("key").agg(F.count("*")), ["key"], "left")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_arrivals,
        catalog.register_datasets,
        catalog.sync_table_schemas,
        quality.validate_files,
        quality.classify_columns_learned,
        replication.replicate_tenant_tables,
    ],
)
def test_file_content_is_shuffled_at_most_once_by_object_key(
    tiny, session_settings, monkeypatch, job
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tiny.add("tenant_registry", dict(acronym="wealth"))
    tiny.add(
        "catalog_tables", dict(table_name="known", location=f"s3://{BUCKET}/a/known/")
    )
    tiny.add_objects(dict.fromkeys(["a/known/f.csv", "a/new/f.csv"], "id\n1"))
    tiny.add("queue_messages", make_queue_message("m", "a/known/f.csv", "a/new/f.csv"))
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    tiny.run(job)
    assert any("content#" in plan for plan in plans)
    for plan in plans:
        shuffles = re.findall(
            r"Exchange\nInput.*\b(content#\d+).*\nArguments: hashpart(.*)", plan
        )
        assert len(shuffles) == len(dict(shuffles))
        assert all(re.search("object_key|origin_key", key) for _, key in shuffles)


def test_hot_key_is_spread_across_partitions_without_aqe(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr("id", "array(0, NULL, id)[id % 3] AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = join_spread(df, lookup_df, ["key"], ["id"], "left")
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(lookup_df, "key", "left")
    )
    with_max_df = with_group_extremum(df, "last", F.col("id"), ["key"], ["id"], F.max)
    assert to_sorted_tuples(with_max_df.filter("key = 0").groupBy("last").count()) == [
        (29_997, 10_000)
    ]
    for result_df in (joined_df, with_max_df):
        sizes = [
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(sizes) < sum(sizes) / 4


def test_range_filter_excludes_gap_between_outlier_and_other_values(spark):
    batch_df = spark.createDataFrame([(3,), (9_990,), (9_992,), (None,)], "id long")
    stored_df = spark.range(10_000).union(batch_df.filter("id IS NULL"))
    filtered_df = stored_df.filter(build_range_filter(batch_df, "id"))
    assert to_sorted_tuples(filtered_df) == [(None,), (3,), (9_990,), (9_992,)]


def test_job_runs_from_command_line(tiny, capsys):
    tiny.add_policy("GRANT SELECT ON visits TO nurse")
    main(["stream_access_commands", "--data", tiny.data_dir, "--work", tiny.work_dir])
    assert "nurse" in capsys.readouterr().out
