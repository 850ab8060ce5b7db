"""Tests that splitting hot keys into blocks does not change results."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.handmade import populate_lake
from tests.support import assert_matches_sql, assert_same_rows, physical_plan
from zonekit.__main__ import discover_jobs
from zonekit.expected_sql import load_expected_sql
from zonekit.operators import grants, sequences
from zonekit.operators.sequences import (
    Sequences,
    count_after,
    count_before,
    next_non_null,
    previous_non_null,
)


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(sequences, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(grants, "_LISTS_PER_CHUNK", 1)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    values = [
        None if 1000 < i < 2000 else rng.choice([None, 1, 1, 2]) for i in range(3000)
    ]
    return [(rng.choice(keys), i or None, value) for i, value in enumerate(values)]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "key string, at int, value int")


def group_by_key(rows):
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


def test_scan_computes_measures_across_block_boundaries(rows, table):
    value = F.col("value")
    scanned_df = Sequences(table, ["key"], ["at"]).scan(
        table,
        before=previous_non_null(value),
        after=next_non_null(value),
        ones_before=count_before(value == 1),
        ones_after=count_after(value == 1),
    )
    expected = []
    for group in group_by_key(rows):
        for i, row in enumerate(group):
            windows = [
                [other[2] for other in window]
                for window in (group[:i][::-1], group[i + 1 :])
            ]
            nearest = [next(filter(None, window), None) for window in windows]
            expected.append((*row, *nearest, *(window.count(1) for window in windows)))
    assert "_block" in physical_plan(scanned_df)
    assert_same_rows(scanned_df, expected)


def test_periods_span_block_boundaries(rows, table):
    periods_df = Sequences(table, ["key"], ["at"]).periods(table, F.col("value"), "at")
    expected = []
    for group in group_by_key(rows):
        starts = [next(run) for _, run in groupby(group, lambda row: row[2])]
        ends = [*(row[1] for row in starts[1:]), None]
        non_null_periods = [(row, end) for row, end in zip(starts, ends) if row[2]]
        expected += [
            (*row, period_no, end)
            for period_no, (row, end) in enumerate(non_null_periods, start=1)
        ]
    assert_same_rows(
        periods_df.select(*table.columns, "period_no", "closed_at"), expected
    )


def test_hot_key_is_spread_across_partitions(table, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scanned_df = Sequences(table, ["key"], ["at"]).scan(
        table, before=previous_non_null(F.col("value"))
    )
    hot_key_pdf = (
        scanned_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("key == 'hot'")
    )
    assert hot_key_pdf["task"].value_counts().max() < len(hot_key_pdf) / 2


@pytest.mark.parametrize(
    "job",
    [
        "grant_history",
        "list_grants",
        "replay_dataset_lifecycle",
        "build_account_dimension",
        "build_star_schema",
        "build_data_vault",
    ],
)
def test_job_results_are_unchanged_when_keys_are_split_into_blocks(tiny, job):
    populate_lake(tiny)
    assert_matches_sql(
        tiny.query(discover_jobs()[job]),
        tiny.data_dir,
        load_expected_sql(partial=True)[job],
    )
