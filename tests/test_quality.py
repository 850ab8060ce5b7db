"""Tests for quarantines, estimates and the ML classifier. Names and addresses are fictitious."""

import re
from bisect import bisect_left, bisect_right
from math import isfinite

import pytest

from tests.brute_force.datasets import (
    classes,
    populated_catalog_columns,
    compute_column_profiles,
)
from tests.brute_force.files import group_by_key, record_files, table
from tests.support import (
    BUCKET,
    assert_same_rows,
    day,
    connect_duckdb,
    physical_plan,
    to_sorted_tuples,
)
from zonekit import Lake
from zonekit.expected_sql import load_expected_sql
from zonekit.operators.conversion import ObjectStore
from zonekit.operators.profiling import profile_files
from zonekit.plans import quality
from zonekit.streaming.profiling import profile_new_arrivals


def test_bad_records_are_quarantined_with_object_key_record_number_and_reason(tiny):
    columns = [dict(name="id", type="bigint")]
    tiny.add(
        "catalog_tables",
        dict(table_name="t", location=f"s3://{BUCKET}/a/t/", data_columns=columns),
    )
    tiny.add_objects({"a/t/f.csv": "id\n1\n2,3\nfour\n"})
    tiny.run(quality.validate_files)
    quarantine_df = tiny.lake.screened_table("file_verdicts").quarantine()
    assert to_sorted_tuples(
        quarantine_df, "object_key", "record_no", "reason", "line"
    ) == [
        ("a/t/f.csv", 2, "broken", "2,3"),
        ("a/t/f.csv", 3, "mistyped", "four"),
    ]


def test_valid_records_are_typed_and_rejected_records_keep_raw_line(tiny):
    tiny.add_lines(
        '{"id":1,"visitor":2,"action":"a","amount":3}', '{"id":"1","x":null}'
    )
    tiny.run(quality.validate_records)
    output_table = tiny.lake.screened_table("portal_valid")
    assert to_sorted_tuples(output_table.read(), "id", "visitor", "amount") == [
        (1, "2", 3.0)
    ]
    reasons = "missing:action,missing:visitor,type:id,unknown:x"
    assert to_sorted_tuples(output_table.quarantine(), "line", "reason") == [
        ('{"id":"1","x":null}', reasons)
    ]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    values = group_by_key(
        ((name, period), repr(value))
        for row in table(data_dir, "fund_trades")
        for name, value in row.items()
        for period in ("all", f"{row['loaded_at']:%Y-%m}")
        if value is not None
    )
    estimates = to_sorted_tuples(quality.profile_distinct_approx(spark, data_dir))
    assert len(estimates) == 21 * len({"all"} | {period for _, period in values})
    for name, period, count, estimate in estimates:
        observed = values.get((name, period), [])
        assert count == len(observed)
        assert abs(estimate - len(set(observed))) <= (
            max(2, len(set(observed)) / 20) if observed else 0
        )


def test_arrival_profiles_cover_exactly_the_files_in_notifications(spark, data_dir):
    notifications_sql = f"SELECT bucket, object_key FROM ({load_expected_sql()['decode_notifications']})"
    notified_ids = set(connect_duckdb(data_dir).sql(notifications_sql).fetchall())
    files = [file for file in record_files(data_dir) if file.id in notified_ids]
    labeled_profiles = zip(compute_column_profiles(files), classes(files))
    expected = {
        row[:2]: (*row[:7], row[-1], *labels[-2:]) for row, labels in labeled_profiles
    }
    actual = to_sorted_tuples(profile_new_arrivals(spark, data_dir))
    assert_same_rows(
        [(*row[:4], expected[row[:2]][4], *row[5:]) for row in actual],
        expected.values(),
    )
    assert all(
        row[4] == pytest.approx(expected[row[:2]][4], rel=0.05, abs=2) for row in actual
    )


def test_sketches_are_updated_only_with_new_loads(tiny):
    for month in (1, 2):
        tiny.add(
            "fund_trades",
            *(dict(desk=desk, loaded_at=day(month)) for desk in ("", str(month))),
        )
        tiny.run(quality.profile_distinct_approx)
    desk_profile_df = tiny.run(quality.profile_distinct_approx).filter(
        "column_name = 'desk'"
    )
    assert to_sorted_tuples(desk_profile_df.drop("column_name")) == [
        ("2024-01", 2, 2),
        ("2024-02", 2, 2),
        ("all", 4, 3),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = group_by_key(
        ((row["asset_class"], name), float(row[name]))
        for row in table(data_dir, "fund_trades")
        for name in quality.TRADE_MEASURES
        if row[name] is not None and isfinite(row[name])
    )
    estimates = to_sorted_tuples(quality.profile_quantiles_approx(spark, data_dir))
    assert len(estimates) == 5 * len(values)
    for group, name, percent, count, estimate in estimates:
        sorted_values = sorted(values[group, name])
        rank = percent * count / 100
        tolerance = count / 1000 + 1
        assert count == len(sorted_values) and estimate in sorted_values
        assert bisect_left(sorted_values, estimate) + 1 - tolerance <= rank
        assert rank <= bisect_right(sorted_values, estimate) + tolerance


@pytest.mark.parametrize(
    ("size", "least_agreement"), [("sf0.01", 0.85), ("sf0.1", 0.92)]
)
def test_predictions_on_held_out_tables_agree_with_steward_labels(
    spark, shared_tables, tmp_path, size, least_agreement
):
    data_dir = str(shared_tables / size)
    work_dir = str(tmp_path)
    predictions = to_sorted_tuples(
        quality.classify_columns_learned(spark, data_dir, work_dir)
    )
    assert [row[:2] for row in predictions] == sorted(
        populated_catalog_columns(data_dir)
    )
    assert all(0 <= row[4] <= 1 for row in predictions)
    matches_by_label = group_by_key(
        (label, label == predicted)
        for _, _, label, predicted, _ in predictions
        if label
    )
    assert sum(map(sum, matches_by_label.values())) >= least_agreement * sum(
        map(len, matches_by_label.values())
    )
    assert all(
        sum(matches) >= 0.7 * len(matches)
        for matches in matches_by_label.values()
        if len(matches) >= 30
    )
    report_df = Lake(spark, data_dir, work_dir).table("column_model_agreement").read()
    expected = sorted(
        (label, len(matches), sum(matches))
        for label, matches in matches_by_label.items()
    )
    assert to_sorted_tuples(report_df.drop("share")) == expected


def test_classifier_avoids_label_leakage_and_saved_model_is_reusable(tiny):
    for table_id, street in enumerate(["12 Elm Road", "7 Oak Way"]):
        metadata = dict(
            table_name=f"t{table_id}", location=f"s3://{BUCKET}/a/{table_id}/"
        )
        tiny.add(
            "catalog_tables",
            dict(table_id=table_id, data_columns=[dict(name="c")], **metadata),
        )
        tiny.add_objects({f"a/{table_id}/f.csv": f"c\n{street}"})
    tiny.add("column_labels", dict(table_id=0, column_name="c", label="street_address"))
    held_out_predictions = to_sorted_tuples(
        tiny.run(quality.classify_columns_learned), "table_id", "predicted_label"
    )
    assert held_out_predictions == [(0, "none"), (1, "street_address")]
    saved_model_predictions = to_sorted_tuples(
        tiny.run(quality.classify_with_saved_model), "predicted_label"
    )
    assert saved_model_predictions == [("street_address",)] * 2


def test_value_count_partitions_scale_with_content_size(tiny):
    tiny.add_objects({f"a/t/{i}.csv": f"id\n{i % 20 + 100}\n10\n" for i in range(30)})
    profiles_df = profile_files(
        ObjectStore(tiny.lake).record_files(), "location", task_bytes=10
    )
    plan = physical_plan(profiles_df)
    assert re.search(r"Exchange\nInput.*content#.*\nArguments: .*part#.*, 30\)", plan)
    assert re.findall(r"hashpartitioning\(.*\bvalue#\d+, (\d+)\)", plan) == ["30"]
    stats = to_sorted_tuples(
        profiles_df, "column_name", "row_count", "distinct_count", "mean_value"
    )
    assert stats == [("id", 60, 21, pytest.approx(3_535 / 60))]
