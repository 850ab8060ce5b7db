"""Tests for consistent JSON parsing at any nesting depth. All test records are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force.files import parse_json_record
from tests.support import (
    BUCKET,
    evaluate,
    make_queue_message,
    physical_plan,
    to_sorted_tuples,
)
from zonekit.functions import json_outline, json_text
from zonekit.functions.columns import let
from zonekit.operators.mapping import drop_null_members
from zonekit.plans import catalog, ingestion, replication


def test_bracket_counting_distinguishes_valid_from_malformed_records(spark):
    line = ' {"a": [1.50, {"b": "]\\"", "c": [[], {}]}], "c":-0e1,"d" :"\\u00e9", "f":{"g":true}}'
    rng = Random(0)
    texts = ["{}", "[]", "{},{}", '{"a":1,2}', '{"a":[1,"b":2]}', '{"a":[1}]']
    for _ in range(5_000):
        pos = rng.randrange(len(line) + 1)
        replacement = rng.choice([*"{}[]\"',:\\ \t\x0be10.-+/", "", "NaN"])
        texts.append(line[:pos] + replacement + line[pos + rng.randrange(3) :])
    for text, members in zip(texts, evaluate(spark, json_text.counted_members, texts)):
        assert (members is None) == (parse_json_record(text) is None), text
        if members:
            assert dict(
                zip(members.names, map(json.loads, members.tokens))
            ) == json.loads(text)
            assert all(
                token in text and token == token.strip() for token in members.tokens
            )


def test_types_and_literals_are_preserved_regardless_of_sibling_depth(tiny):
    siblings = ["[" * depth + "12.50" + "]" * depth for depth in (1, 33, 200, 1_001)]
    tiny.add_lines(
        '{"amount":5}', *(f'{{"deep":{sibling},"amount":5.0}}' for sibling in siblings)
    )
    cells_df = tiny.run(replication.resolve_choice)
    assert to_sorted_tuples(cells_df, "column_name", "double_value", "json_value") == [
        *[("amount_double", 5.0, None)] * 4,
        ("amount_long", None, None),
        *(("deep", None, sibling) for sibling in siblings),
    ]


def test_resolve_choice_handles_many_distinct_member_names(tiny):
    tiny.add_lines(*(f'{{"id":{i},"name{i}":null}}' for i in range(10_001)))
    assert to_sorted_tuples(
        tiny.run(replication.resolve_choice).groupBy("column_name").count()
    ) == [("id", 10_001)]


def test_drop_null_fields_preserves_other_members_verbatim(tiny):
    nested_json = '{"k":' * 1_001 + '{"gone":null}' + "}" * 1_001
    line = '{"a": null,"z":null, "b": {"a": null, "c": 0}, "d": 1.10e999, "e": [{"a": null}]}'
    tiny.add_lines(line, '{"\\ud800":{"a":null}}', nested_json)
    rows = to_sorted_tuples(
        tiny.query(replication.drop_null_fields), "dropped_fields", "record_json"
    )
    assert rows == [
        ("?.a", '{"\\ud800":{}}'),
        ("a,b.a,z", '{ "b": { "c": 0}, "d": 1.10e999, "e": [{"a": null}]}'),
        ("k." * 1_001 + "gone", nested_json.replace('"gone":null', "")),
    ]


def test_lines_differing_only_in_values_have_same_shape(spark):
    values = [
        "1",
        "-1.5e3",
        "true",
        '"null"',
        '"\\"b\\":"',
        "[]",
        '[null, {"b": ["]"]}]',
    ]
    texts = [f'{{"a": {value}, "b": null}}' for value in [*values, "null", "{}"]]
    shapes = evaluate(spark, json_text.shape, texts)
    assert len(set(shapes[:-2])) == 1 and len(set(shapes)) == 3


def test_structure_is_parsed_once_per_shape_not_per_line(spark, written_plans):
    lines_df = spark.createDataFrame([(1, '{"a":null}')], "line_id long, line string")
    result_plan = physical_plan(drop_null_members(lines_df))
    assert "arrays_zip" not in result_plan
    assert sum("arrays_zip" in plan for plan in written_plans) == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_drop_null_members_preserves_values_of_each_line(
    spark, session_settings, broadcast_limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    nested_array = "[" * 20 + '1, {"x": null, "y": "]"},\t0' + "]" * 20
    values = [
        "0",
        "\t0.50",
        '"$1 \\t0"',
        '""',
        '"\\"x\\":null"',
        "[ ]",
        nested_array,
        "false",
    ]
    cases = [
        (f'{{"x":null,"0":{value}}}', ["0"], ["x"], f'{{"0":{value}}}')
        for value in values
    ]
    cases += [
        cases[0],
        (None, None, [], None),
        (" {} ", [], [], " {} "),
        (' {"x"\t:\tnull} ', [], ["x"], "{} "),
        (
            '{"0":null,"a.b":null,"x":null}',
            ["0", "a.b"],
            ["x"],
            '{"0":null,"a.b":null}',
        ),
        ('{"a":{"b":1,"c":null,"c":null}}', ["a", "a.b"], ["a.c"], '{"a":{"b":1}}'),
    ]
    lines_df = spark.createDataFrame(
        [(None, case[0]) for case in cases], "line_id long, line string"
    )
    actual = drop_null_members(lines_df).drop("line_id").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(cases, key=repr)
    assert drop_null_members(lines_df.filter("false")).isEmpty()


def test_extracts_fields_from_nested_objects_and_arrays(spark):
    def extract_paths(text):
        fields = let(json_outline.outline(text), json_outline.fields)
        return F.transform(
            fields, lambda field: F.concat_ws("=", field["path"], field["start"])
        )

    assert evaluate(spark, extract_paths, ["{}", '{"a":[[],[1,{"":"]"}]],"b":{}}']) == [
        [],
        ["a=[", "b={", "a[]=[", "a[]=[", "a[][]=1", "a[][]={", 'a[][].="]"'],
    ]


@pytest.mark.parametrize(
    "job", [replication.drop_null_fields, catalog.infer_nested_schemas]
)
def test_nested_members_are_traversed_without_python_udfs(tiny, job):
    assert "Python" not in physical_plan(tiny.query(job))


def test_duplicate_json_keys_use_last_value_in_messages_and_configs(tiny):
    body = make_queue_message("m", "a/b/1.csv", "a/b/2.csv")["body"]
    duplicate_key_body = body.replace(
        '{"s3"', '{"s3": {"a": 1, "a": [2]}, "e": 1, "\\u0065": 2, "s3"', 1
    )
    nested_body = body.replace("{", '{"more": ' + "[" * 1_001 + "]" * 1_001 + ", ", 1)
    tiny.add(
        "queue_messages",
        *(
            dict(message_id=text, body=text)
            for text in (duplicate_key_body, nested_body)
        ),
    )
    states = to_sorted_tuples(
        tiny.run(ingestion.dead_letter_messages), "notices", "status_code"
    )
    assert states == [(2, 200)] * 2
    target = '"repl_db_info": {"db_name": "old", "db_schema": "s", "db_name": "new"}'
    tiny.add(
        "bucket_configs", dict(bucket=BUCKET, body=f'{{"replicate": true, {target}}}')
    )
    tiny.add_objects({"a/b/1.csv": ""})
    settings = to_sorted_tuples(
        tiny.query(ingestion.resolve_bucket_config), "config_status", "db_name"
    )
    assert settings == [("valid", "new")]
