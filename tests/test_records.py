"""Compare the record readers with a brute-force parser on synthetic, mostly malformed files."""

import json
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force.files import parse
from tests.support import assert_same_rows
from zonekit.sources.records import read_file_cells, read_files


def assert_parsing_matches_brute_force(spark, extension, texts):
    contents = [text.encode() for text in texts]
    rows = [(file_id, extension, content) for file_id, content in enumerate(contents)]
    files_df = spark.createDataFrame(rows, "file int, extension string, content binary")
    parsed = [parse(content, extension) for content in contents]
    assert_same_rows(
        read_files(files_df).selectExpr(
            "file", "file_format", "column_names", "size(lines)"
        ),
        [
            (file_id, file.file_format, file.names, len(file.records))
            for file_id, file in enumerate(parsed)
        ],
    )
    assert_same_rows(
        read_file_cells(files_df).select(
            "file", "record_no", "column_name", "value_type", "value"
        ),
        [
            (file_id, record_no, name, *value)
            for file_id, file in enumerate(parsed)
            for record_no, record in enumerate(file.records, start=1)
            for name, value in (record or {}).items()
        ],
    )


def test_parses_random_delimited_text(spark):
    tokens = [
        *',,,|;\t"""\n\n\r aB-0.e',
        "\r\n",
        "1",
        "True",
        "\xe9",
        "\N{BYTE ORDER MARK}",
        "9" * 19,
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(20_000)]
    assert_parsing_matches_brute_force(spark, "csv", texts)


def test_handles_randomly_corrupted_json(spark):
    line = '{"a": [1.50, {"b": "]\\""}], "c":-0,"d" :"\\u00e9\\\\", "e":null, "f":{}, "g":true}'
    rng, texts = Random(0), []
    for _ in range(5_000):
        pos = rng.randrange(len(line) + 1)
        replacement = rng.choice([*"{}[]\"',:\\ \t\x0bae1.-+/", "", "NaN"])
        texts.append(line[:pos] + replacement + line[pos + rng.randrange(3) :])
    assert_parsing_matches_brute_force(spark, "json", texts)


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=5,
)


@given(st.lists(st.dictionaries(st.text(), VALUES), min_size=10), st.booleans())
def test_parses_arbitrary_json_objects(spark, records, ensure_ascii):
    lines = [json.dumps(record, ensure_ascii=ensure_ascii) for record in records]
    assert_parsing_matches_brute_force(spark, "json", ["\n".join(lines)])


def test_long_and_deeply_nested_records_are_not_truncated(spark):
    quoted_csv = 'a,b\n1,"' + 'x""\n' * 100_000 + '"\n'
    assert_parsing_matches_brute_force(
        spark, "csv", [quoted_csv, ",".join(['"1"'] * 5_000)]
    )
    nested_json = '{"a":' + "[" * 200 + '"x"' + "]" * 200 + ',"b":5.0,"c":12.50}'
    long_json = json.dumps({"text": '\\"' * 100_000, "list": [{"a": "b"}] * 20_000})
    assert_parsing_matches_brute_force(
        spark, "json", [nested_json, f"{nested_json} trailing", long_json]
    )
