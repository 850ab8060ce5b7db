from urllib.parse import unquote_plus

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate, to_sorted_tuples
from zonekit.functions import keys
from zonekit.functions.columns import hash_key
from zonekit.plans.ingestion import extract_partitions
from zonekit.sources.objects import route

ROUTES = {
    "erp/sales-orders/y=2024/m=01/a.csv": "metadata-generate",
    "erp/orders/noext": "metadata-generate",
    "erp/orders/cleanup.txt": "metadata-generate",
    "erp/orders/a-gen-raw.csv": "metadata-generate",
    "//a.csv": "metadata-generate",
    "erp/orders/d=1/a.XML": "convert",
    "erp/orders/a.md": "convert",
    "erp/.config/access-config.txt": "access-control",
    "v1.2/cleanup.txt-access-config.txt.bak": "access-control",
    ".config/cleanup.txt": "metadata-purger",
    ".config/Access-Config.txt": "none",
    "erp/orders-gen-raw/.config/cleanup.txt": "none",
    "erp/orders/v=1.2/a.csv": "none",
    "erp/orders/d=1/": "none",
    "erp/a.csv": "none",
    "access-config.txt": "none",
    "": "none",
}


def test_routes(spark):
    assert evaluate(spark, route, ROUTES) == list(ROUTES.values())


def test_partition_values_are_extracted_as_strings(tiny):
    tiny.add_objects({"a/b/m=01/2024/k=/k=a=b/f.csv": "", "a/b/f.csv": ""})
    assert to_sorted_tuples(
        tiny.query(extract_partitions).drop("bucket", "object_key")
    ) == [
        (0, "m", "01"),
        (1, "partition_1", "2024"),
        (2, "k", "k="),
        (3, "k", "a=b"),
    ]


def test_output_keys_change_only_last_extension_or_second_segment(spark):
    def build_output_keys(key):
        return F.array(keys.converted_key(key, F.lit("json")), keys.archive_key(key))

    assert evaluate(spark, build_output_keys, ["sales-eu/sales/d=1/a.v2.XML"]) == [
        ["sales-eu/sales/d=1/a.v2.json", "sales-eu/sales-gen-raw/d=1/a.v2.XML"]
    ]


def test_archived_files_are_not_reprocessed(spark):
    data_keys = [
        key
        for key, route_name in ROUTES.items()
        if route_name in ("convert", "metadata-generate")
    ]
    assert set(
        evaluate(spark, lambda key: route(keys.archive_key(key)), data_keys)
    ) == {"none"}


@given(st.lists(st.text(), min_size=50))
def test_key_encoding_round_trips(spark, texts):
    assert (
        evaluate(spark, lambda key: keys.decode_key(keys.encode_key(key)), texts)
        == texts
    )


ENCODED_FRAGMENTS = [
    "%",
    "%2",
    "%2B",
    "%25",
    "25",
    "+",
    "%C3",
    "%a9",
    "%E2%82",
    "%FF",
    "%-1",
    "\xe9",
    "z",
]


@given(st.lists(st.lists(st.sampled_from(ENCODED_FRAGMENTS)).map("".join), min_size=50))
def test_decode_key_tolerates_malformed_escapes_and_invalid_utf8(spark, texts):
    assert evaluate(spark, keys.decode_key, texts) == list(map(unquote_plus, texts))


def test_hash_key_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("1:a|", ""),
        (None, None),
    ]
    hashes_df = spark.createDataFrame(pairs, "a string, b string").select(
        hash_key("a", "b")
    )
    assert len(set(to_sorted_tuples(hashes_df.dropna()))) == len(pairs)
