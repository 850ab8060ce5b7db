import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan
from zonekit.llm.documents import filter_documents
from zonekit.storage import materialize

# A fake credential.
SECRET = "hunter2hunter2"
LONG_TEXT = generate_text(500, 3_000)
ROWS = [
    *((i, generate_text(i), "en", "abc"[i % 3]) for i in range(90)),
    (100, "too short", "en", "a"),
    (101, generate_text(101).upper(), "en", "a"),
    (102, generate_text(3), "en", "b"),
    (103, LONG_TEXT, "en", "c"),
    (104, LONG_TEXT + " again", "en", "a"),
    (105, f"{generate_text(105)} password: {SECRET} {generate_text(106)}", "en", "a"),
    (106, None, None, None),
]


def test_each_stage_processes_previous_stage_output(spark, library_encoding):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[:6] == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "key",
        ]
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    filtered, deduplicated, masked, mixed, encoded = results
    assert sorted(row.doc_id for row in filtered) == [*range(90), 102, 103, 104, 105]
    assert sorted(row.doc_id for row in deduplicated) == [*range(90), 103, 105]
    redacted = {
        row.doc_id: row.text.replace(SECRET, "[SECRET]") for row in deduplicated
    }
    assert {row.doc_id: row.text for row in masked} == redacted
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert Counter(row.doc_id for row in mixed)[105] == 2
    assert sorted(
        (row.doc_id, row.token_ids, row.decoded_sha256) for row in encoded
    ) == sorted(
        (i, library_encoding.encode_ordinary(text), sha256(text.encode()).hexdigest())
        for i, text, *_ in mixed
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_poor_documents, [910, 950, 950, None, -5]),
        (
            corpus_pipeline.drop_near_duplicates,
            [900, *range(903, 911), 950, 950, None, -5],
        ),
        (corpus_pipeline.mask_secrets, [row[0] for row in edge_case_rows()]),
    ],
)
def test_filter_stages_preserve_or_drop_edge_case_rows(spark, odd_corpus, stage, kept):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    result_df = stage(spark, docs_df, odd_corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in rows) == Counter(kept)


def test_mixing_edge_case_rows_reaches_target_word_count(spark, odd_corpus):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    mixed = corpus_pipeline.mix_to_weights(spark, docs_df, odd_corpus).collect()
    input_word_count = sum(len(split_words(text)) for _, text, *_ in edge_case_rows())
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        1.5 * input_word_count, abs=1
    )


def test_filter_documents_shuffles_text_once(spark, odd_corpus, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    flags_df = spark.createDataFrame([], "doc_id long, text_hash long, kept boolean")
    plan = physical_plan(filter_documents(docs_df, flags_df))
    assert len(re.findall(r"Exchange\nInput \[[^1]", plan)) == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_drop_near_duplicates_does_not_broadcast_text_or_filter_flags(
    spark, written_plans
):
    docs_df = materialize(documents(spark, ROWS))
    materialize(corpus_pipeline.drop_near_duplicates(spark, docs_df, "unused"))
    joins = re.findall(
        r"(\w+Join).*\nLeft keys.*\b(variant|key)#", "".join(written_plans)
    )
    assert set(joins) == {("SortMergeJoin", "variant"), ("SortMergeJoin", "key")}
