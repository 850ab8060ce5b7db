import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan
from zonekit.llm import jobs
from zonekit.llm.mixing import MixSettings, Mixture, round_robin_weights, permute_index

SMALL_BLOCKS = MixSettings(share=1.5, block_tokens=8, shard_blocks=40)
SOURCES = ["big", "big", "big", "Z", "é", "small", None]
# Each word encodes its document ID and position.
ROWS = [
    (
        doc_id,
        "\n".join(f"{doc_id}.{pos}" for pos in range(doc_id * 7 % 90)),
        "en",
        source,
    )
    for doc_id, source in zip(range(300), cycle(SOURCES))
]


def expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 2 * sizes[s]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_valid_usage(usage: list, rows: list[tuple]) -> None:
    sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]
    assert sorted_rows((r.doc_id, r.size, r.source) for r in usage) == sorted_rows(
        sizes
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in expected_targets(rows).items():
        source_rows = [row for row in usage if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5


@pytest.fixture(scope="module")
def mixture(spark):
    df = with_conflicting_columns(documents(spark, ROWS))
    return Mixture(df, round_robin_weights([5, 2, 1]), SMALL_BLOCKS)


def test_mix_meets_targets_on_edge_case_rows(spark, odd_corpus):
    assert_valid_usage(
        jobs.source_mix_usage(spark, odd_corpus).collect(), edge_case_rows()
    )


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, mixture):
    usage = mixture.usage().collect()
    assert_valid_usage(usage, ROWS)
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(5)
    repartitioned_mixture = Mixture(
        repartitioned_df, round_robin_weights([5, 2, 1]), SMALL_BLOCKS
    )
    assert sorted_rows(repartitioned_mixture.usage().collect()) == sorted_rows(usage)


def test_block_and_document_tokens_match_usage_report(mixture):
    blocks = mixture.blocks().collect()
    mixed_docs = mixture.documents().collect()
    token_counts = Counter(word for block in blocks for word in block.tokens)
    assert (
        Counter(word for row in mixed_docs for word in split_words(row.text))
        == token_counts
    )
    tokens_per_doc = Counter(
        int(word.split(".")[0]) for word in token_counts.elements()
    )
    assert tokens_per_doc == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )
    assert (
        max(Counter((b.epoch, word) for b in blocks for word in b.tokens).values()) == 1
    )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert (
        max(Counter((b.source, b.epoch) for b in blocks if len(b.tokens) != 8).values())
        == 1
    )
    assert all(row.n_chars == len(row.text) and row.key == "mine" for row in mixed_docs)


def test_blocks_track_document_lineage_and_determine_usage(mixture, monkeypatch):
    subset_df = mixture.blocks().where("slot % 2 = 0").localCheckpoint()
    tokens_per_doc = Counter()
    for block in subset_df.collect():
        doc_ids = [part.key.doc_id for part in block.parts for _ in range(part.length)]
        assert doc_ids == [int(word.split(".")[0]) for word in block.tokens]
        tokens_per_doc.update(doc_ids)
    monkeypatch.setattr(mixture, "blocks", lambda: subset_df)
    assert (
        Counter({row.doc_id: row.taken for row in mixture.usage().collect()})
        == tokens_per_doc
    )


def test_source_counts_per_shard_match_multinomial_mean_and_variance(mixture):
    slots = mixture.slots.select("shard", "stream.source").collect()
    share = np.mean([slot.source == "big" for slot in slots])
    counts = np.bincount([slot.shard for slot in slots if slot.source == "big"])[:-1]
    assert counts.mean() == pytest.approx(40 * share, rel=0.05)
    assert counts.var() == pytest.approx(40 * share * (1 - share), rel=0.5)


def test_plans_have_no_python_udfs_or_cross_joins(mixture, capsys):
    for df in (mixture.usage(), mixture.blocks(), mixture.documents()):
        df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_excludes_sources_without_positive_weight_and_enforces_epoch_limit(spark):
    weight = F.when(F.col("source") == "big", 1).when(F.col("source") == "Z", -1)
    oversampling_settings = MixSettings(share=9, most_epochs=3)
    usage_df = Mixture(
        documents(spark, ROWS[:20]), weight, oversampling_settings
    ).usage()
    assert all(
        row.taken == 3 * row.size * (row.source == "big") for row in usage_df.collect()
    )


def test_permute_index_is_a_keyed_permutation_for_any_size(spark):
    cases_df = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 64, 1_001) for key in (1, 2)]
    )
    permutation_col = F.transform(
        F.sequence(F.lit(0), F.col("_1") - 1),
        lambda i: permute_index(i, F.col("_1"), F.col("_2")),
    )
    permutations = {
        (size, key): order
        for size, key, order in cases_df.select("*", permutation_col).collect()
    }
    assert all(
        sorted(order) == list(range(size)) for (size, _), order in permutations.items()
    )
    correlations = np.corrcoef(
        [range(1_001), permutations[1_001, 1], permutations[1_001, 2]]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.12


def test_parts_are_shuffled_once_by_block_regardless_of_slot_count(mixture):
    plan = physical_plan(mixture.blocks())
    exchanges = re.findall(
        r"Exchange\nInput.*\b(?:buf|parts)#.*\nArguments: \w+\((.*)", plan
    )
    shuffle_keys = {tuple(re.findall(r"(\w+)#", exchange)) for exchange in exchanges}
    assert shuffle_keys - {("key", "start")} == {("stream", "block")}
