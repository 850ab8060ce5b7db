import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import ascii_lower, documents, edge_case_rows, split_words
from zonekit.llm import jobs, language_model, log_bilinear
from zonekit.llm.language_model import ModelSettings, score_documents
from zonekit.llm.log_bilinear import LogBilinear, Trainer


def assert_counts_and_base_scores(scores: list, rows: list[tuple], is_held_out) -> None:
    docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token for i, tokens in docs if not is_held_out(i) for token in tokens
    )
    total = counts.total()
    expected = [
        (
            (
                i,
                is_held_out(i),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, tokens in docs
    ]
    actual = [(row[:5], row.base_score) for row in scores]
    assert sorted(actual, key=repr) == [
        (fields, pytest.approx(score, rel=1e-11))
        for fields, score in sorted(expected, key=repr)
    ]


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(
        rng.dirichlet(np.ones(9)), context=2, dimensions=4, seed=0
    )
    model.weights = rng.normal(size=model.weights.shape)
    return model


def test_job_scores_edge_case_rows(spark, odd_corpus):
    scores = jobs.language_model_scores(spark, odd_corpus).collect()
    assert_counts_and_base_scores(
        scores,
        edge_case_rows(),
        lambda i: i is not None and zlib.crc32(b"%d" % i) % 7 == 2,
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_learns_word_order_across_shards_and_counts_rare_words_exactly(spark):
    rng = random.Random(0)

    def generate_sequence() -> list[str]:
        start = rng.randrange(40)
        return [f"w{i % 40}" for i in range(start, start + 400)] + [
            f"r{rng.randrange(300)}"
        ]

    texts = [generate_sequence() for _ in range(900)]
    rows = [*enumerate(map(" ".join, texts)), (-1, " ".join(rng.sample(texts[0], 401)))]
    settings = ModelSettings(lexicon_words=80, shard_tokens=50_000)
    scores = score_documents(
        documents(spark, rows), F.col("doc_id") < 100, settings
    ).collect()
    assert_counts_and_base_scores(scores, rows, lambda doc_id: doc_id < 100)
    by_id = {row.doc_id: row for row in scores}
    assert all(
        by_id[doc_id].score > 0.25 * by_id[doc_id].base_score for doc_id in range(100)
    )
    assert by_id[-1].score < by_id[-1].base_score


def test_learns_word_order_despite_thousands_of_more_frequent_words(spark):
    frequent_words = [f"c{i}" for i in range(2_500)]
    phrase = [f"p{i}" for i in range(60)]
    texts = [frequent_words] * 210 + [phrase] * 200
    rows = [
        *enumerate(map(" ".join, texts)),
        (-1, " ".join(phrase)),
        (-2, " ".join(phrase[::-1])),
    ]
    settings = ModelSettings(lexicon_words=80)
    scores_df = score_documents(documents(spark, rows), F.col("doc_id") < 0, settings)
    by_id = {row.doc_id: row for row in scores_df.collect()}
    assert by_id[-1].base_score == pytest.approx(by_id[-2].base_score)
    assert by_id[-1].score > by_id[-2].score + 5


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rare_word_join_includes_only_held_out_rows(
    spark, session_settings, monkeypatch, broadcast_limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lookup_counts = Counter()
    original_join = language_model.join_spread

    def record_lookups(occurrences_df, *args):
        lookup_counts.update(row.word for row in occurrences_df.collect())
        return original_join(occurrences_df, *args)

    monkeypatch.setattr(language_model, "join_spread", record_lookups)
    train_rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "Once thrice"),
        (2, "thrice thrice"),
        (3, None),
    ]
    rows = [
        *train_rows,
        (4, "unit " * 10),
        (-1, "once unit new " * 500),
        (-1, "twice"),
        (-2, None),
    ]
    settings = ModelSettings(lexicon_words=0, rounds=1)
    scores = score_documents(
        documents(spark, rows), F.col("doc_id") < 0, settings
    ).collect()
    assert_counts_and_base_scores(
        scores, rows, lambda doc_id: doc_id is not None and doc_id < 0
    )
    assert lookup_counts == {"once": 500, "new": 500, "twice": 1, "": 3}


def test_class_factorization_stays_normalized_and_distinguishes_ids_beyond_16_bits():
    vocab_size = 70_000
    prior = 1 / np.arange(1, vocab_size + 1)
    model = LogBilinear.untrained(prior / prior.sum(), context=2, dimensions=4, seed=0)
    model.weights = np.random.default_rng(0).normal(size=model.weights.shape)
    contexts = model.contexts(np.array([1, 2, 0, 65_537, 2, 0]), np.array([3, 3]))[
        [2, 5]
    ]
    assert contexts.tolist() == [[2, 1], [2, 65_537]]
    log_lifts = model.log_lifts(
        np.repeat(contexts, vocab_size, axis=0), np.tile(np.arange(vocab_size), 2)
    )
    assert np.exp(log_lifts.reshape(2, vocab_size)) @ model.prior == pytest.approx(
        [1, 1], rel=1e-6
    )
    assert not np.allclose(log_lifts[:vocab_size], log_lifts[vocab_size:])


@pytest.mark.parametrize("rows", [[], [(1, "nothing was learnt")]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scores_df = score_documents(
        documents(spark, rows), F.lit(True), ModelSettings(rounds=1)
    )
    assert scores_df.collect() == [(1, True, 4, 0, 0, 0.0, 0.0)] * len(rows)


def test_probabilities_sum_to_one_in_every_context(model):
    contexts = np.repeat(
        np.array([[0, 1], [1, 0], [9, 9], [8, 9]], np.uint16), 9, axis=0
    )
    log_lifts = model.log_lifts(contexts, np.tile(np.arange(9), 4)).reshape(4, 9)
    assert np.exp(log_lifts) @ model.prior == pytest.approx(np.ones(4), rel=1e-6)


def test_contexts_do_not_cross_document_boundaries(model):
    contexts = model.contexts(np.array([1, 2, 3, 4, 5]), np.array([3, 2]))
    assert contexts.tolist() == [[9, 9], [1, 9], [2, 1], [9, 9], [4, 9]]


def test_gradient_matches_finite_differences_of_nce_objective(model):
    rng = np.random.default_rng(1)
    token_ids = rng.integers(0, 9, 6)
    noise = rng.integers(0, 9, (2, 3))
    contexts = model.contexts(token_ids, np.array([6]))

    def objective(weights: np.ndarray) -> float:
        inputs = weights[:10]
        outputs = weights[10:19]
        matrices = weights[19:]
        total = 0.0
        for i, (context, token_id) in enumerate(zip(contexts, token_ids)):
            odds = np.exp(outputs @ [*(inputs[context].ravel() @ matrices)[:-1], 1]) / 3
            total += (
                np.log(odds[token_id] / (1 + odds[token_id]))
                - np.log1p(odds[noise[i // 3]]).sum()
            )
        return total

    perturbations = 1e-6 * np.eye(model.weights.size).reshape(-1, *model.weights.shape)
    numerical_grad = [
        (objective(model.weights + x) - objective(model.weights - x)) / 2e-6
        for x in perturbations
    ]
    row_indices, row_grads = model.gradient(contexts, token_ids, noise)
    dense_grad = np.zeros_like(model.weights)
    dense_grad[row_indices] = row_grads
    assert dense_grad.ravel() == pytest.approx(numerical_grad, abs=1e-5)


@pytest.fixture(scope="module")
def large_model():
    prior = 1 / np.arange(1, 500_001)
    return LogBilinear.untrained(prior / prior.sum(), context=2, dimensions=16, seed=0)


def test_large_vocabulary_requires_few_scores_per_token(large_model, monkeypatch):
    score_counts = []
    original_log_mean_exp = log_bilinear._log_mean_exp

    def record_score_count(scores, prior):
        score_counts.append(scores.size)
        return original_log_mean_exp(scores, prior)

    monkeypatch.setattr(log_bilinear, "_log_mean_exp", record_score_count)
    token_ids = np.random.default_rng(0).choice(
        len(large_model.prior), 10_000, p=large_model.prior
    )
    large_model.log_lifts(
        large_model.contexts(token_ids, np.array([len(token_ids)])), token_ids
    )
    assert sum(score_counts) < 150 * len(token_ids)


def test_training_peak_memory_stays_near_one_copy_of_weights(large_model):
    tracemalloc.start()
    try:
        Trainer(large_model, 0.05, 16, [0]).learn(np.arange(10_000), np.array([10_000]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.25 * large_model.weights.nbytes


def test_shared_class_gradient_matches_per_token_class_targets(model):
    rng = np.random.default_rng(2)
    token_ids = rng.integers(0, 7, 6)
    noise = rng.integers(0, 9, (2, 6))
    classes = np.array([7, 8])
    contexts = model.contexts(token_ids, np.array([6]))

    def compute_gradient(targets: np.ndarray, *group_args: np.ndarray) -> np.ndarray:
        row_indices, row_grads = model.gradient(
            contexts, np.append(targets[:-1], -1), *group_args
        )
        dense_grad = np.zeros_like(model.weights)
        dense_grad[row_indices] = row_grads
        return dense_grad

    expected = compute_gradient(token_ids, noise[:, :3]) + compute_gradient(
        classes.repeat(3), noise[:, 3:]
    )
    assert compute_gradient(token_ids, noise, classes[:, None]) == pytest.approx(
        expected
    )
