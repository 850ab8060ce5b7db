from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from zonekit.llm import jobs
from zonekit.llm.quality import evaluate_quality
from zonekit.llm.robust_covariance import (
    compute_mcd_moments,
    chi_square_quantile,
    fit_groups,
    reduced_variance_squared_distance,
)


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_edge_case_rows_get_exact_metrics_and_quality_flags(spark, odd_corpus):
    results = jobs.quality_verdicts(spark, odd_corpus).collect()
    expected = [
        (doc_id, *expected_metrics(text)) for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted_rows(row[:7] for row in results) == sorted_rows(expected)
    assert all(row.kept == (not row.base_failed) for row in results)
    assert all((row.distance is None) == row.base_failed for row in results)


def test_generated_documents_match_expected_metrics_and_labels(spark, shared_tables):
    corpus_dir = shared_tables / "sf0.01"
    results = {
        row.doc_id: row
        for row in jobs.quality_verdicts(spark, str(corpus_dir)).collect()
    }
    for row in spark.read.parquet(str(corpus_dir / "documents.parquet")).collect():
        assert results[row.doc_id][1:7] == expected_metrics(row.text)
    labels = spark.read.parquet(str(corpus_dir / "labels.parquet")).collect()
    labelled = [(label.quality, results[label.doc_id]) for label in labels]
    assert (
        np.mean(
            [row.kept for is_good, row in labelled if is_good and not row.base_failed]
        )
        >= 0.98
    )
    assert np.mean([row.kept for is_good, row in labelled if not is_good]) <= 0.35


def test_outliers_are_detected_per_source_without_bias_from_duplicates(spark):
    uppercase = [
        (i, generate_text(i).upper(), "en", "telegrams") for i in range(100, 130)
    ]
    clean = [(i, generate_text(i), "en", None) for i in range(30)]
    duplicates = [(i, generate_text(1).upper(), "en", None) for i in range(200, 300)]
    tabular = [(400, generate_text(2).replace(" ", " | "), "en", None)]
    quality_df = evaluate_quality(
        documents(spark, uppercase + clean + duplicates + tabular)
    )
    kept_ids = {row.doc_id for row in quality_df.filter("kept").collect()}
    assert kept_ids == {row[0] for row in uppercase + clean}


def test_repetitive_text_is_an_outlier_unless_short(spark):
    def generate_lines(seed: int, num_words: int, num_lines: int) -> str:
        parts = np.array_split(split_words(generate_text(seed, num_words)), num_lines)
        return "\n".join(map(" ".join, parts))

    # The navigation menu lines are synthetic test data.
    clean = [(i, generate_text(i, 200)) for i in range(60)]
    short = [(100, generate_lines(100, 60, 1) + "\nHome contact" * 2)]
    boilerplate = [(101, generate_lines(101, 200, 3) + "\nHome contact" * 12)]
    repetitive = [
        (
            102,
            " ".join(
                [
                    generate_text(102, 220),
                    generate_text(103, 90),
                    generate_text(103, 90),
                ]
            ),
        )
    ]
    results = evaluate_quality(
        documents(spark, clean + short + boilerplate + repetitive)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {101, 102}


def test_reduced_variance_distance_matches_mahalanobis_with_reduced_covariance(spark):
    covariance = np.array([[4, 1, 0.5], [1, 3, -1], [0.5, -1, 2]])
    delta = [1.0, -2.0, 3.0]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).ravel().tolist()
    columns = {"vector": delta, "center": [0.0] * 3, "whitening": whitening}
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in columns.items()}
    )
    [actual] = df.select(
        reduced_variance_squared_distance(3, F.lit(0.7), F.lit(0.4))
    ).first()
    assert actual == pytest.approx(
        delta @ np.linalg.inv(covariance - np.diag([0, 0.7, 0.4])) @ delta
    )


def test_multi_block_fit_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    points = rng.multivariate_normal([1, -2], covariance, 6_000)
    points[::3] = rng.normal([9, -9], 0.3, (2_000, 2))
    df = spark.createDataFrame(
        pa.table({"group": ["g"] * 6_000, "vector": list(points)})
    )
    [estimate] = fit_groups(df, [1e-3, 1e-3], block_points=200).collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert estimate.center == pytest.approx([1, -2], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)


def test_mcd_subset_of_small_block_matches_brute_force():
    points = np.random.default_rng(4).standard_t(2, (12, 2))
    variance_floor = 1e-12 * np.eye(2)
    subsets = (points[list(indices)] for indices in combinations(range(12), 7))
    best = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    assert compute_mcd_moments(points, variance_floor)[:3] == pytest.approx(
        [7, *best.sum(axis=0)]
    )


@pytest.mark.parametrize(
    "freedom, tabulated", [(1, 5.024), (2, 7.378), (5, 12.833), (6, 14.449)]
)
def test_chi_square_quantiles(freedom, tabulated):
    assert chi_square_quantile(0.975, freedom) == pytest.approx(tabulated, abs=1e-3)
