"""Reject texts that are too short, too repetitive, or outliers within their language and source."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_spread
from zonekit.llm.arrays import (
    EncodedWords,
    row_lengths,
    row_indices,
    row_sums,
    slice_batches,
    split_words,
)
from zonekit.llm.documents import WORD_PATTERN, text_hash, select_texts
from zonekit.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    reduced_variance_squared_distance,
)
from zonekit.storage import materialize

# Character classes to count: markup symbols, uppercase letters, and all punctuation and symbols.
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_marks": r"[\p{P}\p{S}]",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)
# Feature expressions, each mapped to its minimum standard deviation within a group. The log and
# arcsine square root transforms make lengths and proportions roughly normal. One repeat is a large
# fraction of a short text, so the last two minimums start high; see _repetition_min_stddevs.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_marks / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.20,
    "asin(sqrt(n_repeat_words / n_words))": 0.20,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds, and the outlier false positive rate for a normally distributed group."""

    least_words: int = 50
    most_repeat_percent: int = 50
    false_alarms: float = 1e-6


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return full-text counts with each document's id, language and source; all 0 for null text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, ``n_dup_lines``
    the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words covered by a
    trigram that occurs more than once in the text.
    """
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]

    def append_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            counts = _count(batch["text"])
            result = batch.drop_columns("text")
            for name in _COUNT_COLUMNS:
                result = result.append_column(name, pa.array(counts[name], pa.int64()))
            yield result

    schema = "doc_id long, text_hash long, lang string, source string, "
    schema += ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return select_texts(documents, text_hash(), *group_cols).mapInArrow(
        append_counts, schema
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's statistics with ``base_failed``, ``kept`` and its robust ``distance``.

    A text that has no words or violates a fixed threshold is rejected with a null distance. The
    rest are used to fit a robust center and covariance per language and source, treating null as a
    regular group key. A text is kept unless its Mahalanobis distance from that center exceeds the
    chi-square threshold. The tolerance for repetition shrinks as line and word counts grow. Groups
    with seven or fewer distinct texts have no outliers. Duplicate rows are preserved and get the
    same result.
    """
    is_short = F.col("n_words") < max(1, rules.least_words)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col(
        "n_words"
    )
    failed = is_short | is_repetitive
    features = materialize(compute_text_statistics(documents)).withColumns(
        {
            "base_failed": failed,
            "group": F.to_json(F.struct("lang", "source")),
            "vector": F.when(~failed, F.array(*map(F.expr, _FEATURES))),
        }
    )
    min_stddevs = list(_FEATURES.values())
    estimates = fit_groups(features.filter(~failed), min_stddevs)
    reductions = [
        F.greatest(group_floor**2 - text_floor**2, F.lit(0.0))
        for group_floor, text_floor in zip(min_stddevs[-2:], _repetition_min_stddevs())
    ]
    threshold = chi_square_quantile(1 - rules.false_alarms, len(_FEATURES)) ** 0.5
    return (
        join_spread(features, estimates, ["group"], ["doc_id", "text_hash"], "left")
        .withColumn(
            "distance",
            F.sqrt(reduced_variance_squared_distance(len(_FEATURES), *reductions)),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= threshold))
        .select(
            "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "distance", "text_hash"
        )
    )


def _repetition_min_stddevs() -> list[Column]:
    """Return per-text minimum standard deviations for duplicate lines and repeated words.

    The arcsine square root of a proportion over n trials has standard deviation 1 / (2 sqrt(n)).
    Words repeat in phrases, so nine words count as one trial. The minimums have a lower bound
    because long, clean texts also contain repetition.
    """
    return [
        F.expr("greatest(0.12d, 0.5d / sqrt(greatest(n_lines, 1)))"),
        F.expr("greatest(0.10d, 0.5d / sqrt(greatest(n_words, 1) / 9))"),
    ]


def _count(text: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(text)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    line_counts, distinct_line_counts = _count_lines(text)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths, words.counts),
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": row_sums(_in_repeated_window(words), words.counts),
        **{
            name: pc.count_substring_regex(text, pattern).to_numpy()
            for name, pattern in _CHARACTER_PATTERNS.items()
        },
    }


def _count_lines(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(text, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    cardinality = len(encoded.dictionary)
    has_word = np.asarray(pc.match_substring_regex(encoded.dictionary, WORD_PATTERN))[
        codes
    ]
    rows = row_indices(row_lengths(lines))[has_word]
    deduped_rows = np.unique(rows * cardinality + codes[has_word]) // cardinality
    return np.bincount(rows, minlength=len(text)), np.bincount(
        deduped_rows, minlength=len(text)
    )


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in their text."""
    rows = row_indices(words.counts)
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    # Extend the n-grams one word at a time, dropping those already unique within their text.
    ngram_ids = rows[starts]
    for offset in range(3):
        encoded = pa.array(
            ngram_ids * vocab_size + words.codes[starts + offset]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(rows), bool)
    for offset in range(3):
        covered[starts + offset] = True
    return covered
