"""Helpers that process a corpus per distinct word rather than per occurrence."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.llm.arrays import EncodedWords, offsets, slice_batches

MAX_COMMON_WORD_BYTES = 64

_LEVELS_PER_DOUBLING = 16
_CACHE_BYTES = 48 << 20


def count_words(
    texts_df: DataFrame, tokenize: Callable[[pa.Array], EncodedWords]
) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = tokenize(batch["text"])
            occurrences = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "occurrences": occurrences})

    partial_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, occurrences long"
    )
    return partial_df.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def common_words(counts_df: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words, for sending to every task.

    The frequency cutoff comes from a histogram of at most a thousand buckets, which avoids sorting
    the words. Each bucket is included or excluded as a whole.
    """
    bucket = F.floor(F.log2("occurrences") * _LEVELS_PER_DOUBLING)
    short_words_df = counts_df.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    remaining = max_words
    for bucket_id, n_words in sorted(
        short_words_df.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            return short_words_df.filter(bucket > bucket_id)
    return short_words_df


class WordEncoder:
    """Converts texts to token ids within one task, encoding only words missing from its cache.

    ``initial_cache`` is a table of precomputed ``word`` and ``token_ids`` entries. All entries
    added after these are evicted whenever they exceed a fixed size limit.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        initial_cache: pa.Table | None = None,
    ):
        schema = pa.schema({"word": pa.string(), "token_ids": pa.list_(pa.int32())})
        initial_cache = (
            schema.empty_table()
            if initial_cache is None
            else initial_cache.cast(schema)
        )
        self._encode = encode
        self._initial = [column.combine_chunks() for column in initial_cache.columns]
        self._limit = initial_cache.nbytes + _CACHE_BYTES
        self._words, self._ids = self._initial

    def __call__(self, words: EncodedWords) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._limit:
            self._words, self._ids = self._initial
        cache_indices = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        new_words = words.distinct.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        ids_by_word = self._ids.take(cache_indices[words.codes])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets(words.counts)), ids_by_word.values
        )
