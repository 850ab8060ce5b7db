"""Train a neural language model on a corpus and use it to score every document.

Text is split on ASCII whitespace, with A-Z lowercased and one end token appended per document.
Spark computes exact counts of all training tokens. Every word that meets the minimum count becomes
a *unit* (an entry in the model's vocabulary), so the vocabulary grows with the corpus. Rarer words
share one extra unit and split its probability by their add-one smoothed counts. Every word, seen or
unseen, therefore has a probability, and the probabilities sum to 1 in every context.

Training runs for one epoch, split into a few rounds. In each round, every task trains the current
model on its own shard of documents, and Spark averages the weight updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.frames import join_spread
from zonekit.llm import arrays
from zonekit.llm.documents import text_hash, select_texts
from zonekit.llm.lexicon import common_words, count_words
from zonekit.llm.log_bilinear import LogBilinear, Trainer
from zonekit.storage import materialize

# Words are never empty, so this cannot collide with a real word.
_END_TOKEN = ""
_UNIT_DTYPE = np.dtype("<u4")
_SLICE_UNIT_BYTES = _UNIT_DTYPE.itemsize << 20
_BLOCK_ROWS = 1_024
# Every shard emits deltas for the whole model. Scaling the shard size with the vocabulary keeps
# their total volume proportional to the corpus size.
_MIN_SHARD_TOKENS_PER_UNIT = 16


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Every word with at least ``least_count`` training occurrences is a unit, with no vocabulary cap.
    Counts for the units and the ``lexicon_words`` most frequent words are sent to every task; the
    rest are joined. Each task holds the whole model: up to 12 bytes per unit per dimension.
    """

    least_count: int = 10
    context: int = 2
    dimensions: int = 32
    noise_samples: int = 16
    learning_rate: float = 0.05
    rounds: int = 3
    shard_tokens: int = 2_000_000
    lexicon_words: int = 500_000
    seed: int = 0


def score_documents(
    documents: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under an add-one unigram baseline. ``n_known`` counts the text's tokens seen in training,
    and ``train_tokens`` is the total number of training tokens. Null text is treated as empty and
    has only the end token. Duplicate rows are each trained on and scored. If there are no training
    rows, every score is 0.
    """
    texts_df = select_texts(
        documents, text_hash(), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counts_df = materialize(count_words(texts_df.filter("NOT held_out"), _tokens))
    n_distinct, total_tokens = counts_df.agg(
        F.count("*"), F.zeroifnull(F.sum("occurrences"))
    ).first()
    is_unit = F.col("occurrences") >= settings.least_count
    extra_words_df = common_words(counts_df, settings.lexicon_words).filter(~is_unit)
    lexicon = counts_df.filter(is_unit).union(extra_words_df).toArrow()
    lexicon = lexicon.sort_by([("occurrences", "descending"), ("word", "ascending")])
    occurrences = lexicon["occurrences"].to_numpy()
    smoothed_counts = occurrences[occurrences >= settings.least_count] + 1
    smoothed_total = total_tokens + n_distinct + 1
    prior = (
        np.append(smoothed_counts, smoothed_total - smoothed_counts.sum())
        / smoothed_total
    )

    encoded_df = materialize(
        _encode_texts(texts_df, lexicon, rare_unit=len(smoothed_counts))
    )
    model = _train(encoded_df.filter("NOT held_out"), prior, total_tokens, settings)
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    base_score = log_counts - F.col("n_tokens") * math.log10(smoothed_total)
    return (
        _with_lift(encoded_df, model)
        .join(_sum_rare_words(encoded_df, counts_df.filter(~is_unit)), "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("lift") / math.log(10)).alias("score"),
        )
    )


def _tokens(text: pa.Array) -> arrays.EncodedWords:
    words = arrays.split_words(pc.ascii_lower(text))
    codes = np.insert(words.codes, words.counts.cumsum(), len(words.distinct))
    distinct = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
    return arrays.EncodedWords(distinct, codes, words.counts + 1)


def _unpack_units(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    units = batch["units"]
    return (
        arrays.flat_bytes(units).view(_UNIT_DTYPE),
        arrays.row_lengths(units) // _UNIT_DTYPE.itemsize,
    )


def _lookup_token_ranks(
    batches: Iterator[pa.RecordBatch], known_words: pa.Array
) -> Iterator[tuple[pa.RecordBatch, arrays.EncodedWords, np.ndarray]]:
    """Yield each batch slice with its tokens and their indices in ``known_words``.

    Unknown tokens get index ``len(known_words)``. Each lookup rehashes all known words, so slices
    are buffered until they have at least as many words to look up.
    """
    slices = arrays.slice_batches(batches, "text")
    while True:
        buffered, remaining = [], len(known_words)
        for batch in slices:
            words = _tokens(batch["text"])
            # Copy the other columns so the input buffer holding the text can be freed.
            buffered.append(
                (batch.drop_columns("text").take(np.arange(len(batch))), words)
            )
            if (remaining := remaining - len(words.distinct)) < 0:
                break
        if not buffered:
            return
        lookup_words = pa.concat_arrays([words.distinct for _, words in buffered])
        ranks = (
            pc.index_in(lookup_words, known_words)
            .fill_null(len(known_words))
            .to_numpy()
        )
        for batch, words in buffered:
            yield batch, words, ranks[words.codes]
            ranks = ranks[len(words.distinct) :]


def _encode_texts(texts_df: DataFrame, lexicon: pa.Table, rare_unit: int) -> DataFrame:
    """Encode each text as unit ids, with totals for its lexicon words and a list of the rest."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = lexicon["word"].combine_chunks().cast(pa.string())
        log_counts = np.append(np.log10(lexicon["occurrences"].to_numpy() + 1), 0)
        for batch, (distinct, codes, lengths), ranks in _lookup_token_ranks(
            batches, known_words
        ):
            is_rare = ranks == len(known_words)
            n_rare = arrays.row_sums(is_rare, lengths)
            columns = {
                name: batch[name] for name in ("doc_id", "text_hash", "held_out")
            } | {
                "n_tokens": lengths,
                "n_common": lengths - n_rare,
                "log_counts": arrays.row_sums(log_counts[ranks], lengths),
                "units": arrays.as_binary(
                    np.minimum(ranks, rare_unit).astype(_UNIT_DTYPE), lengths
                ),
                "rare_words": arrays.as_lists(distinct.take(codes[is_rare]), n_rare),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, text_hash long, held_out boolean, n_tokens long, n_common long, "
        "log_counts double, units binary, rare_words array<string>"
    )
    return texts_df.mapInArrow(encode, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _sum_rare_words(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Aggregate, per row, the words that were seen in training but are not in the lexicon.

    The training rows contain every occurrence of these words, and each is too rare to be a unit,
    so they can be counted with small window partitions. Only held-out rows, where a word may occur
    any number of times, are joined to ``counts_df``.
    """
    word_cols = ["row", F.explode("rare_words").alias("word")]
    occurrences = F.count("*").over(Window.partitionBy("word"))
    train_df = (
        encoded_df.filter("NOT held_out")
        .select(*word_cols)
        .withColumn("occurrences", occurrences)
    )
    held_out_df = join_spread(
        encoded_df.filter("held_out").select(*word_cols), counts_df, ["word"], ["row"]
    )
    # Use decimals so the sum does not depend on row order.
    log_count = F.log10(F.col("occurrences") + 1).cast("decimal(18,15)")
    return (
        train_df.unionByName(held_out_df)
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log_count).cast("double").alias("rare_log_counts"),
        )
    )


def _train(
    encoded_df: DataFrame, prior: np.ndarray, tokens: int, settings: ModelSettings
) -> LogBilinear:
    model = LogBilinear.untrained(
        prior, settings.context, settings.dimensions, settings.seed
    )
    shard_tokens = max(settings.shard_tokens, _MIN_SHARD_TOKENS_PER_UNIT * len(prior))
    n_shards = max(1, math.ceil(tokens / (settings.rounds * shard_tokens)))
    shuffle_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", "text_hash"), 1
    )
    shard_id = F.expr(f"int(lot div {settings.rounds:d} % {n_shards})")
    keyed_df = encoded_df.select(shuffle_key.alias("lot"), "units")
    for round_index in range(settings.rounds):
        round_df = keyed_df.filter(F.col("lot") % settings.rounds == round_index)
        sharded_df = round_df.repartitionById(n_shards, shard_id).sortWithinPartitions(
            "lot"
        )
        _train_round(sharded_df, model, round_index, settings)
    return model


def _train_round(
    sharded_df: DataFrame, model: LogBilinear, round_index: int, settings: ModelSettings
) -> None:
    """Train on each shard and apply the averaged weight deltas to the model in place."""
    broadcast_model = sharded_df.sparkSession.sparkContext.broadcast(
        model.astype(np.float16)
    )
    learning_rate = settings.learning_rate / math.sqrt(round_index + 1)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused Python worker still holds the memory Arrow allocated for tokenization.
        pa.default_memory_pool().release_unused()
        seed = [settings.seed, round_index, TaskContext.get().partitionId()]
        trainer = Trainer(
            broadcast_model.value, learning_rate, settings.noise_samples, seed
        )
        n_tokens = 0
        for batch in arrays.slice_batches(batches, "units", _SLICE_UNIT_BYTES):
            units, lengths = _unpack_units(batch)
            trainer.learn(units, lengths)
            n_tokens += len(units)
        if n_tokens:
            yield from _compute_weight_deltas(
                broadcast_model.value.weights, trainer.model.weights, n_tokens
            )

    def average_block(block: pa.Table) -> pa.Table:
        return _average_deltas(block, settings.dimensions)

    deltas_df = materialize(
        sharded_df.mapInArrow(train_shard, "first_row long, tokens long, change binary")
        .groupBy("first_row")
        .applyInArrow(average_block, "first_row long, change binary")
    )
    broadcast_model.destroy()
    for first_row, packed in deltas_df.toLocalIterator():
        delta = _unpack_delta(packed, settings.dimensions)
        model.weights[first_row : first_row + len(delta)] += delta


def _compute_weight_deltas(
    before: np.ndarray, after: np.ndarray, tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's weight deltas by block. Half precision is enough for such small updates."""
    for first_row in range(0, len(before), _BLOCK_ROWS):
        block = slice(first_row, first_row + _BLOCK_ROWS)
        delta = (after[block] - before[block]).astype("<f2").tobytes()
        yield pa.record_batch(
            {"first_row": [first_row], "tokens": [tokens], "change": [delta]}
        )


def _unpack_delta(change: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(change, "<f2").reshape(-1, dimensions).astype(np.float64)


def _average_deltas(block: pa.Table, dimensions: int) -> pa.Table:
    """Average each row's deltas over the shards that updated it, weighted by token count."""
    weighted_sum = total_weight = 0
    for shard in block.to_pylist():
        delta = _unpack_delta(shard["change"], dimensions)
        weighted_sum += shard["tokens"] * delta
        total_weight += shard["tokens"] * delta.any(axis=1, keepdims=True)
    mean = (weighted_sum / np.maximum(total_weight, 1)).astype("<f2")
    return pa.table({"first_row": block["first_row"][:1], "change": [mean.tobytes()]})


def _with_lift(encoded_df: DataFrame, model: LogBilinear) -> DataFrame:
    """Replace ``units`` with ``lift``, each text's log-likelihood ratio of model to baseline."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "units", _SLICE_UNIT_BYTES):
            units, lengths = _unpack_units(batch)
            contexts = broadcast_model.value.contexts(units, lengths)
            lifts = arrays.row_sums(
                broadcast_model.value.log_lifts(contexts, units), lengths
            )
            yield batch.drop_columns("units").append_column("lift", pa.array(lifts))

    df = encoded_df.drop("text_hash", "rare_words")
    return df.mapInArrow(score, df.drop("units").withColumn("lift", F.lit(0.0)).schema)
