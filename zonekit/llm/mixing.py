"""Mix sources to target weights as shards of fixed-length blocks, using only Spark expressions.

1. Each source's documents are concatenated in a pseudorandom order and split into blocks.
2. Each slot of each output shard samples a source, which makes the shard's counts multinomial.
3. A source's draws are numbered across the shards. Each pass over the source, an *epoch*, maps
   these numbers through its own permutation of the source's blocks.
4. Slots and blocks are joined on source and block index.

Text is tokenized on ASCII whitespace. All randomness comes from hashing the seed and the data, so
results are deterministic across reruns, task retries and input partitionings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.frames import join_spread, get_shuffle_partitions
from zonekit.functions.columns import let
from zonekit.llm.documents import (
    WORD_PATTERN,
    join_documents,
    text_or_empty,
    replace_texts,
)
from zonekit.storage import materialize

# Number of buckets used to parallelize each source's cumulative sum. It is fixed because it
# determines the document order.
_BUCKETS = 4_096
_SHUFFLE_ROUNDS = 64
_CELLS_PER_SOURCE = 64


@dataclass(frozen=True)
class MixSettings:
    """Mixture size as a fraction of the corpus, maximum epochs per source, and output layout."""

    share: float = 1.0
    most_epochs: float = 2.0
    block_tokens: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(map(float, weights))), source_index % len(weights))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table
    and works for any size. Each round pairs up the indexes, and a hash decides which pairs swap.
    """

    def swap_or_not(acc: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - acc, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(acc, partner)) < 0, partner
        ).otherwise(acc)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


class Mixture:
    """A weighted mixture of documents with ``doc_id``, ``source`` and ``text`` columns.

    ``weight`` is evaluated on a table with one row per ``source``; null or negative weights count
    as 0. The token budget is allocated by weight. Each source is capped at ``most_epochs`` times
    its size, and the excess is redistributed to the others. Each source contributes exactly its
    target, rounded to a whole token.

    A null source is treated as its own source, and a null text has no tokens. Every row counts as
    a document, including duplicates and rows with a null id.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._settings = settings
        sizes = materialize(
            documents.select(
                _document_key().alias("key"),
                F.struct(F.col("source").cast("string").alias("source")).alias(
                    "stream"
                ),
                F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
                .cast("long")
                .alias("size"),
            )
        )
        self.targets = materialize(_compute_source_targets(sizes, weight, settings))
        bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "key"), F.lit(_BUCKETS))
        bucketed = sizes.withColumn("bucket", bucket)
        self._placed = _with_start_offsets(bucketed, "key", self.targets)
        self.slots = materialize(
            _assign_blocks(_compute_draw_ranges(self.targets, settings), settings)
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and target, and the tokens ``taken``.

        This packs the mixture; ``taken`` counts the row's tokens in the resulting blocks.
        """
        parts = self.blocks().select(F.inline("parts"))
        token_counts = parts.groupBy("key", "start").agg(F.sum("length").alias("taken"))
        joined = self._placed.join(token_counts, ["key", "start"], "left")
        return joined.withColumn("taken", F.zeroifnull("taken")).select(
            "key.doc_id", "size", "source_size", "target", "taken", "stream.source"
        )

    def blocks(self) -> DataFrame:
        """Return the packed mixture: the ``tokens`` in each ``slot`` of each ``shard``.

        A block is partial only at the end of a source's epoch or target. ``parts`` lists its
        segments in order, each ``length`` tokens from the document with that ``key`` and ``start``.
        Blocks are packed once, before the join to slots, so extra epochs shuffle no extra text.
        """
        used_blocks = self.slots.groupBy("stream", "block").agg(
            F.max("tokens").alias("tokens")
        )
        pieces = F.collect_list(
            F.struct("stream", "block", "block_offset", "offset", "length")
        )
        doc_pieces = (
            self._pieces(used_blocks)
            .groupBy("key", "start")
            .agg(pieces.alias("pieces"))
        )
        doc_pieces = doc_pieces.withColumn("owner", F.col("key"))

        def extract_pieces(words: Column) -> Column:
            # Shuffle each piece as one string, which is far smaller than an array of its words.
            def with_text(piece: Column) -> Column:
                return piece.withField("text", F.array_join(_slice(words, piece), " "))

            return F.transform("pieces", with_text)

        def tokenize_part(part: Column) -> Column:
            max_tokens = (F.col("tokens") - part["block_offset"]).cast("int")
            return part.withField(
                "text", F.slice(F.split(part["text"], " "), 1, max_tokens)
            )

        def to_part_metadata(part: Column) -> Column:
            length = F.size(part["text"]).alias("length")
            return F.struct(
                part["key"].alias("key"), part["start"].alias("start"), length
            )

        words = F.regexp_extract_all("document.text", F.lit(WORD_PATTERN), 0)
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("block_offset", "key", "start", "text"))
        )
        documents = self._documents.select("doc_id", "source", "text")
        packed = (
            join_documents(documents, _document_key(), doc_pieces)
            .select(
                F.col("owner").alias("key"),
                "start",
                F.inline(let(words, extract_pieces)),
            )
            .groupBy("stream", "block")
            .agg(sorted_parts.alias("parts"))
        )
        sort_keys = [
            F.xxhash64(F.lit(self._settings.seed), "stream", "draw"),
            "stream",
            "draw",
        ]
        slot = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
        slots = self.slots.withColumn("slot", slot).hint("shuffle_hash")
        slot_parts = F.filter(
            "parts", lambda part: part["block_offset"] < F.col("tokens")
        )
        return (
            packed.join(slots, ["stream", "block"])
            .withColumn("parts", F.transform(slot_parts, tokenize_part))
            .select(
                "shard",
                "slot",
                "stream.source",
                "epoch",
                F.flatten("parts.text").alias("tokens"),
                F.transform("parts", to_part_metadata).alias("parts"),
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document and epoch.

        If an epoch samples only some of a document's blocks, the text contains only their words.
        """
        sampled = (
            self._pieces(self.slots)
            .groupBy("key", "start", "size", "epoch")
            .agg(
                F.sort_array(F.collect_list(F.struct("offset", "length"))).alias(
                    "pieces"
                ),
                F.sum("length").alias("taken"),
            )
        )

        def extract_text(words: Column) -> Column:
            slices = F.transform("pieces", lambda piece: _slice(words, piece))
            return F.array_join(F.flatten(slices), "")

        spaced_words = F.regexp_extract_all(
            "document.text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
        )
        text = F.when(F.col("taken") < F.col("size"), let(spaced_words, extract_text))
        return replace_texts(
            join_documents(self._documents, _document_key(), sampled), text
        )

    def _pieces(self, slots: DataFrame) -> DataFrame:
        """Return the token span (``offset``, ``length``) each slot takes from each document."""
        block_size = self._settings.block_tokens
        blocks = F.expr(
            f"sequence(start div {block_size:d}, (start + size - 1) div {block_size:d})"
        )
        block_start = F.col("block") * block_size
        piece_start = F.greatest("start", block_start)
        piece_end = F.least(
            F.col("start") + F.col("size"), block_start + F.col("tokens")
        )
        pieces = (
            self._placed.filter("size > 0")
            .withColumn("block", F.explode(blocks))
            .join(slots, ["stream", "block"])
            .withColumns(
                {
                    "offset": piece_start - F.col("start"),
                    "block_offset": piece_start - block_start,
                    "length": F.greatest(piece_end - piece_start, F.lit(0)),
                }
            )
        )
        return pieces.filter("length > 0")


def _document_key() -> Column:
    content_hash = F.xxhash64(
        F.col("source").isNull(), F.col("source").cast("string"), text_or_empty()
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def _slice(words: Column, piece: Column) -> Column:
    return F.slice(
        words, (piece["offset"] + 1).cast("int"), piece["length"].cast("int")
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and token target. The windows run over one row per source.

    Uses water-filling: sources reach their cap in order of cap / weight. Each source yields a
    candidate level by assuming that all earlier sources are capped and the rest share the remaining
    budget. The true level is the maximum of these candidates.
    """
    sources = sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source", F.col("stream.source"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * float(settings.most_epochs)
    window = Window.orderBy(
        F.try_divide(cap, F.col("weight")).asc_nulls_last(), "stream"
    )
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(all_rows) * float(settings.share)
    level = F.try_divide(
        budget - F.zeroifnull(F.sum(cap).over(preceding_rows)),
        F.sum("weight").over(all_rows)
        - F.zeroifnull(F.sum("weight").over(preceding_rows)),
    )
    allocation = F.zeroifnull(F.max("level").over(all_rows)) * F.col("weight")
    levels = sources.withColumn("level", level)
    return levels.select(
        "stream", "source_size", F.least(cap, allocation).alias("target")
    )


def _with_start_offsets(
    df: DataFrame, order: str, stream_metadata: DataFrame
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per stream, by bucket and ``order``.

    Also adds the stream's ``total`` and its columns from ``stream_metadata``. The per-stream
    window processes only one row per bucket.
    """

    def prefix_sum(keys: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("size").over(window))

    total = F.sum("size").over(Window.partitionBy("stream")).alias("total")
    buckets = (
        df.groupBy("stream", "bucket")
        .agg(F.sum("size").alias("size"))
        .select(
            "stream", "bucket", prefix_sum(["stream"], "bucket").alias("start"), total
        )
        .join(stream_metadata, "stream")
    )
    start = F.col("start") + prefix_sum(["stream", "bucket"], order)
    return df.join(buckets, ["stream", "bucket"]).withColumn("start", start)


def _compute_draw_ranges(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the range of draws, ``first_draw .. end_draw``, for each shard and source.

    Random sampling alone would miss a source's target, and exceed its cap half of the time. Its
    multinomial counts are therefore rescaled to sum to its block quota.
    """
    block_size = settings.block_tokens
    quota = F.expr(
        f"(goal div source_size) * blocks + ceil(goal % source_size / {block_size:d})"
    )
    quotas = (
        targets.withColumn("goal", F.round("target").cast("long"))
        .filter("goal > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_size))
        .withColumn("quota", quota)
    )
    num_sources, num_slots = quotas.agg(
        F.count("*"), F.zeroifnull(F.sum("quota"))
    ).first()
    num_shards = max(1, -(-num_slots // settings.shard_blocks))
    sampled = _sample_sources(quotas, num_sources, num_slots, settings)
    # Assign a pseudorandom shard to any source so small that no slot sampled it.
    fallback_shard = F.pmod(
        F.xxhash64(F.lit(settings.seed), "stream"), F.lit(num_shards)
    )
    unsampled = quotas.join(sampled.select("stream").distinct(), "stream", "left_anti")
    counts = sampled.union(unsampled.select("stream", fallback_shard, F.lit(1)))
    counts = counts.withColumn("bucket", F.expr(f"shard * {_BUCKETS} div {num_shards}"))
    bounds = {"first_draw": F.col("start"), "end_draw": F.col("start") + F.col("size")}
    return _with_start_offsets(counts, "shard", quotas).withColumns(
        {
            name: F.round(bound / F.col("total") * F.col("quota")).cast("long")
            for name, bound in bounds.items()
        }
    )


def _sample_sources(
    quotas: DataFrame, num_sources: int, num_slots: int, settings: MixSettings
) -> DataFrame:
    """Sample a source for each slot and return the count per shard and source as ``size``.

    Each source owns an integer range as long as its quota, and each slot samples one integer, its
    ``ticket``. Binning the ranges into equal-width cells turns the range join into an equi-join.
    """
    spark = quotas.sparkSession
    cell_size = max(1, num_slots // (_CELLS_PER_SOURCE * max(1, num_sources)))
    source_ranges = (
        quotas.withColumn("end", F.sum("quota").over(Window.orderBy("stream")))
        .selectExpr("stream", "end - quota AS first", "end")
        .withColumn(
            "cell",
            F.explode(
                F.expr(f"sequence(first div {cell_size}, (end - 1) div {cell_size})")
            ),
        )
    )
    samples = spark.range(
        0, num_slots, numPartitions=get_shuffle_partitions(spark)
    ).select(
        F.expr(f"id div {settings.shard_blocks:d}").alias("shard"),
        F.pmod(F.xxhash64(F.lit(settings.seed), "id"), F.lit(max(1, num_slots))).alias(
            "ticket"
        ),
    )
    samples = samples.withColumn("cell", F.expr(f"ticket div {cell_size}"))
    candidates = join_spread(samples, source_ranges, ["cell"], ["shard"])
    matched = candidates.filter("first <= ticket AND ticket < end")
    return materialize(
        matched.groupBy("stream", "shard").agg(F.count("*").alias("size"))
    )


def _assign_blocks(draw_ranges: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each draw a ``block`` and the number of ``tokens`` to take from it.

    A source's trailing partial block comes last in each epoch, and the final draw is truncated to
    meet the target.
    """
    block_size = settings.block_tokens
    draws = (
        draw_ranges.filter("first_draw < end_draw")
        # These few rows explode into many, so don't let Spark size the partitions from the input.
        .repartition(
            get_shuffle_partitions(draw_ranges.sparkSession), "shard", "stream"
        )
        .withColumn("draw", F.explode(F.expr("sequence(first_draw, end_draw - 1)")))
        .selectExpr("*", "draw div blocks AS epoch", "draw % blocks AS turn")
        .withColumn("full_blocks", F.expr(f"source_size div {block_size:d}"))
        .withColumn("shuffle", F.xxhash64(F.lit(settings.seed), "stream", "epoch"))
    )
    index_in_epoch = F.col("turn")
    full_blocks = F.col("full_blocks")
    permuted_index = permute_index(index_in_epoch, full_blocks, F.col("shuffle"))
    block = F.when(index_in_epoch < full_blocks, permuted_index).otherwise(
        index_in_epoch
    )
    epoch_tokens = F.expr("least(source_size, goal - epoch * source_size)")
    tokens = F.least(F.lit(block_size), epoch_tokens - index_in_epoch * block_size)
    return draws.select(
        "shard", "stream", "draw", "epoch", block.alias("block"), tokens.alias("tokens")
    )
