"""Byte-level BPE tokenization that applies a vocabulary's merges to a corpus's distinct words.

Spark counts words across the corpus and encodes the frequent ones once. This size-capped lookup
table is sent to every task, and each task encodes its rare words locally. No text is shuffled,
and the token IDs don't depend on which words are in the lookup table.

Letters and digits are classified using the Unicode version of the ``tokenizers`` package, which
matches tiktoken's. The faster ``regex`` package is used for any text on which the two agree.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator, Mapping
from functools import cache
from heapq import heappop, heappush
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from zonekit.llm import arrays
from zonekit.llm.documents import select_texts
from zonekit.llm.lexicon import WordEncoder, common_words, count_words
from zonekit.storage import materialize

# GPT-2 pre-tokenization pattern, which splits text into words before merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_LEXICON_WORDS = 500_000

# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3")
# All code points except surrogates.
_CODE_POINTS = range(0xD800), range(0xE000, sys.maxunicode + 1)
_CHARACTER_BATCH_SIZE = 4_096
_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its ID and its merge priority (lowest first)."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pattern = regex.compile(pattern)
        self._disputed = _unicode_mismatch_pattern()
        self._arbiter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        merges = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()
        # Tokens that are an input to a merge with a lower rank than their own.
        self.undercut = {
            token_id
            for pair, rank in merges
            for token_id in divmod(pair, 2**32)
            if rank < token_id
        }

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: pa.Array) -> arrays.EncodedWords:
        """Pre-tokenize texts into words, running the split pattern once per distinct chunk."""
        chunks = _stretches(texts, at_spaces=self._pattern.pattern == SPLIT_PATTERN)
        distinct_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
        matches = list(map(self._pattern.findall, distinct_chunks))
        for i in np.flatnonzero(
            pc.match_substring_regex(chunks.distinct, self._disputed)
        ):
            matches[i] = [
                word for word, _ in self._arbiter.pre_tokenize_str(distinct_chunks[i])
            ]
        chunk_words = pa.array(matches, pa.list_(pa.string()))
        words = chunk_words.flatten().dictionary_encode()
        codes = arrays.as_lists(words.indices, arrays.row_lengths(chunk_words)).take(
            chunks.codes
        )
        counts = arrays.row_sums(arrays.row_lengths(codes), chunks.counts)
        return arrays.EncodedWords(words.dictionary, codes.flatten().to_numpy(), counts)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (above all ranks) if it has none."""
        pairs = np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token IDs."""
        return _BatchMerger(self, words).run()

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or to null if it is null or has an unknown ID."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        joined = pc.binary_join(
            arrays.as_lists(tokens, arrays.row_lengths(token_ids)), b""
        )
        return pc.if_else(token_ids.is_valid(), joined, None)


@cache
def _unicode_mismatch_pattern() -> str:
    """Build a pattern for letters and digits that only one of ``regex``/``tokenizers`` matches."""
    non_alnum = r"[^\p{L}\p{N}]+"
    remove_non_alnum = normalizers.Replace(Regex(non_alnum), "").normalize_str
    # The last code point is a noncharacter. Including it keeps the character class non-empty.
    mismatches = {chr(sys.maxunicode)}
    for chars in map(
        "".join, batched(map(chr, chain(*_CODE_POINTS)), _CHARACTER_BATCH_SIZE)
    ):
        mismatches |= set(regex.sub(non_alnum, "", chars)) ^ set(
            remove_non_alnum(chars)
        )
    return f"[{''.join(sorted(mismatches))}]"


def _stretches(texts: pa.Array, at_spaces: bool) -> arrays.EncodedWords:
    """Split texts into dictionary-encoded chunks, one per text unless ``at_spaces`` is set.

    ``at_spaces`` splits before each space that is followed by non-whitespace. This is safe because
    no match of the default pattern crosses such a boundary or depends on the text after it.
    """
    data = arrays.flat_bytes(texts)
    offsets = arrays.offsets(arrays.row_lengths(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if at_spaces:
        spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[1:])
        is_boundary[spaces[~np.isin(data[spaces + 1], _WHITE_SPACE_STARTS)]] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = arrays.as_binary(data, np.diff(boundaries)).cast(pa.string())
    return arrays.dictionary_encode(
        chunks, np.diff(np.searchsorted(boundaries, offsets))
    )


class _BatchMerger:
    """Apply BPE merges to a batch of words stored as a single doubly linked list of tokens.

    Empty slots separate the words. An inverted index maps each merge rank to the start positions
    of its pairs. An entry goes stale when a neighbour merges first, so ``pending`` tracks the
    current merge rank at each position.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        self.lengths = arrays.row_lengths(words)
        self.starts = arrays.offsets(self.lengths + 1)[:-1] + 1
        # A word already in the vocabulary maps directly to its token, bypassing the merges.
        word_ranks = pc.index_in(words.cast(pa.binary()), vocabulary.tokens)
        word_ranks = word_ranks.fill_null(_NO_TOKEN).to_numpy()
        is_token = (word_ranks != _NO_TOKEN) & (self.lengths > 0)
        byte_tokens = vocabulary.byte_ranks[arrays.flat_bytes(words)]
        byte_tokens[np.repeat(is_token, self.lengths)] = _NO_TOKEN
        self.tokens = np.insert(byte_tokens, arrays.offsets(self.lengths), _NO_TOKEN)
        self.tokens[self.starts[is_token]] = word_ranks[is_token]
        slots = np.arange(len(self.tokens), dtype=np.int32)
        self.before, self.after = slots - 1, slots + 1
        self.pending = np.full(len(slots), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._post(slots[:-1])

    def run(self) -> pa.ListArray:
        while self.ranks:
            rank = heappop(self.ranks)
            positions = np.concatenate(self.index.pop(rank))
            valid_positions = positions[self.pending[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.unique(valid_positions))
        is_token = self.tokens[1:] != _NO_TOKEN
        counts = arrays.row_sums(is_token, self.lengths + 1)
        return arrays.as_lists(self.tokens[1:][is_token], counts)

    def _post(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs starting at ``positions`` to the inverted index."""
        ranks = self.vocabulary.rank_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pending[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        group_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        offsets = [*group_starts.tolist(), len(positions)]
        for rank, start, end in zip(ranks[group_starts].tolist(), offsets, offsets[1:]):
            if rank not in self.index:
                self.index[rank] = []
                heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply one merge at ascending ``positions`` and reindex only the affected pairs."""
        # For overlapping pairs, as in "aaaa", merge every other pair starting from the left.
        indices = np.arange(len(positions))
        overlaps = np.concatenate(
            [[False], self.after[positions[:-1]] == positions[1:]]
        )
        left = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        is_deferred = self._must_wait(rank, left)
        to_requeue = positions if is_deferred.any() else positions[:0]
        left = left[~is_deferred]
        right = self.after[left]
        self.tokens[left], self.tokens[right], self.pending[right] = (
            rank,
            _NO_TOKEN,
            _NO_MERGE,
        )
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        self._post(np.concatenate([self.before[left], left, to_requeue]))

    def _must_wait(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Flag merges to defer because an earlier merge in the word creates a lower-ranked pair.

        That pair must merge first. This can't happen in a trained vocabulary, only an edited one.
        """
        if rank not in self.vocabulary.undercut:
            return np.zeros(len(positions), bool)
        after_pair = self.after[self.after[positions]]
        left_tokens = self.tokens[self.before[positions]]
        left_tokens[1:][after_pair[:-1] == positions[1:]] = rank
        rank_of = self.vocabulary.rank_of
        preempts = (
            np.minimum(
                rank_of(left_tokens, rank), rank_of(rank, self.tokens[after_pair])
            )
            < rank
        )
        word_ids = np.searchsorted(self.starts, positions, "right")
        last_preempted_word = np.maximum.accumulate(np.where(preempts, word_ids, 0))
        return np.concatenate([[False], last_preempted_word[:-1] == word_ids[1:]])


def build_lexicon(
    documents_df: DataFrame, vocabulary: Vocabulary, size: int = MAX_LEXICON_WORDS
) -> pa.Table:
    """Build a token ID lookup table for up to ``size`` of the corpus's most frequent words."""
    counts_df = materialize(count_words(select_texts(documents_df), vocabulary.split))
    encode_udf = F.arrow_udf(lambda words: vocabulary.encode_words(words), "array<int>")
    return (
        common_words(counts_df, size)
        .select("word", encode_udf("word").alias("token_ids"))
        .toArrow()
    )


def encode_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    lexicon: pa.Table | None = None,
    *,
    decode: bool = False,
) -> DataFrame:
    """Tokenize every row, including duplicates, and return its ``doc_id`` and ``token_ids``.

    The IDs match tiktoken's output without special tokens. Null text produces no IDs. Pass the
    ``lexicon`` from an earlier run to skip the word count. ``decode`` adds a ``decoded`` column
    with the IDs decoded back to bytes.
    """
    lookup_table = (
        build_lexicon(documents_df, vocabulary) if lexicon is None else lexicon
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.encode_words, lookup_table)
        for batch in arrays.slice_batches(batches, "text"):
            ids = encoder(vocabulary.split(batch["text"]))
            extra_columns = {"decoded": vocabulary.decode(ids)} if decode else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **extra_columns}
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if decode else ""
    )
    return select_texts(documents_df).mapInArrow(encode_batches, schema)


def decoded(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes, or to null if it is null or has an unknown ID."""
    return F.arrow_udf(lambda ids: vocabulary.decode(ids), "binary")(token_ids)
