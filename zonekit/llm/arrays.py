"""Vectorized Arrow helpers that use flat arrays and row lengths to avoid per-word loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 16


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the dictionary, each word's index, and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened values, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each flattened value within its row."""
    row_offsets = offsets(lengths)
    return np.arange(row_offsets[-1]) - np.repeat(row_offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def row_lengths(array: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, or 0 for null."""
    is_list = pa.types.is_list(array.type) or pa.types.is_large_list(array.type)
    lengths = pc.list_value_length(array) if is_list else pc.binary_length(array)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def flat_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes. ``strings`` must not contain nulls."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.empty(0, np.uint8)
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]]


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group flattened values into one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack flattened values into one byte string per row."""
    byte_offsets = pa.array(offsets(lengths) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows get their own."""
    row_offsets = offsets(sizes + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(row_offsets, row_offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries so peak memory depends only on the largest row."""
    for batch in batches:
        for row_slice in slices_by_size(row_lengths(batch[column]), limit):
            yield batch[row_slice]


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    flattened = word_lists.flatten()
    is_word = row_lengths(flattened) > 0
    return flattened.filter(is_word), row_sums(is_word, row_lengths(word_lists))


def dictionary_encode(words: pa.Array, counts: np.ndarray) -> EncodedWords:
    """Dictionary-encode a flat array of words."""
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode(*flat_words(texts))
