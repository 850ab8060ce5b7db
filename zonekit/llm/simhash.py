"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints.

When split into ``distance // 2 + 1`` segments, two fingerprints within ``distance`` differ by at
most one bit in some segment (Zhang et al., "HmSearch", 2013). Each distinct segment value is
indexed by its one-bit deletion variants, and an equi-join on these finds values one bit apart.
A variant matches at most two values, so this join has no hot keys.

A *cell* is a bucket of fingerprints that share a segment value, or have either of two values one
bit apart. Tasks verify the candidate pairs in small cells and emit only a spanning forest. Large
cells are split recursively on their remaining bits, which limits task size without losing edges.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import shuffle_join, join_spread, union_all, with_group_extremum
from zonekit.llm import arrays
from zonekit.llm.components import connected_components
from zonekit.llm.documents import text_hash, select_texts
from zonekit.storage import materialize

CELL_SIZE = 2_048

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_MEMBER_BATCH_SIZE = 1 << 17


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint`` from the bits set in over half its shingle hashes.

    Shingles are space-joined word n-grams, including duplicates, with ASCII letters lowercased. A
    text shorter than ``shingle_words`` is one shingle. Null text or text without words yields 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            fingerprints = pa.array(_compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_texts(documents, text_hash())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within Hamming distance ``distance`` are linked. Each connected component is
    identified by its minimum ``doc_id`` (null if all its IDs are null), and that document is
    marked as kept. Duplicate input rows produce identical output rows.
    """
    fingerprints = materialize(fingerprint_documents(documents, shingle_words))
    edges = link_fingerprints(fingerprints, distance, cell_size)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    row_keys = ["doc_id", "text_hash"]
    labeled = join_spread(fingerprints, roots, ["fingerprint"], row_keys, "left")
    labeled = labeled.withColumn("root", F.coalesce("root", "fingerprint"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_nameless"), *row_keys)
    return with_group_extremum(labeled, "first", sort_key, ["root"], row_keys).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
        "text_hash",
    )


def link_fingerprints(
    df: DataFrame, distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning each group of near-duplicate fingerprints."""
    if not 0 <= distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    num_segments = distance // 2 + 1
    # ``free`` is a mask of the bits not yet used by any parent cell; -1 selects all bits.
    members = (
        df.select("fingerprint").distinct().selectExpr("*", "0L AS cell", "-1L AS free")
    )
    free_masks, edges = {-1}, []
    while True:
        segments = {free: _split_bitmask(free, num_segments) for free in free_masks}
        members = materialize(_split_cells(members, segments))
        free_masks = {
            free & ~mask for free, masks in segments.items() for mask in masks
        }
        is_large = (F.col("size") > cell_size) & (F.bit_count("free") >= num_segments)
        edges.append(_verify_candidates(members.filter(~is_large), distance))
        members = members.filter(is_large)
        if members.isEmpty():
            return union_all(edges)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = arrays.flat_words(pc.ascii_lower(texts))
    word_lengths = arrays.row_lengths(words)
    buffer = np.insert(
        arrays.flat_bytes(words), word_lengths.cumsum(), ord(" ")
    ).tobytes()
    word_starts = arrays.offsets(word_lengths + 1)
    text_starts = arrays.offsets(word_counts)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    row_indices = arrays.row_indices(shingle_counts)
    shingle_starts = text_starts[row_indices] + arrays.positions(shingle_counts)
    votes = np.zeros((len(texts), _BITS), np.int64)
    for i in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        rows = row_indices[i : i + _SHINGLE_BATCH_SIZE]
        starts = shingle_starts[i : i + _SHINGLE_BATCH_SIZE]
        ends = np.minimum(starts + shingle_words, text_starts[rows + 1])
        spans = map(
            slice, word_starts[starts].tolist(), (word_starts[ends] - 1).tolist()
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(buffer.__getitem__, spans), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64, len(rows)).view(np.uint8))
        boundaries = np.flatnonzero(np.diff(rows, prepend=-1))
        votes[rows[boundaries]] += np.add.reduceat(
            bits.reshape(-1, _BITS), boundaries, dtype=np.uint16
        )
    return np.packbits(2 * votes > shingle_counts[:, None]).view(np.int64)


def _split_bitmask(mask: int, num_segments: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into ``num_segments`` masks of near-equal size."""
    bits = np.int64(1) << np.array([i for i in range(_BITS) if mask >> i & 1], np.int64)
    return [
        int(np.bitwise_or.reduce(chunk)) for chunk in np.array_split(bits, num_segments)
    ]


def _split_cells(members: DataFrame, segments: dict[int, list[int]]) -> DataFrame:
    """Split each cell into subcells of two or more members, with one row per subcell member."""

    def to_sql_longs(values: list[int]) -> str:
        return ", ".join(f"{value}L" for value in values)

    entries = ", ".join(
        f"{free}L, array({to_sql_longs(masks)})" for free, masks in segments.items()
    )
    segmented = members.withColumn("mask", F.explode(F.expr(f"map({entries})[free]")))
    segmented = segmented.withColumn("value", F.expr("fingerprint & mask"))
    segmented = segmented.withColumn("segment", F.xxhash64("cell", "mask", "value"))
    values = segmented.groupBy("cell", "mask", "value", "segment").agg(
        F.count("*").alias("size")
    )

    zeros = _deletion_signatures(values, F.expr("mask & ~value"))
    ones = _deletion_signatures(values, F.col("value"))
    neighbor_cells = shuffle_join(
        zeros, ones.toDF("variant", "other", "other_size"), ["variant"]
    ).select(
        F.explode(F.array("segment", "other")).alias("segment"),
        F.col("variant").alias("cell"),
        (F.col("size") + F.col("other_size")).alias("size"),
    )
    exact_cells = values.filter("size > 1").select(
        "segment", F.col("segment").alias("cell"), "size"
    )
    segment_members = segmented.selectExpr(
        "segment", "fingerprint", "free & ~mask AS free"
    )
    return join_spread(
        segment_members, exact_cells.union(neighbor_cells), ["segment"], ["fingerprint"]
    ).drop("segment")


def _deletion_signatures(values: DataFrame, wildcard_mask: Column) -> DataFrame:
    """Generate a deletion signature for each segment value and each bit in ``wildcard_mask``."""
    bit = F.expr("shiftleft(1L, at)")
    masked_value = F.col("value").bitwiseOR(bit)
    return (
        values.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))))
        .filter(wildcard_mask.bitwiseAND(bit) != 0)
        .select(
            F.xxhash64("cell", "mask", "at", masked_value).alias("variant"),
            "segment",
            "size",
        )
    )


def _verify_candidates(members: DataFrame, distance: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "members", _MEMBER_BATCH_SIZE):
            yield _build_spanning_edges(batch["members"], distance)

    cells = members.groupBy("cell").agg(F.collect_list("fingerprint").alias("members"))
    return cells.select("members").mapInArrow(verify_batches, "node long, other long")


def _build_spanning_edges(cells: pa.ListArray, distance: int) -> pa.RecordBatch:
    """Compare all pairs within each cell and link each member to its component's minimum node."""
    sizes = arrays.row_lengths(cells)
    members = cells.flatten().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    remaining_in_cell = np.repeat(sizes, sizes) - arrays.positions(sizes) - 1
    left = np.arange(len(members))
    for step in range(1, sizes.max()):
        left = left[remaining_in_cell[left] >= step]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= distance]
        roots = _union_sets(roots, node_indices[matches], node_indices[matches + step])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return the minimum node of each node's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
