"""Approximate nearest neighbours by Euclidean distance, with one pruned graph per shard.

Vectors are hash-partitioned into shards by id, so frequent vectors and dense clusters cause no
skew. Every block of queries searches every shard, and Spark merges the results.

Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or
non-finite component. Vectors are compared only with those of the same dimension. Rows are
deduplicated by id and dimension, keeping the lexicographically smallest vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.llm.arrays import as_lists, row_lengths, offsets, positions, row_indices
from zonekit.llm.pruned_graph import NO_NODE, Graph, beam_search, build_graph

_QUERIES_PER_BLOCK = 8_192
_QUERY_BATCH_SIZE = 128
_NODE_SCHEMA = (
    "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)


@dataclass(frozen=True)
class GraphSettings:
    """Vectors per shard, maximum out-degree, insertion beam width and pruning relaxation factor."""

    shard_rows: int = 8_192
    degree: int = 32
    width: int = 64
    alpha: float = 1.2


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` as a table with one row per node, ready to be saved.

    Duplicate vectors in a shard share a node, since pruning would disconnect all but one of them.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_shards = max(1, -(-vectors.count() // settings.shard_rows))

    def build_shard(table: pa.Table) -> pa.Table:
        unique_vectors, row_to_node = np.unique(
            _to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        sort_order = np.argsort(row_to_node, kind="stable")
        ids, first_indices = np.unique(
            table["vec_id"].to_numpy()[sort_order], return_index=True
        )
        assigned_nodes = row_to_node[sort_order][first_indices]
        nodes, id_counts = np.unique(assigned_nodes, return_counts=True)
        graph = build_graph(
            unique_vectors[nodes], settings.degree, settings.width, settings.alpha
        )
        num_nodes = len(nodes)
        has_edge = graph.edges != NO_NODE
        columns = {
            "dimensions": table["dimensions"][:num_nodes],
            "shard": table["shard"][:num_nodes],
            "node": np.arange(num_nodes, dtype=np.int32),
            "vec_ids": as_lists(
                ids[np.argsort(assigned_nodes, kind="stable")], id_counts
            ),
            "vector": as_lists(
                graph.vectors.ravel(), np.full(num_nodes, unique_vectors.shape[1])
            ),
            "edges": as_lists(
                graph.edges[has_edge].astype(np.int32), has_edge.sum(axis=1)
            ),
            "is_entry": np.isin(np.arange(num_nodes), graph.entries),
        }
        return pa.table(columns)

    sharded = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    partitioned = sharded.repartitionById(num_shards, "shard")
    return partitioned.groupBy("dimensions", "shard").applyInArrow(
        build_shard, _NODE_SCHEMA
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 128
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours, excluding its own ``vec_id``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``; ties
    go to the smaller id. A larger ``beam_width`` improves recall. The index is read more than once,
    so it should be materialized.
    """
    query_df = (
        _filter_valid_embeddings(queries)
        .groupBy("dimensions", "vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_blocks = max(1, -(-query_df.count() // _QUERIES_PER_BLOCK))
    query_df = query_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    query_df = query_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    node_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k + 1, max(beam_width, k + 1))

    group_keys = ["dimensions", "shard", "block"]
    cogrouped = node_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")
        .filter(F.col("query_id") != F.col("vec_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        F.size(vector).alias("dimensions"),
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _load_graph(nodes: pa.Table) -> Graph:
    adjacency_lists = nodes["edges"].combine_chunks()
    degrees = row_lengths(adjacency_lists)
    edges = np.full((len(adjacency_lists), max(1, degrees.max())), NO_NODE)
    edges[row_indices(degrees), positions(degrees)] = (
        adjacency_lists.flatten().to_numpy()
    )
    return Graph(
        _to_matrix(nodes["vector"]), edges, np.flatnonzero(nodes["is_entry"].to_numpy())
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not nodes.num_rows or not queries.num_rows:
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    graph = _load_graph(nodes)
    id_lists = nodes["vec_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_counts = row_lengths(id_lists)
    id_offsets, results = offsets(id_counts)[:-1], []
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(batch["vector"])
        beam, _ = beam_search(graph, query_vectors, beam_width)
        # Sum in a fixed order so identical vectors get identical scores in every shard.
        sq_distances = np.zeros(beam.shape)
        for axis in range(query_vectors.shape[1]):
            sq_distances += np.square(
                graph.vectors[beam, axis] - query_vectors[:, axis, None]
            )
        scores = np.where(beam == NO_NODE, np.inf, np.sqrt(sq_distances))
        top_k = (
            np.arange(len(beam))[:, None],
            np.lexsort((ids[id_offsets[beam]], scores))[:, :k],
        )
        hit_counts = np.where(
            beam[top_k] == NO_NODE, 0, np.minimum(id_counts[beam[top_k]], k)
        ).ravel()
        columns = [
            np.repeat(np.repeat(batch["vec_id"].to_numpy(), k), hit_counts),
            ids[
                np.repeat(id_offsets[beam[top_k]].ravel(), hit_counts)
                + positions(hit_counts)
            ],
            np.repeat(scores[top_k].ravel(), hit_counts),
        ]
        results.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(results)
