import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from zonekit.llm import jobs
from zonekit.llm.neighbours import GraphSettings, build_index, search_index
from zonekit.llm.pruned_graph import NO_NODE, beam_search, build_graph, robust_prune
from zonekit.storage import materialize

SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(vectors: dict, query_id: int) -> list[tuple[float, int]]:
    query = vectors[query_id]
    candidates = {
        i: v for i, v in vectors.items() if i != query_id and len(v) == len(query)
    }
    return sorted(
        (math.dist(query, vector), vec_id) for vec_id, vector in candidates.items()
    )[:10]


def group_by_query(results_df) -> dict[int, list]:
    neighbours = defaultdict(list)
    for row in results_df.orderBy("query_id", "rank").collect():
        assert row.rank == len(neighbours[row.query_id]) + 1
        neighbours[row.query_id].append((row.score, row.vec_id))
    return neighbours


def recall(actual: dict, vectors: dict) -> float:
    hits = [
        {i for _, i in actual[q]} & {i for _, i in exact_neighbours(vectors, q)}
        for q in actual
    ]
    return sum(map(len, hits)) / (10 * len(actual))


def test_robust_prune_drops_redundant_edge_unless_alpha_is_relaxed():
    points = np.array([[0.0], [1.0], [2.0], [-1.5], [10.0]])
    node = np.array([0])
    candidates = np.array([[4, 2, 1, 3, 0, 2, NO_NODE]])
    assert robust_prune(points, node, candidates, 3, alpha=1.0).tolist() == [
        [1, 3, NO_NODE]
    ]
    assert robust_prune(points, node, candidates, 3, alpha=1.2).tolist() == [[1, 3, 4]]


def test_high_recall_on_full_shard_of_random_vectors_with_dense_cluster():
    rng = np.random.default_rng(1)
    settings = GraphSettings()
    vectors = rng.normal(size=(settings.shard_rows, 64))
    vectors[::3] = vectors[0] + rng.normal(0, 1e-3, vectors[::3].shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_graph(vectors[200:], settings.degree, settings.width, settings.alpha)
    beam, expanded = beam_search(graph, vectors[:200], width=128)
    expected = [
        np.argsort(np.square(graph.vectors - q).sum(axis=1))[:10] for q in vectors[:200]
    ]
    assert (
        np.mean([np.isin(exact, approx[:10]) for exact, approx in zip(expected, beam)])
        >= 0.93
    )
    assert graph.edges.shape[1] == settings.degree and expanded.shape[1] < 400


def test_all_nodes_are_reachable_in_low_degree_graph():
    vectors = np.random.default_rng(2).normal(size=(300, 16))
    beam, _ = beam_search(build_graph(vectors, 2, 4, 1.2), vectors[:1], width=300)
    assert sorted(beam[0]) == list(range(300))


def test_search_merges_shards_and_breaks_ties_by_id(spark):
    matrix = np.random.default_rng(3).normal(size=(1_500, 24)).astype(np.float32)
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(1_500), "embedding": list(matrix)})
    )
    index_df = materialize(build_index(df, GraphSettings(shard_rows=400)))
    assert index_df.selectExpr(
        "count(DISTINCT shard)", "sum(size(vec_ids))"
    ).first() == (4, 1_500)
    actual = group_by_query(search_index(index_df, df.filter("vec_id % 20 = 0")))
    assert (
        len(actual) == 75 and recall(actual, dict(enumerate(matrix.tolist()))) >= 0.98
    )
    assert actual[0] == [(0.0, vec_id) for vec_id in range(3, 33, 3)]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        -3: [2.0**100, 1.0],
        4: [1.0, 2.0, 3.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = group_by_query(search_index(materialize(build_index(df)), df))
    assert actual == {
        query_id: exact_neighbours(valid, query_id) for query_id in (0, 1, 2, -3)
    }


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []


def test_job_queries_every_hundredth_vector_and_returns_exact_distances(
    spark, shared_tables
):
    corpus_dir = shared_tables / "sf0.1"
    embeddings_df = spark.read.parquet(str(corpus_dir / "embeddings.parquet"))
    vectors = {row.vec_id: row.embedding for row in embeddings_df.collect()}
    actual = group_by_query(jobs.nearest_neighbours(spark, str(corpus_dir)))
    assert set(actual) == {vec_id for vec_id in vectors if vec_id % 100 == 0}
    assert recall(actual, vectors) >= 0.95
    for query_id, neighbours in actual.items():
        distances = [
            math.dist(vectors[query_id], vectors[vec_id]) for _, vec_id in neighbours
        ]
        assert [score for score, _ in neighbours] == pytest.approx(distances, rel=1e-14)
