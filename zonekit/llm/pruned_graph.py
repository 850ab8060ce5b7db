"""A robust-pruned directed graph over the vectors of one shard, built and searched in batches.

Implements the Vamana graph of Subramanya et al., "DiskANN" (NeurIPS 2019). Node lists are stored as
matrix rows padded with -1, and distances are squared.
"""

from typing import NamedTuple

import numpy as np

from zonekit.llm.arrays import positions

NO_NODE = -1

_ENTRY_NODES = 16
_INSERT_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 20


class Graph(NamedTuple):
    """Node vectors, their out-edges, and the entry nodes where every search starts."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def beam_search(
    graph: Graph, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest nodes found and the nodes expanded for each query.

    Each step expands the nearest unexpanded node in the beam, until none remain.
    """
    beam = np.full((len(queries), width), NO_NODE)
    distances = np.full(beam.shape, np.inf)
    is_open = np.zeros(beam.shape, bool)
    seen = np.zeros((len(queries), len(graph.vectors) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(graph.entries, (len(queries), 1))
    expanded = []
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        diffs = (
            graph.vectors[candidates[is_new]]
            - queries[np.repeat(active, is_new.sum(axis=1))]
        )
        new_distances = np.full(candidates.shape, np.inf)
        new_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)
        all_distances = np.hstack([distances[active], new_distances])
        best = (
            np.arange(len(active))[:, None],
            np.argsort(all_distances, kind="stable")[:, :width],
        )
        distances[active] = all_distances[best]
        beam[active] = np.hstack([beam[active], np.where(is_new, candidates, NO_NODE)])[
            best
        ]
        is_open[active] = np.hstack([is_open[active], is_new])[best]

        active = np.flatnonzero(is_open.any(axis=1))
        nearest = is_open[active].argmax(axis=1)
        is_open[active, nearest] = False
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = beam[active, nearest]
        candidates = graph.edges[beam[active, nearest]]
    return beam, np.stack(expanded, axis=1)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` out-edges for each node that point in diverse directions.

    A candidate is pruned if a nearer, already selected neighbour is ``alpha`` times closer to it
    than the node is. Candidates that survive without the ``alpha`` relaxation are selected first,
    which preserves long-range edges.
    """
    candidates = -np.sort(-np.where(candidates == nodes[:, None], NO_NODE, candidates))
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    candidates = -np.sort(-candidates)
    selected = np.full((len(nodes), degree), NO_NODE)
    batch_size = max(
        1, _MAX_BATCH_ELEMENTS // (candidates.shape[1] * max(vectors.shape[1], degree))
    )
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        num_cols = max(1, (candidates[batch] != NO_NODE).sum(axis=1).max())
        _select_neighbours(
            vectors, nodes[batch], candidates[batch, :num_cols], alpha, selected[batch]
        )
    return selected


def _select_neighbours(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    out: np.ndarray,
) -> None:
    rows = np.arange(len(nodes))
    diffs = vectors[candidates] - vectors[nodes, None]
    gram = diffs @ diffs.transpose(0, 2, 1)
    node_dists = np.einsum("ijj->ij", gram).copy()
    is_eligible = candidates != NO_NODE
    passes_strict = is_eligible.copy()
    for slot in range(out.shape[1]):
        mask = np.where(
            passes_strict.any(axis=1, keepdims=True), passes_strict, is_eligible
        )
        best = np.where(mask, node_dists, np.inf).argmin(axis=1)
        out[:, slot] = np.where(mask[rows, best], candidates[rows, best], NO_NODE)
        best_dist = node_dists[rows, best, None]
        pair_dists = np.where(
            node_dists < best_dist,
            np.inf,
            node_dists + best_dist - 2 * gram[rows, best],
        )
        is_eligible[rows, best] = False
        is_eligible &= alpha**2 * pair_dists > node_dists
        passes_strict &= is_eligible & (pair_dists > node_dists)


def build_graph(vectors: np.ndarray, degree: int, width: int, alpha: float) -> Graph:
    """Build a graph of distinct vectors, finding candidate edges by greedy search and pruning them.

    Searches start at the medoid and a few random nodes. Unreachable nodes are added as entry nodes
    until every node is reachable.
    """
    medoid = np.square(vectors - vectors.mean(axis=0)).sum(axis=1).argmin()
    order = np.random.default_rng(0).permutation(len(vectors))
    order = np.concatenate([[medoid], order[order != medoid]])
    # Extra columns buffer reverse edges, to avoid re-pruning a node each time one is added.
    edges = np.full((len(vectors), degree + degree // 2), NO_NODE)
    num_inserted = 1
    while num_inserted < len(vectors):
        nodes = order[
            num_inserted : num_inserted + min(num_inserted, _INSERT_BATCH_SIZE)
        ]
        partial_graph = Graph(vectors, edges, order[: min(num_inserted, _ENTRY_NODES)])
        _, candidates = beam_search(partial_graph, vectors[nodes], width)
        edges[nodes, :degree] = robust_prune(vectors, nodes, candidates, degree, alpha)
        _add_reverse_edges(vectors, edges, nodes, degree, alpha)
        num_inserted += len(nodes)
    to_prune = np.flatnonzero((edges[:, degree:] != NO_NODE).any(axis=1))
    edges[to_prune, :degree] = robust_prune(
        vectors, to_prune, edges[to_prune], degree, alpha
    )
    edges = edges[:, :degree]
    return Graph(vectors, edges, _ensure_reachability(edges, order[:_ENTRY_NODES]))


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add reverse edges for the new nodes, and prune any adjacency lists that overflow."""
    rows, columns = np.nonzero(edges[nodes] != NO_NODE)
    neighbours = edges[nodes[rows], columns]
    targets, counts = np.unique(neighbours, return_counts=True)
    incoming = np.full((len(targets), counts.max(initial=0)), NO_NODE)
    indices = np.repeat(np.arange(len(targets)), counts), positions(counts)
    incoming[indices] = nodes[rows[np.argsort(neighbours, kind="stable")]]
    merged = -np.sort(-np.hstack([edges[targets], incoming]))
    overflows = (merged[:, edges.shape[1] :] != NO_NODE).any(axis=1)
    edges[targets] = np.where(overflows[:, None], NO_NODE, merged[:, : edges.shape[1]])
    pruned = robust_prune(vectors, targets[overflows], merged[overflows], degree, alpha)
    edges[targets[overflows], :degree] = pruned


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    frontier = entries
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entries = np.concatenate([entries, frontier])
    return entries
