"""Batched greedy beam search over a nearest-neighbour graph."""

from __future__ import annotations

import numpy as np

# Number of top-scoring unexpanded nodes to expand per query in each step.
_NODES_PER_STEP = 8
_VALUES_PER_STEP = 1 << 17


def pair_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[row]`` and ``right[column]`` for each (row, column) pair."""
    products = np.empty(len(rows), left.dtype)
    chunk_size = max(1, _VALUES_PER_STEP // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i",
            left.take(rows[chunk], axis=0),
            right.take(columns[chunk], axis=0),
        )
    return products


def deduplicate_within_rows(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort each row and replace repeated values with ``sentinel``."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    return nodes


def beam_search(
    queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's top ``width`` visited nodes by inner product, or all nodes if the graph has fewer.

    ``edges[node]`` is an adjacency list padded with ``len(vectors)``. Each query starts from evenly spaced entry points,
    keeps the best visited nodes in its beam, and expands them best first until the whole beam has been expanded.
    """
    sentinel = len(vectors)
    width = min(width, len(vectors))
    query_idx = np.arange(len(queries))[:, None]
    nodes_per_step = min(_NODES_PER_STEP, width)
    entry_points = np.arange(width) * len(vectors) // width
    beam = np.tile(entry_points, (len(queries), 1))
    scores = queries @ vectors[entry_points].T
    expanded = np.zeros(beam.shape, bool)
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, entry_points] = visited[:, sentinel] = True
    while not expanded.all():
        to_expand = np.argpartition(
            np.where(expanded, np.inf, -scores), nodes_per_step - 1, axis=1
        )[:, :nodes_per_step]
        expanded[query_idx, to_expand] = True
        neighbours = deduplicate_within_rows(
            edges[beam[query_idx, to_expand]].reshape(len(queries), -1), sentinel
        )
        rows, columns = np.nonzero(~visited[query_idx, neighbours])
        visited[rows, neighbours[rows, columns]] = True
        neighbour_scores = np.full(neighbours.shape, -np.inf, scores.dtype)
        neighbour_scores[rows, columns] = pair_products(
            queries, rows, vectors, neighbours[rows, columns]
        )

        beam = np.hstack([beam, neighbours])
        scores = np.hstack([scores, neighbour_scores])
        top_idx = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        expanded = np.hstack([expanded, np.zeros(neighbours.shape, bool)])[
            query_idx, top_idx
        ]
        beam = beam[query_idx, top_idx]
        scores = scores[query_idx, top_idx]
    return beam
