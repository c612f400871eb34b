"""Compute the connected components of a graph from a table of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.scratch import ScratchDirectory
from frostline.llm.tasks import Batches, Columns, map_batches
from frostline.operators.skew import join_skewed

EDGES_PER_TASK = 1_000_000

_FOREST_SCHEMA = "node long, component long"


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each node to the smallest node in its component, omitting self-loops."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a = endpoints[: len(src)]
    b = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        yield build_star_forest(*np.concatenate(edges, axis=1))


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, scratch: ScratchDirectory, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by the component's root (its smallest node).

    ``edges`` must be a materialized table of two non-null long columns. Each task contracts the edges in its partition.
    Between passes, pointer jumping redirects every edge to its target's own target, which halves all path lengths.
    """
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    forest = scratch.store(
        map_batches(edges.repartition(num_partitions), _contract_edges, _FOREST_SCHEMA)
    )
    while not _has_converged(forest):
        next_hops = (
            forest.groupBy("node").agg(F.min("component")).toDF("component", "onward")
        )
        redirected_edges = join_skewed(forest, next_hops, ["component"], "left").select(
            "node", F.coalesce("onward", "component")
        )
        forest = scratch.store(
            map_batches(
                redirected_edges.repartitionByRange(num_partitions, "node"),
                _contract_edges,
                _FOREST_SCHEMA,
            )
        )
    return forest
