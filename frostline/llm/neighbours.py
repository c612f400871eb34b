"""Approximate nearest neighbours by inner product, using greedy search over a graph built by NN-descent.

Distinct vectors are partitioned into regions by direction, and each region is split into shards of bounded size, so a
shard's graph fits in one task even when regions are skewed. All shards are built together: each iteration self-joins
the edge table to find two-hop neighbours, and every node keeps the highest-scoring ones.

A query searches the shards of its nearest regions. The number of regions to probe depends on the data, so a few pilot
queries first search every shard, and the regions containing their neighbours determine the number for all queries.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    list_array_to_matrix,
    lengths_to_offsets,
    flatten_list_array,
    concat_ranges,
    find_run_offsets,
)
from frostline.llm.graph_search import (
    beam_search,
    deduplicate_within_rows,
    pair_products,
)
from frostline.llm.regions import Regions
from frostline.llm.samples import bounded_sample
from frostline.llm.scratch import ScratchDirectory, materialize_to_disk
from frostline.llm.tasks import Batches, Columns, map_groups
from frostline.llm.vectors import normalize_rows, filter_valid_vectors

log = logging.getLogger(__name__)

SHARD_ROWS = 16_384

# Target number of nodes per candidate-scoring task, and of queries per shard-search task.
NODES_PER_TASK = 4_096
QUERIES_PER_TASK = 2_048

# Number of queries run against every shard to estimate how many regions to probe.
PILOT_QUERIES = 256

_NODES_PER_STEP = 128
_QUERIES_PER_STEP = 512
_PACKED_SHARD_SCHEMA = "shard int, rows int, packed binary"
_EDGE_SCHEMA = "shard int, slot int, other int, score double"
_SEARCH_RESULT_SCHEMA = "query_id long, probe int, vec_id long, score double"


def _explode_range(count: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_padded_matrix(
    rows: np.ndarray, lengths: np.ndarray, values: np.ndarray, num_rows: int, pad: int
) -> np.ndarray:
    """Build a matrix with variable-length runs of ``values`` in the given rows, padded with ``pad``."""
    matrix = np.full((num_rows, lengths.max(initial=1)), pad, np.int32)
    matrix[np.repeat(rows, lengths), concat_ranges(np.zeros_like(lengths), lengths)] = (
        values
    )
    return matrix


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by one factor in float64. At lower precision, near-duplicates round to equal inner products."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max()
    return vectors


def _pack_shard(batches: Batches) -> Iterator[Columns]:
    """Serialize a shard's vectors losslessly into one value, since near-duplicates differ only in their last digits."""
    nodes = pa.Table.from_batches(batches).sort_by("slot")
    vectors = list_array_to_matrix(nodes["vector"])
    buffer = io.BytesIO()
    np.save(
        buffer, vectors if vectors.dtype == np.float32 else vectors.astype(np.float64)
    )
    yield [nodes["shard"][0].as_py()], [len(nodes)], [buffer.getvalue()]


def _select_top_neighbours(batches: Batches, degree: int) -> Iterator[Columns]:
    """Yield edges from each node in a block to its top ``degree`` neighbours within two hops."""
    table = pa.Table.from_batches(batches)
    (shard,) = (
        table.filter(pc.is_valid(table["packed"]))
        .select(["shard", "rows", "packed"])
        .to_pylist()
    )
    nodes = table.filter(pc.is_valid(table["slot"]))
    pad = shard["rows"]
    vectors = _scale_vectors(np.load(io.BytesIO(shard["packed"])))
    lengths = pc.list_value_length(nodes["around"]).to_numpy()
    adjacency = _to_padded_matrix(
        nodes["slot"].to_numpy(),
        lengths,
        flatten_list_array(nodes["around"]),
        pad + 1,
        pad,
    )
    member_slots = np.sort(nodes.filter(nodes["member"])["slot"].to_numpy())
    for start in range(0, len(member_slots), _NODES_PER_STEP):
        slots = member_slots[start : start + _NODES_PER_STEP]
        one_hop = adjacency[slots]
        candidates = deduplicate_within_rows(
            np.hstack([one_hop, adjacency[one_hop].reshape(len(slots), -1)]), pad
        )
        rows, cols = np.nonzero((candidates != pad) & (candidates != slots[:, None]))
        scores = np.full(candidates.shape, -np.inf)
        scores[rows, cols] = pair_products(
            vectors, slots[rows], vectors, candidates[rows, cols]
        )
        top_k = np.argpartition(-scores, min(degree, scores.shape[1]) - 1, axis=1)[
            :, :degree
        ]
        targets = np.take_along_axis(candidates, top_k, 1)
        scores = np.take_along_axis(scores, top_k, 1)
        valid = np.isfinite(scores)
        yield np.full(valid.sum(), shard["shard"]), np.repeat(
            slots, valid.sum(axis=1)
        ), targets[valid], scores[valid]


def _build_adjacency_lists(edges: DataFrame, degree: int) -> DataFrame:
    """Build each node's ``around`` list: outgoing neighbours, then the best incoming ones, up to ``2 * degree``."""
    bidirectional_expr = (
        "stack(2, slot, other, 0, other, slot, 1) AS (slot, other, side)"
    )
    undirected_df = edges.selectExpr("shard", "-score AS cost", bidirectional_expr)
    ranked = F.sort_array(F.collect_list(F.struct("side", "cost", "other")))["other"]
    return undirected_df.groupBy("shard", "slot").agg(
        F.slice(F.array_distinct(ranked), 1, 2 * degree).alias("around")
    )


def _gather_two_hop_neighbours(graph: DataFrame, num_blocks: int) -> DataFrame:
    """For each ``block`` of nodes, gather the adjacency lists (``around``) of every ``member`` and its neighbours.

    Many nodes in a block share a neighbour, so keys are deduplicated to join each list to the block only once.
    """
    reachable_slot = F.explode(F.array_append("around", F.col("slot"))).alias("slot")
    keys_df = graph.select(
        "shard", (F.col("slot") % num_blocks).alias("block"), reachable_slot
    ).distinct()
    return keys_df.join(graph, ["shard", "slot"]).withColumn(
        "member", F.col("slot") % num_blocks == F.col("block")
    )


def _random_slots(count: int, seed: int) -> Column:
    """Sample ``count`` slots from the row's shard by hashing, so the result is deterministic across task retries."""
    draws = F.sequence(F.lit(1), F.lit(count))
    return F.transform(
        draws,
        lambda draw: F.pmod(F.hash("shard", "slot", draw, F.lit(seed)), F.col("rows")),
    )


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64, summing left to right so that identical pairs get identical scores."""
    return np.cumsum(queries.astype(np.float64) * vectors, axis=-1)[..., -1]


def _search_shard(batches: Batches, count: int, width: int) -> Iterator[Columns]:
    table = pa.Table.from_batches(batches)
    nodes = table.filter(pc.is_valid(table["slot"])).sort_by("slot")
    queries = table.filter(pc.is_null(table["slot"]))
    if not len(nodes) or not len(queries):
        return
    vectors = list_array_to_matrix(nodes["vector"])
    query_vectors = list_array_to_matrix(queries["vector"])
    degrees = pc.list_value_length(nodes["edges"]).to_numpy()
    edges = _to_padded_matrix(
        np.arange(len(nodes)),
        degrees,
        flatten_list_array(nodes["edges"]),
        len(nodes),
        len(nodes),
    )
    scaled_vectors = _scale_vectors(vectors)
    query_batches = np.array_split(
        normalize_rows(query_vectors), math.ceil(len(query_vectors) / _QUERIES_PER_STEP)
    )
    beams = np.concatenate(
        [beam_search(batch, scaled_vectors, edges, width) for batch in query_batches]
    )

    id_counts = pc.list_value_length(nodes["ids"]).to_numpy()
    all_ids = flatten_list_array(nodes["ids"])
    id_offsets = np.cumsum(id_counts) - id_counts
    results = []
    for query_id, probe, query, beam in zip(
        queries["query_id"].to_pylist(),
        queries["probe"].to_pylist(),
        query_vectors,
        beams,
    ):
        ids = all_ids[concat_ranges(id_offsets[beam], id_counts[beam])]
        scores = np.repeat(_exact_products(query, vectors[beam]), id_counts[beam])
        top_k = np.lexsort((ids, -scores))
        top_k = top_k[ids[top_k] != query_id][:count]
        results.append(
            (
                np.full(len(top_k), query_id),
                np.full(len(top_k), probe),
                ids[top_k],
                scores[top_k],
            )
        )
    yield [np.concatenate(column) for column in zip(*results)]


def _deduplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Deduplicate by ``vector``, keeping the smallest ``ids``. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    limited_df = vectors.withColumn("place", row_number).filter(
        F.col("place") <= max_ids
    )
    return limited_df.groupBy("vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")
    )


def _plan_shards(nodes: DataFrame, shard_rows: int) -> DataFrame:
    """Compute ``nodes``, ``shards`` and ``first_shard`` per ``region``. The result is bounded at one row per region."""
    sizes_df = nodes.groupBy("region").agg(F.count("*").alias("nodes"))
    regions = (
        sizes_df.withColumn("shards", F.ceil(F.col("nodes") / shard_rows).cast("int"))
        .toArrow()
        .sort_by("region")
    )
    first_shards = pa.array(
        lengths_to_offsets(regions["shards"].to_numpy())[:-1], pa.int32()
    )
    return nodes.sparkSession.createDataFrame(
        regions.append_column("first_shard", first_shards)
    )


def _assign_shards(nodes: DataFrame, layout: DataFrame) -> DataFrame:
    """Hash each node to a ``shard`` in its region and assign it a zero-based ``slot`` within that shard."""
    smallest_id = F.get("ids", 0)
    shard = F.col("first_shard") + F.pmod(F.xxhash64(smallest_id), "shards").cast("int")
    sharded_df = nodes.join(F.broadcast(layout), "region").select(
        "region", shard.alias("shard"), "vector", "ids"
    )
    return sharded_df.withColumn(
        "slot",
        F.row_number().over(Window.partitionBy("shard").orderBy(smallest_id)) - 1,
    )


def _run_nn_descent(
    nodes: DataFrame, scratch: ScratchDirectory, degree: int, iterations: int
) -> DataFrame:
    """Add ``edges`` to the materialized ``nodes`` by running NN-descent on all shards at once."""
    num_nodes, num_shards = nodes.agg(
        F.count("*"), F.coalesce(F.max("shard"), F.lit(0)) + 1
    ).first()
    num_blocks = max(1, math.ceil(num_nodes / num_shards / NODES_PER_TASK))
    packed_df = scratch.store(
        map_groups(nodes, ["shard"], num_shards, _pack_shard, _PACKED_SHARD_SCHEMA)
    )
    with_shard_size_df = nodes.join(packed_df.select("shard", "rows"), "shard")

    select_neighbours = partial(_select_top_neighbours, degree=degree)
    graph_df = with_shard_size_df.select(
        "shard", "slot", _random_slots(degree, seed=0).alias("around")
    )
    # The first pass starts from random edges, so it only scores random candidates.
    for _ in range(iterations + 1):
        input_df = _gather_two_hop_neighbours(graph_df, num_blocks).unionByName(
            packed_df.withColumn("block", _explode_range(num_blocks)),
            allowMissingColumns=True,
        )
        edges = map_groups(
            input_df,
            ["shard", "block"],
            num_shards * num_blocks,
            select_neighbours,
            _EDGE_SCHEMA,
        )
        graph_df = scratch.store(_build_adjacency_lists(edges, degree))

    # Add a few random edges so the search can escape clusters whose nodes link only to each other.
    edges = F.array_union(
        F.coalesce("around", F.array()), _random_slots(2, seed=1)
    ).alias("edges")
    return with_shard_size_df.join(graph_df, ["shard", "slot"], "left").select(
        *nodes.columns, edges
    )


@dataclass(frozen=True)
class NeighbourGraph:
    """ANN index. ``nodes`` is materialized with ``region``, ``shard``, ``slot``, ``vector``, ``ids`` and ``edges``."""

    nodes: DataFrame
    regions: Regions
    layout: DataFrame
    max_results: int

    @property
    def shards(self) -> int:
        return self.layout.agg(F.sum("shards")).first()[0] or 0

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        max_results: int = 100,
        degree: int = 24,
        iterations: int = 4,
        shard_rows: int = SHARD_ROWS,
    ) -> NeighbourGraph:
        """Index every row that passes ``filter_valid_vectors``, for searches of up to ``max_results`` neighbours.

        Duplicate vectors share a node. Ties go to the smaller id, so the node stores only the ids a search can return.
        """
        with ScratchDirectory(embeddings.sparkSession) as scratch:
            distinct_df = scratch.store(
                _deduplicate_vectors(filter_valid_vectors(embeddings), max_results + 1)
            )
            regions = Regions.fit(
                distinct_df,
                F.get("ids", 0),
                math.ceil(distinct_df.count() / shard_rows),
            )
            assigned_df = scratch.store(regions.nearest(distinct_df))
            layout = _plan_shards(assigned_df, shard_rows)
            nodes = _run_nn_descent(
                scratch.store(_assign_shards(assigned_df, layout)),
                scratch,
                degree,
                iterations,
            )
            return cls(materialize_to_disk(nodes), regions, layout, max_results)

    def _visit(
        self, queries: DataFrame, num_probes: int, count: int, beam_width: int
    ) -> DataFrame:
        """Search the shards of each query's nearest regions, splitting the queries for hot regions into blocks."""
        probes_df = self.regions.nearest(queries, num_probes)
        num_blocks = F.ceil(F.count("*") / QUERIES_PER_TASK).cast("int").alias("blocks")
        plan_df = F.broadcast(
            materialize_to_disk(
                probes_df.groupBy("region")
                .agg(num_blocks)
                .join(F.broadcast(self.layout), "region")
            )
        )
        num_tasks = (
            plan_df.agg(F.sum(F.col("blocks") * F.col("shards"))).first()[0] or 1
        )

        block = F.pmod(F.xxhash64("query_id"), "blocks").cast("int").alias("block")
        shard = F.explode(
            F.sequence("first_shard", F.col("first_shard") + F.col("shards") - 1)
        ).alias("shard")
        routed_queries_df = probes_df.join(plan_df, "region").select(
            shard, block, "query_id", "probe", "vector"
        )
        nodes_df = self.nodes.join(plan_df, "region").select(
            *self.nodes.columns, _explode_range(F.col("blocks")).alias("block")
        )
        input_df = nodes_df.drop("region").unionByName(
            routed_queries_df, allowMissingColumns=True
        )
        search = partial(_search_shard, count=count, width=beam_width)
        results_df = map_groups(
            input_df, ["shard", "block"], num_tasks, search, _SEARCH_RESULT_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results_df.withColumn("rank", rank).filter(F.col("rank") <= count)

    def _probes_needed(
        self, queries: DataFrame, count: int, beam_width: int, coverage: float
    ) -> int:
        """Estimate how many regions to probe to reach a ``coverage`` fraction of a query's neighbours, on average."""
        if self.regions.count == 1 or coverage == 1:
            return self.regions.count
        pilot_df = bounded_sample(
            queries, F.col("query_id"), PILOT_QUERIES, queries.count()
        )
        results_df = self._visit(pilot_df, self.regions.count, count, beam_width)
        return (
            math.ceil(results_df.agg(F.percentile("probe", coverage)).first()[0] or 0)
            + 1
        )

    def _probes_to_fill(self, count: int) -> int:
        """Return the worst-case number of regions to probe for ``count`` candidates other than the query itself."""
        region_sizes = np.zeros(self.regions.count, np.int64)
        for region, num_nodes in self.layout.select("region", "nodes").collect():
            region_sizes[region] = num_nodes
        return min(
            self.regions.count,
            int((np.cumsum(np.sort(region_sizes)) <= count).sum()) + 1,
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        *,
        beam_width: int = 256,
        coverage: float = 0.99,
    ) -> DataFrame:
        """Find up to ``count`` approximate nearest neighbours of each query's ``embedding``, by largest inner product.

        Queries probe enough regions to reach a ``coverage`` fraction of the neighbours that a sample of
        ``PILOT_QUERIES`` queries finds in the full index. A coverage of 1 probes every region.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, which is exact in double precision. Ties
        go to the smaller id, and a query's own ``vec_id`` is excluded. A query returns no rows if it is rejected by
        ``filter_valid_vectors``, its dimension does not match the index, or the index is empty. Other columns are
        ignored.
        """
        if not 0 < count <= min(self.max_results, beam_width - 1):
            raise ValueError(
                f"Ask for 1 to {self.max_results} neighbours, and fewer than the beam is wide"
            )
        if not 0 < coverage <= 1:
            raise ValueError(
                f"The coverage is a share above 0 and at most 1, not {coverage}"
            )
        dim = self.nodes.select(F.size("vector")).limit(1).scalar()
        valid_df = materialize_to_disk(
            filter_valid_vectors(queries.filter(F.size("embedding") == dim)).toDF(
                "query_id", "vector"
            )
        )
        num_probes = max(
            self._probes_needed(valid_df, count, beam_width, coverage),
            self._probes_to_fill(count),
        )
        log.info("Each query visits %d of %d regions", num_probes, self.regions.count)
        return self._visit(valid_df, num_probes, count, beam_width).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(self, queries: DataFrame, count: int = 20, **options) -> float:
        """Return the fraction of true nearest neighbours ``search`` finds with these options, or 1 if there are none.

        Ground truth is computed by brute force, with a beam that covers every node, so pass a sample of the queries.
        """
        max_slot = self.nodes.agg(F.max("slot")).first()[0] or 0
        exact_df = self.search(
            queries, count, beam_width=max_slot + count + 1, coverage=1
        )
        approx_df = self.search(queries, count, **options).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        hits, total = (
            exact_df.join(approx_df, ["query_id", "vec_id"], "left")
            .agg(F.count("hit"), F.count("*"))
            .first()
        )
        return hits / total if total else 1.0
