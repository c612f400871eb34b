"""Near-duplicate embedding detection using an inverted file index of product-quantised residuals (IVF-PQ).

Each distinct vector is assigned to its nearest inverted list and probes the lists with a nearby boundary. Distances
to the encoded vectors in those lists come from lookup tables. A pair is pruned only if that distance minus the known
quantisation error is too large; the remaining pairs are verified by exact cosine similarity. Neighbouring lists are
grouped into bundles, so a vector is shuffled once for all the lists it probes in a bundle. Bundles are split into
tiles of bounded size. A tile emits one link count and one spanning-forest edge per vector and list, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
    flatten_list_array,
    group_indices,
    matrix_to_list_array,
)
from frostline.llm.components import connected_components, build_star_forest
from frostline.llm.quantiser import ProductQuantiser, squared_distances
from frostline.llm.scratch import ScratchDirectory, materialize_to_disk
from frostline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    estimate_task_count,
)
from frostline.llm.vectors import (
    normalize_rows,
    sample_unit_vectors,
    filter_valid_vectors,
)
from frostline.session import create_small_df

# Minimum training sample rows per inverted list, which caps the number of lists.
SAMPLE_ROWS_PER_LIST = 16

TILE_ROWS = 8_192
INDEX_BYTES_PER_TASK = 2 << 20

# A multi-list tile holds up to this many times the queries of a single-list tile, but processes one list at a time.
_PROBE_BLOCKS = 4

_CELLS_PER_STEP = 1 << 18

# Allows for single-precision rounding error in the distance tables.
_TABLE_TOLERANCE = 1e-4


def _index_vectors(
    batches: Batches, shared: Broadcast, radius: float, deviations: float
) -> Iterator[Columns]:
    quantiser = shared.value
    chunk_size = max(1, _CELLS_PER_STEP // len(quantiser.centroids))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = normalize_rows(list_array_to_matrix(chunk["vector"]))
            list_ids, probe_mask = quantiser.probe(unit_vectors, radius, deviations)
            codes, errors = quantiser.encode(unit_vectors, list_ids)
            probes = to_list_array(
                lengths_to_offsets(probe_mask.sum(axis=1)),
                np.nonzero(probe_mask)[1].astype(np.int32),
            )
            yield *chunk.columns, list_ids, probes, matrix_to_list_array(
                codes.view(np.int8)
            ), errors


def _group_inverted_lists(
    centroids: np.ndarray, sizes: np.ndarray, max_members: int
) -> Iterator[np.ndarray]:
    """Group neighbouring non-empty lists, up to ``max_members`` members per group. A larger list gets its own group."""
    remaining = np.flatnonzero(sizes)
    while len(remaining):
        remaining = remaining[
            np.argsort(
                squared_distances(centroids[remaining[:1]], centroids[remaining])[0],
                kind="stable",
            )
        ]
        list_ids, remaining = np.split(
            remaining,
            [max(1, np.count_nonzero(sizes[remaining].cumsum() <= max_members))],
        )
        yield list_ids


def _plan_tiles(
    index: DataFrame, centroids: np.ndarray, tile_rows: int, num_tasks: int
) -> tuple[np.ndarray, DataFrame]:
    """Return each list's bundle id (its first tile id) and a table of the lists and tile grid of each ``bundle``."""
    # Safe to collect: one row per list, and the number of lists is bounded by the sample size.
    counts = (
        index.select("home", F.explode("probes").alias("list"))
        .groupBy("list")
        .agg(
            F.count_if(F.col("home") == F.col("list")).alias("members"),
            F.count("*").alias("visitors"),
        )
        .toArrow()
    )
    member_counts, query_counts = (
        np.bincount(counts["list"], counts[name], len(centroids))
        for name in ("members", "visitors")
    )
    # Use smaller tiles for a small index so that every task gets one.
    tile_side = math.ceil(member_counts.sum() / math.sqrt(num_tasks))
    bundle_by_list = np.full(len(centroids), -1)
    grids = []
    first_tile = 0
    for list_ids in _group_inverted_lists(
        centroids, member_counts, min(tile_side, tile_rows)
    ):
        max_queries = min(query_counts[list_ids].sum(), member_counts.sum())
        num_rows = math.ceil(member_counts[list_ids].sum() / tile_rows)
        num_columns = math.ceil(
            max(
                query_counts[list_ids].max() / tile_rows,
                max_queries / min(tile_side, _PROBE_BLOCKS * tile_rows),
            )
        )
        grids.append(
            {
                "bundle": first_tile,
                "lists": list_ids.tolist(),
                "rows": num_rows,
                "columns": num_columns,
            }
        )
        bundle_by_list[list_ids] = first_tile
        first_tile += num_rows * num_columns
    return bundle_by_list, create_small_df(
        index.sparkSession,
        grids,
        "bundle long, lists array<int>, rows long, columns long",
    )


def _build_tiles(
    index: DataFrame, centroids: np.ndarray, tile_rows: int, num_tasks: int
) -> DataFrame:
    """Split each bundle's members and queries into blocks, replicated so each member-query block pair shares a ``tile``.

    Query rows have a null ``error`` and keep only the ``probes`` within the bundle.
    """
    bundle_by_list, grids = _plan_tiles(index, centroids, tile_rows, num_tasks)
    bundle_lookup = F.lit(bundle_by_list)
    common_cols = ("vec_id", "copies", "vector", "home", "probes")
    probed_bundles = F.array_distinct(
        F.transform("probes", lambda probe: bundle_lookup[probe])
    )
    members = index.select(
        *common_cols, bundle_lookup[F.col("home")].alias("bundle"), "codes", "error"
    )
    # Use empty codes rather than nulls: Spark converts a long run of null lists to Arrow very slowly.
    queries = index.select(
        *common_cols,
        F.explode(probed_bundles).alias("bundle"),
        F.array().alias("codes"),
    )

    def assign_to_grid(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return (
            df.join(F.broadcast(grids), "bundle")
            .withColumn(hash_axis, F.pmod(F.xxhash64("vec_id"), f"{hash_axis}s"))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
            )
        )

    tiled_queries = assign_to_grid(queries, "column", "row").withColumn(
        "probes", F.array_intersect("probes", "lists")
    )
    combined = assign_to_grid(members, "row", "column").unionByName(
        tiled_queries, allowMissingColumns=True
    )
    tile_id = F.col("bundle") + F.col("row") * F.col("columns") + F.col("column")
    return combined.select(tile_id.alias("tile"), *common_cols, "codes", "error")


def _compare_list(
    table: pa.Table, num_members: int, shared: Broadcast, threshold: float
) -> Columns:
    """Find links between one list's members (the first ``num_members`` rows) and its queries (the remaining rows)."""
    members = table.slice(0, num_members)
    ids, copies, list_ids = (
        table[name].to_numpy() for name in ("vec_id", "copies", "home")
    )
    unit_vectors = normalize_rows(list_array_to_matrix(table["vector"]))
    codes = list_array_to_matrix(members["codes"]).view(np.uint8)
    max_sq_distances = (
        math.sqrt(2 - 2 * threshold) + members["error"].to_numpy()[:, None]
    ) ** 2 + _TABLE_TOLERANCE
    probe_rows = np.repeat(
        np.arange(num_members), pc.list_value_length(members["probes"]).to_numpy()
    )
    probe_keys = probe_rows << 32 | flatten_list_array(members["probes"])

    link_counts = np.zeros(len(table))
    nodes = ids[:0]
    roots = ids[:0]
    chunk_size = max(1, _CELLS_PER_STEP // num_members)
    for start in range(num_members, len(table), chunk_size):
        is_candidate = (
            shared.value.table_distances(
                unit_vectors[start : start + chunk_size], list_ids[0], codes
            )
            <= max_sq_distances
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        a, b = np.nonzero(
            is_candidate[np.ix_(rows, columns)]
            & (unit_vectors[rows] @ unit_vectors[start + columns].T >= threshold)
        )
        member_idx = rows[a]
        query_idx = start + columns[b]
        # A pair is found twice if each vector probes the other's list. Count it only where the query has the smaller id.
        is_mutual = np.isin(member_idx << 32 | list_ids[query_idx], probe_keys)
        should_count = ~is_mutual | (ids[query_idx] < ids[member_idx])
        member_idx = member_idx[should_count]
        query_idx = query_idx[should_count]
        link_counts += np.bincount(
            member_idx, copies[query_idx], len(table)
        ) + np.bincount(query_idx, copies[member_idx], len(table))
        nodes, roots = build_star_forest(
            np.concatenate([nodes, ids[member_idx]]),
            np.concatenate([roots, ids[query_idx]]),
        )
    linked_ids = ids[link_counts > 0].tolist()
    root_by_id = dict(zip(nodes.tolist(), roots.tolist()))
    return (
        linked_ids,
        link_counts[link_counts > 0].astype(np.int64),
        [root_by_id.get(vec_id) for vec_id in linked_ids],
    )


def _compare_tile(
    batches: Batches, shared: Broadcast, threshold: float
) -> Iterator[Columns]:
    tile = pa.Table.from_batches(batches).combine_chunks()
    is_member = pc.is_valid(tile["error"]).to_numpy()
    member_rows = np.flatnonzero(is_member)
    probe_rows = pc.list_parent_indices(tile["probes"]).to_numpy()
    query_rows = probe_rows[~is_member[probe_rows]]
    probed_lists = flatten_list_array(tile["probes"])[~is_member[probe_rows]]
    for list_id, indices in group_indices(tile["home"].to_numpy()[member_rows]):
        list_rows = np.concatenate(
            [member_rows[indices], query_rows[probed_lists == list_id]]
        )
        if len(list_rows) > len(indices):
            yield _compare_list(tile.take(list_rows), len(indices), shared, threshold)


def _find_similar_pairs(
    distinct_vectors: DataFrame,
    scratch: ScratchDirectory,
    threshold: float,
    deviations: float,
    sample_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return partial results per tile: ``vec_id``, its ``links`` count and the ``root`` of its local component."""
    schema = "vec_id long, links long, root long"
    count, dimension = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not count:
        return distinct_vectors.sparkSession.createDataFrame([], schema).limit(0)
    sample = sample_unit_vectors(
        distinct_vectors, F.col("vec_id"), sample_rows, count, dimension
    )
    quantiser = ProductQuantiser.fit(
        sample, max(1, min(math.isqrt(count), len(sample) // SAMPLE_ROWS_PER_LIST))
    )

    quantiser_broadcast = distinct_vectors.sparkSession.sparkContext.broadcast(
        quantiser
    )
    index_schema = f"{distinct_vectors.schema.toDDL()}, home long, probes array<int>, codes array<byte>, error double"
    index_vectors = partial(
        _index_vectors,
        shared=quantiser_broadcast,
        radius=math.sqrt(2 - 2 * threshold),
        deviations=deviations,
    )
    index = scratch.store(map_batches(distinct_vectors, index_vectors, index_schema))
    compare = partial(_compare_tile, shared=quantiser_broadcast, threshold=threshold)
    num_tasks = estimate_task_count(index, INDEX_BYTES_PER_TASK)
    return map_groups(
        _build_tiles(index, quantiser.centroids, tile_rows, num_tasks),
        ["tile"],
        num_tasks,
        compare,
        schema,
    )


def _propagate_to_duplicates(results: DataFrame, vectors: DataFrame) -> DataFrame:
    """Copy each result with a non-null ``vector`` to every id with that vector. Other results keep their own id."""
    # Using the hash as the first join key saves the join's sort from comparing whole vectors.
    hashed_vectors, hashed_results = (
        df.withColumn("hash", F.xxhash64("vector"))
        for df in (vectors, results.drop("vec_id"))
    )
    propagated = hashed_vectors.join(
        hashed_results.filter(F.isnotnull("vector")), ["hash", "vector"]
    )
    return (
        results.filter(F.isnull("vector"))
        .unionByName(propagated.drop("hash"))
        .drop("vector")
    )


def find_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    deviations: float = math.inf,
    sample_rows: int = 32_768,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component) and
    ``kept`` (true for that smallest id). The quantiser is fitted on at most ``sample_rows`` vectors; all are indexed.

    ``deviations`` controls the probe range; see ``ProductQuantiser.probe``. By default no pair is missed. A finite
    value reduces recall, especially in a cluster that varies in fewer directions than the rest of the data.

    Vectors rejected by ``filter_valid_vectors`` have no links. Rows that share an id, including a null id, produce one
    row. Identical vectors are always linked. Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"A cosine lies between -1 and 1, so {threshold} is no threshold"
        )
    with ScratchDirectory(embeddings.sparkSession) as scratch:
        vectors = scratch.store(filter_valid_vectors(embeddings))
        copy_count = F.count("*").alias("copies")
        distinct_vectors = scratch.store(
            vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), copy_count)
        )
        matches = scratch.store(
            _find_similar_pairs(
                distinct_vectors, scratch, threshold, deviations, sample_rows, tile_rows
            )
        )
        components = connected_components(
            matches.select("vec_id", "root").dropna(), scratch
        )
        results = scratch.store(
            distinct_vectors.withColumn(
                "vector", F.when(F.col("copies") > 1, F.col("vector"))
            )
            .join(
                matches.groupBy("vec_id").agg(F.sum("links").alias("links")),
                "vec_id",
                "left",
            )
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .selectExpr(
                "vec_id",
                "vector",
                "nvl(links, 0) + copies - 1 AS links",
                "nvl(component, vec_id) AS component",
            )
            .filter("links > 0")
        )
        all_ids = embeddings.select(F.col("vec_id").cast("long")).distinct()
        labelled = all_ids.join(
            _propagate_to_duplicates(results, vectors), "vec_id", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return materialize_to_disk(
            labelled.withColumn("kept", F.expr("vec_id <=> component_id"))
        )
