"""Candidate pair generation for the Jaccard join of n-gram sets. None of these filters produces false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import list_array_to_matrix, find_run_offsets
from frostline.llm.repeats import Postings, find_duplicate_fingerprints
from frostline.llm.scratch import ScratchDirectory
from frostline.llm.shingles import SKETCH_WORDS, JaccardSimilarity, shingle_set
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    estimate_task_count,
    to_utf8_bytes,
)

INPUT_BYTES_PER_BUCKET = 12 << 20

# Block size for splitting an n-gram's posting list across tasks, and for building spanning forests over adjacent sets.
SETS_PER_BLOCK = 256

# A posting's tag stores its partitioning level in these low bits, and the required number of shared segments above them.
_CUT_BITS = 5


def _segment_postings(
    batches: Batches, similarity: JaccardSimilarity
) -> Iterator[Postings]:
    for batch in split_batches(batches, "text", 4 << 20):
        keys, doc_ids, tags = [], [], []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"])
        ):
            ngrams = shingle_set(text, similarity.words)
            for bits, signatures, min_shared in (
                similarity.segment_signatures(ngrams) if len(ngrams) else ()
            ):
                # A set with too few segments to be pruned emits one signature twice, so it always passes the filter.
                keys.append(
                    signatures
                    if min_shared > 0
                    else np.append(signatures, signatures[0])
                )
                doc_ids.append(doc_id)
                tags.append(max(min_shared, 1) << _CUT_BITS | bits)
        if keys:
            lengths = list(map(len, keys))
            yield np.concatenate(keys), np.repeat(doc_ids, lengths), np.repeat(
                tags, lengths
            )


def _filter_by_shared_segments(owners: np.ndarray, tags: np.ndarray) -> Columns:
    offsets = np.union1d(find_run_offsets(owners), find_run_offsets(tags))
    return [
        np.unique(
            owners[offsets[:-1]][np.diff(offsets) >= tags[offsets[:-1]] >> _CUT_BITS]
        )
    ]


def find_candidate_documents(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each ``doc_id`` that shares enough complete segments with the rest of the corpus to be a candidate."""
    build_postings = partial(_segment_postings, similarity=similarity)
    return find_duplicate_fingerprints(
        texts,
        build_postings,
        _filter_by_shared_segments,
        "doc_id long",
        estimate_task_count(texts, INPUT_BYTES_PER_BUCKET),
    )


def build_prefixes(
    sets: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``node``, ``size``, ``sketch``, ``prefix`` and ``unshared`` for each set that passes prefix filtering.

    Linked sets differ by a bounded number of n-grams, so they must share one of their rarest. ``prefix`` holds those,
    excluding the n-grams unique to the set, which ``unshared`` counts. Common lines and passages sort last and drop out.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    postings = sets.select("node", F.explode(F.flatten("segments")).alias("gram"))
    shared_ngrams = scratch.store(
        postings.groupBy("gram")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "gram")))["gram"]
    sorted_ngrams = (
        postings.join(shared_ngrams, "gram")
        .groupBy("node")
        .agg(rarest_first.alias("grams"))
    )
    unshared_count = F.col("size") - F.size("grams")
    prefix_length = (
        F.expr(f"size * {denominator - numerator} div {denominator}")
        + 1
        - unshared_count
    ).cast("int")
    return (
        sets.join(sorted_ngrams, "node")
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            "sketch",
            F.slice("grams", 1, prefix_length).alias("prefix"),
            unshared_count.alias("unshared"),
        )
    )


def _passes_pair_filters(similarity: JaccardSimilarity) -> Column:
    """Check whether sets ``a`` and ``b`` could meet the threshold, given their sizes and sketches."""
    hamming_distance = sum(
        F.expr(f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])")
        for word in range(SKETCH_WORDS)
    )
    return similarity.admits(
        F.col("a.size"),
        F.col("b.size"),
        F.greatest(F.expr("abs(a.size - b.size)"), hamming_distance),
    )


def _select_ordered_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.least("a.node", "b.node").alias("low"),
        F.greatest("a.node", "b.node").alias("high"),
    )


def _minimum_spanning_forest(distances: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a minimum spanning forest using Prim's algorithm. An infinite distance means no edge."""
    unvisited = np.isfinite(distances).any(axis=1)
    min_distances = np.full(len(distances), np.inf)
    parents = np.zeros(len(distances), int)
    while len(remaining := np.flatnonzero(unvisited)):
        node = remaining[min_distances[remaining].argmin()]
        unvisited[node] = False
        if np.isfinite(min_distances[node]):
            yield parents[node], node
        is_closer = distances[node] < min_distances
        min_distances[is_closer], parents[is_closer] = distances[node, is_closer], node


def _forest_pairs(batches: Batches, similarity: JaccardSimilarity) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), SETS_PER_BLOCK):
            block = batch.slice(start, SETS_PER_BLOCK)
            ngrams, nodes, sizes = (
                block[name].to_numpy() for name in ("gram", "node", "size")
            )
            sketches = list_array_to_matrix(block["sketch"]).view(np.uint64)
            a, b = np.nonzero((ngrams[:, None] == ngrams) & (nodes[:, None] != nodes))
            hamming_distances = np.bitwise_count(sketches[a] ^ sketches[b]).sum(
                axis=1, dtype=int
            )
            lower_bounds = np.maximum(hamming_distances, abs(sizes[a] - sizes[b]))
            distances = np.full((len(block), len(block)), np.inf)
            distances[a, b] = np.where(
                similarity.admits(sizes[a], sizes[b], lower_bounds),
                lower_bounds,
                np.inf,
            )
            if edges := list(_minimum_spanning_forest(distances)):
                yield np.sort(nodes[np.array(edges)], axis=1).T


def find_likely_pairs(
    sets: DataFrame,
    prefixes: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return a few (``low``, ``high``) pairs per set that are likely to connect its cluster, regardless of cluster size.

    Each set is paired with the hub of each n-gram in its prefix: the set with the fewest unshared n-grams in that
    posting list. Sets are also sorted by their first n-gram in each of three fragments, and a minimum spanning forest
    over sketch distances is built within each block of sorted rows.
    """
    postings = prefixes.select(
        "node", "size", "sketch", "unshared", F.explode("prefix").alias("gram")
    )
    hub = F.min(F.struct("unshared", "size", "node"))["node"].alias("hub")
    hubs = scratch.store(postings.groupBy("gram").agg(hub))
    hub_edges = (
        postings.join(hubs, "gram")
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )
    hub_pairs = (
        hub_edges.join(prefixes, "node")
        .alias("a")
        .join(prefixes.alias("b"), F.expr("a.hub = b.node"))
    )

    blocking_keys = F.array_compact(
        F.transform(F.slice("segments", 1, 3), lambda segment: F.get(segment, 0))
    )
    keyed_sets = sets.select(
        "node", "size", "sketch", F.explode(blocking_keys).alias("gram")
    )
    sort_keys = "gram", F.xxhash64("gram", "node")
    sorted_sets = keyed_sets.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    forest_edges = map_batches(
        sorted_sets,
        partial(_forest_pairs, similarity=similarity),
        "low long, high long",
    )
    return (
        _select_ordered_pairs(hub_pairs.filter(_passes_pair_filters(similarity)))
        .union(forest_edges)
        .distinct()
    )


def find_cross_component_pairs(
    prefixes: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Return every candidate (``low``, ``high``) pair whose sets have different ``component`` values.

    For each n-gram, only sets outside its largest component probe for matches, so a cluster that is already connected
    needs no comparisons. Posting lists of frequent n-grams are split into blocks to limit join skew.
    """
    postings = prefixes.select(
        "node", "component", "size", "sketch", F.explode("prefix").alias("gram")
    )
    cross_component_ngrams = scratch.store(
        postings.groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / SETS_PER_BLOCK).alias("blocks"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    candidate_postings = scratch.store(postings.join(cross_component_ngrams, "gram"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    probe_postings = candidate_postings.filter("component != largest").withColumn(
        "block", all_blocks
    )
    salted_postings = candidate_postings.withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    is_canonical_pair = F.expr(
        "a.component != b.component AND (b.component = b.largest OR a.node < b.node)"
    )
    joined = probe_postings.alias("a").join(
        salted_postings.alias("b"), ["gram", "block"]
    )
    return _select_ordered_pairs(
        joined.filter(is_canonical_pair & _passes_pair_filters(similarity))
    ).distinct()
