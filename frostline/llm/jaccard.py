"""Exact Jaccard similarity self-join of word n-gram sets, using vertical partitioning.

The global n-gram ordering is partitioned into fragments, and each set is split into one segment per fragment. A pair's
overlap is computed per fragment and summed, so no task needs two complete sets. Identical sets are deduplicated before
the join, and ``jaccard_candidates`` generates candidate pairs with no false negatives.

All functions here tokenise on ASCII whitespace and lowercase A-Z. A text shorter than one n-gram counts as a single
n-gram, a null or blank text has no n-grams and no links, and long texts are not truncated. The threshold is inclusive.
Rows with a null ``doc_id`` are excluded from matching. Rows that share an id are treated as one document, using the
largest of their sets. Other columns are never read, and empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.arrays import to_list_array, lengths_to_offsets, matrix_to_list_array
from frostline.llm.components import connected_components
from frostline.llm.jaccard_candidates import (
    find_likely_pairs,
    find_candidate_documents,
    build_prefixes,
    find_cross_component_pairs,
)
from frostline.llm.scratch import ScratchDirectory, materialize_to_disk
from frostline.llm.shingles import (
    JaccardSimilarity,
    get_fragment_ids,
    shingle_set,
    sketch,
)
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    to_utf8_bytes,
)
from frostline.operators.skew import build_bloom_filter

# Overlaps are counted in 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 3


class SimilarSets(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``n_shingles`` and ``representative``, the smallest id with the same set.

    ``links`` holds every linked pair of representatives: ``low``, ``high``, ``overlap`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def _make_similarity(words: int, threshold: float) -> JaccardSimilarity:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "An n-gram needs a word at least, and the threshold must be above 0 and at most 1"
        )
    return JaccardSimilarity(words, Fraction(threshold).limit_denominator(1_000_000))


def _summarise(batches: Batches, words: int) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        sets = [shingle_set(text, words) for text in to_utf8_bytes(batch["text"])]
        yield batch["doc_id"], list(map(len, sets)), list(
            map(xxhash.xxh3_128_digest, sets)
        )


def _split_into_segments(batches: Batches, words: int) -> Iterator[Columns]:
    num_fragments = 1 << FRAGMENT_BITS
    for batch in split_batches(batches, "text"):
        sets = [shingle_set(text, words) for text in to_utf8_bytes(batch["text"])]
        lengths = np.concatenate(
            [
                np.bincount(get_fragment_ids(s, FRAGMENT_BITS), minlength=num_fragments)
                for s in sets
            ]
        )
        segments = to_list_array(
            lengths_to_offsets(lengths), np.concatenate(sets).view(np.int64)
        )
        yield (
            batch["doc_id"],
            list(map(len, sets)),
            matrix_to_list_array(np.stack(list(map(sketch, sets)))),
            to_list_array(np.arange(len(sets) + 1) * num_fragments, segments),
        )


def _assign_representatives(
    texts: DataFrame, words: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per id with ``n_shingles``, ``representative`` and ``text_id``, the hash of its selected text."""
    keyed_texts = texts.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("doc_id"), "text"
    )
    schema = "row struct<doc_id: long, text_id: long>, n_shingles long, digest binary"
    summaries = map_batches(keyed_texts, partial(_summarise, words=words), schema)
    largest_set = F.max(F.struct("n_shingles", "digest", "row.text_id")).alias("set")
    sets = scratch.store(
        summaries.groupBy("row.doc_id").agg(largest_set).select("doc_id", "set.*")
    )
    digest_groups = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    return sets.join(
        scratch.store(digest_groups.filter("n > 1")), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first", "doc_id").alias("representative"),
        "text_id",
    )


def _prepare_sets(
    documents: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members table, plus the segments and prefixes of the distinct candidate sets."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="doc_id")
    members = scratch.store(_assign_representatives(texts, similarity.words, scratch))
    representatives = members.filter("doc_id = representative").select(
        "doc_id", "text_id"
    )
    candidate_keys = scratch.store(
        representatives.join(
            find_candidate_documents(texts, similarity), "doc_id", "left_semi"
        )
    )
    candidate_texts = (
        texts.filter(
            build_bloom_filter(candidate_keys.select("doc_id"))(F.col("doc_id"))
        )
        .withColumn("text_id", F.xxhash64("text"))
        .join(candidate_keys, ["doc_id", "text_id"], "left_semi")
        .dropDuplicates(["doc_id", "text_id"])
    )
    schema = "node long, size long, sketch array<long>, segments array<array<long>>"
    sets = scratch.store(
        map_batches(
            candidate_texts,
            partial(_split_into_segments, words=similarity.words),
            schema,
        )
    )
    return (
        members.drop("text_id"),
        sets,
        scratch.store(build_prefixes(sets, similarity, scratch)),
    )


def _linked(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate pairs by summing their per-fragment overlaps and keeping those that meet the threshold."""
    segments = sets.select(
        "node", "size", F.posexplode("segments").alias("fragment", "grams")
    ).filter("size(grams) > 0")
    low_segments, high_segments = (
        segments.toDF(side, f"{side}_size", "fragment", f"{side}_grams")
        for side in ("low", "high")
    )
    partial_overlap = F.size(F.array_intersect("low_grams", "high_grams"))
    total_size = F.col("low_size") + F.col("high_size")
    return (
        pairs.withColumn(
            "fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1)))
        )
        .join(low_segments, ["low", "fragment"])
        .join(high_segments, ["high", "fragment"])
        .groupBy("low", "high", "low_size", "high_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(
            similarity.admits(
                F.col("low_size"), F.col("high_size"), total_size - 2 * F.col("overlap")
            )
        )
        .select(
            "low",
            "high",
            "overlap",
            (F.col("overlap") / (total_size - F.col("overlap"))).alias("similarity"),
        )
    )


def find_similar_sets(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> SimilarSets:
    """Find all links between distinct sets. Output is quadratic in cluster size; ``cluster_near_duplicates`` avoids this."""
    similarity = _make_similarity(words, threshold)
    with ScratchDirectory(documents.sparkSession) as scratch:
        members, sets, prefixes = _prepare_sets(documents, similarity, scratch)
        pairs = find_cross_component_pairs(
            prefixes.withColumn("component", F.col("node")), similarity, scratch
        )
        return SimilarSets(
            materialize_to_disk(members),
            materialize_to_disk(_linked(pairs, sets, similarity)),
        )


def cluster_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    The first pass verifies a few likely pairs per set, and the second verifies every candidate pair that is still
    unconnected. This gives exact clusters without enumerating all pairs within a large cluster.
    """
    similarity = _make_similarity(words, threshold)
    with ScratchDirectory(documents.sparkSession) as scratch:
        members, sets, prefixes = _prepare_sets(documents, similarity, scratch)

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _linked(pairs, sets, similarity).select("low", "high")

        initial_links = scratch.store(
            verify_pairs(find_likely_pairs(sets, prefixes, similarity, scratch))
        )
        components = connected_components(initial_links, scratch)
        labelled_prefixes = prefixes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        cross_component_links = verify_pairs(
            find_cross_component_pairs(
                scratch.store(labelled_prefixes), similarity, scratch
            )
        )
        components = connected_components(
            scratch.store(cross_component_links.union(components)), scratch
        )

        labelled = members.join(
            components.withColumnRenamed("node", "representative"),
            "representative",
            "left",
        )
        component_id = F.coalesce("component", "representative").alias("component_id")
        return materialize_to_disk(
            labelled.select("doc_id", "n_shingles", component_id)
        )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each cluster. Rows with a null id are also kept."""
    canonical_ids = (
        cluster_near_duplicates(documents, words, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            F.octet_length("row.text").desc(), "row.text"
        )
    )
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )
