"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

``SuffixIndex`` finds sampled suffixes that share a fixed-length prefix, the *head*. A *stretch* is a head with its
surrounding context. This module extends those matches: stretches with the same head are sorted by right and left
context, and the longest common prefix (LCP) lengths of adjacent rows identify exactly which windows are duplicated.
Hot heads, which have too many stretches for one task, are partitioned by 64-bit window fingerprint instead.

Passages that are too short for the index but have enough words are matched separately, by 128-bit window digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    find_run_offsets,
)
from frostline.llm.repeats import Postings, find_duplicate_fingerprints
from frostline.llm.scratch import ScratchDirectory, materialize_to_disk
from frostline.llm.suffix_index import SuffixIndex, document_key
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    estimate_task_count,
    to_utf8_bytes,
)
from frostline.operators.skew import build_bloom_filter, lookup

# A head with more stretches than this is treated as a hot key and split across tasks.
HOT_HEAD_STRETCHES = 1_000

INPUT_BYTES_PER_BUCKET = 64 << 20
STRETCH_BYTES_PER_TASK = 16 << 20
WINDOWS_PER_TASK = 2_000_000

_SPAN_SCHEMA = "document long, start int, end int"

# Character class of each byte value. Digits and non-ASCII bytes count as letters.
_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if byte > 127 or chr(byte).isalnum()
        else _SPACE if bytes([byte]).isspace() else _MARK
    )
    for byte in range(256)
)


def _rebatch_by_head(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows so that no head is split across batches. The input must be sorted by head."""
    pending = []
    for batch in split_batches(batches, "stretch", 8 << 20):
        table = pa.Table.from_batches([*pending, batch])
        last_run_start = find_run_offsets(table["head_id"].to_numpy())[-2]
        pending = table[last_run_start:].to_batches()
        if last_run_start:
            yield table[:last_run_start]
    if pending:
        yield pa.Table.from_batches(pending)


class _SortedContexts:
    """Left or right contexts, sorted within each head, with the LCP lengths of adjacent entries."""

    def __init__(self, heads: list[bytes], contexts: list[bytes], width: int) -> None:
        head_length = len(heads[0])
        keys = np.array(
            [head + context for head, context in zip(heads, contexts)],
            f"S{head_length + width + 1}",
        )
        order = np.argsort(keys, kind="stable")
        key_bytes = keys[order].view(np.uint8).reshape(len(keys), -1)
        mismatches = key_bytes[1:] != key_bytes[:-1]
        mismatches[:, -1] = True
        self._common = np.concatenate(
            [[-1], mismatches.argmax(axis=1) - head_length, [-1]]
        ).astype(np.int32)
        self._rank = np.argsort(order)
        # Longest prefix each context shares with any other; negative if its head is unique.
        self.reach = np.minimum(
            np.maximum(self._common[:-1], self._common[1:])[self._rank],
            list(map(len, contexts)),
        )

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return group ids that are equal for rows with the same head and first ``length`` context bytes."""
        return np.cumsum(self._common < length)[self._rank[rows]]


def _extend_match_batches(
    batches: Batches, min_length: int, head_length: int
) -> Iterator[Columns]:
    context_length = min_length - head_length
    for table in _rebatch_by_head(batches):
        head_offsets = table["lead"].to_numpy()
        stretches = list(zip(table["stretch"].to_pylist(), head_offsets.tolist()))
        heads = [text[offset : offset + head_length] for text, offset in stretches]
        left = _SortedContexts(
            heads, [text[:offset][::-1] for text, offset in stretches], context_length
        )
        right = _SortedContexts(
            heads,
            [text[offset + head_length :] for text, offset in stretches],
            context_length,
        )
        # Every window in a stretch contains the head, so the duplicated windows form one contiguous range.
        max_shift = np.full(len(table), -1)
        min_shift = np.full(len(table), context_length)
        for shift in range(context_length + 1):
            rows = np.flatnonzero(
                (left.reach >= shift) & (right.reach >= context_length - shift)
            )
            window_keys = left.classes(rows, shift) << 32 | right.classes(
                rows, context_length - shift
            )
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            rows = rows[counts[inverse] > 1]
            max_shift[rows], min_shift[rows] = shift, np.minimum(min_shift[rows], shift)
        head_starts = table["start"].to_numpy() + head_offsets
        matched = max_shift >= 0
        yield table["document"].to_numpy()[matched], (head_starts - max_shift)[
            matched
        ], (head_starts - min_shift + min_length)[matched]


def _window_fingerprints(batches: Batches, min_length: int) -> Iterator[Postings]:
    for batch in split_batches(batches, "stretch"):
        stretches = to_utf8_bytes(batch["stretch"])
        hashes = np.frombuffer(b"".join(stretches), np.uint8).astype(np.uint64)
        hashed_length = 1
        while hashed_length < min_length:
            step = min(hashed_length, min_length - hashed_length)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            hashed_length = hashed_length + step
        offsets = lengths_to_offsets(list(map(len, stretches)))
        window_counts = np.diff(offsets) - min_length + 1
        doc_keys = np.repeat(batch["document"].to_numpy(), window_counts)
        yield hashes[
            concat_ranges(offsets[:-1], window_counts)
        ], doc_keys, concat_ranges(batch["start"].to_numpy(), window_counts)


def _windows_to_spans(
    documents: np.ndarray, starts: np.ndarray, min_length: int
) -> Columns:
    """Merge overlapping or adjacent windows into spans. The input must be sorted by document and start."""
    is_span_start = np.concatenate(
        [[True], (documents[1:] != documents[:-1]) | (np.diff(starts) > min_length)]
    )
    return (
        documents[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + min_length,
    )


def _word_windows(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the shortest ``min_words``-word windows that begin or end at each token.

    A token is a run of letters or a single punctuation mark, so a passage still matches when it is enclosed in
    different brackets or quotes.
    """
    byte_classes = np.frombuffer(
        (b" " + text + b" ").translate(_BYTE_CLASSES), np.uint8
    )
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = (before != after) | (after == _MARK)
    starts = np.flatnonzero(is_boundary & (after != _SPACE))
    ends = np.flatnonzero(is_boundary & (before != _SPACE))
    is_word_start = before[starts] == _SPACE
    word_indices = np.cumsum(is_word_start) - 1
    word_start_tokens = np.flatnonzero(is_word_start)
    first_tokens = np.flatnonzero(word_indices + min_words <= len(word_start_tokens))
    # Windows ending on the first token of a word are already covered by first_tokens.
    last_tokens = np.flatnonzero((word_indices >= min_words - 1) & ~is_word_start)
    return (
        starts[
            np.concatenate(
                [
                    first_tokens,
                    word_start_tokens[word_indices[last_tokens] - min_words + 2] - 1,
                ]
            )
        ],
        ends[
            np.concatenate(
                [
                    word_start_tokens[word_indices[first_tokens] + min_words - 1],
                    last_tokens,
                ]
            )
        ],
    )


def _short_windows(
    batches: Batches, min_words: int, min_length: int
) -> Iterator[Columns]:
    """Yield the position and digest of each ``min_words``-word window shorter than ``min_length`` bytes."""
    for batch in split_batches(batches, "text", 1 << 20):
        texts = to_utf8_bytes(batch["text"])
        joined, offsets = b" ".join(texts), lengths_to_offsets(
            [len(text) + 1 for text in texts]
        )
        starts, ends = _word_windows(joined, min_words)
        is_short = ends - starts < min_length
        starts, ends = starts[is_short], ends[is_short]
        rows = np.searchsorted(offsets, starts, "right") - 1
        within_document = ends < offsets[rows + 1]
        rows, starts, ends = (
            rows[within_document],
            starts[within_document],
            ends[within_document],
        )
        digests = [
            xxhash.xxh3_128_digest(joined[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield batch["document"].to_numpy()[rows], starts - offsets[
            rows
        ], ends - starts, digests


def _find_short_matches(
    documents: DataFrame, scratch: ScratchDirectory, min_words: int, min_length: int
) -> DataFrame:
    """Return ``document``, ``start`` and ``length`` of duplicate word windows that are too short for the index."""
    texts_df = documents.select(document_key(), F.col("text").cast("string"))
    extract_windows = partial(
        _short_windows, min_words=min_words, min_length=min_length
    )
    windows_df = scratch.store(
        map_batches(
            texts_df,
            extract_windows,
            "document long, start int, length int, digest binary",
        )
    )
    duplicates_df = scratch.store(
        windows_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return lookup(windows_df, duplicates_df, ["digest"], "left_semi").drop("digest")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row of sorted spans per document."""
    endpoints_df = spans.groupBy("document").agg(
        *(F.sort_array(F.collect_list(c)).alias(f"{c}s") for c in ("start", "end"))
    )
    # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends",
        lambda end, i: (i == F.size("ends") - 1) | (F.get("starts", i + 1) > end),
    )
    return endpoints_df.select(
        "document",
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
    )


def _slice_bytes(starts: Column, ends: Column) -> Column:
    """Slice ranges from the ``bytes`` column, binding it to a variable first because Spark copies it on every read."""

    def slice_ranges(text: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        )

    return F.transform(F.array("bytes"), slice_ranges)[0]


def _fetch_stretches(
    documents: DataFrame,
    matches: DataFrame,
    scratch: ScratchDirectory,
    hot_stretches: int,
) -> DataFrame:
    """Fetch the bytes of each matched stretch and flag whether its head is ``hot``."""
    hot_heads_df = (
        matches.groupBy("head_id")
        .agg((F.count("*") > hot_stretches).alias("hot"))
        .filter("hot")
    )
    location = F.struct("start", "lead", "length", F.isnotnull("hot").alias("hot"))
    flagged_df = lookup(matches, scratch.store(hot_heads_df), ["head_id"])
    locations_df = scratch.store(
        flagged_df.groupBy("document").agg(F.collect_set(location).alias("places"))
    )
    texts_df = documents.select(
        document_key(), F.col("text").cast("binary").alias("bytes")
    )
    candidates_df = texts_df.filter(
        build_bloom_filter(locations_df.select("document"))(F.col("document"))
    )
    stretches = _slice_bytes(
        F.col("places.start"),
        F.transform("places", lambda loc: loc["start"] + loc["length"]),
    )
    stretch_structs = F.zip_with(
        "places", stretches, lambda loc, stretch: loc.withField("stretch", stretch)
    )
    return candidates_df.join(locations_df, "document").select(
        "document", F.inline(stretch_structs)
    )


def extend_matches(
    documents: DataFrame,
    matches: DataFrame,
    min_length: int,
    hot_stretches: int = HOT_HEAD_STRETCHES,
) -> DataFrame:
    """Extend ``matches`` from a ``SuffixIndex`` over all ``documents`` into materialized spans for ``remove_spans``."""
    head_length = min_length // 4
    with ScratchDirectory(documents.sparkSession) as scratch:
        stretches_df = scratch.store(
            _fetch_stretches(
                documents, matches.dropna(subset="lead"), scratch, hot_stretches
            )
        )
        num_partitions = estimate_task_count(stretches_df, STRETCH_BYTES_PER_TASK)

        head_id = F.xxhash64(
            F.substring("stretch", F.col("lead") + 1, head_length)
        ).alias("head_id")
        regular_df = stretches_df.filter("NOT hot").select(
            head_id, "document", "start", "lead", "stretch"
        )
        sorted_df = regular_df.repartition(
            num_partitions, "head_id"
        ).sortWithinPartitions("head_id")
        extended_spans_df = map_batches(
            sorted_df,
            partial(
                _extend_match_batches, min_length=min_length, head_length=head_length
            ),
            _SPAN_SCHEMA,
        )

        hot_df = stretches_df.filter("hot")
        num_windows = (
            hot_df.agg(F.sum(F.col("length") - min_length + 1)).first()[0] or 0
        )
        hot_spans_df = find_duplicate_fingerprints(
            hot_df.select("document", "start", "stretch"),
            partial(_window_fingerprints, min_length=min_length),
            partial(_windows_to_spans, min_length=min_length),
            _SPAN_SCHEMA,
            max(num_partitions, num_windows // WINDOWS_PER_TASK),
        )
        known_spans_df = matches.filter("lead IS NULL").selectExpr(
            "document", "start", "start + length AS end"
        )
        return materialize_to_disk(
            _merge_overlapping_spans(
                known_spans_df.union(extended_spans_df).union(hot_spans_df)
            )
        )


def find_repeated_spans(
    documents: DataFrame,
    min_length: int = 400,
    *,
    min_words: int | None = None,
    batches: int = 4,
    hot_stretches: int = HOT_HEAD_STRETCHES,
) -> DataFrame:
    """Find all byte spans covered by substrings of ``min_length`` bytes that occur more than once.

    If ``min_words`` is set, repeated substrings of that many words also match, regardless of byte length. Words are
    delimited by ASCII whitespace, and these matches never begin or end between two letters.

    Text is compared as UTF-8. Matches never cross document boundaries, but may occur in the same document and may
    overlap. Documents are hashed into ``batches`` that are added to a temporary ``SuffixIndex`` one at a time to bound
    the shuffle size; the batch count does not affect the result. Returns a materialized table for ``remove_spans``.
    """
    if min_words is not None and min_words < 2:
        raise ValueError(f"A passage has at least two words, not {min_words}")
    spark = documents.sparkSession
    with ScratchDirectory(spark) as scratch:
        with ScratchDirectory(spark) as index_dir:
            num_buckets = estimate_task_count(documents, INPUT_BYTES_PER_BUCKET)
            index = SuffixIndex(spark, index_dir.new_path(), min_length, num_buckets)
            for batch_id in range(batches):
                index.add(
                    str(batch_id),
                    documents.filter(
                        F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id
                    ),
                )
            matches_df = scratch.store(index.matches())
        if min_words:
            short_matches_df = _find_short_matches(
                documents, scratch, min_words, min_length
            )
            matches_df = matches_df.unionByName(
                short_matches_df, allowMissingColumns=True
            )
        return extend_matches(documents, matches_df, min_length, hot_stretches)


def _with_retained_segments(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``bytes``, its ``spans`` and the retained ``pieces`` outside those spans.

    A Bloom filter limits the shuffle to documents that may have a span.
    """
    keyed_df = documents.select(document_key(), F.struct("*").alias("row"))
    may_have_spans = build_bloom_filter(spans.select("document"))
    candidates_df = keyed_df.filter(may_have_spans(F.col("document"))).join(
        spans, "document", "left"
    )
    unmatched_df = keyed_df.filter(~may_have_spans(F.col("document")))
    combined_df = candidates_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).select(
        "row",
        F.coalesce(F.col("row.text").cast("binary"), F.lit(b"")).alias("bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("bytes"))
    return combined_df.withColumn("pieces", _slice_bytes(starts, ends))


def _trim_partial_characters(piece: Column) -> Column:
    """Decode a byte segment, dropping any incomplete UTF-8 sequences that slicing left at either end."""
    partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = F.encode(
        F.regexp_replace(F.decode(piece, "ISO-8859-1"), partial_char_pattern, ""),
        "ISO-8859-1",
    )
    return F.coalesce(F.try_validate_utf8(piece.cast("string")), trimmed.cast("string"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal byte ``spans`` removed and the ``kept`` bytes for each row.

    Every occurrence of a repeated passage is removed, so no tie-breaking is needed. Null or empty text has zero bytes,
    and long text is searched in full. Each row is a separate document even if its id is null or duplicated, so
    duplicate rows match each other. Other columns are ignored, and empty input gives an empty result.
    """
    retained_bytes = F.array_join(F.col("pieces").cast("array<string>"), "").cast(
        "binary"
    )
    return _with_retained_segments(documents.select("doc_id", "text"), spans).select(
        "row.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
    )


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 400, *, min_words: int | None = None
) -> DataFrame:
    """Remove repeated passages from ``text`` as ``remove_spans`` does, but trim to character boundaries.

    All columns are preserved. Rows without matches are unchanged, and rows left blank by the removal are dropped.
    """
    segments_df = _with_retained_segments(
        documents, find_repeated_spans(documents, min_length, min_words=min_words)
    )
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        F.array_join(F.transform("pieces", _trim_partial_characters), "")
    )
    retained_df = segments_df.filter(is_unchanged | text.rlike(r"\S"))
    return retained_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
