"""Find duplicate fingerprints at scale and map them back to their source documents.

Each document has hundreds of fingerprints, so they are shuffled as one array per bucket rather than one row per
fingerprint. Each input chunk emits a distinct fingerprint only once, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_list_array,
    find_run_offsets,
)
from frostline.llm.tasks import Batches, Columns, map_batches, map_groups

# Parallel arrays: fingerprints, source document ids, and non-negative tags identifying each one within its document.
Postings = tuple[np.ndarray, np.ndarray, np.ndarray]

# The key assigned to known duplicates, and the tag of the sentinel posting that carries their fingerprint instead.
_KNOWN_DUPLICATE_KEY = 0
_SENTINEL_TAG = -1


def _hash_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (
        (values.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(32)) % np.uint64(buckets)
    ).astype(np.min_scalar_type(buckets))


def _group_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    return [
        bucket_ids[order[offsets[:-1]]].astype(np.int32),
        *(to_list_array(offsets, col[order]) for col in columns),
    ]


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate


def _partition_postings(
    batches: Batches, postings: Callable[[Batches], Iterable[Postings]], buckets: int
) -> Iterator[Columns]:
    for keys, doc_ids, tags in postings(batches):
        keys = keys.view(np.int64) | 1
        is_local_duplicate = _duplicate_mask(keys)
        duplicate_keys = np.unique(keys[is_local_duplicate])
        yield _group_by_bucket(
            _hash_bucket(
                np.concatenate(
                    [np.where(is_local_duplicate, doc_ids, keys), duplicate_keys]
                ),
                buckets,
            ),
            np.concatenate(
                [
                    np.where(is_local_duplicate, _KNOWN_DUPLICATE_KEY, keys),
                    duplicate_keys,
                ]
            ),
            np.concatenate([doc_ids, np.zeros_like(duplicate_keys)]),
            np.concatenate([tags, np.full(len(duplicate_keys), _SENTINEL_TAG)]).astype(
                np.int32
            ),
        )


def _find_duplicate_postings(batches: Batches, buckets: int) -> Iterator[Columns]:
    table = pa.Table.from_batches(batches)
    keys, doc_ids, tags = (
        flatten_list_array(table[name]) for name in ("keys", "owners", "tags")
    )
    is_duplicate = (_duplicate_mask(keys) | (keys == _KNOWN_DUPLICATE_KEY)) & (
        tags != _SENTINEL_TAG
    )
    yield _group_by_bucket(
        _hash_bucket(doc_ids[is_duplicate], buckets),
        doc_ids[is_duplicate],
        tags[is_duplicate],
    )


def _report_duplicates(
    batches: Batches, report: Callable[[np.ndarray, np.ndarray], Columns]
) -> Iterator[Columns]:
    table = pa.Table.from_batches(batches)
    doc_ids = flatten_list_array(table["owners"])
    tags = flatten_list_array(table["tags"])
    order = np.lexsort((tags, doc_ids))
    yield report(doc_ids[order], tags[order])


def find_duplicate_fingerprints(
    df: DataFrame,
    postings: Callable[[Batches], Iterable[Postings]],
    report: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
    buckets: int,
) -> DataFrame:
    """Extract ``postings`` from ``df`` and call ``report`` on those whose fingerprint occurs more than once globally.

    ``report`` receives sorted document ids and tags, with all of a document's postings in one call, and returns
    columns matching ``schema``. A task loads a whole bucket into memory, so scale ``buckets`` with the input size.
    """
    duplicates_schema = "bucket int, owners array<long>, tags array<int>"
    postings_schema = (
        "bucket int, keys array<long>, owners array<long>, tags array<int>"
    )
    postings_df = map_batches(
        df,
        partial(_partition_postings, postings=postings, buckets=buckets),
        postings_schema,
    )
    duplicates_df = map_groups(
        postings_df,
        ["bucket"],
        buckets,
        partial(_find_duplicate_postings, buckets=buckets),
        duplicates_schema,
    )
    return map_groups(
        duplicates_df,
        ["bucket"],
        buckets,
        partial(_report_duplicates, report=report),
        schema,
    )
