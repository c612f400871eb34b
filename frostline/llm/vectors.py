"""Validate, normalize and sample embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import list_array_to_matrix
from frostline.llm.samples import bounded_sample

# Maximum total number of values in a training sample, regardless of vector dimension.
MAX_SAMPLE_VALUES = 1 << 24


def filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for comparison.

    Drops null ids and vectors that are null, are all zero, contain a null or non-finite component, or do not have the
    most common dimension. Deduplicates by id, keeping the greatest vector in sort order.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = embeddings_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    vectors_df = valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    (dim,) = vectors_df.agg(F.mode(F.size("vector"), deterministic=True)).first()
    return (
        vectors_df.filter(F.size("vector") == F.lit(dim))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_unit_vectors(
    df: DataFrame, key: Column, limit: int, count: int, dim: int
) -> np.ndarray:
    """Sample up to ``limit`` of ``count`` vectors of dimension ``dim`` and return them normalized, in random order."""
    sample_df = bounded_sample(df, key, min(limit, MAX_SAMPLE_VALUES // dim), count)
    return normalize_rows(
        list_array_to_matrix(sample_df.select("vector").toArrow()["vector"])
    )
