"""Size-limited samples for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: Column, limit: int, count: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hash of ``key``, ordered by that hash.

    ``count`` is the approximate input row count. Each task pre-filters to its expected fraction of the sample, so the
    cost does not depend on the number of tasks.
    """
    sample_hash = F.xxhash64(F.lit("sample"), key)
    fraction = (2 * limit + 64) / max(count, 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(limit)
    )
