"""Partition vectors into regions by direction, so that queries can avoid scanning the whole index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import list_array_to_matrix, matrix_to_list_array
from frostline.llm.quantiser import kmeans, squared_distances
from frostline.llm.tasks import Batches, Columns, map_batches
from frostline.llm.vectors import normalize_rows, sample_unit_vectors

# Limits the size of the centroids and per-region tables, which are broadcast.
MAX_REGIONS = 4_096

SAMPLE_ROWS_PER_REGION = 256
MIN_SAMPLE_ROWS_PER_REGION = 16

_MAX_DISTANCES_PER_CHUNK = 1 << 20


def _nearest_regions(
    batches: Batches, centroids: Broadcast, count: int
) -> Iterator[Columns]:
    chunk_size = _MAX_DISTANCES_PER_CHUNK // len(centroids.value)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            distances = squared_distances(
                normalize_rows(list_array_to_matrix(chunk["vector"])), centroids.value
            )
            yield *chunk.columns, matrix_to_list_array(
                np.argsort(distances, axis=1, kind="stable")[:, :count].astype(np.int32)
            )


@dataclass(frozen=True)
class Regions:
    """A partitioning of unit vectors into ``count`` regions by nearest centroid. A single region needs no centroid."""

    count: int = 1
    centroids: Broadcast | None = None

    @classmethod
    def fit(cls, df: DataFrame, key: Column, max_regions: int) -> Regions:
        """Fit at most ``max_regions`` regions by running k-means on a bounded sample of ``vector``, drawn by ``key``."""
        max_regions = min(max_regions, MAX_REGIONS)
        if max_regions <= 1:
            return cls()
        num_rows, dimension = df.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = sample_unit_vectors(
            df, key, max_regions * SAMPLE_ROWS_PER_REGION, num_rows, dimension
        ).astype(np.float32)
        centroids = kmeans(
            sample, max(1, min(max_regions, len(sample) // MIN_SAMPLE_ROWS_PER_REGION))
        )
        return cls(
            len(centroids),
            df.sparkSession.sparkContext.broadcast(centroids.astype(np.float64)),
        )

    def nearest(self, df: DataFrame, count: int = 1) -> DataFrame:
        """Explode each row into the ``count`` regions nearest to its ``vector``.

        Adds ``region`` and ``probe``, the region's zero-based rank by distance.
        """
        if self.count == 1:
            return df.withColumns({"probe": F.lit(0), "region": F.lit(0)})
        rank_regions = partial(_nearest_regions, centroids=self.centroids, count=count)
        ranked_df = map_batches(
            df, rank_regions, f"{df.schema.toDDL()}, regions array<int>"
        )
        return ranked_df.select(
            *df.columns, F.posexplode("regions").alias("probe", "region")
        )
