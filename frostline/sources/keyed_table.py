"""An upsert table that keeps the latest record for each key, regardless of the order in which changes arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.skew import lookup
from frostline.operators.versions import get_latest_records
from frostline.session import materialize_table
from frostline.sources.storage import list_partition_paths
from frostline.sources.versioned import TableVersion, VersionedTables

_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """Keeps the row with the highest ``order`` values for each key, so merges are idempotent and order-independent.

    Merges are copy-on-write: they rewrite the old and new partitions of their keys, so a read is a plain scan. Without
    ``partition_by``, keys are hashed into ``buckets`` partitions. The bucket count must not change for a table.
    """

    store: VersionedTables
    name: str
    keys: Sequence[str]
    order: Sequence[str]
    partition_by: Sequence[str] = ()
    buckets: int = 16

    def exists(self) -> bool:
        return self.name in self.store

    def _placed(self, df: DataFrame) -> DataFrame:
        latest_df = get_latest_records(df, self.keys, self.order)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        return (
            latest_df
            if self.partition_by
            else latest_df.withColumn(_BUCKET_COLUMN, bucket)
        )

    def prepare_reload(self, df: DataFrame) -> TableVersion:
        """Stage a version that replaces the whole table with ``df``. It becomes visible once the store commits it."""
        return self.store.replace(
            self.name,
            self._placed(df),
            partition_by=self.partition_by or [_BUCKET_COLUMN],
        )

    def prepare_merge(self, df: DataFrame) -> TableVersion:
        """Stage a version with ``df`` upserted into the table. It becomes visible once the store commits it."""
        if not self.exists():
            return self.prepare_reload(df)
        updates_df = materialize_table(self._placed(df))
        affected_partitions = set(
            list_partition_paths(updates_df, self.partition_by or [_BUCKET_COLUMN])
        )
        if self.partition_by:
            key_partitions_df = self.store.read(self.name).select(
                *self.keys, *self.partition_by
            )
            matched_df = lookup(
                key_partitions_df, updates_df.select(*self.keys), self.keys, "left_semi"
            )
            affected_partitions.update(
                list_partition_paths(matched_df, self.partition_by)
            )
        merged_df = get_latest_records(
            self.store.read(self.name, affected_partitions).unionByName(updates_df),
            self.keys,
            self.order,
        )
        return self.store.replace(self.name, merged_df, affected_partitions)

    def merge(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Upsert a batch and commit it, together with the job's progress, as one new table version."""
        self.store.commit(self.prepare_merge(df), progress=progress)

    def read(self) -> DataFrame:
        return self.store.read(self.name).drop(_BUCKET_COLUMN)
