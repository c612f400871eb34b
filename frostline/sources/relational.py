"""The relational source interface used by the jobs, and an implementation backed by Parquet folders."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.operators.children import child_count_column, with_child_counts
from frostline.operators.skew import prefilter_by_keys
from frostline.plans.entity import Child, Entity
from frostline.plans.windows import TimeWindow
from frostline.session import run_concurrently, durable
from frostline.sources.versioned import VersionedTables


class Source(Protocol):
    """An operational store of related tables."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table. Filters and projections on the result are pushed down to the store."""

    def select(self, entity: Entity, window: TimeWindow) -> DataFrame:
        """Return the entity's rows within a time window."""

    def child_rows(self, entity: Entity, child: Child, window: TimeWindow) -> DataFrame:
        """Return the child rows whose parent is in the window, or a superset if the store cannot filter cheaply."""

    def delete(self, entity: Entity, manifest_df: DataFrame) -> int:
        """Delete the manifest's rows, children first, and return the number of parent rows deleted.

        The manifest contains the entity's key, ``batch_start``, a count for each child table, and any other columns of
        the entity. Rows whose values or child counts no longer match are skipped. Each batch is atomic.
        """

    def insert(self, entity: Entity, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Insert rows into each table, skipping existing keys. A parent and its children are committed atomically."""


class FolderSource:
    """A source whose tables are Parquet folders, such as a database snapshot.

    The source folders are never modified. A ``changes_path`` makes the source writable: each insert and each delete
    batch commits all its tables there as one version. A delete finishes by rewriting the partitions that contained
    its keys, so partition large tables by time; an unpartitioned folder is treated as a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, str],
        changes_path: str | None = None,
        schemas: Mapping[str, StructType] | None = None,
    ) -> None:
        self.spark = spark
        self._tables = VersionedTables(spark, changes_path, tables, schemas)

    def table(self, name: str) -> DataFrame:
        return self._tables.read(name)

    def select(self, entity: Entity, window: TimeWindow) -> DataFrame:
        return entity.select(self.table(entity.table), window)

    def child_rows(self, entity: Entity, child: Child, window: TimeWindow) -> DataFrame:
        return self._rows_of(entity, child.table, self.select(entity, window))

    def _rows_of(self, entity: Entity, table: str, parent_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            self.table(table),
            parent_df.select(entity.key).toDF(entity.parent_keys[table]),
        )

    def delete(self, entity: Entity, manifest_df: DataFrame) -> int:
        parent_df, *child_dfs = (
            self._rows_of(entity, table, manifest_df) for table in entity.tables
        )
        current_df = with_child_counts(
            parent_df, entity, dict(zip(entity.children, child_dfs))
        )
        compare_columns = [
            column for column in parent_df.columns if column in manifest_df.columns
        ]
        compare_columns += [child_count_column(child) for child in entity.children]
        row_version = F.struct(*compare_columns).alias("version")
        expected_df = manifest_df.select(entity.key, row_version, "batch_start")
        unchanged_df = expected_df.join(
            current_df.select(entity.key, row_version),
            [entity.key, "version"],
            "left_semi",
        )
        keys_df, deleted_count = durable(unchanged_df.drop("version")), 0

        def iter_batches() -> Iterator[tuple[int, dict]]:
            nonlocal deleted_count
            for batch_start, row_count in (
                keys_df.groupBy("batch_start")
                .count()
                .orderBy("batch_start")
                .toLocalIterator()
            ):
                deleted_count += row_count
                yield batch_start, {
                    "purge": {"done_through": batch_start, "deleted": deleted_count}
                }

        key_columns_children_first = {
            table: [column] for table, column in reversed(entity.parent_keys.items())
        }
        self._tables.delete_in_batches(
            keys_df, key_columns_children_first, iter_batches()
        )
        return deleted_count

    def insert(self, entity: Entity, dfs_by_table: Mapping[str, DataFrame]) -> None:
        self._tables.finish_deletes(*entity.tables)
        new_rows_by_table = {
            table: dfs_by_table[table].join(self.table(table), key, "left_anti")
            for table, key in entity.keys.items()
        }
        self._tables.commit(
            *run_concurrently(
                self.spark,
                [
                    partial(self._tables.add, *item)
                    for item in new_rows_by_table.items()
                ],
            )
        )
