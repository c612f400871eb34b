"""Tables maintained incrementally from the archive and the change log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE
from frostline.functions.time import DAY_COLUMNS, utc_date, with_day_columns
from frostline.operators.changes import (
    SEQUENCE_COLUMN,
    filter_business_changes,
    is_delete,
)
from frostline.operators.skew import lookup, prefilter_by_keys
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_archived_records
from frostline.plans.entity import Entity
from frostline.plans.windows import DayRange
from frostline.session import durable
from frostline.sources.catalog import register_version_view
from frostline.sources.keyed_table import KeyedTable
from frostline.sources.versioned import TableVersion, VersionedTables


@dataclass(frozen=True)
class MergedTable:
    """Archived rows with later business changes applied, partitioned by the first non-null column in ``dates``.

    Purge deletes are ignored, so purging the source does not erase history. A business delete leaves a tombstone, and
    each row stores its change sequence number, so change batches can arrive out of order or be replayed.
    If ``catalog_name`` is set, querying it with SQL returns the same rows as ``read``.
    """

    store: VersionedTables
    name: str
    key: str
    columns: Sequence[str]
    dates: Sequence[str]
    catalog_name: str | None = None

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.store, self.name, [self.key], [SEQUENCE_COLUMN], DAY_COLUMNS
        )

    def start_from(self, archive_df: DataFrame) -> None:
        """Initialize the table with the latest archived record per key, unless it already exists."""
        if not self._table.exists():
            latest_df = get_latest_archived_records(archive_df, self.key, *self.columns)
            base_df = latest_df.selectExpr(
                *self.columns,
                f"bigint(NULL) AS {SEQUENCE_COLUMN}",
                "false AS is_deleted",
            )
            self._table.merge(with_day_columns(base_df, *self.dates))
        self.register()

    def prepare(self, changes_df: DataFrame) -> TableVersion:
        """Write the day partitions affected by a change batch. They are not visible to readers until committed."""
        updates_df = filter_business_changes(changes_df).select(
            *self.columns, SEQUENCE_COLUMN, is_delete().alias("is_deleted")
        )
        return self._table.prepare_merge(with_day_columns(updates_df, *self.dates))

    def apply(self, *batches: DataFrame) -> None:
        """Merge each change batch as a new table version, in which every row appears only in its own day partition."""
        for changes_df in batches:
            self.store.commit(self.prepare(changes_df))
            self.register()

    @property
    def _shown(self) -> list[str]:
        return [
            *self.columns,
            SEQUENCE_COLUMN,
            f"make_date({', '.join(DAY_COLUMNS)}) AS business_day",
        ]

    def register(self) -> None:
        """Register ``catalog_name``, if set, as a view of the published version."""
        if self.catalog_name:
            register_version_view(
                self.store, self.name, self.catalog_name, self._shown, "NOT is_deleted"
            )

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT is_deleted").selectExpr(*self._shown)


@dataclass(frozen=True)
class DailySummary:
    """Row count and total, min and max amount by business day and ``dimensions``, using the latest record per key."""

    store: VersionedTables
    name: str
    entity: Entity
    dimensions: Sequence[str]

    def _summarise(self, df: DataFrame) -> DataFrame:
        amount_col = self.entity.checksum_column
        return (
            df.dropna(subset="business_day")
            .groupBy("business_day", *self.dimensions)
            .agg(
                F.count("*").alias("row_count"),
                F.sum(amount_col).cast(TOTAL_TYPE).alias("total_amount"),
                F.min(amount_col).alias("min_amount"),
                F.max(amount_col).alias("max_amount"),
            )
        )

    def refresh(self, archive_df: DataFrame) -> None:
        """Incrementally refresh the summary from the unprocessed batches in ``archive_df``.

        Only days containing a current or previous version of a key from a new batch are recomputed, and only the keys
        on those days are grouped. For other days, only the key, batch and date columns are read.
        """
        store = self.store
        key = self.entity.key
        date_col = self.entity.date_column
        batches_table = f"{self.name}_batches"
        columns = (
            key,
            BATCH_ID_COLUMN,
            utc_date(date_col).alias("business_day"),
            *self.dimensions,
            self.entity.checksum_column,
        )
        records_df = archive_df.select(*columns)
        if self.name not in store:
            summary_df = self._summarise(get_latest_archived_records(records_df, key))
            store.commit(
                store.add(self.name, summary_df),
                store.add(batches_table, records_df.select(BATCH_ID_COLUMN).distinct()),
            )
            return
        unprocessed_df = durable(
            lookup(
                records_df.select(key, BATCH_ID_COLUMN),
                store.read(batches_table),
                [BATCH_ID_COLUMN],
                "left_anti",
            ).distinct()
        )
        if unprocessed_df.isEmpty():
            return
        key_days_df = (
            prefilter_by_keys(records_df, unprocessed_df.select(key))
            .select(key, "business_day")
            .distinct()
        )
        affected_days_df = durable(
            key_days_df.join(unprocessed_df, key, "left_semi")
            .select("business_day")
            .dropna()
            .distinct()
        )
        first_day, last_day = affected_days_df.agg(
            F.min("business_day"), F.max("business_day")
        ).first()
        in_range_df = archive_df.filter(
            DayRange(first_day, last_day).contains(date_col)
            if first_day
            else F.lit(False)
        ).select(*columns)
        candidates_df = durable(
            get_latest_archived_records(
                lookup(in_range_df, affected_days_df, ["business_day"], "left_semi"),
                key,
            )
        )
        latest_batch_df = (
            prefilter_by_keys(records_df, candidates_df.select(key))
            .groupBy(key)
            .agg(F.max(BATCH_ID_COLUMN).alias("latest_batch"))
        )
        recomputed_df = self._summarise(
            candidates_df.join(latest_batch_df, key).filter(
                f"{BATCH_ID_COLUMN} = latest_batch"
            )
        )
        summary_df = (
            store.read(self.name)
            .join(affected_days_df, "business_day", "left_anti")
            .unionByName(recomputed_df)
        )
        store.commit(
            store.replace(self.name, summary_df),
            store.add(batches_table, unprocessed_df.select(BATCH_ID_COLUMN).distinct()),
        )

    def read(self) -> DataFrame:
        return self.store.read(self.name)
