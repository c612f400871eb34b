"""Append-only control log with one row per batch state transition."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from frostline.errors import ArchiveError
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.windows import collected_timestamp_to_utc
from frostline.session import create_empty_df, create_small_df
from frostline.sources.storage import Folder, write_files

LOG_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("archive_batch_id", StringType()),
        StructField("feed", StringType()),
        StructField("status", StringType()),
        StructField("logged_at", TimestampType()),
        StructField("low_watermark", TimestampType()),
        StructField("high_watermark", TimestampType()),
        StructField("date_column", StringType()),
        StructField("curated_path", StringType()),
        StructField("schema_version", IntegerType()),
        StructField("source_record_count", LongType()),
        StructField("archive_record_count", LongType()),
        StructField("legal_hold", BooleanType()),
        StructField("purged_record_count", LongType()),
        StructField("purge_conflict_count", LongType()),
        StructField("error_text", StringType()),
        StructField("batch_date", DateType()),
        StructField("export_id", StringType()),
    ]
)


def build_status_entries(
    entry: Mapping[str, Any], statuses: Iterable[str]
) -> list[dict[str, Any]]:
    """Return a copy of ``entry`` for each status."""
    return [{**entry, "status": status} for status in statuses]


def _get_latest_entry(df: DataFrame, *order_by: str) -> dict[str, Any]:
    """Return the latest row by ``order_by`` as a dict that can be edited and logged again, or ``{}`` if none exists."""
    row = df.orderBy(*order_by, ascending=False).first()
    entry = {} if row is None else row.asDict()
    return {
        name: (
            collected_timestamp_to_utc(value) if isinstance(value, datetime) else value
        )
        for name, value in entry.items()
    }


class ControlLog:
    """Control log at ``path`` that multiple feeds can share. ``history`` is a read-only directory of older entries."""

    def __init__(
        self, spark: SparkSession, path: str, history: str | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._history = history
        self._last_id: int | None = None

    def read(self) -> DataFrame:
        paths = [self._history] if self._history else []
        if self._folder.exists():
            paths.append(self._folder.path)
        return (
            self.spark.read.schema(LOG_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, LOG_SCHEMA)
        )

    def control_row(self, feed: str) -> dict[str, Any]:
        """Return the published entry with the feed's current watermark and settings, or ``{}`` if none exists."""
        published_df = self.read().filter(
            "status = 'PUBLISHED' AND high_watermark IS NOT NULL"
        )
        return _get_latest_entry(
            published_df.filter(F.col("feed") == feed), "high_watermark", "log_id"
        )

    def watermark(self, feed: str) -> datetime | None:
        return self.control_row(feed).get("high_watermark")

    def latest_entry(self, batch_id: str) -> dict[str, Any]:
        """Return the batch's latest entry, or ``{}`` if it was never logged."""
        return _get_latest_entry(
            self.read().filter(F.col(BATCH_ID_COLUMN) == batch_id), "log_id"
        )

    def _next_id(self) -> int:
        """Return an ID greater than the last known one. IDs are timestamp-based to order entries across jobs."""
        if self._last_id is None:
            self._last_id = _get_latest_entry(
                self.read().select("log_id"), "log_id"
            ).get("log_id", 0)
        return max(self._last_id + 1, time.time_ns())

    def record(self, entries: Sequence[Mapping[str, Any]]) -> None:
        """Append a small number of entries in order. They are written as a single file, so the append is atomic."""
        first_id, now = self._next_id(), datetime.now(UTC)
        rows = [
            {**entry, "log_id": log_id, "logged_at": now}
            for log_id, entry in enumerate(entries, first_id)
        ]
        write_files(
            create_small_df(self.spark, rows, LOG_SCHEMA).coalesce(1),
            self._folder.path,
            append=True,
        )
        self._last_id = first_id + len(rows)

    def record_rows(self, entries_df: DataFrame) -> None:
        """Append a DataFrame of entries, preserving order within each partition. Missing columns are set to null."""
        log_id = F.monotonically_increasing_id() + self._next_id()
        log_df = entries_df.withColumns(
            {"log_id": log_id, "logged_at": F.current_timestamp()}
        )
        write_files(log_df.to(LOG_SCHEMA), self._folder.path, append=True)
        self._last_id = None

    def set_legal_hold(self, batch_id: str, enabled: bool) -> None:
        """Set or release the legal hold that prevents a batch's rows from being purged or expired."""
        entry = self.latest_entry(batch_id)
        if not entry:
            raise ArchiveError(f"Batch {batch_id} is not in the control log")
        # Logging PUBLISHED again would be mistaken for a new successful run of the feed.
        status = "GRACE_PERIOD" if entry["status"] == "PUBLISHED" else entry["status"]
        self.record([{**entry, "status": status, "legal_hold": enabled}])
