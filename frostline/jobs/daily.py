"""The incremental archive job for a relational feed, and seeding of initial watermarks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.errors import VerificationFailed
from frostline.jobs.bootstrap import FIRST_LOAD_SUFFIX
from frostline.jobs.gate import validate_archived
from frostline.jobs.manifests import PurgeBatchConfig
from frostline.jobs.purge import purge_windows, read_purged_keys
from frostline.jobs.windows import archive_window, make_batch_id
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.batches import (
    FAILURE_STATUSES,
    HAPPY_PATH_STATUSES,
    STATUSES_THROUGH_PUBLISHED,
)
from frostline.plans.entity import Entity
from frostline.plans.watermarks import plan_seeds
from frostline.plans.windows import (
    TimeWindow,
    start_of_utc_day,
    parse_instant,
    retention_cutoff,
)
from frostline.session import durable
from frostline.sources.archive import Archive
from frostline.sources.catalog import register
from frostline.sources.control_log import ControlLog, build_status_entries
from frostline.sources.relational import Source
from frostline.sources.storage import StateLog

log = logging.getLogger(__name__)

# Settings that each batch of a feed inherits from the previous batch.
FEED_SETTINGS = ("date_column", "curated_path", "schema_version")


class PurgeMode(StrEnum):
    """Rollout stages for a feed: archive and validate only, then also verify each key, then delete."""

    OFF = "off"
    DRY_RUN = "dry-run"
    ON = "on"


@dataclass(frozen=True)
class Feed:
    """A relational entity and the locations of its archive and control state.

    ``work`` stores attempt and purge state. If ``catalog_prefix`` is set, curated tables are registered under it.
    """

    name: str
    source: Source
    entity: Entity
    control: ControlLog
    curated: Archive
    work: str
    raw: Archive | None = None
    catalog_prefix: str | None = None
    purge: PurgeMode = PurgeMode.OFF
    pace: PurgeBatchConfig = PurgeBatchConfig()

    def run(self, policies_df: DataFrame, run_time: datetime | str) -> str:
        """Archive up to the UTC midnight at which the feed's hot retention period begins; see ``advance_to``."""
        policy = policies_df.filter(F.col("feed") == self.name).first()
        if policy is None:
            log.error("Feed %s has no retention policy", self.name)
            return "no_policy"
        return self.advance_to(
            start_of_utc_day(retention_cutoff(run_time, policy.hot_retention_days))
        )

    def load_first(
        self, cutoff: datetime | str, labels: Mapping[str, Any] | None = None
    ) -> str:
        """Archive everything up to the cutoff and set it as the initial watermark, unless the feed already has one.

        An interrupted initial load reuses its original cutoff.
        """
        if self.control.control_row(self.name):
            return "skip"
        settings = {
            "date_column": self.entity.date_column,
            "curated_path": self.curated.paths[self.entity.table],
        }
        self._process(
            TimeWindow.up_to(self._last_attempt() or cutoff), settings, labels
        )
        return "committed"

    def advance_to(
        self, end: datetime | str, labels: Mapping[str, Any] | None = None
    ) -> str:
        """Archive, register, validate and purge the window from the watermark to ``end``, and only then commit it.

        Returns committed, skip or no_watermark. A failure at any stage leaves the watermark unchanged. The next run,
        even on a later day, retries that same window first, because its batch may hold the only copy of some rows.
        """
        control_row = self.control.control_row(self.name)
        if not control_row:
            log.error(
                "Feed %s has no watermark; run its first load or seed it", self.name
            )
            return "no_watermark"
        watermark = control_row["high_watermark"]
        settings = {name: control_row[name] for name in FEED_SETTINGS}
        for window_end in (self._last_attempt(), parse_instant(end)):
            if window_end is not None and window_end > watermark:
                self._process(TimeWindow(watermark, window_end), settings, labels)
                watermark = window_end
        return "skip" if watermark == control_row["high_watermark"] else "committed"

    @cached_property
    def _attempts(self) -> StateLog:
        return StateLog(self.source.spark, f"{self.work}/_attempts")

    def _last_attempt(self) -> datetime | None:
        """Return the end of the most recently attempted window."""
        self._attempts.reload()
        return (
            parse_instant(self._attempts.latest["end"])
            if self._attempts.latest
            else None
        )

    def _begin(self, window: TimeWindow, settings: Mapping[str, Any]) -> dict[str, Any]:
        """Log the batch start and return its entry. A retry keeps the legal hold and marks a killed run as FAILED."""
        batch_id = make_batch_id(self.name, window)
        previous_entry = (
            self.control.latest_entry(batch_id)
            if self._last_attempt() == window.end
            else {}
        )
        self._attempts.append({"end": window.end})
        entry = {
            **settings,
            BATCH_ID_COLUMN: batch_id,
            "feed": self.name,
            "low_watermark": window.start,
            "high_watermark": window.end,
            "batch_date": window.end.date(),
            "legal_hold": previous_entry.get("legal_hold"),
        }
        closing_statuses = (
            ["FAILED"]
            if previous_entry and previous_entry["status"] not in FAILURE_STATUSES
            else []
        )
        self.control.record(
            build_status_entries(entry, [*closing_statuses, "PLANNED", "INGESTING"])
        )
        return entry

    def _process(
        self,
        window: TimeWindow,
        settings: Mapping[str, Any],
        labels: Mapping[str, Any] | None,
    ) -> None:
        entry = self._begin(window, settings)
        should_delete = self.purge == PurgeMode.ON and not entry["legal_hold"]
        try:
            zones = [zone for zone in (self.raw, self.curated) if zone]
            archive_window(
                self.source,
                self.entity,
                window,
                zones,
                {BATCH_ID_COLUMN: entry[BATCH_ID_COLUMN], **(labels or {})},
            )
            self.refresh_catalog()
            counts = self._validate_and_purge(
                window, entry[BATCH_ID_COLUMN], should_delete
            )
        except Exception as error:
            status = (
                "VALIDATION_FAILED"
                if isinstance(error, VerificationFailed)
                else "FAILED"
            )
            self.control.record(
                [{**entry, "status": status, "error_text": type(error).__name__}]
            )
            raise
        statuses = HAPPY_PATH_STATUSES if should_delete else STATUSES_THROUGH_PUBLISHED
        self.control.record(
            build_status_entries(
                {**entry, **counts}, statuses[statuses.index("INGESTED") :]
            )
        )

    def refresh_catalog(self) -> None:
        """Register the curated tables and their new partitions in the catalog, if the feed has a catalog prefix."""
        if self.catalog_prefix is not None:
            for table in self.entity.tables:
                register(self.curated.table(table), self.catalog_prefix + table)

    def _validate_and_purge(
        self, window: TimeWindow, batch_id: str, should_delete: bool
    ) -> dict[str, int]:
        """Validate the batch, then verify and purge according to the purge mode. Return counts across all attempts."""
        source = self.source
        entity = self.entity
        batch_path = f"{self.work}/{batch_id}"
        purged_keys_df = read_purged_keys(source, entity, batch_path)
        source_df = source.select(entity, window)
        validate_archived(
            self.curated,
            entity,
            batch_id,
            source_df,
            f"{batch_path}/_validation",
            window.days,
            purged_keys_df,
        )
        if self.purge == PurgeMode.OFF:
            return {}
        verification, result = purge_windows(
            source,
            self.curated,
            entity,
            window,
            batch_path,
            daily=False,
            dry_run=not should_delete,
            pace=self.pace,
        )
        if verification.failures:
            raise VerificationFailed(f"{batch_id}: {verification.failures[window.end]}")
        report = verification.report.first()
        already_purged = 0 if purged_keys_df is None else purged_keys_df.count()
        counts = {
            "source_record_count": already_purged + report.source_rows,
            "archive_record_count": already_purged + report.archive_rows,
        }
        if should_delete:
            summary = result.summary().first()
            counts |= {
                "purged_record_count": already_purged + summary.deleted_rows,
                "purge_conflict_count": summary.skipped_rows,
            }
        return counts


def seed_feeds(policies_df: DataFrame, control: ControlLog) -> DataFrame:
    """Seed watermarks for new batch feeds, backfill missing settings for existing ones, and return each decision.

    Existing watermarks never change, and nothing is written for a rejected feed; see ``plan_seeds``.
    """
    decisions_df = durable(plan_seeds(policies_df, control.read()))
    entries_df = decisions_df.filter("action IN ('seed', 'upgrade')").selectExpr(
        "feed",
        *FEED_SETTINGS,
        f"if(action = 'seed', feed || '{FIRST_LOAD_SUFFIX}', control_batch_id || '-settings') AS {BATCH_ID_COLUMN}",
        "if(action = 'seed', NULL, watermark) AS low_watermark",
        "watermark AS high_watermark",
    )
    control.record_rows(
        entries_df.withColumn(
            "status", F.explode(F.lit(list(STATUSES_THROUGH_PUBLISHED)))
        )
    )
    return decisions_df.select("feed", "action", "watermark")
