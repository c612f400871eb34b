"""Commands for relational feeds. Source rows are deleted only with ``--apply``, or ``purge = "on"`` in the config."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.cli.config import Run
from frostline.errors import ArchiveError, VerificationFailed
from frostline.jobs import bootstrap, removal
from frostline.jobs import purge as purges
from frostline.jobs.daily import Feed, seed_feeds
from frostline.jobs.extract import extract_in_chunks
from frostline.jobs.rearchive import rearchive as rearchive_rows
from frostline.jobs.replica import Replica
from frostline.jobs.restore import restore as restore_rows
from frostline.jobs.windows import (
    archive_window,
    make_batch_id,
    verify_windows,
    make_window_id,
)
from frostline.operators.lifecycle import summarize_source
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.batches import get_held_batches_in_window
from frostline.plans.watermarks import plan_seeds, plan_windows
from frostline.plans.windows import TimeWindow, retention_cutoff
from frostline.sources.archive import Archive, read_landing
from frostline.sources.jdbc import JdbcSource
from frostline.sources.versioned import VersionedTables
from frostline.streaming.changes import stream_to_replica
from frostline.streaming.files import read_file_stream


def _require_landing_cutoff(run: Run) -> datetime:
    cutoff = bootstrap.read_first_load_cutoff(run.spark, run.folder("landing"))
    if cutoff is None:
        raise ArchiveError(f"No first load has landed in {run.folder('landing')}")
    return cutoff


def _check_legal_hold(run: Run, window: TimeWindow) -> None:
    held_batch = get_held_batches_in_window(
        run.control.read(), run.config.name, window
    ).first()
    if held_batch:
        raise ArchiveError(
            f"Batch {held_batch[BATCH_ID_COLUMN]} is under legal hold; purge-due deletes around holds"
        )


def _get_written_zones(feed: Feed) -> list[Archive]:
    """Return the raw zone, if all its tables have been written, followed by the curated zone."""
    has_raw = all(feed.raw.table(table).schema for table in feed.entity.tables)
    return [feed.raw, feed.curated] if has_raw else [feed.curated]


def first_load(run: Run) -> str:
    """Archive all cold rows and their child rows directly from the source, and set the initial watermark."""
    return run.relational_feed().load_first(run.cutoff)


def land(run: Run) -> str:
    """Write only the parent table's cold rows to the landing zone as gzip Parquet (one-time alternative to first-load)."""
    feed = run.relational_feed()
    landed_df = bootstrap.full_load(
        feed.source,
        feed.entity,
        run.config.hot_retention_days,
        run.time,
        run.folder("landing"),
    )
    return f"{landed_df.count()} rows up to {_require_landing_cutoff(run)}"


def publish_landing(run: Run) -> DataFrame:
    """Publish the landed load partitioned by day, and seed the watermark with its cutoff."""
    cutoff = _require_landing_cutoff(run)
    feed_name = run.config.name
    # A watermark means the load is already published. Don't republish it, since its rows may have expired.
    if run.control.watermark(feed_name) is None:
        bootstrap.publish_landing(
            run.spark,
            run.folder("landing"),
            run.curated.path,
            run.config.declaration.date_column,
            table_name=run.catalog_name,
            batch_id=feed_name + bootstrap.FIRST_LOAD_SUFFIX,
        )
    return seed_feeds(run.policy("batch", cutoff), run.control)


def verify_landing(run: Run) -> DataFrame:
    """Reconcile source and archive counts and checksums up to the landed load's cutoff."""
    feed = run.relational_feed()
    return bootstrap.verify_first_load(
        feed.source, feed.curated, feed.entity, _require_landing_cutoff(run)
    )


def purge_landing(run: Run, *, apply: bool = False) -> DataFrame:
    """Purge the source rows archived by the landed load, along with their child rows, which it did not archive."""
    feed = run.relational_feed()
    work_dir = f"{feed.work}/first_load"
    cutoff = _require_landing_cutoff(run)
    _check_legal_hold(run, TimeWindow.up_to(cutoff))
    result = purges.purge_first_load(
        feed.source,
        feed.curated,
        feed.entity,
        cutoff,
        work_dir,
        dry_run=not apply,
        pace=feed.pace,
    )
    if not result.ok:
        raise VerificationFailed(
            f"The archive has fewer keys or a smaller checksum than the source up to {cutoff}"
        )
    return result.summary()


def plan(run: Run) -> DataFrame:
    """Show the window that the next daily run would process."""
    return plan_windows(run.policy("batch"), run.control.read(), run.time)


def daily(run: Run) -> str:
    """Archive the next window, verify and purge it as configured, and commit the watermark."""
    seed_action = plan_seeds(run.policy("batch"), run.control.read()).first().action
    if seed_action == "no_bootstrap":
        raise ArchiveError(f"Feed {run.config.name} has no watermark; run first-load")
    if seed_action in ("column_conflict", "path_conflict"):
        raise ArchiveError(
            f"The watermark of {run.config.name} belongs to other settings: {seed_action}"
        )
    return run.relational_feed().advance_to(run.cutoff)


def archive(run: Run, *, start: datetime, end: datetime) -> str:
    """Archive one window to the raw and curated zones without advancing the watermark."""
    feed = run.relational_feed()
    window = TimeWindow(start, end)
    batch_id = make_window_id(feed.name, window)
    archive_window(
        feed.source,
        feed.entity,
        window,
        [feed.raw, feed.curated],
        {BATCH_ID_COLUMN: batch_id},
    )
    feed.refresh_catalog()
    return batch_id


def extract(run: Run, *, chunks: int = 8, at_once: int = 4) -> DataFrame:
    """Extract cold rows to staging in evenly sized, independently retried chunks, and show the manifest."""
    feed = run.relational_feed()
    window = TimeWindow.up_to(run.cutoff)
    batch_id = make_batch_id(feed.name, window)
    return extract_in_chunks(
        feed.source,
        feed.entity,
        window,
        run.folder("staging"),
        batch_id,
        chunks,
        at_once,
    )


def verify(run: Run, *, start: datetime, end: datetime) -> DataFrame:
    """Reconcile keys, checksums and child row counts for each day in a time range."""
    feed = run.relational_feed()
    return verify_windows(
        feed.source, feed.curated, feed.entity, TimeWindow(start, end)
    ).report


def purge(
    run: Run, *, start: datetime, end: datetime, apply: bool = False
) -> DataFrame:
    """Verify each day in a time range and purge those that pass, then raise an error if any failed."""
    feed = run.relational_feed()
    window = TimeWindow(start, end)
    work_dir = f"{feed.work}/{make_batch_id(feed.name, window)}"
    _check_legal_hold(run, window)
    verification, result = purges.purge_windows(
        feed.source,
        feed.curated,
        feed.entity,
        window,
        work_dir,
        dry_run=not apply,
        pace=feed.pace,
    )
    if verification.failures:
        raise VerificationFailed(
            f"{len(verification.failures)} windows failed and were left in the source"
        )
    return result.summary()


def purge_due(run: Run, *, apply: bool = False) -> DataFrame:
    """Purge unchanged source rows for all batches that are past their grace period and not under legal hold."""
    feed = run.relational_feed()
    grace_cutoff = retention_cutoff(run.time, run.config.grace_period_days)
    work_dir = f"{feed.work}/due-{run.time:%Y%m%d}"
    log_df = run.control.read()
    result = purges.purge_guarded(
        feed.source,
        feed.curated,
        feed.entity,
        log_df,
        grace_cutoff,
        work_dir,
        dry_run=not apply,
        pace=feed.pace,
    )
    if apply:
        purges.log_purged_batches(result, run.control)
    return result.summary()


def rearchive(run: Run) -> DataFrame:
    """Publish updated and late-arriving cold rows as a new batch for purge-due to process."""
    feed = run.relational_feed()
    watermark = run.control.watermark(run.config.name)
    if watermark is None:
        raise ArchiveError(f"Feed {feed.name} has no watermark; run first-load")
    batch_id = f"{feed.name}-{watermark:%Y%m%d}c{run.time:%Y%m%d}"
    conflicts_df = rearchive_rows(
        feed.source,
        feed.curated,
        feed.entity,
        run.control,
        feed=feed.name,
        batch_id=batch_id,
        watermark=watermark,
        cutoff=watermark,
        folder=f"{feed.work}/{batch_id}",
    )
    feed.refresh_catalog()
    return conflicts_df.groupBy("reason", "is_cold").count()


def reclaim(run: Run) -> str:
    """Reclaim space from purged rows and refresh statistics in a PostgreSQL source."""
    feed = run.relational_feed()
    if not isinstance(feed.source, JdbcSource):
        raise ArchiveError("Only a database source has space to reclaim")
    feed.source.reclaim(feed.entity)
    return "done"


def status(run: Run) -> DataFrame:
    """Count all source rows and those past the hot retention period."""
    feed = run.relational_feed()
    parent_df, *child_dfs = map(feed.source.table, feed.entity.tables)
    return summarize_source(parent_df, child_dfs, feed.entity, run.cutoff, {})


def restore(run: Run, *, batch: str) -> DataFrame:
    """Restore an archived batch to the source without overwriting existing rows."""
    feed = run.relational_feed()
    batch_dfs = {
        table: feed.curated.read(table).filter(F.col(BATCH_ID_COLUMN) == batch)
        for table in feed.entity.tables
    }
    work_dir = f"{feed.work}/restore-{batch}-{run.time:%Y%m%dT%H%M%S}"
    return (
        restore_rows(feed.source, batch_dfs, feed.entity, work_dir, run.config.owners)
        .groupBy("action")
        .count()
    )


def expire(run: Run) -> DataFrame:
    """Delete rows past the archive retention period from the raw and curated zones, unless under legal hold."""
    feed = run.relational_feed()
    retention_years = run.config.archive_retention_years
    for zone in _get_written_zones(feed):
        counts_df = removal.expire(
            zone,
            feed.entity,
            run.control.read(),
            retention_years,
            run.time,
            run.folder("audit"),
        )
    return counts_df


def roll_back(run: Run) -> DataFrame:
    """Remove the rows of failed batches from the curated zone, unless they are the only copy."""
    feed = run.relational_feed()
    return removal.roll_back_failed(
        feed.curated, feed.entity, feed.source.table(feed.entity.table), run.control
    )


def follow_changes(run: Run, *, folder: str) -> DataFrame:
    """Apply the Parquet CDC records in a folder to the feed's replica."""
    feed = run.relational_feed()
    changes_df = read_file_stream(
        run.spark, folder, read_landing(run.spark, folder).schema
    )
    columns = feed.source.table(feed.entity.table).columns
    return (
        stream_to_replica(changes_df, feed.entity.key, columns, run.folder("replica"))
        .groupBy("row_state")
        .count()
    )


def reload_replica(run: Run, *, position: int) -> DataFrame:
    """Reload the replica from a source snapshot after a CDC gap. The source must be at the given log position."""
    feed = run.relational_feed()
    snapshot_df = feed.source.table(feed.entity.table)
    replica = Replica(
        VersionedTables(run.spark, run.folder("replica")),
        feed.entity.key,
        snapshot_df.columns,
    )
    return replica.reload(snapshot_df, position).groupBy("repair").count()


COMMANDS = (
    first_load,
    land,
    publish_landing,
    verify_landing,
    purge_landing,
    plan,
    daily,
    archive,
    extract,
    verify,
    purge,
    purge_due,
    rearchive,
    reclaim,
    status,
    restore,
    expire,
    roll_back,
    follow_changes,
    reload_replica,
)
