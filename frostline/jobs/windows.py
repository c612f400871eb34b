"""Archive a time window of rows with their children, and verify archived windows against the source."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.time import ceil_to_utc_midnight, with_day_columns
from frostline.operators.children import with_child_counts, with_parent_date
from frostline.operators.skew import join_skewed
from frostline.operators.verification import compare_windows, sample_missing_keys
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.entity import Child, Entity
from frostline.plans.windows import (
    DayRange,
    TimeWindow,
    collected_timestamp_to_utc,
    start_of_utc_day,
)
from frostline.session import run_concurrently, durable, create_small_df
from frostline.sources.archive import Archive
from frostline.sources.relational import Source

log = logging.getLogger(__name__)

# About ten years. A longer span is assumed to come from a mistyped timestamp.
MAX_VERIFIED_DAYS = 3_660


def make_batch_id(feed: str, window: TimeWindow) -> str:
    """Return a batch id that is stable across retries and sorts by window end."""
    return f"{feed}-{window.end:%Y%m%d}" + (
        "" if window.end == start_of_utc_day(window.end) else f"T{window.end:%H%M%S}"
    )


def make_window_id(feed: str, window: TimeWindow) -> str:
    """Return an id for a batch outside the feed's sequence. Including the start makes it unique to the window."""
    return make_batch_id(feed, window) + (
        f"-from{window.start:%Y%m%dT%H%M%S}" if window.start else "-all"
    )


def write_batch(
    entity: Entity,
    parent_df: DataFrame,
    get_child_rows: Callable[[Child], DataFrame],
    zones: Sequence[Archive],
    labels: Mapping[str, Any],
    days: DayRange | None = None,
    replaced_keys: DataFrame | None = None,
) -> None:
    """Write the materialized ``parent_df`` and its child rows to each zone, partitioned by the parent's day.

    ``labels`` become literal columns and must include the batch id. Rows of other batches are never modified. Rows
    within ``days`` from an earlier attempt of this batch are replaced, limited to ``replaced_keys`` if given.
    """
    spark = parent_df.sparkSession
    is_current_batch = F.col(BATCH_ID_COLUMN) == labels[BATCH_ID_COLUMN]

    def write_table(table: str, df: DataFrame) -> None:
        labelled_df = df.withColumns(
            {name: F.lit(value) for name, value in labels.items()}
        )
        keys = (
            None
            if replaced_keys is None
            else replaced_keys.toDF(entity.parent_keys[table])
        )
        run_concurrently(
            spark,
            [
                partial(
                    zone.table(table).replace_rows,
                    labelled_df,
                    is_current_batch,
                    keys,
                    days,
                )
                for zone in zones
            ],
        )

    def write_child_table(child: Child) -> None:
        child_df = with_parent_date(get_child_rows(child), child, parent_df, entity)
        write_table(
            child.table,
            with_day_columns(durable(child_df), "parent_date").drop("parent_date"),
        )

    tasks = [
        partial(
            write_table, entity.table, with_day_columns(parent_df, entity.date_column)
        )
    ]
    run_concurrently(
        spark, tasks + [partial(write_child_table, child) for child in entity.children]
    )


def archive_window(
    source: Source,
    entity: Entity,
    window: TimeWindow,
    zones: Sequence[Archive],
    labels: Mapping[str, Any] | None = None,
) -> None:
    """Copy a window's rows and their children to each zone as one batch; see ``write_batch``.

    ``labels`` may set the batch id, which must be unique to this window. The source is read once, so all zones get
    the same snapshot. A retry replaces the batch's rows whose keys still exist in the source, even if they have moved
    out of the window. Rows purged in the meantime are kept, because the batch holds their only copy.
    """
    write_batch(
        entity,
        durable(source.select(entity, window)),
        lambda child: source.child_rows(entity, child, window),
        zones,
        {BATCH_ID_COLUMN: make_window_id(entity.table, window), **(labels or {})},
        window.days,
        source.table(entity.table).select(entity.key),
    )


@dataclass(frozen=True)
class Verification:
    """The result of ``verify_windows``.

    ``report`` has one row per window, ``failures`` gives the reason for each failed window, and ``rows`` holds the
    source keys that were checked, with their ``window_to``, ``entity.proof_columns`` and child counts.
    """

    report: DataFrame
    rows: DataFrame
    failures: dict[datetime, str]


def _get_window_ends(span: TimeWindow, daily: bool) -> list[datetime]:
    if not daily:
        return [span.end]
    if span.start is None:
        raise ValueError("A span needs a start to be cut into days")
    first_end = start_of_utc_day(span.start) + timedelta(days=1)
    return sorted(
        {min(first_end + timedelta(days=n), span.end) for n in range(len(span.days))}
    )


def _explain_failures(
    window_results: Mapping[datetime, Mapping[str, Any]],
    source_df: DataFrame,
    archived_df: DataFrame,
    entity: Entity,
) -> dict[datetime, str]:
    verdicts = {end: result["verdict"] for end, result in window_results.items()}
    failures = {
        end: verdict
        for end, verdict in verdicts.items()
        if verdict not in ("passed", "empty")
    }
    if "missing_keys" in failures.values():
        for end, keys in sample_missing_keys(source_df, archived_df, entity).collect():
            end = collected_timestamp_to_utc(end)
            failures[end] = (
                f"missing_keys: {window_results[end]['missing_keys']}, among them {keys}"
            )
    for end, reason in failures.items():
        log.warning(
            "The window of %s that ends at %s failed verification: %s",
            entity.table,
            end,
            reason,
        )
    return failures


def verify_windows(
    source: Source,
    archive: Archive,
    entity: Entity,
    span: TimeWindow,
    daily: bool = True,
    purge_manifest: DataFrame | None = None,
) -> Verification:
    """Verify a span in a single pass, either per day or as one window; see ``compare_windows``.

    Only archive partitions that overlap the span are read, and neither side is modified. ``purge_manifest`` is the
    manifest of an interrupted purge. Rows that purge already deleted are excluded from the archive side too; otherwise
    a negative amount among them would make the rest of their window fail permanently.
    """
    if span.start is not None and span.end - span.start > timedelta(
        days=MAX_VERIFIED_DAYS
    ):
        raise ValueError(
            f"Verify at most {MAX_VERIFIED_DAYS} days at once, not {span.start} to {span.end}"
        )
    window_ends = _get_window_ends(span, daily)
    window_to = (
        F.least(ceil_to_utc_midnight(entity.date_column), F.lit(span.end))
        if daily
        else F.lit(span.end)
    )
    columns = [*entity.proof_columns, window_to.alias("window_to")]

    parent_df = source.select(entity, span)
    source_children = {
        child: source.child_rows(entity, child, span) for child in entity.children
    }
    source_df = durable(
        with_child_counts(parent_df.select(*columns), entity, source_children)
    )
    archived_df = entity.select(
        archive.read(entity.table, span.days, like=parent_df.schema), span
    ).select(*columns)
    if purge_manifest is not None:
        join_keys = ["window_to", entity.key]
        deleted_keys = (
            purge_manifest.select(*join_keys)
            .distinct()
            .join(source_df, join_keys, "left_anti")
        )
        archived_df = join_skewed(archived_df, deleted_keys, join_keys, "left_anti")
    archived_children = {
        child: archive.read(child.table, span.days, like=df.schema)
        for child, df in source_children.items()
    }
    compared_df = compare_windows(source_df, archived_df, archived_children, entity)

    zero_metrics = {
        name: Decimal(0) if name.endswith("amount") else 0
        for name in compared_df.columns
    }
    window_results = {end: {**zero_metrics, "verdict": "empty"} for end in window_ends}
    window_results.update(
        {
            collected_timestamp_to_utc(row.window_to): row.asDict()
            for row in compared_df.collect()
        }
    )
    report_rows = [
        {**result, "window_to": end} for end, result in window_results.items()
    ]
    failures = _explain_failures(window_results, source_df, archived_df, entity)
    return Verification(
        create_small_df(source.spark, report_rows, compared_df.schema.toNullable()),
        source_df,
        failures,
    )
