"""Purge archived rows from a relational source.

Every purge first writes a manifest of the exact keys and versions that were verified, then deletes by that manifest
instead of re-evaluating its filter. Rows inserted or updated in the meantime are therefore not deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label, safe_partition_value
from frostline.jobs.bootstrap import verify_first_load
from frostline.jobs.manifests import PurgeBatchConfig, PurgeResult, apply_manifest
from frostline.jobs.windows import Verification, verify_windows
from frostline.operators.children import (
    child_count_column,
    reconcile_child_rows,
    with_child_counts,
)
from frostline.operators.ordering import with_batch_numbers
from frostline.operators.skew import lookup, prefilter_by_keys
from frostline.operators.verification import with_archived_flag
from frostline.operators.versions import (
    BATCH_ID_COLUMN,
    get_latest_records,
    pack_columns,
)
from frostline.plans.batches import (
    AWAITING_PURGE_STATUSES,
    VISIBLE_STATUSES,
    get_batch_states,
    get_held_batches,
)
from frostline.plans.entity import Entity
from frostline.plans.windows import TimeWindow
from frostline.session import run_concurrently, durable, materialize_table
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.relational import Source
from frostline.sources.storage import Folder, stored_once, write_once


def _build_first_load_manifest(
    source: Source,
    archive: Archive,
    entity: Entity,
    window: TimeWindow,
    pace: PurgeBatchConfig,
) -> DataFrame:
    source_df = source.select(entity, window)
    archive_df = entity.select(
        archive.read(entity.table, window.days, like=source_df.schema), window
    )
    child_dfs = {
        child: source.child_rows(entity, child, window) for child in entity.children
    }
    flagged_df = with_archived_flag(
        source_df.select(*entity.proof_columns), archive_df, [entity.key]
    )
    outcomes_df = flagged_df.withColumn(
        "outcome", F.expr("if(archived, 'deleted', 'skipped')")
    ).drop("archived")
    return with_batch_numbers(
        with_child_counts(outcomes_df, entity, child_dfs), [entity.key], pace.batch_size
    )


def purge_first_load(
    source: Source,
    archive: Archive,
    entity: Entity,
    cutoff: datetime | str,
    folder: str,
    *,
    dry_run: bool = True,
    pace: PurgeBatchConfig = PurgeBatchConfig(),
) -> PurgeResult:
    """Delete rows up to the cutoff whose key is archived, provided the row count check passes.

    Other rows are 'skipped'; if the check fails, all are 'refused'. Deletes cascade to child rows even if they were
    not archived, so use ``purge_windows`` or ``purge_guarded`` when child rows matter. ``folder`` stores the manifest
    and progress; a run resumes from an existing manifest.
    """
    spark = source.spark
    window = TimeWindow.up_to(cutoff)
    manifest_path = f"{folder}/manifest"
    if not dry_run and Folder(spark, manifest_path).exists():
        manifest = spark.read.parquet(manifest_path)
    else:
        count_check, manifest = run_concurrently(
            spark,
            [
                lambda: verify_first_load(source, archive, entity, window.end).first(),
                lambda: _build_first_load_manifest(
                    source, archive, entity, window, pace
                ),
            ],
        )
        if not count_check.ok:
            return PurgeResult(
                entity, False, manifest.withColumn("outcome", F.lit("refused"))
            )
        if dry_run:
            return PurgeResult(entity, True, manifest)
        manifest = stored_once(manifest, manifest_path)
    return PurgeResult(
        entity, True, apply_manifest(source, entity, manifest, folder, pace)
    )


def _read_previous_manifests(source: Source, folder: str) -> DataFrame | None:
    manifest_paths = [
        f"{folder}/{name}"
        for name in Folder(source.spark, folder).glob("attempt-*/manifest")
    ]
    return source.spark.read.parquet(*manifest_paths) if manifest_paths else None


def read_purged_keys(source: Source, entity: Entity, folder: str) -> DataFrame | None:
    """Return the keys deleted by the ``purge_windows`` attempts in ``folder``, or None if there are no attempts yet."""
    if (previous_manifests := _read_previous_manifests(source, folder)) is None:
        return None
    keys_df = previous_manifests.select(entity.key).distinct()
    return durable(
        keys_df.join(
            prefilter_by_keys(source.table(entity.table), keys_df),
            entity.key,
            "left_anti",
        )
    )


def purge_windows(
    source: Source,
    archive: Archive,
    entity: Entity,
    time_range: TimeWindow,
    folder: str,
    *,
    daily: bool = True,
    dry_run: bool = True,
    pace: PurgeBatchConfig = PurgeBatchConfig(),
) -> tuple[Verification, PurgeResult]:
    """Verify the windows in a time range and delete the rows of those that pass. Failed windows are left untouched.

    ``folder`` is specific to the time range and stores each attempt's manifest. After an interruption, the next
    attempt verifies the remaining source rows and resumes.
    """
    verification = verify_windows(
        source,
        archive,
        entity,
        time_range,
        daily,
        _read_previous_manifests(source, folder),
    )
    passed_windows_df = verification.report.filter("verdict = 'passed'").select(
        "window_to"
    )
    verified_df = lookup(
        verification.rows, passed_windows_df, ["window_to"], "left_semi"
    ).withColumn("outcome", F.lit("deleted"))
    manifest = with_batch_numbers(
        verified_df, [entity.key], pace.batch_size, within="window_to"
    )
    if not dry_run:
        attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
        manifest = apply_manifest(
            source,
            entity,
            stored_once(manifest, f"{attempt_path}/manifest"),
            attempt_path,
            pace,
        )
    return verification, PurgeResult(entity, not verification.failures, manifest)


def _get_due_versions(
    archive: DataFrame, log_df: DataFrame, key: str, columns: list[str], is_due: Column
) -> DataFrame:
    """Return each key's version with the highest due batch ID, flagged ``held`` if any batch with that key is on hold."""
    batch_flags_df = (
        get_batch_states(log_df)
        .select(BATCH_ID_COLUMN, "held", is_due.alias("due"))
        .filter("held OR due")
    )
    return (
        lookup(
            archive.select(*columns, BATCH_ID_COLUMN),
            batch_flags_df,
            [BATCH_ID_COLUMN],
            "inner",
        )
        .groupBy(key)
        .agg(
            F.max(F.when(F.col("due"), F.struct(BATCH_ID_COLUMN, *columns))).alias(
                "version"
            ),
            F.bool_or("held").alias("held"),
        )
        .filter(F.col("version").isNotNull())
        .select("version.*", "held")
    )


def write_purge_manifest(
    archive: DataFrame,
    log_df: DataFrame,
    key: str,
    publish_cutoff: datetime,
    path: str,
    chunk_size: int = 500,
) -> DataFrame:
    """Write the purge-eligible versions in numbered chunks, partitioned by archive batch, and return the stored manifest.

    A key is eligible if its batch was published by the cutoff and is awaiting purge, and none of its versions is under
    legal hold. An existing manifest is never overwritten.
    """
    columns = [name for name in archive.columns if name != BATCH_ID_COLUMN]
    if not Folder(archive.sparkSession, path).exists():
        is_due = F.col("status").isin(*AWAITING_PURGE_STATUSES) & (
            F.col("published_at") <= publish_cutoff
        )
        eligible_df = _get_due_versions(archive, log_df, key, columns, is_due).filter(
            ~F.col("held")
        )
        chunked_df = with_batch_numbers(eligible_df, [key], chunk_size).selectExpr(
            *columns, BATCH_ID_COLUMN, "batch_no AS chunk_no"
        )
        write_once(
            chunked_df.withColumn("batch", safe_partition_value(BATCH_ID_COLUMN)),
            path,
            ["batch"],
        )
    schema = archive.selectExpr(*columns, BATCH_ID_COLUMN, "0L AS chunk_no").schema
    return (
        archive.sparkSession.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def _build_guarded_manifest(
    source: Source, archive: Archive, entity: Entity, log_df: DataFrame, is_due: Column
) -> DataFrame:
    """Assign each parent row an outcome, then reconcile child rows only for parents still eligible for deletion."""
    source_df = source.table(entity.table)
    archive_df = archive.read(
        entity.table, like=source_df.withColumn(BATCH_ID_COLUMN, F.lit("")).schema
    )
    outcome_rules = {
        "held": F.col("held"),
        "already_gone": F.isnull("live"),
        "conflict": F.col("live") != F.struct(*source_df.columns),
    }
    outcomes_df = materialize_table(
        _get_due_versions(archive_df, log_df, entity.key, source_df.columns, is_due)
        .join(
            pack_columns(source_df, entity.key, source_df.columns, "live"),
            entity.key,
            "left",
        )
        .select(
            *source_df.columns,
            BATCH_ID_COLUMN,
            first_matching_label(outcome_rules, "deleted").alias("outcome"),
        )
    )
    eligible_keys_df = outcomes_df.filter("outcome = 'deleted'").select(entity.key)
    for child in entity.children:
        child_df, count_col, parent_keys_df = (
            source.table(child.table),
            child_count_column(child),
            eligible_keys_df.toDF(child.foreign_key),
        )
        filtered_dfs = (
            prefilter_by_keys(df, parent_keys_df)
            for df in (child_df, archive.read(child.table, like=child_df.schema))
        )
        counts_df = (
            reconcile_child_rows(*filtered_dfs, child, child_df.columns)
            .drop("archive_lines")
            .toDF(entity.key, count_col, "_missing")
        )
        column_updates = {
            count_col: F.expr(f"if(outcome = 'deleted', coalesce({count_col}, 0), 0)"),
            "outcome": F.expr(
                "if(outcome = 'deleted' AND _missing > 0, 'lines_missing', outcome)"
            ),
        }
        outcomes_df = (
            outcomes_df.join(counts_df, entity.key, "left")
            .withColumns(column_updates)
            .drop("_missing")
        )
    return outcomes_df


def _apply_new_legal_holds(
    manifest: DataFrame,
    source: Source,
    archive: Archive,
    entity: Entity,
    log_df: DataFrame,
) -> DataFrame:
    """Mark rows of an existing manifest as 'held' if they are still in the source and are now under legal hold."""
    archive_df = archive.read(entity.table, like=manifest.schema).select(
        entity.key, BATCH_ID_COLUMN
    )
    held_df = (
        lookup(archive_df, get_held_batches(log_df), [BATCH_ID_COLUMN], "inner")
        .drop(BATCH_ID_COLUMN)
        .distinct()
    )
    remaining_df = held_df.join(source.table(entity.table), entity.key, "left_semi")
    flagged_df = manifest.join(remaining_df, entity.key, "left")
    return durable(
        flagged_df.withColumn("outcome", F.expr("if(held, 'held', outcome)")).drop(
            "held"
        )
    )


def purge_guarded(
    source: Source,
    archive: Archive,
    entity: Entity,
    log_df: DataFrame,
    publish_cutoff: datetime,
    folder: str,
    *,
    batch_id: str | None = None,
    dry_run: bool = True,
    pace: PurgeBatchConfig = PurgeBatchConfig(),
) -> PurgeResult:
    """Delete rows past their batch's grace period if they are unchanged, not on legal hold and have all children archived.

    Other rows are marked held, already_gone, conflict or lines_missing and are never force-deleted. ``folder`` stores
    the manifest, progress and counts per archive batch. A resumed purge also respects holds placed since it started.
    ``batch_id`` limits the purge to one batch.
    """
    spark = source.spark
    manifest_path = f"{folder}/manifest"
    if not dry_run and Folder(spark, manifest_path).exists():
        manifest = _apply_new_legal_holds(
            spark.read.parquet(manifest_path), source, archive, entity, log_df
        )
    else:
        is_due = F.col("status").isin(*VISIBLE_STATUSES) & (
            F.col("published_at") <= publish_cutoff
        )
        if batch_id is not None:
            is_due &= F.col(BATCH_ID_COLUMN) == batch_id
        outcomes_df = _build_guarded_manifest(source, archive, entity, log_df, is_due)
        manifest = with_batch_numbers(outcomes_df, [entity.key], pace.batch_size)
        if dry_run:
            return PurgeResult(entity, True, manifest)
        manifest = stored_once(manifest, manifest_path)
    result_df = apply_manifest(source, entity, manifest, folder, pace)
    write_once(
        result_df.groupBy(BATCH_ID_COLUMN, "outcome").count(),
        f"{folder}/counts",
        file_format="json",
    )
    return PurgeResult(entity, True, result_df)


def log_purged_batches(result: PurgeResult, control: ControlLog) -> None:
    """After ``purge_guarded``, log each batch as COMPLETED, or as PURGE_PARTIAL if any of its rows were skipped."""
    counts_df = result.rows.groupBy(BATCH_ID_COLUMN).agg(
        F.expr("count_if(outcome IN ('deleted', 'already_gone')) AS gone"),
        F.expr("count_if(outcome NOT IN ('deleted', 'already_gone')) AS spared"),
    )
    latest_df = get_latest_records(
        control.read(), [BATCH_ID_COLUMN], ["log_id"]
    ).filter("status != 'COMPLETED' AND legal_hold IS NOT TRUE")
    transitions = "if(status = 'PUBLISHED', 'GRACE_PERIOD', NULL), 'PURGING', if(spared > 0, 'PURGE_PARTIAL', 'COMPLETED')"
    control.record_rows(
        latest_df.join(counts_df, BATCH_ID_COLUMN)
        .withColumns(
            {
                "purged_record_count": F.col("gone"),
                "purge_conflict_count": F.col("spared"),
            }
        )
        .withColumn("status", F.expr(f"explode(array_compact(array({transitions})))"))
    )
