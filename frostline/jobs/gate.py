"""Run the data quality gate on a newly written batch or on multiple batches awaiting publication."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.errors import VerificationFailed
from frostline.functions.rows import safe_partition_value
from frostline.functions.time import utc_date, with_day_columns
from frostline.operators.gate import BatchValidator
from frostline.operators.schemas import compare_schemas
from frostline.operators.skew import lookup, without_keys
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_records
from frostline.plans.batches import VISIBLE_STATUSES, get_batches_by_status
from frostline.plans.entity import Entity
from frostline.session import run_concurrently, create_empty_df, create_small_df
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DaySelection, DayTable
from frostline.sources.inventory import compute_file_stats, list_files
from frostline.sources.storage import (
    Folder,
    StateLog,
    stored_once,
    write_files,
    write_once,
)

log = logging.getLogger(__name__)

_INVALID_FILE_CONDITION = "row_count IS NULL OR row_count = 0"


def _count_incompatible_columns(expected: StructType, actual: StructType) -> int:
    return sum(column.blocks_publish for column in compare_schemas(expected, actual))


def _read_back(spark: SparkSession, staging: str, schema: StructType) -> DataFrame:
    """Read staged rows using the merged schema of their files, skipping corrupt files."""
    reader = spark.read.options(
        recursiveFileLookup="true", ignoreCorruptFiles="true", mergeSchema="true"
    )
    return (
        reader if Folder(spark, staging).glob("batch=*") else reader.schema(schema)
    ).parquet(staging)


def _enforce_quality_gate(
    validator: BatchValidator,
    batch_id: str,
    staged: DataFrame,
    source: DataFrame,
    storage_checks: dict[str, int],
    folder: str,
) -> None:
    """Record a batch's check results in ``folder`` and raise ``VerificationFailed`` if any check fails."""
    spark = source.sparkSession
    staged, source = (
        df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)) for df in (staged, source)
    )
    storage_checks_df = create_small_df(
        spark,
        [{BATCH_ID_COLUMN: batch_id, **storage_checks}],
        f"{BATCH_ID_COLUMN} string, schema long, files long",
    )
    checks = {
        row.check_name: row.mismatches
        for row in validator.report(staged, source, storage_checks_df).collect()
    }
    StateLog(spark, folder).append({BATCH_ID_COLUMN: batch_id, **checks})
    if failed_checks := {
        name: mismatches for name, mismatches in checks.items() if mismatches
    }:
        raise VerificationFailed(f"{batch_id} failed validation: {failed_checks}")


def validate_archived(
    archive: Archive,
    entity: Entity,
    batch_id: str,
    source: DataFrame,
    folder: str,
    days: DaySelection = None,
    purged: DataFrame | None = None,
) -> None:
    """Validate an archived batch against its ``source`` rows before it is logged as published.

    All files for ``days`` are read back in full, including those of child tables. ``purged`` holds the keys verified
    and deleted by a previous attempt. The result is recorded in ``folder``; a failure raises ``VerificationFailed``.
    """

    def count_invalid_files(table: DayTable) -> int:
        return (
            compute_file_stats(table.read(days, skip_damaged=True), table.listing(days))
            .filter(_INVALID_FILE_CONDITION)
            .count()
        )

    parent_table = archive.table(entity.table)
    existing_tables = [t for t in map(archive.table, entity.tables) if t.schema]
    file_errors = sum(
        run_concurrently(
            archive.spark,
            [partial(count_invalid_files, table) for table in existing_tables],
        )
    )
    schema_errors = _count_incompatible_columns(
        source.schema, parent_table.schema or StructType()
    )
    if schema_errors:
        staged_df = create_empty_df(archive.spark, source.schema)
    else:
        staged_df = parent_table.read(days, skip_damaged=True).filter(
            F.col(BATCH_ID_COLUMN) == batch_id
        )
    validator = BatchValidator.of(
        entity, [name for name in source.columns if name == entity.status_column]
    )
    staged_df = staged_df if purged is None else without_keys(staged_df, purged)
    _enforce_quality_gate(
        validator,
        batch_id,
        staged_df,
        source,
        {"schema": schema_errors, "files": file_errors},
        folder,
    )


def stage_validated(
    rows: DataFrame, validator: BatchValidator, batch_id: str, staging: str, folder: str
) -> DataFrame:
    """Write a batch to the new directory ``staging``, validate it, and return the staged rows.

    The result is recorded in ``folder``; a failure raises ``VerificationFailed``.
    """
    spark = rows.sparkSession
    write_files(rows.withColumn("batch", F.lit(0)), staging, ["batch"], arranged=True)
    staged_df = _read_back(spark, staging, rows.schema)
    file_errors = (
        compute_file_stats(staged_df, list_files(spark, staging))
        .filter(_INVALID_FILE_CONDITION)
        .count()
    )
    storage_checks = {
        "schema": _count_incompatible_columns(rows.schema, staged_df.schema),
        "files": file_errors,
    }
    _enforce_quality_gate(validator, batch_id, staged_df, rows, storage_checks, folder)
    return (
        spark.read.schema(rows.schema)
        .option("recursiveFileLookup", "true")
        .parquet(staging)
    )


def _join_batch_windows(
    source: DataFrame, date_column: str, batches: DataFrame
) -> DataFrame:
    """Join each source row to every batch whose window contains it, using the row's day as the join key."""
    dated_df = source.dropna(subset=date_column).withColumn(
        "_day", utc_date(date_column)
    )
    overlaps_window = F.col("_day").between(
        F.coalesce(utc_date("low_watermark"), "_day"), utc_date("high_watermark")
    )
    # Safe to broadcast: there is at most one row per calendar day.
    days_df = F.broadcast(dated_df.select("_day").distinct())
    windows_df = batches.select(
        BATCH_ID_COLUMN, "low_watermark", "high_watermark"
    ).join(days_df, overlaps_window)
    in_window = f"{date_column} <= high_watermark AND (low_watermark IS NULL OR {date_column} > low_watermark)"
    return (
        lookup(dated_df, windows_df, ["_day"], "inner")
        .filter(in_window)
        .select(*source.columns, BATCH_ID_COLUMN)
    )


def _run_storage_checks(
    staged: DataFrame, staging: str, expected: StructType, batches: DataFrame
) -> DataFrame:
    file_stats_df = compute_file_stats(staged, list_files(staged.sparkSession, staging))
    checks_df = file_stats_df.groupBy(
        F.regexp_extract("path", "/batch=([^/]*)/[^/]*$", 1).alias("batch")
    ).agg(
        F.count_if(F.expr(_INVALID_FILE_CONDITION)).alias("files"),
        F.lit(_count_incompatible_columns(expected, staged.schema))
        .cast("long")
        .alias("schema"),
    )
    return (
        batches.select(
            BATCH_ID_COLUMN, safe_partition_value(BATCH_ID_COLUMN).alias("batch")
        )
        .join(checks_df, "batch", "left")
        .drop("batch")
    )


def publish_through_gate(
    rows: DataFrame,
    source: DataFrame,
    validator: BatchValidator,
    feed: str,
    control: ControlLog,
    curated: DayTable,
    folder: str,
) -> DataFrame:
    """Stage the ``rows`` of a feed's logged batches and publish each batch that reconciles with its source window.

    ``folder`` is specific to this run. It holds ``staging``, the returned ``manifest`` of all checks, and, for failed
    batches, ``quarantine`` (their rows) and ``failures`` (their feeds and windows). Outcomes are logged last. Retries
    are idempotent: they reuse the saved batch list and overwrite each batch's published rows.
    """
    spark = rows.sparkSession
    run_dir = Folder(rows.sparkSession, folder)
    latest_df = get_latest_records(control.read(), [BATCH_ID_COLUMN], ["log_id"])
    batches_df = stored_once(
        latest_df.filter((F.col("feed") == feed) & F.isnotnull("high_watermark")),
        f"{folder}/batches",
    )
    feed_df = lookup(
        rows, batches_df.select(BATCH_ID_COLUMN), [BATCH_ID_COLUMN], "left_semi"
    ).select(*rows.columns)
    write_once(
        feed_df.withColumn("batch", safe_partition_value(BATCH_ID_COLUMN)),
        f"{folder}/staging",
        ["batch"],
    )

    raw_df = _read_back(spark, f"{folder}/staging", rows.schema)
    storage_checks_df = _run_storage_checks(
        raw_df, f"{folder}/staging", source.schema, batches_df
    )
    columns_to_cast = (
        (F.col(f.name) if f.name in raw_df.columns else F.lit(None), f)
        for f in source.schema
    )
    staged_df = raw_df.select(
        *(value.try_cast(f.dataType).alias(f.name) for value, f in columns_to_cast),
        BATCH_ID_COLUMN,
    )
    published_df = lookup(
        rows,
        get_batches_by_status(control.read(), VISIBLE_STATUSES),
        [BATCH_ID_COLUMN],
        "left_semi",
    )
    report_df = validator.report(
        staged_df,
        _join_batch_windows(source, validator.date_column, batches_df),
        storage_checks_df,
        published_df,
    )
    manifest = stored_once(report_df, f"{folder}/manifest")

    batch_states_df = batches_df.join(
        manifest.select(BATCH_ID_COLUMN, "state").distinct(), BATCH_ID_COLUMN
    )
    passed_df, failed_df = (
        batch_states_df.filter(f"state {op} 'PUBLISHED'") for op in ("=", "!=")
    )
    accepted_df = lookup(
        staged_df, passed_df.select(BATCH_ID_COLUMN), [BATCH_ID_COLUMN], "left_semi"
    ).select(*staged_df.columns)
    curated.replace_rows(
        with_day_columns(accepted_df, validator.date_column),
        keys=passed_df.select(BATCH_ID_COLUMN),
    )
    rejected_df = lookup(
        raw_df, failed_df.select(BATCH_ID_COLUMN), [BATCH_ID_COLUMN], "left_semi"
    )
    write_once(
        rejected_df.withColumn("batch", safe_partition_value(BATCH_ID_COLUMN)),
        f"{folder}/quarantine",
        ["batch"],
        arranged=True,
    )
    failures_df = stored_once(
        failed_df.select("feed", BATCH_ID_COLUMN, "low_watermark", "high_watermark"),
        f"{folder}/failures",
    )
    if not run_dir.exists("logged.json"):
        control.record_rows(
            batch_states_df.withColumn(
                "status", F.explode(F.array(F.lit("VALIDATING"), "state"))
            )
        )
        run_dir.create_json("logged.json", {})
    if failure_count := failures_df.count():
        log.warning(
            "%d batches of %s failed validation; see %s/failures",
            failure_count,
            feed,
            folder,
        )
    return manifest
