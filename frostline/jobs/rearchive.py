"""Re-archive rows skipped by a purge so that readers see correct data and the next purge can delete them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.errors import VerificationFailed
from frostline.functions.rows import first_matching_label
from frostline.functions.time import with_day_columns
from frostline.jobs.gate import validate_archived
from frostline.jobs.windows import write_batch
from frostline.operators.children import reconcile_child_rows
from frostline.operators.skew import lookup, prefilter_by_keys
from frostline.operators.versions import BATCH_ID_COLUMN, pack_columns
from frostline.operators.views import published_rows
from frostline.plans.batches import (
    STATUSES_THROUGH_PUBLISHED,
    VISIBLE_STATUSES,
    get_batches_by_status,
)
from frostline.plans.entity import Entity
from frostline.plans.windows import TimeWindow
from frostline.session import durable, materialize_table
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog, build_status_entries
from frostline.sources.day_table import list_day_partitions
from frostline.sources.relational import Source
from frostline.sources.storage import StateLog, stored_once


def find_conflicts(
    source: Source,
    archive: Archive,
    entity: Entity,
    log_rows: DataFrame,
    watermark: datetime,
) -> DataFrame:
    """Return source rows not covered by the published batches, each with the first applicable ``reason``.

    The reason is 'missing' if the watermark has passed the row but it has no published copy, 'changed' if the
    published copy differs, and 'lines_missing' if one of its child rows has no identical published row.
    """

    def read_archived(table: str) -> DataFrame:
        return archive.read(
            table,
            like=source.table(table).withColumn(BATCH_ID_COLUMN, F.lit("")).schema,
        )

    source_df = source.table(entity.table)
    visible_batches = durable(get_batches_by_status(log_rows, VISIBLE_STATUSES))
    published_df = pack_columns(
        published_rows(read_archived(entity.table), log_rows, entity.key),
        entity.key,
        source_df.columns,
        "_copy",
    )
    reason_conditions = {
        "missing": F.isnull("_copy") & entity.selects(TimeWindow.up_to(watermark)),
        "changed": F.col("_copy") != F.struct(*source_df.columns),
        "equal": F.isnotnull("_copy"),
    }
    compared_df = source_df.join(published_df, entity.key, "left").select(
        *source_df.columns, first_matching_label(reason_conditions).alias("reason")
    )
    compared_df = materialize_table(compared_df.dropna(subset="reason"))
    unchanged_keys = compared_df.filter("reason = 'equal'").select(entity.key)
    for child in entity.children:
        parent_keys = unchanged_keys.toDF(child.foreign_key)
        source_children, archived_children = (
            prefilter_by_keys(df, parent_keys)
            for df in (source.table(child.table), read_archived(child.table))
        )
        reconciled_df = reconcile_child_rows(
            source_children,
            lookup(archived_children, visible_batches, [BATCH_ID_COLUMN], "left_semi"),
            child,
            source_children.columns,
        )
        incomplete_df = reconciled_df.filter("missing_lines > 0").select(
            F.col(child.foreign_key).alias(entity.key), "missing_lines"
        )
        updated_reason = F.expr(
            "if(reason = 'equal' AND missing_lines > 0, 'lines_missing', reason)"
        )
        compared_df = compared_df.join(incomplete_df, entity.key, "left").select(
            *source_df.columns, updated_reason.alias("reason")
        )
    return compared_df.filter("reason != 'equal'")


def rearchive(
    source: Source,
    archive: Archive,
    entity: Entity,
    control: ControlLog,
    *,
    feed: str,
    batch_id: str,
    watermark: datetime,
    cutoff: datetime,
    folder: str,
) -> DataFrame:
    """Publish the ``find_conflicts`` rows that are cold as of ``cutoff``, with all their children, as a new batch.

    The batch is written to the archive's regular day partitions and validated before it is logged. It has no window,
    so it does not advance the watermark. Its id must sort after the ids of the batches it corrects. Each attempt's
    conflicts are saved in ``folder``. Returns all conflicts with an ``is_cold`` flag. Once the batch is published, a
    retry only returns the saved conflicts.
    """
    spark = source.spark
    attempts = StateLog(source.spark, f"{folder}/_attempts")
    previous_entry = control.latest_entry(batch_id)
    if previous_entry.get("status") in VISIBLE_STATUSES:
        return spark.read.parquet(f"{folder}/conflicts-{attempts.number}")
    attempts.append({BATCH_ID_COLUMN: batch_id})
    is_cold = F.coalesce(entity.selects(TimeWindow.up_to(cutoff)), F.lit(False))
    detected_df = find_conflicts(
        source, archive, entity, control.read(), watermark
    ).withColumn("is_cold", is_cold)
    conflicts_df = stored_once(detected_df, f"{folder}/conflicts-{attempts.number}")

    parent_df = conflicts_df.filter("is_cold").drop("reason", "is_cold")
    parent_keys = parent_df.select(entity.key)
    write_batch(
        entity,
        parent_df,
        lambda child: prefilter_by_keys(
            source.table(child.table), parent_keys.toDF(child.foreign_key)
        ),
        [archive],
        {BATCH_ID_COLUMN: batch_id},
    )
    row_count = parent_df.count()
    partitions = list_day_partitions(with_day_columns(parent_df, entity.date_column))
    entry = {
        BATCH_ID_COLUMN: batch_id,
        "feed": feed,
        "curated_path": archive.paths[entity.table],
        "source_record_count": row_count,
        "legal_hold": previous_entry.get("legal_hold"),
    }
    try:
        validate_archived(
            archive, entity, batch_id, parent_df, f"{folder}/_validation", partitions
        )
    except VerificationFailed:
        control.record(
            build_status_entries(
                entry, [*STATUSES_THROUGH_PUBLISHED[:-1], "VALIDATION_FAILED"]
            )
        )
        raise
    control.record(
        build_status_entries(
            {**entry, "archive_record_count": row_count}, STATUSES_THROUGH_PUBLISHED
        )
    )
    return conflicts_df
