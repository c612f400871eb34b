"""Publish to the curated zone outside the daily window load: validated loads, masked tables and corrections."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.errors import SchemaMismatch
from frostline.functions.rows import move_columns_first, safe_partition_value
from frostline.functions.time import DAY_COLUMNS, utc_date, with_day_columns
from frostline.operators.changes import find_late_corrections
from frostline.operators.schemas import compare_schemas
from frostline.operators.skew import join_skewed, lookup
from frostline.operators.verification import validate_days
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.batches import STATUSES_THROUGH_PUBLISHED
from frostline.plans.entity import Child, Entity
from frostline.session import run_concurrently
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog, build_status_entries
from frostline.sources.day_table import DayTable
from frostline.sources.storage import JSON_TIMESTAMP_OPTIONS, stored_once, write_once


def publish_by_day(
    df: DataFrame, date_column: str, path: str, batch_id: str | None = None
) -> DayTable:
    """Write rows partitioned by business date, dropping rows with a null date.

    If ``batch_id`` is given, rows are tagged with it and replace that batch. Otherwise, they overwrite whole partitions.
    """
    table = DayTable(df.sparkSession, path)
    dated_df = df.dropna(subset=date_column)
    if batch_id is None:
        table.replace_days(with_day_columns(dated_df, date_column))
    else:
        batch_df = dated_df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id))
        table.replace_rows(
            with_day_columns(batch_df, date_column), F.col(BATCH_ID_COLUMN) == batch_id
        )
    return table


def import_archive(
    parent_df: DataFrame,
    child_dfs: Mapping[Child, DataFrame],
    entity: Entity,
    root: str,
) -> Archive:
    """Import an external archive as day tables, partitioning each child row by its parent's date in the same batch.

    No rows are dropped: rows with a null date and children with no parent in their batch go to the null-date partition.
    """
    archive = Archive.under(parent_df.sparkSession, root, entity)

    def write_children(child: Child) -> None:
        parent_versions = parent_df.groupBy(
            F.col(entity.key).alias(child.foreign_key), BATCH_ID_COLUMN
        )
        parent_dates_df = parent_versions.agg(F.max(entity.date_column).alias("_at"))
        child_df = child_dfs[child]
        foreign_keys = [child.foreign_key]
        dated_df = join_skewed(
            child_df,
            parent_dates_df,
            [*foreign_keys, BATCH_ID_COLUMN],
            "left",
            hot_by=foreign_keys,
            keep_salt=True,
        )
        archive.table(child.table).replace_days(
            move_columns_first(
                with_day_columns(dated_df, "_at").drop("_at"), child_df.columns
            )
        )

    write_parents = partial(
        archive.table(entity.table).replace_days,
        with_day_columns(parent_df, entity.date_column),
    )
    run_concurrently(
        archive.spark,
        [write_parents, *(partial(write_children, child) for child in entity.children)],
    )
    return archive


def publish_validated(
    landed_df: DataFrame,
    source_df: DataFrame,
    entity: Entity,
    dimensions: Sequence[str],
    schema: StructType,
    curated: DayTable,
    folder: str,
    batch_id: str,
) -> DataFrame:
    """Deduplicate and stage landed rows by day, publish days that reconcile with the source, and quarantine the rest.

    ``folder`` is specific to this load and holds ``staging``, ``manifest`` and ``quarantine`` (partitioned by failed
    check). A retry reuses them and overwrites the published rows of ``batch_id``. Returns the ``validate_days``
    manifest with each day's ``published_rows`` and ``quarantined_rows``, counted from the written output.
    """
    incompatible_columns = [
        column
        for column in compare_schemas(schema, landed_df.schema)
        if column.blocks_publish
    ]
    if incompatible_columns:
        raise SchemaMismatch(
            f"Landed rows do not fit the declared schema: {', '.join(map(str, incompatible_columns))}"
        )
    spark = landed_df.sparkSession
    day_col = utc_date(entity.date_column).alias("business_day")
    deduplicated_df = landed_df.select(*schema.names).distinct().select("*", day_col)
    staged_df = stored_once(deduplicated_df, f"{folder}/staging", ["business_day"])
    manifest = stored_once(
        validate_days(staged_df.drop("business_day"), source_df, entity, dimensions),
        f"{folder}/manifest",
    )

    validated_df = lookup(
        staged_df, manifest.select("business_day", "reason"), ["business_day"], "inner"
    )
    passed_df = validated_df.filter(F.col("reason").isNull()).select(
        *schema.names, F.lit(batch_id).alias(BATCH_ID_COLUMN)
    )
    failed_df = validated_df.filter(F.col("reason").isNotNull())
    in_batch = F.col(BATCH_ID_COLUMN) == batch_id
    publish = partial(
        curated.replace_rows,
        with_day_columns(passed_df, entity.date_column),
        in_batch,
        arranged=True,
    )
    _, quarantined_df = run_concurrently(
        spark,
        [publish, partial(stored_once, failed_df, f"{folder}/quarantine", ["reason"])],
    )
    published_counts_df = (
        curated.read()
        .filter(in_batch)
        .groupBy(day_col)
        .agg(F.count("*").alias("published_rows"))
    )
    quarantined_counts_df = quarantined_df.groupBy("business_day").agg(
        F.count("*").alias("quarantined_rows")
    )
    return (
        manifest.join(published_counts_df, "business_day", "left")
        .join(quarantined_counts_df, "business_day", "left")
        .fillna(0, ["published_rows", "quarantined_rows"])
    )


def publish_masked(
    df: DataFrame,
    masks: Mapping[str, tuple[str, Callable[[Column, str], Column]]],
    salt: str,
    path: str,
) -> DataFrame:
    """Write a table with the given columns tokenized, and return the stored result.

    ``masks`` maps a plaintext column to its output name and masking function. Neither plaintext nor salt is written.
    The salt does appear in the query plan; ``spark.sql.redaction.string.regex`` keeps it out of Spark's event log.
    """
    missing_columns = set(masks) - set(df.columns)
    if missing_columns:
        raise SchemaMismatch(
            f"Cannot mask {sorted(missing_columns)}: the table has {df.columns}"
        )
    masked_columns = {
        column: mask(F.col(column), salt).alias(name)
        for column, (name, mask) in masks.items()
    }
    return stored_once(
        df.select(*(masked_columns.get(column, column) for column in df.columns)), path
    )


def publish_corrections(
    changes_df: DataFrame,
    archive_df: DataFrame,
    entity: Entity,
    watermark: datetime,
    root: str,
    batch_id: str,
    control: ControlLog,
) -> DataFrame:
    """Write, log and return a separate batch of late changes to archived periods; see ``find_late_corrections``.

    Published files are not modified. The batch has no window, so it does not advance the watermark.
    """
    columns = [
        name
        for name in archive_df.columns
        if name not in (BATCH_ID_COLUMN, *DAY_COLUMNS)
    ]
    corrections_df = find_late_corrections(
        changes_df, archive_df, entity, columns, watermark
    ).withColumn(BATCH_ID_COLUMN, F.lit(batch_id))
    batch_df = stored_once(corrections_df, f"{root}/batch={batch_id}")
    if not control.latest_entry(batch_id):
        entry = {
            BATCH_ID_COLUMN: batch_id,
            "feed": entity.table,
            "curated_path": root,
            "archive_record_count": batch_df.count(),
        }
        control.record(build_status_entries(entry, STATUSES_THROUGH_PUBLISHED))
    return batch_df


def write_batch_manifests(manifests: DataFrame, path: str) -> bool:
    """Write one JSON manifest per batch, each in a partition directory named after the batch."""
    output_df = manifests.withColumn("batch", safe_partition_value(BATCH_ID_COLUMN))
    return write_once(
        output_df, path, ["batch"], file_format="json", **JSON_TIMESTAMP_OPTIONS
    )
