"""Row-level reconciliation between the source, landing zone and archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import (
    TOTAL_TYPE,
    all_matching_labels,
    first_matching_label,
    union_by_name,
    sum_or_zero,
)
from frostline.functions.time import utc_date
from frostline.operators.children import (
    union_source_and_archive,
    reconcile_child_rows,
    count_copies_by_side,
)
from frostline.operators.skew import join_skewed, lookup, copartition_tables
from frostline.operators.versions import (
    BATCH_ID_COLUMN,
    get_latest_archived_records,
    pack_columns,
)
from frostline.plans.batches import PURGE_STARTED_STATUSES, get_batch_states
from frostline.plans.entity import Child, Entity


def duplicate_keys(archive: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with batch and version counts, classified as within a batch, across batches or both.

    A batch contains only one version of a key, even if the row is duplicated. Duplicates are detected from the key
    column alone, and only those keys' rows are compared.
    """
    duplicate_keys = archive.groupBy(key).count().filter("count > 1").select(key)
    copy_counts = (
        join_skewed(archive, duplicate_keys, [key], "left_semi")
        .groupBy(*columns, BATCH_ID_COLUMN)
        .count()
    )
    key_stats = copy_counts.groupBy(key).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("batches"),
        F.count_distinct(F.struct(*columns)).alias("versions"),
        F.min(BATCH_ID_COLUMN).alias("first_batch_id"),
        F.max(BATCH_ID_COLUMN).alias("last_batch_id"),
    )
    kind_conditions = {
        "within_batch": F.expr("batches = 1"),
        "across_batches": F.expr("batches = row_count"),
    }
    return key_stats.withColumn("kind", first_matching_label(kind_conditions, "both"))


def find_content_drift(
    source: DataFrame, archive: DataFrame, entity: Entity
) -> DataFrame:
    """Find source rows that differ from their latest archived record and list the changed columns."""
    value_columns = [name for name in source.columns if name != entity.key]
    latest_archived = get_latest_archived_records(archive, entity.key, *value_columns)
    joined = pack_columns(source, entity.key, value_columns, "live").join(
        latest_archived.select(
            entity.key, BATCH_ID_COLUMN, F.struct(*value_columns).alias("copy")
        ),
        entity.key,
    )
    source_row = F.col("live")
    archived_row = F.col("copy")
    changed_columns = all_matching_labels(
        {
            name: ~source_row[name].eqNullSafe(archived_row[name])
            for name in value_columns
        }
    )
    return joined.filter(source_row != archived_row).select(
        entity.key,
        BATCH_ID_COLUMN,
        F.array_join(changed_columns, ",").alias("changed_columns"),
        (source_row[entity.checksum_column] - archived_row[entity.checksum_column])
        .cast(TOTAL_TYPE)
        .alias("amount_diff"),
    )


def find_child_gaps(
    source_lines: DataFrame,
    archive: DataFrame,
    archive_lines: DataFrame,
    entity: Entity,
    child: Child,
) -> DataFrame:
    """Find archived parents with unarchived child rows that a purge would lose, and orphaned archived child rows.

    Large tables are co-partitioned by parent key in one shuffle. Rows of hot parents are distributed by child key.
    """
    parent_key = child.foreign_key
    line_keys = [child.foreign_key, child.key]
    key_schema = (
        union_source_and_archive(source_lines, archive_lines, line_keys)
        .select(*line_keys)
        .schema
    )
    archived_parents = archive.select(
        F.col(entity.key).try_cast(key_schema[parent_key].dataType).alias(parent_key)
    )
    typed_keys = [F.col(name).cast(key_schema[name].dataType) for name in line_keys]
    table_groups = copartition_tables(
        [
            source_lines.select(typed_keys),
            archive_lines.select(typed_keys),
            archived_parents,
        ],
        parent_key,
    )
    reconciled = union_by_name(
        reconcile_child_rows(source_df, archive_df, child, line_keys, parent_df)
        for source_df, archive_df, parent_df in table_groups
    )
    problem_conditions = {
        "lines_missing": F.col("has_parent") & (F.col("missing_lines") > 0),
        "orphan_lines": ~F.col("has_parent") & (F.col("archive_lines") > 0),
    }
    count_columns = "source_lines", "archive_lines", "missing_lines"
    return reconciled.select(
        parent_key,
        first_matching_label(problem_conditions).alias("problem"),
        *count_columns,
    ).filter(F.col("problem").isNotNull())


def reconcile_landing(
    landing: DataFrame, archive: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the landing zone and the archive."""
    copy_counts = count_copies_by_side(landing, archive, columns).toDF(
        *columns, "landed_copies", "archived_copies"
    )
    finding_conditions = {
        "not_published": F.col("archived_copies") == 0,
        "not_landed": F.col("landed_copies") == 0,
    }
    return copy_counts.filter(
        F.col("landed_copies") != F.col("archived_copies")
    ).withColumn("finding", first_matching_label(finding_conditions, "copies_differ"))


def check_droppable_days(
    source: DataFrame,
    archive: DataFrame,
    children: dict[Child, tuple[DataFrame, DataFrame]],
    entity: Entity,
) -> DataFrame:
    """Count each source day's parent and child rows with an exact archive match. A day is droppable if all match.

    ``children`` maps each child table to its source and archive DataFrames.
    """
    checks = count_copies_by_side(source, archive, source.columns).filter(
        F.col("source_copies") > 0
    )
    checks = checks.select(
        entity.key, entity.date_column, (F.col("archive_copies") > 0).alias("proven")
    )
    child_checks = [
        reconcile_child_rows(
            source_lines, archive_lines, child, source_lines.columns
        ).select(
            F.col(child.foreign_key).alias(entity.key), "source_lines", "missing_lines"
        )
        for child, (source_lines, archive_lines) in children.items()
    ]
    for child_check in child_checks:
        checks = checks.unionByName(child_check, allowMissingColumns=True)
    per_key = checks.groupBy(entity.key).agg(
        F.max(entity.date_column).alias("business_time"),
        F.max("proven").alias("proven"),
        *(
            (F.sum(name) if child_checks else F.lit(0)).alias(name)
            for name in ("source_lines", "missing_lines")
        ),
    )
    return (
        per_key.filter(F.col("proven").isNotNull())
        .groupBy(utc_date("business_time").alias("business_day"))
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if("proven").alias("proven_rows"),
            sum_or_zero("source_lines").alias("source_lines"),
            (sum_or_zero("source_lines") - sum_or_zero("missing_lines")).alias(
                "proven_lines"
            ),
            (F.bool_and("proven") & (sum_or_zero("missing_lines") == 0)).alias(
                "droppable"
            ),
        )
    )


def reconcile_purges(
    archive: DataFrame, source: DataFrame, batch_log: DataFrame, key: str
) -> DataFrame:
    """For each batch whose purge has started, count deleted, conflicting and pending keys and find the resume key."""
    started_batches = get_batch_states(batch_log).filter(
        F.col("status").isin(*PURGE_STARTED_STATUSES)
    )
    statuses = started_batches.select(
        BATCH_ID_COLUMN, F.col("status").alias("_batch_status")
    )
    manifest = lookup(
        archive.select(BATCH_ID_COLUMN, *source.columns),
        statuses,
        [BATCH_ID_COLUMN],
        "inner",
    ).distinct()
    is_unchanged = F.col("live") == F.struct(*source.columns)
    return (
        manifest.join(pack_columns(source, key, source.columns, "live"), key, "left")
        .groupBy(BATCH_ID_COLUMN, F.col("_batch_status").alias("status"))
        .agg(
            F.count("*").alias("manifest_keys"),
            F.count_if(F.col("live").isNull()).alias("deleted"),
            F.count_if(~is_unchanged).alias("conflicts"),
            F.count_if(is_unchanged).alias("still_present"),
            F.min(F.when(is_unchanged, F.col(key))).alias(f"resume_{key}"),
        )
    )
