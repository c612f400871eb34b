"""Consumer-facing views: published rows, combined source and archive data, summaries and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE, total_amount
from frostline.functions.time import utc_month
from frostline.operators.skew import join_skewed, lookup
from frostline.operators.versions import (
    BATCH_ID_COLUMN,
    get_latest_records,
    get_latest_archived_records,
)
from frostline.plans.batches import VISIBLE_STATUSES, get_batches_by_status
from frostline.plans.entity import Entity

# Number of rows in a saved preview.
PREVIEW_ROWS = 20


def summarize_by_status(
    df: DataFrame, status_column: str = "status", amount_column: str = "amount"
) -> DataFrame:
    """Return the order count and exact total amount per status, sorted by descending count."""
    return (
        df.groupBy(status_column)
        .agg(
            F.count("*").alias("total_orders"),
            F.sum(amount_column).cast(TOTAL_TYPE).alias("total_amount"),
        )
        .orderBy(F.desc("total_orders"), status_column)
    )


def preview(
    df: DataFrame, order_by: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by ``order_by`` to keep the preview deterministic."""
    return df.orderBy(*order_by).limit(num_rows)


def published_rows(archive_df: DataFrame, log_df: DataFrame, key: str) -> DataFrame:
    """Return the latest published record for each key, ignoring failed, incomplete and unlogged batches."""
    published_df = lookup(
        archive_df,
        get_batches_by_status(log_df, VISIBLE_STATUSES),
        [BATCH_ID_COLUMN],
        "left_semi",
    )
    return get_latest_archived_records(published_df, key).select(*archive_df.columns)


def merge_source_and_archive(
    source_df: DataFrame, archive_df: DataFrame, key: str
) -> DataFrame:
    """Return each key's source row, falling back to its latest archived record. Source rows have a null batch id.

    Only the source's key column is shuffled, and only keys missing from the source are deduplicated.
    """
    purged_df = join_skewed(
        archive_df.select(*source_df.columns, BATCH_ID_COLUMN),
        source_df.select(key),
        [key],
        "left_anti",
    )
    return source_df.unionByName(
        get_latest_archived_records(purged_df, key), allowMissingColumns=True
    )


def union_hot_and_cold(
    source_df: DataFrame, archive_df: DataFrame, entity: Entity, cutoff: datetime
) -> DataFrame:
    """Union hot source rows with cold archive rows and add a ``tier`` column.

    Source rows at or before the cutoff are excluded, so purging them does not change the result.
    """
    business_time = F.col(entity.date_column)
    hot_df = source_df.filter(business_time.isNull() | (business_time > cutoff))
    is_hot = F.col(BATCH_ID_COLUMN).isNull()
    return (
        merge_source_and_archive(hot_df, archive_df, entity.key)
        .filter(is_hot | (business_time <= cutoff))
        .select(
            *source_df.columns,
            F.when(is_hot, "hot").otherwise("cold").alias("tier"),
            BATCH_ID_COLUMN,
        )
    )


def aggregate_by_owner_group(
    facts_df: DataFrame,
    owners_df: DataFrame,
    owner_key: str,
    group_column: str,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum ``measures`` and count rows and distinct owners by ``dimensions`` and the owner's ``group_column``.

    Facts are pre-aggregated per owner, which avoids join skew from high-volume owners and a second pass to count
    distinct owners. Owners missing from ``owners_df`` are assigned to the 'unknown' group.
    """
    per_owner_df = facts_df.groupBy(*dimensions, owner_key).agg(
        F.count("*").alias("rows"),
        *(F.sum(expr).alias(name) for name, expr in measures.items()),
    )
    return (
        per_owner_df.join(owners_df.select(owner_key, group_column), owner_key, "left")
        .fillna("unknown", [group_column])
        .groupBy(*dimensions, group_column)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("owners"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def summarize_finished_by_month(
    sources: Mapping[str, DataFrame], statuses: Sequence[str]
) -> DataFrame:
    """Return monthly counts and totals of finished orders per source type, without deduplicating across sources.

    Each source must have ``status``, ``currency``, ``amount`` and ``closed_at`` columns.
    """
    projected_dfs = [
        df.select(
            F.lit(source_type).alias("source_type"),
            "status",
            "currency",
            "amount",
            "closed_at",
        )
        for source_type, df in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, projected_dfs)
        .filter(F.col("status").isin(*statuses) & F.col("closed_at").isNotNull())
        .fillna("unknown", ["currency"])
        .groupBy(
            "source_type",
            utc_month("closed_at").alias("month_start"),
            "status",
            "currency",
        )
        .agg(
            F.count("*").alias("order_count"),
            total_amount("amount").alias("total_amount"),
            F.count_if(F.col("amount").isNull()).alias("unpriced_orders"),
        )
    )


@dataclass(frozen=True)
class SourceMetadata:
    """Lineage metadata for archived rows. ``updated_column`` is None if the source has no update timestamp."""

    system: str
    kind: str
    entity: str
    operation: str = "snapshot"
    updated_column: str | None = None


def with_archive_metadata(
    archive_df: DataFrame, log_df: DataFrame, entity: Entity, metadata: SourceMetadata
) -> DataFrame:
    """Add the metadata columns common to all feeds.

    Only the latest ingestion of each batch is joined, so retries do not duplicate rows.
    """
    ingested_df = log_df.filter(F.col("status") == "INGESTED").select(
        BATCH_ID_COLUMN, "log_id", "schema_version", "logged_at"
    )
    updated_at = (
        F.col(metadata.updated_column) if metadata.updated_column else F.lit(None)
    )
    return lookup(
        archive_df,
        get_latest_records(ingested_df, [BATCH_ID_COLUMN], ["log_id"]).drop("log_id"),
        [BATCH_ID_COLUMN],
    ).select(
        *(name for name in archive_df.columns if name != BATCH_ID_COLUMN),
        F.lit(metadata.system).alias("source_system"),
        F.lit(metadata.kind).alias("source_type"),
        F.lit(metadata.entity).alias("source_entity"),
        F.col(entity.key).cast("string").alias("source_key"),
        F.col(entity.date_column).alias("event_time_utc"),
        updated_at.cast("timestamp").alias("source_updated_at_utc"),
        F.lit(metadata.operation).alias("operation"),
        BATCH_ID_COLUMN,
        "schema_version",
        F.col("logged_at").alias("ingested_at_utc"),
    )
