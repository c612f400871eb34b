"""Operators for the change data capture (CDC) records of a relational table.

A record has ``change_seq`` (its log sequence number; records that share one are duplicates), ``op`` (I, U or D),
``made_by``, ``committed_at``, ``landed_at`` and the row's after-image. Records are ordered by ``change_seq`` only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label
from frostline.functions.time import (
    SECONDS_PER_HOUR,
    floor_to,
    seconds_between,
    utc_date,
)
from frostline.operators.ordering import with_adjacent_rows
from frostline.operators.versions import (
    BATCH_ID_COLUMN,
    get_latest_records,
    get_latest_archived_records,
    pack_columns,
)
from frostline.plans.entity import Entity

SEQUENCE_COLUMN = "change_seq"

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def is_delete() -> Column:
    return F.expr("op = 'D'")


def is_purge() -> Column:
    """Match housekeeping deletes made by the purge job, which apply to replicas but are excluded from history."""
    return F.expr("op = 'D' AND made_by <=> 'purge'")


def filter_business_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(~is_purge())


def get_latest_changes(changes: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest change for each key, with its operation and the given columns."""
    return get_latest_records(
        changes.select(*dict.fromkeys([key, *columns, SEQUENCE_COLUMN, "op"])),
        [key],
        [SEQUENCE_COLUMN],
    )


def build_current_state(
    changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build the current table state from the latest change for each key, excluding deleted rows."""
    latest = get_latest_changes(changes, key, *columns, "committed_at")
    return latest.filter(~is_delete()).select(*columns, SEQUENCE_COLUMN, "committed_at")


def build_version_history(
    changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with each version's number, validity interval and the operation that ended it."""
    deduplicated = (
        filter_business_changes(changes)
        .select(SEQUENCE_COLUMN, "op", "committed_at", *columns)
        .distinct()
    )
    is_upsert = ~is_delete()
    ordered = with_adjacent_rows(
        deduplicated,
        [key],
        [SEQUENCE_COLUMN],
        carry=["op", "committed_at"],
        weight=is_upsert.cast("int"),
        key_sample=changes,
    )
    next_op = F.col("following.op")
    return ordered.filter(is_upsert).select(
        SEQUENCE_COLUMN,
        *columns,
        F.col("running").alias("version_no"),
        F.col("committed_at").alias("valid_from"),
        F.col("following.committed_at").alias("valid_to"),
        first_matching_label(
            {"delete": next_op == "D", "update": next_op.isNotNull()}
        ).alias("ended_by"),
    )


def find_replica_mismatches(
    changes: DataFrame, source: DataFrame, key: str
) -> DataFrame:
    """Find keys whose latest change does not match the live source, which indicates lost changes."""
    source_row = F.col("live")
    mismatch_conditions = {
        "not_deleted": is_delete() & source_row.isNotNull(),
        "not_in_source": ~is_delete() & source_row.isNull(),
        "stale": ~is_delete() & (source_row != F.struct(*source.columns)),
    }
    return (
        get_latest_changes(changes, key, *source.columns, "committed_at")
        .join(pack_columns(source, key, source.columns, "live"), key, "left")
        .select(
            key,
            SEQUENCE_COLUMN,
            "committed_at",
            first_matching_label(mismatch_conditions).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_late_corrections(
    changes: DataFrame,
    archive: DataFrame,
    entity: Entity,
    columns: Sequence[str],
    watermark: datetime,
) -> DataFrame:
    """Find the late-arriving inserts, updates and deletes needed to correct the archive up to its watermark."""
    archived_records = get_latest_archived_records(
        archive, entity.key, *columns
    ).select(
        entity.key,
        F.struct(*columns).alias("copy"),
        F.col(BATCH_ID_COLUMN).alias("replaces_batch_id"),
    )
    archived_row = F.col("copy")
    correction_conditions = {
        "delete": is_delete() & archived_row.isNotNull(),
        "update": ~is_delete() & (archived_row != F.struct(*columns)),
        "insert": ~is_delete()
        & archived_row.isNull()
        & (F.col(entity.date_column) <= watermark),
    }
    return (
        get_latest_changes(filter_business_changes(changes), entity.key, *columns)
        .join(archived_records, entity.key, "left")
        .select(
            *columns,
            SEQUENCE_COLUMN,
            first_matching_label(correction_conditions).alias("correction"),
            "replaces_batch_id",
        )
        .filter(F.col("correction").isNotNull())
    )


def compute_capture_lag(changes: DataFrame) -> DataFrame:
    """Return deduplicated changes with their operation, commit time and commit-to-landing ``lag`` in seconds."""
    lag = seconds_between("committed_at", "landed_at").alias("lag")
    return changes.select(
        SEQUENCE_COLUMN, "op", "made_by", "committed_at", lag
    ).distinct()


def compute_hourly_metrics(
    capture_lag: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute change counts by operation, maximum lag and late change counts per UTC commit hour."""
    return capture_lag.groupBy(
        floor_to("committed_at", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("op") == "I").alias("inserts"),
        F.count_if(F.col("op") == "U").alias("updates"),
        F.count_if(is_delete() & ~is_purge()).alias("business_deletes"),
        F.count_if(is_purge()).alias("purge_deletes"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_changes"),
    )


def merge_hourly_metrics(metrics: DataFrame) -> DataFrame:
    """Merge ``compute_hourly_metrics`` rows computed over disjoint sets of changes from the same hour."""
    aggregations = {
        name: F.max if name.startswith("max_") else F.sum
        for name in metrics.columns
        if name != "hour_start"
    }
    return metrics.groupBy("hour_start").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def compute_daily_lag(
    changes: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the change count, maximum lag and approximate lag percentiles per UTC commit day.

    All percentiles come from a single mergeable sketch.
    """
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        compute_capture_lag(changes)
        .groupBy(utc_date("committed_at").alias("commit_day"))
        .agg(
            F.count("*").alias("changes"),
            F.max("lag").alias("max_lag"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {
                f"p{percentile}_lag": F.col("quantiles")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
