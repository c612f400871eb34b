"""Delete rows from the archive: retention expiry and rollback of failed batches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import union_by_name, sum_or_zero
from frostline.functions.time import DAY_COLUMNS
from frostline.operators.skew import fits_broadcast, join_skewed, lookup
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_records
from frostline.plans.batches import (
    FAILURE_STATUSES,
    get_batches_by_status,
    get_held_batches,
)
from frostline.plans.entity import Entity
from frostline.plans.windows import DayRange, expiry_cutoff
from frostline.session import run_concurrently, durable
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DayTable, list_day_partitions
from frostline.sources.storage import write_once


@dataclass(frozen=True)
class _Removal:
    """A pending deletion of the rows matching ``keys``. ``located`` holds their counts by batch and day."""

    table: DayTable
    keys: DataFrame
    located: DataFrame

    @classmethod
    def find(
        cls, table: DayTable, keys: DataFrame, days: DayRange | None = None
    ) -> _Removal:
        table.recover()
        matched_df = lookup(
            table.read(days).select(*keys.columns, *DAY_COLUMNS),
            keys,
            keys.columns,
            "left_semi",
        )
        return cls(
            table,
            keys,
            durable(
                matched_df.groupBy(BATCH_ID_COLUMN, *DAY_COLUMNS).agg(
                    F.count("*").alias("rows")
                )
            ),
        )

    def counted_as(self, name: str) -> DataFrame:
        return self.located.select(BATCH_ID_COLUMN, F.col("rows").alias(name))

    def only(self, batches: DataFrame) -> _Removal:
        keys, partition_counts = (
            df.join(batches, BATCH_ID_COLUMN, "left_semi")
            for df in (self.keys, self.located)
        )
        return _Removal(self.table, keys, partition_counts)

    def apply(self) -> None:
        """Rewrite the affected day partitions without the matching rows, leaving other partitions untouched."""
        partitions = list_day_partitions(self.located)
        if not partitions:
            return
        df = self.table.read(partitions)
        join_keys = self.keys.columns
        if fits_broadcast(self.keys):
            # A broadcast join avoids a shuffle, so the rows keep their stored partitioning.
            self.table.rewrite(
                partitions,
                df.join(F.broadcast(self.keys), join_keys, "left_anti"),
                arranged=True,
            )
        else:
            self.table.rewrite(
                partitions,
                join_skewed(df, self.keys, join_keys, "left_anti", keep_salt=True),
            )


def _sum_by_batch(dfs: Sequence[DataFrame], *count_columns: str) -> DataFrame:
    combined_df = union_by_name(dfs)
    totals = {
        name: sum_or_zero(name) if name in combined_df.columns else F.expr("0L")
        for name in count_columns
    }
    return combined_df.groupBy(BATCH_ID_COLUMN).agg(
        *(total.alias(name) for name, total in totals.items())
    )


def expire(
    archive: Archive,
    entity: Entity,
    log_rows: DataFrame,
    retention_years: int | None,
    run_time: datetime | str,
    audit: str,
) -> DataFrame:
    """Delete rows past the retention period, with their children, unless their batch is under legal hold.

    Without a retention period, rows are kept forever. Pending deletions are first written to ``audit`` by table, batch
    and day. Children are deleted before their parents, so a retry after an interruption still finds the remaining
    rows. Returns row counts per batch.
    """
    spark = archive.spark
    parent_table = archive.table(entity.table)
    cutoff = expiry_cutoff(run_time, retention_years)
    is_overdue = F.col(entity.date_column) < cutoff
    overdue_days = DayRange(last=cutoff.date())
    parent_table.recover()
    overdue_keys = (
        parent_table.read(overdue_days)
        .filter(is_overdue)
        .select(entity.key, BATCH_ID_COLUMN)
    )
    expired_keys = durable(
        lookup(
            overdue_keys, get_held_batches(log_rows), [BATCH_ID_COLUMN], "left_anti"
        ).distinct()
    )
    totals = (
        parent_table.read()
        .groupBy(BATCH_ID_COLUMN)
        .agg(F.count("*").alias("total"), F.count_if(is_overdue).alias("overdue"))
    )
    scan_tasks = [
        partial(
            _Removal.find,
            archive.table(table),
            expired_keys.withColumnRenamed(entity.key, column),
            overdue_days,
        )
        for table, column in entity.parent_keys.items()
    ]
    totals, *removals = run_concurrently(spark, [partial(durable, totals), *scan_tasks])

    audit_df = union_by_name(
        removal.located.withColumn("table_path", F.lit(removal.table.path))
        for removal in removals
    )
    write_once(
        audit_df.withColumn("limit", F.lit(cutoff)), f"{audit}/run={uuid.uuid4().hex}"
    )
    parent_removal, *child_removals = removals
    run_concurrently(spark, [removal.apply for removal in child_removals])
    parent_removal.apply()

    counts = [
        totals,
        parent_removal.counted_as("expired"),
        *(removal.counted_as("lines") for removal in child_removals),
    ]
    return _sum_by_batch(counts, "total", "overdue", "expired", "lines").selectExpr(
        BATCH_ID_COLUMN,
        "total AS rows_before",
        "expired AS expired_rows",
        "overdue - expired AS held_rows",
        "total - expired AS rows_after",
        "lines AS expired_lines",
    )


def _count_at_risk_keys(
    archived_df: DataFrame, source_df: DataFrame, failed_batches: DataFrame, key: str
) -> DataFrame:
    """Count, per failed batch, the keys found only in failed batches and how many of those the source also lacks."""
    failed_keys = durable(
        lookup(archived_df, failed_batches, [BATCH_ID_COLUMN], "left_semi").distinct()
    )
    non_failed_keys = lookup(
        archived_df, failed_batches, [BATCH_ID_COLUMN], "left_anti"
    )
    available_keys = non_failed_keys.selectExpr(key, "true AS covered").union(
        source_df.selectExpr(key, "false AS covered")
    )
    recoverable_keys = lookup(
        available_keys, failed_keys.select(key).distinct(), [key], "left_semi"
    )
    return (
        failed_keys.join(
            recoverable_keys.groupBy(key).agg(F.bool_or("covered").alias("covered")),
            key,
            "left",
        )
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            F.expr("count_if(covered IS NOT TRUE) AS uncovered_keys"),
            F.expr("count_if(covered IS NULL) AS sole_copy_keys"),
        )
    )


def roll_back_failed(
    archive: Archive, entity: Entity, source_df: DataFrame, control: ControlLog
) -> DataFrame:
    """Delete the rows of failed batches from the archive, log the rollback, and return a report per batch.

    ``uncovered_keys`` counts keys archived only in failed batches, which must be re-archived. ``sole_copy_keys`` counts
    those also missing from the source. A batch with any sole copies is kept, because deleting it would lose data.
    """
    spark, log_rows = archive.spark, control.read()
    failed_batches = durable(get_batches_by_status(log_rows, FAILURE_STATUSES))
    removals = run_concurrently(
        spark,
        [
            partial(_Removal.find, archive.table(table), failed_batches)
            for table in entity.tables
        ],
    )
    parent_removal, *child_removals = removals
    counts = [
        _count_at_risk_keys(
            parent_removal.table.read().select(entity.key, BATCH_ID_COLUMN),
            source_df,
            failed_batches,
            entity.key,
        ),
        parent_removal.counted_as("parent_rows"),
        *(removal.counted_as("line_rows") for removal in child_removals),
    ]
    report_df = _sum_by_batch(
        counts, "parent_rows", "line_rows", "uncovered_keys", "sole_copy_keys"
    )
    report_df = durable(
        report_df.withColumn(
            "action", F.expr("if(sole_copy_keys > 0, 'kept', 'removed')")
        )
    )

    rollback_batches = report_df.filter("action = 'removed'").select(BATCH_ID_COLUMN)
    run_concurrently(
        spark, [removal.only(rollback_batches).apply for removal in removals]
    )
    entries = get_latest_records(
        log_rows.join(rollback_batches, BATCH_ID_COLUMN, "left_semi"),
        [BATCH_ID_COLUMN],
        ["log_id"],
    )
    control.record_rows(
        entries.withColumns(
            {"archive_record_count": F.lit(0), "error_text": F.lit("rolled back")}
        )
    )
    return report_df
