"""Resumable, manifest-driven deletes. A manifest has one row per key, with its ``batch_start`` and ``outcome``."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import sum_or_zero
from frostline.functions.time import integer_divide
from frostline.operators.children import total_child_count
from frostline.plans.entity import Entity
from frostline.sources.relational import Source
from frostline.sources.storage import StateLog

log = logging.getLogger(__name__)


class PurgeStep(NamedTuple):
    """A range of consecutive manifest batches: the first and last ``batch_start`` and the total key count."""

    first: int
    last: int
    keys: int

    def of(self, manifest: DataFrame) -> DataFrame:
        return manifest.filter(f"batch_start BETWEEN {self.first} AND {self.last}")


@dataclass(frozen=True)
class PurgeBatchConfig:
    """Batching settings for a purge.

    ``batch_size`` keys are deleted per transaction or commit, so an interruption never leaves a partial batch and a
    rerun resumes with the rest. Each step sends ``batches_per_step`` batches (all, if None) to the source: a database
    source stages the step's keys in one table, and a file-based source rewrites its files once per step.
    """

    batch_size: int = 500
    batches_per_step: int | None = None

    def steps(
        self, manifest: DataFrame, last_completed: int | None
    ) -> Iterator[PurgeStep]:
        """Return the pending steps in order."""
        pending_df = (
            manifest
            if last_completed is None
            else manifest.filter(f"batch_start > {last_completed}")
        )
        agg_exprs = (
            F.min("batch_start").alias("first"),
            F.max("batch_start"),
            F.count("*").alias("keys"),
        )
        if self.batches_per_step is None:
            return starmap(
                PurgeStep, pending_df.agg(*agg_exprs).filter("keys > 0").collect()
            )
        step = integer_divide(
            F.col("batch_start"), self.batch_size * self.batches_per_step
        ).alias("step")
        return starmap(
            PurgeStep,
            pending_df.groupBy(step)
            .agg(*agg_exprs)
            .drop("step")
            .orderBy("first")
            .toLocalIterator(),
        )


def apply_manifest(
    source: Source,
    entity: Entity,
    manifest: DataFrame,
    folder: str,
    pace: PurgeBatchConfig,
) -> DataFrame:
    """Delete the rows whose ``outcome`` is 'deleted', resuming after the last step checkpointed in ``folder``.

    Returns the manifest, with the outcome set to 'conflict' for rows that changed before they could be deleted.
    """
    progress = StateLog(source.spark, f"{folder}/_progress")
    to_delete_df = manifest.filter("outcome = 'deleted'").drop("outcome", "batch_no")
    for step in pace.steps(to_delete_df, progress.latest.get("done_through")):
        deleted_count = source.delete(entity, step.of(to_delete_df))
        unaccounted_count = (
            progress.latest.get("unaccounted", 0) + step.keys - deleted_count
        )
        progress.append(
            {
                "done_through": step.last,
                "deleted": deleted_count,
                "unaccounted": unaccounted_count,
            }
        )
        log.info("Deleted %d of %d rows of %s", deleted_count, step.keys, entity.table)
    if not progress.latest.get("unaccounted"):
        return manifest
    remaining_df = source.table(entity.table).selectExpr(entity.key, "true AS _remains")
    outcome = F.expr("if(outcome = 'deleted' AND _remains, 'conflict', outcome)")
    return (
        manifest.join(remaining_df, entity.key, "left")
        .withColumn("outcome", outcome)
        .drop("_remains")
    )


def deleted_child_rows(entity: Entity) -> Column:
    return (
        F.when(F.col("outcome") == "deleted", total_child_count(entity))
        .otherwise(0)
        .alias("deleted_child_rows")
    )


@dataclass(frozen=True)
class PurgeResult:
    """Result of a purge. ``rows`` holds each key's ``batch_no`` and ``outcome`` (the planned outcome in a dry run)."""

    entity: Entity
    ok: bool
    rows: DataFrame

    def summary(self) -> DataFrame:
        """Return a single row with counts of deleted rows, child rows and batches, and of skipped rows."""
        outcome = F.col("outcome")
        return self.rows.agg(
            F.lit(self.ok).alias("ok"),
            F.count_if(outcome == "deleted").alias("deleted_rows"),
            sum_or_zero(deleted_child_rows(self.entity)).alias("deleted_child_rows"),
            F.count_if(~outcome.isin("deleted", "refused")).alias("skipped_rows"),
            F.count_distinct(F.when(outcome == "deleted", F.col("batch_start"))).alias(
                "batches"
            ),
        )
