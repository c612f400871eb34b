"""Data quality checks that a batch must pass before it is published, combined into a single report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import union_by_name, sum_or_zero
from frostline.functions.time import utc_date
from frostline.operators.children import union_source_and_archive
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.entity import Entity

CHECKS = ("count", "duplicate_keys", "bounds", "totals", "schema", "files")

_BOUNDS = (("min", "time"), ("max", "time"), ("min", "key"), ("max", "key"))


def _summarize_side(predicate: str) -> Column:
    bounds = ", ".join(
        f"{bound}({name}) FILTER (WHERE {predicate}) AS {bound}_{name}"
        for bound, name in _BOUNDS
    )
    return F.expr(
        f"(count_if({predicate}) AS rows, coalesce(sum(amount) FILTER (WHERE {predicate}), 0) AS amount, {bounds})"
    )


@dataclass(frozen=True)
class BatchValidator:
    """Validate staged batches against their source.

    ``keys`` identify a row and ``date_column`` holds its business time. Control totals sum ``amount_column``, grouped
    by business day and ``dimensions``.
    """

    keys: Sequence[str]
    date_column: str
    amount_column: str | None = None
    dimensions: Sequence[str] = ()

    @classmethod
    def of(cls, entity: Entity, dimensions: Sequence[str] = ()) -> BatchValidator:
        return cls([entity.key], entity.date_column, entity.checksum_column, dimensions)

    def _compare(self, staged: DataFrame, source: DataFrame) -> DataFrame:
        """Compute the count, bounds and totals checks from a single aggregation of the staged and source rows."""
        columns = [
            BATCH_ID_COLUMN,
            F.col(self.date_column).alias("time"),
            F.struct(*self.keys).alias("key"),
            (F.col(self.amount_column) if self.amount_column else F.lit(0)).alias(
                "amount"
            ),
            F.struct(
                *self.dimensions, utc_date(self.date_column).alias("business_day")
            ).alias("cell"),
        ]
        aggregations = _summarize_side("NOT in_source").alias(
            "staged"
        ), _summarize_side("in_source").alias("source")
        group_stats = (
            union_source_and_archive(source, staged, columns)
            .groupBy(BATCH_ID_COLUMN, "cell")
            .agg(*aggregations)
        )
        bound_matches = (
            f"bigint({bound}(staged.{bound}_{name}) <=> {bound}(source.{bound}_{name}))"
            for bound, name in _BOUNDS
        )
        return group_stats.groupBy(BATCH_ID_COLUMN).agg(
            F.expr("abs(sum(staged.rows - source.rows)) AS count"),
            F.expr(f"{len(_BOUNDS)} - {' - '.join(bound_matches)} AS bounds"),
            F.expr(
                "count_if(staged.rows != source.rows OR staged.amount != source.amount) AS totals"
            ),
        )

    def _duplicates(self, staged: DataFrame, published: DataFrame | None) -> DataFrame:
        key_counts = staged.groupBy(BATCH_ID_COLUMN, *self.keys).count()
        is_duplicate = F.col("count") > 1
        if published is not None:
            first_batches = published.groupBy(*self.keys).agg(
                F.min(BATCH_ID_COLUMN).alias("first_batch")
            )
            key_counts = key_counts.join(first_batches, list(self.keys), "left")
            is_duplicate |= F.col("first_batch") < F.col(BATCH_ID_COLUMN)
        return key_counts.groupBy(BATCH_ID_COLUMN).agg(
            F.count_if(is_duplicate).alias("duplicate_keys")
        )

    def report(
        self,
        staged: DataFrame,
        source: DataFrame,
        storage_checks: DataFrame,
        published: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per batch and ``check_name``, with its ``mismatches`` and the batch's overall ``state``.

        Rows in ``staged`` and ``source`` must include their batch id. ``storage_checks`` has one row per batch,
        including empty batches, with mismatch counts in ``schema`` and ``files``. The other checks report:

        - count: the absolute difference in row counts;
        - duplicate_keys: the number of keys duplicated in the batch or found in ``published`` with a lower batch id;
        - bounds: how many of the minimum and maximum time and key values differ;
        - totals: the number of business day and dimension groups that differ in row count or amount.
        """
        check_results = union_by_name(
            [
                storage_checks,
                self._compare(staged, source),
                self._duplicates(staged, published),
            ]
        )
        return (
            check_results.groupBy(BATCH_ID_COLUMN)
            .agg(*(sum_or_zero(name).alias(name) for name in CHECKS))
            .withColumn(
                "state",
                F.when(F.greatest(*CHECKS) == 0, "PUBLISHED").otherwise(
                    "VALIDATION_FAILED"
                ),
            )
            .unpivot(
                [BATCH_ID_COLUMN, "state"], list(CHECKS), "check_name", "mismatches"
            )
            .select(BATCH_ID_COLUMN, "check_name", "mismatches", "state")
        )
