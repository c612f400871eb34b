"""Row numbering and lag/lead operations that avoid sorting a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.time import integer_divide
from frostline.operators.skew import find_hot_keys, lookup
from frostline.session import durable

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a zero-based global row index ordered by the given columns.

    Each task numbers one range partition. Only the partition row counts are collected, to compute the offsets.
    """
    indexed = durable(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets, cumulative_rows = [], 0
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{cumulative_rows - (index << _ROW_INDEX_BITS)}L")
        cumulative_rows += partition_sizes.get(index, 0)
    return indexed.withColumn(
        "position",
        F.col("position") + F.get(F.expr(f"array({', '.join(offsets)})"), partition_id),
    )


def with_batch_numbers(
    df: DataFrame, order_by: Sequence[str], size: int, within: str | None = None
) -> DataFrame:
    """Assign ordered rows to consecutive batches of ``size`` rows.

    ``batch_no`` starts at 1 and restarts for each value of ``within``. ``batch_start`` is the global position of the
    batch's first row and uniquely identifies the batch.
    """
    if size < 1:
        raise ValueError(f"A batch must hold at least one row, not {size}")
    if within is None:
        indexed = with_position(df, order_by).withColumn("_start", F.lit(0))
    else:
        indexed = with_position(df, [within, *order_by])
        indexed = lookup(
            indexed,
            indexed.groupBy(within).agg(F.min("position").alias("_start")),
            [within],
            "inner",
        )
    batch_index = integer_divide(F.col("position") - F.col("_start"), size)
    return indexed.withColumns(
        {
            "batch_no": batch_index + 1,
            "batch_start": F.col("_start") + batch_index * size,
        }
    ).drop("position", "_start")


def get_keyset_page(
    df: DataFrame, key: str, after: object | None, size: int
) -> DataFrame:
    """Return the next ``size`` rows past the ``after`` cursor, numbered from 1. Each task keeps only its top N."""
    remaining = df if after is None else df.filter(F.col(key) > after)
    return (
        remaining.orderBy(key)
        .limit(size)
        .withColumn("page_position", F.row_number().over(Window.orderBy(key)))
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    carry: Sequence[str] = (),
    weight: Column | None = None,
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Add lag, lead and running total columns per key. ``order_by`` must have no ties within a key.

    ``previous`` and ``following`` are structs of the adjacent rows' ``carry`` columns (null if there is no such row).
    ``running`` is the cumulative sum of ``weight``, including the current row.

    Non-skewed keys use a single window. Hot keys are range-partitioned, windowed per partition, then corrected across
    partition boundaries. ``key_sample`` is a cheaper DataFrame with the same keys, used for hot key detection.
    """
    payload = F.struct(*(carry or order_by))
    weight = F.lit(1) if weight is None else weight

    def with_window_columns(
        input_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return input_df.withColumns(
            {
                "previous": F.lag(payload).over(window),
                "following": F.lead(payload).over(window),
                "running": F.sum(weight).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )

    is_hot = find_hot_keys(df if key_sample is None else key_sample, keys)
    if is_hot is None:
        return with_window_columns(df, keys)

    hot_rows = durable(
        df.filter(is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumns({"_key": F.struct(*keys), "_range": F.spark_partition_id()})
    )
    boundary_window = Window.partitionBy("_key").orderBy("_range")
    # Ranges are contiguous, so the row count is at most the number of hot keys plus the number of shuffle partitions.
    boundaries = (
        hot_rows.groupBy("_key", "_range")
        .agg(
            F.min_by(payload, F.struct(*order_by)).alias("head"),
            F.max_by(payload, F.struct(*order_by)).alias("tail"),
            F.sum(weight).alias("weight"),
        )
        .select(
            "_key",
            "_range",
            F.lag("tail").over(boundary_window).alias("_before"),
            F.lead("head").over(boundary_window).alias("_after"),
            (F.sum("weight").over(boundary_window) - F.col("weight")).alias(
                "_weight_before"
            ),
        )
    )
    hot_result = (
        with_window_columns(hot_rows, ["_key", "_range"])
        .join(F.broadcast(boundaries), ["_key", "_range"])
        .withColumns(
            {
                "previous": F.coalesce("previous", "_before"),
                "following": F.coalesce("following", "_after"),
                "running": F.col("running") + F.col("_weight_before"),
            }
        )
        .select(*df.columns, "previous", "following", "running")
    )
    return with_window_columns(df.filter(~is_hot), keys).unionByName(hot_result)
