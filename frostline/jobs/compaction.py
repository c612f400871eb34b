"""Small-file compaction for the archive's day partitions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from frostline.errors import VerificationFailed
from frostline.functions.time import DAY_COLUMNS
from frostline.operators.files import (
    SMALL_FILE_BYTES,
    TARGET_FILE_BYTES,
    target_file_count,
)
from frostline.operators.skew import lookup
from frostline.plans.windows import DayRange
from frostline.session import run_concurrently, durable, create_small_df
from frostline.sources.day_table import DayTable, day_partition_path

_NESTED_TYPES = (MapType, ArrayType, StructType, VariantType)


def _compute_checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and sum of row hashes, including partition columns."""
    values = (
        F.to_json(f.name) if isinstance(f.dataType, _NESTED_TYPES) else f.name
        for f in rows.schema
    )
    return rows.agg(
        F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))
    ).first()


def _one_task_per_file(
    rows: DataFrame, files_per_partition: Mapping[str, int]
) -> DataFrame:
    """Repartition each day's rows evenly across one task per output file.

    A day's files are assigned to consecutive tasks, with enough tasks that no two of those files share one.
    """
    spark = rows.sparkSession
    counts = files_per_partition.values()
    num_tasks = max(
        *counts, min(sum(counts), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    task_ranges = [
        {"_folder": partition_path, "_files": num_files, "_first": offset}
        for (partition_path, num_files), offset in zip(
            files_per_partition.items(), accumulate(counts, initial=0)
        )
    ]
    task_ranges = create_small_df(
        spark, task_ranges, "_folder string, _files bigint, _first bigint"
    )
    task_id = F.expr(f"int(pmod(_first + pmod(_number, _files), {num_tasks}))")
    indexed_df = rows.withColumns(
        {"_folder": day_partition_path(), "_number": F.col("_metadata.row_index")}
    )
    return (
        lookup(indexed_df, task_ranges, ["_folder"], "inner")
        .repartitionById(num_tasks, task_id)
        .select(*rows.columns)
    )


def compact(
    table: DayTable,
    days: DayRange | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each day partition that has multiple small files into as few files as the target size allows.

    Partitions are never merged, and none is replaced unless its new files contain exactly the original rows.
    Returns every partition with its ``files_before`` count.
    """
    table.recover()
    file_stats_df = durable(
        table.files(days)
        .groupBy(*DAY_COLUMNS)
        .agg(
            F.count("*").alias("files_before"),
            F.count_if(F.col("length") < small_file_bytes).alias("small_files"),
            target_file_count(F.sum("length"), target_bytes).alias("files"),
        )
    )
    candidates_df = file_stats_df.filter("small_files > 1 AND files_before > files")
    files_per_partition = dict(
        sorted(candidates_df.select(day_partition_path(), "files").collect())
    )
    if files_per_partition:
        original_df = table.read(list(files_per_partition))

        def verify_checksum(staged_df: DataFrame) -> None:
            before, after = run_concurrently(
                table.spark,
                [
                    partial(_compute_checksum, original_df),
                    partial(_compute_checksum, staged_df),
                ],
            )
            if before != after:
                raise VerificationFailed(
                    f"Compacting {table.path} would have changed rows; it was left as it was"
                )

        table.rewrite(
            list(files_per_partition),
            _one_task_per_file(original_df, files_per_partition),
            check=verify_checksum,
            arranged=True,
        )
    return file_stats_df.select(*DAY_COLUMNS, "files_before")
