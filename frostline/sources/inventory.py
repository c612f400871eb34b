"""File-level inventory of stored tables: row counts, corrupt files and files that are no longer referenced."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.skew import lookup
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.session import durable, create_small_df
from frostline.sources.day_table import DayTable
from frostline.sources.storage import Folder
from frostline.sources.versioned import VersionedTables

_FILE_PATH_COLUMN = "_metadata.file_path"


def _is_empty_parquet(content_column: str) -> Column:
    @F.arrow_udf("boolean")
    def has_zero_row_footer(contents: pa.Array) -> pa.Array:
        def is_empty(content: pa.Scalar) -> bool:
            try:
                return (
                    pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows == 0
                )
            except (OSError, pa.ArrowException):
                return False

        return pa.array(map(is_empty, contents), pa.bool_())

    return has_zero_row_footer(content_column)


def compute_file_stats(
    df: DataFrame, listing_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return ``path``, ``length``, ``modificationTime``, ``row_count`` and ``aggregates`` for each listed Parquet file.

    ``df`` is a scan that ignores corrupt files, and ``listing_df`` is a ``binaryFile`` scan of the same files.
    Every column is read and the row count is checked against the footer. A file with missing rows or an unreadable
    footer is corrupt, and its ``row_count`` and aggregates are null.
    """
    file_path = F.col(_FILE_PATH_COLUMN).alias("file")
    # A scan that selects no data columns gets its row count from the Parquet footers.
    footer_counts_df = df.groupBy(file_path).agg(F.count("*").alias("row_count"))
    digest = F.bit_xor(F.xxhash64(*df.columns)).alias("digest")
    scan_stats_df = df.groupBy(file_path).agg(
        F.count("*").alias("row_count"), digest, *aggregates
    )
    metadata_df = listing_df.select(file_path, "path", "length", "modificationTime")
    file_stats_df = durable(
        metadata_df.join(
            scan_stats_df.join(footer_counts_df, ["file", "row_count"]), "file", "left"
        )
    ).drop("digest")

    empty_or_corrupt_df = file_stats_df.filter("row_count IS NULL")
    (max_length,) = empty_or_corrupt_df.agg(F.max("length")).first()
    if max_length is None:
        return file_stats_df.drop("file")
    contents_df = listing_df.filter(F.col("length") <= max_length).select(
        file_path, "content"
    )
    candidates_df = lookup(
        contents_df, empty_or_corrupt_df.select("file"), ["file"], "left_semi"
    )
    empty_flags_df = durable(
        candidates_df.select("file", _is_empty_parquet("content").alias("empty"))
    )
    row_count = F.coalesce("row_count", F.when(F.col("empty"), 0))
    return (
        file_stats_df.join(empty_flags_df, "file", "left")
        .withColumn("row_count", row_count)
        .drop("file", "empty")
    )


def build_inventory(table: DayTable, feed: str, *date_columns: str) -> DataFrame:
    """Return one row per data file with its size, row count, event time range and batch ID (if it has only one).

    The event time is the first non-null value in ``date_columns``. Every file is read in full, so this also checks
    the integrity of the archive: a file with any corruption has a null ``row_count``.
    """
    df = table.read(skip_damaged=True)
    batch_id = (
        F.col(BATCH_ID_COLUMN)
        if BATCH_ID_COLUMN in df.columns
        else F.lit(None).cast("string")
    )
    file_stats_df = compute_file_stats(
        df,
        table.listing(),
        F.when(F.min(batch_id) == F.max(batch_id), F.min(batch_id)).alias(
            BATCH_ID_COLUMN
        ),
        F.min(F.coalesce(*date_columns)).alias("min_event_at"),
        F.max(F.coalesce(*date_columns)).alias("max_event_at"),
    )
    return file_stats_df.select(
        F.concat(F.lit(f"curated/{feed}/"), F.substring_index("path", "/", -4)).alias(
            "file_path"
        ),
        BATCH_ID_COLUMN,
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(None).cast("string").alias("storage_class"),
        "row_count",
        "min_event_at",
        "max_event_at",
    )


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Return a recursive ``binaryFile`` scan of the given folders, skipping hidden files and missing folders."""
    existing_folders = [folder for folder in folders if Folder(spark, folder).exists()]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(existing_folders)
    )


def list_superseded_day_files(table: DayTable) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for day table files superseded by retries, compaction or expiry."""
    run_paths = [
        f"{table.path}/{run_dir}"
        for run_dir in Folder(table.spark, table.path).glob("_replaced/*")
    ]
    return list_files(table.spark, *run_paths).selectExpr(
        "path AS file_path", "length AS size_bytes"
    )


def list_unreferenced_version_files(store: VersionedTables, table: str) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for files that the table's current version does not reference.

    The result includes files from uncommitted writes, so call this only while no job is writing to the table.
    """
    referenced_folders_df = create_small_df(
        store.spark,
        [{"folder": path} for path in store.version(table).paths()],
        "folder string",
    )
    folder = F.regexp_replace("path", "/[^/]*$", "")
    files_df = list_files(store.spark, f"{store.root}/{table}").withColumn(
        "folder", folder
    )
    return lookup(files_df, referenced_folders_df, ["folder"], "left_anti").selectExpr(
        "path AS file_path", "length AS size_bytes"
    )
