"""Storage reports built from the archive's file listing.

A listing has ``file_path``, relative to the archive's root, and ``size_bytes``. Some reports also use
``archive_batch_id``, ``storage_class`` and the Parquet footer's ``row_count``, ``min_event_at`` and ``max_event_at``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import (
    all_matching_labels,
    with_column_evaluated_once,
    first_matching_label,
    sum_or_zero,
)
from frostline.functions.time import utc_date, integer_divide
from frostline.operators.ordering import with_adjacent_rows
from frostline.operators.skew import lookup
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_records
from frostline.plans.batches import (
    FAILURE_STATUSES,
    VISIBLE_STATUSES,
    get_batch_states,
    get_batches_by_status,
    get_held_batches,
)
from frostline.session import durable

MIB = 1 << 20

# The small-file threshold, the maximum target file size for compaction, and the scan limit per report.
SMALL_FILE_BYTES = 128 * MIB
TARGET_FILE_BYTES = 512 * MIB
SCAN_LIMIT_BYTES = 1_024 * MIB

# Matches a data file path and captures its partition date. Names starting with _ or . are markers and temporary files.
DATA_FILE_PATTERN = (
    r"^curated/[^/]+/year=((?!0000)\d{4}/month=\d\d/day=\d\d)/[^/_.][^/]*\.parquet\z"
)


def with_location(files: DataFrame) -> DataFrame:
    """Add ``lake_zone``, ``feed`` and the partition date ``folder_day``, which is null except for data files."""
    date_string = F.regexp_extract("file_path", DATA_FILE_PATTERN, 1)
    for separator in ("/month=", "/day="):
        date_string = F.replace(date_string, F.lit(separator), F.lit("-"))
    segments = {
        "lake_zone": F.expr("split_part(file_path, '/', 1)"),
        "feed": F.expr("split_part(file_path, '/', 2)"),
    }
    return with_column_evaluated_once(
        files, "folder_day", F.try_to_date(date_string)
    ).withColumns(segments)


def filter_data_files(files: DataFrame) -> DataFrame:
    """Return the curated Parquet files in valid date partitions, excluding markers and temporary files."""
    return with_location(files.filter("file_path LIKE 'curated/%'")).filter(
        "folder_day IS NOT NULL"
    )


def target_file_count(
    total_bytes: Column, target_bytes: int = TARGET_FILE_BYTES
) -> Column:
    """Return the number of target-size files needed to store ``total_bytes``, with a minimum of one."""
    return F.greatest(
        integer_divide(total_bytes + (target_bytes - 1), target_bytes), F.lit(1)
    )


def compute_folder_metrics(files: DataFrame) -> DataFrame:
    """Compute the file count, total bytes, exact median size and share of small files per date partition.

    The median uses cumulative counts over the distinct sizes to avoid collecting a partition's files in one task.
    """
    partition_columns = ["feed", "folder_day"]
    size_counts = durable(
        filter_data_files(files).groupBy(*partition_columns, "size_bytes").count()
    )
    totals = size_counts.groupBy(*partition_columns).agg(
        F.expr("sum(count) AS files"),
        F.expr("sum(count * size_bytes) AS total_bytes"),
        F.expr(f"sum(if(size_bytes < {SMALL_FILE_BYTES}, count, 0)) AS small_files"),
    )
    ranked = with_adjacent_rows(
        size_counts, partition_columns, ["size_bytes"], weight=F.col("count")
    )
    # Select the size whose rank range contains the midpoint, or both sizes if it falls exactly on their boundary.
    median_sizes = lookup(ranked, totals, partition_columns, "inner").filter(
        "files BETWEEN 2 * (running - count) AND 2 * running"
    )
    return (
        median_sizes.groupBy(*totals.columns)
        .agg(F.expr("avg(size_bytes) AS median_bytes"))
        .select(
            *partition_columns, "files", "total_bytes", "median_bytes", "small_files"
        )
        .withColumn("small_share", F.expr("small_files / files"))
    )


def estimate_scan_sizes(
    files: DataFrame, limit_bytes: int = SCAN_LIMIT_BYTES
) -> DataFrame:
    """Estimate the maximum scan size of a query over each day, month and year of a feed, and over the entire feed."""
    partitions = filter_data_files(files).groupBy("feed", "folder_day")
    daily_totals = partitions.agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    date_string = F.col("folder_day").cast("string")
    prefix_lengths = {"day": 10, "month": 7, "year": 4, "all": 0}
    periods = F.create_map(
        *(
            part
            for grain, n in prefix_lengths.items()
            for part in (F.lit(grain), F.substring(date_string, 1, n))
        )
    )
    return (
        daily_totals.select(
            "feed", "files", "bytes", F.explode(periods).alias("grain", "period")
        )
        .groupBy("feed", "grain", "period")
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("scan_bytes"))
        .withColumn("over_limit", F.col("scan_bytes") > limit_bytes)
    )


def plan_compaction(files: DataFrame) -> DataFrame:
    """Group readable small files for compaction by day and batch, the granularity of retention and legal holds."""
    candidates = filter_data_files(files).filter(
        (F.col("size_bytes") < SMALL_FILE_BYTES)
        & F.col(BATCH_ID_COLUMN).isNotNull()
        & F.col("row_count").isNotNull()
        & ~F.col("storage_class").eqNullSafe("deep")
    )
    target_files = target_file_count(F.col("small_bytes"))
    return (
        candidates.groupBy("feed", "folder_day", BATCH_ID_COLUMN)
        .agg(
            F.count("*").alias("small_files"),
            F.sum("size_bytes").alias("small_bytes"),
            F.sum("row_count").alias("total_rows"),
        )
        .filter(F.col("small_files") > 1)
        .withColumns(
            {
                "target_files": target_files,
                "files_saved": F.col("small_files") - target_files,
            }
        )
    )


def find_file_problems(files: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return one row per curated file and problem: stray, empty, unreadable, misfiled or unpublished."""
    path = F.col("file_path")
    partition_date = F.col("folder_day")
    size = F.col("size_bytes")
    curated_files = with_location(
        files.filter(path.startswith("curated/") & ~path.rlike(r"/[_.][^/]*\z"))
    )
    visible_batches = get_batches_by_status(batch_log, VISIBLE_STATUSES).withColumn(
        "visible", F.lit(True)
    )
    data_file_problems = all_matching_labels(
        {
            "empty": (size == 0) | (F.col("row_count") == 0),
            "unreadable": (size > 0) & F.col("row_count").isNull(),
            "misfiled": (utc_date("min_event_at") != partition_date)
            | (utc_date("max_event_at") != partition_date),
            "unpublished": F.col("visible").isNull(),
        }
    )
    problems = F.when(partition_date.isNull(), F.array(F.lit("stray"))).otherwise(
        data_file_problems
    )
    files_with_visibility = lookup(curated_files, visible_batches, [BATCH_ID_COLUMN])
    return files_with_visibility.select(
        "file_path", F.explode(problems).alias("problem"), BATCH_ID_COLUMN, "size_bytes"
    )


def _get_retention_cutoffs(policies: DataFrame, today: date) -> DataFrame:
    return policies.select(
        "feed",
        F.add_months(F.lit(today), F.col("archive_retention_years") * -12).alias(
            "limit"
        ),
    )


def compute_storage_usage(
    files: DataFrame, policies: DataFrame, batch_log: DataFrame, today: date
) -> DataFrame:
    """Total files and bytes by zone, feed and storage class, splitting bytes past retention by legal hold status."""
    group_columns = ["lake_zone", "feed", "storage_class"]
    daily_batch_usage = (
        with_location(files.fillna("standard", ["storage_class"]))
        .groupBy(*group_columns, "folder_day", BATCH_ID_COLUMN)
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    cutoffs = _get_retention_cutoffs(policies, today)
    expired_bytes = F.when(F.col("folder_day") < F.col("limit"), F.col("bytes"))
    is_held = F.col("held").isNotNull()
    return (
        lookup(
            lookup(daily_batch_usage, cutoffs, ["feed"]),
            get_held_batches(batch_log),
            [BATCH_ID_COLUMN],
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("files").alias("files"),
            F.sum("bytes").alias("total_bytes"),
            sum_or_zero(F.when(~is_held, expired_bytes)).alias("expirable_bytes"),
            sum_or_zero(F.when(is_held, expired_bytes)).alias("held_bytes"),
        )
    )


def find_obsolete_files(
    files: DataFrame, policies: DataFrame, batch_log: DataFrame, today: date
) -> DataFrame:
    """Find files that are no longer needed, with the first matching ``reason``. Batches on legal hold are excluded.

    - expired: the partition date, falling back to the batch's high watermark date, is past the feed's retention;
    - failed_batch: the file was staged or published by a failed batch;
    - leftover: the file is a staged or temporary file of a published batch.
    """
    batches = get_latest_records(
        batch_log.select(
            BATCH_ID_COLUMN, "log_id", "status", "legal_hold", "high_watermark"
        ),
        [BATCH_ID_COLUMN],
        ["log_id"],
    )
    zone = F.col("lake_zone")
    is_temporary = F.array_contains(F.split("file_path", "/"), "_temporary")
    reason_conditions = {
        "expired": F.coalesce("folder_day", utc_date("high_watermark"))
        < F.col("limit"),
        "failed_batch": zone.isin("staging", "curated")
        & F.col("status").isin(*FAILURE_STATUSES),
        "leftover": F.col("status").isin(*VISIBLE_STATUSES)
        & ((zone == "staging") | is_temporary),
    }
    return (
        lookup(
            lookup(
                with_location(files), _get_retention_cutoffs(policies, today), ["feed"]
            ),
            batches,
            [BATCH_ID_COLUMN],
        )
        .filter("legal_hold IS NOT TRUE")
        .select(
            "file_path",
            "lake_zone",
            "feed",
            BATCH_ID_COLUMN,
            first_matching_label(reason_conditions).alias("reason"),
            "size_bytes",
        )
        .dropna(subset="reason")
    )


def summarize_obsolete_files(obsolete_files: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_obsolete_files`` into file counts and bytes by zone, feed and reason."""
    aggregations = F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes")
    return obsolete_files.groupBy("lake_zone", "feed", "reason").agg(*aggregations)


def plan_storage_class_transitions(
    files: DataFrame, min_age_days: Mapping[str, int], today: date
) -> DataFrame:
    """Summarize data files in the wrong storage class for their age, by date partition and class.

    ``min_age_days`` maps each class to the age at which it starts; files without a class default to the warmest. The
    ``finding`` is 'due' if the target class is colder, or 'too_early' if it is warmer, in which case every read incurs
    a retrieval cost.
    """
    warmest_class, *colder_classes = sorted(min_age_days, key=min_age_days.get)
    age_days = F.datediff(F.lit(today), "folder_day")
    target_class = first_matching_label(
        {name: age_days >= min_age_days[name] for name in reversed(colder_classes)},
        warmest_class,
    )
    min_age_map = F.create_map(
        *(F.lit(part) for pair in min_age_days.items() for part in pair)
    )
    is_too_early = F.try_element_at(min_age_map, "storage_class") > F.try_element_at(
        min_age_map, "target_class"
    )
    return (
        filter_data_files(files.fillna(warmest_class, ["storage_class"]))
        .groupBy(
            "feed", "folder_day", "storage_class", target_class.alias("target_class")
        )
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
        .filter("storage_class != target_class")
        .withColumn("finding", first_matching_label({"too_early": is_too_early}, "due"))
    )


def _row_totals() -> list[Column]:
    return [
        sum_or_zero("row_count").alias("total_rows"),
        F.count_if(F.isnull("row_count")).alias("unread_files"),
    ]


def _event_time_bounds() -> list[Column]:
    return [
        F.min("min_event_at").alias("min_event_at"),
        F.max("max_event_at").alias("max_event_at"),
    ]


def summarize_folder_contents(files: DataFrame) -> DataFrame:
    """Return the row count, unreadable file count and event time range for each date partition."""
    return (
        filter_data_files(files)
        .groupBy("feed", "folder_day")
        .agg(*_row_totals(), *_event_time_bounds())
    )


def build_batch_manifests(files: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Build each batch's manifest from the file listing alone, then add its status from the batch log."""
    manifests = (
        filter_data_files(files.dropna(subset=BATCH_ID_COLUMN))
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            *_row_totals(),
            F.min("folder_day").alias("first_day"),
            F.max("folder_day").alias("last_day"),
            *_event_time_bounds(),
        )
    )
    return manifests.join(
        get_batch_states(batch_log).selectExpr(
            BATCH_ID_COLUMN, "status AS logged_status"
        ),
        BATCH_ID_COLUMN,
        "left",
    )
