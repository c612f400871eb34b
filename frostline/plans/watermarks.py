"""Watermark-based planning of the next window for all feeds. Planning is read-only; jobs advance the watermarks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label
from frostline.functions.time import add_utc_days, seconds_between, utc_date
from frostline.operators.ordering import with_adjacent_rows
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_records
from frostline.plans.batches import get_control_rows
from frostline.plans.windows import start_of_utc_day

# The last few minutes of data are not yet available to a point-in-time export.
EXPORT_LAG = timedelta(minutes=5)


def _feeds_with_watermark(
    policies_df: DataFrame, log_df: DataFrame, ingest_mode: str
) -> DataFrame:
    published_df = log_df.filter(F.col("status") == "PUBLISHED")
    watermarks_df = published_df.groupBy("feed").agg(
        F.max("high_watermark").alias("watermark")
    )
    return policies_df.filter(F.col("ingest_mode") == ingest_mode).join(
        watermarks_df, "feed", "left"
    )


def plan_windows(
    policies_df: DataFrame, log_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Plan each batch feed's next window, from its watermark to its hot retention cutoff at midnight UTC."""
    cutoff = add_utc_days(
        F.lit(start_of_utc_day(run_time)), -F.col("hot_retention_days")
    )
    feeds_df = _feeds_with_watermark(policies_df, log_df, "batch").withColumn(
        "cutoff", cutoff
    )
    return feeds_df.selectExpr(
        "feed",
        "watermark",
        "cutoff",
        "CASE WHEN watermark IS NULL THEN 'no_watermark' WHEN watermark < cutoff THEN 'run' ELSE 'skip' END AS action",
        "if(watermark < cutoff, watermark, NULL) AS window_from",
        "if(watermark < cutoff, cutoff, NULL) AS window_to",
    ).withColumn("batch_date", utc_date("window_to"))


def plan_exports(
    policies_df: DataFrame, log_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Plan each export feed's next export: full if it has no watermark, incremental if it is behind, else skip."""
    watermark = F.col("watermark")
    export_end = F.lit(run_time - EXPORT_LAG)
    is_behind = watermark < export_end
    return _feeds_with_watermark(policies_df, log_df, "incremental-export").select(
        "feed",
        "watermark",
        first_matching_label(
            {"full": watermark.isNull(), "incremental": is_behind}, "skip"
        ).alias("action"),
        F.when(is_behind, watermark).alias("export_from"),
        F.when(watermark.isNull() | is_behind, export_end).alias("export_to"),
    )


def plan_seeds(policies_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Determine whether to seed, keep, upgrade or reject each batch feed's control row.

    A watermark is valid only for its date column and archive path. Reusing it with others would silently skip rows.
    """
    control_df = get_control_rows(log_df).select("feed", F.struct("*").alias("control"))
    watermark = F.col("control.high_watermark")
    cutoff = F.col("bootstrap_cutoff")
    control_date_column = F.col("control.date_column")
    control_path = F.col("control.curated_path")
    action_rules = {
        "no_bootstrap": watermark.isNull() & cutoff.isNull(),
        "seed": watermark.isNull(),
        "column_conflict": control_date_column != F.col("date_column"),
        "path_conflict": control_path != F.col("curated_path"),
        "keep": control_date_column.isNotNull() & control_path.isNotNull(),
        "too_early": watermark < cutoff,
    }
    return (
        policies_df.filter(F.col("ingest_mode") == "batch")
        .join(control_df, "feed", "left")
        .select(
            "feed",
            first_matching_label(action_rules, "upgrade").alias("action"),
            F.coalesce(watermark, cutoff).alias("watermark"),
            "date_column",
            "curated_path",
            F.col(f"control.{BATCH_ID_COLUMN}").alias("control_batch_id"),
            "control.schema_version",
        )
    )


def check_window_continuity(log_df: DataFrame) -> DataFrame:
    """Compare each published window with its feed's previous one and label it first, contiguous, gap or overlap."""
    published_df = log_df.filter(
        (F.col("status") == "PUBLISHED") & F.col("high_watermark").isNotNull()
    )
    watermarks_df = published_df.select(
        BATCH_ID_COLUMN, "feed", "low_watermark", "high_watermark", "log_id"
    )
    windows_df = get_latest_records(watermarks_df, [BATCH_ID_COLUMN], ["log_id"])
    ordered_df = with_adjacent_rows(
        windows_df,
        ["feed"],
        ["high_watermark", BATCH_ID_COLUMN],
        key_sample=published_df,
    )
    low_watermark = F.col("low_watermark")
    previous_high = F.col("previous.high_watermark")
    relation_rules = {
        "first": previous_high.isNull(),
        "overlap": low_watermark.isNull() | (low_watermark < previous_high),
        "gap": low_watermark > previous_high,
    }
    return ordered_df.select(
        BATCH_ID_COLUMN,
        "feed",
        "low_watermark",
        "high_watermark",
        previous_high.alias("previous_high"),
        first_matching_label(relation_rules, "contiguous").alias("relation"),
        seconds_between(previous_high, low_watermark).alias("gap_seconds"),
    )
