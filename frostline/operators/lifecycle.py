"""Lifecycle stages, archive backlog, retention impact analysis and growth forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import (
    first_matching_label,
    union_by_name,
    sum_or_zero,
    total_amount,
)
from frostline.functions.time import (
    MICROS_PER_DAY,
    micros_between,
    utc_date,
    utc_month,
    integer_divide,
)
from frostline.operators.children import total_child_count, with_child_counts
from frostline.operators.verification import with_archived_flag
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_archived_records
from frostline.plans.entity import Child, Entity
from frostline.plans.windows import (
    DayRange,
    TimeWindow,
    expiry_cutoff,
    start_of_utc_day,
    retention_cutoff,
)


@dataclass(frozen=True)
class LifecyclePolicy:
    """Age thresholds for the cooling, deep_archive and expired stages."""

    hot_days: int
    deep_archive_days: int
    retention_years: int


def assign_lifecycle_stages(
    source: DataFrame,
    landing: DataFrame,
    archive: DataFrame,
    entity: Entity,
    policy: LifecyclePolicy,
    run_time: datetime,
) -> DataFrame:
    """Assign a stage to each key in any input: hot, cooling, landing, archived, deep_archive or expired."""
    key_locations = union_by_name(
        [
            source.select(
                entity.key,
                F.lit(True).alias("in_source"),
                F.col(entity.date_column).alias("source_at"),
            ),
            landing.select(entity.key, F.lit(True).alias("landed")),
            archive.select(
                entity.key,
                F.struct(BATCH_ID_COLUMN, F.col(entity.date_column).alias("at")).alias(
                    "copy"
                ),
            ),
        ]
    )
    per_key = key_locations.groupBy(entity.key).agg(
        *(F.max(name).alias(name) for name in key_locations.columns[1:])
    )
    stage_conditions = {
        "expired": F.col("copy.at") < expiry_cutoff(run_time, policy.retention_years),
        "deep_archive": F.col("copy.at")
        < retention_cutoff(run_time, policy.deep_archive_days),
        "archived": F.col("copy").isNotNull(),
        "landing": F.col("landed"),
        "cooling": F.col("source_at") <= retention_cutoff(run_time, policy.hot_days),
    }
    return per_key.select(
        entity.key,
        first_matching_label(stage_conditions, "hot").alias("stage"),
        F.col("in_source").isNotNull().alias("in_source"),
    )


def compute_archive_backlog(
    source: DataFrame,
    archive: DataFrame,
    children: Mapping[Child, DataFrame],
    entity: Entity,
    cutoff: datetime,
    run_time: datetime,
) -> DataFrame:
    """Summarize by month the rows due for archival and those not yet archived with their current business time."""
    due_rows, archived_rows = (
        entity.select(df, TimeWindow.up_to(cutoff)) for df in (source, archive)
    )
    flagged = with_archived_flag(
        due_rows, archived_rows, [entity.key, entity.date_column]
    )
    is_pending = ~F.col("archived")
    oldest_pending_at = F.min(F.when(is_pending, F.col(entity.date_column)))
    age_days = integer_divide(
        micros_between(oldest_pending_at, F.lit(run_time)), MICROS_PER_DAY
    )
    return (
        with_child_counts(flagged, entity, children)
        .groupBy(utc_month(entity.date_column).alias("month_start"))
        .agg(
            F.count("*").alias("due_rows"),
            F.count_if(is_pending).alias("backlog_rows"),
            total_amount(F.when(is_pending, F.col(entity.checksum_column))).alias(
                "backlog_amount"
            ),
            sum_or_zero(F.when(is_pending, total_child_count(entity))).alias(
                "backlog_lines"
            ),
            oldest_pending_at.alias("oldest_at"),
            age_days.cast("int").alias("oldest_age_days"),
        )
    )


def summarize_source(
    source: DataFrame,
    children: Sequence[DataFrame],
    entity: Entity,
    cutoff: datetime,
    statuses: Mapping[str, str],
) -> DataFrame:
    """Return one row of counts: rows remaining within the cutoff, total rows, rows per given status and child rows."""
    counts = [
        source.agg(
            F.count_if(TimeWindow.up_to(cutoff).contains(entity.date_column)).alias(
                "remaining_in_cutoff"
            ),
            F.count("*").alias("total_rows"),
            *(
                F.count_if(F.col(entity.status_column) == status).alias(name)
                for name, status in statuses.items()
            ),
            F.lit(0).cast("bigint").alias("total_lines"),
        ),
        *(child_df.agg(F.count("*").alias("total_lines")) for child_df in children),
    ]
    return union_by_name(counts).agg(
        F.lit(cutoff).alias("cutoff"),
        *(F.sum(name).alias(name) for name in counts[0].columns),
    )


def evaluate_retention_options(
    source: DataFrame,
    children: Mapping[Child, DataFrame],
    changes: DataFrame,
    entity: Entity,
    candidate_days: Sequence[int],
    run_time: datetime,
) -> DataFrame:
    """For each candidate retention period, count the rows and lines it would archive and the keys updated after it.

    All candidates are evaluated in one pass over the source rows and one over the changes.
    """
    parents = with_child_counts(
        source.select(entity.key, entity.date_column), entity, children
    )
    update_lags = (
        changes.filter(F.col("op") == "U")
        .groupBy(entity.key)
        .agg(F.max(micros_between(entity.date_column, "committed_at")).alias("late_by"))
    )
    combined = union_by_name(
        [parents.withColumn("lines", total_child_count(entity)), update_lags]
    )

    def build_retention_metrics(days: int) -> Column:
        is_cold = F.col(entity.date_column) <= retention_cutoff(
            start_of_utc_day(run_time), days
        )
        return F.struct(
            F.lit(days).alias("retention_days"),
            F.count_if(is_cold).alias("cold_rows"),
            sum_or_zero(F.when(is_cold, F.col("lines"))).alias("cold_lines"),
            F.try_divide(F.count_if(is_cold), F.count("lines")).alias("cold_share"),
            F.count_if(F.col("late_by") > days * MICROS_PER_DAY).alias(
                "late_changed_rows"
            ),
        )

    return combined.agg(
        F.array(*map(build_retention_metrics, candidate_days)).alias("options")
    ).select(F.inline("options"))


def compute_daily_volume(
    archive: DataFrame, archive_lines: DataFrame, entity: Entity, child: Child
) -> DataFrame:
    """Return one row per archived key: its latest record's ``day``, ``rows`` = 1 and its distinct ``lines`` count."""
    by_parent = archive_lines.groupBy(F.col(child.foreign_key).alias(entity.key))
    line_counts = by_parent.agg(F.count_distinct(child.key).alias("lines"))
    return (
        get_latest_archived_records(archive, entity.key, entity.date_column)
        .join(line_counts, entity.key, "left")
        .select(
            utc_date(entity.date_column).alias("day"), F.lit(1).alias("rows"), "lines"
        )
    )


def forecast_growth(
    volume: DataFrame,
    series: Mapping[str, str],
    history: DayRange,
    first_month: date,
    months: int,
) -> DataFrame:
    """Forecast monthly totals by fitting a least-squares linear trend to each daily series.

    ``series`` maps each series name to the ``volume`` column to sum. Days without rows count as 0 and contribute
    nothing to the regression sums, so no join to a calendar table is needed.
    """
    num_days = len(history)
    if num_days < 2:
        raise ValueError("A trend needs at least two days of history")

    def doubled_offset(day: Column) -> Column:
        """Return the day's offset from the midpoint of the history, doubled to keep it an integer."""
        return 2 * F.datediff(day, F.lit(history.first)).cast("bigint") - (num_days - 1)

    sum_of_squares = num_days * (num_days * num_days - 1) / 12
    trends = volume.filter(F.col("day").between(history.first, history.last)).agg(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("entity"),
                    (sum_or_zero(column) / num_days).alias("daily_mean"),
                    (
                        sum_or_zero(doubled_offset(F.col("day")) * F.col(column))
                        / (2 * sum_of_squares)
                    ).alias("daily_slope"),
                )
                for name, column in series.items()
            )
        ).alias("fits")
    )
    month_start = F.col("month_start")
    mid_month_offset = (
        doubled_offset(month_start) + doubled_offset(F.last_day(month_start))
    ) / 4
    monthly_total = F.dayofmonth(F.last_day(month_start)) * (
        F.col("daily_mean") + F.col("daily_slope") * mid_month_offset
    )
    return (
        trends.select(F.inline("fits"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .withColumn("month_start", F.add_months(F.lit(first_month), F.col("ahead")))
        .select(
            "entity",
            "month_start",
            "daily_slope",
            F.greatest(monthly_total, F.lit(0.0)).alias("forecast_rows"),
        )
    )
