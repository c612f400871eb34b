"""Batch lifecycle queries over the control log. Entries are ordered by ``log_id`` because timestamps may tie."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import (
    all_matching_labels,
    first_matching_label,
    sum_or_zero,
)
from frostline.functions.time import (
    MICROS_PER_SECOND,
    micros_between,
    add_utc_days,
    utc_month,
)
from frostline.operators.ordering import with_adjacent_rows
from frostline.operators.skew import lookup
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_records
from frostline.plans.windows import TimeWindow

# Batch statuses and the valid transitions between them.
HAPPY_PATH_STATUSES = (
    "PLANNED",
    "INGESTING",
    "INGESTED",
    "VALIDATING",
    "PUBLISHED",
    "GRACE_PERIOD",
    "PURGING",
    "COMPLETED",
)
FAILURE_STATUSES = ("FAILED", "VALIDATION_FAILED")
AWAITING_PURGE_STATUSES = ("PUBLISHED", "GRACE_PERIOD")
PURGE_STARTED_STATUSES = ("PURGING", "PURGE_PARTIAL", "COMPLETED")
VISIBLE_STATUSES = AWAITING_PURGE_STATUSES + PURGE_STARTED_STATUSES
STATUSES_THROUGH_PUBLISHED = HAPPY_PATH_STATUSES[
    : HAPPY_PATH_STATUSES.index("PUBLISHED") + 1
]
VALID_TRANSITIONS = (
    *pairwise(HAPPY_PATH_STATUSES),
    *(
        (status, failure)
        for status in HAPPY_PATH_STATUSES[: HAPPY_PATH_STATUSES.index("PURGING")]
        for failure in FAILURE_STATUSES
    ),
    *(
        (failure, retry)
        for failure in FAILURE_STATUSES
        for retry in ("PLANNED", "INGESTING")
    ),
    ("PURGING", "PURGE_PARTIAL"),
    ("COMPLETED", "PURGE_PARTIAL"),
    ("PURGE_PARTIAL", "PURGING"),
    ("PURGE_PARTIAL", "COMPLETED"),
)


def _is_published() -> Column:
    return F.expr("status = 'PUBLISHED'")


def get_batch_states(log_df: DataFrame) -> DataFrame:
    """Return one row per batch with its latest ``feed``, ``status`` and ``held``, and earliest ``published_at``."""
    return log_df.groupBy(BATCH_ID_COLUMN).agg(
        F.expr("max_by(feed, log_id) AS feed"),
        F.expr("max_by(status, log_id) AS status"),
        F.expr("max_by(legal_hold, log_id) IS TRUE AS held"),
        F.expr("min(logged_at) FILTER (WHERE status = 'PUBLISHED') AS published_at"),
    )


def get_batches_by_status(log_df: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Return the ids of batches whose latest status is in ``statuses``."""
    return (
        get_batch_states(log_df)
        .filter(F.col("status").isin(*statuses))
        .select(BATCH_ID_COLUMN)
    )


def get_held_batches(log_df: DataFrame) -> DataFrame:
    """Return the ids of batches under legal hold, with ``held`` set to true. Released holds are excluded."""
    return get_batch_states(log_df).filter("held").select(BATCH_ID_COLUMN, "held")


def get_held_batches_in_window(
    log_df: DataFrame, feed: str, window: TimeWindow
) -> DataFrame:
    """Return the ids of the feed's batches that are under legal hold and may overlap the window."""
    held_df = get_latest_records(
        log_df.filter(F.col("feed") == feed), [BATCH_ID_COLUMN], ["log_id"]
    ).filter("legal_hold")
    is_outside_window = (F.col("low_watermark") >= window.end) | (
        F.col("high_watermark") <= window.start
    )
    return held_df.filter(~F.coalesce(is_outside_window, F.lit(False))).select(
        BATCH_ID_COLUMN
    )


def get_control_rows(log_df: DataFrame) -> DataFrame:
    """Return each feed's published entry with the latest high watermark. Failed attempts never advance it."""
    published_df = log_df.filter(_is_published() & F.col("high_watermark").isNotNull())
    return get_latest_records(published_df, ["feed"], ["high_watermark", "log_id"])


def evaluate_purge_eligibility(
    log_df: DataFrame, policies_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Classify each batch awaiting purge as held, unknown (no due date), in_grace or purgeable."""
    awaiting_purge_df = get_batch_states(log_df).filter(
        F.col("status").isin(*AWAITING_PURGE_STATUSES)
    )
    due_at = add_utc_days("published_at", F.col("grace_period_days"))
    decision_rules = {
        "held": F.col("held"),
        "unknown": due_at.isNull(),
        "in_grace": due_at > run_time,
    }
    return lookup(
        awaiting_purge_df, policies_df.select("feed", "grace_period_days"), ["feed"]
    ).select(
        BATCH_ID_COLUMN,
        "feed",
        "published_at",
        due_at.alias("due_at"),
        first_matching_label(decision_rules, "purgeable").alias("decision"),
    )


def find_invalid_transitions(log_df: DataFrame) -> DataFrame:
    """Return log entries with an invalid transition from the batch's previous status. Repeating a status is valid."""
    transitions_df = with_adjacent_rows(
        log_df.select("log_id", BATCH_ID_COLUMN, "feed", "status"),
        [BATCH_ID_COLUMN],
        ["log_id"],
        carry=["status"],
    )
    previous_status = F.col("previous.status")
    status = F.col("status")
    is_allowed_transition = F.concat_ws(" to ", previous_status, status).isin(
        [" to ".join(transition) for transition in VALID_TRANSITIONS]
    )
    is_valid = F.when(
        previous_status.isNull(), status == HAPPY_PATH_STATUSES[0]
    ).otherwise((previous_status == status) | is_allowed_transition)
    return transitions_df.filter(~is_valid).select(
        "log_id",
        BATCH_ID_COLUMN,
        "feed",
        previous_status.alias("previous_status"),
        "status",
    )


def detect_alarms(
    log_df: DataFrame, run_time: datetime, stale_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Detect count mismatches, purges of unpublished or held batches, and stale feeds.

    A feed is stale if it has not published within ``stale_after`` of the run time.
    """
    first_published_df = (
        log_df.filter(_is_published())
        .groupBy(BATCH_ID_COLUMN)
        .agg(F.min("log_id").alias("published_id"))
    )
    is_purging = F.col("status") == "PURGING"
    alarms = all_matching_labels(
        {
            "count_mismatch": _is_published()
            & (F.col("source_record_count") != F.col("archive_record_count")),
            "purge_unpublished": is_purging
            & ~F.coalesce(F.col("published_id") < F.col("log_id"), F.lit(False)),
            "purge_on_hold": is_purging & F.col("legal_hold"),
        }
    )
    batch_alarms_df = lookup(
        log_df.filter(_is_published() | is_purging),
        first_published_df,
        [BATCH_ID_COLUMN],
    ).select(
        "log_id", F.explode(alarms).alias("alarm"), BATCH_ID_COLUMN, "feed", "logged_at"
    )
    feed_alarms_df = (
        log_df.groupBy("feed")
        .agg(
            F.max(F.struct("log_id", BATCH_ID_COLUMN, "logged_at")).alias("last"),
            F.bool_or(
                _is_published() & (F.col("logged_at") >= run_time - stale_after)
            ).alias("recent"),
        )
        .filter(~F.col("recent"))
        .select("last.*", "feed", F.lit("stale_feed").alias("alarm"))
    )
    return batch_alarms_df.unionByName(feed_alarms_df)


def compute_monthly_health(log_df: DataFrame, target_percent: int = 99) -> DataFrame:
    """Compute success rate, failure count, mean time to publish and purge totals by feed and batch start month."""
    batches_df = log_df.groupBy(BATCH_ID_COLUMN).agg(
        F.min_by("feed", "log_id").alias("feed"),
        F.min_by("logged_at", "log_id").alias("started_at"),
        F.min(F.when(_is_published(), F.col("logged_at"))).alias("published_at"),
        F.count_if(F.col("status").isin(*FAILURE_STATUSES)).alias("failures"),
        F.max_by("purged_record_count", "log_id").alias("purged"),
        F.max_by("purge_conflict_count", "log_id").alias("conflicts"),
    )
    batch_count = F.count("*")
    published_count = F.count("published_at")
    return batches_df.groupBy("feed", utc_month("started_at").alias("month_start")).agg(
        batch_count.alias("batches"),
        published_count.alias("published_batches"),
        F.sum("failures").alias("failures"),
        (published_count / batch_count).alias("success_rate"),
        (published_count * 100 >= batch_count * target_percent).alias("meets_target"),
        (F.avg(micros_between("started_at", "published_at")) / MICROS_PER_SECOND).alias(
            "mean_publish_seconds"
        ),
        sum_or_zero("purged").alias("purged_records"),
        sum_or_zero("conflicts").alias("purge_conflicts"),
    )
