"""Queries for planning feed runs and auditing batch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.daily import seed_feeds
from frostline.plans import batches, watermarks
from frostline.session import new_workspace_path
from frostline.shop.dataset import RUN_TIME, ShopDataset


def plan_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next window for each batch feed."""
    shop = ShopDataset(spark, data_dir)
    return watermarks.plan_windows(
        shop["retention_policies"], shop["batch_log"], RUN_TIME
    )


def plan_export_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full export, an incremental export or no export for each key-value feed."""
    shop = ShopDataset(spark, data_dir)
    return watermarks.plan_exports(
        shop["retention_policies"], shop["batch_log"], RUN_TIME
    )


def seed_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed watermarks for new batch feeds in a copy of the control log and return the decision for each feed."""
    shop = ShopDataset(spark, data_dir)
    return seed_feeds(
        shop["retention_policies"], shop.control_log(new_workspace_path(spark, "seed"))
    )


def window_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published window is contiguous with the previous one, overlaps it or leaves a gap."""
    return watermarks.check_window_continuity(ShopDataset(spark, data_dir)["batch_log"])


def batch_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List log entries with invalid batch state transitions."""
    return batches.find_invalid_transitions(ShopDataset(spark, data_dir)["batch_log"])


def purgeable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which published batches are past their grace period and not on legal hold."""
    shop = ShopDataset(spark, data_dir)
    return batches.evaluate_purge_eligibility(
        shop["batch_log"], shop["retention_policies"], RUN_TIME
    )


def run_health_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's monthly batch success rate with the 99% target."""
    return batches.compute_monthly_health(ShopDataset(spark, data_dir)["batch_log"])


def control_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for count mismatches, unsafe purges and feeds with no successful run in the last day."""
    return batches.detect_alarms(ShopDataset(spark, data_dir)["batch_log"], RUN_TIME)
