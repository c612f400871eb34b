"""Archive file reports and jobs that delete archived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.jobs.publish import import_archive, publish_by_day, write_batch_manifests
from frostline.jobs.removal import expire, roll_back_failed
from frostline.operators import files
from frostline.session import durable, new_workspace_path
from frostline.shop.dataset import (
    DEEP_ARCHIVE_DAYS,
    HOT_RETENTION_DAYS,
    LINES,
    ORDERS,
    RUN_TIME,
    ShopDataset,
)
from frostline.sources.archive import Archive
from frostline.sources.inventory import build_inventory
from frostline.sources.storage import write_once

# Minimum partition age, in days, for each storage class.
STORAGE_CLASS_AGES = {
    "standard": 0,
    "infrequent": HOT_RETENTION_DAYS,
    "deep": DEEP_ARCHIVE_DAYS,
}


def compute_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file metrics for each curated day partition."""
    return files.compute_folder_metrics(ShopDataset(spark, data_dir)["archive_files"])


def check_scan_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes scanned by a query on a day, month, year or whole feed and compare them with the limit."""
    return files.estimate_scan_sizes(ShopDataset(spark, data_dir)["archive_files"])


def build_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the small files to compact and the number of output files."""
    return files.plan_compaction(ShopDataset(spark, data_dir)["archive_files"])


def audit_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List curated files that are unexpected, empty, unreadable, in the wrong partition or unpublished."""
    shop = ShopDataset(spark, data_dir)
    return files.find_file_problems(shop["archive_files"], shop["batch_log"])


def build_storage_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total bytes and bytes past retention by zone, feed and storage class."""
    shop = ShopDataset(spark, data_dir)
    return files.compute_storage_usage(
        shop["archive_files"],
        shop["retention_policies"],
        shop["batch_log"],
        RUN_TIME.date(),
    )


def find_reclaimable_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expired, failed and leftover files with their sizes, excluding batches on legal hold. Nothing is deleted."""
    shop = ShopDataset(spark, data_dir)
    run_date = RUN_TIME.date()
    obsolete_df = durable(
        files.find_obsolete_files(
            shop["archive_files"],
            shop["retention_policies"],
            shop["batch_log"],
            run_date,
        )
    )
    write_once(
        files.summarize_obsolete_files(obsolete_df),
        new_workspace_path(spark, "dead_bytes"),
        file_format="json",
    )
    return obsolete_df


def build_storage_transition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List day partitions whose files are due for a colder storage class or were transitioned too early."""
    return files.plan_storage_class_transitions(
        ShopDataset(spark, data_dir)["archive_files"],
        STORAGE_CLASS_AGES,
        RUN_TIME.date(),
    )


def build_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived orders by day, then derive each partition's row count and time range from the files alone."""
    orders_df = ShopDataset(spark, data_dir)["archived_orders"]
    table = publish_by_day(
        orders_df, ORDERS.date_column, new_workspace_path(spark, "orders")
    )
    return files.summarize_folder_contents(
        build_inventory(table, ORDERS.table, ORDERS.date_column)
    )


def rebuild_batch_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write batch manifests from the storage listing, for use when the control log may be unreliable."""
    shop = ShopDataset(spark, data_dir)
    manifests_df = durable(
        files.build_batch_manifests(shop["archive_files"], shop["batch_log"])
    )
    write_batch_manifests(manifests_df, new_workspace_path(spark, "manifests"))
    return manifests_df


def _copy_archive(shop: ShopDataset, work_dir: str) -> Archive:
    return import_archive(
        shop["archived_orders"],
        {LINES: shop["archived_order_items"]},
        ORDERS,
        f"{work_dir}/curated",
    )


def expire_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired orders and their lines from an archive copy, honoring legal holds, and return per-batch counts."""
    shop = ShopDataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "expiry")
    policy = shop["retention_policies"].filter(F.col("feed") == ORDERS.table).first()
    retention_years = None if policy is None else policy.archive_retention_years
    return expire(
        _copy_archive(shop, work_dir),
        ORDERS,
        shop["batch_log"],
        retention_years,
        RUN_TIME,
        f"{work_dir}/audit",
    )


def rollback_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete failed batches from an archive copy, skipping any batch that contains the only copy of an order."""
    shop = ShopDataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "rollback")
    report_df = roll_back_failed(
        _copy_archive(shop, work_dir),
        ORDERS,
        shop["shop_orders"],
        shop.control_log(work_dir),
    )
    return report_df.withColumnsRenamed(
        {
            "parent_rows": "order_rows",
            "uncovered_keys": "uncovered_orders",
            "sole_copy_keys": "sole_copy_orders",
        }
    )
