"""Queries to verify, purge and restore relational orders. Deletes and inserts apply to a copy of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE
from frostline.jobs import purge
from frostline.jobs.bootstrap import verify_first_load
from frostline.jobs.manifests import deleted_child_rows
from frostline.jobs.publish import import_archive
from frostline.jobs.rearchive import rearchive
from frostline.jobs.restore import ForeignKeyRule, restore
from frostline.jobs.windows import verify_windows
from frostline.operators import ordering
from frostline.operators.children import total_child_count, with_child_counts
from frostline.operators.lifecycle import summarize_source
from frostline.operators.reconciliation import check_droppable_days, reconcile_purges
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.operators.views import published_rows
from frostline.plans.windows import TimeWindow, retention_cutoff
from frostline.session import new_workspace_path
from frostline.shop.dataset import (
    ARCHIVED_WINDOW,
    COLD_WINDOW,
    CORRECTION_BATCH_ID,
    INITIAL_LOAD_WINDOW,
    GRACE_PERIOD_DAYS,
    LINES,
    ORDER_COLUMNS,
    ORDERS,
    RUN_TIME,
    ShopDataset,
)

DAILY_WINDOWS = TimeWindow("2024-10-02T00:00:00Z", ARCHIVED_WINDOW.end)
GRACE_PERIOD_CUTOFF = retention_cutoff(RUN_TIME, GRACE_PERIOD_DAYS)


def bootstrap_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, keys and total amounts between source and archive up to the initial load cutoff."""
    shop = ShopDataset(spark, data_dir)
    report = verify_first_load(
        shop.source(), shop.archive(), ORDERS, INITIAL_LOAD_WINDOW.end
    )
    return report.withColumns(
        {
            name: F.col(name).cast(TOTAL_TYPE)
            for name in ("source_amount", "archive_amount")
        }
    )


def bootstrap_purge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the initial load purge would delete or skip. The source is opened read-only."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "purge")
    return purge.purge_first_load(
        shop.source(), shop.archive(), ORDERS, INITIAL_LOAD_WINDOW.end, workspace
    ).summary()


def bootstrap_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the initial load's archived orders and their lines, and return the outcome for each order in scope."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "purge")
    result = purge.purge_first_load(
        shop.source(workspace),
        shop.archive(),
        ORDERS,
        INITIAL_LOAD_WINDOW.end,
        workspace,
        dry_run=False,
    )
    return result.rows.select(
        "order_id", "batch_no", "outcome", deleted_child_rows(ORDERS)
    )


def daily_window_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the keys, checksum and order line counts of each daily window since the initial load."""
    shop = ShopDataset(spark, data_dir)
    return verify_windows(shop.source(), shop.archive(), ORDERS, DAILY_WINDOWS).report


def daily_window_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the daily windows that pass verification and return the deleted orders."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "purge")
    _, result = purge.purge_windows(
        shop.source(workspace),
        shop.archive(),
        ORDERS,
        DAILY_WINDOWS,
        workspace,
        dry_run=False,
    )
    deleted_orders = result.rows.filter(F.col("outcome") == "deleted")
    return deleted_orders.select(
        "order_id", "window_to", "batch_no", deleted_child_rows(ORDERS)
    )


def guarded_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge only orders that are past the grace period, not on legal hold, unchanged and archived with all lines."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "purge")
    result = purge.purge_guarded(
        shop.source(workspace),
        shop.archive(),
        ORDERS,
        shop["batch_log"],
        GRACE_PERIOD_CUTOFF,
        workspace,
        dry_run=False,
    )
    return result.rows.select(
        "order_id", BATCH_ID_COLUMN, "outcome", deleted_child_rows(ORDERS)
    )


def rearchive_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-archive cold orders with purge conflicts as a new batch, then purge them as if its grace period had elapsed."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "rearchive")
    batch_id = CORRECTION_BATCH_ID
    source = shop.source(workspace)
    control_log = shop.control_log(workspace)
    key = ORDERS.key
    archive = import_archive(
        shop["archived_orders"],
        {LINES: shop["archived_order_items"]},
        ORDERS,
        f"{workspace}/curated",
    )
    time_bounds = {"watermark": ARCHIVED_WINDOW.end, "cutoff": COLD_WINDOW.end}
    conflicts = rearchive(
        source,
        archive,
        ORDERS,
        control_log,
        feed=ORDERS.table,
        batch_id=batch_id,
        folder=workspace,
        **time_bounds,
    )

    published_at = control_log.latest_entry(batch_id)["logged_at"]
    batch_log = control_log.read()
    purge_result = purge.purge_guarded(
        source,
        archive,
        ORDERS,
        batch_log,
        published_at,
        f"{workspace}/purge",
        batch_id=batch_id,
        dry_run=False,
    )
    orders, lines = (archive.read(table) for table in ORDERS.tables)
    is_new_batch = F.col(BATCH_ID_COLUMN) == batch_id
    archived_hot_orders = published_rows(orders, batch_log, key).join(
        conflicts.filter("NOT is_cold"), key, "left_semi"
    )
    archived_versions = with_child_counts(
        orders.filter(is_new_batch).unionByName(archived_hot_orders),
        ORDERS,
        {LINES: lines.filter(is_new_batch)},
    )
    return (
        conflicts.select(key, "reason")
        .join(purge_result.rows.select(key, "outcome"), key, "left")
        .join(
            archived_versions.withColumn("rearchived_lines", total_child_count(ORDERS)),
            key,
            "left",
        )
        .fillna({"outcome": "hot", "rearchived_lines": 0})
        .select(
            key,
            "reason",
            "outcome",
            BATCH_ID_COLUMN,
            "status",
            "amount",
            "closed_at_utc",
            "rearchived_lines",
        )
    )


def purge_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an immutable manifest of the order versions eligible for the next purge."""
    shop = ShopDataset(spark, data_dir)
    path = new_workspace_path(spark, "manifest")
    return purge.write_purge_manifest(
        shop["archived_orders"],
        shop["batch_log"],
        ORDERS.key,
        GRACE_PERIOD_CUTOFF,
        path,
    )


def purge_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted, changed and remaining order counts and the resume point for each batch whose purge has started."""
    shop = ShopDataset(spark, data_dir)
    return reconcile_purges(
        shop["archived_orders"], shop["shop_orders"], shop["batch_log"], ORDERS.key
    )


def partition_drop_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily source partitions that match the archive exactly and can be dropped instead of deleted row by row."""
    shop = ShopDataset(spark, data_dir)
    closed_at = F.col(ORDERS.date_column)
    source_orders, archived_orders = (
        shop[name].filter(closed_at < ARCHIVED_WINDOW.end)
        for name in ("shop_orders", "archived_orders")
    )
    child_tables = {LINES: (shop["shop_order_items"], shop["archived_order_items"])}
    return check_droppable_days(
        source_orders, archived_orders.select(*ORDER_COLUMNS), child_tables, ORDERS
    ).withColumnsRenamed(
        {
            "business_day": "closed_day",
            "source_rows": "source_orders",
            "proven_rows": "proven_orders",
        }
    )


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the next 500 cold order keys after a saved cursor using keyset pagination, as a resumed purge does."""
    cold_orders = ORDERS.select(
        ShopDataset(spark, data_dir)["shop_orders"], ARCHIVED_WINDOW
    ).select(ORDERS.key, ORDERS.date_column)
    page = ordering.get_keyset_page(cold_orders, ORDERS.key, after="SO-3", size=500)
    return page.select("order_id", "page_position", "closed_at_utc")


def source_purge_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders remaining in the initial load window, alongside overall source totals."""
    shop = ShopDataset(spark, data_dir)
    statuses = {"closed_orders": "CLOSED", "open_orders": "OPEN"}
    summary = summarize_source(
        shop["shop_orders"],
        [shop["shop_order_items"]],
        ORDERS,
        INITIAL_LOAD_WINDOW.end,
        statuses,
    )
    return summary.withColumnRenamed("total_rows", "total_orders")


def restore_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived orders missing from the source, along with their lines, if the customer still exists."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "restore")
    archive_tables = {
        ORDERS.table: shop["archived_orders"],
        LINES.table: shop["archived_order_items"],
    }
    customer_fk_rule = ForeignKeyRule(
        "shop_customers", "customer_id", action="no_customer"
    )
    return restore(
        shop.source(workspace),
        archive_tables,
        ORDERS,
        f"{workspace}/recovery",
        [customer_fk_rule],
    )
