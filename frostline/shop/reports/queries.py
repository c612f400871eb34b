"""Saved reports, unified views and capacity planning metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE
from frostline.functions.time import utc_month, with_day_columns
from frostline.jobs.merge import DailySummary
from frostline.jobs.publish import publish_by_day
from frostline.operators import documents, items, lifecycle, views
from frostline.operators.versions import BATCH_ID_COLUMN, get_latest_archived_records
from frostline.plans.windows import DayRange
from frostline.session import new_workspace_path
from frostline.shop.dataset import (
    ARCHIVED_WINDOW,
    COLD_WINDOW,
    DEEP_ARCHIVE_DAYS,
    TERMINAL_STATUSES,
    HOT_RETENTION_DAYS,
    LINES,
    ORDER_DOCUMENT_SCHEMA,
    ORDER_ITEM_SCHEMA,
    ORDERS,
    PEAK_DAY,
    RUN_TIME,
    ShopDataset,
)
from frostline.sources.versioned import VersionedTables

RETENTION_CANDIDATES = (7, 30, 60, 90, 180, 365)


def build_day_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived orders by day and return counts and totals by status, reading only the peak day's partition."""
    orders_df = ShopDataset(spark, data_dir)["archived_orders"]
    table = publish_by_day(
        orders_df, ORDERS.date_column, new_workspace_path(spark, "orders")
    )
    return views.summarize_by_status(table.read(PEAK_DAY))


def preview_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 archived orders of the peak day, reading only that day."""
    orders_df = ShopDataset(spark, data_dir).archive().rows_of(ORDERS, PEAK_DAY)
    return views.preview(
        with_day_columns(orders_df, ORDERS.date_column), [ORDERS.key, BATCH_ID_COLUMN]
    )


def get_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer's archived orders for Q1 2025, reading only those months."""
    orders_df = (
        ShopDataset(spark, data_dir)
        .archive()
        .rows_of(ORDERS, DayRange.of_months(2025, 1, 3))
    )
    return orders_df.filter("customer_id = 'C-700'").select(
        "order_id", "status", "amount", "currency", "closed_at_utc"
    )


def get_published_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, from published batches only."""
    shop = ShopDataset(spark, data_dir)
    return views.published_rows(shop["archived_orders"], shop["batch_log"], ORDERS.key)


def add_canonical_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the metadata columns that all feeds share to every archived order."""
    shop = ShopDataset(spark, data_dir)
    source_metadata = views.SourceMetadata("shop", "relational", "orders")
    return views.with_archive_metadata(
        shop["archived_orders"], shop["batch_log"], ORDERS, source_metadata
    )


def union_hot_cold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union recent source orders with older archived orders, using the watermark as the boundary."""
    shop = ShopDataset(spark, data_dir)
    return views.union_hot_and_cold(
        shop["shop_orders"], shop["archived_orders"], ORDERS, ARCHIVED_WINDOW.end
    )


def build_hot_cold_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closed orders, customers, revenue and units by month, country and currency across source and archive."""
    shop = ShopDataset(spark, data_dir)
    orders_df = views.merge_source_and_archive(
        shop["shop_orders"].drop("created_at_utc"), shop["archived_orders"], ORDERS.key
    )
    source_lines_df = shop["shop_order_items"].select(LINES.key, "order_id", "quantity")
    lines_df = views.merge_source_and_archive(
        source_lines_df, shop["archived_order_items"], LINES.key
    )
    closed_orders_df = (
        orders_df.filter("status = 'CLOSED' AND closed_at_utc IS NOT NULL")
        .join(
            lines_df.groupBy("order_id").agg(F.sum("quantity").alias("units")),
            "order_id",
            "left",
        )
        .withColumn("month_start", utc_month("closed_at_utc"))
    )
    group_columns = ["month_start", "currency"]
    measures = {"revenue": F.col("amount"), "units": F.coalesce("units", F.lit(0))}
    return views.aggregate_by_owner_group(
        closed_orders_df,
        shop["shop_customers"],
        "customer_id",
        "country",
        group_columns,
        measures,
    ).selectExpr(
        "month_start",
        "country",
        "currency",
        "rows AS order_count",
        "owners AS customer_count",
        f"cast(revenue AS {TOTAL_TYPE})",
        "units",
    )


def build_multi_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize terminal-status orders from all three sources by month, using their common columns."""
    shop = ShopDataset(spark, data_dir)
    common_columns = ("status", "currency", "amount", "closed_at")
    relational_df = shop["archived_orders"].withColumnRenamed(
        ORDERS.date_column, "closed_at"
    )
    kv_df = items.decode_keyed_records(shop["kv_export_lines"], ORDER_ITEM_SCHEMA)
    kv_df = kv_df.select(
        *ORDER_ITEM_SCHEMA.key,
        *items.version_order_columns(ORDER_ITEM_SCHEMA),
        "is_delete",
        *common_columns,
    )
    valid_documents_df = documents.get_valid_records(
        shop["order_documents"], ORDER_DOCUMENT_SCHEMA.only(*common_columns)
    )
    sources = {
        "relational": get_latest_archived_records(
            relational_df, ORDERS.key, *common_columns
        ),
        "keyvalue": items.get_current_items(kv_df, ORDER_ITEM_SCHEMA),
        "document": documents.get_current_documents(valid_documents_df),
    }
    return views.summarize_finished_by_month(sources, TERMINAL_STATUSES)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from pre-2025 batches, refresh it with the remaining batches, and return it."""
    archive_df = ShopDataset(spark, data_dir)["archived_orders"]
    store = VersionedTables(spark, new_workspace_path(spark, "summary"))
    summary = DailySummary(store, "daily", ORDERS, ["status", "currency"])
    summary.refresh(archive_df.filter(F.col(BATCH_ID_COLUMN) < "shop_orders-2025"))
    summary.refresh(archive_df)
    return summary.read().withColumnsRenamed(
        {"business_day": "closed_day", "row_count": "order_count"}
    )


def classify_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each known order a lifecycle stage, from hot to expired."""
    shop = ShopDataset(spark, data_dir)
    policy = lifecycle.LifecyclePolicy(
        HOT_RETENTION_DAYS, DEEP_ARCHIVE_DAYS, retention_years=1
    )
    order_dfs = (
        shop[name] for name in ("shop_orders", "landed_orders", "archived_orders")
    )
    return lifecycle.assign_lifecycle_stages(*order_dfs, ORDERS, policy, RUN_TIME)


def measure_archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly backlog of eligible but unarchived orders, including the age of the oldest."""
    shop = ShopDataset(spark, data_dir)
    child_dfs = {LINES: shop["shop_order_items"]}
    backlog_df = lifecycle.compute_archive_backlog(
        shop["shop_orders"],
        shop["archived_orders"],
        child_dfs,
        ORDERS,
        COLD_WINDOW.end,
        RUN_TIME,
    )
    return backlog_df.withColumnsRenamed(
        {
            "due_rows": "due_orders",
            "backlog_rows": "backlog_orders",
            "oldest_at": "oldest_closed_at",
        }
    )


def compare_retention_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six hot retention periods by the volume archived and the number of orders with late updates."""
    shop = ShopDataset(spark, data_dir)
    orders_df = shop["shop_orders"]
    child_dfs = {LINES: shop["shop_order_items"]}
    options_df = lifecycle.evaluate_retention_options(
        orders_df,
        child_dfs,
        shop["order_changes"],
        ORDERS,
        RETENTION_CANDIDATES,
        RUN_TIME,
    )
    return options_df.withColumnsRenamed(
        {"cold_rows": "cold_orders", "late_changed_rows": "late_changed_orders"}
    )


def forecast_archive_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast order and line volumes for the next 12 months from the trend of the previous 14."""
    shop = ShopDataset(spark, data_dir)
    history_range = DayRange(date(2024, 1, 1), date(2025, 2, 28))
    volume_df = lifecycle.compute_daily_volume(
        shop["archived_orders"], shop["archived_order_items"], ORDERS, LINES
    )
    return lifecycle.forecast_growth(
        volume_df,
        {"orders": "rows", "lines": "lines"},
        history_range,
        date(2025, 3, 1),
        months=12,
    )
