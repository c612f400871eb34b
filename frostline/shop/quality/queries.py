"""Data quality checks for the relational archive: completeness, duplicates, control totals, drift and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.operators import reconciliation, verification
from frostline.operators.schemas import check_tables
from frostline.plans.windows import TimeWindow
from frostline.shop.dataset import (
    ARCHIVED_WINDOW,
    INITIAL_LOAD_WINDOW,
    LINES,
    ORDER_COLUMNS,
    ORDERS,
    ShopDataset,
)

PROPOSED_SCHEMA = (
    "order_id string, customer_id string, status string, amount decimal(20,4), currency string, "
    "created_at_utc timestamp, closed_at_utc timestamp, archive_batch_id string"
)


def _read_table_and_archive(
    spark: SparkSession, data_dir: str, table: str, window: TimeWindow
) -> list[DataFrame]:
    shop = ShopDataset(spark, data_dir)
    return [ORDERS.select(shop[name], window) for name in (table, "archived_orders")]


def missing_archive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source orders up to the watermark that are missing from the archive."""
    missing_orders = verification.find_missing_from_archive(
        *_read_table_and_archive(spark, data_dir, "shop_orders", ARCHIVED_WINDOW),
        [ORDERS.key],
    )
    return missing_orders.select("order_id", "closed_at_utc", "amount")


def duplicate_archive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders archived more than once and flag duplicates with conflicting values."""
    return reconciliation.duplicate_keys(
        ShopDataset(spark, data_dir)["archived_orders"], ORDERS.key, ORDER_COLUMNS
    )


def control_totals_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total amounts between source and archive, overall and by status, currency and day."""
    source, archive = _read_table_and_archive(
        spark, data_dir, "shop_orders", ARCHIVED_WINDOW
    )
    return verification.compare_control_totals(
        source, archive, ORDERS, ["status", "currency"]
    )


def archive_content_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source orders modified after they were archived, along with the changed columns."""
    shop = ShopDataset(spark, data_dir)
    return reconciliation.find_content_drift(
        shop["shop_orders"], shop["archived_orders"], ORDERS
    )


def child_archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with unarchived lines that a purge would lose, or with orphaned lines in the archive."""
    shop = ShopDataset(spark, data_dir)
    source_lines = shop["shop_order_items"]
    archived_lines = shop["archived_order_items"]
    return reconciliation.find_child_gaps(
        source_lines, shop["archived_orders"], archived_lines, ORDERS, LINES
    )


def landing_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List initial load rows whose occurrence counts differ between the landing zone and the archive."""
    return reconciliation.reconcile_landing(
        *_read_table_and_archive(spark, data_dir, "landed_orders", INITIAL_LOAD_WINDOW),
        ORDER_COLUMNS,
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order tables' actual Parquet schemas against a proposed schema."""
    shop = ShopDataset(spark, data_dir)
    table_names = ("shop_orders", "landed_orders", "archived_orders", "order_changes")
    tables = {name: spark.read.parquet(shop.path(name)) for name in table_names}
    return check_tables(tables, StructType.fromDDL(PROPOSED_SCHEMA))


def approx_key_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month as a cheap precheck before exact verification."""
    source, archive = _read_table_and_archive(
        spark, data_dir, "shop_orders", ARCHIVED_WINDOW
    )
    estimates = verification.estimate_distinct_keys(
        source, archive, ORDERS, "customer_id"
    )
    return estimates.withColumnRenamed("archive_owners", "archive_customers")
