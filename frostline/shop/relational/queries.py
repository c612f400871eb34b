"""Initial load, daily incremental loads and other pipelines that archive relational orders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.functions import masking
from frostline.functions.rows import TOTAL_TYPE, total_amount
from frostline.functions.time import DAY_COLUMNS, with_day_columns
from frostline.jobs.bootstrap import FIRST_LOAD_SUFFIX, full_load, publish_landing
from frostline.jobs.daily import Feed, PurgeMode
from frostline.jobs.extract import extract_in_chunks
from frostline.jobs.gate import publish_through_gate
from frostline.jobs.publish import publish_by_day, publish_masked, publish_validated
from frostline.jobs.windows import archive_window
from frostline.operators.children import total_child_count, with_child_counts
from frostline.operators.gate import BatchValidator
from frostline.operators.verification import DAY_CHECKS
from frostline.plans.windows import TimeWindow, parse_instant
from frostline.session import new_workspace_path
from frostline.shop.dataset import (
    ARCHIVED_WINDOW,
    COLD_WINDOW,
    TERMINAL_STATUSES,
    INITIAL_LOAD_WINDOW,
    HOT_RETENTION_DAYS,
    LINE_COLUMNS,
    LINES,
    ORDER_COLUMNS,
    ORDER_DDL,
    ORDERS,
    RUN_TIME,
    ShopDataset,
    catalog_name,
)
from frostline.sources.archive import Archive
from frostline.sources.catalog import register, smoke_test
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DayTable

TODAYS_WINDOW = TimeWindow(ARCHIVED_WINDOW.end, COLD_WINDOW.end)
HANDOVER_WINDOW_ENDS = (
    "2024-10-02T00:00:00Z",
    "2024-11-13T00:00:00Z",
    "2024-11-14T00:00:00Z",
    "2024-11-15T00:00:00Z",
)
MASKING_SALT = "archive-v1:"


def bootstrap_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders closed at least 90 days ago into the landing zone and return them with the cutoff used."""
    source = ShopDataset(spark, data_dir).source()
    landing_path = new_workspace_path(spark, "landing")
    return full_load(source, ORDERS, HOT_RETENTION_DAYS, RUN_TIME, landing_path)


def bootstrap_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial load from the landing zone as a day-partitioned catalog table and return its rows."""
    landing_path = ShopDataset(spark, data_dir).path("landed_orders")
    target_path = new_workspace_path(spark, "orders")
    table_name = catalog_name(target_path)
    return publish_landing(
        spark,
        landing_path,
        target_path,
        ORDERS.date_column,
        table_name=table_name,
        columns=ORDER_COLUMNS,
    ).read()


def bootstrap_daily_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial load and four incremental windows to one table, tagging each row with its run number.

    Windows end partway through a day or at midnight, so consecutive runs can share a day partition. No run
    overwrites another run's rows.
    """
    work_dir = new_workspace_path(spark, "handover")
    orders = replace(ORDERS, children=())
    control_log = ControlLog(spark, f"{work_dir}/control_log")
    curated = Archive.under(spark, f"{work_dir}/curated", orders)
    feed = Feed(
        orders.table,
        ShopDataset(spark, data_dir).source(),
        orders,
        control_log,
        curated,
        work_dir,
    )
    feed.load_first(INITIAL_LOAD_WINDOW.end, {"run_no": 1})
    for run_no, window_end in enumerate(HANDOVER_WINDOW_ENDS, 2):
        feed.advance_to(window_end, {"run_no": run_no})
    return curated.read(orders.table).select(
        "order_id", "amount", "closed_at_utc", "run_no", *DAY_COLUMNS
    )


def _archive_todays_window(spark: SparkSession, data_dir: str) -> Archive:
    work_dir = new_workspace_path(spark, "window")
    raw, curated = (
        Archive.under(spark, f"{work_dir}/{zone}", ORDERS)
        for zone in ("raw", "curated")
    )
    archive_window(
        ShopDataset(spark, data_dir).source(), ORDERS, TODAYS_WINDOW, [raw, curated]
    )
    return curated


def daily_window_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive today's window to both zones and return curated orders with line totals from the same day partition."""
    curated = _archive_todays_window(spark, data_dir)
    join_keys = [ORDERS.key, *DAY_COLUMNS]
    line_totals_df = (
        curated.table(LINES.table)
        .read()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("line_rows"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("line_value"),
        )
    )
    return (
        curated.table(ORDERS.table)
        .read()
        .join(line_totals_df, join_keys, "left")
        .select(
            *ORDER_COLUMNS,
            *DAY_COLUMNS,
            F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
            F.coalesce("line_value", F.lit(0)).cast(TOTAL_TYPE).alias("line_value"),
        )
    )


def daily_child_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive today's window and return its order lines, which are partitioned by the parent order's date."""
    return (
        _archive_todays_window(spark, data_dir)
        .table(LINES.table)
        .read()
        .select(*LINE_COLUMNS, *DAY_COLUMNS)
    )


def daily_archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end with purging enabled and return each order's final location and line count."""
    shop = ShopDataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "daily")
    source = shop.source(work_dir)
    control_log = shop.control_log(work_dir)
    raw, curated = (
        Archive.under(spark, f"{work_dir}/{zone}", ORDERS)
        for zone in ("raw", "curated")
    )
    catalog_prefix = f"{catalog_name(work_dir)}_"
    feed = Feed(
        ORDERS.table,
        source,
        ORDERS,
        control_log,
        curated,
        f"{work_dir}/purges",
        raw,
        catalog_prefix,
        PurgeMode.ON,
    )
    feed.run(shop["retention_policies"], RUN_TIME)

    def summarize_orders(
        location: str, orders_df: DataFrame, lines_df: DataFrame
    ) -> DataFrame:
        counts_df = with_child_counts(orders_df, ORDERS, {LINES: lines_df}).withColumn(
            "place", F.lit(location)
        )
        return counts_df.select(
            "order_id", "place", "amount", total_child_count(ORDERS).alias("line_rows")
        )

    source_df = summarize_orders(
        "source", *(source.table(name) for name in ORDERS.tables)
    )
    archive_df = summarize_orders(
        "archive",
        *(curated.read(name, like=shop.schema(name)) for name in ORDERS.tables),
    )
    return source_df.union(archive_df).withColumn(
        "watermark", F.lit(control_log.watermark(feed.name)).cast("timestamp")
    )


def eligible_terminal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select terminal-status orders by creation time instead of close time. Publish and purge use the same filter."""
    entity = replace(
        ORDERS, date_column="created_at_utc", terminal_statuses=TERMINAL_STATUSES
    )
    return with_day_columns(
        ShopDataset(spark, data_dir).source().select(entity, COLD_WINDOW),
        entity.date_column,
    )


def chunked_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cold orders to the landing zone in eight evenly sized chunks and return their ranges and totals."""
    landing_path = new_workspace_path(spark, "chunks")
    batch_id = f"{ORDERS.table}-{COLD_WINDOW.end:%Y%m%d}"
    manifest_df = extract_in_chunks(
        ShopDataset(spark, data_dir).source(),
        ORDERS,
        COLD_WINDOW,
        landing_path,
        batch_id,
        chunks=8,
    )
    range_columns = (
        "first_closed_at",
        "first_order_id",
        "last_closed_at",
        "last_order_id",
    )
    return manifest_df.toDF("chunk_no", "row_count", "total_amount", *range_columns)


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day of the initial load with the source, publishing matching days and quarantining the rest."""
    shop = ShopDataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "validated")
    results_df = publish_validated(
        ORDERS.select(shop["landed_orders"], INITIAL_LOAD_WINDOW),
        ORDERS.select(shop["shop_orders"], INITIAL_LOAD_WINDOW),
        ORDERS,
        ["status", "currency"],
        StructType.fromDDL(ORDER_DDL),
        DayTable(spark, f"{work_dir}/curated"),
        f"{work_dir}/first_load",
        ORDERS.table + FIRST_LOAD_SUFFIX,
    )
    outcome_columns = "state", "published_rows", "quarantined_rows"
    return results_df.selectExpr(
        "business_day AS closed_day",
        "staged_rows",
        "source_rows",
        *DAY_CHECKS,
        *outcome_columns,
    )


def batch_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each order batch, run all six checks against its window, and publish the batches that pass every check."""
    shop = ShopDataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "gate")
    return publish_through_gate(
        shop["archived_orders"],
        shop["shop_orders"],
        BatchValidator.of(ORDERS, ["status", "currency"]),
        ORDERS.table,
        shop.control_log(work_dir),
        DayTable(spark, f"{work_dir}/curated"),
        f"{work_dir}/run",
    )


def register_catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register pre-2025 partitions, add the later ones, and return per-partition totals from the catalog table."""
    orders_df = ShopDataset(spark, data_dir)["archived_orders"]
    path = new_workspace_path(spark, "orders")
    table_name = catalog_name(path)
    is_before_cutoff = F.col(ORDERS.date_column) < parse_instant("2025-01-01T00:00:00Z")
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        table = publish_by_day(orders_df.filter(batch_filter), ORDERS.date_column, path)
        register(table, table_name)
    smoke_test(table, table_name)
    partitions = spark.table(table_name).groupBy(*DAY_COLUMNS)
    return partitions.agg(
        F.count("*").alias("row_count"), total_amount("amount").alias("total_amount")
    )


def mask_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers with their names and email addresses replaced by deterministic tokens."""
    masks = {
        "full_name": ("name_token", masking.token),
        "email": ("email_token", masking.email_token),
    }
    customers_df = ShopDataset(spark, data_dir)["shop_customers"]
    return publish_masked(
        customers_df, masks, MASKING_SALT, new_workspace_path(spark, "customers")
    )
