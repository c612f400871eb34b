"""CDC queries for the relational orders: replicas, version history, merges and metrics."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE, union_by_name
from frostline.jobs.merge import MergedTable
from frostline.jobs.publish import publish_corrections
from frostline.jobs.replica import SNAPSHOT_POSITION, Replica
from frostline.operators import changes
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.windows import parse_instant
from frostline.session import durable, new_workspace_path
from frostline.shop.dataset import (
    ARCHIVED_WINDOW,
    CORRECTION_BATCH_ID,
    ORDER_COLUMNS,
    ORDERS,
    ShopDataset,
    catalog_name,
)
from frostline.sources.versioned import VersionedTables
from frostline.streaming.changes import stream_hourly_metrics, stream_to_replica

# Inclusive landing-time cutoffs for the merge batches; a final batch merges the remaining changes.
MERGE_TIMES = ("2025-03-01T00:00:00Z", "2025-05-01T00:00:00Z")
BUSINESS_DATE_COLUMNS = ("closed_at_utc", "created_at_utc")


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current state of the orders from the change log."""
    return changes.build_current_state(
        ShopDataset(spark, data_dir)["order_changes"], ORDERS.key, ORDER_COLUMNS
    )


def cdc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order version with its validity interval. A purge does not close a version."""
    return changes.build_version_history(
        ShopDataset(spark, data_dir)["order_changes"], ORDERS.key, ORDER_COLUMNS
    )


def cdc_replica_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that differ between the change log and the live source."""
    shop = ShopDataset(spark, data_dir)
    return changes.find_replica_mismatches(
        shop["order_changes"], shop["shop_orders"], ORDERS.key
    )


def cdc_merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge business changes into the archived orders in three batches by landing time and return the result."""
    shop = ShopDataset(spark, data_dir)
    landed_at = F.col("landed_at")
    store = VersionedTables(spark, new_workspace_path(spark, "merged"))
    table = MergedTable(
        store, "orders", ORDERS.key, ORDER_COLUMNS, BUSINESS_DATE_COLUMNS
    )
    table.start_from(shop["archived_orders"])
    cutoff_filters = [
        F.lit(False),
        *(landed_at <= parse_instant(cutoff) for cutoff in MERGE_TIMES),
        F.lit(True),
    ]
    table.apply(
        *(
            shop["order_changes"].filter(current & ~previous)
            for previous, current in pairwise(cutoff_filters)
        )
    )
    return table.read()


def merged_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily order totals in SQL: initially, after the first merge, and during and after the second."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "merged")
    store = VersionedTables(spark, workspace)
    table_name = catalog_name(workspace)
    table = MergedTable(
        store, "orders", ORDERS.key, ORDER_COLUMNS, BUSINESS_DATE_COLUMNS, table_name
    )
    is_early = F.col("landed_at") < parse_instant("2025-04-01T00:00:00Z")
    early_changes = shop["order_changes"].filter(is_early)
    late_changes = shop["order_changes"].filter(~is_early)
    stages = {
        "base": partial(table.start_from, shop["archived_orders"]),
        "first": partial(table.apply, early_changes),
        "interrupted": partial(table.prepare, late_changes),
        "second": partial(table.apply, late_changes),
    }
    stage_totals = []
    for stage, run_stage in stages.items():
        run_stage()
        totals = spark.sql(f"""
            SELECT '{stage}' AS stage, coalesce(string(business_day), '') AS business_day, count(*) AS row_count,
                   CAST(coalesce(sum(amount), 0) AS {TOTAL_TYPE}) AS total_amount
            FROM {table_name} GROUP BY ALL
            """)
        stage_totals.append(durable(totals))
    return union_by_name(stage_totals)


def cdc_rebootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a replica that missed changes from a snapshot, replay the old log, and return each order's repair."""
    shop = ShopDataset(spark, data_dir)
    store = VersionedTables(spark, new_workspace_path(spark, "replica"))
    replica = Replica(store, ORDERS.key, ORDER_COLUMNS)
    change_log = shop["order_changes"]
    replica.apply(change_log)
    (snapshot_position,) = change_log.agg(F.max(changes.SEQUENCE_COLUMN)).first()
    repairs = replica.reload(
        shop["shop_orders"], snapshot_position, totals=[ORDERS.checksum_column]
    )
    replica.apply(change_log)
    live_orders = replica.table.read().filter("row_state = 'live'")
    return repairs.join(live_orders, ORDERS.key, "left").select(
        *ORDER_COLUMNS, "repair", SNAPSHOT_POSITION
    )


def correction_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish late-arriving changes for already archived days as a new batch."""
    shop = ShopDataset(spark, data_dir)
    workspace = new_workspace_path(spark, "corrections")
    batch_id = CORRECTION_BATCH_ID
    control_log = shop.control_log(workspace)
    batch = publish_corrections(
        shop["order_changes"],
        shop["archived_orders"],
        ORDERS,
        ARCHIVED_WINDOW.end,
        f"{workspace}/curated",
        batch_id,
        control_log,
    )
    return batch.drop(BATCH_ID_COLUMN)


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail CDC capture lag per day."""
    return changes.compute_daily_lag(ShopDataset(spark, data_dir)["order_changes"])


def stream_cdc_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes into a replica and return it, including deleted and purged orders."""
    stream = ShopDataset(spark, data_dir).stream("order_changes")
    return stream_to_replica(
        stream, ORDERS.key, ORDER_COLUMNS, new_workspace_path(spark, "replica")
    )


def stream_change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes and return the stored hourly throughput and lag metrics."""
    return stream_hourly_metrics(
        ShopDataset(spark, data_dir).stream("order_changes"),
        new_workspace_path(spark, "metrics"),
    )
