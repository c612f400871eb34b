"""Queries to archive, merge, purge, restore and inspect orders exported from the key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.attributes import Attribute
from frostline.functions.time import utc_month
from frostline.jobs import exports, quarantine
from frostline.jobs.conditional import Collection
from frostline.jobs.time_to_live import EXPIRY, ExpiryRule, schedule_expiry
from frostline.operators import items, views
from frostline.operators.nesting import flatten_nested
from frostline.plans.windows import DayRange, retention_cutoff
from frostline.session import durable, new_workspace_path
from frostline.shop.dataset import (
    AMOUNT,
    TERMINAL_STATUSES,
    HOT_RETENTION_DAYS,
    LENIENT_ORDER_ITEM_SCHEMA,
    ORDER_ID,
    ORDER_ITEM_SCHEMA,
    PEAK_DAY,
    RUN_TIME,
    ShopDataset,
    catalog_name,
)
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DayTable
from frostline.sources.exports import (
    write_landing_lines,
    list_landed_exports,
    read_landed_lines,
)
from frostline.sources.versioned import VersionedTables
from frostline.streaming.exports import stream_exports

FEED = "kv_orders"
FULL_EXPORT_TIME = "2025-03-01T00:55:00Z"
EXPIRY_GRACE_DAYS = 14


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopDataset(spark, data_dir)["kv_export_lines"]


def _create_item_archive(spark: SparkSession) -> exports.ItemArchive:
    workspace = new_workspace_path(spark, FEED)
    curated_table = DayTable(spark, f"{workspace}/curated")
    return exports.ItemArchive(
        curated_table,
        ORDER_ITEM_SCHEMA,
        f"{workspace}/quarantine",
        catalog_name(workspace),
    )


def build_archive(lines: DataFrame) -> DayTable:
    """Build an append-only archive from the export lines in a new workspace."""
    archive = _create_item_archive(lines.sparkSession)
    archive.append_lines(lines)
    return archive.table


def kv_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports as gzip JSON, decode them into the day-partitioned archive, and return its rows."""
    landing_path = new_workspace_path(spark, "landing")
    write_landing_lines(_read_export_lines(spark, data_dir), landing_path)
    return build_archive(read_landed_lines(spark, landing_path)).read()


def kv_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exports in order from their landing directories and return each outcome and resulting watermark."""
    lines = _read_export_lines(spark, data_dir)
    landing_path = new_workspace_path(spark, "landing")
    write_landing_lines(lines, landing_path)
    control_log = ControlLog(spark, new_workspace_path(spark, "control_log"))
    return _create_item_archive(spark).run(
        list_landed_exports(lines, landing_path), control_log, FEED
    )


def kv_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total the archived versions for March 2025 by status, reading only that month's partitions."""
    return views.summarize_by_status(
        build_archive(_read_export_lines(spark, data_dir)).read(
            DayRange.of_months(2025, 3)
        )
    )


def kv_day_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 archived versions for the peak day, reading only that day's partition."""
    return views.preview(
        build_archive(_read_export_lines(spark, data_dir)).read(PEAK_DAY),
        [*ORDER_ITEM_SCHEMA.key, "export_id"],
    )


def kv_merge_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports sequentially, including deletes, and return the remaining live items."""
    store = VersionedTables(spark, new_workspace_path(spark, FEED))
    return exports.merge_exports(
        _read_export_lines(spark, data_dir), ORDER_ITEM_SCHEMA, store, "items"
    )


def _prepare_live_and_archived(
    spark: SparkSession, data_dir: str
) -> tuple[Collection, DataFrame]:
    """Return a writable copy of the table with all exports applied, and the items archived by the full export."""
    records = durable(
        items.decode_keyed_records(
            _read_export_lines(spark, data_dir), ORDER_ITEM_SCHEMA
        )
    )
    live_items, archived_items = (
        items.get_current_items(df, ORDER_ITEM_SCHEMA).select(
            *ORDER_ITEM_SCHEMA.columns, utc_month("closed_at").alias("closed_month")
        )
        for df in (records, records.filter("export_from IS NULL AND NOT is_delete"))
    )
    store = VersionedTables(spark, new_workspace_path(spark, FEED))
    store.commit(store.add("items", live_items, ["closed_month"]))
    return (
        Collection(store, "items", ORDER_ITEM_SCHEMA.key, ORDER_ITEM_SCHEMA.version),
        archived_items,
    )


def _select_outcomes_with_versions(outcomes: DataFrame) -> DataFrame:
    version_exprs = (
        "updated_at AS archived_updated_at",
        "live_version AS live_updated_at",
    )
    return outcomes.selectExpr(*ORDER_ITEM_SCHEMA.key, *version_exprs, "outcome")


def kv_conditional_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the full export's cold items from a copy of the live table, skipping any that have since changed."""
    live_table, archived_items = _prepare_live_and_archived(spark, data_dir)
    cutoff = retention_cutoff(FULL_EXPORT_TIME, HOT_RETENTION_DAYS)
    cold_items = archived_items.filter(
        F.col("status").isin(*TERMINAL_STATUSES) & (F.col("closed_at") <= cutoff)
    )
    return _select_outcomes_with_versions(
        live_table.purge(
            cold_items.select(*live_table.keys, live_table.version), "cold_items"
        )
    )


def kv_ttl_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a TTL on terminal items in a copy of the live table once their export is published and past its grace period."""
    shop = ShopDataset(spark, data_dir)
    store = VersionedTables(spark, new_workspace_path(spark, FEED))
    live_items = items.get_current_items(
        items.decode_keyed_records(shop["kv_export_lines"], ORDER_ITEM_SCHEMA),
        ORDER_ITEM_SCHEMA,
    )
    store.commit(
        store.add("items", live_items.withColumn(EXPIRY, F.lit(None).cast("timestamp")))
    )
    rule = ExpiryRule(
        FEED,
        F.col("status").isin(*TERMINAL_STATUSES),
        "closed_at",
        HOT_RETENTION_DAYS,
        EXPIRY_GRACE_DAYS,
    )
    expiry_decisions = rule.decide(store.read("items"), shop["batch_log"], RUN_TIME)
    return schedule_expiry(
        store, "items", ORDER_ITEM_SCHEMA, expiry_decisions, f"expiry_{RUN_TIME:%Y%m%d}"
    )


def kv_restore_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore items deleted since the full export to a copy of the live table, without overwriting existing ones."""
    live_table, archived_items = _prepare_live_and_archived(spark, data_dir)
    return _select_outcomes_with_versions(
        live_table.restore(archived_items, "full_export")
    )


def kv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid lines and return the quarantined lines, each with a single rejection reason."""
    workspace = new_workspace_path(spark, FEED)
    quarantine.stage_lines(
        _read_export_lines(spark, data_dir),
        ORDER_ITEM_SCHEMA,
        f"{workspace}/staging",
        f"{workspace}/quarantine",
    )
    return quarantine.read_quarantine(spark, f"{workspace}/quarantine")


def kv_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines, then release those that are valid under the more lenient schema version 2."""
    workspace = new_workspace_path(spark, FEED)
    quarantine.stage_lines(
        _read_export_lines(spark, data_dir),
        ORDER_ITEM_SCHEMA,
        f"{workspace}/staging",
        f"{workspace}/quarantine",
    )
    return quarantine.replay_quarantine(
        spark,
        f"{workspace}/quarantine",
        f"{workspace}/staging",
        LENIENT_ORDER_ITEM_SCHEMA,
    )


def kv_decode_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode optional attributes (boolean, set, binary, map entry and list), distinguishing null from missing."""
    coupon = Attribute("coupon")
    columns = {
        "gift": Attribute("gift", "boolean").decode("image"),
        "coupon": coupon.decode("image"),
        "coupon_state": coupon.state("image"),
        "tags": Attribute("tags", "text_set").decode("image"),
        "weights": Attribute("weights", "decimal_set").decode("image"),
        "receipt": Attribute("receipt", "binary").decode("image"),
        "seals": Attribute("seals", "binary_set").decode("image"),
        "shipping_country": Attribute("country").decode(
            Attribute("shipping", "map").decode("image")
        ),
        "scan_count": F.array_size(Attribute("scans", "list").decode("image")),
    }
    return items.decode_attributes(_read_export_lines(spark, data_dir), columns)


def kv_unknown_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each image's undeclared attributes into a single JSON column."""
    return items.collect_unknown_attributes(
        _read_export_lines(spark, data_dir), ORDER_ITEM_SCHEMA, identify_by=ORDER_ID
    )


def kv_flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested maps and lists into one row per leaf value."""
    return flatten_nested(_read_export_lines(spark, data_dir))


def kv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attribute names and type tags against the declared schema."""
    return items.profile_attributes(
        _read_export_lines(spark, data_dir), ORDER_ITEM_SCHEMA
    )


def kv_export_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's snapshots, inserts, updates, deletes and rejects, with its net change in amount."""
    return items.summarize_changes(_read_export_lines(spark, data_dir), AMOUNT)


def kv_image_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incremental records whose old image does not match the item's previously exported state."""
    return items.find_broken_image_chains(
        _read_export_lines(spark, data_dir), ORDER_ITEM_SCHEMA
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines into the archive and return the deduplicated item versions."""
    lines = ShopDataset(spark, data_dir).stream("kv_export_lines")
    workspace = new_workspace_path(spark, FEED)
    return stream_exports(
        lines, ORDER_ITEM_SCHEMA, f"{workspace}/curated", f"{workspace}/stream"
    )
