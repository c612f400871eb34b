"""Queries to archive, purge, restore and inspect order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.extended_json import Field
from frostline.functions.time import utc_month
from frostline.jobs.conditional import Collection
from frostline.jobs.documents import archive_documents
from frostline.operators import documents
from frostline.operators.documents import ID_COLUMNS
from frostline.plans.windows import start_of_utc_day, retention_cutoff
from frostline.session import durable, new_workspace_path
from frostline.shop.dataset import (
    COLD_WINDOW,
    HOT_RETENTION_DAYS,
    ORDER_DOCUMENT_SCHEMA,
    RUN_TIME,
    ShopDataset,
)
from frostline.sources.day_table import DayTable
from frostline.sources.versioned import VersionedTables
from frostline.streaming.documents import stream_document_queue

FEED = "doc_orders"
SNAPSHOT_TIME = "2025-01-15T03:00:00Z"
LINE_FIELDS = (Field("sku"), Field("quantity", "int"), Field("unit_price", "decimal"))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopDataset(spark, data_dir)["order_documents"]


def document_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive cold documents with a terminal status, partitioned by day, and return their typed columns."""
    workspace = new_workspace_path(spark, FEED)
    table = DayTable(spark, f"{workspace}/curated")
    archive_documents(
        _read_records(spark, data_dir),
        ORDER_DOCUMENT_SCHEMA,
        COLD_WINDOW.end,
        table,
        f"{workspace}/batch",
    )
    return table.read().drop("doc_json")


def _load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = documents.get_valid_records(
        _read_records(spark, data_dir),
        ORDER_DOCUMENT_SCHEMA.retention_fields,
        "doc_json",
    )
    return durable(records.withColumn("closed_month", utc_month("closed_at")))


def _create_live_collection(valid_records: DataFrame) -> Collection:
    """Create a writable copy of the collection with all records applied."""
    store = VersionedTables(
        valid_records.sparkSession, new_workspace_path(valid_records.sparkSession, FEED)
    )
    current_docs = documents.get_current_documents(
        valid_records.select(*ID_COLUMNS, "log_pos", "op", "doc_json", "closed_month")
    )
    store.commit(store.add("documents", current_docs, ["closed_month"]))
    return Collection(store, "documents", ID_COLUMNS, "log_pos")


def document_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the snapshot's cold documents from a copy of the collection, skipping any that have since changed."""
    valid_records = _load_valid_records(spark, data_dir)
    cutoff = start_of_utc_day(retention_cutoff(SNAPSHOT_TIME, HOT_RETENTION_DAYS))
    cold_docs = documents.get_snapshot_documents(valid_records.drop("doc_json")).filter(
        ORDER_DOCUMENT_SCHEMA.is_cold(cutoff)
    )
    outcomes = _create_live_collection(valid_records).purge(
        cold_docs, "cold_documents", order=["closed_at", *ID_COLUMNS]
    )
    return outcomes.select(*ID_COLUMNS, "closed_at", "batch_no", "outcome")


def document_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore documents deleted since the snapshot to a copy of the collection, without overwriting existing ones."""
    valid_records = _load_valid_records(spark, data_dir)
    outcomes = _create_live_collection(valid_records).restore(
        documents.get_snapshot_documents(valid_records), "snapshot"
    )
    return outcomes.withColumnsRenamed(
        {"log_pos": "archived_log_pos", "live_version": "live_log_pos"}
    )


def document_lines_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the order lines embedded in the current documents into a child table."""
    return documents.flatten_array(_read_records(spark, data_dir), "lines", LINE_FIELDS)


def document_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and value types of the landed documents."""
    return documents.profile_field_types(_read_records(spark, data_dir))


def document_reference_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renewal chains to their root order, to keep related orders together and detect broken references."""
    return documents.resolve_document_roots(_read_records(spark, data_dir), "renews")


def stream_archive_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and return documents in a terminal status with the date each becomes cold."""
    records = ShopDataset(spark, data_dir).stream("order_documents")
    return stream_document_queue(
        records,
        ORDER_DOCUMENT_SCHEMA,
        HOT_RETENTION_DAYS,
        RUN_TIME.date(),
        new_workspace_path(spark, "queue"),
    )
