"""Table schemas, entity definitions and job run times for the shop dataset."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.functions.attributes import Attribute
from frostline.functions.extended_json import Field
from frostline.plans.entity import Child, DocumentSchema, Entity, ItemSchema
from frostline.plans.windows import (
    DayRange,
    TimeWindow,
    start_of_utc_day,
    parse_instant,
    retention_cutoff,
)
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.relational import FolderSource
from frostline.streaming.files import read_file_stream

RUN_TIME = parse_instant("2025-07-01T02:00:00Z")
HOT_RETENTION_DAYS = 90
GRACE_PERIOD_DAYS = 45
DEEP_ARCHIVE_DAYS = 270

# Time windows covered by the initial load, the current archive, and the archive after today's run.
INITIAL_LOAD_WINDOW = TimeWindow.up_to("2024-10-01T09:45:00Z")
ARCHIVED_WINDOW = TimeWindow.up_to("2025-03-01T00:00:00Z")
COLD_WINDOW = TimeWindow.up_to(
    start_of_utc_day(retention_cutoff(RUN_TIME, HOT_RETENTION_DAYS))
)

PEAK_DAY = DayRange.of_day(date(2024, 11, 14))

# The correction batch ID sorts after every window's batch ID up to the run time.
CORRECTION_BATCH_ID = f"shop_orders-{RUN_TIME:%Y%m%d}c"

TERMINAL_STATUSES = ("CLOSED", "CANCELLED")

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "status",
    "amount",
    "currency",
    "created_at_utc",
    "closed_at_utc",
)
LINE_COLUMNS = ("order_item_id", "order_id", "sku", "quantity", "unit_price")

LINES = Child("shop_order_items", foreign_key="order_id", key="order_item_id")
ORDERS = Entity(
    "shop_orders",
    key="order_id",
    date_column="closed_at_utc",
    checksum_column="amount",
    children=(LINES,),
)

AMOUNT = Attribute("amount", "decimal")
ORDER_ID = Attribute("order_id")
ORDER_ITEM_SCHEMA = ItemSchema(
    attributes=(
        ORDER_ID,
        Attribute("created_at", "time"),
        Attribute("updated_at", "time", required=False),
        Attribute("closed_at", "time", required=False),
        Attribute("customer_id"),
        Attribute("status"),
        AMOUNT,
        Attribute("currency"),
    ),
    key=("order_id", "created_at"),
    version="updated_at",
    dates=("closed_at", "created_at"),
)

# Some producers sent amounts as strings and timestamps as epoch seconds; schema version 2 also accepts these.
_FALLBACK_KINDS = {
    "amount": ("decimal_text",),
    "updated_at": ("epoch_seconds",),
    "closed_at": ("epoch_seconds",),
}
LENIENT_ORDER_ITEM_SCHEMA = replace(
    ORDER_ITEM_SCHEMA,
    attributes=tuple(
        replace(attr, also=_FALLBACK_KINDS.get(attr.name, ()))
        for attr in ORDER_ITEM_SCHEMA.attributes
    ),
    number=2,
)

ORDER_DOCUMENT_SCHEMA = DocumentSchema(
    fields=(
        Field("customer_id", path="customer.id"),
        Field("status"),
        Field("amount", "decimal"),
        Field("currency"),
        Field("created_at", "time"),
        Field("updated_at", "time"),
        Field("closed_at", "time"),
        Field("signature", "binary"),
    ),
    date_column="closed_at",
    terminal_statuses=TERMINAL_STATUSES,
)

ORDER_DDL = (
    "order_id string, customer_id string, status string, amount decimal(18,2), currency string, "
    "created_at_utc timestamp, closed_at_utc timestamp"
)
LINE_DDL = "order_item_id bigint, order_id string, sku string, quantity int, unit_price decimal(18,2)"

TABLE_SCHEMAS = {
    "shop_customers": "customer_id string, full_name string, email string, country string, created_at_utc timestamp",
    "shop_orders": ORDER_DDL,
    "shop_order_items": LINE_DDL,
    "landed_orders": f"{ORDER_DDL}, load_file string",
    "archived_orders": f"{ORDER_DDL}, archive_batch_id string",
    "archived_order_items": f"{LINE_DDL}, archive_batch_id string",
    "order_changes": (
        f"change_seq bigint, op string, made_by string, committed_at timestamp, landed_at timestamp, {ORDER_DDL}"
    ),
    "kv_export_lines": "line_id bigint, export_id string, export_from timestamp, export_to timestamp, json_line string",
    "order_documents": "log_pos bigint, op string, landed_at timestamp, doc_json string",
    "archive_files": (
        "file_path string, archive_batch_id string, size_bytes bigint, modified_at timestamp, storage_class string, "
        "row_count bigint, min_event_at timestamp, max_event_at timestamp"
    ),
    "batch_log": (
        "log_id bigint, archive_batch_id string, feed string, status string, logged_at timestamp, "
        "low_watermark timestamp, high_watermark timestamp, date_column string, curated_path string, "
        "schema_version int, source_record_count bigint, archive_record_count bigint, legal_hold boolean, "
        "purged_record_count bigint, purge_conflict_count bigint, error_text string"
    ),
    "retention_policies": (
        "feed string, source_type string, ingest_mode string, purge_mode string, hot_retention_days int, "
        "grace_period_days int, archive_retention_years int, date_column string, curated_path string, "
        "bootstrap_cutoff timestamp"
    ),
}


def catalog_name(workspace: str) -> str:
    """Return a workspace-specific table name to avoid catalog collisions between runs."""
    return workspace.rsplit("/", 1)[1]


class ShopDataset:
    """The shop tables, each stored as a Parquet file or directory ``NAME.parquet`` in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def schema(self, table: str) -> StructType:
        return StructType.fromDDL(TABLE_SCHEMAS[table])

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return read_file_stream(self.spark, self.path(table), self.schema(table))

    def source(self, workspace: str | None = None) -> FolderSource:
        """Return the relational source: read-only by default, or a writable copy storing changes in ``workspace``."""
        tables = [*ORDERS.tables, "shop_customers"]
        paths, schemas = (
            {table: lookup(table) for table in tables}
            for lookup in (self.path, self.schema)
        )
        return FolderSource(
            self.spark, paths, workspace and f"{workspace}/source", schemas
        )

    def archive(self) -> Archive:
        """Return the archive written by previous runs."""
        archive_tables = {
            ORDERS.table: "archived_orders",
            LINES.table: "archived_order_items",
        }
        paths, schemas = (
            {table: lookup(name) for table, name in archive_tables.items()}
            for lookup in (self.path, TABLE_SCHEMAS.get)
        )
        return Archive(self.spark, paths, schemas)

    def control_log(self, workspace: str) -> ControlLog:
        """Return a control log that includes the existing history and writes new entries to ``workspace``."""
        return ControlLog(
            self.spark, f"{workspace}/control_log", history=self.path("batch_log")
        )
