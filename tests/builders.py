"""Test data builders for the shop tables. All values are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.session import create_small_df
from frostline.shop.dataset import TABLE_SCHEMAS, ShopDataset


def parse_utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(order_id, closed, amount="10.00", **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "C-1",
        "status": "CLOSED" if closed else "OPEN",
        "amount": Decimal(amount),
        "currency": "USD",
        "created_at_utc": parse_utc("2024-01-01"),
        "closed_at_utc": parse_utc(closed),
        **overrides,
    }


def make_order_line(line_id, order_id, **overrides) -> dict:
    return {
        "order_item_id": line_id,
        "order_id": order_id,
        "sku": "S",
        "quantity": 1,
        "unit_price": 2,
        **overrides,
    }


def with_batch_id(batch_id, *records) -> list[dict]:
    return [{**record, "archive_batch_id": batch_id} for record in records]


def make_change(
    sequence, op, row, committed="2025-01-01T10:00", landed=None, made_by="app"
) -> dict:
    values = {"order_id": row} if isinstance(row, str) else row
    timestamps = {
        "committed_at": parse_utc(committed),
        "landed_at": parse_utc(landed or committed),
    }
    return {
        "change_seq": sequence,
        "op": op,
        "made_by": made_by,
        **timestamps,
        **values,
    }


def make_log_rows(*entries) -> list[dict]:
    """Build log rows with sequential IDs from tuples of batch ID, status and an optional dict of column overrides."""
    defaults = {"feed": "shop_orders", "logged_at": parse_utc("2025-01-01")}
    return [
        {
            **defaults,
            "log_id": log_id,
            "archive_batch_id": batch_id,
            "status": status,
            **dict(*overrides),
        }
        for log_id, (batch_id, status, *overrides) in enumerate(entries, 1)
    ]


def policy(feed="shop_orders", **overrides) -> dict:
    settings = {
        "hot_retention_days": 90,
        "date_column": "closed_at_utc",
        "curated_path": f"curated/{feed}",
    }
    return {
        "feed": feed,
        "source_type": "relational",
        "ingest_mode": "batch",
        **settings,
        **overrides,
    }


def make_item_key(order_id, created="2024-11-01T00:00:00Z") -> dict:
    return {"order_id": {"S": order_id}, "created_at": {"S": created}}


def make_item(
    order_id, updated="2024-11-02T00:00:00Z", closed=None, **overrides
) -> dict:
    timestamps = {
        name: {"S": text}
        for name, text in (("updated_at", updated), ("closed_at", closed))
        if text
    }
    strings = {
        "customer_id": {"S": "C-1"},
        "status": {"S": "CLOSED" if closed else "OPEN"},
        "currency": {"S": "USD"},
    }
    return {
        **make_item_key(order_id),
        **timestamps,
        **strings,
        "amount": {"N": "10"},
        **overrides,
    }


def make_export_lines(export_id, start, end, records, first_id=1) -> list[dict]:
    metadata = {
        "export_id": export_id,
        "export_from": parse_utc(start),
        "export_to": parse_utc(end),
    }
    return [
        {"line_id": n, **metadata, "json_line": as_text(record)}
        for n, record in enumerate(records, first_id)
    ]


def make_document(id_value, closed=None, **overrides) -> dict:
    state = (
        {"status": "CLOSED", "closed_at": {"$date": closed}}
        if closed
        else {"status": "OPEN"}
    )
    return {
        "_id": id_value,
        **state,
        "amount": {"$numberDecimal": "10.00"},
        "currency": "USD",
        **overrides,
    }


def record(log_pos, op, content) -> dict:
    return {
        "log_pos": log_pos,
        "op": op,
        "landed_at": parse_utc("2025-01-15"),
        "doc_json": as_text(content),
    }


def as_text(content) -> str:
    return content if isinstance(content, str) else json.dumps(content)


def make_table_df(spark, table: str, records):
    return create_small_df(spark, records, TABLE_SCHEMAS[table])


def write_table(path: Path, table: str, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        ),
        path,
    )


def shop_with(spark, folder: Path, **tables) -> ShopDataset:
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return ShopDataset(spark, str(folder))
