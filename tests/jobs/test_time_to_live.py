from __future__ import annotations

from pyspark.sql import functions as F

from frostline.jobs.time_to_live import EXPIRY, ExpiryRule, schedule_expiry
from frostline.operators.items import decode_keyed_records, get_current_items
from frostline.shop.dataset import ORDER_ITEM_SCHEMA
from frostline.sources.versioned import VersionedTables
from tests.builders import (
    parse_utc,
    make_export_lines,
    make_table_df,
    make_item,
    make_log_rows,
)
from tests.support import rows


def test_ttl_is_set_only_on_unchanged_items_and_cleared_by_legal_hold(spark, work):
    images = [
        {"Item": make_item(key, closed="2024-12-01T00:00:00Z")}
        for key in ("changed", "same")
    ]
    lines_df = make_table_df(
        spark, "kv_export_lines", make_export_lines("full", None, "2025-01-01", images)
    )
    items_df = get_current_items(
        decode_keyed_records(lines_df, ORDER_ITEM_SCHEMA), ORDER_ITEM_SCHEMA
    ).withColumn(EXPIRY, F.lit(None).cast("timestamp"))
    store = VersionedTables(spark, work)
    rule = ExpiryRule("shop_orders", F.lit(True), "closed_at", 90, 14)
    store.commit(
        store.add(
            "items",
            items_df.withColumn(
                "updated_at", F.expr("if(order_id = 'same', updated_at, NULL)")
            ),
        )
    )
    original_rows = rows(store.read("items").drop(EXPIRY))

    def run_ttl_job(run_id: str, legal_hold: bool):
        log_rows = make_log_rows(
            (
                "b1",
                "PUBLISHED",
                {"high_watermark": parse_utc("2025-01-01"), "legal_hold": legal_hold},
            )
        )
        decisions_df = rule.decide(
            items_df,
            make_table_df(spark, "batch_log", log_rows),
            parse_utc("2025-02-01"),
        )
        return rows(
            schedule_expiry(store, "items", ORDER_ITEM_SCHEMA, decisions_df, run_id),
            "order_id",
            EXPIRY,
        )

    assert run_ttl_job("first", legal_hold=False) == [
        ("changed", None),
        ("same", parse_utc("2025-03-01")),
    ]
    assert run_ttl_job("second", legal_hold=True) == [("changed", None), ("same", None)]
    assert store.progress == {"first": {"set": 2}, "second": {"held": 2}}
    assert rows(store.read("items").drop(EXPIRY)) == original_rows
