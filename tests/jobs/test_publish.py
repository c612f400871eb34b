from __future__ import annotations

from pathlib import Path

import pytest

from frostline.errors import SchemaMismatch
from frostline.functions import masking
from frostline.jobs.publish import (
    publish_by_day,
    publish_corrections,
    publish_masked,
    publish_validated,
)
from frostline.shop.dataset import ORDERS
from frostline.sources.day_table import DayTable
from tests.builders import parse_utc, make_change, make_table_df, with_batch_id, order
from tests.support import rows, values


def test_publishes_only_reconciled_days_and_retries_without_duplicates_or_data_loss(
    spark, work
):
    valid_order = order("sound", "2024-05-01")
    stale_order = order("stale", "2024-05-02")
    source_df = make_table_df(
        spark, "shop_orders", [valid_order, {**stale_order, "currency": "EUR"}]
    )
    landing_df = make_table_df(
        spark, "shop_orders", [valid_order, valid_order, stale_order]
    )
    curated = DayTable(spark, f"{work}/curated")
    with pytest.raises(SchemaMismatch, match="status missing"):
        publish_validated(
            landing_df.drop("status"),
            source_df,
            ORDERS,
            ["currency"],
            source_df.schema,
            curated,
            work,
            "b1",
        )
    publish_validated(
        landing_df,
        source_df,
        ORDERS,
        ["currency"],
        source_df.schema,
        curated,
        work,
        "b1",
    )
    next_batch_df = make_table_df(
        spark, "shop_orders", [order("later", "2024-05-01T15:00")]
    )
    publish_by_day(next_batch_df, "closed_at_utc", curated.path, "b2")
    report_df = publish_validated(
        landing_df,
        source_df,
        ORDERS,
        ["currency"],
        source_df.schema,
        curated,
        work,
        "b1",
    )
    outcomes = rows(report_df, "state", "published_rows", "quarantined_rows")
    assert outcomes == [("PUBLISHED", 1, 0), ("VALIDATION_FAILED", 0, 1)]
    assert values(curated.read(), "order_id") == ["later", "sound"]
    assert values(
        spark.read.parquet(f"{work}/quarantine/reason=totals_equal"), "order_id"
    ) == ["stale"]


def test_masked_output_contains_no_plaintext_values_or_salt(spark, work):
    # The customer and salt are synthetic test data.
    customers_df = make_table_df(
        spark,
        "shop_customers",
        [{"customer_id": "C-1", "full_name": "Quixley Vandersnoot"}],
    )
    with pytest.raises(SchemaMismatch, match="fullname"):
        publish_masked(
            customers_df, {"fullname": ("name_token", masking.token)}, "pepper-42", work
        )
    masked_df = publish_masked(
        customers_df, {"full_name": ("name_token", masking.token)}, "pepper-42", work
    )
    output_bytes = b"".join(file.read_bytes() for file in Path(work).iterdir())
    assert "full_name" not in masked_df.columns and b"C-1" in output_bytes
    assert b"Quixley" not in output_bytes and b"pepper-42" not in output_bytes


def test_correction_batch_is_logged_once_without_advancing_watermark(shop_with, work):
    shop = shop_with(
        archived_orders=with_batch_id(
            "b1", order("a", "2024-05-01"), order("same", "2024-05-01")
        ),
        order_changes=[
            make_change(1, "U", order("a", "2024-05-01", "11.00")),
            make_change(2, "U", order("same", "2024-05-01")),
        ],
    )
    changes_df = shop["order_changes"]
    archive_df = shop["archived_orders"]
    control_log = shop.control_log(work)
    for _ in range(2):
        corrections_df = publish_corrections(
            changes_df,
            archive_df,
            ORDERS,
            parse_utc("2024-06-01"),
            work,
            "b2",
            control_log,
        )
    assert rows(corrections_df, "order_id", "correction", "replaces_batch_id") == [
        ("a", "update", "b1")
    ]
    assert values(
        control_log.read().filter("status = 'PUBLISHED'"), "archive_record_count"
    ) == [1]
    assert control_log.watermark(ORDERS.table) is None
