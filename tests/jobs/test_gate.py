from __future__ import annotations

from pathlib import Path

import pytest

from frostline.jobs import gate
from frostline.operators.gate import BatchValidator
from frostline.shop.dataset import ORDERS
from frostline.sources.day_table import DayTable
from tests.builders import parse_utc, with_batch_id, make_log_rows, order
from tests.support import rows, stopped_at, values

A, B, C = (order(key, f"2024-05-0{day}T12:00") for day, key in enumerate("abc", 1))


def make_watermarks(day: int) -> dict:
    return {
        "low_watermark": parse_utc(f"2024-05-0{day}"),
        "high_watermark": parse_utc(f"2024-05-0{day + 1}"),
    }


@pytest.fixture
def shop(shop_with):
    return shop_with(
        shop_orders=[A, B, C],
        archived_orders=[
            *with_batch_id("b1", A),
            *with_batch_id("b2", B),
            *with_batch_id("b3", C, C),
        ],
        batch_log=make_log_rows(
            *((f"b{day}", "INGESTED", make_watermarks(day)) for day in (1, 2, 3))
        ),
    )


def publish_and_get_mismatches(shop, work, staged_df=None):
    staged_df = shop["archived_orders"] if staged_df is None else staged_df
    curated = DayTable(shop.spark, f"{work}/curated")
    report_df = gate.publish_through_gate(
        staged_df,
        shop["shop_orders"],
        BatchValidator.of(ORDERS),
        ORDERS.table,
        shop.control_log(work),
        curated,
        work,
    )
    return rows(
        report_df.filter("mismatches > 0"),
        "archive_batch_id",
        "check_name",
        "mismatches",
    )


def test_only_valid_batches_are_published_once_and_advance_watermark(shop, work):
    for _ in range(2):
        assert publish_and_get_mismatches(shop, work) == [
            ("b3", "count", 1),
            ("b3", "duplicate_keys", 1),
            ("b3", "totals", 1),
        ]
    control_log = shop.control_log(work)
    read_parquet = shop.spark.read.parquet
    assert values(read_parquet(f"{work}/curated"), "order_id") == ["a", "b"]
    assert values(read_parquet(f"{work}/quarantine"), "order_id") == ["c", "c"]
    assert rows(read_parquet(f"{work}/failures")) == [
        ("shop_orders", "b3", *make_watermarks(3).values())
    ]
    assert (control_log.watermark(ORDERS.table), control_log.read().count()) == (
        parse_utc("2024-05-03"),
        9,
    )


def test_corrupt_staged_file_fails_its_batch(shop, work):
    with stopped_at(gate, "_read_back"):
        publish_and_get_mismatches(shop, work)
    # Write plain text to simulate a corrupt Parquet file.
    Path(work, "staging/batch=b2/damaged.parquet").write_text("not a Parquet file")
    assert publish_and_get_mismatches(shop, work)[0] == ("b2", "files", 1)


def test_missing_column_or_type_mismatch_fails_every_batch(shop, work):
    invalid_df = shop["archived_orders"].selectExpr(
        "* EXCEPT (currency, amount)", "double(amount) AS amount"
    )
    assert [
        row
        for row in publish_and_get_mismatches(shop, work, invalid_df)
        if row[1] == "schema"
    ] == [(f"b{n}", "schema", 2) for n in "123"]
