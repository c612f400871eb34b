from __future__ import annotations

from pathlib import Path

import pytest

from frostline import TimeWindow
from frostline.errors import SchemaMismatch
from frostline.jobs import extract
from frostline.jobs.bootstrap import full_load, publish_landing, verify_first_load
from frostline.shop.dataset import ORDERS
from frostline.sources import storage
from tests.builders import parse_utc, with_batch_id, order, write_table
from tests.support import list_data_files, rows, stopped_at, values

OLD = order("old", "2024-05-01T09:00")
NEWER = order("newer", "2024-05-01T09:01")


def test_full_load_keeps_original_cutoff_and_is_idempotent(shop_with, work):
    source = shop_with(shop_orders=[OLD, NEWER]).source()
    with stopped_at(storage, "write_files"):
        full_load(source, ORDERS, 1, parse_utc("2024-05-02T09:00"), work)
    loaded_df = full_load(source, ORDERS, 1, parse_utc("2025-01-01"), work)
    files = list_data_files(work)
    assert rows(loaded_df, "order_id", "cutoff") == [
        ("old", parse_utc("2024-05-01T09:00"))
    ]
    assert all(file.endswith(".gz.parquet") for file in files)
    full_load(source, ORDERS, 1, parse_utc("2026-01-01"), work)
    assert list_data_files(work) == files


def test_publish_landing_reads_recursively_without_partition_discovery(spark, work):
    write_table(
        Path(work, "landing/a.parquet"), "shop_orders", [OLD, order("open", None)]
    )
    write_table(Path(work, "landing/year=1999/deep/b.parquet"), "shop_orders", [OLD])
    for _ in range(2):
        table = publish_landing(
            spark, f"{work}/landing", f"{work}/curated", "closed_at_utc"
        )
        assert rows(table.read(), "order_id", "year") == [("old", "2024")] * 2
    with pytest.raises(SchemaMismatch, match="settled_at.*closed_at_utc"):
        publish_landing(spark, f"{work}/landing", f"{work}/curated", "settled_at")


def test_verification_warns_of_duplicates_and_rejects_a_malformed_cutoff(
    shop_with, caplog
):
    shop = shop_with(shop_orders=[OLD], archived_orders=with_batch_id("b", OLD, OLD))
    report = verify_first_load(
        shop.source(), shop.archive(), ORDERS, parse_utc("2024-06-01")
    )
    assert rows(report, "duplicate_archive_rows", "ok") == [(1, True)]
    assert "1 repeated rows" in caplog.text
    with pytest.raises(ValueError):
        verify_first_load(shop.source(), shop.archive(), ORDERS, "2024-06-01' OR 1=1")


def test_resumed_extract_reruns_only_unfinished_chunks(spark, shop_with, work):
    source = shop_with(
        shop_orders=[order(f"o{n}", "2024-05-01") for n in range(7)]
    ).source()

    def run_extract():
        return extract.extract_in_chunks(
            source,
            ORDERS,
            TimeWindow.up_to(parse_utc("2025-01-01")),
            work,
            "b",
            3,
            at_once=1,
        )

    with stopped_at(extract, "write_new_partitions", call=2):
        run_extract()
    completed_files = list_data_files(f"{work}/batch=b/rows")
    assert {Path(file).parent.name for file in completed_files} == {"chunk_no=1"}
    manifest = rows(run_extract(), "chunk_no", "row_count", "first_key", "last_key")
    assert manifest == [(1, 3, "o0", "o2"), (2, 2, "o3", "o4"), (3, 2, "o5", "o6")]
    assert completed_files < list_data_files(f"{work}/batch=b/rows")


def test_extract_omits_empty_chunks(shop_with, work):
    source = shop_with(shop_orders=[OLD, NEWER]).source()
    window = TimeWindow.up_to(parse_utc("2025-01-01"))
    assert values(
        extract.extract_in_chunks(source, ORDERS, window, work, "b"), "chunk_no"
    ) == [1, 5]
