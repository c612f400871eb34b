from __future__ import annotations

from functools import partial

import pytest

from frostline.jobs.publish import import_archive
from frostline.jobs.removal import expire, roll_back_failed
from frostline.shop.dataset import LINES, ORDERS
from frostline.sources.day_table import DayTable
from tests.builders import (
    parse_utc,
    with_batch_id,
    make_order_line,
    make_log_rows,
    order,
)
from tests.support import list_data_files, rows, stopped_at, values

BATCH_DATES = {
    "old": "2023-01-01",
    "held": "2023-01-01",
    "sole": "2025-01-01",
    "young": "2025-02-01",
}


@pytest.fixture
def shop(shop_with):
    """Build one single-line order per batch, keyed by the batch ID. "old" and "held" share a day partition."""
    return shop_with(
        shop_orders=[order("old", "2023-01-01")],
        archived_orders=[
            row
            for batch_id, closed_at in BATCH_DATES.items()
            for row in with_batch_id(batch_id, order(batch_id, closed_at))
        ],
        archived_order_items=[
            row
            for n, batch_id in enumerate(BATCH_DATES)
            for row in with_batch_id(batch_id, make_order_line(n, batch_id))
        ],
        batch_log=make_log_rows(
            ("old", "FAILED"),
            ("held", "PUBLISHED", {"legal_hold": True}),
            ("sole", "FAILED"),
        ),
    )


@pytest.fixture
def archive(shop, work):
    return import_archive(
        shop["archived_orders"],
        {LINES: shop["archived_order_items"]},
        ORDERS,
        f"{work}/curated",
    )


def get_remaining_order_ids(archive):
    return [values(archive.read(table), "order_id") for table in ORDERS.tables]


def test_resumed_expiry_respects_legal_holds_and_rewrites_only_affected_partitions(
    shop, archive, work
):
    run_expiry = partial(
        expire,
        archive,
        ORDERS,
        shop["batch_log"],
        1,
        parse_utc("2025-07-01"),
        f"{work}/audit",
    )
    unaffected_files = {
        file for file in list_data_files(f"{work}/curated") if "year=2025" in file
    }
    with stopped_at(DayTable, "rewrite", call=2):
        run_expiry()
    assert [sum(values(run_expiry(), "expired_rows")) for _ in range(2)] == [1, 0]
    assert get_remaining_order_ids(archive) == [["held", "sole", "young"]] * 2
    assert unaffected_files < list_data_files(f"{work}/curated")
    audit_df = shop.spark.read.parquet(f"{work}/audit")
    expected_removals = {(path, "old", 1) for path in archive.paths.values()}
    assert (
        set(rows(audit_df, "table_path", "archive_batch_id", "rows"))
        == expected_removals
    )


def test_nothing_expires_without_retention_period(shop, archive, work):
    counts_df = expire(
        archive,
        ORDERS,
        shop["batch_log"],
        None,
        parse_utc("2025-07-01"),
        f"{work}/audit",
    )
    assert rows(counts_df, "expired_rows", "held_rows", "rows_after") == [(0, 0, 1)] * 4


def test_rollback_preserves_sole_copies_and_other_batches_in_same_partition(
    shop, archive, work
):
    control_log = shop.control_log(work)
    report_df = roll_back_failed(archive, ORDERS, shop["shop_orders"], control_log)
    assert rows(report_df, "archive_batch_id", "action") == [
        ("old", "removed"),
        ("sole", "kept"),
    ]
    assert get_remaining_order_ids(archive) == [["held", "sole", "young"]] * 2
    assert values(
        control_log.read().filter("error_text = 'rolled back'"), "archive_batch_id"
    ) == ["old"]
