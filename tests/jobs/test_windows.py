from __future__ import annotations

import hashlib
from pathlib import Path

import pytest

from frostline import TimeWindow
from frostline.jobs.removal import expire
from frostline.jobs.windows import archive_window, verify_windows
from frostline.shop.dataset import LINE_COLUMNS, LINES, ORDERS
from frostline.sources.archive import Archive
from frostline.sources.relational import FolderSource
from tests.builders import (
    parse_utc,
    make_table_df,
    with_batch_id,
    make_order_line,
    make_log_rows,
    order,
    write_table,
)
from tests.support import rows, values

MAY_1, MAY_2 = (
    TimeWindow(parse_utc(f"2024-05-0{day}"), parse_utc(f"2024-05-0{day + 1}"))
    for day in (1, 2)
)


def test_archiving_windows_that_share_a_partition_is_idempotent_in_both_zones(
    spark, shop_with, work
):
    orders = [order("midnight", "2024-05-02"), order("morning", "2024-05-02T09:00")]
    source = shop_with(
        shop_orders=orders,
        shop_order_items=[
            make_order_line(1, "midnight"),
            make_order_line(2, "morning"),
        ],
    ).source()
    zones = [
        Archive.under(spark, f"{work}/{zone}", ORDERS) for zone in ("raw", "curated")
    ]
    for window in (MAY_1, MAY_2, MAY_1):
        archive_window(source, ORDERS, window, zones)
    for zone in zones:
        for table in ORDERS.tables:
            assert rows(zone.read(table), "order_id", "day") == [
                ("midnight", "02"),
                ("morning", "02"),
            ]
        assert "closed_at_utc" not in zone.read(LINES.table).columns


@pytest.fixture
def zones(spark, work):
    return [
        Archive.under(spark, f"{work}/{zone}", ORDERS) for zone in ("raw", "curated")
    ]


@pytest.fixture
def archive_as(shop_with, zones):
    """Return a helper that archives a window as a batch, using only the given orders (one line each) as the source."""

    def archive_batch(batch_id, window, *orders):
        lines = [make_order_line(n, row["order_id"]) for n, row in enumerate(orders)]
        source = shop_with(shop_orders=list(orders), shop_order_items=lines).source()
        archive_window(
            source, ORDERS, window, zones, batch_id and {"archive_batch_id": batch_id}
        )

    return archive_batch


def assert_rows_in_all_zones(zones, expected):
    for zone in zones:
        for table in ORDERS.tables:
            assert rows(zone.read(table), "order_id", "archive_batch_id") == expected


def test_row_on_legal_hold_survives_overlapping_window_and_expiry(
    spark, archive_as, zones, work
):
    archive_as("shop_orders-20240503", MAY_2, order("a", "2024-05-02T09:00"))
    archive_as(None, TimeWindow(MAY_1.start, MAY_2.end), order("a", "2024-05-02T09:00"))
    log_df = make_table_df(
        spark,
        "batch_log",
        make_log_rows(("shop_orders-20240503", "PUBLISHED", {"legal_hold": True})),
    )
    for zone in zones:
        expire(zone, ORDERS, log_df, 1, parse_utc("2030-01-01"), f"{work}/audit")
    assert_rows_in_all_zones(zones, [("a", "shop_orders-20240503")])


def test_reclosed_order_retains_previous_archived_version(archive_as, zones):
    archive_as("b1", MAY_1, order("a", "2024-05-02"))
    archive_as("b2", MAY_2, order("a", "2024-05-02T09:00"))
    assert_rows_in_all_zones(zones, [("a", "b1"), ("a", "b2")])


def test_retry_drops_reopened_orders_and_retains_purged_orders(archive_as, zones):
    archive_as(
        "b1",
        MAY_1,
        *(order(key, "2024-05-02") for key in ("purged", "reopened", "same")),
    )
    archive_as("b1", MAY_1, order("reopened", None), order("same", "2024-05-02"))
    assert_rows_in_all_zones(zones, [("purged", "b1"), ("same", "b1")])


def test_child_row_window_filter_has_few_false_positives(shop_with, as_if_large):
    keys = [hashlib.md5(bytes(n)).hexdigest() for n in range(2_000)]
    shop = shop_with(
        shop_orders=[
            order(key, "2024-05-02" if n < 100 else "2024-09-01")
            for n, key in enumerate(keys)
        ],
        shop_order_items=[make_order_line(n, key) for n, key in enumerate(keys)],
    )
    assert 100 <= shop.source().child_rows(ORDERS, LINES, MAY_1).count() < 125


def test_each_window_reports_first_matching_verdict(shop_with):
    valid, missing, amount_mismatch, incomplete = (
        order(f"o{day}", f"2024-05-0{day}T12:00") for day in (1, 2, 3, 4)
    )
    shop = shop_with(
        shop_orders=[valid, missing, amount_mismatch, incomplete],
        archived_orders=with_batch_id(
            "b",
            valid,
            {**missing, "order_id": "O2"},
            {**amount_mismatch, "amount": 9},
            incomplete,
        ),
        shop_order_items=[make_order_line(1, "o1"), make_order_line(2, "o4")],
        archived_order_items=with_batch_id("b", make_order_line(1, "o1")),
    )
    verification = verify_windows(
        shop.source(),
        shop.archive(),
        ORDERS,
        TimeWindow(MAY_1.start, parse_utc("2024-05-06")),
    )
    verdicts = [
        verdict for _, verdict in rows(verification.report, "window_to", "verdict")
    ]
    assert verdicts == ["passed", "missing_keys", "checksum", "children", "empty"]
    assert sorted(verification.failures) == [
        parse_utc(f"2024-05-0{day}") for day in (3, 4, 5)
    ]


def test_missing_archive_fails_verification_and_reports_ten_sample_keys(
    spark, shop_with, work
):
    keys = [f"o{n:02}" for n in range(12)]
    source = shop_with(shop_orders=[order(key, "2024-05-02") for key in keys]).source()
    verification = verify_windows(
        source, Archive.under(spark, work, ORDERS), ORDERS, MAY_1
    )
    assert verification.failures == {
        MAY_1.end: f"missing_keys: 12, among them {keys[:10]}"
    }


def test_corrupt_file_raises_only_when_its_partition_is_read(spark, shop_with, work):
    source = shop_with(shop_orders=[order("a", "2024-05-01T12:00")]).source()
    archive = Archive.under(spark, work, ORDERS)
    archive_window(source, ORDERS, MAY_1, [archive])
    # Write plain text to simulate a corrupt Parquet file.
    Path(work, ORDERS.table, "year=2024/month=05/day=01/damaged.parquet").write_text(
        "not a Parquet file"
    )
    assert values(verify_windows(source, archive, ORDERS, MAY_2).report, "verdict") == [
        "empty"
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        verify_windows(source, archive, ORDERS, MAY_1)


def test_rejects_time_range_exceeding_limit(shop_with):
    shop = shop_with()
    with pytest.raises(ValueError, match="3660"):
        verify_windows(
            shop.source(),
            shop.archive(),
            ORDERS,
            TimeWindow(parse_utc("2014-01-01"), parse_utc("2024-05-01")),
        )


def test_lines_of_skewed_order_are_written_by_multiple_tasks(
    spark, shop_with, work, as_if_large
):
    shop = shop_with(shop_orders=[order("hot", "2024-05-02")])
    for part in range(4):
        write_table(
            Path(work, "lines", f"{part}.parquet"),
            LINES.table,
            [make_order_line(part * 9 + n, "hot") for n in range(9)],
        )
    source = FolderSource(
        spark, {ORDERS.table: shop.path(ORDERS.table), LINES.table: f"{work}/lines"}
    )
    archive = Archive.under(spark, f"{work}/curated", ORDERS)
    archive_window(source, ORDERS, MAY_1, [archive])
    lines_df = spark.read.parquet(archive.paths[LINES.table])
    assert (
        values(lines_df, "order_item_id") == list(range(36))
        and len(lines_df.inputFiles()) > 1
    )
    assert lines_df.columns == [
        *LINE_COLUMNS,
        "archive_batch_id",
        "year",
        "month",
        "day",
    ]
