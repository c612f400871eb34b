from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from frostline import Child, DayRange, TimeWindow
from frostline.plans.windows import expiry_cutoff, retention_cutoff
from frostline.shop.dataset import ORDER_DOCUMENT_SCHEMA, ORDER_ITEM_SCHEMA, ORDERS
from tests.builders import parse_utc, make_table_df, order
from tests.support import values


@pytest.mark.parametrize(
    "name", ["", "1st", "a b", 'a"; DROP TABLE b', "../up", "naïve", "a\n"]
)
def test_rejects_unsafe_identifiers(name):
    for construct in (
        lambda: replace(ORDERS, date_column=name),
        lambda: Child(name, "order_id"),
    ):
        with pytest.raises(ValueError, match="plain"):
            construct()


def test_schemas_reject_references_to_undeclared_columns():
    for construct in (
        lambda: replace(ORDER_ITEM_SCHEMA, version="v"),
        lambda: replace(ORDER_DOCUMENT_SCHEMA, date_column="d"),
    ):
        with pytest.raises(ValueError, match="not declared"):
            construct()


@pytest.mark.parametrize(
    "end", ["soon", "2024-01-03", "2024-01-03T00:00:00", "2024-01-02T01:00:00+01:00"]
)
def test_window_requires_increasing_timezone_aware_bounds(end):
    with pytest.raises(ValueError):
        TimeWindow("2024-01-02T00:00:00Z", end)


def test_window_ending_at_midnight_includes_end_date():
    assert TimeWindow(
        parse_utc("2024-01-01"), parse_utc("2024-01-02")
    ).days == DayRange(date(2024, 1, 1), date(2024, 1, 2))


def test_adjacent_windows_have_no_overlaps_or_gaps(spark):
    closed_at_by_id = {
        "a": "2024-01-01",
        "b": "2024-01-01T00:00:00.000001",
        "c": "2024-01-02",
        "open": None,
    }
    orders_df = make_table_df(
        spark, "shop_orders", [order(*entry) for entry in closed_at_by_id.items()]
    )
    windows = TimeWindow.up_to(parse_utc("2024-01-01")), TimeWindow(
        parse_utc("2024-01-01"), parse_utc("2024-01-02")
    )
    assert [
        values(ORDERS.select(orders_df, window), "order_id") for window in windows
    ] == [["a"], ["b", "c"]]


def test_retention_cutoff_preserves_time_of_day():
    assert retention_cutoff("2025-07-01T04:00:00+02:00", 90) == parse_utc(
        "2025-04-02T02:00"
    )
    with pytest.raises(ValueError, match="negative"):
        retention_cutoff(parse_utc("2025-07-01"), -1)


def test_expiry_cutoff_uses_calendar_years():
    assert expiry_cutoff(parse_utc("2024-02-29T02:00"), 1) == parse_utc(
        "2023-02-28T02:00"
    )
    assert (
        expiry_cutoff(parse_utc("2024-02-29"), None)
        == expiry_cutoff(parse_utc("2024-02-29"), 9_999)
        == parse_utc("0001-01-01")
    )
