from __future__ import annotations

from dataclasses import replace

import pytest

from frostline.errors import VerificationFailed
from frostline.jobs import daily
from frostline.jobs.daily import Feed, PurgeMode, seed_feeds
from frostline.jobs.manifests import PurgeBatchConfig
from frostline.operators.views import published_rows
from frostline.plans.batches import find_invalid_transitions
from frostline.shop.dataset import LINES, ORDERS
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DayTable
from frostline.sources.versioned import VersionedTables
from tests.builders import parse_utc, make_order_line, make_log_rows, order, policy
from tests.support import rows, stopped_at, values

WATERMARK = parse_utc("2024-05-01")
END = parse_utc("2024-05-02")
NEXT_DAY = parse_utc("2024-05-03")


@pytest.fixture
def shop(shop_with):
    return shop_with(
        shop_orders=[
            order("a", "2024-05-01T08:00"),
            order("b", "2024-05-02"),
            order("hot", "2024-09-01"),
        ],
        shop_order_items=[
            make_order_line(1, "a"),
            make_order_line(2, "b"),
            make_order_line(3, "b"),
            make_order_line(4, "hot"),
        ],
        batch_log=make_log_rows(
            ("first", "PUBLISHED", {"high_watermark": WATERMARK, "schema_version": 7})
        ),
        retention_policies=[policy(hot_retention_days=10)],
    )


@pytest.fixture
def start(spark, shop, work):
    """Return a factory that builds a new Feed on each call to simulate a process restart."""
    curated = Archive.under(spark, f"{work}/curated", ORDERS)
    return lambda purge=PurgeMode.ON, batch_config=PurgeBatchConfig(): Feed(
        ORDERS.table,
        shop.source(work),
        ORDERS,
        shop.control_log(work),
        curated,
        work,
        purge=purge,
        pace=batch_config,
    )


def get_order_ids_by_table(read_table):
    return [values(read_table(table), "order_id") for table in ORDERS.tables]


CRASH_POINTS = {
    "between the tables": (DayTable, "replace_rows", 2),
    "between two purge batches": (VersionedTables, "commit", 2),
    "before the commit": (ControlLog, "record", 2),
}


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_interrupted_run_resumes_on_later_day(start, stop):
    with stopped_at(*CRASH_POINTS[stop]):
        start(batch_config=PurgeBatchConfig(batch_size=1)).advance_to(END)
    feed = start()
    assert feed.control.watermark(feed.name) == WATERMARK
    assert feed.advance_to(NEXT_DAY) == "committed"

    log_df = feed.control.read()
    assert get_order_ids_by_table(feed.source.table) == [["hot"], ["hot"]]
    assert get_order_ids_by_table(feed.curated.read) == [["a", "b"], ["a", "b", "b"]]
    assert values(
        published_rows(feed.curated.read(ORDERS.table), log_df, ORDERS.key), "order_id"
    ) == ["a", "b"]
    assert values(find_invalid_transitions(log_df), "archive_batch_id") == ["first"]
    assert feed.control.watermark(feed.name) == NEXT_DAY
    log_entry = feed.control.latest_entry("shop_orders-20240502")
    assert [
        log_entry[f"{name}_record_count"] for name in ("source", "archive", "purged")
    ] == [2, 2, 2]


@pytest.mark.parametrize("mode", [PurgeMode.OFF, PurgeMode.DRY_RUN])
def test_run_without_purge_preserves_source_rows_and_feed_settings(start, shop, mode):
    feed = start(mode)
    outcomes = [
        feed.run(shop["retention_policies"], parse_utc("2024-05-12T02:00"))
        for _ in range(2)
    ]
    control_row = feed.control.control_row(feed.name)
    assert outcomes == ["committed", "skip"]
    assert [
        control_row[name] for name in ("high_watermark", "batch_date", "schema_version")
    ] == [END, END.date(), 7]
    assert feed.source.table(LINES.table).count() == 4


@pytest.mark.parametrize(
    ("mode", "finding"),
    [*((mode, "'count': 2") for mode in PurgeMode), ("on", "missing_keys")],
)
def test_failed_validation_or_verification_blocks_purge_and_commit(
    start, monkeypatch, mode, finding
):
    for step in ["archive_window"] + ["validate_archived"] * (
        finding == "missing_keys"
    ):
        monkeypatch.setattr(daily, step, lambda *_: None)
    feed = start(mode)
    with pytest.raises(VerificationFailed, match=finding):
        feed.advance_to(END)
    assert (
        feed.control.latest_entry("shop_orders-20240502")["status"]
        == "VALIDATION_FAILED"
    )
    assert (
        feed.control.watermark(feed.name),
        feed.source.table(ORDERS.table).count(),
    ) == (WATERMARK, 3)


def test_legal_hold_on_incomplete_batch_blocks_purge(start):
    with stopped_at(daily, "archive_window"):
        start().advance_to(END)
    feed = start()
    feed.control.set_legal_hold("shop_orders-20240502", True)
    assert (feed.advance_to(END), feed.source.table(ORDERS.table).count()) == (
        "committed",
        3,
    )


def test_feed_is_noop_without_policy_or_watermark(start, shop):
    unknown_feed = replace(start(), name="unknown")
    assert unknown_feed.run(shop["retention_policies"], END) == "no_policy"
    assert unknown_feed.advance_to(END) == "no_watermark"
    assert start().load_first(END) == "skip"


def test_seeding_writes_only_new_or_incomplete_feeds_and_preserves_watermarks(
    shop_with, work
):
    entries_by_feed = {
        "early": {"high_watermark": WATERMARK},
        "incomplete": {"high_watermark": NEXT_DAY},
        "other_column": {"high_watermark": END, "date_column": "created_at_utc"},
        "other_path": {"high_watermark": END, "curated_path": "elsewhere"},
    }
    shop = shop_with(
        batch_log=make_log_rows(
            *(
                (feed, "PUBLISHED", {"feed": feed, **entry})
                for feed, entry in entries_by_feed.items()
            )
        ),
        retention_policies=[
            policy(feed, bootstrap_cutoff=END) for feed in ("new", *entries_by_feed)
        ],
    )
    first_run, second_run = (
        rows(seed_feeds(shop["retention_policies"], shop.control_log(work)))
        for _ in range(2)
    )
    assert [action for _, action, _ in first_run] == [
        "too_early",
        "upgrade",
        "seed",
        "column_conflict",
        "path_conflict",
    ]
    assert [action for _, action, _ in second_run] == [
        "too_early",
        "keep",
        "keep",
        "column_conflict",
        "path_conflict",
    ]
    assert [watermark for *_, watermark in first_run] == [
        watermark for *_, watermark in second_run
    ]
    log_df = ControlLog(shop.spark, f"{work}/control_log").read()
    assert (
        set(values(log_df, "feed")) == {"incomplete", "new"}
        and rows(find_invalid_transitions(log_df)) == []
    )
