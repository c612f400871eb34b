from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest

from frostline import TimeWindow
from frostline.jobs import purge
from frostline.jobs.manifests import PurgeBatchConfig, apply_manifest
from frostline.jobs.restore import ForeignKeyRule, restore
from frostline.shop.dataset import LINES, ORDERS
from frostline.sources.versioned import VersionedTables
from tests.builders import (
    parse_utc,
    make_table_df,
    with_batch_id,
    make_order_line,
    make_log_rows,
    order,
)
from tests.support import rows, stopped_at, values

CUTOFF = parse_utc("2024-06-01")
WINDOW = TimeWindow(parse_utc("2024-05-01"), parse_utc("2024-05-04"))
SINGLE_ROW_PACE = PurgeBatchConfig(batch_size=1, batches_per_step=1)
A, B, C = (order(key, f"2024-05-0{day}T12:00") for day, key in enumerate("abc", 1))
ALL_LINES = [
    make_order_line(1, "a"),
    make_order_line(2, "a"),
    make_order_line(3, "b"),
    make_order_line(4, "c"),
]


@pytest.fixture
def shop(shop_with):
    """Build a dataset where orders a and b are archived with their lines, c is unarchived, and one is already purged."""
    return shop_with(
        shop_orders=[A, B, C],
        shop_order_items=ALL_LINES,
        archived_orders=[
            *with_batch_id("b1", A, order("gone", "2024-04-01")),
            *with_batch_id("b2", B),
        ],
        archived_order_items=with_batch_id("b1", *ALL_LINES[:3]),
        batch_log=make_log_rows(("b1", "PUBLISHED"), ("b2", "PUBLISHED")),
    )


def get_remaining_order_ids(source):
    return ["".join(values(source.table(table), "order_id")) for table in ORDERS.tables]


def first_load(shop, work, **options):
    return purge.purge_first_load(
        shop.source(work), shop.archive(), ORDERS, CUTOFF, work, **options
    )


def windows(shop, work, **options):
    return purge.purge_windows(
        shop.source(work), shop.archive(), ORDERS, WINDOW, work, **options
    )[1]


def guarded(shop, work, **options):
    log_df = shop["batch_log"]
    return purge.purge_guarded(
        shop.source(work),
        shop.archive(),
        ORDERS,
        log_df,
        parse_utc("2025-01-01"),
        work,
        **options,
    )


@pytest.mark.parametrize("run", [first_load, windows, guarded])
def test_purge_defaults_to_dry_run(shop, work, run):
    assert rows(run(shop, work).summary(), "deleted_rows", "deleted_child_rows") == [
        (2, 3)
    ]
    assert get_remaining_order_ids(shop.source(work)) == ["abc", "aabc"]


@pytest.mark.parametrize("run", [first_load, windows, guarded])
def test_purge_commits_batches_atomically_and_resumes_after_interruption(
    shop, work, run
):
    run_purge = partial(run, shop, work, dry_run=False, pace=SINGLE_ROW_PACE)
    with stopped_at(VersionedTables, "commit", call=2):
        run_purge()
    assert get_remaining_order_ids(shop.source(work)) == ["bc", "bc"]
    for _ in range(2):
        run_purge()
        assert get_remaining_order_ids(shop.source(work)) == ["c", "c"]
    assert get_remaining_order_ids(shop.source()) == ["abc", "aabc"]


def test_default_purge_commits_every_500_keys_and_rewrites_files_once(shop_with, work):
    orders = [order(f"{n:04}", "2024-05-01") for n in range(1_200)]
    lines = [make_order_line(n, row["order_id"]) for n, row in enumerate(orders)]
    shop = shop_with(
        shop_orders=orders,
        shop_order_items=lines,
        archived_orders=with_batch_id("b1", *orders),
    )
    with stopped_at(VersionedTables, "commit", call=3):
        first_load(shop, work, dry_run=False)
    assert (
        get_remaining_order_ids(shop.source(work))
        == ["".join(f"{n:04}" for n in range(1_000, 1_200))] * 2
    )
    assert rows(
        first_load(shop, work, dry_run=False).summary(), "deleted_rows", "batches"
    ) == [(1_200, 3)]
    assert get_remaining_order_ids(shop.source(work)) == ["", ""]
    assert [
        len(list(Path(work, "source", table).iterdir())) for table in ORDERS.tables
    ] == [1, 1]


def test_window_purge_resumes_after_deleting_refund(shop_with, work):
    refund = order("a", "2024-05-02", "-5.00")
    sale = order("b", "2024-05-02")
    shop = shop_with(
        shop_orders=[refund, sale], archived_orders=with_batch_id("b1", refund, sale)
    )
    with stopped_at(VersionedTables, "commit", call=2):
        windows(shop, work, dry_run=False, pace=SINGLE_ROW_PACE)
    assert windows(shop, work, dry_run=False).ok
    assert get_remaining_order_ids(shop.source(work)) == ["", ""]


def test_resumed_purge_respects_new_legal_hold(spark, shop, work):
    with stopped_at(VersionedTables, "commit", call=2):
        guarded(shop, work, dry_run=False, pace=SINGLE_ROW_PACE)
    holds_df = make_table_df(
        spark,
        "batch_log",
        make_log_rows(
            *((batch_id, "PURGING", {"legal_hold": True}) for batch_id in ("b1", "b2"))
        ),
    )
    result = purge.purge_guarded(
        shop.source(work), shop.archive(), ORDERS, holds_df, CUTOFF, work, dry_run=False
    )
    assert dict(rows(result.rows, "order_id", "outcome")) == {
        "a": "deleted",
        "b": "held",
        "gone": "already_gone",
    }
    assert get_remaining_order_ids(shop.source(work)) == ["bc", "bc"]


def test_failed_validation_blocks_all_deletes(shop_with, work):
    shop = shop_with(shop_orders=[A, B], archived_orders=with_batch_id("b1", A))
    result = first_load(shop, work, dry_run=False)
    assert not result.ok and values(result.rows, "outcome") == ["refused"] * 2
    assert get_remaining_order_ids(shop.source(work)) == ["ab", ""]


def test_rows_inserted_after_verification_are_not_deleted(spark, shop, work):
    manifest_df = windows(shop, work).rows
    source = shop.source(work)
    late_records = {
        ORDERS.table: [order("z", "2024-05-02T13:00")],
        LINES.table: [make_order_line(9, "a")],
    }
    source.insert(
        ORDERS,
        {
            table: make_table_df(spark, table, records)
            for table, records in late_records.items()
        },
    )
    outcomes_df = apply_manifest(source, ORDERS, manifest_df, work, PurgeBatchConfig())
    assert rows(outcomes_df, "order_id", "outcome") == [
        ("a", "conflict"),
        ("b", "deleted"),
    ]
    assert get_remaining_order_ids(source) == ["acz", "aaac"]


def test_guarded_purge_skips_held_changed_incomplete_and_recent_orders(shop_with, work):
    eligible, held, changed, incomplete, recent = (
        order(key, "2024-05-01") for key in "fhcsr"
    )
    shop = shop_with(
        shop_orders=[
            eligible,
            held,
            {**changed, "currency": "usd"},
            incomplete,
            recent,
        ],
        shop_order_items=[make_order_line(1, "f"), make_order_line(2, "s", quantity=2)],
        archived_orders=[
            *with_batch_id("b1", eligible, held, changed, incomplete),
            *with_batch_id("b0", held),
            *with_batch_id("b2", recent),
        ],
        archived_order_items=with_batch_id(
            "b1", make_order_line(1, "f"), make_order_line(2, "s")
        ),
        batch_log=make_log_rows(
            ("b0", "FAILED", {"legal_hold": True}),
            ("b1", "PUBLISHED"),
            ("b2", "PUBLISHED", {"logged_at": parse_utc("2025-01-02")}),
        ),
    )
    result = guarded(shop, work, dry_run=False)
    outcomes = dict(rows(result.rows, "order_id", "outcome"))
    assert outcomes == {
        "f": "deleted",
        "h": "held",
        "c": "conflict",
        "s": "lines_missing",
    }
    assert get_remaining_order_ids(shop.source(work)) == ["chrs", "s"]
    assert values(shop.spark.read.json(f"{work}/counts"), "outcome") == sorted(
        outcomes.values()
    )

    control_log = shop.control_log(work)
    purge.log_purged_batches(result, control_log)
    log_entries = rows(
        control_log.read(),
        "log_id",
        "archive_batch_id",
        "status",
        "purged_record_count",
        "purge_conflict_count",
    )
    expected_statuses = "GRACE_PERIOD", "PURGING", "PURGE_PARTIAL"
    assert [entry[1:] for entry in log_entries[3:]] == [
        ("b1", status, 1, 3) for status in expected_statuses
    ]


def test_manifest_is_never_overwritten(shop, work):
    archive_df = shop["archived_orders"]
    log_df = shop["batch_log"]
    for publish_cutoff in (parse_utc("2025-01-01"), parse_utc("2000-01-01")):
        manifest_df = purge.write_purge_manifest(
            archive_df, log_df, "order_id", publish_cutoff, work, chunk_size=2
        )
        assert rows(manifest_df, "order_id", "chunk_no") == [
            ("a", 1),
            ("b", 1),
            ("gone", 2),
        ]
    assert {partition_dir.name for partition_dir in Path(work).glob("batch=*")} == {
        "batch=b1",
        "batch=b2",
    }


def test_restore_inserts_only_missing_rows_with_valid_foreign_keys(shop_with, work):
    shop = shop_with(
        shop_customers=[{"customer_id": "C-1"}],
        shop_orders=[A, {**B, "status": "OPEN"}],
        shop_order_items=[make_order_line(1, "a")],
        archived_orders=with_batch_id(
            "b1", A, B, C, order("d", "2024-05-01", customer_id="C-left")
        ),
        archived_order_items=with_batch_id(
            "b1",
            make_order_line(1, "c"),
            make_order_line(2, "c"),
            make_order_line(3, "b"),
            make_order_line(4, "d"),
        ),
    )
    archived_dfs = {table: shop.archive().read(table) for table in ORDERS.tables}

    def run_restore(output_dir):
        foreign_keys = [ForeignKeyRule("shop_customers", "customer_id")]
        return rows(
            restore(
                shop.source(work),
                archived_dfs,
                ORDERS,
                f"{work}/{output_dir}",
                foreign_keys,
            ).drop("archive_batch_id")
        )

    assert run_restore("first") == [
        ("a", "skip", 0),
        ("b", "conflict", 0),
        ("c", "insert", 1),
        ("d", "no_owner", 0),
    ]
    assert run_restore("second")[2] == ("c", "skip", 0)
    assert get_remaining_order_ids(shop.source(work)) == ["abc", "ac"]
    assert values(shop.spark.read.parquet(f"{work}/first/conflicts"), "order_id") == [
        "b"
    ]
    audit = json.loads(Path(work, "first/audit.json").read_text())
    assert {"action": "insert", "rows": 1, "lines": 1} in audit["actions"]
