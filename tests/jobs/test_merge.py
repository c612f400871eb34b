from __future__ import annotations

from datetime import date

import pytest

from frostline.jobs.merge import DailySummary, MergedTable
from frostline.jobs.replica import Replica
from frostline.shop.dataset import ORDER_COLUMNS, ORDERS
from frostline.sources.versioned import VersionedTables
from tests.builders import make_change, make_table_df, with_batch_id, order
from tests.support import rows, stopped_at, values

EARLIER_CHANGES = [
    make_change(1, "U", order("moved", "2024-06-01")),
    make_change(2, "U", order("deleted", "2024-06-01")),
]
LATER_CHANGES = [
    make_change(3, "U", order("moved", "2024-07-01")),
    make_change(4, "D", "deleted", made_by=None),
    make_change(5, "D", "purged", made_by="purge"),
]


@pytest.mark.parametrize(
    "batches",
    [
        (EARLIER_CHANGES, LATER_CHANGES),
        (LATER_CHANGES, EARLIER_CHANGES, EARLIER_CHANGES),
    ],
)
def test_merge_is_order_independent_and_atomic(spark, work, batches):
    def open_table():
        return MergedTable(
            VersionedTables(spark, work),
            "orders",
            "order_id",
            ORDER_COLUMNS,
            ["closed_at_utc"],
        )

    base_orders = [order(key, "2024-05-01") for key in ("moved", "deleted", "purged")]
    open_table().start_from(
        make_table_df(spark, "archived_orders", with_batch_id("b1", *base_orders))
    )
    with stopped_at(VersionedTables, "commit"):
        open_table().apply(make_table_df(spark, "order_changes", batches[0]))
    assert values(open_table().read(), "business_day") == [date(2024, 5, 1)] * 3
    for changes in batches:
        open_table().apply(make_table_df(spark, "order_changes", changes))
    merged_rows = rows(open_table().read(), "order_id", "change_seq", "business_day")
    assert merged_rows == [
        ("moved", 3, date(2024, 7, 1)),
        ("purged", None, date(2024, 5, 1)),
    ]


def test_registered_view_returns_published_rows_and_drop_preserves_data(spark, work):
    table = MergedTable(
        VersionedTables(spark, work),
        "orders",
        "order_id",
        ORDER_COLUMNS,
        ["closed_at_utc"],
        "merged",
    )
    table.start_from(
        make_table_df(
            spark,
            "archived_orders",
            with_batch_id("b1", order("deleted", None), order("undated", None)),
        )
    )
    table.apply(make_table_df(spark, "order_changes", LATER_CHANGES))
    table.prepare(
        make_table_df(
            spark,
            "order_changes",
            [make_change(9, "I", order("unpublished", "2024-07-01"))],
        )
    )
    for _ in range(2):
        table.register()
        assert rows(spark.table("merged")) == rows(table.read())
        assert values(spark.table("merged"), "order_id") == ["moved", "undated"]
        spark.sql("DROP VIEW merged")
        spark.sql("DROP TABLE merged_versions")


def test_replica_reload_is_idempotent_and_only_newer_changes_apply(spark, work):
    replica = Replica(VersionedTables(spark, work), "order_id", ORDER_COLUMNS)
    replica.apply(make_table_df(spark, "order_changes", EARLIER_CHANGES))
    snapshot_df = make_table_df(
        spark, "shop_orders", [order("moved", None), order("missed", None)]
    )
    with stopped_at(VersionedTables, "commit"):
        replica.reload(snapshot_df, 2)
    assert values(replica.table.read(), "order_id") == ["deleted", "moved"]
    assert values(replica.reload(snapshot_df, 2, ["amount"]), "repair") == [
        "delete",
        "insert",
        "update",
    ]
    assert values(replica.reload(snapshot_df, 2), "repair") == ["none", "none"]
    replica.apply(
        make_table_df(spark, "order_changes", [*EARLIER_CHANGES, LATER_CHANGES[0]])
    )
    assert rows(replica.table.read(), "order_id", "change_seq") == [
        ("missed", 2),
        ("moved", 3),
    ]


def test_refresh_recomputes_only_days_affected_by_new_batches(spark, work):
    summary = DailySummary(VersionedTables(spark, work), "daily", ORDERS, ["currency"])
    old_rows = with_batch_id(
        "b1",
        order("moves", "2024-05-01"),
        order("stays", "2024-05-02"),
        order("reopens", "2024-05-03"),
    )
    summary.refresh(
        make_table_df(
            spark,
            "archived_orders",
            [*old_rows, *with_batch_id("b1", order("aside", "2024-05-09"))],
        )
    )

    # No new batch affects this day, so the modified amount would expose an unnecessary recomputation.
    modified_rows = with_batch_id("b1", order("aside", "2024-05-09", "99.00"))
    new_rows = with_batch_id(
        "b2", order("moves", "2024-05-02", "1.00"), order("reopens", None)
    )
    for _ in range(2):
        summary.refresh(
            make_table_df(spark, "archived_orders", old_rows + modified_rows + new_rows)
        )
        daily_totals = rows(summary.read(), "business_day", "row_count", "total_amount")
        assert daily_totals == [(date(2024, 5, 2), 2, 11), (date(2024, 5, 9), 1, 10)]
