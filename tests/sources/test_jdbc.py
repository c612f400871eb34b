"""Tests for the JDBC source, using the embedded in-memory Derby database bundled with Spark (no port required)."""

from __future__ import annotations

import uuid
from contextlib import closing

import pytest
from py4j.protocol import Py4JJavaError

from frostline import TimeWindow
from frostline.jobs.manifests import PurgeBatchConfig, apply_manifest
from frostline.jobs.purge import purge_windows
from frostline.jobs.restore import restore
from frostline.jobs.windows import archive_window
from frostline.shop.dataset import LINES, ORDERS
from frostline.sources.archive import Archive
from frostline.sources.jdbc import JdbcSource
from tests.builders import parse_utc, make_table_df, make_order_line, order
from tests.support import get_query_plan, rows, values

WINDOW = TimeWindow(parse_utc("2024-05-01"), parse_utc("2024-05-02"))
TABLE_DATA = {
    ORDERS.table: [
        order("before", "2024-05-01"),
        order("a", "2024-05-01T03:00"),
        order("b", "2024-05-01T15:00"),
        order("c", "2024-05-02"),
        order("open", None),
    ],
    LINES.table: [
        make_order_line(1, "before"),
        make_order_line(2, "a"),
        make_order_line(3, "a"),
        make_order_line(4, "b"),
        make_order_line(5, "open"),
    ],
}
DDL = (
    """CREATE TABLE "shop_orders" (
        "order_id" VARCHAR(20) PRIMARY KEY, "customer_id" VARCHAR(20), "status" VARCHAR(20), "amount" DECIMAL(18, 2),
        "currency" VARCHAR(3), "created_at_utc" TIMESTAMP, "closed_at_utc" TIMESTAMP)""",
    """CREATE TABLE "shop_order_items" (
        "order_item_id" BIGINT PRIMARY KEY, "order_id" VARCHAR(20) REFERENCES "shop_orders", "sku" VARCHAR(20),
        "quantity" INT, "unit_price" DECIMAL(18, 2))""",
)


class Database:
    def __init__(self, spark, work):
        self.spark = spark
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{work}.log"
        )
        self.execute(*DDL)
        for table, records in TABLE_DATA.items():
            make_table_df(spark, table, records).write.jdbc(
                self.url, f'"{table}"', mode="append"
            )
        self.source = JdbcSource(spark, self.url, schema="APP", connections=2)
        self.archive = Archive.under(spark, f"{work}/curated", ORDERS)

    def execute(self, *statements):
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def order_ids(self, table=ORDERS.table):
        return values(self.source.table(table), "order_id")


@pytest.fixture
def database(spark, work):
    database = Database(spark, work)
    archive_window(database.source, ORDERS, WINDOW, [database.archive])
    return database


def test_reads_are_parallel_and_window_filter_is_pushed_down(database, capsys):
    orders_df = database.source.select(ORDERS, WINDOW)
    lines_df = database.source.child_rows(ORDERS, LINES, WINDOW)
    assert (values(orders_df, "order_id"), values(lines_df, "order_item_id")) == (
        ["a", "b", "c"],
        [2, 3, 4],
    )
    assert "*LessThanOrEqual(closed_at_utc" in get_query_plan(orders_df, capsys)
    unbounded_dfs = database.source.select(
        ORDERS, TimeWindow.up_to(WINDOW.end)
    ), database.source.table(LINES.table)
    assert [
        df.rdd.getNumPartitions() for df in (orders_df, lines_df, *unbounded_dfs)
    ] == [2] * 4


def test_purge_then_restore_is_an_exact_round_trip(spark, database, work):
    source = database.source
    archive = database.archive
    original_rows = [rows(source.table(table)) for table in ORDERS.tables]
    purge_windows(
        source,
        archive,
        ORDERS,
        WINDOW,
        work,
        dry_run=False,
        pace=PurgeBatchConfig(batch_size=2),
    )
    assert database.order_ids() == database.order_ids(LINES.table) == ["before", "open"]
    restore(
        source,
        {table: archive.read(table) for table in ORDERS.tables},
        ORDERS,
        f"{work}/recovery",
    )
    assert [rows(source.table(table)) for table in ORDERS.tables] == original_rows
    assert spark.read.jdbc(database.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    ).count() == len(DDL)


def test_purge_skips_rows_modified_after_verification(database, work):
    _, manifest = purge_windows(database.source, database.archive, ORDERS, WINDOW, work)
    database.execute(
        """UPDATE "shop_orders" SET "amount" = 11 WHERE "order_id" = 'a'""",
        """INSERT INTO "shop_order_items" VALUES (6, 'c', 'S', 1, 2)""",
    )
    outcomes_df = apply_manifest(
        database.source, ORDERS, manifest.rows, work, PurgeBatchConfig()
    )
    assert rows(outcomes_df, "order_id", "outcome") == [
        ("a", "conflict"),
        ("b", "deleted"),
        ("c", "conflict"),
    ]
    assert database.order_ids(LINES.table) == ["a", "a", "before", "c", "open"]


def test_failed_batch_is_fully_rolled_back(database, work):
    database.execute(
        'CREATE TABLE "refunds" ("order_id" VARCHAR(20) REFERENCES "shop_orders")',
        """INSERT INTO "refunds" VALUES ('b')""",
    )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        purge_windows(
            database.source,
            database.archive,
            ORDERS,
            WINDOW,
            work,
            dry_run=False,
            pace=PurgeBatchConfig(batch_size=1),
        )
    assert database.order_ids() == ["b", "before", "c", "open"]
    assert database.order_ids(LINES.table) == ["b", "before", "open"]


def test_partially_failed_insert_leaves_complete_orders_and_can_be_retried(
    spark, database
):
    order_ids = [f"r{i}" for i in range(8)]
    dfs_by_table = {
        ORDERS.table: make_table_df(
            spark, ORDERS.table, [order(key, "2024-01-01") for key in order_ids]
        ),
        LINES.table: make_table_df(
            spark,
            LINES.table,
            [make_order_line(10 + i, key) for i, key in enumerate(order_ids)],
        ),
    }

    def get_inserted_ids(table):
        return [key for key in database.order_ids(table) if key in order_ids]

    last_batch_key = (
        dfs_by_table[ORDERS.table]
        .selectExpr("max_by(order_id, pmod(xxhash64(order_id), 4))")
        .first()[0]
    )
    database.execute(
        f"""ALTER TABLE "{LINES.table}" ADD CONSTRAINT refusal CHECK ("order_id" <> '{last_batch_key}')"""
    )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.source.insert(ORDERS, dfs_by_table, batch_rows=2)
    assert [] != get_inserted_ids(ORDERS.table) == get_inserted_ids(
        LINES.table
    ) and last_batch_key not in get_inserted_ids(ORDERS.table)

    database.execute(f'ALTER TABLE "{LINES.table}" DROP CONSTRAINT refusal')
    database.source.insert(ORDERS, dfs_by_table, batch_rows=2)
    assert get_inserted_ids(ORDERS.table) == get_inserted_ids(LINES.table) == order_ids


def test_maintenance_statement_runs_on_every_table(database):
    database.source.reclaim(ORDERS, 'ALTER TABLE {table} ADD COLUMN "reclaimed" INT')
    assert all(
        "reclaimed" in database.source.table(table).columns for table in ORDERS.tables
    )
