from __future__ import annotations

import json
import re
from dataclasses import replace
from pathlib import Path

import pytest

from frostline.cli.config import load_config
from frostline.cli.main import main
from frostline.operators.views import published_rows
from frostline.shop.dataset import ORDER_DOCUMENT_SCHEMA, ORDER_ITEM_SCHEMA, ORDERS
from frostline.sources.control_log import ControlLog
from frostline.sources.exports import write_landing_lines
from tests.builders import (
    parse_utc,
    make_change,
    make_document,
    make_export_lines,
    make_table_df,
    make_item,
    make_order_line,
    order,
    record,
    write_table,
)
from tests.support import rows

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


class Feed:
    """Runs CLI commands against an example feed config rewritten to use a test directory."""

    def __init__(self, spark, capsys, folder, config_name, source=""):
        self.spark = spark
        self.capsys = capsys
        self.file = folder / config_name
        config_text = re.sub(
            r"hdfs://[\w/-]+",
            str(folder / "root"),
            (EXAMPLES_DIR / config_name).read_text(),
        )
        self.file.write_text(
            re.sub(r"catalog_prefix.*", "", config_text).split("[source]")[0] + source
        )

    def run(self, command, run_time="2024-08-01T02:00:00Z", exit_code=0, output=()):
        assert (
            main(
                ["--run-time", run_time, *output, str(self.file), *command.split()],
                self.spark,
            )
            == exit_code
        )
        return self.capsys.readouterr().out.replace(" ", "")


@pytest.fixture
def orders(spark, capsys, tmp_path, shop_with):
    shop = shop_with(
        shop_customers=[{"customer_id": "C-1"}],
        shop_orders=[
            order("first", "2024-05-01"),
            order("next", "2024-05-03T12:00"),
            order("open", None),
        ],
        shop_order_items=[make_order_line(1, "first"), make_order_line(2, "next")],
    )
    tables = {
        "orders": "shop_orders",
        "order_items": "shop_order_items",
        "customers": "shop_customers",
    }
    folders_toml = "".join(
        f'{name} = "{shop.path(table)}"\n' for name, table in tables.items()
    )
    return Feed(
        spark, capsys, tmp_path, "orders.toml", f"[source.folders]\n{folders_toml}"
    )


def test_example_configs_match_shop_dataset_definitions():
    relational_dataset = load_config(EXAMPLES_DIR / "orders.toml").declaration
    assert (
        replace(relational_dataset, table=ORDERS.table, children=ORDERS.children)
        == ORDERS
    )
    assert load_config(EXAMPLES_DIR / "kv_orders.toml").declaration == ORDER_ITEM_SCHEMA
    assert (
        load_config(EXAMPLES_DIR / "doc_orders.toml").declaration
        == ORDER_DOCUMENT_SCHEMA
    )


def test_unknown_config_key_is_rejected(tmp_path, capsys):
    config_path = tmp_path / "orders.toml"
    config_path.write_text(
        (EXAMPLES_DIR / "orders.toml")
        .read_text()
        .replace("hot_retention_days", "hot_retention")
    )
    with pytest.raises(SystemExit, match="2"):
        main([str(config_path), "daily"])
    assert "hot_retention" in capsys.readouterr().err


def test_relational_feed_end_to_end(spark, orders, work):
    orders.run("daily", exit_code=1)
    assert "committed" in orders.run("first-load")
    assert "|run|" in orders.run("plan", "2024-08-02T02:00:00Z")
    assert "committed" in orders.run("daily", "2024-08-02T02:00:00Z")
    assert "|CLOSED|2|20.00|" in orders.run(
        "summary --day 2024-05-01 --through 2024-05-31"
    )

    orders.run("hold --batch orders-20240503")
    orders.run(
        "purge --start 2024-04-01T00:00:00Z --end 2024-05-04T00:00:00Z --apply",
        exit_code=1,
    )
    assert "|true|1|1|0|1|" in orders.run(
        "purge --start 2024-05-03T00:00:00Z --end 2024-05-04T00:00:00Z"
    )
    assert "|true|1|1|1|1|" in orders.run("purge-due --apply", "2999-01-01T00:00:00Z")
    orders.run("status", output=["--output", work])
    assert rows(spark.read.parquet(work), "total_rows", "total_lines") == [(2, 1)]
    assert "|insert|1|" in orders.run("restore --batch orders-20240504")
    assert "|orders-20240504|1|1|0|0|1|" in orders.run("expire", "2999-01-01T00:00:00Z")
    assert rows(
        spark.read.parquet(f"{orders.file.parent}/root/raw/orders"), "order_id"
    ) == [("first",)]
    assert "|orders-20240503|" in orders.run("inventory")

    orders.file.write_text(
        orders.file.read_text().replace("closed_at_utc", "created_at_utc")
    )
    orders.run("daily", exit_code=1)


def test_windowed_archiving_continues_from_landed_initial_load(orders):
    orders.run("verify-landing", exit_code=1)
    assert "1rowsupto2024-05-0302:00:00" in orders.run("land")
    assert "|seed|" in orders.run("publish-landing")
    assert "|keep|" in orders.run("publish-landing")
    assert "|true|1|1|0|1|" in orders.run("purge-landing")
    window_args = "--start 2024-05-03T02:00:00Z --end 2024-05-04T00:00:00Z"
    orders.run(f"purge {window_args} --apply", exit_code=1)
    orders.run(f"archive {window_args}")
    assert "|passed|" in orders.run(f"verify {window_args}")
    assert "_replaced" not in orders.run("replaced")
    orders.run(f"archive {window_args}")
    assert "_replaced" in orders.run("replaced")


def test_rows_skipped_by_purge_are_rearchived_once_then_purged(spark, orders):
    for command in ("land", "publish-landing"):
        orders.run(command)
    assert "|true|0|0|1|0|" in orders.run("purge-due", "2999-01-01T00:00:00Z")
    for _ in range(2):
        assert "|lines_missing|true|1|" in orders.run("rearchive")
    assert "|true|1|1|0|1|" in orders.run("purge-due --apply", "2999-01-01T00:00:00Z")
    control_log = ControlLog(spark, f"{orders.file.parent}/root/control_log")
    archived_df = spark.read.parquet(f"{orders.file.parent}/root/curated/orders")
    assert archived_df.count() == 2 and control_log.watermark("orders") == parse_utc(
        "2024-05-03T02:00"
    )
    published_df = published_rows(archived_df, control_log.read(), "order_id")
    assert rows(published_df, "archive_batch_id") == [("orders-20240503c20240801",)]


def test_replica_applies_landed_changes(orders, work):
    write_table(
        Path(work, "1.parquet"),
        "order_changes",
        [make_change(1, "I", order("a", None))],
    )
    assert "|live|1|" in orders.run(f"follow-changes --folder {work}")
    assert "|insert|3|" in orders.run("reload-replica --position 1")


def test_key_value_feed_end_to_end(spark, capsys, tmp_path):
    feed = Feed(spark, capsys, tmp_path, "kv_orders.toml")
    export_path = tmp_path / "export.json"
    export_path.write_text(json.dumps({"Item": make_item("K-1")}))
    export_args = f"--export-id e1 --folder {export_path} --end 2024-07-01T00:00:00Z"
    feed.run(f"archive-export {export_args} --start 2024-06-01T00:00:00Z", exit_code=1)
    assert "|e1|committed|1|" in feed.run(f"archive-export {export_args}")
    assert "passed" in feed.run(f"verify-export {export_args}")
    feed.run(f"verify-export {export_args} --export-id never-archived", exit_code=1)
    assert "|incremental|" in feed.run("plan")
    assert "|K-1|" in feed.run("preview --day 2024-11-01")
    assert "1liveitems" in feed.run(f"merge-export {export_args}")


def test_landed_export_lines_are_streamed_to_archive(spark, capsys, tmp_path, work):
    export_lines = make_export_lines(
        "e1", None, "2024-07-01", [{"Item": make_item("K-1")}] * 2
    )
    write_landing_lines(make_table_df(spark, "kv_export_lines", export_lines), work)
    archive_path = (
        Feed(spark, capsys, tmp_path, "kv_orders.toml")
        .run(f"follow --folder {work}")
        .strip()
    )
    assert rows(spark.read.parquet(archive_path), "order_id") == [("K-1",)]


def test_document_feed_end_to_end(spark, capsys, tmp_path, work):
    feed = Feed(spark, capsys, tmp_path, "doc_orders.toml")
    records = [record(1, "snapshot", make_document("D-1", "2024-01-01T00:00:00Z"))]
    write_table(Path(work, "1.parquet"), "order_documents", records)
    assert "|D-1|" in feed.run(f"queue --folder {work}")
    feed.run(f"archive --folder {work}")
    assert "|CLOSED|1|10.00|" in feed.run("summary --day 2024-01-01")
