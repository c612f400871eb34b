from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frostline import DayRange
from frostline.errors import (
    ArchiveError,
    ScanLimitExceeded,
    SchemaMismatch,
    UnfinishedRewrite,
)
from frostline.functions.time import DAY_COLUMNS, with_day_columns
from frostline.sources.catalog import register, smoke_test
from frostline.sources.day_table import DayTable
from frostline.sources.inventory import list_superseded_day_files, build_inventory
from frostline.sources.storage import Folder
from tests.builders import parse_utc, make_table_df, order
from tests.support import list_data_files, rows, stopped_at, values

MAY = "year=2024/month=05/day=07"
JUNE = "year=2024/month=06/day=01"


def make_orders_with_day(spark, *orders):
    return with_day_columns(
        make_table_df(spark, "shop_orders", orders), "closed_at_utc"
    )


@pytest.fixture
def table(spark, work):
    table = DayTable(spark, work)
    table.append(
        make_orders_with_day(
            spark, order("may", "2024-05-07"), order("june", "2024-06-01")
        )
    )
    return table


def test_read_keeps_partition_columns_as_strings_and_prunes_file_listing(table):
    may_df = table.read(DayRange.of_day(date(2024, 5, 7)))
    assert rows(may_df, "order_id", *DAY_COLUMNS) == [("may", "2024", "05", "07")]
    assert all(MAY in file for file in may_df.inputFiles())
    assert rows(table.read(DayRange.of_months(1999, 1))) == []


def test_replace_days_preserves_other_partitions(spark, table):
    june_files = {file for file in list_data_files(table.path) if JUNE in file}
    table.replace_days(make_orders_with_day(spark, order("new", "2024-05-07")))
    assert values(table.read(), "order_id") == ["june", "new"]
    assert june_files < list_data_files(table.path)


def test_replace_rows_overwrites_only_matching_rows(spark, table):
    replace_condition = F.col("order_id") == "other"
    for status in ("first", "second"):
        table.replace_rows(
            make_orders_with_day(
                spark, order("other", "2024-05-07T12:00", status=status)
            ),
            replace_condition,
        )
    assert rows(table.read(), "order_id", "status") == [
        ("june", "CLOSED"),
        ("may", "CLOSED"),
        ("other", "second"),
    ]
    superseded_paths = values(list_superseded_day_files(table), "file_path")
    assert len(superseded_paths) == 2 and all(
        MAY in path and "_replaced" in path for path in superseded_paths
    )


def test_append_allows_new_columns_but_rejects_missing_columns_and_type_changes(
    spark, table
):
    new_df = make_orders_with_day(spark, order("new", "2024-07-01"))
    for incompatible_df in (
        new_df.drop("currency"),
        new_df.withColumn("amount", F.lit(1.0)),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(incompatible_df)
    table.append(new_df.withColumn("note", F.lit("added")))
    assert rows(table.read(), "order_id", "note") == [
        ("june", None),
        ("may", None),
        ("new", "added"),
    ]


@pytest.mark.parametrize("move", [2, 3, 4, 5])
def test_interrupted_rewrite_blocks_reads_until_recovered(spark, table, move):
    with stopped_at(Folder, "move", move):
        table.rewrite(
            [MAY, JUNE], make_orders_with_day(spark, order("new", "2024-05-07"))
        )
    reopened_table = DayTable(spark, table.path)
    with pytest.raises(UnfinishedRewrite):
        reopened_table.read()
    reopened_table.recover()
    assert values(reopened_table.read(), "order_id") == ["new"]


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.rewrite([MAY], make_orders_with_day(spark, order("stray", "2024-06-01")))
    assert values(table.read(), "order_id") == ["june", "may"]


def test_scan_limit_applies_only_to_selected_partitions(table):
    max_file_size = max(values(table.files(), "length"))
    assert table.read([MAY], scan_limit=max_file_size).count() == 1
    with pytest.raises(ScanLimitExceeded):
        table.read(scan_limit=max_file_size)


def test_register_creates_external_table_and_refreshes_partitions_and_schema(
    spark, table
):
    register(table, "registered")
    table.append(
        make_orders_with_day(spark, order("ancient", "1999-01-02")).withColumn(
            "note", F.lit("added")
        )
    )
    actual = rows(register(table, "registered"), "order_id", "month", "note")
    assert actual == [
        ("ancient", "01", "added"),
        ("june", "06", None),
        ("may", "05", None),
    ]
    assert smoke_test(table, "registered") == 3

    other_table = DayTable(spark, f"{table.path}-other")
    other_table.append(make_orders_with_day(spark, order("other", "2024-05-07")))
    with pytest.raises(ArchiveError, match="another table"):
        register(other_table, "registered")
    spark.sql("DROP TABLE registered")
    assert table.read().count() == 3


def test_inventory_reports_corrupt_file_without_failing(table):
    # Synthetic test file that is deliberately not valid Parquet.
    Path(table.path, MAY, "damaged.parquet").write_text("not a Parquet file")
    inventory = rows(
        build_inventory(table, "orders", "closed_at_utc"),
        "row_count",
        "min_event_at",
        "file_path",
    )
    assert inventory[0] == (None, None, f"curated/orders/{MAY}/damaged.parquet")
    assert [row[:2] for row in inventory[1:]] == [
        (1, parse_utc("2024-05-07")),
        (1, parse_utc("2024-06-01")),
    ]


@pytest.mark.parametrize(
    ("row_group", "column"), [(2, 1), (0, 0)], ids=["later row group", "other column"]
)
def test_inventory_detects_corruption_in_any_row_group_or_column(
    table, row_group, column
):
    file_path = Path(table.path, MAY, "added.parquet")
    data = {
        "order_id": list(map(str, range(30_000))),
        "closed_at_utc": [parse_utc("2024-05-07")] * 30_000,
    }
    pq.write_table(pa.table(data), file_path, row_group_size=10_000)
    # Deliberately corrupt the dictionary page for this test.
    offset = (
        pq.read_metadata(file_path)
        .row_group(row_group)
        .column(column)
        .dictionary_page_offset
    )
    file_path.write_bytes(
        (original_bytes := file_path.read_bytes())[:offset]
        + b"\xff" * 20
        + original_bytes[offset + 20 :]
    )
    assert values(build_inventory(table, "orders", "closed_at_utc"), "row_count") == [
        None,
        1,
        1,
    ]


def test_inventory_treats_zero_row_file_as_valid(table):
    pq.write_table(
        pa.table({"order_id": pa.array([], pa.string())}),
        Path(table.path, MAY, "empty.parquet"),
    )
    assert values(build_inventory(table, "orders", "closed_at_utc"), "row_count") == [
        0,
        1,
        1,
    ]
