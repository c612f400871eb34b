from __future__ import annotations

import re
from itertools import product

import pytest

from frostline.operators import skew
from frostline.operators.reconciliation import find_child_gaps
from frostline.shop.dataset import LINES, ORDERS
from tests.support import get_query_plan, rows

LINE_SCHEMA = "order_id string, order_item_id long"


@pytest.fixture
def as_if_large_files(monkeypatch):
    monkeypatch.setattr(skew, "STORED_BYTES_PER_ROW", 0)
    monkeypatch.setattr(skew, "SMALLEST_GROUPING_BYTES", 1)


@pytest.fixture
def table(spark, tmp_path_factory):
    def round_trip_parquet(df):
        path = str(tmp_path_factory.mktemp("table") / "rows")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return round_trip_parquet


@pytest.fixture
def gaps(spark, table):
    def find_gaps(source_rows, order_ids, archive_rows):
        table_specs = (
            (source_rows, LINE_SCHEMA),
            ([(order_id,) for order_id in order_ids], "order_id string"),
            (archive_rows, LINE_SCHEMA),
        )
        return find_child_gaps(
            *(table(spark.createDataFrame(*spec)) for spec in table_specs),
            ORDERS,
            LINES,
        )

    return find_gaps


def get_shuffle_partitioning(df, capsys) -> list[tuple[list[str], int]]:
    """Return the partition keys and partition count of each hash-partitioned shuffle in the query plan."""
    matches = re.findall(r"hashpartitioning\((.*), (\d+)\)", get_query_plan(df, capsys))
    return [
        (re.findall(r"(\w+)#", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


def test_shuffles_each_table_once_without_joins(gaps, as_if_large_files, capsys):
    gaps_df = gaps([("a", 1), ("a", 2)], ["a"], [("a", 1)])
    assert [keys for keys, _ in get_shuffle_partitioning(gaps_df, capsys)] == [
        ["order_id"]
    ] * 3
    assert "Join" not in get_query_plan(gaps_df, capsys)


@pytest.mark.parametrize(
    "hot_key_rows", [3, 100_000], ids=["found hot", "too small to search"]
)
def test_skewed_order_is_partitioned_by_line_item(
    gaps, monkeypatch, capsys, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", (skew.HOT_KEY_ROWS[0], hot_key_rows))
    lines = [("hot", n) for n in range(50)]
    gaps_df = gaps([*lines, ("a", 50)], ["hot", "a"], lines[10:] * 2)
    assert ["order_id", "order_item_id"] in [
        keys for keys, _ in get_shuffle_partitioning(gaps_df, capsys)
    ]
    assert rows(gaps_df) == [
        ("a", "lines_missing", 1, 0, 1),
        ("hot", "lines_missing", 50, 40, 10),
    ]


@pytest.mark.parametrize("hot_key_rows", [1, 4, 100_000])
def test_handles_null_keys_and_duplicate_rows(
    gaps, as_if_large_files, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", (skew.HOT_KEY_ROWS[0], hot_key_rows))
    source_rows = [
        (None, 1),
        (None, 2),
        ("a", 3),
        ("a", 3),
        ("a", None),
        ("b", None),
        ("live", 4),
        ("", 5),
    ]
    archive_rows = [
        (None, 1),
        ("a", 3),
        ("a", 3),
        ("a", 9),
        ("b", None),
        ("A", 3),
        ("purged", 6),
    ]
    assert rows(
        gaps(source_rows, [None, "a", "a", "b", "", "purged", "no lines"], archive_rows)
    ) == [
        (None, "orphan_lines", 2, 1, 1),
        ("", "lines_missing", 1, 0, 1),
        ("A", "orphan_lines", 0, 1, 0),
        ("a", "lines_missing", 2, 2, 1),
    ]


def test_handles_any_combination_of_empty_tables(spark, table, as_if_large_files):
    tables = [
        table(spark.createDataFrame(lines, LINE_SCHEMA)) for lines in ([], [("a", 1)])
    ]
    expected_gaps = {
        (1, 1, 0): [("a", "lines_missing", 1, 0, 1)],
        (1, 0, 1): [("a", "orphan_lines", 1, 1, 0)],
        (0, 0, 1): [("a", "orphan_lines", 0, 1, 0)],
    }
    for sizes in product((0, 1), repeat=3):
        assert rows(
            find_child_gaps(*(tables[size] for size in sizes), ORDERS, LINES)
        ) == expected_gaps.get(sizes, [])


def test_matches_keys_of_different_integer_types(spark, as_if_large):
    lines = [(1, n) for n in range(6)] + [(2, 6)]
    source_df = spark.createDataFrame(lines, "order_id short, order_item_id int")
    archive_df = spark.createDataFrame(lines[:5], "order_id int, order_item_id long")
    orders_df = spark.createDataFrame([(1,), (2,), (2**40,)], "order_id long")
    gaps_df = find_child_gaps(source_df, orders_df, archive_df, ORDERS, LINES)
    assert rows(gaps_df) == [
        (1, "lines_missing", 6, 5, 1),
        (2, "lines_missing", 1, 0, 1),
    ]


def test_shuffle_partition_count_scales_with_file_size(
    spark, table, as_if_large_files, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "FULL_GROUPING_BYTES", 1 << 10)

    def get_partition_count(num_rows: int) -> int:
        lines_df = table(
            spark.range(num_rows).selectExpr(
                "string(id) AS order_id", "id AS order_item_id"
            )
        )
        (count,) = {
            count
            for _, count in get_shuffle_partitioning(
                find_child_gaps(lines_df, lines_df, lines_df, ORDERS, LINES), capsys
            )
        }
        return count

    assert get_partition_count(50_000) > 5 * get_partition_count(5_000)
