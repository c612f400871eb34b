from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from frostline.sources.keyed_table import KeyedTable
from frostline.sources.versioned import VersionedTables
from tests.support import get_query_plan, rows

MERGED_ROWS = [
    ("added", 1, "z"),
    ("moves", 2, "z"),
    ("newer", 5, "x"),
    ("stays", 1, "y"),
]


@pytest.fixture
def table(spark, work):
    return KeyedTable(
        VersionedTables(spark, f"{work}/with space"),
        "t",
        ["key"],
        ["version"],
        ["part"],
    )


def merge(table, *records):
    table.merge(
        table.store.spark.sql(
            f"FROM VALUES {', '.join(map(str, records))} AS t(key, version, part)"
        )
    )


def get_files_by_key(table):
    return dict(rows(table.store.read("t"), "key", F.input_file_name()))


def test_merge_rewrites_only_affected_partitions_and_read_needs_no_join(table, capsys):
    merge(table, ("moves", 1, "x"), ("newer", 5, "x"), ("stays", 1, "y"))
    files_before = get_files_by_key(table)
    merge(table, ("moves", 2, "z"), ("newer", 4, "z"), ("added", 1, "z"))
    files_after = get_files_by_key(table)
    assert rows(table.read()) == MERGED_ROWS and "Join" not in get_query_plan(
        table.read(), capsys
    )
    assert (
        files_after["stays"] == files_before["stays"]
        and files_after["newer"] != files_before["newer"]
        and "part=z" in files_after["moves"]
    )


def test_unpartitioned_merge_rewrites_only_affected_buckets(table):
    table = replace(table, partition_by=())
    merge(table, ("a", 1, "x"), ("b", 1, "x"))
    files_before = get_files_by_key(table)
    for version in (3, 2):
        merge(table, ("a", version, "x"))
    assert (
        rows(table.read()) == [("a", 3, "x"), ("b", 1, "x")]
        and get_files_by_key(table)["b"] == files_before["b"]
    )
