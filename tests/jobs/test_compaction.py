from __future__ import annotations

import pytest

from frostline.errors import VerificationFailed
from frostline.functions.time import with_day_columns
from frostline.jobs import compaction
from frostline.jobs.compaction import compact
from frostline.sources.day_table import DayTable
from frostline.sources.storage import Folder
from tests.builders import make_table_df, order
from tests.support import list_data_files, rows, stopped_at, values


@pytest.fixture
def table(spark, work):
    """Build a table with two day partitions, each containing three small files of duplicate rows."""
    table = DayTable(spark, work)
    orders = [order("a", "2024-05-01"), order("b", "2024-05-02")] * 4
    for _ in range(3):
        table.append(
            with_day_columns(
                make_table_df(spark, "shop_orders", orders), "closed_at_utc"
            )
        )
    return table


def count_files_per_day(table):
    return values(table.files().groupBy("day").count(), "count")


def test_compaction_preserves_rows_after_interruption_and_is_idempotent(table):
    rows_before = rows(table.read())
    with stopped_at(Folder, "move", call=3):
        compact(table)
    compact(table)
    files = list_data_files(table.path)
    assert (rows(table.read()), count_files_per_day(table)) == (rows_before, [1, 1])
    assert (
        values(compact(table), "files_before") == [1, 1]
        and list_data_files(table.path) == files
    )


def test_partition_above_target_size_is_split_into_multiple_files(table):
    compact(table, target_bytes=2 * max(values(table.files(), "length")))
    assert count_files_per_day(table) == [2, 2]


def test_partition_is_not_replaced_if_verification_fails(table, monkeypatch):
    monkeypatch.setattr(
        compaction, "_one_task_per_file", lambda df, _: df.replace("USD", "EUR")
    )
    files = list_data_files(table.path)
    with pytest.raises(VerificationFailed):
        compact(table)
    assert list_data_files(table.path) == files
