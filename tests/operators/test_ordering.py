from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frostline.operators.ordering import (
    with_adjacent_rows,
    get_keyset_page,
    with_batch_numbers,
    with_position,
)
from tests.support import rows, values


@pytest.fixture
def shuffled(spark):
    return (
        spark.range(0, 101, 1, 3)
        .selectExpr("id * 37 % 101 AS n")
        .selectExpr("n", "if(n < 95, n % 2, n) AS key")
    )


def test_positions_are_consecutive_across_partitions(shuffled, as_if_large):
    assert rows(with_position(shuffled, ["n"]), "n", "position") == [
        (n, n) for n in range(101)
    ]


def test_with_position_handles_empty_input(shuffled):
    assert rows(with_position(shuffled.filter("n < 0"), ["n"])) == []


def test_batch_numbers_restart_in_each_group(shuffled, as_if_large):
    batches = rows(
        with_batch_numbers(shuffled, ["n"], 10, within="key"),
        "n",
        "key",
        "batch_no",
        "batch_start",
    )
    assert [batch_no for _, _, batch_no, _ in batches] == [
        n // 20 + 1 if n < 95 else 1 for n in range(101)
    ]
    assert len({start for *_, start in batches}) == len(
        {(key, batch_no) for _, key, batch_no, _ in batches}
    )


def test_rejects_zero_batch_size(shuffled):
    with pytest.raises(ValueError, match="at least one"):
        with_batch_numbers(shuffled, ["n"], 0)


def test_keyset_pagination_returns_each_row_exactly_once(shuffled):
    seen = []
    while page := values(
        get_keyset_page(shuffled, "n", seen[-1] if seen else None, 40), "n"
    ):
        seen += page
    assert seen == list(range(101))


def test_range_partitioned_window_matches_standard_window(shuffled, as_if_large):
    window = Window.partitionBy("key").orderBy("n")
    payload = F.struct("n")
    expected_df = shuffled.select(
        "*",
        F.lag(payload).over(window),
        F.lead(payload).over(window),
        F.sum("n").over(window),
    )
    assert rows(
        with_adjacent_rows(shuffled, ["key"], ["n"], weight=F.col("n"))
    ) == rows(expected_df)
