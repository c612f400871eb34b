"""Tests that results are unchanged when a task fails midway and is retried, for example after executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from frostline.functions.time import with_day_columns
from frostline.operators.ordering import with_adjacent_rows, with_position
from frostline.operators.skew import join_skewed
from frostline.sources.day_table import DayTable
from tests.support import rows, values


def fail_first_task_attempt(df):
    """Return the same rows, but make each task fail on its first attempt after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def events(spark):
    return spark.range(0, 60, 1, 4).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "timestamp(id * 3600) AS at"
    )


def test_retried_write_does_not_duplicate_rows(spark, events, work):
    table = DayTable(spark, work)
    table.append(fail_first_task_attempt(with_day_columns(events, "at")), arranged=True)
    assert values(table.read(), "id") == list(range(60))


def test_ordering_operators_and_salted_join_are_deterministic_across_retries(
    spark, events, as_if_large
):
    keys_df = spark.range(10).toDF("key")
    for transform in (
        lambda df: with_position(df, ["id"]),
        lambda df: join_skewed(df, keys_df, ["key"]),
        lambda df: with_adjacent_rows(df, ["key"], ["id"]),
    ):
        assert rows(transform(fail_first_task_attempt(events))) == rows(
            transform(events)
        )
