"""Check approximate aggregates and JSON output against exact values computed without Spark."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import suppress
from datetime import UTC

import pytest

from frostline.shop import sql
from frostline.shop.changes.queries import approx_capture_lag
from frostline.shop.dataset import ORDER_ITEM_SCHEMA
from frostline.shop.keyvalue.queries import kv_unknown_attributes
from frostline.shop.quality.queries import approx_key_precheck
from tests.support import run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_lag_quantiles_are_within_rank_error_tolerance(spark, tables):
    lags_by_day = defaultdict(list)
    for row in run_sql(sql.load("change_lags"), tables):
        lags_by_day[row["committed_at"].astimezone(UTC).date()].append(row["lag"])
    daily_stats = approx_capture_lag(spark, tables).collect()
    assert {stats.commit_day for stats in daily_stats} == lags_by_day.keys()
    for stats in daily_stats:
        sorted_lags = sorted(lags_by_day[stats.commit_day])
        assert (stats.changes, stats.max_lag) == (len(sorted_lags), sorted_lags[-1])
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, lag in enumerate(sorted_lags, 1)
                if lag == stats[f"p{percentile}_lag"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(sorted_lags)) for rank in ranks)
                <= len(sorted_lags) / 100 + 1
            )


def test_distinct_key_estimates_are_within_tolerance_and_row_counts_are_exact(
    spark, tables
):
    expected_by_month = {
        row["month_start"]: row
        for row in run_sql(sql.load("exact_monthly_keys"), tables)
    }
    monthly_stats = approx_key_precheck(spark, tables).collect()
    assert {stats.month_start for stats in monthly_stats} == expected_by_month.keys()
    for stats in monthly_stats:
        expected = expected_by_month[stats.month_start]
        assert (stats.source_rows, stats.archive_rows) == (
            expected["source_rows"],
            expected["archive_rows"],
        )
        for column in ("archive_keys", "combined_keys", "archive_customers"):
            assert stats[column] == pytest.approx(expected[column], rel=0.05)


def test_unknown_attributes_round_trip_through_json(spark, tables):
    expected = {}
    for row in run_sql("FROM kv_export_lines", tables):
        with suppress(ValueError, AttributeError, StopIteration):
            candidates = map(json.loads(row["json_line"]).get, ("Item", "NewImage"))
            image = next(
                candidate for candidate in candidates if isinstance(candidate, dict)
            )
            unknown_attributes = {
                name: value
                for name, value in image.items()
                if name not in ORDER_ITEM_SCHEMA.columns
            }
            expected[row["line_id"]] = (
                sorted(unknown_attributes),
                unknown_attributes or None,
            )
    actual = kv_unknown_attributes(spark, tables).collect()
    assert {
        row.line_id: (row.unknown_names, json.loads(row.attributes_json or "null"))
        for row in actual
    } == expected
