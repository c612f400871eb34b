from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from frostline.functions import time
from frostline.plans.windows import start_of_utc_day
from frostline.session import create_small_df
from tests.builders import parse_utc
from tests.support import rows

# Edge cases: midnight boundaries, pre-epoch times, and daylight saving overlaps and gaps in the session time zone.
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "1969-12-31T23:59:59.999999",
        "2024-03-09T10:30",
        "2024-05-01",
        "2024-05-01T00:00:00.000001",
        "2024-11-03T08:30",
        "2024-11-03T09:30",
        "2024-12-31T23:59:59.999999",
    )
]


@pytest.fixture
def instants(spark):
    return create_small_df(
        spark, [{"at": timestamp} for timestamp in TIMESTAMPS], "at timestamp"
    )


def test_truncates_to_day_month_and_hour_in_utc(instants):
    actual = rows(
        instants,
        "at",
        time.utc_date("at"),
        time.utc_month("at"),
        time.floor_to("at", 3_600),
    )
    assert actual == [
        (
            t,
            t.date(),
            t.date().replace(day=1),
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in TIMESTAMPS
    ]


def test_day_columns_are_zero_padded(instants):
    assert rows(time.with_day_columns(instants, "at")) == [
        (t, f"{t:%Y}", f"{t:%m}", f"{t:%d}") for t in TIMESTAMPS
    ]


def test_day_columns_use_first_non_null_date(spark):
    dates = create_small_df(
        spark,
        [{"second": parse_utc("0987-06-05T12:00")}, {}],
        "first timestamp, second timestamp",
    )
    assert rows(time.with_day_columns(dates, "first", "second"), *time.DAY_COLUMNS) == [
        (None,) * 3,
        ("0987", "06", "05"),
    ]


def test_ceil_to_utc_midnight_leaves_exact_midnight_unchanged(instants):
    expected = [
        (t, start_of_utc_day(t + timedelta(days=1, microseconds=-1)))
        for t in TIMESTAMPS
    ]
    assert rows(instants, "at", time.ceil_to_utc_midnight("at")) == expected


def test_add_utc_days_uses_24_hour_days(instants):
    assert rows(instants, "at", time.add_utc_days("at", F.lit(1))) == [
        (t, t + timedelta(days=1)) for t in TIMESTAMPS
    ]


def test_seconds_between_truncates_toward_zero(instants):
    origin = parse_utc("2024-05-01T00:00:01.5")
    expected = [(t, int((t - origin).total_seconds())) for t in TIMESTAMPS]
    assert rows(instants, "at", time.seconds_between(F.lit(origin), "at")) == expected
