from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from frostline import DayRange
from frostline.operators.lifecycle import forecast_growth
from frostline.session import create_small_df
from tests.support import rows

JANUARY = DayRange.of_months(2024, 1)


def get_february_forecast(spark, daily_counts):
    records = [
        {"day": JANUARY.first + timedelta(offset), "rows": count}
        for offset, count in enumerate(daily_counts)
        if count
    ]
    volume_df = create_small_df(spark, records, "day date, rows int")
    forecast_df = forecast_growth(
        volume_df, {"orders": "rows"}, JANUARY, date(2024, 2, 1), months=1
    )
    return rows(forecast_df, "daily_slope", "forecast_rows")


def test_forecast_matches_least_squares_fit_including_empty_days(spark):
    daily_counts = [0 if day % 3 == 0 else day * day % 17 + day for day in range(31)]
    coefficients = np.polyfit(range(31), daily_counts, 1)
    assert get_february_forecast(spark, daily_counts) == [
        pytest.approx((coefficients[0], np.polyval(coefficients, range(31, 60)).sum()))
    ]


def test_declining_forecast_is_clamped_to_zero(spark):
    assert get_february_forecast(spark, range(30, -1, -1)) == [pytest.approx((-1, 0))]
