"""UTC date arithmetic on timestamps.

Spark's date functions use the session time zone. These use epoch offsets instead, so a row is assigned to the same
day partition in any session. Columns without a time zone are interpreted in the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

DAY_COLUMNS = ("year", "month", "day")


def _utc_date_sql(*columns: str) -> str:
    timestamp_sql = "coalesce({})".format(
        ", ".join(f"timestamp(`{column}`)" for column in columns)
    )
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_sql}) / {SECONDS_PER_DAY})))"


def _to_epoch_micros(timestamp: Column | str) -> Column:
    return F.unix_micros(F.to_timestamp_ltz(timestamp))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(_utc_date_sql(column))


def utc_month(column: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(column), "month")


def floor_to(column: str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC minute, hour or day."""
    seconds = f"unix_seconds(timestamp(`{column}`))"
    return F.expr(f"timestamp_seconds({seconds} - pmod({seconds}, {period_seconds}))")


def ceil_to_utc_midnight(column: str) -> Column:
    """Return the first UTC midnight at or after a timestamp, which is the end of its daily window."""
    micros = f"unix_micros(timestamp(`{column}`))"
    return F.expr(f"timestamp_micros({micros} + pmod(-{micros}, {MICROS_PER_DAY}))")


def add_utc_days(timestamp: Column | str, days: Column) -> Column:
    """Add multiples of 24 hours, regardless of daylight saving time in the session time zone."""
    return F.timestamp_micros(_to_epoch_micros(timestamp) + days * MICROS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return _to_epoch_micros(end) - _to_epoch_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(micros_between(start, end), MICROS_PER_SECOND)


def with_day_columns(df: DataFrame, *timestamp_columns: str) -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``day`` string columns from the first non-null timestamp."""
    date = _utc_date_sql(*timestamp_columns)
    return df.withColumns(
        {
            "year": F.expr(
                f"if(year({date}) BETWEEN 0 AND 999, lpad(year({date}), 4, '0'), string(year({date})))"
            ),
            "month": F.expr(f"lpad(month({date}), 2, '0')"),
            "day": F.expr(f"lpad(day({date}), 2, '0')"),
        }
    )
