"""Time windows, date ranges and retention cutoffs."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(value: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to UTC. Timestamps without an offset are rejected as ambiguous."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    if not isinstance(parsed, datetime) or parsed.tzinfo is None:
        raise ValueError(
            f"Expected a time with an offset, such as 2025-04-02T00:00:00Z, not {value!r}"
        )
    return parsed.astimezone(UTC)


def collected_timestamp_to_utc(value: datetime | None) -> datetime | None:
    """Convert a collected timestamp, which PySpark returns in the system time zone, to UTC."""
    return None if value is None else value.astimezone(UTC)


def start_of_utc_day(timestamp: datetime) -> datetime:
    """Truncate a timestamp to midnight UTC."""
    return parse_instant(timestamp).replace(hour=0, minute=0, second=0, microsecond=0)


def retention_cutoff(run_time: datetime | str, retention_days: int) -> datetime:
    """Return ``run_time`` minus ``retention_days``, counting each day as 24 hours."""
    if retention_days < 0:
        raise ValueError(f"Retention must not be negative: {retention_days}")
    return parse_instant(run_time) - timedelta(days=retention_days)


def expiry_cutoff(run_time: datetime | str, retention_years: int | None) -> datetime:
    """Return ``run_time`` minus ``retention_years`` calendar years.

    If no retention period is set, return the minimum datetime so that nothing expires.
    """
    now = parse_instant(run_time)
    if retention_years is None or retention_years >= now.year:
        return datetime.min.replace(tzinfo=UTC)
    year = now.year - retention_years
    return now.replace(
        year=year, day=min(now.day, calendar.monthrange(year, now.month)[1])
    )


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def of_day(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def of_months(
        cls, year: int, first_month: int, last_month: int | None = None
    ) -> DayRange:
        last_month = last_month or first_month
        return cls(
            date(year, first_month, 1),
            date(year, last_month, calendar.monthrange(year, last_month)[1]),
        )

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def contains(self, column: str) -> Column:
        """Return a timestamp range predicate that can be pushed down to Parquet. Nulls never match."""
        lower_bound = datetime.combine(self.first, time.min, UTC)
        upper_bound = datetime.combine(self.last, time.max, UTC)
        return F.col(column).between(lower_bound, upper_bound)

    def partition_filter(self) -> Column:
        """Return a single predicate that enables partition pruning regardless of the range's length."""
        return F.expr(
            f"concat_ws('-', year, month, day) BETWEEN '{self.first}' AND '{self.last}'"
        )


@dataclass(frozen=True)
class TimeWindow:
    """The half-open time interval ``(start, end]``, with no lower bound if ``start`` is None.

    Consecutive windows have no overlaps or gaps. They do share a daily partition, because a row at exactly midnight
    belongs to the earlier window but is stored in the first partition of the next one.
    """

    start: datetime | None
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "end", parse_instant(self.end))
        if self.start is not None:
            object.__setattr__(self, "start", parse_instant(self.start))
            if self.start >= self.end:
                raise ValueError(
                    f"A window must start before it ends: {self.start} to {self.end}"
                )

    @classmethod
    def up_to(cls, cutoff: datetime | str) -> TimeWindow:
        return cls(None, cutoff)

    @property
    def days(self) -> DayRange:
        """The range of daily partitions that the window spans."""
        return DayRange(self.start.date() if self.start else date.min, self.end.date())

    def contains(self, column: str) -> Column:
        """Return a timestamp range predicate that can be pushed down to Parquet and databases. Nulls never match."""
        timestamp = F.col(column)
        within_upper_bound = timestamp <= self.end
        return (
            within_upper_bound
            if self.start is None
            else (timestamp > self.start) & within_upper_bound
        )
