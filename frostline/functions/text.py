"""Strict parsers for string values. Malformed input returns null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Accepted formats for timestamps, numbers and binary values.
TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"

# Numbers that are zero at any usable scale. Spark rejects 0e99 and would expand 1e-999999999 digit by digit.
UNDERFLOW_NUMBER_PATTERN = (
    r"^[+-]?(?:[0.]+[eE][+-]?\d+|\d{0,900}(?:\.\d*)?[eE]-0*[1-9]\d{3,})\z"
)


def time_from_text(text: Column) -> Column:
    """Parse an ISO-8601 string with seconds and an explicit offset as a timestamp."""
    return F.try_to_timestamp(F.regexp_extract(text, TIMESTAMP_PATTERN, 0))


def decimal_from_text(text: Column, data_type: str = MONEY_TYPE) -> Column:
    """Parse a decimal, rounding half away from zero, without converting to floating point."""
    return F.regexp_replace(
        F.regexp_extract(text, NUMBER_PATTERN, 0), UNDERFLOW_NUMBER_PATTERN, "0"
    ).try_cast(data_type)


def bytes_from_base64(text: Column) -> Column:
    """Decode standard, padded base64."""
    return F.when(
        text.rlike(BASE64_PATTERN) & (F.length(text) % 4 == 0), F.unbase64(text)
    )
