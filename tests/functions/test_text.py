from __future__ import annotations

from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from frostline.functions import masking
from frostline.functions.rows import safe_partition_value, is_in_values
from frostline.functions.text import (
    bytes_from_base64,
    decimal_from_text,
    time_from_text,
)
from frostline.session import create_small_df
from tests.builders import parse_utc
from tests.support import rows


def assert_parses(spark, parse, expected):
    df = create_small_df(spark, [{"text": text} for text in expected], "text string")
    assert dict(rows(df, "text", parse(F.col("text")))) == expected


def test_timestamps_require_valid_date_seconds_and_offset(spark):
    expected = {
        "2024-02-29T23:59:59Z": parse_utc("2024-02-29T23:59:59"),
        "2024-01-01T00:30:00.123456+01:00": parse_utc("2023-12-31T23:30:00.123456"),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T00:00:00": None,
        "2024-01-01 00:00:00Z": None,
        "2024-01-01T00:00:00.1234567Z": None,
        "2024-01-01T00:00:00Z\n": None,
        "": None,
        None: None,
    }
    assert_parses(spark, time_from_text, expected)


def test_decimals_round_half_away_from_zero_and_overflow_to_null(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5e1": "5",
        "0e99": "0",
        "1e-999999999": "0",
    }
    valid["9999999999999999.99"] = "9999999999999999.99"
    invalid = ["9999999999999999.995", "1e999999999", "NaN", " 1", "1,5", "1d", ""]
    expected = {
        text: Decimal(number) for text, number in valid.items()
    } | dict.fromkeys(invalid)
    assert_parses(spark, decimal_from_text, expected)


def test_base64_must_be_standard_and_padded(spark):
    assert_parses(
        spark,
        bytes_from_base64,
        {"YQ==": b"a", "": b"", "YQ": None, "Y Q=": None, "-_-_": None},
    )


def test_email_tokens_ignore_padding_and_ascii_case_only(spark):
    # The addresses and salt are synthetic test values.
    ascii_token, accented_token = (
        sha256(f"salt:{text}".encode()).hexdigest()
        for text in ("a@example.com", "À@example.com")
    )
    expected = {
        " A@Example.com ": ascii_token,
        "a@example.com": ascii_token,
        "À@example.com": accented_token,
        "  ": None,
    }
    assert_parses(spark, lambda text: masking.email_token(text, "salt:"), expected)


def test_tokens_require_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        masking.token(F.col("text"), "")


def test_sanitized_partition_values_are_distinct_and_path_safe(spark):
    df = create_small_df(
        spark,
        [{"text": text} for text in ("exp-1", "../up", "", "_hidden", "a*")],
        "text string",
    )
    names = dict(rows(df, "text", safe_partition_value("text")))
    assert names.pop("exp-1") == "exp-1"
    assert len(set(names.values())) == 4 and all(
        name[2:].isalnum() for name in names.values()
    )


def test_in_list_values_are_escaped(spark):
    in_values = ["it's", "back\\slash", "') OR ('1"]
    assert_parses(
        spark,
        lambda _: is_in_values("text", in_values),
        dict.fromkeys(in_values, True) | {"its": False},
    )
