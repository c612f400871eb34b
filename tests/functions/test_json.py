from __future__ import annotations

from decimal import Decimal

import pytest

from frostline.functions.attributes import Attribute
from frostline.functions.extended_json import Field, value_type
from frostline.functions.json_values import member, with_json_object
from frostline.session import create_small_df
from tests.builders import as_text, parse_utc
from tests.support import rows


def parse_json_objects(spark, payloads):
    records = [{"n": n, "text": as_text(payload)} for n, payload in enumerate(payloads)]
    return with_json_object(
        create_small_df(spark, records, "n int, text string"), "text", "value"
    )


def assert_decodes(spark, column, cases):
    actual = rows(
        parse_json_objects(spark, [{"a": value} for value, _ in cases]), "n", column
    )
    assert [value for _, value in actual] == [expected for _, expected in cases]


def test_parses_only_a_single_complete_object(spark):
    # Synthetic, deliberately invalid JSON input.
    invalid = [
        "",
        "null",
        "[]",
        '"{}"',
        '{"a": 1',
        "{} {}",
        "{},{}",
        "{}]",
        '{"a": 1} x',
        "{'a': 1}",
    ]
    invalid += [
        '{},"frostline:end-of-record",7',
        '{"a": NaN}',
        '{"a": 1, "a": 2} x',
        '{"a":' * 100_000,
    ]
    actual = rows(
        parse_json_objects(spark, [" {} ", *invalid]).filter("value IS NOT NULL"), "n"
    )
    assert actual == [(0,)]


def test_parses_duplicate_keys_long_keys_and_deep_nesting(spark):
    nested = '{"M": {"x": ' * 600 + "1" + "}}" * 600
    payloads = [
        f'{{{first}, "a": {{"N": "1.5"}}}}'
        for first in ('"a": 0', f'"{"n" * 50_001}": 0', f'"deep": {nested}')
    ]
    assert rows(
        parse_json_objects(spark, ["{", *payloads]),
        Attribute("a", "decimal").decode("value"),
    ) == [(None,), *[(1.5,)] * 3]


ATTRIBUTE_CASES = {
    "text": [
        ({"S": ""}, ""),
        ({"S": 5}, None),
        ({"N": "5"}, None),
        ("bare", None),
        ({"NULL": True}, None),
    ],
    "decimal": [({"N": "1e2"}, Decimal(100)), ({"N": 1.5}, None), ({"S": "1"}, None)],
    "time": [
        ({"S": "2024-01-01T01:00:00+01:00"}, parse_utc("2024-01-01")),
        ({"N": "1704067200"}, None),
    ],
    "binary": [({"B": "AAE="}, b"\0\1"), ({"B": "?"}, None)],
    "boolean": [({"BOOL": False}, False), ({"BOOL": "true"}, None)],
    "text_set": [({"SS": ["b", "a"]}, ["b", "a"]), ({"SS": "a"}, None)],
    "decimal_set": [({"NS": ["1", "x"]}, [Decimal(1), None]), ({"NS": []}, [])],
    "binary_set": [({"BS": ["YQ==", "?"]}, [b"a", None])],
}

FIELD_CASES = {
    "text": [("x", "x"), (1, None), (None, None)],
    "int": [(2**31 - 1, 2**31 - 1), (2**31, None), (2.0, None), ("2", None)],
    "decimal": [
        ({"$numberDecimal": "0.1"}, Decimal("0.1")),
        ({"$numberDecimal": "NaN"}, None),
        (0.1, None),
    ],
    "binary": [
        ({"$binary": {"base64": "YQ==", "subType": "04"}}, b"a"),
        ({"$binary": "YQ=="}, None),
    ],
    "time": [
        ({"$date": "2024-01-01T00:00:00Z"}, parse_utc("2024-01-01")),
        ({"$date": {"$numberLong": "-1"}}, parse_utc("1969-12-31T23:59:59.999")),
        ({"$date": {"$numberLong": "9" * 18}}, None),
        ({"$date": 5}, None),
        ("2024-01-01T00:00:00Z", None),
    ],
    "id": [
        ({"$oid": "7"}, ("oid", "7")),
        ({"$numberLong": "7"}, ("long", "7")),
        ("7", ("string", "7")),
        (7, None),
        ({"$oid": "7", "more": 1}, None),
    ],
}


@pytest.mark.parametrize("kind", ATTRIBUTE_CASES)
def test_attributes_decode_only_with_matching_type_tag(spark, kind):
    assert_decodes(spark, Attribute("a", kind).decode("value"), ATTRIBUTE_CASES[kind])


@pytest.mark.parametrize("kind", FIELD_CASES)
def test_fields_decode_only_in_expected_format(spark, kind):
    assert_decodes(spark, Field("a", kind).decode("value"), FIELD_CASES[kind])


def test_distinguishes_null_from_missing(spark):
    items = parse_json_objects(
        spark,
        [
            {"a": {"S": ""}},
            {"a": {"NULL": True}},
            {"a": {"N": "1"}},
            {"a": None},
            {"A": {"S": ""}},
        ],
    )
    states = [state for _, state in rows(items, "n", Attribute("a").state("value"))]
    assert states == ["value", "null", "other", "other", "missing"]


def test_value_types(spark):
    wrapped = [
        ({"$date": 1}, "$date"),
        ({"$a": 1, "$b": 2}, "object"),
        ({"a": 1}, "object"),
        ({}, "object"),
    ]
    plain = [
        (None, "null"),
        (True, "boolean"),
        (10**50, "number"),
        (0.5, "number"),
        ("1", "string"),
        ([], "array"),
    ]
    assert_decodes(spark, value_type(member("value", "a")), wrapped + plain)


@pytest.mark.parametrize("declare", [Attribute, Field])
def test_rejects_unknown_types(declare):
    with pytest.raises(ValueError, match="float"):
        declare("a", "float")
