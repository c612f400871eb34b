from __future__ import annotations

from frostline.functions import json_values
from frostline.operators.items import collect_unknown_attributes
from frostline.operators.nesting import LEVELS_PER_PASS, flatten_nested
from frostline.shop.dataset import ORDER_ID, ORDER_ITEM_SCHEMA
from tests.builders import make_export_lines, make_table_df
from tests.support import rows


def flatten_image(spark, image):
    lines_df = make_table_df(
        spark,
        "kv_export_lines",
        make_export_lines("full", None, "2025-01-01", [{"Item": image}]),
    )
    return rows(flatten_nested(lines_df).drop("line_id"))


def test_flattens_deep_nesting_across_multiple_passes(spark):
    levels = 2 * LEVELS_PER_PASS + 1
    value = {"S": "bottom"}
    for _ in range(levels):
        value = {"L": [value]}
    assert flatten_image(spark, {"a": value}) == [
        ("a" + "/0" * levels, levels + 1, "S", "bottom")
    ]


def test_deeply_nested_values_from_fallback_parser_are_flattened_and_preserved(
    spark, monkeypatch
):
    monkeypatch.setattr(json_values, "FOLD_DEPTH", 6)
    nested = '{"M":{"x":' * 4 + '{"S":"bottom"}' + "}}" * 4
    json_line = f'{{"Item": 0, "Item": {{"a": {nested}}}}}'
    lines_df = make_table_df(
        spark,
        "kv_export_lines",
        make_export_lines("full", None, "2025-01-01", [json_line]),
    )
    assert rows(flatten_nested(lines_df).drop("line_id")) == [
        ("a/x/x/x/x", 5, "S", "bottom")
    ]
    assert rows(
        collect_unknown_attributes(lines_df, ORDER_ITEM_SCHEMA, ORDER_ID),
        "attributes_json",
    ) == [(f'{{"a":{nested}}}',)]


def test_emits_empty_containers_as_leaves_and_skips_malformed_values(spark):
    attributes = {
        "set": {"NS": ["1"]},
        "no": {"BOOL": False},
        "two": {"S": "a", "N": "1"},
        "kind": {"L": {}},
        "bare": 1,
    }
    assert flatten_image(
        spark, {"top": {"S": "flat"}, "empty": {"M": {}}, "m": {"M": attributes}}
    ) == [
        ("empty", 1, "M", None),
        ("m/no", 2, "BOOL", "false"),
        ("m/set", 2, "NS", None),
    ]
