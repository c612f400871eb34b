from __future__ import annotations

import json

from pyspark.sql import functions as F

from frostline.functions.ion import with_ion_value
from frostline.operators.items import parse_ion_lines
from frostline.session import create_small_df
from tests.builders import make_export_lines, make_table_df
from tests.support import rows

# Ion values mapped to their type-tagged JSON equivalents.
ION_CASES = {
    '"plain"': {"S": "plain"},
    '""': {"S": ""},
    '"{a:[1d2,true]} it\'s"': {"S": "{a:[1d2,true]} it's"},
    r'"q\" b\\ \\x41 \xe9€\U0001f600\n\0"': {"S": 'q" b\\ \\x41 é€\U0001f600\n\0'},
    '"raw\ttab é"': {"S": "raw\ttab é"},
    "12.": {"N": "12."},
    "-0.50": {"N": "-0.50"},
    "15d-1": {"N": "15e-1"},
    "{{ YW Jj }}": {"B": "YWJj"},
    "{{}}": {"B": ""},
    "false": {"BOOL": False},
    "null": {"NULL": True},
    "null.string": {"NULL": True},
    '$store_SS::["a]", "b"]': {"SS": ["a]", "b"]},
    "$store_NS::[1.,2d1]": {"NS": ["1.", "2e1"]},
    "$store_BS::[{{YQ==}}]": {"BS": ["YQ=="]},
    "[true,$store_NS::[1.]]": {"L": [{"BOOL": True}, {"NS": ["1."]}]},
    "[]": {"L": []},
    "{}": {"M": {}},
    '[ $store_SS::["a"], "b", [1.] ]': {
        "L": [{"SS": ["a"]}, {"S": "b"}, {"L": [{"N": "1."}]}]
    },
    """{'a "b"':{S:true}, "c:":{{YQ==}}}""": {
        "M": {'a "b"': {"M": {"S": {"BOOL": True}}}, "c:": {"B": "YQ=="}}
    },
    '{nullable:1.,true_id:2.,SS:["a"]}': {
        "M": {
            "nullable": {"N": "1."},
            "true_id": {"N": "2."},
            "SS": {"L": [{"S": "a"}]},
        }
    },
}


def convert_ion_lines(spark, lines):
    lines_df = create_small_df(
        spark,
        [{"n": n, "line": line} for n, line in enumerate(lines)],
        "n int, line string",
    )
    json_rows = rows(with_ion_value(lines_df, "line", "value"), "n", F.to_json("value"))
    return [text and json.loads(text) for _, text in json_rows]


def test_converts_each_type_to_tagged_json(spark):
    actual = convert_ion_lines(
        spark, ["$ion_1_0 {a:" + value + "}" for value in ION_CASES]
    )
    assert actual == [{"M": {"a": tagged}} for tagged in ION_CASES.values()]


def test_full_and_incremental_records_match_json_export_structure(spark):
    ion_lines = [
        '$ion_1_0 {Item:{id:"1"}}',
        '$ion_1_0 {Record:{Keys:{id:"1"},OldImage:{id:"1"}}}',
    ]
    parsed_df = parse_ion_lines(
        make_table_df(
            spark,
            "kv_export_lines",
            make_export_lines("e", None, "2025-01-01", ion_lines),
        )
    )
    key = {"id": {"S": "1"}}
    records = [
        json.loads(text) for _, text in rows(parsed_df, "line_id", F.to_json("record"))
    ]
    assert records == [{"Item": key}, {"Keys": key, "OldImage": key}]


def test_long_strings_are_not_truncated(spark):
    text = 'a "quoted" word, ' * 20_000
    assert convert_ion_lines(spark, ["{a:" + json.dumps(text) + "}"]) == [
        {"M": {"a": {"S": text}}}
    ]


def test_malformed_lines_parse_to_null(spark):
    # Synthetic, deliberately malformed Ion.
    malformed = [
        "",
        "$ion_1_0 {Item:{a:",
        '{Item:{a:"open}}',
        "{Item:{a:word}}",
        "{Item:{a:1. 2.}}",
        "{Item:{}} more",
    ]
    assert convert_ion_lines(spark, malformed) == [None] * len(malformed)
