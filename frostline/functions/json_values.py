"""Typed access to JSON stored in VARIANT columns.

Spark's casts are lenient: they convert the number 2 to the string "2" and back. An archive must not coerce types, so
each accessor here returns null unless the value has exactly the requested JSON type. An accessor takes a value and the
member names that form the path to read.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType, VariantVal

from frostline.functions.rows import with_column_evaluated_once

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"

# Spark traverses variants recursively, so deep nesting would overflow an executor's stack. The fallback parser
# collapses a value at this depth into an object that holds its encoded JSON text; see ``collapsed_json_text``.
FOLD_DEPTH = 200

# The sentinel is random, so input cannot include it to close the wrapper array early or imitate a collapsed value.
_SENTINEL = f"m{uuid.uuid4().hex}"


def _parse_json_fallback(text: Column) -> Column:
    """Parse potentially valid JSON that Spark's parser rejects. For duplicate keys, the last value is kept."""

    # The UDF calls nothing in this library, so the library does not need to be installed on executors.
    @F.arrow_udf(VariantType())
    def parse_rejected_json(texts: pa.Array) -> pa.Array:
        def collapse_nested(value: object, depth: int) -> object:
            if isinstance(value, dict | list) and depth == FOLD_DEPTH:
                return {
                    _SENTINEL: json.dumps(value, separators=(",", ":")).encode().hex()
                    + _SENTINEL
                }
            if isinstance(value, dict):
                return {
                    name: collapse_nested(member, depth + 1)
                    for name, member in value.items()
                }
            return (
                [collapse_nested(element, depth + 1) for element in value]
                if isinstance(value, list)
                else value
            )

        def parse(raw_json: str) -> dict | None:
            try:
                # Python's parser accepts NaN and Infinity by default; parse_constant=int rejects them.
                parsed = VariantVal.parseJson(
                    json.dumps(
                        collapse_nested(json.loads(raw_json, parse_constant=int), 0)
                    )
                )
            except (ValueError, ArithmeticError, RecursionError):
                return None
            return {"value": parsed.value, "metadata": parsed.metadata}

        values = pa.array(
            map(parse, texts.drop_null().to_pylist()), to_arrow_type(VariantType())
        )
        indices = pc.subtract(pc.cumulative_sum(texts.is_valid().cast(pa.int64())), 1)
        return values.take(pc.if_else(texts.is_valid(), indices, None))

    return parse_rejected_json(text)


def with_json_object(
    rows: DataFrame, text: Column | str, name: str, data_type: str = "variant"
) -> DataFrame:
    """Add the JSON object in ``text`` as a variant, map or struct column; null unless the text is exactly one object.

    Spark stops reading after the first value and ignores the rest. The text is therefore parsed as the first of two
    array elements, which fails on trailing content. Spark also rejects duplicate keys, very long keys and deep
    nesting, so only the few inputs that it rejects are passed to a fallback parser.
    """
    text = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))
    rejected_text = F.when(F.isnull("_pair") & text.rlike(r"^\s*\{"), text)
    json_object = F.expr(f"""
        CASE WHEN _pair IS NULL THEN try_variant_get(_second, '$', '{data_type}')
             WHEN try_variant_get(_pair, '$[1]', 'string') = '{_SENTINEL}'
              AND try_variant_get(_pair, '$[0]', 'struct<>') IS NOT NULL
             THEN try_variant_get(_pair, '$[0]', '{data_type}') END
        """)
    parsed_df = with_column_evaluated_once(rows, "_pair", pair).withColumn(
        "_second", _parse_json_fallback(rejected_text)
    )
    return with_column_evaluated_once(parsed_df, name, json_object).drop(
        "_pair", "_second"
    )


def _get_path(value: Column | str, names: tuple[str, ...], data_type: str) -> Column:
    return F.try_variant_get(
        value, "$" + "".join(f'["{name}"]' for name in names), data_type
    )


def member(value: Column | str, *names: str) -> Column:
    """Return a value of any type. A JSON null is preserved; only a missing member returns SQL null."""
    return _get_path(value, names, "variant")


def members(value: Column | str, *names: str) -> Column:
    """Return the members of an object as a map keyed by name."""
    return _get_path(value, names, OBJECT)


def elements(value: Column | str, *names: str) -> Column:
    """Return the elements of an array."""
    return _get_path(value, names, ARRAY)


def is_object(value: Column | str, *names: str) -> Column:
    """Check whether a value is an object, without reading its members. Never returns null."""
    return F.isnotnull(_get_path(value, names, "struct<>"))


def single_member_name(value: Column | str, *names: str) -> Column:
    """Return the key of a wrapper such as ``{"S": ...}``; null unless it is an object with exactly one member."""
    keys = F.map_keys(members(value, *names))
    return F.when(F.array_size(keys) == 1, F.get(keys, 0))


def string_or_json(value: Column | str, *names: str) -> Column:
    """Return a string as is and any other value as JSON. Sufficient before a regex that only a string can match."""
    return _get_path(value, names, "string")


def _get_scalar(
    value: Column | str, names: tuple[str, ...], variant_type: str, data_type: str
) -> Column:
    return F.when(
        F.schema_of_variant(member(value, *names)) == variant_type,
        _get_path(value, names, data_type),
    )


def string(value: Column | str, *names: str) -> Column:
    """Return the value if it is a JSON string."""
    return _get_scalar(value, names, "STRING", "string")


def boolean(value: Column | str, *names: str) -> Column:
    """Return the value if it is a JSON boolean."""
    return _get_scalar(value, names, "BOOLEAN", "boolean")


def int32(value: Column | str, *names: str) -> Column:
    """Return the value if it is a JSON integer that fits in 32 bits."""
    return _get_scalar(value, names, "BIGINT", "int")


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: null, boolean, string, array, object or number."""
    scalar_types = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return F.coalesce(
        F.when(is_object(value), "object"),
        F.when(F.isnotnull(elements(value)), "array"),
        F.try_element_at(scalar_types, F.schema_of_variant(value)),
        F.lit("number"),
    )


def collapsed_json_text(value: Column | str) -> Column:
    """Return the JSON text of a value that was collapsed at the nesting limit; null for any other value."""
    return F.unhex(F.replace(string_or_json(value, _SENTINEL), F.lit(_SENTINEL))).cast(
        "string"
    )


def json_text(value: Column | str) -> Column:
    """Serialize a value to JSON, expanding any collapsed values."""
    parts = F.split(F.to_json(value), rf'\{{"{_SENTINEL}":"|{_SENTINEL}"\}}')
    return F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when(i % 2 == 0, p).otherwise(F.unhex(p).cast("string")),
        ),
        "",
    )
