"""Convert the Ion text of a key-value export to the equivalent type-tagged JSON.

Ion encodes types in its syntax while the JSON export uses tags, so each Ion token has one JSON form regardless of
context. Quoted literals are replaced with placeholders, the remaining template is converted by a series of
replacements, and the literals are restored. Nesting and syntax validation are left to Spark's JSON parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.json_values import with_json_object
from frostline.functions.rows import with_column_evaluated_once

# JSON equivalents of Ion escapes that JSON lacks or later steps could misparse. The backslash must be replaced first.
ESCAPES = {
    "\\\\": "\\u005c",
    '\\"': "\\u0022",
    "\\'": "\\u0027",
    "\\?": "?",
    "\\0": "\\u0000",
    "\\a": "\\u0007",
    "\\v": "\\u000b",
    "\\x": "\\u00",
    "\\U0000": "\\u",
}
WIDE_ESCAPE = r"\\U(?=(?:000[1-9a-fA-F]|0010)[0-9a-fA-F]{4})"

# Matches strings, quoted names and blobs, capturing the opening delimiter.
QUOTED = r"""(")[^"]*+"|(')[^']*+'|(\{\{)[^}]*+\}\}"""

# Placeholders for extracted literals. Ion does not allow these control characters outside quotes.
GAP, TEXT, BLOB = "\x01", "\x02", "\x03"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


# Applied in order to convert an Ion template to JSON. A set is a list annotated with a symbol ending in its type tag.
ION_TO_JSON_REPLACEMENTS = (
    # Insert typed placeholders, then strip the version marker and insignificant whitespace.
    (_replace, '"' + GAP, TEXT),
    (_replace, "'" + GAP, TEXT),
    (_replace, "{{" + GAP, BLOB),
    (F.regexp_replace, r"\A\s*\$ion_1_0\s", ""),
    (F.regexp_replace, r"\s(?:(?<=[{}\[\],:]\s)\s*+|\s*+(?=[{}\[\],:]))", ""),
    # Normalize exponents, and quote set members and field names.
    (F.regexp_replace, r"([:,\[]-?\d++\.?\d*+)[dD]", "$1e"),
    (F.regexp_replace, r"(S::\[|\G,)([^,\]]++)", '$1"$2"'),
    (F.regexp_replace, rf"([{{,])({TEXT}|[A-Za-z_$][\w$]*+):(?!:)", '$1"$2":'),
    (_replace, f'"{TEXT}"', f'"{GAP}"'),
    (_replace, f'"{BLOB}"', f'"{GAP}"'),
    # Add type tags to containers.
    (_replace, "{", '{"M":{'),
    (_replace, "}", "}}"),
    (_replace, "[", '{"L":['),
    (_replace, "]", "]}"),
    (F.regexp_replace, r'\$\w+_(SS|NS|BS)::\{"L"', '{"$1"'),
    # Add type tags to the remaining scalar values.
    (F.regexp_replace, r"([:,\[])(-?\d++\.?\d*+(?:[eE][+-]?\d++)?)", '$1{"N":"$2"}'),
    (F.regexp_replace, r"([:,\[])(true|false)", '$1{"BOOL":$2}'),
    (F.regexp_replace, r"([:,\[])null(?:\.\w++)?", '$1{"NULL":true}'),
    (_replace, TEXT, f'{{"S":"{GAP}"}}'),
    (_replace, BLOB, f'{{"B":"{GAP}"}}'),
)


def _convert_escapes_to_json(text: Column) -> Column:
    for ion_escape, json_escape in ESCAPES.items():
        text = _replace(text, ion_escape, json_escape)

    def decode_leading_code_point(segment: Column, index: Column) -> Column:
        character = F.decode(F.unhex(F.substring(segment, 1, 8)), "UTF-32")
        return F.when(index == 0, segment).otherwise(
            F.concat(character, F.substr(segment, F.lit(9)))
        )

    return F.array_join(
        F.transform(F.split(text, WIDE_ESCAPE), decode_leading_code_point), ""
    )


def _extract_quoted_content(literal: Column) -> Column:
    """Strip the delimiters from a string, quoted name or blob, and escape its content for use in a JSON string."""
    content = F.substr(literal, F.lit(2), F.length(literal) - 2)
    escaped = _replace(_replace(content, '"', '\\"'), "\t", "\\t")
    return F.when(
        literal.startswith("{{"), F.regexp_replace(content, r"[{}\s]", "")
    ).otherwise(escaped)


def with_ion_value(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse one Ion value per row into a new variant column of tagged JSON. Unparseable text yields null."""
    line = F.col(input_col)
    escaped_df = with_column_evaluated_once(
        df,
        "_ion",
        F.when(line.contains("\\"), _convert_escapes_to_json(line)).otherwise(line),
    )
    template = F.regexp_replace("_ion", QUOTED, "$1$2$3" + GAP)
    for replace_fn, old, new in ION_TO_JSON_REPLACEMENTS:
        template = replace_fn(template, old, new)
    json_segments = F.zip_with(
        F.split(template, GAP),
        F.regexp_extract_all("_ion", F.lit(QUOTED), 0),
        lambda segment, literal: F.concat_ws(
            "", segment, _extract_quoted_content(literal)
        ),
    )
    return with_json_object(
        escaped_df, F.array_join(json_segments, ""), output_col
    ).drop("_ion")
