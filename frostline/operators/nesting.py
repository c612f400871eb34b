"""Flatten the nested map and list attributes of key-value items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from frostline.functions import json_values as json
from frostline.operators.items import parse_image_lines
from frostline.session import durable

LEVELS_PER_PASS = 8

# Expected JSON type for each type tag.
TAG_JSON_TYPES = {
    "S": "string",
    "N": "string",
    "B": "string",
    "BOOL": "boolean",
    "NULL": "boolean",
    "SS": "array",
    "NS": "array",
    "BS": "array",
    "M": "object",
    "L": "array",
}


def _child_entries() -> Column:
    """Return a tagged map's entries or a tagged list's elements keyed by index; null for any other value."""
    elements = json.elements("value", "L")
    indices = F.sequence(F.lit(0), F.array_size(elements) - 1).cast("array<string>")
    elements_by_index = F.when(
        F.array_size(elements) > 0, F.map_from_arrays(indices, elements)
    )
    tag = F.when(F.col("open"), json.single_member_name("value"))
    return F.when(tag == "M", json.members("value", "M")).when(
        tag == "L", elements_by_index
    )


def _expand_nodes(nodes: DataFrame, levels: int) -> DataFrame:
    """Explode maps and lists up to ``levels`` deep. A node stays ``open`` until it is found to have no children."""
    children = F.explode_outer(_child_entries()).alias("step", "child")
    for _ in range(levels):
        nodes = nodes.select("*", children).selectExpr(
            "line_id",
            "concat_ws('/', leaf_path, step) AS leaf_path",
            "depth + int(step IS NOT NULL) AS depth",
            "coalesce(child, value) AS value",
            "step IS NOT NULL AS open",
        )
    return nodes


def _annotate_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``tag`` and ``leaf_text`` to well-formed nodes, keeping ``value`` only where it needs further expansion."""
    expected_types = F.create_map(
        *(F.lit(text) for pair in TAG_JSON_TYPES.items() for text in pair)
    )
    is_well_formed = F.try_element_at(expected_types, "tag") == json.json_type(
        "content"
    )
    return nodes.withColumns(
        {
            "tag": json.single_member_name("value"),
            "content": F.get(F.map_values(json.members("value")), 0),
        }
    ).select(
        "line_id",
        "leaf_path",
        "depth",
        F.when(is_well_formed, F.col("tag")).alias("tag"),
        F.when(
            F.expr("tag IN ('S', 'N', 'B', 'BOOL')"), json.string_or_json("content")
        ).alias("leaf_text"),
        F.when(
            (F.size(_child_entries()) > 0)
            | F.isnotnull(json.collapsed_json_text("value")),
            F.col("value"),
        ).alias("value"),
    )


def flatten_nested(lines: DataFrame) -> DataFrame:
    """Flatten each image's map and list attributes into one row per leaf, with its path, depth, tag and text.

    A leaf is a scalar, a set, or an empty map or list; malformed values are skipped. Each pass expands several
    levels without a shuffle, and only more deeply nested values carry over to the next pass.
    """
    nodes = (
        parse_image_lines(lines)
        .select(
            "line_id",
            F.explode_outer(json.members("image")).alias("leaf_path", "value"),
        )
        .filter(json.is_object("value", "M") | F.isnotnull(json.elements("value", "L")))
        .withColumn("depth", F.lit(1))
    )
    leaves = []
    while True:
        pending_metrics = Observation()
        expanded = _annotate_nodes(
            _expand_nodes(nodes.withColumn("open", F.lit(True)), LEVELS_PER_PASS)
        )
        collapsed_count = F.count(json.collapsed_json_text("value")).alias("folds")
        expanded = durable(
            expanded.observe(
                pending_metrics, F.count("value").alias("values"), collapsed_count
            )
        )
        leaves.append(
            expanded.filter("value IS NULL AND tag IS NOT NULL").drop("value")
        )
        if not pending_metrics.get["values"]:
            return reduce(DataFrame.unionByName, leaves)
        nodes = expanded.filter("value IS NOT NULL").select(
            "line_id", "leaf_path", "depth", "value"
        )
        if pending_metrics.get["folds"]:
            parsed = json.with_json_object(
                nodes, json.collapsed_json_text("value"), "unfolded"
            )
            is_already_parsed = F.isnull(json.collapsed_json_text("value"))
            nodes = parsed.withColumn(
                "value",
                F.when(is_already_parsed, F.col("value")).otherwise(F.col("unfolded")),
            )
