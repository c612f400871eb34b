"""Operators for line-delimited exports from a key-value store.

A line has ``line_id``, ``export_id``, ``export_from`` (null in a full export), ``export_to`` and ``json_line``. Its
image is ``Item``, falling back to ``NewImage``. A line with ``Keys`` but no image is a delete.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions import json_values as json
from frostline.functions.attributes import Attribute
from frostline.functions.ion import with_ion_value
from frostline.functions.rows import (
    with_column_evaluated_once,
    first_matching_label,
    total_amount,
)
from frostline.functions.time import with_day_columns
from frostline.operators.ordering import with_adjacent_rows
from frostline.operators.skew import spread
from frostline.operators.versions import get_latest_records
from frostline.plans.entity import ItemSchema
from frostline.session import durable

LINEAGE_COLUMNS = ("line_id", "export_id", "export_from", "export_to")

# Top-level fields that an export record may contain.
RECORD_FIELDS = ("Item", "NewImage", "OldImage", "Keys")
RECORD_SCHEMA = "struct<{}>".format(
    ",".join(f"{field}:variant" for field in RECORD_FIELDS)
)


def _get_record_field(name: str) -> Column:
    return F.when(json.is_object(f"record.{name}"), F.expr(f"record.{name}"))


def parse_ion_lines(lines: DataFrame) -> DataFrame:
    """Parse Ion lines into ``record`` so that the other functions in this module can process them like JSON lines."""
    fields = (
        F.coalesce(
            json.member("_value", "M", "Record", "M", field, "M"),
            json.member("_value", "M", field, "M"),
        )
        for field in RECORD_FIELDS
    )
    record = F.when(
        json.is_object("_value", "M"), F.struct(*fields).cast(RECORD_SCHEMA)
    )
    return with_column_evaluated_once(
        with_ion_value(spread(lines), "json_line", "_value"), "record", record
    ).drop("_value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``record`` struct and its ``image``. Each is null if the line has none."""
    if "record" not in lines.columns:
        lines = json.with_json_object(
            spread(lines), "json_line", "record", RECORD_SCHEMA
        )
    return with_column_evaluated_once(
        lines,
        "image",
        F.coalesce(_get_record_field("Item"), _get_record_field("NewImage")),
    )


def parse_image_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep those that have an image."""
    return parse_lines(lines).filter("image IS NOT NULL")


def decode_lines(lines: DataFrame, schema: ItemSchema) -> DataFrame:
    """Add ``is_delete`` and the attributes declared in the schema. Deletes populate only the key attributes."""
    parsed_lines = with_column_evaluated_once(
        parse_lines(lines), "keyed", F.coalesce("image", _get_record_field("Keys"))
    )
    key_struct = F.struct(
        *(
            a.decode("keyed").alias(a.name)
            for a in schema.attributes
            if a.name in schema.key
        )
    )
    non_key_columns = {
        a.name: a.decode("image") for a in schema.attributes if a.name not in schema.key
    }
    return parsed_lines.select("*", F.inline(F.array(key_struct))).withColumns(
        {"is_delete": F.isnull("image"), **non_key_columns}
    )


def decode_keyed_records(
    lines: DataFrame, schema: ItemSchema, *extra_columns: Column
) -> DataFrame:
    """Decode images and deletes into typed rows, dropping any with a null key column."""
    keyed_records = decode_lines(lines, schema).dropna(subset=list(schema.key))
    return keyed_records.select(
        *LINEAGE_COLUMNS, "is_delete", *schema.columns, *extra_columns
    )


def _any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def _value_error_conditions(schema: ItemSchema) -> dict[str, Column]:
    non_key_attributes = [a for a in schema.attributes if a.name not in schema.key]
    has_invalid_time = F.lit(False)
    for attribute in (a for a in non_key_attributes if a.kind == "time"):
        has_invalid_time |= F.isnull(attribute.name) & attribute.state("image").isin(
            "value", "other"
        )
    return {
        "bad_time": has_invalid_time,
        "bad_amount": _any_null(
            a.name for a in non_key_attributes if a.required and a.kind == "decimal"
        ),
        "missing_required": _any_null(a.name for a in non_key_attributes if a.required),
    }


def validate_lines(
    lines: DataFrame, schema: ItemSchema, strict: bool, keep: Iterable[str] = ()
) -> DataFrame:
    """Decode and validate every line, recording a rejection ``reason`` and the raw text for invalid lines.

    The reason is the first match among unreadable, no_record and bad_key. If ``strict``, images are also checked for
    bad_time, bad_amount and missing_required; otherwise such values decode to null. Columns listed in ``keep`` are
    passed through.
    """
    reason = first_matching_label(
        {
            "unreadable": F.isnull("record"),
            "no_record": F.isnull("keyed"),
            "bad_key": _any_null(schema.key),
        }
    )
    if strict:
        reason = F.coalesce(
            reason,
            F.when(
                F.isnotnull("image"),
                first_matching_label(_value_error_conditions(schema)),
            ),
        )
    validated_lines = decode_lines(lines, schema).withColumn("reason", reason)
    rejected_text = F.expr("if(reason IS NULL, NULL, json_line) AS json_line")
    return validated_lines.select(
        *LINEAGE_COLUMNS, "is_delete", *schema.columns, *keep, "reason", rejected_text
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``."""
    return validated_lines.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "json_line", "reason"
    )


def get_accepted_records(validated_lines: DataFrame) -> DataFrame:
    """Return the images and deletes accepted by ``validate_lines``."""
    return validated_lines.filter("reason IS NULL").drop("reason", "json_line")


def version_order_columns(schema: ItemSchema) -> list[str]:
    """Return the columns that order an item's versions from oldest to latest."""
    return ["export_to", schema.version, "line_id"]


def get_current_items(records: DataFrame, schema: ItemSchema) -> DataFrame:
    """Return the latest image of each item, excluding items whose latest record is a delete."""
    return (
        get_latest_records(records, schema.key, version_order_columns(schema))
        .filter("NOT is_delete")
        .drop("is_delete")
    )


def archive_rows(records: DataFrame, schema: ItemSchema) -> DataFrame:
    """Build rows for the append-only archive: the latest image per export and item, with its business day."""
    images = records.filter("NOT is_delete").select(
        "export_id", "export_to", "line_id", *schema.columns
    )
    latest = get_latest_records(
        images, ["export_id", *schema.key], version_order_columns(schema)
    )
    return with_day_columns(latest.select("export_id", *schema.columns), *schema.dates)


def decode_attributes(lines: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return one row per image with the given expressions over ``image``, usually from ``Attribute.decode``."""
    return parse_image_lines(lines).select(
        "line_id", *(value.alias(name) for name, value in columns.items())
    )


def collect_unknown_attributes(
    lines: DataFrame, schema: ItemSchema, identify_by: Attribute
) -> DataFrame:
    """Collect each image's undeclared attributes and their type tags in one JSON column to avoid widening the schema."""
    unknown_attributes = F.map_filter(
        json.members("image"), lambda name, _: ~name.isin(schema.columns)
    )
    return (
        parse_image_lines(lines)
        .withColumns(
            {
                identify_by.name: identify_by.decode("image"),
                "unknown": unknown_attributes,
            }
        )
        .select(
            "line_id",
            identify_by.name,
            F.sort_array(F.map_keys("unknown")).alias("unknown_names"),
            F.when(F.size("unknown") > 0, json.json_text("unknown")).alias(
                "attributes_json"
            ),
        )
    )


def profile_attributes(lines: DataFrame, schema: ItemSchema) -> DataFrame:
    """Report the image count and first and last seen times per attribute and type tag, flagging schema drift."""
    declared_tags = F.create_map(
        *(
            F.lit(text)
            for attribute in schema.attributes
            for text in (attribute.name, attribute.tag)
        )
    )
    expected_tag = F.try_element_at(declared_tags, "attribute")
    finding_conditions = {
        "unknown": F.isnull(expected_tag),
        "expected": expected_tag == F.col("tag"),
    }
    return (
        parse_image_lines(lines)
        .select(
            "export_to",
            F.explode_outer(json.members("image")).alias("attribute", "value"),
        )
        .filter("attribute IS NOT NULL")
        .groupBy(
            "attribute",
            F.coalesce(json.single_member_name("value"), F.lit("invalid")).alias("tag"),
        )
        .agg(
            F.count("*").alias("images"),
            F.min("export_to").alias("first_seen"),
            F.max("export_to").alias("last_seen"),
        )
        .withColumn("finding", first_matching_label(finding_conditions, "wrong_tag"))
    )


def summarize_changes(lines: DataFrame, amount: Attribute) -> DataFrame:
    """Compute line counts by change type and the net change in ``amount`` for each export."""
    change_conditions = {
        "snapshots": json.is_object("record.Item"),
        "updates": json.is_object("record.NewImage")
        & json.is_object("record.OldImage"),
        "inserts": json.is_object("record.NewImage"),
        "deletes": json.is_object("record.Keys"),
    }
    new_amount, old_amount = (
        F.coalesce(amount.decode(image), F.lit(0))
        for image in ("image", "record.OldImage")
    )
    change_types = ("snapshots", "inserts", "updates", "deletes", "rejects")
    return (
        parse_lines(lines)
        .withColumns(
            {
                "kind": first_matching_label(change_conditions, "rejects"),
                "delta": new_amount - old_amount,
            }
        )
        .groupBy("export_id")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.expr(f"count_if(kind = '{change_type}') AS {change_type}")
                for change_type in change_types
            ),
            total_amount(F.expr("if(kind = 'rejects', NULL, delta)")).alias(
                "amount_delta"
            ),
        )
    )


def find_broken_image_chains(lines: DataFrame, schema: ItemSchema) -> DataFrame:
    """Find incremental records whose old image does not match the item's previously exported state.

    A mismatch indicates an export window that was missed or exported twice.
    """
    old_columns = (
        attribute.decode("record.OldImage").alias(attribute.name)
        for attribute in schema.attributes
    )
    old_state = F.when(json.is_object("record.OldImage"), F.struct(*old_columns)).alias(
        "old_state"
    )
    new_state = F.when(~F.col("is_delete"), F.struct(*schema.columns)).alias("state")
    records = decode_keyed_records(lines, schema, old_state).select(
        *LINEAGE_COLUMNS, *schema.key, schema.version, "old_state", new_state
    )
    deduplicated = durable(
        get_latest_records(
            records, [*schema.key, "export_to"], [schema.version, "line_id"]
        )
    )
    mismatch_conditions = {
        "unexpected_old": F.expr("old_state IS NOT NULL AND previous.state IS NULL"),
        "missing_old": F.expr("old_state IS NULL AND previous.state IS NOT NULL"),
        "different": F.expr("old_state != previous.state"),
    }
    return (
        with_adjacent_rows(
            deduplicated, schema.key, ["export_to"], carry=["line_id", "state"]
        )
        .withColumns(
            {
                "previous_line_id": F.col("previous.line_id"),
                "problem": first_matching_label(mismatch_conditions),
            }
        )
        .filter("export_from IS NOT NULL AND problem IS NOT NULL")
        .select("line_id", *schema.key, "export_id", "previous_line_id", "problem")
    )
