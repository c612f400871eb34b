"""Operators for the snapshot and change log of a document store.

A record has ``log_pos``, ``op`` (snapshot, insert, replace or delete) and ``doc_json``, the full document. Records
are decoded before aggregation so that only the required columns are shuffled, not the raw JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions import json_values as json
from frostline.functions.extended_json import Field, document_id, value_type
from frostline.functions.rows import with_column_evaluated_once, first_matching_label
from frostline.operators.chains import resolve_roots
from frostline.operators.skew import spread
from frostline.operators.versions import get_latest_records
from frostline.session import durable

RECORD_SCHEMA = "log_pos bigint, op string, landed_at timestamp, doc_json string"
ID_COLUMNS = ("id_type", "id_text")


def _parse_documents(records: DataFrame) -> DataFrame:
    return json.with_json_object(spread(records), "doc_json", "document")


def _with_document_id(records: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        _parse_documents(records), "id", document_id("document", "_id")
    )


def _decode_fields(
    fields: Sequence[Field], document: Column | str = "document"
) -> list[Column]:
    return [field.decode(document).alias(field.name) for field in fields]


def decode_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the id, the given fields and a rejection ``reason``: unreadable, bad_id, or null for a valid record."""
    reason = first_matching_label(
        {"unreadable": F.isnull("document"), "bad_id": F.isnull("id")}
    )
    return _with_document_id(records).select(
        *records.columns, "id.*", *_decode_fields(fields), reason.alias("reason")
    )


def get_valid_records(
    records: DataFrame, fields: Sequence[Field], *extra_columns: Column | str
) -> DataFrame:
    """Return the id, log position, operation, fields and ``extra_columns`` of records with a valid document id."""
    return (
        _with_document_id(records)
        .filter("id IS NOT NULL")
        .select("id.*", "log_pos", "op", *_decode_fields(fields), *extra_columns)
    )


def get_current_documents(valid_records: DataFrame) -> DataFrame:
    """Return each document's latest record unless it is a delete, regardless of duplicates or arrival order."""
    return (
        get_latest_records(valid_records, ID_COLUMNS, ["log_pos"])
        .filter("op != 'delete'")
        .drop("op")
    )


def get_snapshot_documents(valid_records: DataFrame) -> DataFrame:
    """Return each document as of the snapshot, ignoring later changes."""
    return get_current_documents(valid_records.filter("op = 'snapshot'"))


def flatten_array(
    records: DataFrame, array_field: str, fields: Sequence[Field]
) -> DataFrame:
    """Explode an array in the current documents into a child table with one row per element, numbered by ``line_no``.

    ``fields`` are decoded from each element. They are all null for an element that is not an object.
    """
    elements = F.transform(
        json.elements("document", array_field),
        lambda element: F.struct(*_decode_fields(fields, element)),
    )
    return (
        get_current_documents(
            get_valid_records(records, (), elements.alias("elements"))
        )
        .select(*ID_COLUMNS, F.posexplode("elements").alias("index", "element"))
        .selectExpr(*ID_COLUMNS, "index + 1 AS line_no", "element.*")
    )


def profile_field_types(records: DataFrame) -> DataFrame:
    """Compute the count and share of records for each top-level field and value type."""
    field_types = F.map_entries(
        F.transform_values(json.members("document"), lambda _, value: value_type(value))
    )
    # Append a null sentinel to count each record once, including records with no fields.
    entries_with_sentinel = F.array_append("shape", F.lit(None))
    profile = durable(
        _parse_documents(records.filter("op != 'delete'"))
        .filter("document IS NOT NULL")
        .select("log_pos", field_types.alias("shape"))
        .distinct()
        .select(
            "log_pos", F.inline(entries_with_sentinel).alias("field_name", "value_type")
        )
        .groupBy("field_name", "value_type")
        .agg(F.count("*").alias("records"), F.min("log_pos").alias("first_log_pos"))
    )
    total_records = profile.filter("field_name IS NULL").select("records").scalar()
    return profile.filter("field_name IS NOT NULL").select(
        "field_name",
        "value_type",
        "records",
        (F.col("records") / total_records).alias("record_share"),
        "first_log_pos",
    )


def resolve_document_roots(records: DataFrame, reference_field: str) -> DataFrame:
    """Resolve each current document's root by following the ids in ``reference_field``; see ``resolve_roots``."""
    documents = get_current_documents(
        get_valid_records(records, [Field("link", "id", reference_field)])
    )
    nodes = documents.selectExpr(
        "id_type || ':' || id_text AS node",
        "link.id_type || ':' || link.id_text AS link",
    )
    return resolve_roots(nodes).selectExpr(
        "split(node, ':', 2)[0] AS id_type",
        "split(node, ':', 2)[1] AS id_text",
        "chain_state",
        "split(root, ':', 2)[0] AS root_id_type",
        "split(root, ':', 2)[1] AS root_id_text",
        "depth",
        "family_size",
    )
