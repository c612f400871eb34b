"""Decoding of document fields whose type is spelled out in a wrapper: ``{"$numberDecimal": "10.50"}``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions import json_values as json
from frostline.functions.text import (
    bytes_from_base64,
    decimal_from_text,
    time_from_text,
)

# Epoch millisecond bounds for years 1 to 9999, matching the range supported by timestamp strings.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Id type -> wrapper path to the id's string value.
ID_WRAPPERS = {"oid": ("$oid",), "long": ("$numberLong",), "string": ()}


def _null_if_extra_members(decoded: Column, value: Column | str, *names: str) -> Column:
    """Return null for an object with multiple members: it is a regular document, even if it has a wrapper key."""
    return F.when(
        F.coalesce(F.array_size(F.map_keys(json.members(value, *names))), F.lit(1))
        == 1,
        decoded,
    )


def document_id(value: Column | str, *names: str) -> Column:
    """Decode an id as ``struct<id_type, id_text>``. Ids with the same text but different types are distinct."""
    text_by_type = {
        id_type: json.string(value, *names, *wrapper)
        for id_type, wrapper in ID_WRAPPERS.items()
    }
    candidates = (
        F.when(
            F.isnotnull(text),
            F.named_struct(F.lit("id_type"), F.lit(id_type), F.lit("id_text"), text),
        )
        for id_type, text in text_by_type.items()
    )
    return _null_if_extra_members(F.coalesce(*candidates), value, *names)


def decimal(value: Column | str, *names: str) -> Column:
    """Decode an exact decimal. Floating-point values return null."""
    return _null_if_extra_members(
        decimal_from_text(json.string(value, *names, "$numberDecimal")), value, *names
    )


def instant(value: Column | str, *names: str) -> Column:
    """Decode a ``$date`` given as a timestamp string or epoch milliseconds."""
    digits = F.regexp_extract(
        json.string(value, *names, "$date", "$numberLong"), r"^[+-]?\d+\z", 0
    )
    millis = digits.try_cast("bigint")
    from_millis = F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
    from_text = time_from_text(json.string(value, *names, "$date"))
    return _null_if_extra_members(F.coalesce(from_text, from_millis), value, *names)


def binary(value: Column | str, *names: str) -> Column:
    """Decode a binary value to bytes, ignoring its subtype."""
    return _null_if_extra_members(
        bytes_from_base64(json.string(value, *names, "$binary", "base64")),
        value,
        *names,
    )


def value_type(value: Column | str) -> Column:
    """Return the wrapper key, such as ``$date``, or the JSON type if the value is not wrapped."""
    wrapper = json.single_member_name(value)
    return F.when(wrapper.startswith("$"), wrapper).otherwise(json.json_type(value))


DECODERS: dict[str, Callable[..., Column]] = {
    "text": json.string,
    "int": json.int32,
    "boolean": json.boolean,
    "id": document_id,
    "decimal": decimal,
    "time": instant,
    "binary": binary,
}


@dataclass(frozen=True)
class Field:
    """A typed document field. ``kind`` is a key of ``DECODERS``; the dotted source ``path`` defaults to ``name``."""

    name: str
    kind: str = "text"
    path: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in DECODERS:
            raise ValueError(
                f"Unknown field kind {self.kind!r}; choose from {sorted(DECODERS)}"
            )

    def decode(self, document: Column | str) -> Column:
        """Return the typed value, or null if the field is missing or does not match the declared kind."""
        return DECODERS[self.kind](document, *(self.path or self.name).split("."))
