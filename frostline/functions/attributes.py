"""Decoders for key-value attributes, where each value is wrapped in a type tag: ``{"N": "10.50"}``."""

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


def _decode_timestamp(value: Column | str, *names: str) -> Column:
    return time_from_text(json.string_or_json(value, *names))


def _decode_epoch_seconds(value: Column | str, *names: str) -> Column:
    return F.timestamp_seconds(
        F.regexp_extract(json.string(value, *names), r"^[0-9]{1,10}\z", 0).try_cast(
            "bigint"
        )
    )


def _decode_decimal(value: Column | str, *names: str) -> Column:
    return decimal_from_text(json.string(value, *names))


def _decode_binary(value: Column | str, *names: str) -> Column:
    return bytes_from_base64(json.string(value, *names))


def _decode_map(value: Column | str, *names: str) -> Column:
    return F.when(json.is_object(value, *names), json.member(value, *names))


def _make_set_decoder(decoder: Callable[..., Column]) -> Callable[..., Column]:
    return lambda value, *names: F.transform(
        json.elements(value, *names), lambda element: decoder(element)
    )


# Attribute kind -> (required type tag, decoder for the tagged value).
DECODERS: dict[str, tuple[str, Callable[..., Column]]] = {
    "text": ("S", json.string),
    "time": ("S", _decode_timestamp),
    "epoch_seconds": ("N", _decode_epoch_seconds),
    "decimal": ("N", _decode_decimal),
    "decimal_text": ("S", _decode_decimal),
    "binary": ("B", _decode_binary),
    "boolean": ("BOOL", json.boolean),
    "text_set": ("SS", _make_set_decoder(json.string)),
    "decimal_set": ("NS", _make_set_decoder(_decode_decimal)),
    "binary_set": ("BS", _make_set_decoder(_decode_binary)),
    "map": ("M", _decode_map),
    "list": ("L", json.elements),
}


@dataclass(frozen=True)
class Attribute:
    """An attribute in an item schema. ``kind`` is a key of ``DECODERS``; a decoded map is itself an item.

    ``also`` lists fallback kinds with the same output type, for values that producers encode in more than one way.
    """

    name: str
    kind: str = "text"
    required: bool = True
    also: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for kind in (self.kind, *self.also):
            if kind not in DECODERS:
                raise ValueError(
                    f"Unknown attribute kind {kind!r}; choose from {sorted(DECODERS)}"
                )

    @property
    def tag(self) -> str:
        return DECODERS[self.kind][0]

    def decode(self, item: Column | str) -> Column:
        """Return the typed value, or null if the attribute is missing, lacks the declared tag or cannot be parsed."""
        return F.coalesce(
            *(
                decoder(item, self.name, tag)
                for tag, decoder in map(DECODERS.get, (self.kind, *self.also))
            )
        )

    def state(self, item: Column | str) -> Column:
        """Classify the attribute as ``value``, ``null`` (explicit null), ``other`` (any other tag) or ``missing``."""
        paths_by_state = {
            "value": (self.name, self.tag),
            "null": (self.name, "NULL"),
            "other": (self.name,),
        }
        state_exprs = (
            F.when(F.isnotnull(json.member(item, *names)), state)
            for state, names in paths_by_state.items()
        )
        return F.coalesce(*state_exprs, F.lit("missing"))
