"""Definitions of the tables and collections to archive."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.errors import SchemaMismatch
from frostline.functions.attributes import Attribute
from frostline.functions.extended_json import Field
from frostline.plans.windows import TimeWindow


def validate_identifiers(*names: str | None) -> None:
    """Raise ``ValueError`` if a table or column name is unsafe to use in SQL or file paths."""
    for name in names:
        if name is not None and not (
            name.isascii() and re.fullmatch(r"(?!\d)\w[\w$]*", name)
        ):
            raise ValueError(f"Not a plain table or column name: {name!r}")


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``SchemaMismatch``, listing the available columns, if a required column is missing."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise SchemaMismatch(f"Needed {missing_columns} but found only {df.columns}")


@dataclass(frozen=True)
class Child:
    """A child table whose rows are archived and purged with the parent row referenced by ``foreign_key``."""

    table: str
    foreign_key: str
    key: str | None = None

    def __post_init__(self) -> None:
        validate_identifiers(self.table, self.foreign_key, self.key)


@dataclass(frozen=True)
class Entity:
    """A relational table with a unique ``key``, whose rows become eligible for archiving based on ``date_column``.

    ``checksum_column`` is summed in both source and archive during verification. If ``terminal_statuses`` is set,
    only rows with one of those values in ``status_column`` are archived.
    """

    table: str
    key: str
    date_column: str
    checksum_column: str | None = None
    children: tuple[Child, ...] = ()
    status_column: str = "status"
    terminal_statuses: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_identifiers(
            self.table,
            self.key,
            self.date_column,
            self.checksum_column,
            self.status_column,
        )

    @property
    def tables(self) -> list[str]:
        return [self.table, *(child.table for child in self.children)]

    @property
    def keys(self) -> dict[str, str | None]:
        """The primary key column of each table, starting with the parent."""
        return {
            self.table: self.key,
            **{child.table: child.key for child in self.children},
        }

    @property
    def parent_keys(self) -> dict[str, str]:
        """The column holding the parent key in each table, starting with the parent."""
        return {
            self.table: self.key,
            **{child.table: child.foreign_key for child in self.children},
        }

    @property
    def proof_columns(self) -> list[str]:
        """The columns used for verification, which must be unchanged when a verified row is deleted."""
        status_column = self.status_column if self.terminal_statuses else None
        return list(
            dict.fromkeys(
                filter(
                    None,
                    [self.key, self.date_column, self.checksum_column, status_column],
                )
            )
        )

    def selects(self, window: TimeWindow) -> Column:
        """Return the predicate for in-scope rows, shared by archiving, verification and purging."""
        in_window = window.contains(self.date_column)
        if not self.terminal_statuses:
            return in_window
        return in_window & F.col(self.status_column).isin(*self.terminal_statuses)

    def select(self, df: DataFrame, window: TimeWindow) -> DataFrame:
        """Filter ``df`` to the rows in scope for ``window``."""
        require_columns(df, self.key, self.date_column)
        return df.filter(self.selects(window))


@dataclass(frozen=True)
class ItemSchema:
    """The declared attributes of a key-value table.

    ``key`` identifies an item, ``version`` orders its images, and the first non-null attribute in ``dates`` is its
    business date. ``number`` is the schema version.
    """

    attributes: tuple[Attribute, ...]
    key: tuple[str, ...]
    version: str
    dates: tuple[str, ...]
    number: int = 1

    def __post_init__(self) -> None:
        validate_identifiers(*self.columns)
        undeclared = {*self.key, self.version, *self.dates} - set(self.columns)
        if undeclared:
            raise ValueError(
                f"Attributes are used but not declared: {sorted(undeclared)}"
            )

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]


@dataclass(frozen=True)
class DocumentSchema:
    """The typed columns of a document collection.

    A document is finished when ``status_column`` holds one of ``terminal_statuses`` and ``date_column`` is not null.
    """

    fields: tuple[Field, ...]
    date_column: str
    terminal_statuses: tuple[str, ...]
    status_column: str = "status"

    def __post_init__(self) -> None:
        validate_identifiers(*self.columns)
        undeclared = {self.date_column, self.status_column} - set(self.columns)
        if undeclared:
            raise ValueError(f"Fields are used but not declared: {sorted(undeclared)}")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def only(self, *columns: str) -> list[Field]:
        return [field for field in self.fields if field.name in columns]

    @property
    def retention_fields(self) -> list[Field]:
        """The fields that determine when a document is archived."""
        return self.only(self.status_column, self.date_column)

    def is_finished(self) -> Column:
        return F.col(self.status_column).isin(*self.terminal_statuses) & F.isnotnull(
            self.date_column
        )

    def is_cold(self, cutoff: datetime) -> Column:
        return self.is_finished() & (F.col(self.date_column) <= cutoff)
