"""TOML feed configuration and the tables and jobs it defines. See ``examples`` for a config of each feed type."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.attributes import Attribute
from frostline.functions.extended_json import Field
from frostline.jobs.daily import Feed, PurgeMode
from frostline.jobs.manifests import PurgeBatchConfig
from frostline.jobs.restore import ForeignKeyRule
from frostline.operators.documents import ID_COLUMNS
from frostline.operators.files import MIB, SCAN_LIMIT_BYTES
from frostline.plans.entity import (
    Child,
    DocumentSchema,
    Entity,
    ItemSchema,
    validate_identifiers,
)
from frostline.plans.windows import start_of_utc_day, retention_cutoff
from frostline.session import create_small_df
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DayTable
from frostline.sources.jdbc import JdbcSource
from frostline.sources.relational import FolderSource, Source

POLICY_SCHEMA = (
    "feed string, ingest_mode string, hot_retention_days int, date_column string, curated_path string, "
    "bootstrap_cutoff timestamp"
)

# Config section for each feed type -> (declaration class, nested list key, list element class).
DECLARATIONS = {
    "table": (Entity, "children", Child),
    "items": (ItemSchema, "attributes", Attribute),
    "documents": (DocumentSchema, "fields", Field),
}


@dataclass(frozen=True)
class SourceConfig:
    """A database ``url``, or Parquet ``folders`` by table. Secrets come from the environment, never from the file."""

    url: str | None = None
    schema: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)
    options_from_environment: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession, changes_path: str) -> Source:
        if bool(self.url) == bool(self.folders):
            raise ValueError("A source needs either a url or folders")
        if self.folders:
            return FolderSource(spark, self.folders, changes_path)
        secrets = {
            option: os.environ[env_var]
            for option, env_var in self.options_from_environment.items()
        }
        return JdbcSource(
            spark, self.url, {**self.options, **secrets}, self.schema, self.connections
        )


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for one feed. Feeds with the same ``root`` share a control log."""

    name: str
    root: str
    declaration: Entity | ItemSchema | DocumentSchema
    hot_retention_days: int = 90
    grace_period_days: int = 0
    archive_retention_years: int | None = None
    catalog_prefix: str | None = None
    scan_limit_mib: int = SCAN_LIMIT_BYTES // MIB
    source: SourceConfig = SourceConfig()
    purge: PurgeMode = PurgeMode.OFF
    pace: PurgeBatchConfig = PurgeBatchConfig()
    owners: tuple[ForeignKeyRule, ...] = ()

    def __post_init__(self) -> None:
        validate_identifiers(self.name)


def _parse_declaration(
    section: str, settings: Mapping[str, Any]
) -> Entity | ItemSchema | DocumentSchema:
    declaration_cls, list_key, element_cls = DECLARATIONS[section]
    settings = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }
    return declaration_cls(
        **{
            **settings,
            list_key: tuple(
                element_cls(**element) for element in settings.get(list_key, ())
            ),
        }
    )


def load_config(path: str | Path) -> FeedConfig:
    """Load a feed config. A misspelled or missing setting is an error, since a default could delete the wrong rows."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    sections = [section for section in DECLARATIONS if section in settings]
    if len(sections) != 1:
        raise ValueError(
            f"{path} must have exactly one of the sections {list(DECLARATIONS)}"
        )
    try:
        return FeedConfig(
            declaration=_parse_declaration(sections[0], settings.pop(sections[0])),
            source=SourceConfig(**settings.pop("source", {})),
            purge=PurgeMode(settings.pop("purge", PurgeMode.OFF)),
            pace=PurgeBatchConfig(**settings.pop("pace", {})),
            owners=tuple(ForeignKeyRule(**rule) for rule in settings.pop("owners", ())),
            **settings,
        )
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


@dataclass(frozen=True)
class Run:
    """Context for one CLI invocation, exposing the paths and tables under the feed's root."""

    spark: SparkSession
    config: FeedConfig
    time: datetime

    def folder(self, zone: str) -> str:
        return f"{self.config.root}/{zone}/{self.config.name}"

    @property
    def cutoff(self) -> datetime:
        """The start of the hot retention period, truncated to midnight UTC."""
        return start_of_utc_day(
            retention_cutoff(self.time, self.config.hot_retention_days)
        )

    @property
    def control(self) -> ControlLog:
        return ControlLog(self.spark, f"{self.config.root}/control_log")

    @property
    def table_name(self) -> str:
        declaration = self.config.declaration
        return (
            declaration.table if isinstance(declaration, Entity) else self.config.name
        )

    @property
    def catalog_name(self) -> str | None:
        return (
            None
            if self.config.catalog_prefix is None
            else self.config.catalog_prefix + self.table_name
        )

    @property
    def curated(self) -> DayTable:
        return DayTable(self.spark, f"{self.config.root}/curated/{self.table_name}")

    @property
    def key_and_dates(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """The curated table's key columns and the date columns that determine a row's day partition."""
        match self.config.declaration:
            case Entity(key=key, date_column=date_column):
                return (key,), (date_column,)
            case ItemSchema(key=key, dates=date_columns):
                return key, date_columns
            case document_schema:
                return ID_COLUMNS, (document_schema.date_column,)

    def policy(
        self, ingest_mode: str, bootstrap_cutoff: datetime | None = None
    ) -> DataFrame:
        """Build this feed's single-row policy DataFrame for the planning functions."""
        row = {
            "feed": self.config.name,
            "ingest_mode": ingest_mode,
            "hot_retention_days": self.config.hot_retention_days,
            "date_column": self.key_and_dates[1][0],
            "curated_path": self.curated.path,
            "bootstrap_cutoff": bootstrap_cutoff,
        }
        return create_small_df(self.spark, [row], POLICY_SCHEMA)

    def relational_feed(self) -> Feed:
        config = self.config
        work_dir = self.folder("work")
        return Feed(
            name=config.name,
            source=config.source.open(self.spark, f"{work_dir}/source"),
            entity=config.declaration,
            control=self.control,
            curated=Archive.under(
                self.spark, f"{config.root}/curated", config.declaration
            ),
            work=work_dir,
            raw=Archive.under(self.spark, f"{config.root}/raw", config.declaration),
            catalog_prefix=config.catalog_prefix,
            purge=config.purge,
            pace=config.pace,
        )
