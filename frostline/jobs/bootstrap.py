"""The one-time initial load: land all cold rows, publish them to day partitions, and verify the copy."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.jobs.publish import publish_by_day
from frostline.operators.verification import compare_counts
from frostline.plans.entity import Entity, validate_identifiers, require_columns
from frostline.plans.windows import TimeWindow, parse_instant, retention_cutoff
from frostline.session import create_small_df
from frostline.sources.archive import Archive, read_landing
from frostline.sources.catalog import register
from frostline.sources.day_table import DayTable
from frostline.sources.relational import Source
from frostline.sources.storage import StateLog, write_once

log = logging.getLogger(__name__)

# Appended to the feed name to form the batch id of a landed initial load, which sorts before all later batch ids.
FIRST_LOAD_SUFFIX = "-00000000"


def read_first_load_cutoff(spark: SparkSession, landing_path: str) -> datetime | None:
    """Return the initial load cutoff stored in a landing directory. Later jobs read it instead of recomputing it."""
    cutoff = StateLog(spark, f"{landing_path}/_load").latest.get("cutoff")
    return cutoff and parse_instant(cutoff)


def full_load(
    source: Source,
    entity: Entity,
    retention_days: int,
    run_time: datetime | str,
    landing_path: str,
) -> DataFrame:
    """Land every row that is at least ``retention_days`` old, and return the landed rows with the ``cutoff`` used.

    The cutoff is recorded before any row is copied. A restart reuses it, and a completed load is never replayed.
    """
    spark = source.spark
    cutoff = read_first_load_cutoff(spark, landing_path)
    if cutoff is None:
        cutoff = retention_cutoff(run_time, retention_days)
        load_state = {
            "table": entity.table,
            "date_column": entity.date_column,
            "cutoff": cutoff,
        }
        StateLog(spark, f"{landing_path}/_load").append(load_state)
    if not write_once(
        source.select(entity, TimeWindow.up_to(cutoff)),
        f"{landing_path}/{entity.table}",
        compression="gzip",
    ):
        log.info("%s was already loaded up to %s", entity.table, cutoff)
    return read_landing(spark, landing_path).withColumn("cutoff", F.lit(cutoff))


def publish_landing(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    date_column: str,
    *,
    table_name: str | None = None,
    columns: Sequence[str] | None = None,
    batch_id: str | None = None,
) -> DayTable:
    """Partition landed rows by business date with ``publish_by_day``, and register the table if a name is given.

    Rows with a null date have no partition and remain in the landing zone.
    """
    validate_identifiers(date_column)
    landing_df = read_landing(spark, landing_path)
    require_columns(landing_df, date_column)
    selected_df = landing_df.select(*(columns or landing_df.columns))
    table = publish_by_day(selected_df, date_column, target_path, batch_id)
    if table_name:
        register(table, table_name)
    return table


def verify_first_load(
    source: Source, archive: Archive, entity: Entity, cutoff: datetime | str
) -> DataFrame:
    """Return one row comparing counts and checksums up to the cutoff; see ``compare_counts``. Read-only."""
    window = TimeWindow.up_to(cutoff)
    source_df = source.select(entity, window)
    archive_df = entity.select(
        archive.read(entity.table, window.days, like=source_df.schema), window
    )
    comparison_df = compare_counts(source_df, archive_df, entity)
    (counts,) = comparison_df.collect()
    if counts.duplicate_archive_rows:
        log.warning(
            "The archive of %s holds %d repeated rows",
            entity.table,
            counts.duplicate_archive_rows,
        )
    return create_small_df(
        source.spark, [counts.asDict()], comparison_df.schema
    ).select(F.lit(window.end).alias("cutoff"), "*")
