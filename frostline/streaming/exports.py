"""Streaming archival of key-value export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from frostline.functions.time import with_day_columns
from frostline.operators.items import (
    get_accepted_records,
    validate_lines,
    get_rejected_lines,
)
from frostline.plans.entity import ItemSchema
from frostline.session import run_concurrently, durable, create_empty_df
from frostline.sources.day_table import DayTable
from frostline.sources.storage import write_once
from frostline.streaming.files import catch_up


def stream_exports(
    lines: DataFrame, schema: ItemSchema, target: str, root: str
) -> DataFrame:
    """Append each distinct version of an item to the day table in ``target`` exactly once, and return that table.

    A version always maps to the same day partition, so a batch is deduplicated only against the partitions it touches.
    This also makes replays idempotent. The checkpoint and quarantined lines (no keyed record) are stored in ``root``.
    """

    def get_distinct_versions(validated_df: DataFrame) -> DataFrame:
        images = get_accepted_records(validated_df).filter("NOT is_delete")
        return with_day_columns(
            images.select(*schema.columns).distinct(), *schema.dates
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = durable(validate_lines(batch_df, schema, strict=False))
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    DayTable(batch_df.sparkSession, target).append_missing,
                    get_distinct_versions(validated_df),
                    schema.columns,
                ),
                partial(
                    write_once,
                    get_rejected_lines(validated_df),
                    f"{root}/quarantine/batch={batch_id}",
                    ["reason"],
                ),
            ],
        )

    catch_up(lines, f"{root}/_checkpoint", append_batch)
    table = DayTable(lines.sparkSession, target)
    if table.schema is None:
        return get_distinct_versions(
            validate_lines(
                create_empty_df(table.spark, lines.schema), schema, strict=False
            )
        )
    return table.read()
