"""Deduplication and comparison of record versions by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ID_COLUMN = "archive_batch_id"


def _struct_sql(columns: Sequence[str]) -> str:
    return "struct({})".format(", ".join(f"`{name}`" for name in columns))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregation instead of a window function so that hot keys are partially aggregated before the shuffle.
    Select only the required columns first, since every input column is shuffled.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.expr(
            f"max_by({_struct_sql(value_columns)}, {_struct_sql(order_by)}) AS _newest"
        )
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_newest.`{name}`" for name in df.columns)
    )


def get_latest_archived_records(
    archive_df: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Return the record with the highest archive batch id for each key.

    If ``columns`` are given, select only those columns, the key and the batch id.
    """
    projected_df = (
        archive_df.select(*dict.fromkeys([key, *columns, BATCH_ID_COLUMN]))
        if columns
        else archive_df
    )
    return get_latest_records(projected_df, [key], [BATCH_ID_COLUMN])


def pack_columns(
    df: DataFrame, key: str, columns: Sequence[str], struct_name: str
) -> DataFrame:
    """Select the key and a struct of ``columns``, for comparing whole rows after a join.

    Struct comparison is null-safe for each field, and the struct itself is null only when an outer join finds no
    match.
    """
    return df.select(key, F.struct(*columns).alias(struct_name))
