"""Parent-child joins and reconciliation for child tables that may be heavily skewed on the foreign key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import move_columns_first, union_by_name
from frostline.operators.skew import join_skewed
from frostline.plans.entity import Child, Entity


def child_count_column(child: Child) -> str:
    return f"{child.table}_rows"


def total_child_count(entity: Entity) -> Column:
    """Sum the count columns added by ``with_child_counts``."""
    return sum(
        (F.col(child_count_column(child)) for child in entity.children),
        F.lit(0).cast("bigint"),
    )


def with_child_counts(
    parents: DataFrame, entity: Entity, children: Mapping[Child, DataFrame]
) -> DataFrame:
    """Add each parent's row count for every child table. Child rows are aggregated before the join."""
    for child, child_rows in children.items():
        count_column = child_count_column(child)
        counts = child_rows.groupBy(F.col(child.foreign_key).alias(entity.key)).agg(
            F.count("*").alias(count_column)
        )
        parents = parents.join(counts, entity.key, "left").fillna(0, [count_column])
    return parents


def with_parent_date(
    child_rows: DataFrame, child: Child, parents: DataFrame, entity: Entity
) -> DataFrame:
    """Inner join child rows to ``parents``, adding the parent's business date as ``parent_date`` and any salt column."""
    parent_dates = parents.select(
        F.col(entity.key).alias(child.foreign_key),
        F.col(entity.date_column).alias("parent_date"),
    )
    return move_columns_first(
        join_skewed(child_rows, parent_dates, [child.foreign_key], keep_salt=True),
        child_rows.columns,
    )


def union_source_and_archive(
    source: DataFrame, archive: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    """Union the given columns of the source and archive, flagging each row's origin with ``in_source``.

    Aggregating the union compares both sides in one shuffle and combines duplicates map-side, which a join cannot do.
    """
    return source.select(*columns, F.lit(True).alias("in_source")).unionByName(
        archive.select(*columns, F.lit(False).alias("in_source"))
    )


def count_copies_by_side(
    source: DataFrame, archive: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count ``source_copies`` and ``archive_copies`` for each distinct combination of ``columns``."""
    return (
        union_source_and_archive(source, archive, columns)
        .groupBy(*columns)
        .agg(
            F.count_if("in_source").alias("source_copies"),
            F.count_if(~F.col("in_source")).alias("archive_copies"),
        )
    )


def reconcile_child_rows(
    source: DataFrame,
    archive: DataFrame,
    child: Child,
    columns: Sequence[str],
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Count distinct ``source_lines``, ``archive_lines`` and ``missing_lines`` (source only) per parent key.

    Rows are compared on ``columns``, so duplicate or extra archived rows cannot mask missing ones.

    If given, ``parent_keys`` must use the foreign key's column name. Each of its keys also gets an output row,
    flagged by ``has_parent``. A null key never counts as a parent.
    """
    row_counts = count_copies_by_side(source, archive, columns)
    in_source = F.col("source_copies") > 0
    in_archive = F.col("archive_copies") > 0
    aggregations = [
        F.count_if(in_source).alias("source_lines"),
        F.count_if(in_archive).alias("archive_lines"),
        F.count_if(~in_archive).alias("missing_lines"),
    ]
    if parent_keys is not None:
        row_counts = union_by_name(
            [
                row_counts,
                parent_keys.withColumn("_is_parent", F.isnotnull(child.foreign_key)),
            ]
        )
        aggregations.append((F.count_if("_is_parent") > 0).alias("has_parent"))
    return row_counts.groupBy(child.foreign_key).agg(*aggregations)
