"""Restore archived rows to a relational source after an incorrect purge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label
from frostline.operators.children import total_child_count, with_child_counts
from frostline.operators.skew import join_skewed
from frostline.operators.versions import (
    BATCH_ID_COLUMN,
    get_latest_archived_records,
    pack_columns,
)
from frostline.plans.entity import Child, Entity
from frostline.session import run_concurrently
from frostline.sources.relational import Source
from frostline.sources.storage import Folder, stored_once, write_once


@dataclass(frozen=True)
class ForeignKeyRule:
    """A foreign key to ``table``, named ``column`` on both sides. Rows that violate it are assigned ``action``."""

    table: str
    column: str
    action: str = "no_owner"


def _compare(archived_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return the latest archived record per key, with the action skip or conflict if the key exists in the source."""
    joined_df = get_latest_archived_records(archived_df, key, *source_df.columns).join(
        pack_columns(source_df, key, source_df.columns, "live"), key, "left"
    )
    action_conditions = {
        "skip": F.col("live") == F.struct(*source_df.columns),
        "conflict": F.isnotnull("live"),
    }
    return joined_df.select(
        *source_df.columns,
        BATCH_ID_COLUMN,
        first_matching_label(action_conditions).alias("action"),
    )


def _check_foreign_keys(
    missing_df: DataFrame, source: Source, owners: Sequence[ForeignKeyRule]
) -> DataFrame:
    for rule in owners:
        referenced_keys = source.table(rule.table).selectExpr(
            rule.column, "true AS _known"
        )
        orphan_action = F.when(
            F.isnull("_known") & F.isnotnull(rule.column), rule.action
        )
        joined_df = join_skewed(missing_df, referenced_keys, [rule.column], "left")
        missing_df = joined_df.withColumn(
            "action", F.coalesce("action", orphan_action)
        ).drop("_known")
    return missing_df.fillna("insert", ["action"])


def _find_missing_children(
    archived_df: DataFrame, source_df: DataFrame, child: Child, parent_keys: DataFrame
) -> DataFrame:
    missing_df = (
        get_latest_archived_records(archived_df, child.key, *source_df.columns)
        .join(source_df, child.key, "left_anti")
        .select(*source_df.columns)
    )
    foreign_keys = parent_keys.toDF(child.foreign_key)
    return join_skewed(
        missing_df,
        foreign_keys,
        [child.foreign_key],
        "left_semi",
        key_sample=archived_df,
    ).select(*source_df.columns)


def _write_audit(
    result_df: DataFrame, compared_df: DataFrame, entity: Entity, folder: str
) -> None:
    recovery_folder = Folder(result_df.sparkSession, folder)
    if not recovery_folder.exists("audit.json"):
        totals = result_df.groupBy("action").agg(
            F.count("*").alias("rows"), F.sum("restored_lines").alias("lines")
        )
        write_conflicts = partial(
            write_once, compared_df.filter("action = 'conflict'"), f"{folder}/conflicts"
        )
        _, counts = run_concurrently(
            result_df.sparkSession, [write_conflicts, totals.collect]
        )
        recovery_folder.create_json(
            "audit.json",
            {"table": entity.table, "actions": [row.asDict() for row in counts]},
        )


def restore(
    source: Source,
    archived: Mapping[str, DataFrame],
    entity: Entity,
    folder: str,
    owners: Sequence[ForeignKeyRule] = (),
) -> DataFrame:
    """Insert archived rows missing from the source, with their children. Existing rows are never modified.

    ``archived`` maps table names to candidate rows. Each key's action is skip (present and equal), conflict (present
    and different), the action of the first foreign key rule in ``owners`` that it violates, or insert.

    All data is first staged in the recovery directory ``folder``, which retains the conflicts and an audit record.
    Returns each key with its batch, ``action`` and ``restored_lines``.
    """
    if None in entity.keys.values():
        raise ValueError("Child tables need a key of their own to be restored")
    source_df = source.table(entity.table)
    compared_df = stored_once(
        _compare(archived[entity.table], source_df, entity.key), f"{folder}/compared"
    )
    missing_df = stored_once(
        _check_foreign_keys(compared_df.filter("action IS NULL"), source, owners),
        f"{folder}/absent",
    )
    parent_df = missing_df.filter("action = 'insert'").select(*source_df.columns)
    children = {}
    for child in entity.children:
        child_df = _find_missing_children(
            archived[child.table],
            source.table(child.table),
            child,
            parent_df.select(entity.key),
        )
        children[child] = stored_once(child_df, f"{folder}/{child.table}")
    source.insert(
        entity,
        {
            entity.table: parent_df,
            **{child.table: df for child, df in children.items()},
        },
    )

    result_df = (
        with_child_counts(missing_df, entity, children)
        .withColumn("restored_lines", total_child_count(entity))
        .unionByName(compared_df.filter("action IS NOT NULL"), allowMissingColumns=True)
        .select(entity.key, BATCH_ID_COLUMN, "action", "restored_lines")
        .fillna(0, ["restored_lines"])
    )
    _write_audit(result_df, compared_df, entity, folder)
    return result_df
