"""Purge a key-value table by setting a time to live (TTL) on its items, so the store deletes them on expiry."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label
from frostline.functions.time import add_utc_days
from frostline.operators.items import version_order_columns
from frostline.operators.skew import lookup
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.batches import VISIBLE_STATUSES, get_batch_states
from frostline.plans.entity import ItemSchema
from frostline.plans.windows import retention_cutoff
from frostline.sources.versioned import VersionedTables

EXPIRY = "expires_at"


@dataclass(frozen=True)
class ExpiryRule:
    """Retain a feed's ``finished`` items for ``retention_days`` after ``date_column`` and through the grace period."""

    feed: str
    finished: Column
    date_column: str
    retention_days: int
    grace_days: int

    def decide(
        self, items: DataFrame, log_rows: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Add a ``decision`` column, and an expiry time where the decision is 'set'.

        The decision is the first that applies of held, unfinished, unpublished, in_grace and set. An item is joined to
        the feed's batches whose high watermark equals ``export_to``, the end of the export of its latest image.
        """
        is_visible = F.col("status").isin(*VISIBLE_STATUSES)
        grace_cutoff = retention_cutoff(run_time, self.grace_days)
        watermarks_df = log_rows.groupBy(BATCH_ID_COLUMN).agg(
            F.max_by("high_watermark", "log_id").alias("export_to")
        )
        exports_df = (
            get_batch_states(log_rows)
            .filter(F.col("feed") == self.feed)
            .join(watermarks_df, BATCH_ID_COLUMN)
            .groupBy("export_to")
            .agg(
                F.bool_or("held").alias("_held"),
                F.bool_or(is_visible).alias("_visible"),
                F.bool_or(is_visible & (F.col("published_at") <= grace_cutoff)).alias(
                    "_due"
                ),
            )
        )
        decision_conditions = {
            "held": F.col("_held"),
            "unfinished": ~F.coalesce(self.finished, F.lit(False))
            | F.isnull(self.date_column),
            "unpublished": F.expr("_visible IS NOT TRUE"),
            "in_grace": F.expr("_due IS NOT TRUE"),
        }
        expiry = F.greatest(
            add_utc_days(self.date_column, F.lit(self.retention_days)), F.lit(run_time)
        )
        decisions_df = lookup(items, exports_df, ["export_to"]).withColumn(
            "decision", first_matching_label(decision_conditions, "set")
        )
        return decisions_df.withColumn(
            EXPIRY, F.when(F.col("decision") == "set", expiry)
        ).drop("_held", "_visible", "_due")


def schedule_expiry(
    store: VersionedTables,
    table: str,
    schema: ItemSchema,
    decisions_df: DataFrame,
    run_id: str,
) -> DataFrame:
    """Apply the expiry times from ``ExpiryRule.decide`` to a stored table and clear the expiry of all other items.

    The manifest is committed first. An expiry is set only if the item's version still matches the manifest; no item is
    deleted and nothing else changes. Counts per decision are committed with the table under ``run_id``, which makes
    reruns idempotent. Returns each key's ``export_id``, ``decision`` and stored expiry.
    """
    key_columns = list(schema.key)
    version = F.struct(*version_order_columns(schema)).alias("_version")
    manifest_table = f"{run_id}_manifest"
    if manifest_table not in store:
        store.commit(
            store.add(
                manifest_table,
                decisions_df.select(
                    *key_columns,
                    *version_order_columns(schema),
                    "export_id",
                    "decision",
                    EXPIRY,
                ),
            )
        )
    manifest_df = store.read(manifest_table)
    if run_id not in store.progress:
        expiries_df = manifest_df.filter("decision = 'set'").select(
            *key_columns, version, EXPIRY
        )
        updated_df = (
            store.read(table)
            .drop(EXPIRY)
            .select("*", version)
            .join(expiries_df, [*key_columns, "_version"], "left")
        )
        counts = dict(manifest_df.groupBy("decision").count().collect())
        store.commit(store.replace(table, updated_df), progress={run_id: counts})
    return manifest_df.select(*key_columns, "export_id", "decision").join(
        store.read(table).select(*key_columns, EXPIRY), key_columns, "left"
    )
