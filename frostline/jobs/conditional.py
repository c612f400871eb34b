"""Purge and restore for key-value and document stores, where every write is conditional on the stored version."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label
from frostline.jobs.manifests import PurgeBatchConfig
from frostline.operators.ordering import with_batch_numbers
from frostline.session import durable
from frostline.sources.versioned import VersionedTables

PURGE_OUTCOMES = ("deleted", "already_gone", "conflict")


@dataclass(frozen=True)
class Collection:
    """A table in ``store`` that is unique on ``keys``. Any update to a row changes its ``version`` column."""

    store: VersionedTables
    table: str
    keys: Sequence[str]
    version: str

    def _compare(
        self, df: DataFrame, missing_outcome: str, match_outcome: str
    ) -> DataFrame:
        """Add ``live_version`` and ``outcome``: one of the given outcomes, else conflict. Null versions never match."""
        live_df = self.store.read(self.table).selectExpr(
            *self.keys, f"{self.version} AS live_version", "true AS _found"
        )
        conditions = {
            missing_outcome: F.isnull("_found"),
            match_outcome: F.expr(f"live_version = {self.version}"),
        }
        joined_df = df.join(live_df, list(self.keys), "left")
        return joined_df.withColumn(
            "outcome", first_matching_label(conditions, "conflict")
        ).drop("_found")

    def purge(
        self,
        archived: DataFrame,
        purge_id: str,
        *,
        order: Sequence[str] | None = None,
        pace: PurgeBatchConfig = PurgeBatchConfig(),
    ) -> DataFrame:
        """Delete the ``archived`` keys whose version still matches the stored version, in batches sorted by ``order``.

        The manifest is committed before anything is deleted. Each batch then commits its deletes and the running
        totals atomically, so a restart with the same ``purge_id`` re-evaluates only the unfinished batches.
        Returns the manifest with ``live_version`` and ``outcome``: deleted, already_gone or conflict.
        """
        store = self.store
        manifest_table = f"{purge_id}_manifest"
        totals = dict(store.progress.get(purge_id, {}))
        is_done = F.col("batch_start") <= totals.get("done_through", -1)
        if manifest_table in store:
            previous_df = store.read(manifest_table)
            pending_df = previous_df.filter(~is_done).drop("live_version", "outcome")
            manifest_df = previous_df.filter(is_done).unionByName(
                self._compare(pending_df, "already_gone", "deleted")
            )
        else:
            batched_df = with_batch_numbers(
                archived, order or self.keys, pace.batch_size
            )
            manifest_df = self._compare(batched_df, "already_gone", "deleted")
        store.commit(store.replace(manifest_table, manifest_df))
        pending_df = store.read(manifest_table).filter(~is_done)

        def iter_batches() -> Iterator[tuple[int, dict]]:
            count_exprs = (
                F.expr(f"count_if(outcome = '{name}') AS {name}")
                for name in PURGE_OUTCOMES
            )
            for batch in (
                pending_df.groupBy("batch_start")
                .agg(*count_exprs)
                .orderBy("batch_start")
                .toLocalIterator()
            ):
                totals.update(
                    {name: totals.get(name, 0) + batch[name] for name in PURGE_OUTCOMES}
                )
                yield batch.batch_start, {
                    purge_id: {**totals, "done_through": batch.batch_start}
                }

        delete_keys_df = pending_df.filter("outcome = 'deleted'").select(
            *self.keys, "batch_start"
        )
        store.delete_in_batches(delete_keys_df, {self.table: self.keys}, iter_batches())
        return store.read(manifest_table)

    def restore(self, archived: DataFrame, restore_id: str) -> DataFrame:
        """Insert the ``archived`` rows whose key is missing, without overwriting existing rows.

        The inserts are committed atomically with a record of every outcome, which is returned: the keys and version
        with ``live_version`` and ``outcome`` (insert, skip or conflict). Idempotent for a given ``restore_id``.
        """
        store = self.store
        outcome_table = f"{restore_id}_outcomes"
        if outcome_table not in store:
            classified_df = durable(self._compare(archived, "insert", "skip"))
            outcomes_df = classified_df.select(
                *self.keys, self.version, "live_version", "outcome"
            )
            store.commit(
                store.add(self.table, classified_df.filter("outcome = 'insert'")),
                store.add(outcome_table, outcomes_df),
            )
        return store.read(outcome_table)
