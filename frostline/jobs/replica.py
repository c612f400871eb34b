"""Maintain a replica of a relational table from CDC records, with a full reload to recover from lost changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.errors import VerificationFailed
from frostline.functions.rows import first_matching_label
from frostline.operators.changes import SEQUENCE_COLUMN, is_delete, is_purge
from frostline.operators.versions import pack_columns
from frostline.sources.keyed_table import KeyedTable
from frostline.sources.versioned import VersionedTables

SNAPSHOT_POSITION = "snapshot_seq"


@dataclass(frozen=True)
class Replica:
    """A table of the latest change per key, with a ``row_state`` of live, deleted or purged.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted row.
    """

    store: VersionedTables
    key: str
    columns: Sequence[str]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.store, "replica", [self.key], [SEQUENCE_COLUMN])

    def rows_of(self, changes: DataFrame) -> DataFrame:
        row_state = first_matching_label(
            {"purged": is_purge(), "deleted": is_delete()}, "live"
        )
        return changes.select(
            *self.columns, SEQUENCE_COLUMN, row_state.alias("row_state")
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, skipping those already included in the latest snapshot."""
        position = self.store.progress.get(SNAPSHOT_POSITION)
        self.table.merge(
            self.rows_of(
                changes
                if position is None
                else changes.filter(F.col(SEQUENCE_COLUMN) > position)
            )
        )

    def reload(
        self, snapshot: DataFrame, position: int | None, totals: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the replica with a source snapshot that includes all changes up to the log ``position``.

        The snapshot is staged, then the new replica is read back and must match it on row count, a checksum of all
        columns and the sums of the ``totals`` columns. The replica, position and audit are committed together. Returns
        the audit: each key that was or is live, with a ``repair`` of insert, delete, update or none.
        """
        store = self.store
        key = self.key
        position_col = F.lit(position).cast("bigint")
        staged_snapshot = store.replace("snapshot", snapshot.select(*self.columns))
        staged_df = store.read(staged_snapshot)
        replica_df = staged_df.withColumns(
            {SEQUENCE_COLUMN: position_col, "row_state": F.lit("live")}
        )
        staged_replica = self.table.prepare_reload(replica_df)
        metrics = (
            F.count("*"),
            F.bit_xor(F.xxhash64(*self.columns)),
            *map(F.sum, totals),
        )
        expected, actual = (
            df.agg(*metrics).first() for df in (staged_df, store.read(staged_replica))
        )
        if actual != expected:
            raise VerificationFailed(
                f"The reloaded replica has {actual}, but the snapshot {expected}"
            )

        previous_df = store.read_or_empty(self.table.name, replica_df.schema).filter(
            "row_state = 'live'"
        )
        joined_df = pack_columns(previous_df, key, self.columns, "old").join(
            pack_columns(staged_df, key, self.columns, "new"), key, "full"
        )
        repair_conditions = {
            "insert": F.isnull("old"),
            "delete": F.isnull("new"),
            "update": F.expr("old != new"),
        }
        repairs_df = joined_df.select(
            key,
            first_matching_label(repair_conditions, "none").alias("repair"),
            position_col.alias(SNAPSHOT_POSITION),
        )
        reload_number = store.progress.get("reloads", 0) + 1
        staged_audit = store.add(f"repairs_{reload_number}", repairs_df)
        store.commit(
            staged_snapshot,
            staged_replica,
            staged_audit,
            progress={SNAPSHOT_POSITION: position, "reloads": reload_number},
        )
        return store.read(staged_audit)
