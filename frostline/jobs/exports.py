"""Jobs for key-value exports: append-only archiving, in-order processing, and merging into a current-state table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from frostline.errors import VerificationFailed
from frostline.functions.rows import safe_partition_value
from frostline.functions.time import DAY_COLUMNS, with_day_columns
from frostline.jobs.gate import stage_validated
from frostline.jobs.quarantine import set_aside
from frostline.operators import items
from frostline.operators.gate import BatchValidator
from frostline.operators.reconciliation import reconcile_landing
from frostline.operators.versions import BATCH_ID_COLUMN
from frostline.plans.batches import STATUSES_THROUGH_PUBLISHED
from frostline.plans.entity import ItemSchema
from frostline.session import (
    run_concurrently,
    durable,
    new_workspace_path,
    create_small_df,
)
from frostline.sources.catalog import register
from frostline.sources.control_log import ControlLog, build_status_entries
from frostline.sources.day_table import DayTable
from frostline.sources.deliveries import validate_deliveries
from frostline.sources.exports import Export
from frostline.sources.keyed_table import KeyedTable
from frostline.sources.storage import Folder, stored_once
from frostline.sources.versioned import VersionedTables

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "export_id string, outcome string, appended_rows bigint, watermark timestamp"
)


def _classify_export(export: Export, watermark: datetime | None) -> str:
    if watermark is not None and export.end <= watermark:
        return "stale"
    if export.start is not None and (watermark is None or watermark < export.start):
        return "gap"
    return "committed"


@dataclass(frozen=True)
class ItemArchive:
    """The append-only history of a key-value table: one image per export and item, partitioned by business date.

    Deletes never remove archived rows. Lines without a keyed record are written to the ``quarantine`` directory. If
    ``catalog_name`` is set, the table is registered after each export.
    """

    table: DayTable
    schema: ItemSchema
    quarantine: str
    catalog_name: str | None = None

    def append_lines(self, lines_df: DataFrame, validate_as: str | None = None) -> int:
        """Archive the lines of one or more exports, and return the number of item images they contain.

        If ``validate_as`` (a batch id) is set, the rows are staged and must pass validation before any is appended. A
        marker file is created before each export's first write, so only retries incur the cost of deduplicating
        against existing rows.
        """
        exports_observation = Observation()
        count_observation = Observation()
        spark = self.table.spark
        path = self.table.path
        validated_df = items.validate_lines(lines_df, self.schema, strict=False)
        validated_df = durable(
            validated_df.observe(
                exports_observation,
                F.collect_set(safe_partition_value("export_id")).alias("exports"),
            )
        )
        archive_df = items.archive_rows(
            items.get_accepted_records(validated_df), self.schema
        )
        archive_df = durable(
            archive_df.observe(count_observation, F.count("*").alias("images"))
        )
        if validate_as is not None:
            amount_column = next(
                (a.name for a in self.schema.attributes if a.kind == "decimal"), None
            )
            validator = BatchValidator(
                self.schema.key, self.schema.dates[0], amount_column
            )
            staging_path = f"{path}/_staged/{uuid.uuid4().hex}"
            archive_df = stage_validated(
                archive_df, validator, validate_as, staging_path, f"{path}/_validation"
            )

        marker_folder = Folder(spark, f"{path}/_exports")
        new_exports = [
            name
            for name in exports_observation.get["exports"]
            if not marker_folder.exists(name)
        ]
        for name in new_exports:
            marker_folder.create_json(name, {})
        append = partial(self.table.append, archive_df)
        if len(new_exports) < len(exports_observation.get["exports"]):
            append = partial(
                self.table.append_missing, archive_df, ["export_id", *self.schema.key]
            )
        run_concurrently(
            spark, [append, partial(set_aside, validated_df, self.quarantine)]
        )
        return count_observation.get["images"]

    def append(self, export: Export) -> int:
        """Archive the files in one export directory; see ``append_lines``.

        Raises ``VerificationFailed`` and appends nothing if the files do not match the export's manifest (when
        present) or if their rows fail validation.
        """
        spark = self.table.spark
        if export.has_manifest(spark):
            findings_df = validate_deliveries(spark, {export.export_id: export.folder})
            findings_df = stored_once(
                findings_df, f"{self.table.path}/_deliveries/{uuid.uuid4().hex}"
            )
            if failure := findings_df.filter("finding != 'ok'").first():
                raise VerificationFailed(
                    f"Export {export.export_id} is not as declared: {failure.file} {failure.finding}"
                )
        appended_count = self.append_lines(
            export.read(spark), validate_as=export.export_id
        )
        if self.catalog_name:
            register(self.table, self.catalog_name)
        return appended_count

    def verify(self, export: Export) -> DataFrame:
        """Decode an export again and return the rows whose occurrence counts differ between it and the archive."""
        expected_df = items.archive_rows(
            items.decode_keyed_records(export.read(self.table.spark), self.schema),
            self.schema,
        )
        actual_df = self.table.read().filter(F.col("export_id") == export.export_id)
        return reconcile_landing(expected_df, actual_df, expected_df.columns)

    def _commit(
        self, export: Export, control: ControlLog, feed: str
    ) -> tuple[str, int]:
        entry = {
            BATCH_ID_COLUMN: f"{feed}-{export.export_id}",
            "feed": feed,
            "export_id": export.export_id,
            "low_watermark": export.start,
            "high_watermark": export.end,
            "curated_path": self.table.path,
        }
        try:
            appended_count = self.append(export)
        except VerificationFailed as error:
            log.error("%s", error)
            control.record(
                build_status_entries(
                    entry, [*STATUSES_THROUGH_PUBLISHED[:-1], "VALIDATION_FAILED"]
                )
            )
            return "refused", 0
        control.record(
            build_status_entries(
                {**entry, "archive_record_count": appended_count},
                STATUSES_THROUGH_PUBLISHED,
            )
        )
        return "committed", appended_count

    def run(
        self, exports: Iterable[Export], control: ControlLog, feed: str
    ) -> DataFrame:
        """Archive exports in end-time order, committing the feed's watermark after each, and return every outcome.

        An export is 'stale' if it ends at or before the watermark, a 'gap' if it starts after it or comes before any
        full export, and 'refused' if it fails validation; none of these modifies the archive. Exports may overlap.
        """
        watermark, report = control.watermark(feed), []
        for export in sorted(
            exports, key=lambda export: (export.end, export.export_id)
        ):
            outcome = _classify_export(export, watermark)
            appended_count = 0
            if outcome == "gap":
                log.error(
                    "Gap in %s: %s starts at %s, after %s",
                    feed,
                    export.export_id,
                    export.start,
                    watermark,
                )
            if outcome == "committed":
                outcome, appended_count = self._commit(export, control, feed)
            if outcome == "committed":
                watermark = export.end
            report.append(
                {
                    "export_id": export.export_id,
                    "outcome": outcome,
                    "appended_rows": appended_count,
                    "watermark": watermark,
                }
            )
        return create_small_df(self.table.spark, report, RUN_SCHEMA)


def merge_exports(
    lines_df: DataFrame, schema: ItemSchema, store: VersionedTables, table: str
) -> DataFrame:
    """Merge exports sequentially into a day-partitioned current-state table, and return the non-deleted items.

    A deleted item leaves only a tombstone, which prevents a late-arriving older export from reinserting it.
    Tombstones have no business date and share one partition. Each merge is a single commit that also records its
    export id, so a restart skips merged exports. Each item is stored only in its own day partition.
    """
    dated_df = with_day_columns(
        items.decode_keyed_records(lines_df, schema), *schema.dates
    )
    records_df = dated_df.withColumns(
        {column: F.expr(f"if(is_delete, NULL, {column})") for column in DAY_COLUMNS}
    )
    staged_df = records_df.withColumn("export", safe_partition_value("export_id"))
    staged_df = stored_once(
        staged_df, new_workspace_path(store.spark, "records"), ["export"]
    )
    state_table = KeyedTable(
        store, table, schema.key, items.version_order_columns(schema), DAY_COLUMNS
    )
    exports_df = staged_df.groupBy("export_id", "export").agg(
        F.max("export_to").alias("end")
    )
    for export_id, partition_value, _ in exports_df.orderBy(
        "end", "export_id"
    ).collect():
        merged_ids = store.progress.get(table, [])
        if export_id not in merged_ids:
            state_table.merge(
                staged_df.filter(F.col("export") == partition_value).drop("export"),
                {table: [*merged_ids, export_id]},
            )
    live_df = (state_table.read() if state_table.exists() else records_df).filter(
        "NOT is_delete"
    )
    return live_df.select(*schema.columns, "export_id", *DAY_COLUMNS)
