"""Commands for key-value and document feeds, which operate on data exported from the store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from frostline.cli.config import Run
from frostline.errors import ArchiveError, VerificationFailed
from frostline.jobs.documents import archive_documents
from frostline.jobs.exports import ItemArchive, merge_exports
from frostline.operators.documents import RECORD_SCHEMA
from frostline.plans.watermarks import plan_exports
from frostline.sources.archive import read_landing
from frostline.sources.catalog import register
from frostline.sources.exports import LINE_SCHEMA, Export, ExportFormat
from frostline.sources.versioned import VersionedTables
from frostline.streaming.documents import stream_document_queue
from frostline.streaming.exports import stream_exports
from frostline.streaming.files import read_file_stream


def _build_item_archive(run: Run) -> ItemArchive:
    return ItemArchive(
        run.curated, run.config.declaration, run.folder("quarantine"), run.catalog_name
    )


def plan(run: Run) -> DataFrame:
    """Show which export to request next: full, incremental or none."""
    return plan_exports(run.policy("incremental-export"), run.control.read(), run.time)


def archive_export(
    run: Run,
    *,
    export_id: str,
    folder: str,
    end: datetime,
    start: datetime | None = None,
    file_format: ExportFormat = ExportFormat.JSON,
) -> DataFrame:
    """Append one export to the archive and commit its end time as the watermark. Omit --start for a full export."""
    report_df = _build_item_archive(run).run(
        [Export(export_id, start, end, folder, file_format)],
        run.control,
        run.config.name,
    )
    outcome = report_df.first().outcome
    if outcome == "gap":
        raise ArchiveError(f"Export {export_id} does not reach back to the watermark")
    if outcome == "refused":
        raise VerificationFailed(
            f"Export {export_id} failed validation; deliver it again under the same id"
        )
    return report_df


def verify_export(
    run: Run,
    *,
    export_id: str,
    folder: str,
    end: datetime,
    file_format: ExportFormat = ExportFormat.JSON,
) -> str:
    """Verify row by row that the archived items exactly match an export."""
    mismatch_count = (
        _build_item_archive(run)
        .verify(Export(export_id, None, end, folder, file_format))
        .count()
    )
    if mismatch_count:
        raise VerificationFailed(
            f"Export {export_id} and the archive differ in {mismatch_count} rows"
        )
    return "passed"


def merge_export(
    run: Run,
    *,
    export_id: str,
    folder: str,
    end: datetime,
    file_format: ExportFormat = ExportFormat.JSON,
) -> str:
    """Merge one export's upserts and deletes into the store's current-state table."""
    lines_df = Export(export_id, None, end, folder, file_format).read(run.spark)
    live_items_df = merge_exports(
        lines_df,
        run.config.declaration,
        VersionedTables(run.spark, run.folder("replica")),
        "items",
    )
    return f"{live_items_df.count()} live items"


def follow(run: Run, *, folder: str) -> str:
    """Stream JSON lines from a folder and append each new item version to a separate table exactly once."""
    lines_df = read_file_stream(run.spark, folder, LINE_SCHEMA, "json")
    target_path = f"{run.curated.path}_versions"
    stream_exports(
        lines_df, run.config.declaration, target_path, f"{run.folder('work')}/stream"
    )
    return target_path


def archive(run: Run, *, folder: str) -> str:
    """Archive cold, completed documents from the Parquet records in a folder."""
    batch_dir = f"{run.folder('work')}/batch-{run.cutoff:%Y%m%d}"
    archive_documents(
        read_landing(run.spark, folder),
        run.config.declaration,
        run.cutoff,
        run.curated,
        batch_dir,
    )
    if run.catalog_name:
        register(run.curated, run.catalog_name)
    return f"{batch_dir}/manifest.json"


def queue(run: Run, *, folder: str) -> DataFrame:
    """Update the queue of completed documents from the records in a folder, and show those that are due."""
    records_df = read_file_stream(run.spark, folder, RECORD_SCHEMA)
    config = run.config
    queue_df = stream_document_queue(
        records_df,
        config.declaration,
        config.hot_retention_days,
        run.time.date(),
        run.folder("queue"),
    )
    return queue_df.filter("is_due")


ITEM_COMMANDS = (plan, archive_export, verify_export, merge_export, follow)
DOCUMENT_COMMANDS = (archive, queue)
