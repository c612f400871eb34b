"""Commands shared by all feed types: predefined reports, maintenance and control log operations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from frostline.cli.config import Run
from frostline.jobs import compaction
from frostline.operators import files, views
from frostline.plans import batches
from frostline.plans.windows import DayRange
from frostline.sources.inventory import list_superseded_day_files, build_inventory


def _read_day_range(run: Run, first_day: date, last_day: date | None) -> DataFrame:
    return run.curated.read(
        DayRange(first_day, last_day or first_day),
        scan_limit=run.config.scan_limit_mib * files.MIB,
    )


def summary(
    run: Run,
    *,
    day: date,
    through: date | None = None,
    by: str = "status",
    of: str = "amount",
) -> DataFrame:
    """Aggregate counts and totals for the archived rows in a date range, subject to the scan limit."""
    return views.summarize_by_status(_read_day_range(run, day, through), by, of)


def preview(run: Run, *, day: date) -> DataFrame:
    """Show the first 20 archived rows of a day in key order, subject to the scan limit."""
    key_columns, _ = run.key_and_dates
    return views.preview(_read_day_range(run, day, None), key_columns)


def compact(run: Run) -> DataFrame:
    """Compact day partitions that contain multiple small files."""
    return compaction.compact(run.curated)


def inventory(run: Run) -> DataFrame:
    """Scan every curated file and list its size, row count and time range."""
    _, date_columns = run.key_and_dates
    return build_inventory(run.curated, run.table_name, *date_columns)


def replaced(run: Run) -> DataFrame:
    """List curated files superseded by retries, compaction or expiry, which can now be deleted."""
    return list_superseded_day_files(run.curated)


def hold(run: Run, *, batch: str, lift: bool = False) -> str:
    """Place or lift a legal hold on a batch."""
    run.control.set_legal_hold(batch, not lift)
    return "lifted" if lift else "held"


def alarms(run: Run) -> DataFrame:
    """List count mismatches, unsafe purges and stale feeds in the root's control log."""
    return batches.detect_alarms(run.control.read(), run.time)


COMMANDS = (summary, preview, compact, inventory, replaced, hold, alarms)
