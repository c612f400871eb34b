from __future__ import annotations

import pytest

from frostline.errors import ArchiveError
from frostline.plans.batches import get_held_batches
from frostline.sources.control_log import ControlLog, build_status_entries
from tests.builders import parse_utc
from tests.support import rows

ENTRY = {
    "archive_batch_id": "b1",
    "feed": "orders",
    "high_watermark": parse_utc("2024-05-01"),
}


def test_only_published_entries_advance_watermark(spark, work):
    control_log = ControlLog(spark, work)
    assert control_log.watermark("orders") is None
    later_entry = {
        **ENTRY,
        "archive_batch_id": "b2",
        "high_watermark": parse_utc("2024-05-02"),
    }
    control_log.record(
        build_status_entries(ENTRY, ["PUBLISHED"])
        + build_status_entries(later_entry, ["PLANNED", "FAILED"])
    )
    assert (control_log.watermark("orders"), control_log.watermark("other")) == (
        parse_utc("2024-05-01"),
        None,
    )


def test_preserves_entry_order_across_writers(spark, work):
    first_writer = ControlLog(spark, work)
    second_writer = ControlLog(spark, work)
    statuses = ["PLANNED", "INGESTING", "FAILED"]
    for writer, status in zip([first_writer, second_writer, first_writer], statuses):
        writer.record(build_status_entries(ENTRY, [status]))
    assert [
        status for _, status in rows(first_writer.read(), "log_id", "status")
    ] == statuses


def test_legal_hold_can_be_set_and_released_only_for_logged_batches(spark, work):
    control_log = ControlLog(spark, work)
    control_log.record(build_status_entries(ENTRY, ["PUBLISHED"]))
    for legal_hold in (True, False):
        control_log.set_legal_hold("b1", legal_hold)
        assert get_held_batches(control_log.read()).count() == legal_hold
    with pytest.raises(ArchiveError, match="not in the control log"):
        control_log.set_legal_hold("b2", True)
