"""Each stream is stopped after a batch has taken effect but before Spark has recorded it, so the batch comes again."""

from __future__ import annotations

import os
import time
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from frostline.shop.dataset import (
    ORDER_COLUMNS,
    ORDER_DOCUMENT_SCHEMA,
    ORDER_ITEM_SCHEMA,
    TABLE_SCHEMAS,
)
from frostline.sources.versioned import VersionedTables
from frostline.streaming import changes, documents, exports
from frostline.streaming.files import catch_up, read_file_stream
from tests.builders import (
    parse_utc,
    make_change,
    make_document,
    make_export_lines,
    make_item,
    order,
    record,
    write_table,
)
from tests.support import rows, values


@pytest.fixture
def land(spark, tmp_path):
    """Add a file to a table's landing folder, dated 20 days before the last, and return the stream of that folder."""
    numbers = count()

    def write(table, *records):
        file = Path(tmp_path, table, "nested", f"{(number := next(numbers))}.parquet")
        write_table(file, table, list(records))
        os.utime(file, (time.time(), time.time() - number * 20 * 86_400))
        return read_file_stream(
            spark, str(tmp_path / table), TABLE_SCHEMAS[table], files_per_batch=1
        )

    return write


def crash_after_first_batch(module, follow, stream):
    def crashing(rows, checkpoint, apply):
        def apply_then_crash(batch, number):
            apply(batch, number)
            raise RuntimeError("crashed on purpose")

        catch_up(rows, checkpoint, apply_then_crash)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patch.setattr(module, "catch_up", crashing)
        follow(stream)


def test_a_late_change_cannot_revive_a_deleted_row(land, work):
    def follow(stream):
        return changes.stream_to_replica(stream, "order_id", ORDER_COLUMNS, work)

    first = land(
        "order_changes",
        make_change(5, "D", "a"),
        make_change(6, "D", "b", made_by="purge"),
        make_change(1, "D", "c"),
    )
    crash_after_first_batch(changes, follow, first)
    late = [
        make_change(n, "U", order(key, None), committed="2020-01-01")
        for n, key in enumerate("abc", 2)
    ]
    replica = follow(land("order_changes", *late))
    assert rows(replica, "order_id", "row_state") == [
        ("a", "deleted"),
        ("b", "purged"),
        ("c", "live"),
    ]


def test_a_change_counts_once_however_late_or_often_it_arrives(land, work):
    def follow(stream):
        return changes.stream_hourly_metrics(stream, work)

    prompt = make_change(1, "I", "a")
    slow = make_change(2, "U", "a", landed="2025-01-21T10:00")
    crash_after_first_batch(
        changes,
        follow,
        land("order_changes", prompt, make_change(3, "U", "a", "2025-02-01T00:59")),
    )
    land("order_changes")
    metrics = follow(land("order_changes", prompt, slow, slow))
    assert rows(
        metrics, "hour_start", "changes", "max_lag_seconds", "late_changes"
    ) == [
        (parse_utc("2025-01-01T10:00"), 2, 20 * 86_400, 1),
        (parse_utc("2025-02-01"), 1, 0, 0),
    ]


def test_each_version_of_an_item_is_archived_once(spark, land, work):
    def follow(stream):
        return exports.stream_exports(
            stream, ORDER_ITEM_SCHEMA, f"{work}/curated", work
        )

    def lines(*records):
        return land(
            "kv_export_lines", *make_export_lines("e", None, "2025-01-01", records)
        )

    unversioned = {"Item": make_item("a", updated=None)}
    crash_after_first_batch(exports, follow, lines(unversioned, unversioned, "[]"))
    archive = follow(lines(unversioned, {"NewImage": make_item("a")}))
    assert values(archive, "updated_at") == [None, parse_utc("2024-11-02")]
    assert values(spark.read.parquet(f"{work}/quarantine"), "json_line") == ["[]"]


def test_a_late_record_cannot_put_a_document_back_on_the_queue(spark, land, work):
    def follow(stream):
        return documents.stream_document_queue(
            stream, ORDER_DOCUMENT_SCHEMA, 90, date(2024, 7, 30), work
        )

    crash_after_first_batch(
        documents,
        follow,
        land("order_documents", record(9, "replace", make_document("reopened"))),
    )
    closings = {
        "reopened": "2024-05-01T00:00:00Z",
        "due": "2024-05-01T23:59:59Z",
        "waits": "2024-05-02T00:00:00Z",
    }
    late = [
        record(n, "insert", make_document(*closing))
        for n, closing in enumerate(closings.items())
    ]
    assert rows(follow(land("order_documents", *late)), "id_text", "is_due") == [
        ("due", True),
        ("waits", False),
    ]
    assert VersionedTables(spark, work).progress == {"log_pos": 9}
