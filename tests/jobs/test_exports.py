from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from frostline.jobs.exports import ItemArchive, merge_exports
from frostline.jobs.quarantine import read_quarantine, replay_quarantine, stage_lines
from frostline.shop.dataset import LENIENT_ORDER_ITEM_SCHEMA, ORDER_ITEM_SCHEMA
from frostline.sources.control_log import ControlLog
from frostline.sources.day_table import DayTable
from frostline.sources.exports import Export, ExportFormat
from frostline.sources.storage import Folder
from frostline.sources.versioned import VersionedTables
from tests.builders import (
    as_text,
    parse_utc,
    make_export_lines,
    make_table_df,
    make_item,
    make_item_key,
)
from tests.support import rows, stopped_at, values

CLOSED = "2024-12-24T00:00:00Z"
# The truncated line is synthetic test data.
FULL_EXPORT = [
    {"Item": make_item("a")},
    {"Item": make_item("a")},
    {"Item": make_item("b")},
    '{"Item": {"order',
]
CLOSE_A = {"Keys": make_item_key("a"), "NewImage": make_item("a", CLOSED, CLOSED)}
DELETE_B = {"Keys": make_item_key("b"), "OldImage": make_item("b")}


@pytest.fixture
def archive(spark, work):
    return ItemArchive(
        DayTable(spark, f"{work}/curated"), ORDER_ITEM_SCHEMA, f"{work}/quarantine"
    )


@pytest.fixture
def export(tmp_path):
    def write_export(name, start, end, records, file_format=ExportFormat.JSON):
        data_file = tmp_path / name / "data" / "part.gz"
        data_file.parent.mkdir(parents=True)
        data_file.write_bytes(gzip.compress("\n".join(map(as_text, records)).encode()))
        return Export(
            name, parse_utc(start), parse_utc(end), str(tmp_path / name), file_format
        )

    return write_export


def test_append_is_idempotent_and_quarantines_malformed_lines(spark, archive, export):
    full_export = export("full", None, "2025-01-01", FULL_EXPORT)
    assert [archive.append(full_export) for _ in range(2)] == [2, 2]
    assert values(archive.table.read(), "order_id") == ["a", "b"]
    assert rows(read_quarantine(spark, archive.quarantine), "reason", "json_line") == [
        ("unreadable", FULL_EXPORT[-1])
    ]


def test_delete_only_export_succeeds(archive, export):
    assert (
        archive.append(export("deletes", "2025-01-01", "2025-01-02", [DELETE_B])) == 0
    )
    assert rows(archive.table.read()) == []


def test_parses_ion_files_into_typed_rows(archive, export):
    ion_record = (
        '$ion_1_0 {Item:{order_id:"a",created_at:"2024-11-01T00:00:00Z",amount:125d-1}}'
    )
    archive.append(export("full", None, "2025-01-01", [ion_record], ExportFormat.ION))
    assert rows(archive.table.read(), "order_id", "created_at", "amount") == [
        ("a", parse_utc("2024-11-01"), 12.5)
    ]


def test_retry_after_uncommitted_append_is_idempotent_and_reports_gap(
    spark, archive, export, work, caplog
):
    exports = [
        export("after_gap", "2025-01-03", "2025-01-04", [CLOSE_A]),
        export("overlap", "2024-12-31", "2025-01-02", [CLOSE_A, DELETE_B]),
        export("full", None, "2025-01-01", FULL_EXPORT),
    ]
    with stopped_at(ControlLog, "record", call=2):
        archive.run(exports, ControlLog(spark, f"{work}/log"), "feed")
    report_df = archive.run(exports, ControlLog(spark, f"{work}/log"), "feed")
    assert rows(report_df) == [
        ("after_gap", "gap", 0, parse_utc("2025-01-02")),
        ("full", "stale", 0, parse_utc("2025-01-01")),
        ("overlap", "committed", 1, parse_utc("2025-01-02")),
    ]
    assert rows(archive.table.read(), "export_id", "order_id") == [
        ("full", "a"),
        ("full", "b"),
        ("overlap", "a"),
    ]
    assert "Gap in feed" in caplog.text


@pytest.mark.parametrize("direction", [1, -1])
def test_current_state_is_independent_of_merge_order(spark, work, direction):
    full_lines = make_export_lines("full", None, "2025-01-01", FULL_EXPORT)
    incremental_lines = make_export_lines(
        "later", "2025-01-01", "2025-01-02", [CLOSE_A, DELETE_B], 10
    )
    for lines in [full_lines, incremental_lines][::direction]:
        current_df = merge_exports(
            make_table_df(spark, "kv_export_lines", lines),
            ORDER_ITEM_SCHEMA,
            VersionedTables(spark, work),
            "items",
        )
    assert rows(current_df, "order_id", "export_id", "month", "day") == [
        ("a", "later", "12", "24")
    ]


def test_repeated_staging_routes_each_line_to_exactly_one_output(spark, work):
    records = [*FULL_EXPORT, DELETE_B, {"Item": make_item("c", amount={"N": "many"})}]
    lines_df = make_table_df(
        spark, "kv_export_lines", make_export_lines("full", None, "2025-01-01", records)
    )
    for _ in range(2):
        stage_lines(
            lines_df, ORDER_ITEM_SCHEMA, f"{work}/staging", f"{work}/quarantine"
        )
    assert values(spark.read.parquet(f"{work}/staging"), "line_id") == [1, 2, 3, 5]
    assert values(read_quarantine(spark, f"{work}/quarantine"), "line_id") == [4, 6]
    assert Path(work, "quarantine/export=full/reason=bad_amount").is_dir()


def test_rejects_truncated_export_and_accepts_redelivery(spark, archive, export, work):
    full_export = export("full 1+1", None, "2025-01-01", FULL_EXPORT)
    control_log = ControlLog(spark, f"{work}/log")
    original_bytes = (
        data_file := Path(full_export.folder, "data/part.gz")
    ).read_bytes()
    checksum = base64.b64encode(hashlib.md5(original_bytes).digest()).decode()
    manifest_entry = {
        "dataFileS3Key": "exports/full/data/part.gz",
        "itemCount": 4,
        "md5Checksum": checksum,
    }
    Path(full_export.folder, "manifest-files.json").write_text(as_text(manifest_entry))
    data_file.write_bytes(original_bytes[:-20])
    assert rows(
        archive.run([full_export], control_log, "feed"), "outcome", "watermark"
    ) == [("refused", None)]
    assert archive.table.schema is None and control_log.watermark("feed") is None
    data_file.write_bytes(original_bytes)
    assert rows(
        archive.run([full_export], control_log, "feed"), "outcome", "appended_rows"
    ) == [("committed", 2)]


@pytest.mark.parametrize("moves", [3, 5])
def test_resumed_replay_stages_valid_lines_once_and_updates_quarantine_reasons(
    spark, work, moves
):
    epoch_attrs = {"updated_at": {"N": "1730505600"}}
    images = (
        make_item("good"),
        make_item("mended", amount={"S": "5"}, **epoch_attrs),
        make_item("bad", amount={"S": "x"}, **epoch_attrs),
    )
    lines_df = make_table_df(
        spark,
        "kv_export_lines",
        make_export_lines(
            "full", None, "2025-01-01", [{"Item": image} for image in images]
        ),
    )
    staging_path = f"{work}/staging"
    quarantine_path = f"{work}/quarantine"
    stage_lines(lines_df, ORDER_ITEM_SCHEMA, staging_path, quarantine_path)
    with stopped_at(Folder, "move", call=moves):
        replay_quarantine(
            spark, quarantine_path, staging_path, LENIENT_ORDER_ITEM_SCHEMA
        )
    for expected in (
        [(2, "bad_time", None), (3, "bad_time", "bad_amount")],
        [(3, "bad_amount", "bad_amount")],
    ):
        replayed_df = replay_quarantine(
            spark, quarantine_path, staging_path, LENIENT_ORDER_ITEM_SCHEMA
        )
        assert rows(replayed_df, "line_id", "first_reason", "reason") == expected
    assert rows(
        spark.read.parquet(staging_path), "line_id", "amount", "schema_version"
    ) == [(1, 10, 1), (2, 5, 2)]
    assert values(read_quarantine(spark, quarantine_path), "json_line") == [
        as_text({"Item": images[2]})
    ]
