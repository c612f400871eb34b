from __future__ import annotations

import json
from pathlib import Path

from frostline.jobs import documents
from frostline.shop.dataset import ORDER_DOCUMENT_SCHEMA
from frostline.sources.day_table import DayTable
from tests.builders import parse_utc, make_document, make_table_df, record
from tests.support import rows, stopped_at, values

COLD_TIMESTAMP = "2024-05-01T00:00:00Z"
RECORDS = [
    record(1, "snapshot", make_document({"$oid": "7"}, COLD_TIMESTAMP)),
    record(2, "snapshot", make_document("7", COLD_TIMESTAMP)),
    record(4, "replace", make_document("reopened")),
    record(3, "snapshot", make_document("reopened", COLD_TIMESTAMP)),
    record(5, "insert", {"status": "CLOSED"}),
]


def test_restarted_batch_archives_each_document_once_and_writes_manifest(spark, work):
    records_df = make_table_df(spark, "order_documents", RECORDS)
    table = DayTable(spark, f"{work}/curated")
    with stopped_at(documents, "write_once"):
        documents.archive_documents(
            records_df, ORDER_DOCUMENT_SCHEMA, parse_utc("2025-01-01"), table, work
        )
    documents.archive_documents(
        records_df, ORDER_DOCUMENT_SCHEMA, parse_utc("2025-01-01"), table, work
    )

    json_docs = [row["doc_json"] for row in RECORDS]
    assert rows(table.read(), "id_type", "doc_json") == [
        ("oid", json_docs[0]),
        ("string", json_docs[1]),
    ]
    assert values(spark.read.parquet(f"{work}/landing"), "doc_json") == sorted(
        json_docs
    )
    assert rows(spark.read.parquet(f"{work}/quarantine"), "log_pos", "reason") == [
        (5, "bad_id")
    ]
    manifest = json.loads(Path(work, "manifest.json").read_text())
    assert (
        manifest["documents"],
        manifest["log_pos"],
        manifest["last_id"]["id_type"],
    ) == (2, 5, "string")
