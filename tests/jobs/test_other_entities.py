"""Test the jobs on a non-shop schema: numeric keys, two child tables, TIMESTAMP_NTZ values and no checksum."""

from __future__ import annotations

import pytest

from frostline import Child, Entity
from frostline.jobs.compaction import compact
from frostline.jobs.daily import Feed, PurgeMode
from frostline.jobs.purge import purge_guarded
from frostline.jobs.removal import expire
from frostline.jobs.restore import restore
from frostline.sources.archive import Archive
from frostline.sources.control_log import ControlLog
from frostline.sources.relational import FolderSource
from tests.builders import parse_utc
from tests.support import rows, values

CHILDREN = Child("comments", "ticket", "id"), Child("attachments", "belongs_to", "id")
TICKETS = Entity(
    "tickets",
    "id",
    "opened",
    children=CHILDREN,
    status_column="state",
    terminal_statuses=("done",),
)
TABLE_DATA = {
    "tickets": """VALUES (9, 'done', TIMESTAMP_NTZ '2024-05-01 10:00'), (10, 'done', TIMESTAMP_NTZ '2024-05-02 10:00'),
                         (11, 'open', TIMESTAMP_NTZ '2024-05-01 10:00') AS t(id, state, opened)""",
    "comments": "VALUES (1, 9L, 'a'), (2, 9L, NULL), (3, 11L, 'c') AS t(id, ticket, text)",
    "attachments": "VALUES (1, 10, X'00') AS t(id, belongs_to, content)",
}
FAR_FUTURE = parse_utc("2999-01-01")


@pytest.fixture
def start(spark, work):
    for table, query in TABLE_DATA.items():
        spark.sql(query).write.parquet(f"{work}/{table}")
    source = FolderSource(
        spark, {table: f"{work}/{table}" for table in TABLE_DATA}, f"{work}/changes"
    )
    control_log = ControlLog(spark, f"{work}/log")
    curated = Archive.under(spark, f"{work}/curated", TICKETS)
    return lambda purge: Feed(
        "tickets", source, TICKETS, control_log, curated, work, purge=purge
    )


def get_ids_by_table(read_table):
    return [values(read_table(table), "id") for table in TICKETS.tables]


def test_terminal_rows_round_trip_through_publish_purge_and_restore(start, work):
    feed = start(PurgeMode.ON)
    original_rows = [rows(feed.source.table(table)) for table in TICKETS.tables]
    feed.load_first(parse_utc("2024-06-01"))
    assert (
        get_ids_by_table(feed.curated.read),
        get_ids_by_table(feed.source.table),
    ) == ([[9, 10], [1, 2], [1]], [[11], [3], []])
    archived_dfs = {table: feed.curated.read(table) for table in TICKETS.tables}
    report_df = restore(feed.source, archived_dfs, TICKETS, f"{work}/recovery")
    assert rows(report_df, "id", "restored_lines") == [(9, 2), (10, 1)]
    assert [rows(feed.source.table(table)) for table in TICKETS.tables] == original_rows


def test_guarded_purge_compaction_and_expiry(start, work, as_if_large):
    feed = start(PurgeMode.OFF)
    feed.load_first(parse_utc("2024-06-01"))
    log_df = feed.control.read()
    purge_guarded(
        feed.source,
        feed.curated,
        TICKETS,
        log_df,
        FAR_FUTURE,
        f"{work}/due",
        dry_run=False,
    )
    assert get_ids_by_table(feed.source.table) == [[11], [3], []]
    assert values(compact(feed.curated.table("tickets")), "files_before") == [1, 1]
    report_df = expire(feed.curated, TICKETS, log_df, 1, FAR_FUTURE, f"{work}/audit")
    assert rows(report_df, "expired_rows", "expired_lines") == [(2, 3)]
    assert (
        get_ids_by_table(feed.curated.read) == [[], [], []]
        and rows(feed.curated.table("tickets").files()) == []
    )
