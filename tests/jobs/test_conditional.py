from __future__ import annotations

import pytest

from frostline.jobs.conditional import Collection
from frostline.jobs.manifests import PurgeBatchConfig
from frostline.sources.versioned import VersionedTables
from tests.support import rows, stopped_at


@pytest.fixture
def reopen(spark, work):
    store = VersionedTables(spark, work)
    live_df = spark.sql(
        "FROM VALUES ('a', 1), ('b', 2), ('c', NULL), ('e', 1), ('hot', 1) AS t(key, version)"
    )
    store.commit(store.add("items", live_df))
    return lambda: Collection(VersionedTables(spark, work), "items", ["key"], "version")


@pytest.fixture
def archived(spark):
    return spark.sql(
        "FROM VALUES ('a', 1), ('b', 1), ('c', NULL), ('d', 1), ('e', 1) AS t(key, version)"
    )


def test_resumed_purge_deletes_only_unchanged_rows_without_double_counting(
    reopen, archived
):
    batch_config = PurgeBatchConfig(batch_size=3)
    with stopped_at(VersionedTables, "commit", call=3):
        reopen().purge(archived, "cold", pace=batch_config)
    items = reopen()
    assert items.store.read("items").count() == 4
    outcomes = dict(
        rows(items.purge(archived, "cold", pace=batch_config), "key", "outcome")
    )
    assert outcomes == {
        "a": "deleted",
        "b": "conflict",
        "c": "conflict",
        "d": "already_gone",
        "e": "deleted",
    }
    assert rows(items.store.read("items")) == [("b", 2), ("c", None), ("hot", 1)]
    assert items.store.progress["cold"] == {
        "deleted": 2,
        "already_gone": 1,
        "conflict": 2,
        "done_through": 3,
    }


def test_restore_never_overwrites_existing_rows(reopen, archived):
    for _ in range(2):
        outcomes = dict(rows(reopen().restore(archived, "undo"), "key", "outcome"))
        assert outcomes == {
            "a": "skip",
            "b": "conflict",
            "c": "conflict",
            "d": "insert",
            "e": "skip",
        }
    assert dict(rows(reopen().store.read("items"))) == {
        "a": 1,
        "b": 2,
        "c": None,
        "d": 1,
        "e": 1,
        "hot": 1,
    }
    assert reopen().store.read("items").count() == 6
