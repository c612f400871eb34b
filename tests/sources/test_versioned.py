from __future__ import annotations

from pathlib import Path

import pytest

from frostline.errors import ArchiveError
from frostline.sources.inventory import list_unreferenced_version_files
from frostline.sources.versioned import VersionedTables
from tests.support import rows, stopped_at, values


def test_staged_changes_are_visible_only_after_commit(spark, work):
    store = VersionedTables(spark, work)
    staged_changes = [store.add(name, spark.range(1)) for name in ("a", "b")]
    assert "a" not in VersionedTables(spark, work)
    store.commit(*staged_changes, progress={"step": 1})
    reopened_store = VersionedTables(spark, work)
    assert (
        rows(reopened_store.read("a")),
        rows(reopened_store.read("b")),
        reopened_store.progress,
    ) == ([(0,)], [(0,)], {"step": 1})


def test_base_directory_is_never_modified(spark, work):
    spark.range(0, 4, 1, 2).write.parquet(f"{work}/base")
    store = VersionedTables(spark, f"{work}/changes", {"t": f"{work}/base"})
    for key in (0, 9, 1):
        store.delete_in_batches(
            spark.sql(f"SELECT {key}L AS id, 0 AS batch_start"),
            {"t": ["id"]},
            [(0, {})],
        )
    assert values(store.read("t"), "id") == [2, 3]
    read_only_store = VersionedTables(spark, None, {"t": f"{work}/base"})
    assert values(read_only_store.read("t"), "id") == [0, 1, 2, 3]
    with pytest.raises(ArchiveError, match="read-only"):
        read_only_store.add("t", spark.range(1))


def test_delete_rewrites_only_affected_base_partitions(spark, work):
    base_df = spark.sql(
        "FROM VALUES (0L, 'a: 1+1'), (1L, 'a: 1+1'), (2L, 'b'), (3L, NULL) AS t(id, part)"
    )
    base_df.coalesce(1).write.partitionBy("part").parquet(f"{work}/base")
    store = VersionedTables(spark, f"{work}/changes", {"t": f"{work}/base"})
    store.delete_in_batches(
        spark.range(0, 4, 3).selectExpr("id", "0 AS batch_start"),
        {"t": ["id"]},
        [(0, {})],
    )
    assert rows(store.read("t")) == [(1, "a: 1+1"), (2, "b")]
    assert [
        "/base/part=b/" in path for path in sorted(store.read("t").inputFiles())
    ] == [True, False]


def test_key_reinserted_after_interrupted_delete_is_visible(spark, work, as_if_large):
    store = VersionedTables(spark, work)
    store.commit(store.add("t", spark.range(3)))
    with stopped_at(VersionedTables, "commit", call=2):
        store.delete_in_batches(
            spark.range(2).selectExpr("id", "id AS batch_start"),
            {"t": ["id"]},
            [(0, {}), (1, {})],
        )
    assert values(store.read("t"), "id") == [1, 2]
    store.commit(store.add("t", spark.range(1)))
    assert values(store.read("t"), "id") == [0, 1, 2]


def test_appends_keep_existing_files_and_compaction_rewrites_only_fragmented_partitions(
    spark, work
):
    store = VersionedTables(spark, f"{work}/with space")
    previous_files = set()
    for key, partition in enumerate("abbb"):
        store.commit(
            store.add(
                "t", spark.sql(f"SELECT {key} AS id, '{partition}' AS part"), ["part"]
            )
        )
        assert previous_files < (previous_files := set(store.read("t").inputFiles()))
    assert rows(list_unreferenced_version_files(store, "t")) == []
    store.fold("t", max_folders=2)
    compacted_files = set(store.read("t").inputFiles())
    assert rows(store.read("t")) == list(enumerate("abbb")) and (
        len(compacted_files),
        len(compacted_files & previous_files),
    ) == (2, 1)
    assert [
        "part=b" in path
        for path in values(list_unreferenced_version_files(store, "t"), "file_path")
    ] == [True] * 3
    assert not any(
        ".parquet" in log_file.read_text() for log_file in Path(work).rglob("*.json")
    )
