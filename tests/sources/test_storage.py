from __future__ import annotations

import pytest

from frostline.sources.storage import (
    Folder,
    StateLog,
    stored_once,
    write_new_partitions,
    write_once,
)
from tests.support import rows, stopped_at, values


def test_first_completed_write_is_not_overwritten(spark, work):
    with stopped_at(Folder, "move"):
        write_once(spark.range(1), f"{work}/out")
    assert not Folder(spark, work).exists("out")
    assert [
        values(stored_once(spark.range(n), f"{work}/out"), "id") for n in (2, 3)
    ] == [[0, 1], [0, 1]]


def test_only_new_partitions_are_added(spark, work):
    for run in (1, 2):
        write_new_partitions(
            spark.range(run).selectExpr("id", f"{run} AS run"), work, ["id"]
        )
    assert rows(spark.read.parquet(work), "id", "run") == [(0, 1), (1, 2)]


def test_state_log_rejects_duplicate_sequence_number_from_second_writer(spark, work):
    first_writer = StateLog(spark, work)
    second_writer = StateLog(spark, work)
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})
    second_writer.reload()
    assert (second_writer.number, second_writer.latest) == (1, {"by": "first"})


def test_state_log_loads_latest_record(spark, work):
    writer = StateLog(spark, work)
    for sequence_number in range(1, 13):
        writer.append({"number": sequence_number})
        assert StateLog(spark, work).latest == {"number": sequence_number}
