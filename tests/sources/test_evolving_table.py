from __future__ import annotations

import pytest

from frostline.errors import SchemaMismatch
from frostline.operators.schemas import SchemaVersion
from frostline.sources.evolving_table import EvolvingTable
from tests.support import list_data_files, rows

VERSIONS = SchemaVersion(1, "total int", {"amount": "total"}), SchemaVersion(
    2, "amount bigint, currency string"
)


def test_reads_old_batches_with_latest_schema_without_rewriting(spark, work):
    table = EvolvingTable(spark, work, VERSIONS)
    assert table.write(spark.sql("SELECT 1 AS total"), "old") == 1
    old_files = list_data_files(work)
    for _ in range(2):
        assert (
            table.write(spark.sql("SELECT 'USD' AS currency, 2L AS amount"), "new") == 2
        )
    assert rows(table.read()) == [(1, None, 1), (2, "USD", 2)]
    assert old_files < list_data_files(work)
    with pytest.raises(SchemaMismatch, match="undeclared"):
        EvolvingTable(spark, work, VERSIONS[1:]).read()


def test_write_rejects_undeclared_schema(spark, work):
    with pytest.raises(SchemaMismatch, match="No version"):
        EvolvingTable(spark, work, VERSIONS).write(
            spark.sql("SELECT 1.5 AS total"), "drifted"
        )
