"""Register stored tables in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.errors import ArchiveError
from frostline.functions.rows import sql_text
from frostline.functions.time import DAY_COLUMNS
from frostline.plans.entity import validate_identifiers
from frostline.sources.day_table import DayTable
from frostline.sources.storage import Folder, partition_path_sql
from frostline.sources.versioned import COMMIT_COLUMN, VersionedTables

# Maximum number of rows read by the smoke test.
SMOKE_ROWS = 10


def _register_external_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    name: str,
) -> None:
    validate_identifiers(*name.split("."))
    location = Folder(spark, path).qualified()
    if spark.catalog.tableExists(name):
        table_metadata = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        registered_locations = [
            row.data_type for row in table_metadata if row.col_name == "Location"
        ]
        if (
            not registered_locations
            or Folder(spark, registered_locations[-1]).qualified() != location
        ):
            raise ArchiveError(f"{name} already names another table than {location}")
        existing_columns = spark.table(name).columns
        new_columns = StructType(
            [field for field in schema if field.name not in existing_columns]
        )
        if new_columns.fields:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {sql_text(location)}"
        )
    spark.catalog.recoverPartitions(name)


def register(table: DayTable, name: str) -> DataFrame:
    """Create or update an external table, discover its new partitions, and return it as a DataFrame.

    Dropping the external table keeps its files. Raises ``ArchiveError`` if ``name`` is registered at another location.
    """
    if (schema := table.schema) is None:
        raise FileNotFoundError(f"No table at {table.path}")
    _register_external_table(table.spark, table.path, schema, DAY_COLUMNS, name)
    return table.spark.table(name)


def register_version_view(
    store: VersionedTables,
    table: str,
    name: str,
    columns: Sequence[str],
    condition: str,
) -> None:
    """Create or replace the view ``name`` over the published version of a partitioned table.

    ``columns`` and ``condition`` are SQL expressions for the projection and filter. The view selects that version's
    partitions from the external table ``<name>_versions``. It is replaced in a single catalog operation, so queries
    see a consistent snapshot. Dropping the view or the external table keeps the files.
    """
    version = store.version(table)
    table_path = f"{store.root}/{table}"
    partition_by = [COMMIT_COLUMN, *version.partition_by]
    schema = StructType.fromJson(version.schema).add(COMMIT_COLUMN, "string")
    _register_external_table(
        store.spark, table_path, schema, partition_by, f"{name}_versions"
    )
    partitions_sql = (
        ", ".join(
            sql_text(path.removeprefix(f"{table_path}/")) for path in version.paths()
        )
        or "NULL"
    )
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {name}_versions "
        f"WHERE {partition_path_sql(partition_by)} IN ({partitions_sql}) AND ({condition})"
    )


def smoke_test(table: DayTable, name: str) -> int:
    """Read up to ``SMOKE_ROWS`` rows to check that the table is readable through the catalog, and return the count."""
    return len(table.spark.table(name).take(SMOKE_ROWS))
