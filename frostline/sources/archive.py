"""Access to an entity's archived tables for verification and reporting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.plans.entity import Entity
from frostline.plans.windows import DayRange
from frostline.session import create_empty_df
from frostline.sources.day_table import DayTable
from frostline.sources.storage import Folder


class Archive:
    """An archive zone with one directory per source table, keyed by source table name.

    Tables are normally partitioned by day. Unpartitioned Parquet tables written by other tools can also be read, and
    their schemas can be supplied through ``schemas``.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        schemas: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.paths = dict(paths)
        self._schemas = dict(schemas or {})

    @classmethod
    def under(cls, spark: SparkSession, root: str, entity: Entity) -> Archive:
        """Create an archive with the default layout: parent and child tables in sibling directories under ``root``."""
        return cls(
            spark, {table: f"{root.rstrip('/')}/{table}" for table in entity.tables}
        )

    def table(self, name: str) -> DayTable:
        return DayTable(self.spark, self.paths[name])

    def read(
        self, name: str, days: DayRange | None = None, *, like: StructType | None = None
    ) -> DataFrame:
        """Read a table, pruning partitions to ``days``. An unpartitioned table is read in full.

        If ``like`` is given, a missing table returns an empty DataFrame with that schema, so no rows can be verified
        against it. All other read errors are raised.
        """
        if like is not None and not Folder(self.spark, self.paths[name]).exists():
            return create_empty_df(self.spark, like)
        table = self.table(name)
        if table.schema is None:
            return self.spark.read.load(table.path, "parquet", self._schemas.get(name))
        return table.read(days)

    def rows_of(self, entity: Entity, days: DayRange) -> DataFrame:
        """Return only the entity's rows within ``days``, skipping other partitions or row groups."""
        return self.read(entity.table, days).filter(days.contains(entity.date_column))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files recursively from a landing directory, without inferring partitions such as year=1999."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)
