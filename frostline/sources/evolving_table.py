"""A table that supports schema evolution by storing each batch under the schema version it was written with."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from frostline.errors import SchemaMismatch
from frostline.operators.schemas import SchemaVersion
from frostline.plans.entity import validate_identifiers
from frostline.session import create_empty_df
from frostline.sources.storage import Folder, write_once


class EvolvingTable:
    """Stores batches in ``schema_version=N/batch=NAME`` partitions. Schema changes never rewrite existing files."""

    def __init__(
        self, spark: SparkSession, path: str, versions: Sequence[SchemaVersion]
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._versions = sorted(versions, key=lambda version: version.number)

    def write(self, df: DataFrame, batch_id: str) -> int:
        """Write a batch idempotently under the matching schema version and return the version number."""
        validate_identifiers(batch_id)
        for version in reversed(self._versions):
            if version.describes(df.schema):
                if not self._folder.glob(f"schema_version=*/batch={batch_id}"):
                    write_once(
                        df,
                        f"{self._folder.path}/schema_version={version.number}/batch={batch_id}",
                    )
                return version.number
        raise SchemaMismatch(
            f"No version of {self._folder.path} declares {df.schema.simpleString()}"
        )

    def read(self) -> DataFrame:
        """Return all batches upgraded to the latest schema, each with its original ``schema_version``."""
        stored_versions = set(self._folder.glob("schema_version=*"))
        undeclared_versions = stored_versions - {
            f"schema_version={version.number}" for version in self._versions
        }
        if undeclared_versions:
            raise SchemaMismatch(
                f"{self._folder.path} holds undeclared versions: {sorted(undeclared_versions)}"
            )

        def read_version(version: SchemaVersion) -> DataFrame:
            partition = f"schema_version={version.number}"
            if partition not in stored_versions:
                return create_empty_df(self.spark, version.schema)
            return self.spark.read.schema(version.schema).parquet(
                f"{self._folder.path}/{partition}"
            )

        upgraded_dfs = (
            version.upgrade(read_version(version), self._versions[-1])
            for version in self._versions
        )
        return reduce(DataFrame.unionByName, upgraded_dfs)
