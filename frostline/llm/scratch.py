"""Intermediate tables in the shared directory, which survive executor loss and truncate the lineage of long jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from frostline.session import new_workspace_path

# A step's shuffle files are no longer needed once its result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def materialize_to_disk(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, under the shared directory by default, and read it back."""
    spark = df.sparkSession
    path = path or new_workspace_path(spark, "table")
    with settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """A temporary directory for one job's intermediate tables, deleted recursively when the context exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_workspace_path(spark, "scratch")
        self._numbers = count()

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        return materialize_to_disk(df, self.new_path())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
