"""Utilities for Spark session setup, the shared scratch directory and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.errors import ArchiveError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Size partitions so that output files need no compaction, and split skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each job runs dozens of Spark actions, so per-action planning and codegen overhead adds up.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

WRITE_DEFAULTS = {
    # Opening a small file costs more than writing it, so spread small writes to many daily partitions over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Unlike the INT96 default, this encoding has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("frostline").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def write_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any write settings that the user has not configured."""
    unset_keys = [key for key in WRITE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, WRITE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ArchiveError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="frostline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def durable(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so that Spark has accurate size statistics.

    A checkpoint (see ``durable``) keeps its estimated size, which iterative self-joins square on every iteration.
    """
    path = new_workspace_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few control records without starting Python workers. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Any]], limit: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``limit`` at once, and return their results in order."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with write_defaults(spark), ThreadPoolExecutor(limit or len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
