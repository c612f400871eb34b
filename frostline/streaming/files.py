"""Streaming file ingestion from a landing folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.sources.storage import JSON_TIMESTAMP_OPTIONS

# Process a backlog in micro-batches of this size to limit the work lost on interruption.
BYTES_PER_BATCH = 64 << 30

# By default Spark skips files a week older than the newest one. Copied files keep their mtimes, so lift that limit.
MAX_FILE_AGE = "3650000d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from all existing and new files under ``path``, recursively. Each file is read once."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": MAX_FILE_AGE,
        **JSON_TIMESTAMP_OPTIONS,
        **rate_limit,
    }
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A glob with a single alternative lets the path refer to either a file or a folder.
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(f"{parent}/{{{name}}}")
    )


def catch_up(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run ``process_batch`` on each micro-batch of data that arrived since the last call, blocking until done.

    An interrupted batch is replayed with the same batch ID on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
