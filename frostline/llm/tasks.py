"""Run this package's array code in Spark tasks, on size-limited Arrow batches."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.llm.arrays import split_by_size
from frostline.session import get_shared_dir
from frostline.sources.storage import Folder

Batches = Iterator[pa.RecordBatch]

# One output batch of a task function: its columns, in the order of the declared schema.
Columns = Sequence[Sequence]

# The amount of text a task processes at once, and the minimum input size that justifies a separate task.
CHUNK_BYTES = 2 << 20
MIN_TASK_BYTES = 32 << 10

# Spark's default size estimate for inputs without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# A checkpoint or cache inherits the size estimate of its source plan, which is far too large after a join.
_ESTIMATED_INPUTS = ("LogicalRDD", "InMemoryRelation")

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, get_shared_dir(spark))
        folder.create(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.qualified()}/{archive_name}")
    _contexts_with_library.add(spark.sparkContext)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks from the size of the source files of ``df``.

    Defaults to the session's shuffle partition count, increased to respect ``bytes_per_task`` or reduced for very
    small inputs.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    inputs = [leaves.apply(index) for index in range(leaves.size())]
    input_bytes = sum(leaf.stats().sizeInBytes() for leaf in inputs)
    if input_bytes >= _UNKNOWN_BYTES or any(
        leaf.nodeName() in _ESTIMATED_INPUTS for leaf in inputs
    ):
        return shuffle_partitions
    return max(
        1,
        math.ceil(input_bytes / bytes_per_task),
        min(shuffle_partitions, input_bytes // MIN_TASK_BYTES),
    )


def _to_record_batches(results: Iterable[Columns], schema: pa.Schema) -> Batches:
    for columns in results:
        yield pa.RecordBatch.from_arrays(list(columns), schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each group, across ``num_partitions`` partitions."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(batches), arrow_schema)

    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def split_batches(
    batches: Batches, column: str, target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with about ``target_bytes`` of text in ``column``. Rows are never split."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
