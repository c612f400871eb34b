"""Extract a large window in evenly sized chunks, retrying only the incomplete ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE
from frostline.functions.time import integer_divide
from frostline.operators.ordering import with_position
from frostline.plans.entity import Entity
from frostline.plans.windows import TimeWindow
from frostline.sources.relational import Source
from frostline.sources.storage import (
    Folder,
    stored_once,
    write_new_partitions,
    write_once,
)


def _find_chunk_starts(rows: DataFrame, entity: Entity, chunks: int) -> DataFrame:
    """Return the first timestamp and key of each chunk, reading only those two columns."""
    indexed_df = with_position(
        rows.select(entity.date_column, entity.key), [entity.date_column, entity.key]
    )
    total_rows = max(indexed_df.count(), 1)

    def get_chunk_no(position: Column) -> Column:
        return integer_divide(position * chunks, total_rows) + 1

    position = F.col("position")
    return indexed_df.filter(
        (position == 0) | (get_chunk_no(position) > get_chunk_no(position - 1))
    ).select(
        get_chunk_no(position).cast("int").alias("chunk_no"),
        F.unix_micros(F.col(entity.date_column).cast("timestamp")).alias("micros"),
        F.col(entity.key).alias("key"),
    )


def _build_chunk_predicates(
    chunk_starts: Sequence[Row], entity: Entity
) -> dict[int, Column]:
    """Build a range predicate per chunk that can use a source index. The first and last chunks are open-ended."""
    time_col = F.col(entity.date_column)
    key_col = F.col(entity.key)

    def is_at_or_after(start: Row) -> Column:
        start_ts = F.timestamp_micros(F.lit(start.micros))
        return (time_col >= start_ts) & ((time_col > start_ts) | (key_col >= start.key))

    lower_bounds = [F.lit(True), *map(is_at_or_after, chunk_starts[1:]), F.lit(False)]
    return {
        start.chunk_no: bound & ~next_bound
        for start, (bound, next_bound) in zip(chunk_starts, pairwise(lower_bounds))
    }


def _manifest(landed: DataFrame, entity: Entity) -> DataFrame:
    sort_key = F.struct(entity.date_column, entity.key)
    return landed.groupBy("chunk_no").agg(
        F.count("*").alias("row_count"),
        F.sum(entity.checksum_column or F.lit(0))
        .cast(TOTAL_TYPE)
        .alias("total_amount"),
        F.min(sort_key)[entity.date_column].alias("first_at"),
        F.min(sort_key)[entity.key].alias("first_key"),
        F.max(sort_key)[entity.date_column].alias("last_at"),
        F.max(sort_key)[entity.key].alias("last_key"),
    )


def extract_in_chunks(
    source: Source,
    entity: Entity,
    window: TimeWindow,
    landing: str,
    batch_id: str,
    chunks: int = 8,
    at_once: int = 4,
) -> DataFrame:
    """Extract a window to ``landing`` in equal-sized chunks, ordered by time and key, and return the manifest.

    Each chunk ranges from its first key up to the next chunk's, so every row belongs to exactly one chunk even with
    concurrent inserts. Each source read covers ``at_once`` chunks. Boundaries are saved first and reused on restart.
    """
    if chunks < 1 or at_once < 1:
        raise ValueError("chunks and at_once must be at least 1")
    spark = source.spark
    source_df = source.select(entity, window)
    batch_dir = Folder(spark, f"{landing}/batch={batch_id}")
    if not batch_dir.exists("cuts"):
        write_once(
            _find_chunk_starts(source_df, entity, chunks), f"{batch_dir.path}/cuts"
        )
    predicates = _build_chunk_predicates(
        sorted(spark.read.parquet(f"{batch_dir.path}/cuts").collect()), entity
    )

    pending_chunks = [
        number
        for number in predicates
        if not batch_dir.exists(f"rows/chunk_no={number}")
    ]
    for offset in range(0, len(pending_chunks), at_once):
        chunk_group = {
            number: predicates[number]
            for number in pending_chunks[offset : offset + at_once]
        }
        chunk_no = F.coalesce(
            *(F.when(in_range, number) for number, in_range in chunk_group.items())
        )
        chunked_df = source_df.filter(reduce(or_, chunk_group.values())).withColumn(
            "chunk_no", chunk_no
        )
        write_new_partitions(
            chunked_df, f"{batch_dir.path}/rows", ["chunk_no"], arranged=True
        )

    reader = spark.read.schema(source_df.withColumn("chunk_no", F.lit(0)).schema)
    landed_df = reader.load([f"{batch_dir.path}/rows"] if predicates else [], "parquet")
    return stored_once(_manifest(landed_df, entity), f"{batch_dir.path}/manifest")
