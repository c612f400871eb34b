"""Balance work across tasks when keys are skewed or the input has few splits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.rows import union_by_name

# Session configs as (key, default): the minimum row count of a hot key and the maximum row count to broadcast.
HOT_KEY_ROWS = ("spark.frostline.hotKeyRows", 100_000)
BROADCAST_ROWS_CONF = ("spark.frostline.broadcastRows", 200_000)

# Converts the row thresholds above to file sizes. Inputs within that size skip counting and sampling.
STORED_BYTES_PER_ROW = 24

# Expected sample size for a key at the hot key threshold. Only the 1,000 most frequent keys need splitting.
SAMPLED_ROWS_PER_HOT_KEY = 200
MAX_HOT_KEYS = 1_000
MAX_SALTS = 1_024

# On-disk split sizes: the minimum that justifies a separate task, and the size that fully utilizes a core.
MIN_SPLIT_BYTES = 32 << 10
FULL_SPLIT_BYTES = 32 << 20

# On-disk bytes of key data per aggregation task. A task that combines the work of several stages holds all their
# hash tables in memory at once, so use several such tasks per configured shuffle partition.
SMALLEST_GROUPING_BYTES = 256 << 10
FULL_GROUPING_BYTES = 2 << 20
GROUPINGS_PER_PARTITION = 4

# Spark's default size estimate for inputs without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Bloom filters are capped at 32 MiB. The false positive rate is about 0.5% for up to 16 million keys.
MAX_FILTER_WORDS = 1 << 22
KEYS_PER_FILTER_WORD = 4
FILTER_BITS_PER_KEY = 5

SALT_COLUMN = "_salt"


def _get_int_conf(rows: DataFrame, setting: tuple[str, int]) -> int:
    key, default = setting
    return int(rows.sparkSession.conf.get(key, str(default)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the file-based size estimate that Spark uses to plan broadcast joins, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work, unless the input size or file count gives enough parallelism."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(num_cores, size_bytes // MIN_SPLIT_BYTES)
    if (
        num_partitions <= 1
        or size_bytes >= num_cores * FULL_SPLIT_BYTES
        or len(rows.inputFiles()) >= 4 * num_cores
    ):
        return rows
    return rows.repartition(num_partitions)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Sample the key columns and return a predicate matching the hot keys, or None if none are found.

    The estimate only affects partitioning. An undetected hot key takes the non-skewed path, with the same result.
    """
    threshold = _get_int_conf(rows, HOT_KEY_ROWS)
    if estimate_size_bytes(rows) <= threshold * STORED_BYTES_PER_ROW:
        return None
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    hot_key_counts = (
        rows.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(F.expr(key_hash))
        .count()
        .filter(f"count >= {threshold * fraction}")
        .orderBy("count", ascending=False)
        .take(MAX_HOT_KEYS)
    )
    return (
        F.expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value, _ in hot_key_counts)})"
        )
        if hot_key_counts
        else None
    )


def _grouping_partition_count(keys: DataFrame) -> int:
    """Choose the partition count. Only file sizes raise it above the default, as Spark can overestimate other input."""
    default_partitions = GROUPINGS_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    leaves = keys._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = estimate_size_bytes(keys)
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    file_bytes = sum(
        relation_bytes
        for relation in relations
        if (relation_bytes := relation.stats().sizeInBytes()) < _UNKNOWN_BYTES
    )
    return max(
        1,
        min(default_partitions, size_bytes // SMALLEST_GROUPING_BYTES),
        min(size_bytes, file_bytes) // FULL_GROUPING_BYTES,
    )


def copartition_tables(tables: Sequence[DataFrame], key: str) -> list[list[DataFrame]]:
    """Co-partition tables by ``key``, which must have the same type in each. Any hot key rows form a second group.

    The first group can be unioned and grouped by any columns that include the key without another shuffle. Hot key
    rows are not repartitioned, so grouping by additional columns still distributes them across tasks. Tables too
    small for hot key detection are returned unchanged.
    """
    keys = union_by_name(table.select(key) for table in tables)
    if (
        estimate_size_bytes(keys)
        <= _get_int_conf(keys, HOT_KEY_ROWS) * STORED_BYTES_PER_ROW
    ):
        return [list(tables)]
    is_hot = find_hot_keys(keys, [key])
    num_partitions = _grouping_partition_count(keys)
    if is_hot is None:
        return [[table.repartition(num_partitions, key) for table in tables]]
    non_skewed = [
        table.filter(~is_hot).repartition(num_partitions, key) for table in tables
    ]
    return [non_skewed, [table.filter(is_hot) for table in tables]]


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_by: Sequence[str] | None = None,
    key_sample: DataFrame | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Perform a many-to-one join, salting the hot keys of ``left``. ``right`` must have one row per join key.

    The salt comes from the input partition ID. Unlike a hash it also distributes exact duplicates, and unlike a random
    number it is stable across task retries. ``how`` must be inner, left, left_semi or left_anti.

    Hot keys are detected in ``left`` or a cheaper ``key_sample`` with the same keys, using ``on`` or its ``hot_by``
    subset. With ``keep_salt``, a salted result retains ``SALT_COLUMN`` so that ``write_files`` can split by it.
    """
    is_hot = find_hot_keys(left if key_sample is None else key_sample, hot_by or on)
    if is_hot is None:
        return left.join(right, list(on), how)
    num_salts = min(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    typed_right = right.withColumns(
        {key: F.col(key).try_cast(left.schema[key].dataType) for key in on}
    )
    salted_left = left.withColumn(
        SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_right = typed_right.withColumn(
        SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    joined = salted_left.join(replicated_right, [*on, SALT_COLUMN], how)
    return joined if keep_salt else joined.drop(SALT_COLUMN)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a narrow table is small enough to broadcast, using file size and falling back to a row count."""
    max_rows = _get_int_conf(table, BROADCAST_ROWS_CONF)
    return (
        estimate_size_bytes(table) <= max_rows * STORED_BYTES_PER_ROW
        or table.count() <= max_rows
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table with one row per key. Broadcast it if it fits, otherwise use ``join_skewed``."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return join_skewed(rows, table, on, how)


def build_bloom_filter(
    keys: DataFrame, count: int | None = None
) -> Callable[[Column], Column]:
    """Build a Bloom filter from the single column of ``keys`` and return a membership test for values of that type.

    The filter is capped at ``MAX_FILTER_WORDS`` words so it fits in every task. Exceeding its capacity raises the false
    positive rate but never causes false negatives. Pass ``count``, if known, to avoid counting the keys.
    """
    num_words = min(
        MAX_FILTER_WORDS,
        1 + (keys.count() if count is None else count) // KEYS_PER_FILTER_WORD,
    )

    def get_word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(num_words)).cast("int")

    def get_bitmask(value: Column) -> Column:
        bit_positions = (
            F.shiftright(F.hash(value), 6 * index)
            for index in range(FILTER_BITS_PER_KEY)
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
        )

    nonzero_words = (
        keys.groupBy(get_word_index(keys[0]).alias("word"))
        .agg(F.bit_or(get_bitmask(keys[0])).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap_df = keys.sparkSession.createDataFrame(
        pa.table({"bitmap": pa.ListArray.from_arrays([0, num_words], bitmap)})
    )
    return lambda value: F.get(bitmap_df.scalar(), get_word_index(value)).bitwiseAND(
        get_bitmask(value)
    ) == get_bitmask(value)


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``keys``. Rows ruled out by the Bloom filter are never shuffled."""
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_anti").select(
            *rows.columns
        )
    typed_keys = keys.select(
        F.struct(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys.columns)
        )
    )
    may_match = build_bloom_filter(typed_keys)(F.struct(*keys.columns))
    false_positives = join_skewed(
        rows.filter(may_match), keys, keys.columns, "left_anti"
    )
    return rows.filter(~may_match).unionByName(false_positives)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` by the single column of ``keys`` without shuffling ``rows``. False positives may remain.

    A min/max predicate lets Parquet skip row groups when keys increase over time, and a Bloom filter prunes the rest.
    """
    (key,) = keys.columns
    if (
        estimate_size_bytes(rows)
        <= _get_int_conf(rows, BROADCAST_ROWS_CONF) * STORED_BYTES_PER_ROW
    ):
        return rows
    typed_keys = keys.select(F.col(key).try_cast(rows.schema[key].dataType).alias(key))
    key_count, min_key, max_key = typed_keys.agg(
        F.count(key), F.min(key), F.max(key)
    ).first()
    return rows.filter(
        F.col(key).between(min_key, max_key)
        & build_bloom_filter(typed_keys, key_count)(F.col(key))
    )
