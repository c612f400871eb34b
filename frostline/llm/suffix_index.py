"""An incremental corpus index built from sparse suffix arrays in LSM-style levels.

Each window of ``min_length`` bytes selects its minimizer: the suffix starting inside it whose first bytes hash lowest.
Identical windows select the same position, so only the selected suffixes, about one in 150, need to be indexed. They
are sorted by their *head*, a prefix of ``min_length // 4`` bytes. The windows that select a suffix form its *span*.

Each new batch gets its own suffix array, which is sort-merge joined with every existing level on the head. Levels of
equal size are then compacted, like carries in a binary counter: n batches occupy at most log2(n) + 1 levels, which also
bounds how often a suffix is rewritten. Each level is a table bucketed and sorted by head, so scans never shuffle it.
"""

from __future__ import annotations

import uuid
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.rows import sql_text
from frostline.llm.arrays import GOLDEN_RATIO_64, find_run_offsets
from frostline.llm.scratch import SHUFFLE_CLEANUP_CONF, settings, materialize_to_disk
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    to_utf8_bytes,
)
from frostline.session import create_small_df
from frostline.sources.storage import Folder, StateLog

# Long texts are sampled in sections of this many windows, which also lets a position fit in the low bits of a hash.
_SECTION_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASHED_BYTES = 8

# ``spread`` is a salt, 0 for suffixes that take part in scans. Later suffixes with the same head in an input chunk
# are already matched, so each gets its own salt. This distributes them evenly and keeps hot heads from causing skew.
_LEVEL_SCHEMA = "head binary, spread long, matched boolean, document long, start int, lead int, length int"
_SORT_COLUMNS = ("head", "spread")
_MATCHES_SCHEMA = "head_id long, document long, start int, lead int, length int"

# By default, Spark uses bucketed scans only for joins and aggregations, not for unions.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    **SHUFFLE_CLEANUP_CONF,
}


def document_key() -> Column:
    """Return a document's surrogate key: a hash of ``doc_id`` and ``text``, so ids may be null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias(
        "document"
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. With each array sorted, a start after the previous end marks a gap."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.concatenate([[True], starts[1:] > ends[:-1]])
    return zip(
        starts[is_new_interval].tolist(), ends[np.roll(is_new_interval, -1)].tolist()
    )


def select_suffixes(
    text: bytes, min_length: int, head_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (span start, suffix start, span end) for each minimizer. Each window belongs to exactly one span."""
    num_candidates = min_length - head_length + 1
    num_windows = len(text) - min_length + 1
    for base in range(0, num_windows, _SECTION_WINDOWS):
        num_positions = min(_SECTION_WINDOWS, num_windows - base) + num_candidates - 1
        hashes = (
            np.ndarray(num_positions, "<u8", text, base, (1,)) ^ GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64 & ~_POSITION_MASK
        minimizers = sliding_minimum(
            hashes | np.arange(num_positions, dtype=np.uint64), num_candidates
        )
        offsets = find_run_offsets(minimizers)
        suffix_starts = (minimizers[offsets[:-1]] & _POSITION_MASK).astype(
            np.int64
        ) + base
        yield from zip(
            (offsets[:-1] + base).tolist(),
            suffix_starts.tolist(),
            (offsets[1:] + base + min_length - 1).tolist(),
        )


def _sample_suffixes(
    batches: Batches, min_length: int, head_length: int
) -> Iterator[Columns]:
    """Yield one suffix per distinct span, plus ranges with a null ``lead`` for spans duplicated within a chunk."""
    for batch in split_batches(batches, "text", 1 << 20):
        doc_keys = batch["document"].to_pylist()
        suffixes, first_seen, head_counts, duplicate_spans = (
            [],
            {},
            Counter(),
            defaultdict(lambda: array("i")),
        )
        for row_index, (doc_key, text) in enumerate(
            zip(doc_keys, to_utf8_bytes(batch["text"]))
        ):
            for start, suffix_start, end in select_suffixes(
                text, min_length, head_length
            ):
                location = row_index, start, end
                if (
                    first_location := first_seen.setdefault(text[start:end], location)
                ) is location:
                    head = text[suffix_start : suffix_start + head_length]
                    salt = (doc_key ^ start) | 1 if head in head_counts else 0
                    head_counts[head] = head_counts.get(head, 0) + 1
                    suffixes.append(
                        (head, salt, doc_key, start, suffix_start - start, end - start)
                    )
                else:
                    duplicate_spans[row_index].extend(location[1:])
                    duplicate_spans[first_location[0]].extend(first_location[1:])
        for row_index, endpoints in duplicate_spans.items():
            doc_key = doc_keys[row_index]
            for start, end in merge_intervals(*np.reshape(endpoints, (-1, 2)).T):
                suffixes.append(
                    (b"", (doc_key ^ start) | 1, doc_key, start, None, end - start)
                )
        if suffixes:
            heads, salts, *location_columns = zip(*suffixes)
            yield heads, salts, [
                head_counts[head] != 1 for head in heads
            ], *location_columns


class SuffixIndex:
    """A suffix index stored at ``path``. It supports one writer at a time, and an interrupted job leaves it unchanged.

    ``min_length`` and ``buckets`` are fixed when the first batch is added. Each task sorts one bucket of a level, so
    use about one bucket per 100 MB of text in the final corpus. Compacted levels are not deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_length: int = 400, buckets: int = 64
    ) -> None:
        if not 4 * _HASHED_BYTES <= min_length <= _SECTION_WINDOWS:
            raise ValueError(
                f"Matches must be {4 * _HASHED_BYTES} to {_SECTION_WINDOWS} bytes long"
            )
        self._spark = spark
        self._path = Folder(spark, path).qualified()
        self._ledger = StateLog(spark, f"{self._path}/_state")
        self._state = self._ledger.latest or {
            "min_length": min_length,
            "buckets": buckets,
            "levels": [],
            "matches": {},
        }
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"The index at {path} was built for matches of {self._state['min_length']} bytes"
            )
        self.min_length = min_length
        self.head_length = min_length // 4

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, largest first."""
        return [level["batches"] for level in self._state["levels"]]

    def _write_level(self, df: DataFrame) -> str:
        table_name = f"level_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        writer = (
            df.repartition(buckets, *_SORT_COLUMNS)
            .write.bucketBy(buckets, *_SORT_COLUMNS)
            .sortBy(*_SORT_COLUMNS)
        )
        options = {
            "path": f"{self._path}/{table_name}",
            "compression": "zstd",
            "parquet.enable.dictionary": False,
        }
        with settings(self._spark, _BUCKETED_SCAN_CONF):
            writer.saveAsTable(table_name, "parquet", **options)
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        self._spark.sql(f"DROP TABLE {table_name}")
        return table_name

    def _read_level(self, folder: str) -> DataFrame:
        table_name = f"level_{uuid.uuid4().hex}"
        sort_columns = ", ".join(_SORT_COLUMNS)
        location = sql_text(f"{self._path}/{folder}")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY ({sort_columns}) SORTED BY ({sort_columns}) "
            f"INTO {self._state['buckets']} BUCKETS LOCATION {location}"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _scan(self, new_df: DataFrame) -> DataFrame:
        """Return the new suffixes that share a head with another suffix, plus their matches in existing levels."""
        has_duplicate_head = F.count("*").over(Window.partitionBy(*_SORT_COLUMNS)) > 1
        match_dfs = [
            new_df.withColumn("matched", F.col("matched") | has_duplicate_head).filter(
                "matched"
            )
        ]
        for level in self._state["levels"]:
            existing_df = self._read_level(level["folder"])
            for left, right in ((new_df, existing_df), (existing_df, new_df)):
                match_dfs.append(
                    left.filter("NOT matched")
                    .hint("merge")
                    .join(right, list(_SORT_COLUMNS), "left_semi")
                )
        columns = (
            F.xxhash64("head").alias("head_id"),
            "document",
            "start",
            "lead",
            "length",
        )
        return reduce(DataFrame.union, (df.select(*columns) for df in match_dfs))

    def add(self, batch_name: str, documents_df: DataFrame) -> None:
        """Index a batch's ``text`` column and record its matches. Does nothing if ``batch_name`` was already added."""
        if batch_name in self._state["matches"]:
            return
        sample = partial(
            _sample_suffixes, min_length=self.min_length, head_length=self.head_length
        )
        texts_df = documents_df.select(document_key(), F.col("text").cast("string"))
        folders, matches_folder = [
            self._write_level(map_batches(texts_df, sample, _LEVEL_SCHEMA))
        ], f"matches_{uuid.uuid4().hex}"
        with settings(self._spark, _BUCKETED_SCAN_CONF):
            materialize_to_disk(
                self._scan(self._read_level(folders[0])),
                f"{self._path}/{matches_folder}",
            )

        levels = list(self._state["levels"])
        num_batches = 1
        while levels and levels[-1]["batches"] == num_batches:
            folders.append(levels.pop()["folder"])
            num_batches *= 2
        if len(folders) > 1:
            unsalted_dfs = (
                self._read_level(folder).filter("spread = 0") for folder in folders
            )
            folders = [self._write_level(reduce(DataFrame.union, unsalted_dfs))]
        levels.append({"batches": num_batches, "folder": folders[0]})
        self._ledger.append(
            {
                **self._state,
                "levels": levels,
                "matches": {**self._state["matches"], batch_name: matches_folder},
            }
        )
        self._state = self._ledger.latest

    def matches(self) -> DataFrame:
        """Return ``document``, ``start`` and ``length`` for every span that may contain a duplicate window.

        A span may appear more than once. ``lead`` is the suffix's byte offset within the span, and ``head_id`` is a
        hash of that suffix's head. A null ``lead`` means the whole range is a known duplicate.
        """
        paths = [f"{self._path}/{folder}" for folder in self._state["matches"].values()]
        reader = self._spark.read.schema(_MATCHES_SCHEMA)
        return (
            reader.parquet(*paths)
            if paths
            else create_small_df(self._spark, [], _MATCHES_SCHEMA)
        )
