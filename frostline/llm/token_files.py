"""Store token ids as Parquet list columns, in document order, for full or partial reads by training jobs.

A token dataset contains ``tokens``, with one file per range of document ids, and ``shards``, with one row per file
giving its global token offset. Row groups and pages are small and have min/max indexes, so reads by document or token
range skip unrelated data, and queries for lengths and offsets never read the token ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostline.llm.arrays import to_list_array, lengths_to_offsets
from frostline.llm.chunks import (
    ChunkCache,
    follows_non_whitespace,
    expand_codes_to_ids,
    join_chunks,
    split_chunks,
)
from frostline.llm.scratch import SHUFFLE_CLEANUP_CONF, settings
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    estimate_task_count,
    to_utf8_bytes,
)
from frostline.operators.skew import lookup

_TOKENS_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, start long"

_WORDS_PER_CALL = 100
_SEPARATORS = b" \n"


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout for token ids. Dictionary encoding suits natural text; delta encoding avoids a dictionary read."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    input_bytes_per_file: int = 128 << 20
    row_group_bytes: int = 16 << 20
    page_rows: int = 128

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # Since format version 2, integers without a dictionary are delta-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 16),
        }


class _ByteEncoder:
    """A byte-level BPE encoder that caches the token ids of each distinct word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._table = ChunkCache(self._segment)

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks, several per call. Tokens never span a boundary from non-whitespace to a separator."""
        text = join_chunks(chunks)
        byte_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        data = np.frombuffer(text, np.uint8)
        starts = byte_offsets[:-1]
        can_concat = np.isin(data[starts], list(_SEPARATORS)) & follows_non_whitespace(
            data, starts
        )
        can_concat[::_WORDS_PER_CALL] = False
        segments = (
            text[start:end].decode()
            for start, end in pairwise([*starts[~can_concat], len(text)])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0]
            for segment in segments
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets),
            ids,
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flat array of token ids."""
        chunks, codes, offsets = split_chunks(texts, _SEPARATORS)
        return expand_codes_to_ids(codes, offsets, self._table.lookup(chunks))


_get_encoder = lru_cache(maxsize=1)(_ByteEncoder)


def _require_byte_level(definition: str) -> None:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_on_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    )
    if (
        not splits_on_words
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_cross_word_tokens
    ):
        raise ValueError(
            "The tokenizer must be byte-level, leave the text as it is, and keep tokens within words"
        )


def _encode_shard(
    batches: Batches, definition: Broadcast, end_id: int
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    base_offset = 0
    for batch in split_batches(batches, "text", 4 << 20):
        offsets, ids = _get_encoder(definition.value).encode(
            to_utf8_bytes(batch["text"])
        )
        ids = np.insert(ids, offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        yield [shard] * len(batch), batch["doc_id"], base_offset + offsets[
            :-1
        ], np.diff(offsets), to_list_array(offsets, ids)
        base_offset += len(ids)


class TokenFiles:
    """A token dataset at ``path``. It can be read once ``write`` has finished."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._tokens, self._shards = (
            f"{path.rstrip('/')}/{name}" for name in ("tokens", "shards")
        )

    def write(
        self,
        df: DataFrame,
        tokenizer_file: str,
        end_id: int,
        layout: FileLayout | None = None,
    ) -> None:
        """Encode each ``text`` with a byte-level BPE tokenizer, append ``end_id``, and write sorted by ``doc_id``.

        Null or empty texts are stored as just ``end_id``, and texts are never truncated. Null document ids sort first,
        rows with duplicate ids are all kept and ordered by text, and other columns are ignored. Empty input produces
        an empty but readable dataset. Fails if the dataset already exists.
        """
        layout = layout or FileLayout()
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        _require_byte_level(definition)
        texts_df = df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        num_files = estimate_task_count(texts_df, layout.input_bytes_per_file)
        sorted_df = texts_df.repartitionByRange(
            num_files, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        encode = partial(
            _encode_shard,
            definition=self._spark.sparkContext.broadcast(definition),
            end_id=end_id,
        )
        with settings(self._spark, SHUFFLE_CLEANUP_CONF):
            map_batches(sorted_df, encode, _TOKENS_SCHEMA).write.options(
                **layout.writer_options()
            ).parquet(self._tokens)
        totals = F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        self._rows().groupBy("shard").agg(*totals).withColumn(
            "start", shard_start
        ).write.parquet(self._shards)

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).parquet(self._tokens)

    def _placed(self, df: DataFrame) -> DataFrame:
        joined_df = lookup(
            df, self.shards().select("shard", "start"), ["shard"], "inner"
        )
        return joined_df.select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def shards(self) -> DataFrame:
        """Return one row per file: ``shard``, ``n_documents``, ``n_tokens`` and ``start`` (global token offset)."""
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(self._shards)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

        Filters on ``doc_id`` are pushed down to the Parquet indexes.
        """
        return self._placed(self._rows())

    def span(self, start: int, end: int) -> DataFrame:
        """Return the tokens in the global range ``[start, end)`` as ``doc_id``, ``start`` and ``ids``."""
        predicate = F.lit(False)
        for shard in (
            self.shards()
            .filter(f"start < {end:d} AND start + n_tokens > {start:d}")
            .collect()
        ):
            overlaps = (F.col("offset") < end - shard.start) & (
                F.expr("offset + n_tokens") > start - shard.start
            )
            predicate |= (F.col("shard") == shard.shard) & overlaps
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.expr("start + n_tokens"), F.lit(end))
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        overlapping_df = self._placed(self._rows().filter(predicate)).filter(
            slice_start < slice_end
        )
        return overlapping_df.select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )
