"""SentencePiece encoding backed by a corpus-wide lookup table of distinct words, and the matching decoding.

No piece crosses a word boundary, so a text's token ids are the concatenated ids of its marker-prefixed words.

1. Split each block of documents into words, record their positions in a *layout*, and hash-partition the distinct
   words across the table's shards. A frequent word is shuffled only once per block.
2. Each shard tokenizes every distinct word once and returns its ids to all blocks that requested it.
3. Group the responses with their block's layout and reassemble the ids by position.

Layouts, words and responses are shuffled as compressed arrays, which together are about the size of the input.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    group_indices,
    split_by_size,
)
from frostline.llm.chunks import (
    ID_LIST_TYPE,
    ChunkCache,
    hash_chunks,
    expand_codes_to_ids,
    join_chunks,
    split_chunks,
)
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    map_groups,
    estimate_task_count,
    to_utf8_bytes,
)

WORD_BOUNDARY_MARKER = "▁"

BLOCK_BYTES = 8 << 20
INPUT_BYTES_PER_TASK = 16 << 20

# More shards would make each block's per-shard requests too small to compress. Shards stream their requests.
MAX_SHARDS = 2_048

# Number of words or token ids that a task processes per output batch.
_ITEMS_PER_STEP = 100_000

# Word delimiter: a byte that never occurs in UTF-8.
_SEPARATOR = b"\xff"

# In a packed array, this byte marks a value that is not among the most frequent.
_ESCAPE_CODE = 255

_PART_SCHEMA = "block binary, shard int, parts int, layout binary"


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _validate_word_boundaries(model: bytes) -> None:
    processor = _load_processor(model)
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    if processor.normalize(
        "a b"
    ) != f"{WORD_BOUNDARY_MARKER}a{WORD_BOUNDARY_MARKER}b" or any(
        WORD_BOUNDARY_MARKER in p.lstrip(WORD_BOUNDARY_MARKER) for p in pieces
    ):
        raise ValueError(
            "The model must mark the start of every word, and no piece may span two words"
        )


def _compress_byte_planes(values: np.ndarray) -> bytes:
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress small integers, using one-byte codes for the most frequent values and byte planes for the rest."""
    counts = np.bincount(values, minlength=_ESCAPE_CODE + 1)
    top_values = np.argpartition(-counts, _ESCAPE_CODE)[:_ESCAPE_CODE]
    code_table = np.full(len(counts), _ESCAPE_CODE, np.uint8)
    top_values[counts[top_values] < 2] = 0
    code_table[top_values] = np.arange(_ESCAPE_CODE)
    codes = code_table[values]
    packed_codes = zstandard.compress(codes.tobytes(), 1)
    return (
        len(packed_codes).to_bytes(4)
        + packed_codes
        + _compress_byte_planes(
            np.concatenate([top_values, values[codes == _ESCAPE_CODE]])
        )
    )


def _unpack(packed: bytes) -> np.ndarray:
    codes_end = 4 + int.from_bytes(packed[:4])
    codes, planes = (
        np.frombuffer(zstandard.decompress(part), np.uint8)
        for part in (packed[4:codes_end], packed[codes_end:])
    )
    literals = np.frombuffer(planes.reshape(4, -1).T.tobytes(), "<i4")
    values = literals.take(codes, mode="clip")
    values[codes == _ESCAPE_CODE] = literals[_ESCAPE_CODE:]
    return values


def _split_blocks(batches: Batches, shards: int, block_bytes: int) -> Iterator[Columns]:
    """Split each block into one row per target shard, holding that shard's words and an equal slice of the layout."""
    for batch in split_batches(batches, "text", block_bytes):
        words, codes, offsets = split_chunks(
            [b" " + text if text else text for text in to_utf8_bytes(batch["text"])]
        )
        # A block of empty texts still needs one row to carry its layout.
        words = words if len(words) else pa.array([b" "], words.type)
        shard_ids = (hash_chunks(words) % shards).astype(np.int64)
        # A word's first occurrence always gets the next unused code, so store a zero, which compresses better.
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        arrays = np.where(is_first, 0, codes + 1), np.diff(offsets), shard_ids
        layout = pickle.dumps([batch["doc_id"].to_pylist(), *map(_pack, arrays)])
        block_id = xxhash.xxh3_128_digest(layout + join_chunks(words, _SEPARATOR))
        requests = {
            shard: join_chunks(words.take(indices), _SEPARATOR)
            for shard, indices in group_indices(shard_ids)
        }
        layout_parts = [
            part.tobytes()
            for part in np.array_split(np.frombuffer(layout, np.uint8), len(requests))
        ]
        num_parts = len(requests)
        yield [block_id] * num_parts, list(requests), [
            num_parts
        ] * num_parts, layout_parts, list(map(zstandard.compress, requests.values()))


def _encode_word_requests(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    processor = _load_processor(model.value)

    def tokenize(words: pa.Array) -> pa.ListArray:
        # Strip the leading space, since SentencePiece adds the first boundary marker itself.
        stripped = [word[1:] for word in words.to_numpy(zero_copy_only=False)]
        return pa.array(
            processor.encode(stripped, num_threads=1) if stripped else [], ID_LIST_TYPE
        )

    cache = ChunkCache(tokenize)
    for batch in split_batches(batches, "words"):
        requests = [
            zstandard.decompress(words).split(_SEPARATOR)
            for words in batch["words"].to_pylist()
        ]
        words = pa.array(
            list(chain.from_iterable(requests)), pa.large_binary()
        ).dictionary_encode()
        ids = cache.lookup(words.dictionary).take(words.indices)
        responses = [
            ids[start:end]
            for start, end in pairwise(lengths_to_offsets(list(map(len, requests))))
        ]
        lengths = [_pack(response.value_lengths().to_numpy()) for response in responses]
        yield [
            *batch.columns[:-1],
            lengths,
            [_pack(flatten_list_array(response)) for response in responses],
        ]


def _decode_ids(model: bytes, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
    return [
        _load_processor(model).decode(ids[start:end].tolist())
        for start, end in pairwise(offsets.tolist())
    ]


def _assemble_block(batches: Batches, decoder: Broadcast | None) -> Iterator[Columns]:
    rows = pa.Table.from_batches(batches).sort_by("shard").to_pylist()
    parts = list({part["shard"]: part for part in rows}.values())
    # Identical blocks share a block id, so the output is emitted once per copy.
    num_copies, remainder = divmod(len(rows), len(parts))
    if remainder or len(parts) != parts[0]["parts"]:
        raise RuntimeError(
            "The input changed while a lost task ran again; write it to a table before encoding it"
        )
    doc_ids, *arrays = pickle.loads(b"".join(part["layout"] for part in parts))
    codes, words_per_text, shard_ids = map(_unpack, arrays)
    codes = np.where(codes == 0, np.cumsum(codes == 0, dtype=np.int32), codes) - 1
    offsets = lengths_to_offsets(words_per_text)
    tokens_per_word, ids = (
        np.concatenate([_unpack(part[name]) for part in parts])
        for name in ("lengths", "ids")
    )
    inverse_order = np.argsort(np.argsort(shard_ids, kind="stable"))
    ids_by_word = to_list_array(lengths_to_offsets(tokens_per_word), ids).take(
        inverse_order
    )
    for start, end in split_by_size(np.diff(offsets), _ITEMS_PER_STEP):
        batch_offsets = offsets[start : end + 1]
        encoded = expand_codes_to_ids(
            codes[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
            ids_by_word,
        )
        results = [
            to_list_array(*encoded),
            *([_decode_ids(decoder.value, *encoded)] if decoder else []),
        ]
        yield from repeat([doc_ids[start:end], *results], num_copies)


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    *,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row, exactly as the model encodes its ``text``, without BOS or EOS ids.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. Null or empty text produces no ids, and long
    text is never truncated. Rows with null or duplicate ids remain separate rows, and other columns are ignored.
    """
    model = Path(model_file).read_bytes()
    _validate_word_boundaries(model)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    num_partitions = estimate_task_count(texts_df, INPUT_BYTES_PER_TASK)
    num_shards = min(num_partitions, MAX_SHARDS)
    split = partial(_split_blocks, shards=num_shards, block_bytes=block_bytes)
    # Sort so that a retried task produces the same blocks.
    requests_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "text"),
        split,
        f"{_PART_SCHEMA}, words binary",
    )
    encode = partial(_encode_word_requests, model=broadcast_model)
    responses_df = map_groups(
        requests_df,
        ["shard"],
        num_shards,
        encode,
        f"{_PART_SCHEMA}, lengths binary, ids binary",
    )
    assemble = partial(
        _assemble_block, decoder=broadcast_model if with_decoded else None
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_groups(responses_df, ["block"], num_partitions, assemble, schema)


def _decode_rows(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in split_by_size(lengths, _ITEMS_PER_STEP):
            ids = flatten_list_array(batch["ids"][start:end])
            yield batch["doc_id"][start:end], _decode_ids(
                model.value, lengths_to_offsets(lengths[start:end]), ids
            )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null ids are skipped; null or empty lists give empty text."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )
    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return map_batches(
        ids_df, partial(_decode_rows, model=broadcast_model), "doc_id long, text string"
    )
