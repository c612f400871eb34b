"""Pre-tokenize text into chunks that no token crosses, and cache the token ids of distinct chunks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from frostline.llm.arrays import to_list_array, lengths_to_offsets, flatten_list_array

ID_LIST_TYPE = pa.list_(pa.int32())


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded text chunks.

    ``codes`` index into ``distinct``, which is in order of first appearance. ``bounds`` holds each text's offsets.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position in UTF-8 data follows a character known not to be whitespace or its marker.

    The check is conservative: it also rejects other characters from the Unicode blocks that contain these, which at
    worst leaves two words in one chunk.
    """
    last, second_last, third_last = (
        data[np.maximum(positions - lookback, 0)] for lookback in (1, 2, 3)
    )
    is_one_or_two_byte_match = (last > 0x20) & (last < 0x7F) | (second_last >= 0xC3) & (
        second_last <= 0xDF
    )
    return (
        is_one_or_two_byte_match
        | (third_last == 0xE0)
        | (third_last >= 0xE4) & (third_last <= 0xEE)
    )


def split_chunks(texts: Sequence[bytes], separators: bytes = b" ") -> ChunkedTexts:
    """Split UTF-8 texts before each separator that follows a non-whitespace character and does not end the text.

    Each chunk is therefore a word with its leading whitespace.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    separator_positions = np.flatnonzero(
        np.logical_or.reduce([data == separator for separator in separators])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        separator_positions[follows_non_whitespace(data, separator_positions)]
    ] = True
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()
    return ChunkedTexts(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


def hash_chunks(chunks: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(chunks),
    )


def join_chunks(chunks: pa.Array, separator: bytes = b"") -> bytes:
    return pc.binary_join(
        to_list_array([0, len(chunks)], chunks), pa.scalar(separator, chunks.type)
    )[0].as_py()


def expand_codes_to_ids(
    codes: np.ndarray, offsets: np.ndarray, token_ids: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each code with its chunk's ``token_ids``. Return the new text offsets and the flattened token ids."""
    expanded_ids = token_ids.take(codes)
    return expanded_ids.offsets.to_numpy()[offsets].astype(
        np.int64
    ), flatten_list_array(expanded_ids)


class ChunkCache:
    """A cache of token ids by chunk, so each cached chunk is tokenized only once.

    When full, it stops adding entries rather than evicting, since the most common chunks tend to be seen first.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        capacity_bytes: int = 32 << 20,
    ) -> None:
        self._segment = tokenize
        self._capacity = capacity_bytes
        # Start with a sentinel (the empty chunk under the maximum hash) so that binary searches stay in bounds.
        self._chunks = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], ID_LIST_TYPE)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def lookup(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each of the given distinct chunks, tokenizing any cache misses."""
        hashes = hash_chunks(chunks)
        cache_indices = np.zeros(len(chunks), np.int32)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices[order] = self._places[slots]
        is_miss = pc.not_equal(self._chunks.take(cache_indices), chunks).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        cached_ids = self._ids.take(cache_indices)
        new_ids = self._segment(new_chunks := chunks.take(miss_indices))
        if (
            self._chunks.nbytes + self._ids.nbytes + new_chunks.nbytes + new_ids.nbytes
            <= self._capacity
        ):
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_indices])
            self._places = np.insert(
                self._places,
                slots[is_miss],
                len(self._chunks) + np.arange(len(miss_indices)),
            )
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        take_indices = np.arange(len(chunks))
        take_indices[miss_indices] = len(chunks) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)
