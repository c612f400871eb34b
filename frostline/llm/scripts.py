"""Split text into words (runs of letters in one Unicode script) and extract their character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostline.llm.arrays import lengths_to_offsets

# The Unicode blocks of the widely used scripts. Kana is grouped with Han because Japanese words mix the two.
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3005, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("none", "other", *SCRIPT_RANGES)

NGRAM_LENGTHS = (1, 3, 4)
FEATURE_BITS = 17

_COMBINING_MARK = len(SCRIPTS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _script_table() -> np.ndarray:
    """Build a code point lookup table: the ``SCRIPTS`` index for letters, ``_COMBINING_MARK`` for marks, else 0."""
    table = np.full(sys.maxunicode + 1, SCRIPTS.index("other"), np.uint8)
    for name, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            table[first : last + 1] = SCRIPTS.index(name)
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = 0
    table[
        [cp for cp in range(0x300, 0x3100) if unicodedata.category(chr(cp))[0] == "M"]
    ] = _COMBINING_MARK
    return table


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, each with its code point range and dictionary index."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    # The dictionary: distinct lowercase words as zero-terminated code points, with their offsets and scripts.
    letters: np.ndarray
    letter_bounds: np.ndarray
    scripts: np.ndarray

    def features(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hashes of the n-grams ending at each letter. N-grams never span words."""
        hashes = np.ones(len(self.letters), np.uint32)
        shifted = self.letters
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes ^ hashes >> np.uint32(15)) * _HASH_MULTIPLIER + shifted
            if length in NGRAM_LENGTHS:
                yield hashes * _HASH_MULTIPLIER >> np.uint32(32 - FEATURE_BITS)
            shifted = np.roll(self.letters, length) * (
                shifted != 0 if length > 1 else True
            )


def find_words(texts: pa.Array) -> Words:
    lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in lowercased])
    code_points = np.frombuffer(
        ("\n".join(lowercased) + "\n").encode("utf-32-le"), np.uint32
    )
    script_ids = _script_table()[code_points]
    if (is_mark := script_ids == _COMBINING_MARK).any():
        script_ids = script_ids[
            np.maximum.accumulate(np.where(is_mark, -1, np.arange(len(script_ids))))
        ]
    boundaries = np.flatnonzero(script_ids != np.roll(script_ids, 1))
    is_word = script_ids[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]

    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(code_points[script_ids > 0]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    letters = np.frombuffer(bytes(4).join([*distinct_words, b""]), np.uint32)
    letter_offsets = lengths_to_offsets(
        pc.binary_length(words.dictionary).to_numpy() // 4 + 1
    )

    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    scripts = _script_table()[letters[letter_offsets[:-1]]]
    return Words(
        word_offsets,
        starts - text_starts,
        ends - text_starts,
        words.indices.to_numpy(),
        letters,
        letter_offsets,
        scripts,
    )
