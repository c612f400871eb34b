"""Represent texts as sets of word n-grams (shingles) and range-partition the n-gram hash space into fragments.

N-grams are represented and ordered by their 64-bit hashes. Distinct n-grams are uniformly distributed over the hash
space, so equal-width fragments are balanced without collecting statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from frostline.llm.arrays import combine_hashes, find_run_offsets

# Sketch size in 64-bit words, with one bit per fragment.
SKETCH_WORDS = 16


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct word n-gram hashes, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``words`` words produces a single n-gram, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_grams = max(1, len(word_hashes) - words + 1)
    grams = word_hashes[:num_grams]
    for offset in range(1, min(words, len(word_hashes))):
        grams = combine_hashes(grams, word_hashes[offset : offset + num_grams])
    grams = np.sort(grams)
    return grams[find_run_offsets(grams)[:-1]]


def get_fragment_ids(grams: np.ndarray, bits: int) -> np.ndarray:
    """Return each n-gram's fragment id when the hash space is split into ``2 ** bits`` fragments."""
    return (grams >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def sketch(grams: np.ndarray) -> np.ndarray:
    """Build a bitmap holding the parity of the set's n-gram count in each fragment.

    Two sets differ in every fragment where their sketches do, so the Hamming distance between the sketches is a lower
    bound on the size of the symmetric difference.
    """
    num_fragments = 64 * SKETCH_WORDS
    counts = np.bincount(
        get_fragment_ids(grams, num_fragments.bit_length() - 1), minlength=num_fragments
    )
    return np.packbits(counts & 1).view(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of ``words``-grams whose Jaccard similarity is at least ``threshold``, using exact arithmetic."""

    words: int
    threshold: Fraction

    def admits(self, size, other_size, difference):
        """Check if two sets match, given their sizes and symmetric difference. Accepts scalars, arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= (size + other_size) * (
            denominator - numerator
        )

    def max_difference(self, size: int) -> int:
        """Return the largest possible symmetric difference between a set of this size and a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def segment_signatures(
        self, grams: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (bits, hashes of the non-empty segments, minimum number a match must share) for each partitioning.

        A pair is split into more fragments than the larger set's maximum difference, so by the pigeonhole principle
        matching sets agree on the remaining fragments. Each set is therefore partitioned once for every fragment count
        required by its own size or that of a larger match.
        """
        max_diff = self.max_difference(len(grams))
        min_bits, max_bits = (
            (3 * limit // 2).bit_length()
            for limit in (max_diff, self.max_difference(len(grams) + max_diff))
        )
        for bits in range(min_bits, max_bits + 1):
            segment_hashes = np.add.reduceat(
                grams, find_run_offsets(get_fragment_ids(grams, bits))[:-1]
            )
            yield bits, segment_hashes + np.uint64(2 * bits), len(
                segment_hashes
            ) - max_diff
