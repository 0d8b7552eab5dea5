"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np

from tripleloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    portions,
    run_start_mask,
)
from tripleloom.llm.words import WHITESPACE, TokenizedTexts, compute_window_hashes

# Chunk size, chosen so the 32-bit values stay in the CPU cache while all permutations are applied.
_VALUES_PER_PASS = 64 * 1024


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, and a text
    with no words yields none.
    """
    words = TokenizedTexts(texts, WHITESPACE, lower=True)
    # Insert zeros between texts to pad those shorter than one shingle.
    padded = np.zeros(len(words.starts) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.starts)) + words.owners() * width] = words.hashes()
    shingles = compute_window_hashes(padded, width)
    starts = words.offsets[:-1] + np.arange(len(texts)) * width
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_hashes = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


@dataclass(frozen=True)
class BBitMinHash:
    """b-bit MinHash with LSH banding, using ``bands * rows`` min-hashes per set.

    Each band's min-hashes form its bucket key, and the low bits of all of them form the signature.
    With the defaults, two sets share no band with probability 1e-8 at similarity 0.85, and 3e-6 at
    0.8. ``miss_rate`` bounds the additional false negative rate from filtering by signature.
    """

    bands: int = 32
    rows: int = 5
    bits: int = 4
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.minima < 1
            or self.minima * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and fill whole 64-bit words in all"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def sketch(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return band keys and packed signatures, one row per set. Sets must be non-empty."""
        # A linear permutation has weak low bits, so mix the result with splitmix64.
        min_hashes = splitmix64(
            self._minima(shingle_sets) + (np.arange(self.minima, dtype=np.uint64) << 32)
        )
        band_keys = min_hashes.reshape(len(shingle_sets), self.bands, self.rows).sum(
            axis=2
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = min_hashes & (1 << self.bits) - 1
        bit_fields = (
            low_bits.reshape(len(shingle_sets), self.minima // len(shifts), len(shifts))
            << shifts
        )
        return band_keys.view(np.int64), np.bitwise_or.reduce(bit_fields, axis=2)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity between signature rows, correcting for random collisions."""
        mismatches = left ^ right
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> (1 << step)
        mismatches &= sum(1 << shift for shift in range(0, 64, self.bits))
        return self._corrected(
            self.minima - np.bitwise_count(mismatches).sum(axis=-1, dtype=int)
        )

    def least_estimate(self, threshold: float) -> float:
        """Return the cutoff for similarity estimates.

        A pair with true similarity ``threshold`` falls below it with probability at most
        ``miss_rate``.
        """
        n = self.minima
        p_match = threshold + (1 - threshold) * 2.0**-self.bits
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(tail <= self.miss_rate for tail in accumulate(pmf)))

    def _corrected(self, n_matches):
        p_collision = 2.0**-self.bits
        return (n_matches / self.minima - p_collision) / (1 - p_collision)

    def _minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        multipliers = (
            splitmix64(np.arange(1, self.minima + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        min_hashes = np.empty((len(shingle_sets), self.minima), np.uint64)
        for chunk in portions(sizes, _VALUES_PER_PASS):
            values = np.concatenate(shingle_sets[chunk]).astype(np.uint32)
            starts = lengths_to_offsets(sizes[chunk])[:-1]
            for column, multiplier in enumerate(multipliers):
                min_hashes[chunk, column] = np.minimum.reduceat(
                    values * multiplier, starts
                )
        return min_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingle sets' Jaccard similarity is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    minhash: BBitMinHash = BBitMinHash()

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )

    def reached_by(self, intersection_size, union_size):
        """Check whether the ratio meets the threshold, using integer math to avoid rounding."""
        exact_threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * exact_threshold.denominator
            >= union_size * exact_threshold.numerator
        )
