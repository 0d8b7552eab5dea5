"""A word-level suffix array over training texts, with binary search for suffixes of test texts.

The array is built once and reused for any number of test texts. Suffixes that share a prefix form a
contiguous *range* of it. Ranges are stored as matrix columns, with the start in the first row and
the exclusive end in the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from tripleloom.llm.arrays import run_start_mask
from tripleloom.llm.words import TokenizedTexts

_NO_WORD = -1


class EncodedTexts:
    """Texts concatenated into one array of ``symbols``, the words' indices in ``vocabulary``.

    Text ``t`` has ``counts[t]`` words starting at position ``firsts[t]``. A sentinel follows each
    text so that matches cannot cross text boundaries.
    """

    def __init__(self, words: TokenizedTexts):
        self.vocabulary = words.vocabulary()
        self.counts = words.counts
        self.firsts = words.offsets + np.arange(len(words.offsets))
        self.symbols = np.insert(words.ids(), words.offsets[1:], _NO_WORD)

    def word_positions(self) -> np.ndarray:
        return np.flatnonzero(self.symbols != _NO_WORD)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, "right") - 1


class SuffixArray:
    """The ``suffixes`` of ``texts``, sorted deeply enough for queries of up to ``depth`` words."""

    def __init__(self, texts: EncodedTexts, depth: int):
        self.texts = texts
        # Give each text a unique sentinel so that identical texts do not stay tied past their end.
        symbols = texts.symbols.astype(np.int64)
        symbols[texts.firsts[1:] - 1] -= np.arange(len(texts.counts))
        self.suffixes, self._rank = _sort_suffixes(symbols, depth)
        self._word_edges = symbols[self.suffixes].searchsorted(
            np.arange(len(texts.vocabulary) + 1)
        )

    def word_ranges(self, tests: EncodedTexts) -> np.ndarray:
        """Return the possibly empty range of suffixes that start with each test position's word."""
        train_ids = (
            pc.index_in(tests.vocabulary, self.texts.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        symbols = np.append(train_ids, _NO_WORD)[tests.symbols]
        return self._word_edges[[symbols, symbols + 1]].astype(np.int32) * (
            symbols != _NO_WORD
        )

    def narrowed(
        self, ranges: np.ndarray, prefix_len: np.ndarray, next_ranges: np.ndarray
    ) -> np.ndarray:
        """Narrow ranges to suffixes that continue in ``next_ranges`` after ``prefix_len`` words."""
        low = self._first_reaching(*ranges, prefix_len, next_ranges[0])
        return np.stack(
            [low, self._first_reaching(low, ranges[1], prefix_len, next_ranges[1])]
        )

    def _first_reaching(
        self,
        low: np.ndarray,
        high: np.ndarray,
        prefix_len: np.ndarray,
        min_rank: np.ndarray,
    ) -> np.ndarray:
        """Binary search for the first suffix ranked ``>= min_rank`` after skipping its prefix."""
        lower_bounds = low.copy()
        rows = np.arange(len(low))
        while len(rows := rows[is_active := low < high]):
            low, high, prefix_len, min_rank = (
                arr[is_active] for arr in (low, high, prefix_len, min_rank)
            )
            middle = (low + high) // 2
            search_left = self._rank[self.suffixes[middle] + prefix_len] >= min_rank
            low, high = np.where(search_left, low, middle + 1), np.where(
                search_left, middle, high
            )
            lower_bounds[rows] = low
        return lower_bounds


class SuffixSearch:
    """Looks up every suffix of ``tests`` in a suffix ``array``.

    The ranges for the first 1, 2, 4, ... words of each suffix are computed by prefix doubling. Each
    comparison therefore takes constant time and each match a logarithmic number of searches,
    however long or repetitive the texts are.
    """

    def __init__(self, array: SuffixArray, tests: EncodedTexts):
        self.array, self.tests = array, tests
        self._by_width: dict[int, np.ndarray] = {}
        width, ranges = 1, array.word_ranges(tests)
        while (has_match := _is_nonempty(ranges)).any():
            self._by_width[width] = prev_ranges = ranges
            starts = np.flatnonzero(has_match[:-width] & has_match[width:])
            ranges = np.zeros_like(prev_ranges)
            ranges[:, starts] = array.narrowed(
                prev_ranges[:, starts],
                np.full(len(starts), width),
                prev_ranges[:, starts + width],
            )
            width *= 2

    def longest_matches(
        self, starts: np.ndarray, max_words: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length in words and the range of each given test suffix's longest match."""
        lengths = np.zeros(len(starts), np.int64)
        ranges = np.zeros((2, len(starts)), np.int64)
        for width, width_ranges in reversed(self._by_width.items()):
            next_ranges = width_ranges[:, starts + lengths]
            can_extend = _is_nonempty(next_ranges) & (lengths + width <= max_words)
            with_prefix = np.flatnonzero(can_extend & (lengths > 0))
            next_ranges[:, with_prefix] = self.array.narrowed(
                ranges[:, with_prefix],
                lengths[with_prefix],
                next_ranges[:, with_prefix],
            )
            extended = np.flatnonzero(can_extend & _is_nonempty(next_ranges))
            ranges[:, extended] = next_ranges[:, extended]
            lengths[extended] += width
        return lengths, ranges


def _is_nonempty(ranges: np.ndarray) -> np.ndarray:
    return ranges[0] < ranges[1]


def _sort_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by at least their first ``depth`` symbols, and their ranks.

    Tied suffixes share the lowest rank of their group. Uses prefix doubling and re-sorts only the
    groups that are still tied (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    size, sorted_depth = len(symbols), 1
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.zeros(size, np.int32)
    while True:
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        if sorted_depth >= depth or not len(tied):
            return order, rank
        keys = (
            rank[order[tied]].astype(np.int64) * size + rank[order[tied] + sorted_depth]
        )
        sorted_depth *= 2
