"""Builds a run-length grammar by recompression and answers longest common extension (LCE) queries.

Two phases alternate until one symbol remains (Jeż, "Recompression: A Simple and Powerful Technique
for Word Equations", 2016). Block compression replaces each maximal run of one symbol with a new
symbol. Pair compression partitions the alphabet into left and right symbols, and replaces each
adjacent left-right pair. Equal substrings compress identically except near their ends, so an LCE
query skips whole symbols and takes time proportional to the grammar's height (I, "Longest Common
Extensions with Recompression", 2017). Symbols are assigned by exact comparison, so hash collisions
cannot affect the results.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

_QUERIES_PER_BATCH = 16_384


class Grammar:
    """A grammar for a sequence of integers below 2**31 whose first and last values are unique.

    Each rule has two parts, each a symbol with a repeat count: the pair ``a b`` is ``a`` once and
    ``b`` once, and a block of k copies of ``a`` is ``a`` k - 1 times and ``a`` once.
    """

    def __init__(self, sequence: np.ndarray):
        self.size = int(sequence.max()) + 1
        # Every rule shortens the sequence, so its length bounds the number of rules.
        max_symbols = self.size + len(sequence)
        self.parts = np.zeros((2, max_symbols), np.int32)
        self.repeats = np.ones((2, max_symbols), np.int32)
        self.lengths = np.ones(max_symbols, np.int32)
        self.heights = np.zeros(max_symbols, np.int16)
        sequence = sequence.astype(np.int32)
        rng = np.random.default_rng(0)
        partition_bits = rng.integers(0, 2**63, max_symbols, np.int64)
        for phase in count():
            if len(sequence) == 1:
                break
            if phase % 63 == 62:
                rng.shuffle(partition_bits)
            sequence = self._compress_blocks(sequence)
            sequence = self._compress_pairs(
                sequence, partition_bits[sequence] >> phase % 63 & 1 > 0
            )
        self.root = int(sequence[0])

    def agree_after(self, pos_a: np.ndarray, pos_b: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        return self._extensions(pos_a, pos_b, backwards=False)

    def agree_before(self, pos_a: np.ndarray, pos_b: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix before each pair of distinct, nonzero positions."""
        total_length = int(self.lengths[self.root])
        return self._extensions(
            total_length - pos_a, total_length - pos_b, backwards=True
        )

    def _compress_blocks(self, sequence: np.ndarray) -> np.ndarray:
        equals_prev = np.zeros(len(sequence) + 1, bool)
        equals_prev[1:-1] = sequence[1:] == sequence[:-1]
        first_pos, last_pos = (
            np.flatnonzero(equals_prev[1:] != equals_prev[:-1]).reshape(-1, 2).T
        )
        new_symbols, (symbols, extra_copies) = self._names(
            sequence[first_pos], last_pos - first_pos
        )
        self._add_rules(symbols, extra_copies, symbols)
        sequence[first_pos] = new_symbols
        return sequence[~equals_prev[:-1]]

    def _compress_pairs(self, sequence: np.ndarray, is_left: np.ndarray) -> np.ndarray:
        is_second = np.zeros(len(sequence), bool)
        is_second[1:] = is_left[:-1] & ~is_left[1:]
        second_pos = np.flatnonzero(is_second)
        new_symbols, (left_symbols, right_symbols) = self._names(
            sequence[second_pos - 1], sequence[second_pos]
        )
        self._add_rules(left_symbols, 1, right_symbols)
        sequence[second_pos - 1] = new_symbols
        return sequence.take(np.flatnonzero(~is_second))

    def _names(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Return the new symbol for each integer pair, and the distinct pairs in symbol order."""
        encoded = pa.array(high.astype(np.int64) << 32 | low).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        return self.size + encoded.indices.to_numpy(), (
            distinct >> 32,
            distinct & 0xFFFFFFFF,
        )

    def _add_rules(
        self, first: np.ndarray, repeats: np.ndarray | int, second: np.ndarray
    ) -> None:
        new_rules = slice(self.size, self.size + len(first))
        self.parts[:, new_rules], self.repeats[0, new_rules] = (first, second), repeats
        self.lengths[new_rules] = self.lengths[first] * repeats + self.lengths[second]
        self.heights[new_rules] = (
            np.maximum(self.heights[first], self.heights[second]) + 1
        )
        self.size = new_rules.stop

    def _extensions(
        self, pos_a: np.ndarray, pos_b: np.ndarray, backwards: bool
    ) -> np.ndarray:
        match_lengths = np.zeros(len(pos_a), np.int64)
        for start in range(0, len(pos_a), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            cursors = _DerivationCursors(
                self, np.concatenate([pos_a[batch], pos_b[batch]]), backwards
            )
            match_lengths[batch] = cursors.compare_halves()
        return match_lengths


class _DerivationCursors:
    """A batch of cursors into a derivation. Each is a stack of pending (symbol, count) entries."""

    def __init__(self, grammar: Grammar, positions: np.ndarray, backwards: bool):
        order = slice(None, None, -1 if backwards else 1)
        self._parts = grammar.parts[order]
        self._repeats = grammar.repeats[order]
        self._lengths = grammar.lengths
        stack_size = 2 * int(grammar.heights[grammar.root]) + 2
        self._symbols = np.empty(len(positions) * stack_size, np.int32)
        self._counts = np.empty(len(positions) * stack_size, np.int32)
        self._tops = np.arange(len(positions)) * stack_size
        self._symbols[self._tops], self._counts[self._tops] = grammar.root, 1
        self._advance(positions)

    def compare_halves(self) -> np.ndarray:
        """Return the match length of each first-half cursor with its second-half counterpart."""
        n_pairs = len(self._tops) // 2
        match_lengths = np.zeros(n_pairs, np.int64)
        active = np.arange(n_pairs)
        while len(active):
            (symbol_a, count_a), (symbol_b, count_b) = self._peek(active), self._peek(
                active + n_pairs
            )
            length_a = self._lengths[symbol_a]
            length_b = self._lengths[symbol_b]
            is_match = symbol_a == symbol_b
            copies = np.minimum(count_a, count_b)[is_match]
            match_lengths[active[is_match]] += copies * length_a[is_match]
            self._skip(
                np.concatenate([active[is_match], active[is_match] + n_pairs]),
                np.tile(copies, 2),
            )
            can_expand = ~is_match & (length_a + length_b > 2)
            self._open((active + n_pairs * (length_b > length_a))[can_expand])
            active = active[is_match | can_expand]
        return match_lengths

    def _advance(self, distances: np.ndarray) -> None:
        cursors = np.flatnonzero(distances)
        distances = distances[cursors]
        while len(cursors):
            symbols, counts = self._peek(cursors)
            copies = np.minimum(counts, distances // self._lengths[symbols])
            distances = distances - copies * self._lengths[symbols]
            self._skip(cursors, copies)
            self._open(cursors[(copies < counts) & (distances > 0)])
            cursors = cursors[distances > 0]
            distances = distances[distances > 0]

    def _peek(self, cursors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tops = self._tops[cursors]
        return self._symbols[tops], self._counts[tops]

    def _skip(self, cursors: np.ndarray, copies: np.ndarray | int) -> None:
        tops = self._tops[cursors]
        self._counts[tops] = remaining = self._counts[tops] - copies
        self._tops[cursors] = tops - (remaining == 0)

    def _open(self, cursors: np.ndarray) -> None:
        """Expand one copy of each cursor's next symbol into the two parts of its rule."""
        symbols, _ = self._peek(cursors)
        self._skip(cursors, 1)
        self._tops[cursors] = tops = self._tops[cursors] + 2
        for part in (0, 1):
            self._symbols[tops - part] = self._parts[part][symbols]
            self._counts[tops - part] = self._repeats[part][symbols]
