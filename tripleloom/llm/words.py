"""Vectorized word tokenization and hashing for batches of texts, backed by flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripleloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)

# Word separator sets. Both are ASCII-only, so they never split a multi-byte character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
MAX_KEYED_PIECE_BYTES = 15


class TokenizedTexts:
    """A batch of texts split into words on ``separators``. ``lower`` lowercases ASCII only.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], separators: bytes, *, lower: bool = False
    ):
        joined = b" ".join([b"", *texts, b""])
        self.data = joined.lower() if lower else joined
        self._separators = separators
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(boundaries, self.text_starts) // 2
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_run_ids(self.offsets)

    def ids(self) -> np.ndarray:
        """Return each word's dictionary-encoded ID. IDs are comparable only within this batch."""
        return self._dictionary.indices.to_numpy()

    def vocabulary(self) -> pa.Array:
        """Return the distinct words, indexed by the IDs from :meth:`ids`."""
        return self._dictionary.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return _hash_values(self._dictionary)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Return a stable hash of each word's first ``stem_bytes`` bytes, its approximate stem."""
        stems = pc.binary_slice(self._dictionary.dictionary, 0, stem_bytes)
        return _hash_values(stems.dictionary_encode())[self.ids()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), offsets_to_run_ids(
            lengths_to_offsets(counts)
        )

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        word_bytes = self.data.translate(None, self._separators)
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    distinct = values.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[values.indices.to_numpy()]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compute_piece_keys(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each piece of ``data`` between consecutive offsets into two 64-bit keys.

    The low key holds the first eight bytes. The high key holds the next seven and the length,
    capped at 16, so the encoding is lossless for pieces of up to 15 bytes.
    """
    uint64_view = np.ndarray(len(data) + 8, "<u8", data + bytes(16), strides=1)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_KEYED_PIECE_BYTES + 1)
    low = uint64_view[starts] & masks[np.minimum(lengths, 8)]
    high = uint64_view[starts + 8] & masks[np.clip(lengths - 8, 0, 7)]
    return low, high | lengths.view(np.uint64) << 56


def compute_window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    weights = splitmix64(np.arange(1, width + 1, dtype=np.uint64) + (seed << 32)) | 1
    total = np.zeros(len(hashes), np.uint64)
    for shift, weight in enumerate(weights):
        total += padded[shift : shift + len(hashes)] * weight
    return splitmix64(total)
