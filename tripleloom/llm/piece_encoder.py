"""Encodes texts with the tokenizers library, caching token ids to avoid re-encoding words."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripleloom.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from tripleloom.llm.words import (
    MAX_KEYED_PIECE_BYTES,
    WHITESPACE,
    to_binary_array,
    compute_piece_keys,
)

CACHE_SLOTS, CACHED_IDS = 2**21, 2**23
_WORDS_PER_CALL = 256

_SPACE, _BREAK, _UNSURE, _LETTER, _PUNCTUATION, _OTHER = range(6)
# ASCII separator characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
_POSSIBLE_WHITESPACE = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_BYTES_BY_KIND = {
    _SPACE: b" ",
    _BREAK: WHITESPACE,
    _UNSURE: _POSSIBLE_WHITESPACE,
    _LETTER: string.ascii_letters.encode(),
    _PUNCTUATION: string.punctuation.encode(),
}
_KIND_OF_BYTE = bytes(
    next((kind for kind, members in _BYTES_BY_KIND.items() if code in members), _OTHER)
    for code in range(256)
)


class PieceEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Special token strings in the input are encoded as ordinary text. A plain byte-level tokenizer
    encodes each match of its pre-tokenizer regex independently, so texts are split at guaranteed
    match boundaries and the ids of each piece are cached. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._in_pieces = _is_plain_byte_level(json.loads(tokenizer_json))
        self._cache = _PieceCache(0)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if not self._in_pieces:
            return [np.array(ids, np.uint32) for ids in self._ask(texts)]
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_starts = lengths_to_offsets([len(text) for text in encoded])
        # The byte count is an upper bound on the token count.
        if self._cache.room() < len(data):
            self._cache = _PieceCache(CACHED_IDS + len(data))
        split_points = _find_safe_split_points(data, text_starts)
        ids, offsets = self._cache.ids_of(data, split_points, self._learn)
        return np.split(ids, offsets[np.searchsorted(split_points, text_starts[1:-1])])

    def _ask(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _learn(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the pieces, returning a flat id array and each piece's range within it.

        Space-prefixed words tokenize the same when concatenated, so they are batched into fewer
        tokenizer inputs.
        """
        texts = pieces.view(pa.large_string())
        is_word = pc.and_(
            pc.starts_with(texts, " "),
            pc.utf8_is_alnum(pc.utf8_slice_codeunits(texts, 1)),
        )
        order = np.argsort(~is_word.to_numpy(zero_copy_only=False), kind="stable")
        words, non_words = np.split(
            texts.to_numpy(zero_copy_only=False)[order], [is_word.true_count]
        )
        word_batches = [
            "".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain(*self._ask([*word_batches, *non_words])), np.uint32)
        piece_starts = lengths_to_offsets(pc.binary_length(pieces).to_numpy()[order])
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_starts
        )
        return ids, np.stack([bounds[:-1], bounds[1:]])[:, np.argsort(order)]


class _PieceCache:
    """A fixed-size, direct-mapped cache of short pieces. A collision evicts the existing entry.

    Each slot stores the piece itself, as two 64-bit integers, and the location of its ids in a pool.
    """

    def __init__(self, pool_size: int):
        self._slots = np.zeros((CACHE_SLOTS, 3), np.uint64)
        self._pool = np.empty(pool_size, np.uint32)
        self._used = 0

    def room(self) -> int:
        return len(self._pool) - self._used

    def ids_of(
        self, data: bytes, split_points: np.ndarray, encode_pieces: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all pieces between the split points, and each piece's offset in them."""
        key_low, key_high = compute_piece_keys(data, split_points)
        slot = (splitmix64(splitmix64(key_low) + key_high) % CACHE_SLOTS).view(np.int64)
        cached_low, cached_high, pool_refs = self._slots.take(slot, axis=0).T
        misses = np.flatnonzero((cached_low != key_low) | (cached_high != key_high))

        uncached = to_binary_array(data, split_points).take(misses).dictionary_encode()
        ids, (starts, ends) = encode_pieces(uncached.dictionary)
        pool_refs[misses] = ((self._used + starts) << 32 | ends - starts)[
            uncached.indices.to_numpy()
        ]
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        cacheable = misses[
            split_points[misses + 1] - split_points[misses] <= MAX_KEYED_PIECE_BYTES
        ]
        self._slots[slot[cacheable]] = np.stack(
            [key_low[cacheable], key_high[cacheable], pool_refs[cacheable]], axis=1
        )

        starts = (pool_refs >> 32).view(np.int64)
        counts = (pool_refs & 0xFFFFFFFF).view(np.int64)
        return self._pool[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that tokens map exactly to input bytes and only the standard regex splits the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


def _find_safe_split_points(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return positions where the pre-tokenizer regex starts a match regardless of wider context.

    These are before the last character of a whitespace run, also after that character unless it is
    a space, and between a letter and punctuation.
    """
    kinds = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_starts] = True
    current_kind, next_kind = kinds[:-1], kinds[1:]
    text_follows = (next_kind > _UNSURE) & ~is_split[1:-1]
    is_split[:-2] |= (current_kind <= _BREAK) & text_follows
    is_split[1:-1] |= (current_kind == _BREAK) & text_follows
    is_split[1:-1] |= (current_kind == _LETTER) & (next_kind == _PUNCTUATION)
    return np.flatnonzero(is_split)
