"""Counts tokens in texts using the tokenizers or sentencepiece library.

Counting runs in the scan stage, in an Arrow UDF that returns one count per text. Long texts are
split into segments at *safe boundaries*, which no token can span, and segments are packed into
batches of similar byte size. Worker memory is therefore independent of text length and skew.

Safe boundaries also separate most words, so each distinct word in a batch is tokenized only once,
and a fixed-size cache stores the token counts for later batches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import partial
from pathlib import PurePath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripleloom.llm.arrays import splitmix64, lengths_to_offsets, portions
from tripleloom.llm.batches import as_bytes, make_chunked_udf, get_or_build_on_worker
from tripleloom.llm.words import (
    MAX_KEYED_PIECE_BYTES,
    to_binary_array,
    compute_piece_keys,
)
from tripleloom.sources.vocabularies import broadcast_file

BATCH_BYTES = 2 * 1024**2
SEGMENT_BYTES = 64 * 1024
MEMO_WORDS = 2**21

_SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"
_PIECES_PER_CALL = 4096
# The character that sentencepiece uses to represent a space.
_WORD_START_MARKER = "▁"
# The split pattern of tokenizers that mark word ends. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers in the tokenizers library that never look across a space after a visible character.
_LOCAL_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024
) -> DataFrame:
    """Add or replace the ``n_bytes``, ``n_tokens`` and ``over_limit`` columns.

    Rows are processed independently, regardless of id, with no shuffle. See :func:`count_tokens`.
    """
    count_cols = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "n_tokens": count_tokens("text", tokenizer_file),
    }
    return docs.withColumns(count_cols).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def count_tokens(text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens in the full text using a local ``.json`` or ``.model`` tokenizer.

    No special tokens are added, and there is no padding or truncation. Special-token strings in the
    text get the library's default handling. Null counts as 0, and invalid UTF-8 bytes are treated
    as U+FFFD.
    """
    suffix = PurePath(tokenizer_file).suffix
    if suffix not in _TOKENIZERS_BY_EXTENSION:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(_TOKENIZERS_BY_EXTENSION)}: {tokenizer_file}"
        )
    tokenizer_cls = _TOKENIZERS_BY_EXTENSION[suffix]
    definition = broadcast_file(SparkSession.active(), tokenizer_file)
    size_limits = {"batch_bytes": BATCH_BYTES, "segment_bytes": SEGMENT_BYTES}

    def make_count_fn():
        counter = get_or_build_on_worker(
            definition, lambda content: TokenCounter(tokenizer_cls(content))
        )
        return partial(counter.count, **size_limits)

    return make_chunked_udf(make_count_fn, "long", BATCH_BYTES)(text)


class JsonTokenizer:
    """Adapter for the tokenizers library."""

    def __init__(self, definition: bytes):
        # Spark runs one task per core, so the library's threads would only compete with the tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizers = _steps(self._tokenizer.pre_tokenizer, "pretokenizers")
        normalizers = _steps(self._tokenizer.normalizer, "normalizers")
        self.has_safe_boundaries = (
            _splits_before_spaces(pre_tokenizers)
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )
        self.splits_lines = not any(
            re.search(r"[\t-\r]", token.content) for token in added_tokens
        )

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            )
        )

    def inner_lengths(self, pieces: Sequence[str]) -> list[int]:
        """Return the token counts of pieces that follow a safe boundary."""
        return self.lengths(pieces)


class SentencePieceTokenizer:
    """Adapter for the sentencepiece library, which treats only spaces as word boundaries."""

    splits_lines = False

    def __init__(self, definition: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=definition)
        tokens = processor.id_to_piece(list(range(len(processor))))
        marks_every_word = processor.normalize("a  b") == " a  b".replace(
            " ", _WORD_START_MARKER
        )
        self.has_safe_boundaries = marks_every_word and not any(
            _WORD_START_MARKER in token.lstrip(_WORD_START_MARKER) for token in tokens
        )

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        return list(map(len, self._processor.encode(list(pieces), num_threads=1)))

    def inner_lengths(self, pieces: Sequence[str]) -> list[int]:
        """Count tokens after dropping each piece's leading space, as the library prepends one."""
        return self.lengths([piece[1:] for piece in pieces])


_TOKENIZERS_BY_EXTENSION = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}


class TokenCounter:
    """Per-worker token counter. A tokenizer without safe boundaries receives whole texts.

    Short words are stored in a direct-mapped cache, where a collision evicts the previous entry.
    Each slot holds the word itself and its token count, so cache state never affects results.
    """

    def __init__(self, tokenizer: JsonTokenizer | SentencePieceTokenizer):
        self._tokenizer = tokenizer
        self._memo = np.zeros((MEMO_WORDS, 3), np.uint64)

    def count(self, texts: pa.Array, batch_bytes: int, segment_bytes: int) -> pa.Array:
        can_split = self._tokenizer.has_safe_boundaries
        split_text = partial(
            segments, size=segment_bytes, at_lines=self._tokenizer.splits_lines
        )
        segments_by_text = [
            split_text(text) if can_split else [text] for text in as_bytes(texts)
        ]
        parts = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        text_offsets = lengths_to_offsets(list(map(len, segments_by_text)))
        is_text_start = np.isin(np.arange(len(parts)), text_offsets)
        token_counts = np.zeros(len(parts), np.int64)
        for batch in portions(list(map(len, parts)), batch_bytes):
            if can_split:
                token_counts[batch] = self._word_by_word(
                    parts[batch], is_text_start[batch]
                )
            else:
                token_counts[batch] = _ask(self._tokenizer.lengths, parts[batch])
        return pa.array(np.diff(lengths_to_offsets(token_counts)[text_offsets]))

    def _word_by_word(
        self, parts: list[bytes], is_text_start: np.ndarray
    ) -> np.ndarray:
        data = b"".join(parts)
        part_starts = lengths_to_offsets(list(map(len, parts)))
        is_boundary = find_safe_boundaries(data, self._tokenizer.splits_lines)
        # A part's last byte is not a safe boundary, as the byte after it belongs to another part.
        is_boundary[part_starts - 1], is_boundary[part_starts] = False, True
        boundaries = np.flatnonzero(is_boundary)
        first_words = np.searchsorted(boundaries, part_starts)
        leading_words = first_words[:-1][is_text_start & (np.diff(part_starts) > 0)]
        return np.diff(
            lengths_to_offsets(self._word_lengths(data, boundaries, leading_words))[
                first_words
            ]
        )

    def _word_lengths(
        self, data: bytes, boundaries: np.ndarray, leading_words: np.ndarray
    ) -> np.ndarray:
        """Return each word's token count. ``leading_words`` indexes the words that start a text."""
        words, (key_low, key_high) = to_binary_array(
            data, boundaries
        ), compute_piece_keys(data, boundaries)
        slots = (splitmix64(splitmix64(key_low) + key_high) % len(self._memo)).view(
            np.int64
        )
        cached_low, cached_high, token_counts = self._memo.take(slots, axis=0).T
        is_miss = (cached_low != key_low) | (cached_high != key_high)
        is_miss[leading_words] = False
        token_counts[leading_words] = _ask(
            self._tokenizer.lengths, as_bytes(words.take(leading_words))
        )

        misses = np.flatnonzero(is_miss)
        missed_words = words.take(misses).dictionary_encode()
        new_counts = np.array(
            _ask(self._tokenizer.inner_lengths, as_bytes(missed_words.dictionary)),
            np.uint64,
        )
        token_counts[misses] = new_counts[missed_words.indices.to_numpy()]
        cacheable = misses[
            boundaries[misses + 1] - boundaries[misses] <= MAX_KEYED_PIECE_BYTES
        ]
        self._memo[slots[cacheable]] = np.stack(
            [key_low[cacheable], key_high[cacheable], token_counts[cacheable]], axis=1
        )
        return token_counts.astype(np.int64)


def find_safe_boundaries(data: bytes, at_lines: bool = False) -> np.ndarray:
    """Return a mask of spaces that follow a character known to be visible, except the last byte.

    ``at_lines`` also treats line breaks and tabs as spaces. These are the only boundaries in tables
    and in scripts written without spaces.
    """
    codes = np.frombuffer(b"   " + data, np.uint8)
    prev3 = codes[:-4]
    prev2 = codes[1:-3]
    prev1 = codes[2:-2]
    current = codes[3:-1]
    # Non-ASCII whitespace and the word start marker begin with C2, E1 or E2, or are E3 80 80.
    may_follow_space = (prev2 == 0xC2) | (prev3 == 0xE1) | (prev3 == 0xE2)
    may_follow_space |= (prev3 == 0xE3) & (prev1 == 0x80)
    is_space = current == _SPACE
    if at_lines:
        is_space |= (current >= _TAB) & (current <= _CARRIAGE_RETURN)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[: len(current)] = is_space & (prev1 > _SPACE) & ~may_follow_space
    return is_safe


def segments(text: bytes, size: int, at_lines: bool = False) -> list[bytes]:
    """Split the text at safe boundaries into segments of at most ``size`` bytes where possible."""
    parts, start, window = [], 0, size
    while len(text) - start > window:
        boundaries = np.flatnonzero(
            find_safe_boundaries(text[start : start + window + 2], at_lines)
        )
        if len(boundaries):
            parts.append(text[start : start + boundaries[-1]])
            start, window = start + boundaries[-1], size
        else:
            window *= 2
    return [*parts, text[start:]]


def _ask(count_fn, pieces: Sequence[bytes]) -> list[int]:
    texts = [piece.decode(errors="replace") for piece in pieces]
    batch_starts = range(0, len(texts), _PIECES_PER_CALL)
    return [
        count
        for start in batch_starts
        for count in count_fn(texts[start : start + _PIECES_PER_CALL])
    ]


def _steps(stage, members: str) -> list[dict]:
    """Return the definitions of the steps in a tokenizer pipeline stage."""
    if stage is None:
        return []
    definition = json.loads(stage.__getstate__())
    return definition.get(members, [definition])


def _splits_before_spaces(steps: list[dict]) -> bool:
    """Return whether the steps split on a known pattern and then only apply byte-level encoding."""
    has_word_pattern = bool(steps) and steps[0].get("pattern") == {
        "Regex": _WORD_PATTERN
    }
    if has_word_pattern and (steps[0]["behavior"], steps[0]["invert"]) != (
        "Removed",
        True,
    ):
        return False
    match steps[has_word_pattern:]:
        case [
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": uses_builtin_regex,
            }
        ]:
            return has_word_pattern or uses_builtin_regex
    return False
