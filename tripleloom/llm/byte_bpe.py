"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from tripleloom.llm.batches import (
    as_strings,
    make_chunked_udf,
    list_array,
    struct_array,
)
from tripleloom.sources.vocabularies import broadcast_file

# Pre-tokenization regex used by GPT-2 and the vocabularies modelled on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 16_384

# Unicode's White_Space characters, which is what \s matches in the split pattern.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = re.compile(f"[{_WHITESPACE_CHARS}]+")
_WHOLE_SPACE_RUN = re.compile(f"(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]+")
_LONG_SPACE_RUN = re.compile(
    f"(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]{{1024,}}"
)


@dataclass(frozen=True)
class ByteBpe:
    """Column functions for the vocabulary in a ``.tiktoken`` file, without special tokens.

    All functions are row-wise and need no shuffle. Invalid UTF-8 bytes in the input are encoded
    as U+FFFD.
    """

    rank_file: str

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null text yields an empty array."""
        return self._function(_Codec.encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes. A slice of a text's ids may not decode to valid UTF-8.

        A null array yields empty bytes. An array containing a null or unknown id yields null.
        """
        ids = col(ids) if isinstance(ids, str) else ids
        return self._function(_Codec.decode, "binary")(ids.cast("array<long>"))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and the bytes ``decoded`` from them."""
        return self._function(_Codec.round_trip, "ids array<int>, decoded binary")(text)

    def _function(self, method: Callable, result_type: str) -> Callable[..., Column]:
        ranks = broadcast_file(SparkSession.active(), self.rank_file)
        return make_chunked_udf(
            lambda: partial(method, _Codec(ranks.value)), result_type
        )


def split_at_token_boundaries(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split a text into chunks whose concatenated token ids equal those of the full text.

    The split pattern always ends a match at the start of a whitespace run, and before the run's
    last character if more text follows. The text is split at these boundaries about every ``size``
    characters, and around every long run. A span without whitespace is never split.
    """
    long_runs = _LONG_SPACE_RUN.finditer(text) if len(text) > size else ()
    start = 0
    for long_run in [*long_runs, None]:
        end = long_run.start() if long_run else len(text)
        while run := _WHOLE_SPACE_RUN.search(text, start + size, end):
            yield text[start : run.start()]
            start = run.start()
        yield text[start:end]
        if long_run:
            start = long_run.end() - (long_run.end() < len(text))
            yield text[end:start]


class _Codec:
    def __init__(self, rank_file_bytes: bytes):
        entries = (line.split() for line in rank_file_bytes.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._with_pattern = partial(
            tiktoken.Encoding, mergeable_ranks=ranks, special_tokens={}
        )
        self._splitting = self._with_pattern("split", pat_str=SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._ids(text) for text in as_strings(texts)]
        return list_array(
            np.concatenate(encoded).view(np.int32), [len(ids) for ids in encoded]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            map(self._bytes, np.split(flat_ids, end_offsets[:-1])), pa.binary()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return struct_array(ids=ids, decoded=self.decode(ids))

    def _ids(self, text: str) -> np.ndarray:
        chunks = split_at_token_boundaries(text)
        return np.concatenate(
            [
                self._encoding(chunk).encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )

    def _encoding(self, chunk: str) -> tiktoken.Encoding:
        # A whitespace-only chunk is a single match, and a long one overflows the regex lookahead.
        if not _SPACE_RUN.fullmatch(chunk):
            return self._splitting
        self._unsplit = self._unsplit or self._with_pattern(
            "unsplit", pat_str=r"(?s).+"
        )
        return self._unsplit

    def _bytes(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None
