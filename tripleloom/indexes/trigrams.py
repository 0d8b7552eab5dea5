"""A case-insensitive inverted index from character trigrams to the texts that contain them.

A regex can match a text only if the text contains every trigram of its required literals (Cox,
"Regular Expression Matching with a Trigram Index", 2012). Symbols and characters from scripts with
short words are also indexed as unigrams. The index only returns candidates, which must then be
verified against the regex.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr, get

from tripleloom.frames import create_local_df
from tripleloom.functions.regex import extract_required_literals
from tripleloom.indexes.blocks import BlockTable, isin_numbers
from tripleloom.storage.scratch import checkpoint_to_scratch
from tripleloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

POSTINGS_SCHEMA = "gram bigint, texts int, text_ids array<bigint>"
# Look up only the rarest n-grams of each alternative. More would cost more than they prune.
GRAMS_PER_ALTERNATIVE = 4
# A sort balances tasks by row count, so cap the row size to keep frequent n-grams from causing skew.
MAX_IDS_PER_POSTING_LIST = 256

# Characters from this code point up are also indexed as unigrams. European alphabets are below it.
_FIRST_UNIGRAM_CODE_POINT = 0x0900
# Fibonacci hashing (2**64 / golden ratio) spreads n-grams over the high bits. The multiplier is
# odd, so the mapping is bijective.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2 * 1024**2
_BYTES_PER_ID = 8


@dataclass(frozen=True)
class IndexCandidates:
    """The regexes selective enough to use the index, and every ``text_id`` they may match."""

    expressions: list[str]
    text_ids: DataFrame


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index that splits each n-gram's posting list into rows of bounded size."""

    table: BlockTable

    def write(self, texts: DataFrame) -> None:
        """Index a DataFrame of ``text_id`` and ``text``. Different texts may share an ID."""
        postings = texts.select("text_id", "text").mapInArrow(
            _build_posting_lists, POSTINGS_SCHEMA
        )
        observation = Observation()
        postings = checkpoint_to_scratch(
            postings.observe(observation, expr("count(*) AS lists"))
        )
        max_bytes = observation.get["lists"] * MAX_IDS_PER_POSTING_LIST * _BYTES_PER_ID
        self.table.write(postings, col("gram"), ["gram", get("text_ids", 0)], max_bytes)

    def propose(
        self, expressions: Sequence[str], max_candidates: float
    ) -> IndexCandidates:
        """Return candidate texts for the regexes guaranteed to have at most ``max_candidates``."""
        required = {
            regex: list(map(grams_of, extract_required_literals(regex)))
            for regex in expressions
        }
        required = {
            regex: alternatives
            for regex, alternatives in required.items()
            if all(alternatives)
        }
        query_grams = {
            gram
            for alternatives in required.values()
            for grams in alternatives
            for gram in grams
        }
        counts = dict.fromkeys(query_grams, 0)
        counts.update(self._lists(query_grams).groupBy("gram").sum("texts").collect())

        indexable, conjunctions = [], set()
        for regex, alternatives in required.items():
            rarest_first = [
                sorted(sorted(grams), key=counts.get) for grams in alternatives
            ]
            if sum(counts[grams[0]] for grams in rarest_first) <= max_candidates:
                indexable.append(regex)
                conjunctions |= {
                    tuple(grams[:GRAMS_PER_ALTERNATIVE])
                    for grams in rarest_first
                    if counts[grams[0]]
                }
        selective = [
            [gram for gram in grams if counts[gram] <= max_candidates]
            for grams in conjunctions
        ]
        return IndexCandidates(indexable, self._with_all_of_any(selective))

    def _lists(self, grams: set[int]) -> DataFrame:
        return self.table.near_hashes(grams).where(isin_numbers("gram", grams))

    def _with_all_of_any(self, alternatives: Sequence[Sequence[int]]) -> DataFrame:
        rows = [
            (i, len(grams), gram)
            for i, grams in enumerate(alternatives)
            for gram in grams
        ]
        query_df = create_local_df(
            self.table.folder.spark, rows, "option int, grams int, gram bigint"
        )
        # Safe to broadcast: the size depends on a bounded batch of regexes, not on the data.
        postings = self._lists({gram for *_, gram in rows}).join(
            broadcast(query_df), "gram"
        )
        hits = postings.selectExpr(
            "option", "grams", "gram", "explode(text_ids) AS text_id"
        )
        hit_counts = hits.groupBy("option", "grams", "text_id").agg(
            expr("count(DISTINCT gram) n")
        )
        return hit_counts.where("n = grams").select("text_id").distinct()


def grams_of(literals: Sequence[str]) -> set[int]:
    """Return the hashed n-grams of any text that contains all the literals, ignoring case."""
    return set(_extract_grams(literals)[0].tolist())


def folded(text: str) -> str:
    """Case-fold the text. Each character's result is independent of the surrounding characters."""
    return text.lower().upper()


def _extract_grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram occurrence, packing 21 bits per code point."""
    texts = list(map(folded, texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4").astype(
        np.uint64
    )
    text_idx = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), int))
    is_same_text = text_idx[:-2] == text_idx[2:]
    is_unigram = codes >= _FIRST_UNIGRAM_CODE_POINT
    trigrams = 1 << 63 | codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    grams = (
        np.concatenate([trigrams[is_same_text], codes[is_unigram]]) * _HASH_MULTIPLIER
    )
    return grams.view(np.int64), np.concatenate(
        [text_idx[:-2][is_same_text], text_idx[is_unigram]]
    )


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_distinct_chunks(batches):
        ids, texts = zip(*sorted(chunk))
        grams, text_idx = _extract_grams(
            [text.decode(errors="replace") for text in texts]
        )
        encoded_grams = pa.array(grams).dictionary_encode()
        pairs = np.sort(
            encoded_grams.indices.to_numpy().astype(np.int64) << 32 | text_idx
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        sizes = np.bincount(pairs >> 32)
        positions = np.arange(len(pairs)) - np.repeat(sizes.cumsum() - sizes, sizes)
        starts = np.flatnonzero(positions % MAX_IDS_PER_POSTING_LIST == 0)
        offsets = np.append(starts, len(pairs)).astype(np.int32)
        postings = pa.ListArray.from_arrays(offsets, np.array(ids)[pairs & 0xFFFFFFFF])
        gram_keys = encoded_grams.dictionary.take(pairs[starts] >> 32)
        yield pa.record_batch(
            {"gram": gram_keys, "texts": np.diff(offsets), "text_ids": postings}
        )


def _iter_distinct_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[set[tuple[int, bytes]]]:
    """Yield size-bounded chunks of ``(text_id, text)`` pairs, deduplicated within each chunk."""
    chunk, chunk_bytes = set(), 0
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        for pair in zip(batch["text_id"].to_numpy().tolist(), texts):
            if pair not in chunk:
                chunk.add(pair)
                chunk_bytes += len(pair[1]) + 1
            if chunk_bytes >= _CHUNK_BYTES:
                yield chunk
                chunk, chunk_bytes = set(), 0
    if chunk:
        yield chunk
