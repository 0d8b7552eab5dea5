"""Detect benchmark contamination in training documents using suffix arrays over corpus shards.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. Documents are never shuffled. The benchmark, a table of
``item_id`` and ``text``, is searched in size-bounded blocks. Each pass over the documents handles
up to ``MAX_BLOCKS_PER_PASS`` blocks, which bounds the broadcast size. Larger benchmarks take
multiple passes, each of which destroys its broadcast before the next one is created.

Words are runs of letters, digits or non-ASCII characters; only A to Z are lowercased. Null text has
no words. Duplicate items count once, and items with a null id are treated like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from tripleloom.llm.arrays import distinct_rows, concat_ranges, run_start_mask
from tripleloom.llm.batches import (
    Batches,
    as_bytes,
    rebatch_by_size,
    list_array,
    struct_array,
)
from tripleloom.llm.corpus import select_texts_with_id, anti_join_keys
from tripleloom.llm.suffix_arrays import SuffixSearch, SuffixArray, EncodedTexts
from tripleloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tripleloom.storage.scratch import checkpoint_to_scratch, snapshot

SHARD_BYTES = 3 * 1024**2
BLOCK_BYTES = 3 * 1024**2
MAX_BLOCKS_PER_PASS = 16
_BYTES_PER_ITEM = 64

_SPANS_TYPE = "array<struct<start:long,end:long>>"
# Merge overlapping or adjacent intervals, given independently sorted starts and ends.
_MERGED_SPANS_SQL = f"""CAST(arrays_zip(
    filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
    filter(ends, (stop, i) -> coalesce(stop < get(starts, i + 1), true))) AS {_SPANS_TYPE})"""


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, min_words: int = 10
) -> DataFrame:
    """Report the benchmark overlap of each document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``. A word
    is a hit if it is part of an exact match of ``min_words`` consecutive words of an item, or of an
    entire shorter item. ``item_ids`` lists the matched items, sorted. ``spans`` are the maximal
    ranges of hits, zero-based and end-exclusive. Rows with the same id and text are deduplicated.
    """
    return _hits(docs_df, benchmark_df, min_words).selectExpr(
        "document.doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "item_ids",
        "spans",
        "size(spans) > 0 AS contaminated",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, min_words: int = 10
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    contaminated_df = (
        _hits(docs_df, benchmark_df, min_words)
        .where("size(spans) > 0")
        .select("document")
    )
    return anti_join_keys(docs_df, _document_key(), snapshot(contaminated_df))


def longest_matches(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return each item's longest exact match: ``item_id``, ``words``, ``doc_id``, ``doc_start``.

    Ties are broken by lowest document id, then by earliest position. Items that share no word with
    the documents are omitted, and documents with a null id are not searched.
    """
    texts_df = select_texts_with_id(docs_df)
    schema = (
        f"item_id {_id_type(benchmark_df)}, words long, doc_id long, doc_start long"
    )
    matches_df = _search_benchmark(
        texts_df, benchmark_df, _find_longest_matches_in_shard, schema
    )
    best_match = expr("min(struct(-words AS shortfall, doc_id, doc_start)) AS best")
    longest_df = matches_df.groupBy("item_id").agg(best_match)
    return longest_df.selectExpr(
        "item_id", "-best.shortfall AS words", "best.doc_id", "best.doc_start"
    )


def _document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _id_type(benchmark_df: DataFrame) -> str:
    return benchmark_df.schema["item_id"].dataType.simpleString()


def _hits(docs_df: DataFrame, benchmark_df: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts_df = docs_df.select(_document_key().alias("document"), "text")
    schema = (
        f"document {texts_df.schema['document'].dataType.simpleString()}, n_words long, "
        f"item_ids array<{_id_type(benchmark_df)}>, spans {_SPANS_TYPE}"
    )
    report = partial(_find_hits_in_shard, min_words=min_words)
    block_hits_df = _search_benchmark(
        texts_df, benchmark_df, report, schema, is_finding="size(spans) > 0"
    )
    aggregated_df = block_hits_df.groupBy("document", "n_words").agg(
        expr("array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
        expr("sort_array(flatten(collect_set(spans)).start) AS starts"),
        expr("sort_array(flatten(collect_set(spans)).end) AS ends"),
    )
    return aggregated_df.selectExpr(
        "document", "n_words", "item_ids", f"{_MERGED_SPANS_SQL} AS spans"
    )


def _search_benchmark(
    texts_df: DataFrame,
    benchmark_df: DataFrame,
    report: Callable,
    schema: str,
    is_finding: str = "true",
) -> DataFrame:
    """Apply ``report`` to every pair of shard and benchmark block, and union the results.

    The last pass is lazy and returns all its rows. Earlier passes run eagerly and checkpoint only
    the rows matching ``is_finding`` to shared scratch storage.
    """
    blocks, pass_dfs = _blocks(benchmark_df), []
    pass_blocks = list(islice(blocks, MAX_BLOCKS_PER_PASS))
    while pass_blocks:
        broadcast_blocks = texts_df.sparkSession.sparkContext.broadcast(pass_blocks)
        matches_df = texts_df.mapInArrow(
            partial(_search_shards, blocks=broadcast_blocks, report=report), schema
        )
        if pass_blocks := list(islice(blocks, MAX_BLOCKS_PER_PASS)):
            matches_df = checkpoint_to_scratch(matches_df.where(is_finding))
            broadcast_blocks.destroy()
        pass_dfs.append(matches_df)
    return reduce(DataFrame.union, pass_dfs)


def _blocks(benchmark_df: DataFrame) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield one or more ``(ids, texts)`` blocks of up to ``BLOCK_BYTES``, or one larger item."""
    id_type = to_arrow_type(benchmark_df.schema["item_id"].dataType)
    items_df = benchmark_df.selectExpr("item_id", "CAST(text AS binary)").where(
        "text IS NOT NULL"
    )
    ids, texts, size_bytes = [], [], 0
    for item_id, text in items_df.toLocalIterator():
        if ids and size_bytes + len(text) > BLOCK_BYTES:
            yield pa.array(ids, id_type), texts
            ids, texts, size_bytes = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size_bytes += len(text) + _BYTES_PER_ITEM
    yield pa.array(ids, id_type), texts


def _search_shards(batches: Batches, blocks: Broadcast, report: Callable) -> Batches:
    tokenized_blocks = [
        (item_ids, _tokenize_words(texts)) for item_ids, texts in blocks.value
    ]
    max_item_words = max(items.counts.max(initial=0) for _, items in tokenized_blocks)
    for shard in rebatch_by_size(batches, SHARD_BYTES):
        suffix_array = SuffixArray(
            _tokenize_words(as_bytes(shard["text"])), max_item_words
        )
        for item_ids, items in tokenized_blocks:
            yield report(shard, SuffixSearch(suffix_array, items), item_ids)


def _tokenize_words(texts: list[bytes]) -> EncodedTexts:
    return EncodedTexts(TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True))


def _find_matching_windows(search: SuffixSearch, min_words: int) -> list[np.ndarray]:
    """Return distinct, sorted matching windows: suffix array bounds, word count and item index."""
    starts = search.tests.word_positions()
    items = search.tests.text_at(starts)
    window_sizes = np.minimum(search.tests.counts[items], min_words)
    match_lengths, _ = search.longest_matches(starts)
    starts, items, window_sizes = (
        column[match_lengths >= window_sizes]
        for column in (starts, items, window_sizes)
    )
    _, suffix_ranges = search.longest_matches(starts, window_sizes)
    return distinct_rows(*suffix_ranges, window_sizes, items)


def _find_hits_in_shard(
    shard: pa.RecordBatch, search: SuffixSearch, item_ids: pa.Array, min_words: int
) -> pa.RecordBatch:
    texts = search.array.texts
    low, high, window_sizes, items = _find_matching_windows(search, min_words)

    # Deduplicate windows so that one shared by many items is looked up only once.
    unique_windows = np.flatnonzero(run_start_mask(low, high, window_sizes))
    occurrence_counts = (high - low)[unique_windows]
    starts = search.array.suffixes[
        concat_ranges(low[unique_windows], occurrence_counts)
    ]
    window_ids = np.repeat(np.arange(len(unique_windows)), occurrence_counts)
    span_starts, span_ends = _union(
        starts, starts + window_sizes[unique_windows][window_ids]
    )
    span_docs = texts.text_at(span_starts)
    doc_offsets = texts.firsts[span_docs]

    docs, window_ids = distinct_rows(texts.text_at(starts), window_ids)
    item_counts = np.diff(unique_windows, append=len(items))[window_ids]
    docs, items = distinct_rows(
        np.repeat(docs, item_counts),
        items[concat_ranges(unique_windows[window_ids], item_counts)],
    )
    count_per_doc = partial(np.bincount, minlength=len(shard))
    spans = struct_array(start=span_starts - doc_offsets, end=span_ends - doc_offsets)
    return pa.record_batch(
        {
            "document": shard["document"],
            "n_words": texts.counts,
            "item_ids": list_array(item_ids.take(items), count_per_doc(docs)),
            "spans": list_array(spans, count_per_doc(span_docs)),
        }
    )


def _union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _find_longest_matches_in_shard(
    shard: pa.RecordBatch, search: SuffixSearch, item_ids: pa.Array
) -> pa.RecordBatch:
    texts = search.array.texts
    suffixes = search.array.suffixes
    starts = search.tests.word_positions()
    items = search.tests.text_at(starts)
    match_lengths, suffix_ranges = search.longest_matches(starts)
    max_lengths = np.ones(len(item_ids), np.int64)
    np.maximum.at(max_lengths, items, match_lengths)
    is_longest = match_lengths == max_lengths[items]
    low, high, items = distinct_rows(*suffix_ranges[:, is_longest], items[is_longest])

    # Find the earliest occurrence in each suffix range, by document id and then by position.
    doc_ids = shard["doc_id"].to_numpy()
    sorted_ids, id_ranks = np.unique(doc_ids, return_inverse=True)
    docs = texts.text_at(suffixes)
    packed_locations = (id_ranks[docs] << 32) + suffixes - texts.firsts[docs]
    earliest = np.array(
        [packed_locations[lo:hi].min() for lo, hi in zip(low, high)], np.int64
    )
    return pa.record_batch(
        {
            "item_id": item_ids.take(items),
            "words": max_lengths[items],
            "doc_id": sorted_ids[earliest >> 32],
            "doc_start": earliest & 0xFFFFFFFF,
        }
    )
