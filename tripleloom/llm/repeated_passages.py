"""Removes passages that also occur in an earlier document, using relative Lempel-Ziv parsing.

A document is parsed greedily into *factors*: the longest runs of words that occur in a reference
block, which is a slice of an earlier document (Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv
Compression of Genomes for Large-Scale Storage and Retrieval", 2010). Factors that are long enough
are duplicate spans. A greedy parse can split a duplicate between two factors, so the windows that
cross the end of each factor are checked too.

:mod:`tripleloom.llm.reference_index` prunes the blocks that cannot contribute additional spans.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    split,
    struct,
    transform,
    when,
)

from tripleloom.llm.arrays import splitmix64
from tripleloom.llm.batches import as_bytes, make_chunked_udf, list_array, struct_array
from tripleloom.llm.corpus import (
    semi_join_keys,
    releasing_shuffles,
    unique_column_name,
    anti_join_keys,
)
from tripleloom.llm.reference_index import find_reference_links
from tripleloom.llm.words import WHITESPACE, TokenizedTexts, compute_window_hashes
from tripleloom.operators.routing import equi_join
from tripleloom.storage import scratch
from tripleloom.storage.scratch import Snapshot, snapshot

Span = tuple[int, int]

_RESULT_TYPE = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"


def find_repeats(
    docs: DataFrame, min_words: int = 13, block_words: int = 64
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is among ``min_words`` consecutive words that also occur in the original text of a document with
    a smaller id. ``spans`` are the maximal removed word ranges, zero-based with an exclusive
    ``end``. Whitespace outside them is preserved.

    Repeats within a document are kept, and rows that share an id are not compared with each other.
    A row with a null id is neither deduplicated nor used as a reference. A null text becomes an
    empty string. ``block_words``, the size of reference blocks, does not affect the result.
    """
    unlinked, joined, blocks = _attach_reference_blocks(
        docs.select("doc_id", "text"), min_words, block_words
    )
    all_docs = joined.unionByName(unlinked, allowMissingColumns=True)
    return all_docs.withColumn("cut", _remove_repeated_spans(blocks, min_words)).select(
        "doc_id", "cut.*"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 13, block_words: int = 64
) -> DataFrame:
    """Remove repeated passages as in :func:`find_repeats`, preserving all input columns.

    Documents that lose every word are dropped, and those that lose none are returned unchanged. If
    an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    unlinked, joined, blocks = _attach_reference_blocks(docs, min_words, block_words)
    result_col = unique_column_name(joined, "_cut")
    deduped_docs = joined.withColumn(
        result_col, _remove_repeated_spans(blocks, min_words)
    )
    if "n_chars" in docs.columns:
        length = F.length(f"{result_col}.text").cast(docs.schema["n_chars"].dataType)
        is_modified = col(f"{result_col}.n_removed") > 0
        deduped_docs = deduped_docs.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    # Filter with explode: a plain predicate could be pushed down and run the costly UDF twice.
    remaining_text = expr(
        f"CASE WHEN {result_col}.n_removed = 0 THEN array(text) "
        f"WHEN {result_col}.n_removed < {result_col}.n_words THEN array({result_col}.text) END"
    )
    temp_cols = deduped_docs.columns[len(docs.columns) :]
    return (
        deduped_docs.withColumn("text", explode(remaining_text))
        .drop(*temp_cols)
        .union(unlinked)
    )


def _attach_reference_blocks(
    docs: DataFrame, min_words: int, block_words: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return unlinked documents, the rest joined to their reference blocks, and the blocks column.

    Unlinked documents have no reference blocks and are never shuffled. They are only split off
    when the linked ids are few enough to broadcast.
    """
    if min_words < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be positive")
    join_key = unique_column_name(docs)
    blocks_col = unique_column_name(docs, "_blocks")
    with releasing_shuffles(docs.sparkSession):
        links = snapshot(find_reference_links(docs, min_words, block_words))
    linked_ids = snapshot(links.frame.select("doc_id").distinct())
    doc_id = col("doc_id")
    unlinked, candidates = docs.limit(0), docs
    if linked_ids.rows <= scratch.MAX_BROADCAST_HASHES:
        unlinked = anti_join_keys(docs, doc_id, linked_ids)
        candidates = semi_join_keys(docs, doc_id, linked_ids)
    references = _collect_reference_blocks(docs, links, min_words, block_words).toDF(
        join_key, blocks_col
    )
    return (
        unlinked,
        candidates.join(references, doc_id == col(join_key), "left"),
        col(blocks_col),
    )


def _remove_repeated_spans(blocks: Column, min_words: int) -> Column:
    return make_chunked_udf(lambda: partial(_cut, min_words=min_words), _RESULT_TYPE)(
        "text", blocks
    )


def _collect_reference_blocks(
    docs: DataFrame, links: Snapshot, min_words: int, block_words: int
) -> DataFrame:
    """Collect the texts of each linked document's reference blocks, at most one per window."""
    required_blocks = snapshot(
        links.frame.groupBy("reference_id").agg(collect_set("block").alias("blocks"))
    )
    texts = docs.selectExpr("CAST(doc_id AS long) AS reference_id", "text")
    texts = required_blocks.prefilter(texts, ["reference_id"], ["reference_id"])
    words = array_remove(split("text", r"[\x20\x09-\x0D]+"), "")
    tokenized = equi_join(texts, required_blocks.join_side(), ["reference_id"]).select(
        "reference_id", "blocks", explode(array(words)).alias("words")
    )

    def extract_block(index: Column) -> Column:
        word_slice = F.slice(
            "words", (index * block_words + 1).cast("int"), block_words + min_words - 1
        )
        return struct(
            index.alias("block"), array_join(word_slice, " ").alias("passage")
        )

    passages = tokenized.select(
        "reference_id", inline(transform("blocks", extract_block))
    )
    linked_passages = equi_join(links.frame, passages, ["reference_id", "block"])
    return linked_passages.groupBy("doc_id").agg(collect_list("passage"))


def _cut(texts: pa.Array, blocks: pa.ListArray, min_words: int) -> pa.Array:
    output_texts = as_bytes(texts)
    words = TokenizedTexts(output_texts, WHITESPACE)
    block_counts = blocks.value_lengths().fill_null(0).to_numpy()
    linked_rows = np.flatnonzero(block_counts)
    parser = _ReferenceParser(
        [output_texts[row] for row in linked_rows],
        as_bytes(blocks.flatten()),
        block_counts[linked_rows],
        min_words,
    )
    spans = [[] for _ in output_texts]
    for text_index, row in enumerate(linked_rows):
        spans[row] = parser.duplicate_spans(text_index)
        output_texts[row] = b"".join(_iter_retained_segments(words, row, spans[row]))
    starts, ends = (
        np.array([span for row_spans in spans for span in row_spans], np.int64)
        .reshape(-1, 2)
        .T
    )
    return struct_array(
        text=pa.array(output_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=pa.array(
            [sum(end - start for start, end in row_spans) for row_spans in spans],
            pa.int64(),
        ),
        spans=list_array(
            struct_array(start=starts, end=ends),
            [len(row_spans) for row_spans in spans],
        ),
    )


def _iter_retained_segments(
    words: TokenizedTexts, row: int, spans: list[Span]
) -> Iterator[bytes]:
    """Yield the parts of a text that lie outside the spans.

    Whitespace after a span is removed with it, as is whitespace before a span that ends the text.
    """
    first_word = words.offsets[row]
    position = words.text_starts[row]
    for start, end in spans:
        segment = words.data[position : words.starts[first_word + start]]
        if end == words.counts[row]:
            yield segment.rstrip(WHITESPACE)
            return
        yield segment
        position = words.starts[first_word + end]
    yield words.data[position : words.text_starts[row + 1] - 1]


class _ReferenceParser:
    """Factors each text in a batch against its own reference blocks.

    Block suffixes are grouped by a hash of their first window and the index of the text they are
    linked to. A *seed* is a text position whose window matches such a group. Long factors can only
    start at seeds, so the parser skips all other positions.
    """

    def __init__(
        self,
        texts: list[bytes],
        blocks: list[bytes],
        block_counts: np.ndarray,
        min_words: int,
    ):
        words = TokenizedTexts(texts + blocks, WHITESPACE)
        word_ids = words.ids()
        starts, source_indices = words.windows(min_words)
        text_indices = np.arange(len(texts), dtype=np.uint64)
        target_indices = np.concatenate(
            [text_indices, np.repeat(text_indices, block_counts)]
        )
        keys = (
            compute_window_hashes(
                splitmix64(word_ids.astype(np.uint64) + 1), min_words
            )[starts]
            + target_indices[source_indices]
        )

        num_text_windows = np.searchsorted(source_indices, len(texts))
        order = num_text_windows + np.argsort(keys[num_text_windows:])
        self._index_keys = keys[order]
        self._index_ranges = np.stack(
            [starts[order], words.offsets[source_indices[order] + 1]], axis=1
        )
        positions = np.searchsorted(self._index_keys, keys[:num_text_windows])
        seeds = np.flatnonzero(
            np.append(self._index_keys, np.uint64(0))[positions]
            == keys[:num_text_windows]
        )
        self._seeds = starts[seeds].tolist()
        self._seed_keys = keys[seeds]

        self._symbols = word_ids.astype(">u4").tobytes()
        self._offsets = words.offsets.tolist()
        self._min_words = min_words
        self._longest_block = int(words.counts[len(texts) :].max(initial=0))
        self._sorted_groups: dict[int, list[bytes]] = {}

    def duplicate_spans(self, text: int) -> list[Span]:
        """Return the text's long factors, merged where they overlap or are adjacent."""
        offset, spans = self._offsets[text], []
        for start, end in self._long_factors(offset, self._offsets[text + 1]):
            should_merge = spans and start - offset <= spans[-1][1]
            spans.append(
                (spans.pop()[0] if should_merge else start - offset, end - offset)
            )
        return spans

    def _long_factors(self, start: int, end: int) -> Iterator[Span]:
        position = start
        while position < end:
            # Prefer a factor starting at this position, then one crossing it, then the next one.
            next_seed = bisect_right(self._seeds, position)
            crossing_seeds = range(
                bisect_right(self._seeds, position - self._min_words), next_seed
            )
            later_seeds = range(next_seed, bisect_left(self._seeds, end))
            factor = self._first_factor(
                crossing_seeds[::-1], end
            ) or self._first_factor(later_seeds, end)
            if factor is None:
                return
            yield factor
            position = factor[1]

    def _first_factor(self, seeds: range, end: int) -> Span | None:
        for seed in seeds:
            start = self._seeds[seed]
            query = self._slice(start, min(end, start + self._longest_block))
            suffixes = self._suffixes(self._seed_keys[seed])
            insertion_point = bisect_left(suffixes, query)
            neighbors = suffixes[max(insertion_point - 1, 0) : insertion_point + 1]
            length = max(
                (_count_common_prefix_words(query, suffix) for suffix in neighbors),
                default=0,
            )
            if length >= self._min_words:
                return start, start + length
        return None

    def _suffixes(self, key: np.uint64) -> list[bytes]:
        if key not in self._sorted_groups:
            low, high = (
                self._index_keys.searchsorted(key, side) for side in ("left", "right")
            )
            group = self._index_ranges[low:high].tolist()
            self._sorted_groups[key] = sorted(
                {self._slice(start, end) for start, end in group}
            )
        return self._sorted_groups[key]

    def _slice(self, start: int, end: int) -> bytes:
        return self._symbols[4 * start : 4 * end]


def _count_common_prefix_words(one: bytes, other: bytes) -> int:
    """Return the length of the common prefix of two byte strings, in four-byte symbols."""
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return (8 * size - difference.bit_length()) // 32
