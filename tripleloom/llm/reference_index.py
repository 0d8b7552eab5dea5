"""Finds the reference blocks that a document must be factored against.

Every document is split into reference blocks: block ``b`` holds the windows that start between word
``b * block_words`` and the next block. Factoring each document against every earlier block would be
quadratic and would rarely find a match. Instead, blocks are indexed by the fingerprints of all
their windows, and each window of a document is linked to one earlier block that contains it.

Fingerprints are grouped into packets and partitioned into buckets by a radix shuffle: a task writes
to at most ``FAN_OUT`` routes, and each further factor of ``FAN_OUT`` in the bucket count adds a
shuffle. This keeps packets full and the cost per gigabyte of a shuffle constant at any scale.

A fingerprint consists of its first route and a 64-bit tag, computed by independent hashes. In 100
TB of text about three windows in 10^9 collide with a different window, and proportionally fewer in
smaller corpora. Collisions can cause false negatives but never false positives, because factoring
compares the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tripleloom.llm.arrays import (
    distinct_rows,
    run_start_indices,
    splitmix64,
    run_start_mask,
)
from tripleloom.llm.batches import Batches, as_bytes, rebatch_by_size
from tripleloom.llm.corpus import (
    select_texts_with_id,
    compute_num_tasks,
    total_text_bytes,
)
from tripleloom.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    to_binary_array,
    compute_window_hashes,
)

TEXT_BYTES_PER_TASK = 24 * 1024**2
BUCKETS_PER_TASK = 8
FAN_OUT = 1024
ENTRIES_PER_MERGE = 500_000

_PACKET_SCHEMA = "route long, lane long, tags binary, holders binary, links binary"
_LINK_COLUMNS = ["doc_id", "reference_id", "block"]
_NO_LINKS = np.zeros((0, len(_LINK_COLUMNS)), np.int64)
_PREFILTER_BITS = 23


class _WindowEntries(NamedTuple):
    """Each window's next radix digit (``turn``), hash tag, and source document and block."""

    turn: np.ndarray
    tag: np.ndarray
    doc_id: np.ndarray
    block: np.ndarray

    def take(self, rows) -> _WindowEntries:
        return _WindowEntries(*(column[rows] for column in self))


# Window entries, plus links found in earlier stages that are passed through unchanged.
_Payload = tuple[_WindowEntries, np.ndarray]


class RadixPlan(NamedTuple):
    """A shuffle plan for ``fan_out ** shuffles`` buckets. A *route* is a bucket id prefix."""

    fan_out: int
    shuffles: int

    @classmethod
    def to_reach(cls, buckets: int) -> RadixPlan:
        shuffles = next(n for n in count(1) if FAN_OUT**n >= buckets)
        return cls(math.ceil(buckets ** (1 / shuffles)), shuffles)


def find_reference_links(
    docs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return distinct ``(doc_id, reference_id, block)`` links with ``reference_id < doc_id``.

    Every window that a document shares with an earlier document is in one of its linked blocks.
    """
    texts = select_texts_with_id(docs)
    num_tasks = compute_num_tasks(
        docs.sparkSession, total_text_bytes(texts), TEXT_BYTES_PER_TASK
    )
    radix = RadixPlan.to_reach(num_tasks * BUCKETS_PER_TASK)
    index_fn = partial(
        index_windows, width=min_words, block_words=block_words, radix=radix
    )
    packets = texts.mapInArrow(index_fn, _PACKET_SCHEMA)
    # A deterministic sort order ensures that a retried task produces identical packets.
    sort_keys = "route", xxhash64("tags", "holders", "links")
    for remaining_shuffles in range(radix.shuffles - 1, 0, -1):
        shuffled = packets.repartition(num_tasks, "route", "lane").sortWithinPartitions(
            *sort_keys
        )
        forward_fn = partial(
            _forward_packets, radix=RadixPlan(radix.fan_out, remaining_shuffles)
        )
        packets = shuffled.mapInArrow(forward_fn, _PACKET_SCHEMA)
    by_bucket = packets.repartition(num_tasks, "route").sortWithinPartitions("route")
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return by_bucket.mapInArrow(_link_buckets, schema).distinct()


def index_windows(
    batches: Batches, width: int, block_words: int, radix: RadixPlan
) -> Batches:
    """Fingerprint the documents' windows and yield the packets for the first shuffle."""

    def fingerprint_windows(batch: pa.RecordBatch) -> _Payload:
        words = TokenizedTexts(as_bytes(batch["text"]), WHITESPACE)
        (starts, doc_indices), hashes = words.windows(width), words.hashes()
        return (
            _WindowEntries(
                (
                    compute_window_hashes(hashes, width, seed=1)[starts] % radix.fan_out
                ).astype(np.uint16),
                compute_window_hashes(hashes, width, seed=2)[starts],
                batch["doc_id"].to_numpy()[doc_indices],
                ((starts - words.offsets[doc_indices]) // block_words).astype(np.int32),
            ),
            _NO_LINKS,
        )

    for payloads in _batch_payloads(map(fingerprint_windows, rebatch_by_size(batches))):
        yield _build_packets(*_merge_payloads(payloads), 0, radix)


def _forward_packets(batches: Batches, radix: RadixPlan) -> Batches:
    """Split each route's entries into new packets by the next radix digit of their hashed tags."""
    for route, route_payloads in _group_by_route(batches):
        for entries, links in map(_merge_payloads, _batch_payloads(route_payloads)):
            digits = splitmix64(entries.tag + radix.shuffles) % radix.fan_out
            yield _build_packets(
                entries._replace(turn=digits.astype(np.uint16)), links, route, radix
            )


def _link_buckets(batches: Batches) -> Batches:
    """Yield each bucket's links, merging incrementally so only distinct fingerprints are kept."""
    for _, bucket_payloads in _group_by_route(batches):
        merged = []
        for payloads in _batch_payloads(bucket_payloads):
            earliest, links = _merge_payloads(merged + payloads)
            merged = [(earliest, _NO_LINKS)]
            yield pa.record_batch(list(links.T), _LINK_COLUMNS)


def _batch_payloads(loads: Iterable[_Payload]) -> Iterator[list[_Payload]]:
    """Group payloads into batches large enough to merge efficiently. Every batch has entries."""
    batch, size = [], 0
    for entries, links in loads:
        batch.append((entries, links))
        size += len(entries.tag) + len(links)
        if size >= ENTRIES_PER_MERGE:
            yield batch
            batch, size = [], 0
    if size:
        yield batch


def _merge_payloads(loads: list[_Payload]) -> _Payload:
    entries, links = zip(*loads)
    earliest, new_links = _deduplicate_entries(
        _WindowEntries(*map(np.concatenate, zip(*entries)))
    )
    return earliest, np.concatenate([new_links, *links])


def _deduplicate_entries(entries: _WindowEntries) -> _Payload:
    """Return the earliest entry for each fingerprint, and links to it from later documents.

    Any earlier document is a valid reference, so this can be applied to any subset of the entries
    and again to the result. Frequent windows are therefore deduplicated before the shuffle.
    """
    tags = np.sort(entries.tag)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[tags[1:][tags[1:] == tags[:-1]] & len(prefilter) - 1] = True
    rows = np.flatnonzero(prefilter[entries.tag.view(np.int64) & len(prefilter) - 1])
    rows = rows[
        np.lexsort((entries.doc_id[rows], entries.turn[rows], entries.tag[rows]))
    ]
    is_run_start = run_start_mask(entries.tag[rows], entries.turn[rows])
    duplicates = rows[~is_run_start]
    earliest = rows[run_start_indices(is_run_start)][~is_run_start]
    columns = distinct_rows(
        entries.doc_id[duplicates], entries.doc_id[earliest], entries.block[earliest]
    )
    links = np.stack(columns, axis=1)
    keep_mask = np.ones(len(entries.tag), bool)
    keep_mask[duplicates] = False
    return entries.take(keep_mask), links[links[:, 0] != links[:, 1]]


def _build_packets(
    entries: _WindowEntries, links: np.ndarray, route: int, radix: RadixPlan
) -> pa.RecordBatch:
    """Build one packet per radix digit: about 9 bytes per window, versus 40 as separate rows.

    A route that still covers many buckets is salted with as many *lanes* to spread it across tasks.
    """
    entries = entries.take(np.argsort(entries.turn, kind="stable"))
    starts = np.flatnonzero(run_start_mask(entries.turn))
    offsets = np.append(starts, len(entries.tag))
    locations = np.stack([entries.doc_id, entries.block])
    deltas = np.diff(locations, prepend=0)
    deltas[:, starts] = locations[:, starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    link_offsets = (
        np.arange(len(offsets))
        * len(links)
        // len(starts)
        * links.itemsize
        * links.shape[1]
    )
    num_lanes = radix.fan_out ** (radix.shuffles - 1)
    return pa.record_batch(
        {
            "route": route * radix.fan_out + entries.turn[starts].astype(np.int64),
            "lane": (np.add.reduceat(entries.tag, starts) % num_lanes).astype(np.int64),
            "tags": to_binary_array(
                entries.tag.astype("<u8").tobytes(), 8 * offsets
            ).cast(pa.binary()),
            "holders": [
                compress(deltas[:, start:end].tobytes())
                for start, end in pairwise(offsets)
            ],
            "links": to_binary_array(links.tobytes(), link_offsets).cast(pa.binary()),
        }
    )


def _group_by_route(batches: Batches) -> Iterator[tuple[int, Iterator[_Payload]]]:
    packets = (
        packet for batch in rebatch_by_size(batches) for packet in batch.to_pylist()
    )
    return (
        (route, map(_decode_packet, group))
        for route, group in groupby(packets, itemgetter("route"))
    )


def _decode_packet(packet: dict) -> _Payload:
    deltas = np.frombuffer(zstandard.decompress(packet["holders"]), np.int64).reshape(
        2, -1
    )
    tags = np.frombuffer(packet["tags"], "<u8")
    entries = _WindowEntries(np.zeros(len(tags), bool), tags, *deltas.cumsum(axis=1))
    return entries, np.frombuffer(packet["links"], np.int64).reshape(
        -1, len(_LINK_COLUMNS)
    )
