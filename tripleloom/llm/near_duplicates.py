"""Clusters near-duplicate documents by word shingle similarity, using b-bit MinHash.

1. Sketch every document in one scan, and keep one representative per distinct shingle set.
2. Compare each representative with its top few candidates among those sharing an LSH band. Matches
   are verified on the full shingle sets, and merge most of each cluster into one component.
3. Verify all remaining candidate pairs, skipping those already in the same component, so no edge
   that would merge two components is missed. See :mod:`tripleloom.llm.band_tiles`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size, struct

from tripleloom.llm import band_tiles
from tripleloom.llm.arrays import lengths_to_offsets
from tripleloom.llm.batches import Batches, as_bytes, rebatch_by_size, list_array
from tripleloom.llm.corpus import anti_join_keys
from tripleloom.llm.minhash import SimilarityConfig, compute_shingle_sets
from tripleloom.operators.components import find_canonical_nodes
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import Snapshot, checkpoint_to_scratch, snapshot

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"
)
_LINKS_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with
    that id is ``kept``. See :func:`~tripleloom.llm.minhash.compute_shingle_sets` for how texts are
    shingled. A text that is null or has no words matches nothing. A row with a null id also matches
    nothing; it is kept and has a null component. Rows that share an id are treated as one node and
    get the same result.
    """
    texts_df = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    sketches_df = checkpoint_to_scratch(
        texts_df.mapInArrow(partial(_compute_sketches, rule=similarity), _SKETCH_SCHEMA)
    )
    eligible_df = sketches_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first_doc = F.min(struct("doc_id", "n_shingles", "signature", "buckets")).alias(
        "first"
    )
    representatives_df = checkpoint_to_scratch(
        eligible_df.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )

    exact_matches_df = equi_join(
        eligible_df.selectExpr("digest", "doc_id AS node"),
        representatives_df.selectExpr("digest", "doc_id AS canonical"),
        ["digest"],
    )
    edges_df = exact_matches_df.select("node", "canonical").where("node != canonical")
    components_df = find_canonical_nodes(
        edges_df.union(_find_similar_pairs(representatives_df, texts_df, similarity))
    )
    labelled_df = equi_join(
        sketches_df.select("doc_id", "n_shingles"),
        components_df.toDF("doc_id", "least"),
        ["doc_id"],
        "left",
    )
    return labelled_df.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(least = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    Kept rows with the same id and text are deduplicated to a single row.
    """
    labelled_df = find_near_duplicates(docs, similarity).where("doc_id IS NOT NULL")
    id_counts_df = labelled_df.groupBy("doc_id", "kept").count()
    duplicate_ids = snapshot(
        id_counts_df.where("NOT kept OR count > 1"), repeated=count_if("kept")
    )
    unique_df = anti_join_keys(
        docs,
        col("doc_id"),
        duplicate_ids.part(duplicate_ids.frame.select("doc_id"), duplicate_ids.rows),
    )
    if not duplicate_ids.metrics["repeated"]:
        return unique_df
    repeated_df = docs.join(
        duplicate_ids.frame.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return unique_df.unionByName(repeated_df.dropDuplicates(["doc_id", "text"]))


def _find_similar_pairs(
    representatives_df: DataFrame, texts_df: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to give the same components as the full similarity graph."""
    bucket_members_df = band_tiles.find_colliding_buckets(representatives_df)
    member_count = coalesce(F.sum(size("members")), lit(0))
    top_candidates = snapshot(
        band_tiles.select_top_candidates(bucket_members_df, rule), listed=member_count
    )
    components_df = find_canonical_nodes(
        _verify_candidates(top_candidates, texts_df, rule)
    )
    remaining = snapshot(
        band_tiles.select_remaining_candidates(
            bucket_members_df, components_df, rule
        ).subtract(top_candidates.frame),
        listed=member_count,
    )
    return (
        components_df.union(_verify_candidates(remaining, texts_df, rule))
        if remaining.rows
        else components_df
    )


def _verify_candidates(
    candidates: Snapshot, texts_df: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Co-locate the texts of each candidate group and compare their full shingle sets."""
    keyed_df = candidates.frame.selectExpr(
        "*", "unhex(md5(to_json(struct(members, seekers)))) AS trial"
    )
    members_df = keyed_df.selectExpr(
        "trial", "seekers", "posexplode(members) AS (place, doc_id)"
    )
    candidate_texts_df = candidates.part(
        members_df, candidates.metrics["listed"]
    ).prefilter(texts_df, ["doc_id"], ["doc_id"])
    partitioned_df = equi_join(members_df, candidate_texts_df, ["doc_id"]).repartition(
        "trial"
    )
    sorted_df = partitioned_df.sortWithinPartitions("trial", "place").selectExpr(
        "trial", "doc_id", "place < seekers AS seeks", "text"
    )
    verify_batches = partial(_verify_candidate_batches, rule=rule)
    return checkpoint_to_scratch(
        sorted_df.mapInArrow(verify_batches, "one long, other long")
    )


def _compute_sketches(batches: Batches, rule: SimilarityConfig) -> Batches:
    for batch in rebatch_by_size(batches):
        shingle_sets = compute_shingle_sets(as_bytes(batch["text"]), rule.shingle_words)
        placeholder = np.zeros(1, np.uint64)
        band_keys, signatures = rule.minhash.sketch(
            [s if len(s) else placeholder for s in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in shingle_sets],
                "digest": [xxhash.xxh3_128_digest(s) for s in shingle_sets],
                "signature": [signature.tobytes() for signature in signatures],
                "buckets": list_array(
                    band_keys.ravel(), np.full(len(shingle_sets), rule.minhash.bands)
                ),
            }
        )


def _verify_candidate_batches(batches: Batches, rule: SimilarityConfig) -> Batches:
    def iter_members() -> Iterator[tuple]:
        for batch in rebatch_by_size(batches):
            shingle_sets = compute_shingle_sets(
                as_bytes(batch["text"]), rule.shingle_words
            )
            yield from zip(
                *(batch[name].to_pylist() for name in ("trial", "doc_id", "seeks")),
                shingle_sets,
            )

    def iter_edges() -> Iterator[dict]:
        for _, group in groupby(iter_members(), itemgetter(0)):
            _, doc_ids, is_query, shingle_sets = zip(*group)
            for i, j in _find_spanning_links(shingle_sets, sum(is_query), rule):
                yield {"one": doc_ids[i], "other": doc_ids[j]}

    edges = iter_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(edge_batch)


def _find_spanning_links(
    shingle_sets: Sequence[np.ndarray], n_queries: int, rule: SimilarityConfig
) -> Iterator[tuple]:
    """Compare the first ``n_queries`` sets with all later sets; yield edges that merge components."""
    sizes = np.array([len(s) for s in shingle_sets])
    labels = np.arange(len(shingle_sets))
    for i, overlaps in zip(range(n_queries), _iter_intersection_sizes(shingle_sets)):
        is_match = rule.reached_by(overlaps, sizes[i] + sizes[i + 1 :] - overlaps) & (
            overlaps > 0
        )
        matches = i + 1 + np.flatnonzero(is_match)
        while len(matches := matches[labels[matches] != labels[i]]):
            labels[labels == labels[matches[0]]] = labels[i]
            yield i, matches[0]


def _iter_intersection_sizes(
    shingle_sets: Sequence[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield, for each set, the size of its intersection with every later set.

    The sets are very similar, so each is first reduced to a delta: its symmetric difference with
    the majority shingles. The symmetric difference of two sets equals that of their deltas.
    """
    if len(shingle_sets) == 2:
        yield np.array([len(np.intersect1d(*shingle_sets, assume_unique=True))])
        return
    sizes = np.array([len(s) for s in shingle_sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    majority_ids = np.flatnonzero(2 * counts > len(shingle_sets))
    id_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    deltas = [np.setxor1d(ids, majority_ids, assume_unique=True) for ids in id_sets]
    offsets = lengths_to_offsets([len(delta) for delta in deltas])
    flat_deltas = np.concatenate(deltas)
    in_delta = np.zeros(len(counts), bool)
    for i, delta in enumerate(deltas):
        later_offsets = offsets[i + 1 :]
        in_delta[delta] = True
        delta_overlaps = np.diff(
            np.flatnonzero(in_delta[flat_deltas[later_offsets[0] :]]).searchsorted(
                later_offsets - later_offsets[0]
            )
        )
        in_delta[delta] = False
        sym_diff_sizes = len(delta) + np.diff(later_offsets) - 2 * delta_overlaps
        yield (sizes[i] + sizes[i + 1 :] - sym_diff_sizes) // 2
