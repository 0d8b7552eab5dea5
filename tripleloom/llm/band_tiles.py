"""MinHash LSH candidate generation: select the documents whose shingle sets must be compared.

Documents that share a band key fall into the same *bucket*. Buckets of any size are split into
bounded *tiles*, within which packed signatures are compared. Each tile emits *candidate lists*: an
array of ``members`` whose first ``seekers`` entries are query documents, each to be compared with
all later entries. A tile emits only a few entries per input document, however similar they all are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from tripleloom.llm.arrays import portions, concat_ranges, run_start_mask
from tripleloom.llm.batches import Batches, list_array, rebatch_by_key
from tripleloom.llm.minhash import SimilarityConfig
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import checkpoint_to_scratch, snapshot

# Target maximum size of one chunk of a bucket. A tile consists of one or two chunks.
CHUNK_MEMBERS, CHUNK_SHINGLES = 1024, 500_000
# Chunks shrink by this factor when searching for one good match rather than all matches.
_CHUNK_SPLIT_FACTOR = 4
_TOP_K_MATCHES = 3
_PAIRS_PER_STEP = 100_000
_TILE_COLUMNS = (
    "tile doc_id label n_shingles signature seeks offers is_outsider".split()
)


def find_colliding_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, joining signatures onto those rows only."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    sizes = snapshot(
        entries.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    collisions = equi_join(
        sizes.prefilter(entries, ["bucket"], ["bucket"]), sizes.frame, ["bucket"]
    )
    return checkpoint_to_scratch(
        equi_join(
            collisions, sketches.select("doc_id", "n_shingles", "signature"), ["doc_id"]
        )
    )


def select_top_candidates(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Pair each document with the top-k most similar lower-ID documents from its chunks."""
    num_chunks_sql = f"ceil(size * {_CHUNK_SPLIT_FACTOR} / {CHUNK_MEMBERS})"
    flags = (f"true AS {name}" for name in ("seeks", "offers", "is_outsider"))
    tiles = members.selectExpr(
        "*",
        f"xxhash64(bucket, {_chunk_assignment_sql(num_chunks_sql)}) AS tile",
        "doc_id AS label",
        *flags,
    )
    schema = "low long, high long, estimate double"
    pairs = _partition_by_tile(tiles).mapInArrow(
        partial(_select_top_matches, rule=rule), schema
    )
    rank = dense_rank().over(
        Window.partitionBy("high").orderBy(desc("estimate"), "low")
    )
    top_pairs = pairs.withColumn("place", rank).where(col("place") <= _TOP_K_MATCHES)
    distinct_pairs = top_pairs.select("high", "low").distinct()
    return distinct_pairs.selectExpr("array(low, high) AS members", "1L AS seekers")


def select_remaining_candidates(
    members: DataFrame, groups: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return candidates covering every likely pair that shares a bucket but not yet a group.

    Every such pair includes an *outsider*: a document outside the bucket's largest group. Each
    chunk of outsiders is therefore compared with each chunk of the bucket, which avoids a self-join
    of a very large group.
    """
    labelled = equi_join(members, groups.toDF("doc_id", "label"), ["doc_id"], "left")
    labelled = checkpoint_to_scratch(
        labelled.withColumn("label", coalesce("label", "doc_id"))
    )
    # Chunk capacity used by each member, in shingles.
    load = greatest("n_shingles", lit(CHUNK_SHINGLES // CHUNK_MEMBERS))
    group_loads = labelled.groupBy("bucket", "label").agg(
        F.sum(least(load, lit(CHUNK_SHINGLES))).alias("load")
    )
    bucket_stats = group_loads.groupBy("bucket").agg(
        expr(f"ceil(sum(load) / {CHUNK_SHINGLES}) AS chunks"),
        expr(f"ceil((sum(load) - max(load)) / {CHUNK_SHINGLES}) AS outsider_chunks"),
        expr("max(struct(load, label)).label AS largest"),
    )
    query_sql = f"""transform(sequence(0, chunks - 1), other ->
        struct(xxhash64(bucket, {_chunk_assignment_sql("outsider_chunks")}, other) AS tile, true AS seeks))"""
    target_sql = f"""transform(sequence(0, outsider_chunks - 1), other ->
        struct(xxhash64(bucket, other, {_chunk_assignment_sql("chunks")}) AS tile, false AS seeks))"""
    tiles = equi_join(
        labelled, bucket_stats.where("outsider_chunks > 0"), ["bucket"]
    ).selectExpr(
        "*",
        f"inline(if(label = largest, {target_sql}, concat({target_sql}, {query_sql})))",
        "label != largest AS is_outsider",
    )
    sorted_tiles = _partition_by_tile(tiles.withColumn("offers", ~col("seeks")))
    return sorted_tiles.mapInArrow(
        partial(_build_covering_candidates, rule=rule),
        "members array<long>, seekers long",
    )


def _chunk_assignment_sql(num_chunks_sql: str) -> str:
    """Return SQL that hash-partitions members into chunks, salted by bucket."""
    return f"pmod(xxhash64(bucket, doc_id), {num_chunks_sql})"


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return (
        tiles.select(_TILE_COLUMNS)
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, rule: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted query row indices, their likely matches in other groups, and similarities."""
    tile, doc_id, label, n_shingles, signature, is_query, is_target, is_outsider = (
        tiles[name].to_numpy(zero_copy_only=False) for name in _TILE_COLUMNS
    )
    signature = np.frombuffer(b"".join(signature), np.uint64).reshape(len(tiles), -1)
    min_estimate = rule.minhash.least_estimate(rule.threshold)
    query_rows = np.flatnonzero(is_query)
    target_rows = np.flatnonzero(is_target)
    target_starts = np.searchsorted(tile[target_rows], tile[query_rows], "left")
    target_counts = (
        np.searchsorted(tile[target_rows], tile[query_rows], "right") - target_starts
    )
    for batch_slice in portions(target_counts, _PAIRS_PER_STEP):
        left = np.repeat(query_rows[batch_slice], target_counts[batch_slice])
        right = target_rows[
            concat_ranges(target_starts[batch_slice], target_counts[batch_slice])
        ]
        # A pair of outsiders appears in both orders, so keep only the one with the higher query ID.
        should_compare = (label[left] != label[right]) & (
            ~is_outsider[right] | (doc_id[right] < doc_id[left])
        )
        left = left[should_compare]
        right = right[should_compare]
        estimate = rule.minhash.similarity(signature[left], signature[right])
        sizes = n_shingles[left], n_shingles[right]
        passes_size_filter = rule.reached_by(np.minimum(*sizes), np.maximum(*sizes))
        is_candidate = passes_size_filter & (estimate >= min_estimate)
        yield left[is_candidate], right[is_candidate], estimate[is_candidate]


def _select_top_matches(batches: Batches, rule: SimilarityConfig) -> Batches:
    for tiles in rebatch_by_key(batches, "tile"):
        doc_id = tiles["doc_id"].to_numpy()
        for left, right, estimate in _iter_candidate_pairs(tiles, rule):
            best = np.lexsort((-estimate, left))[run_start_mask(left)]
            yield pa.record_batch(
                {
                    "low": doc_id[right[best]],
                    "high": doc_id[left[best]],
                    "estimate": estimate[best],
                }
            )


def _build_covering_candidates(batches: Batches, rule: SimilarityConfig) -> Batches:
    """Yield each tile's candidate pairs or, if there are too many, one list of their documents."""
    for tiles in rebatch_by_key(batches, "tile"):
        doc_id, is_query = (
            tiles[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "seeks")
        )
        tile = np.cumsum(run_start_mask(tiles["tile"].to_numpy())) - 1
        pair_budget = np.bincount(tile)
        is_paired = np.zeros(len(tiles), bool)
        pairs = np.zeros((2, 0), int)
        for left, right, _ in _iter_candidate_pairs(tiles, rule):
            pair_budget -= np.bincount(tile[left], minlength=len(pair_budget))
            is_paired[left] = is_paired[right] = True
            pairs = np.hstack([pairs, [left, right]])
            pairs = pairs[:, pair_budget[tile[pairs[0]]] >= 0]
        ones = np.ones(pairs.shape[1], np.int64)
        yield _make_candidate_batch(
            np.sort(doc_id[pairs.T], axis=1).ravel(), 2 * ones, ones
        )

        for dense_tile in np.flatnonzero(pair_budget < 0):
            row_mask = is_paired & (tile == dense_tile)
            query_ids = np.unique(doc_id[row_mask & is_query])
            members = np.concatenate(
                [query_ids, np.setdiff1d(doc_id[row_mask], query_ids)]
            )
            yield _make_candidate_batch(members, [len(members)], [len(query_ids)])


def _make_candidate_batch(members, sizes, query_counts) -> pa.RecordBatch:
    return pa.record_batch(
        {"members": list_array(members, sizes), "seekers": query_counts}
    )
