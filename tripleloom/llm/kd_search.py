"""Exact top-k vector search using one KD-tree per shard of candidates.

Candidates are spatially partitioned into shards (see :mod:`.kd_shards`), and queries are routed to
the shards in two passes. Each query first searches its home shard, one shard of the region with the
best distance bound. The kth distance found there prunes regions from the second pass, and is sent
with the query so that the remaining trees can prune nodes too. Each candidate is shuffled once per
pass, regardless of the number of queries.

Queries are processed in batches, so one matrix multiplication scores a leaf for all queries that
reach it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import IntegralType

from tripleloom.frames import create_local_df
from tripleloom.llm.arrays import splitmix64, run_start_mask
from tripleloom.llm.batches import Batches, rebatch_by_size
from tripleloom.llm.kd_shards import VectorCodec, assign_shards
from tripleloom.storage.scratch import checkpoint_to_scratch

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

POINTS_PER_LEAF = 256
QUERIES_PER_GROUP = 256
_MAX_TASKS = 1_000_000
_MAX_LONG = 2**63 - 1


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    *,
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product
    (descending) or the squared Euclidean distance (ascending), with ties broken by the smaller id.
    If both inputs hold integers, it is an exact long, clamped to that range; otherwise a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated but candidates are not, and different queries
    with the same id share one ranking. ``exclude_self`` skips candidates with the query's id.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive, and metric '{INNER_PRODUCT}' or '{EUCLIDEAN}'"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, sql_type
    ), _filter_valid_vectors(candidates, sql_type)
    spark, (num_candidates, codec) = queries.sparkSession, _profile_vectors(
        queries, candidates
    )
    if not num_candidates:
        return create_local_df(
            spark, [], f"query_id long, rank int, vec_id long, score {sql_type}"
        )
    sharded_df, regions = assign_shards(candidates, num_candidates, codec)
    searcher = _ShardSearcher(
        spark.sparkContext.broadcast(vars(regions)), codec, k, metric, exclude_self
    )

    def search_shards(routed_df: DataFrame) -> DataFrame:
        partitioned_df = _partition_by_shard(sharded_df, routed_df, regions.shards)
        return partitioned_df.mapInArrow(
            searcher.shards, f"query_id long, vec_id long, distance {sql_type}"
        )

    home_shards_df = queries.distinct().mapInArrow(
        searcher.homes, "query_id long, vector binary, home long"
    )
    queries_df = checkpoint_to_scratch(home_shards_df)
    null_limits = f"CAST(NULL AS {sql_type}) AS kth", "CAST(NULL AS long) AS kth_id"
    home_hits_df = checkpoint_to_scratch(
        search_shards(queries_df.selectExpr("*", "home AS shard", *null_limits))
    )
    kth_hits_df = _rank_hits(home_hits_df).where(col("rank") == k)
    with_limits_df = queries_df.join(
        kth_hits_df.selectExpr("query_id", "distance AS kth", "vec_id AS kth_id"),
        "query_id",
        "left",
    )
    ranges_df = with_limits_df.mapInArrow(
        searcher.prospects, f"{with_limits_df.schema.toDDL()}, first long, last long"
    )
    second_pass_df = ranges_df.selectExpr(
        "*", "explode(sequence(first, last)) AS shard"
    ).where("shard != home")
    top_k_df = _rank_hits(home_hits_df.union(search_shards(second_pass_df))).where(
        col("rank") <= k
    )
    score_expr = "0 - distance" if metric == INNER_PRODUCT else "distance"
    return top_k_df.selectExpr("query_id", "rank", "vec_id", f"{score_expr} AS score")


def _filter_valid_vectors(vectors: DataFrame, sql_type: str) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(embedding AS array<{sql_type}>) AS embedding",
    )
    return typed_df.where("vec_id IS NOT NULL AND forall(embedding, x -> x - x <=> 0)")


def _profile_vectors(
    queries: DataFrame, candidates: DataFrame
) -> tuple[int, VectorCodec]:
    """Return the candidate count and a codec that can encode the vectors of both inputs."""
    combined_df = queries.withColumn("rows", lit(0)).union(
        candidates.withColumn("rows", lit(1))
    )
    num_candidates, *vector_stats = combined_df.selectExpr(
        "sum(rows)",
        "greatest(max(size(embedding)), 1)",
        "least(min(array_min(embedding)), 0)",
        "greatest(max(array_max(embedding)), 0)",
    ).first()
    return num_candidates or 0, VectorCodec.holding(*vector_stats)


def _partition_by_shard(
    candidates: DataFrame, routed_df: DataFrame, num_shards: int
) -> DataFrame:
    """Co-locate each shard's candidates and queries in one partition, with candidates first."""
    queries_df = routed_df.selectExpr(
        "shard", "query_id AS vec_id", "vector", "kth", "kth_id", "1 AS asks"
    )
    combined_df = queries_df.unionByName(
        candidates.withColumn("asks", lit(0)), allowMissingColumns=True
    )
    return combined_df.repartition(
        min(num_shards, _MAX_TASKS), "shard"
    ).sortWithinPartitions("shard", "asks")


def _rank_hits(hits: DataFrame) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return hits.withColumn("rank", row_number().over(nearest_first))


@dataclass(frozen=True)
class _ShardSearcher:
    """The search steps that run on the executors."""

    regions: Broadcast
    packing: VectorCodec
    k: int
    metric: str
    exclude_self: bool

    def homes(self, queries: Batches) -> Batches:
        """Pack each query and assign it a home shard in the region with the best distance bound."""
        first_shards = self.regions.value["first_shards"]
        for batch in rebatch_by_size(queries):
            ids = batch["vec_id"].to_numpy()
            vectors = self.packing.padded(batch["embedding"])
            best_regions = np.zeros(len(ids), int)
            min_bounds = np.full(len(ids), math.inf)
            for region, bounds in enumerate(self._region_bounds(vectors)):
                best_regions[bounds < min_bounds], min_bounds = region, np.fmin(
                    bounds, min_bounds
                )
            shard_offsets = (
                splitmix64(ids.view(np.uint64)).view(np.int64)
                % np.diff(first_shards)[best_regions]
            )
            columns = [
                ids,
                self.packing.pack(vectors),
                first_shards[best_regions] + shard_offsets,
            ]
            yield pa.record_batch(columns, ["query_id", "vector", "home"])

    def prospects(self, queries: Batches) -> Batches:
        """Emit each query with the shard range of each region that could tie or beat its limit."""
        for batch in rebatch_by_size(queries):
            has_limit = batch["kth"].is_valid().to_numpy(zero_copy_only=False)
            limits = batch["kth"].fill_null(0).to_numpy()
            shard_ranges = pairwise(self.regions.value["first_shards"])
            region_bounds = self._region_bounds(self.packing.unpack(batch["vector"]))
            for (start, end), bounds in zip(shard_ranges, region_bounds):
                routed = batch.filter(~(has_limit & (bounds > limits)))
                routed = routed.append_column("first", pa.repeat(start, len(routed)))
                yield routed.append_column("last", pa.repeat(end - 1, len(routed)))

    def shards(self, batches: Batches) -> Batches:
        """Yield the query hits for each shard, building its tree lazily on the first query."""
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            buffered, tree = [], None
            for batch in shard_batches:
                if not batch["asks"][0].as_py():
                    buffered.append(
                        (
                            batch["vec_id"].to_numpy(),
                            self.packing.unpack(batch["vector"]),
                        )
                    )
                elif tree or buffered:
                    tree = tree or KdTree(
                        *map(np.concatenate, zip(*buffered)), self.metric
                    )
                    buffered = []
                    yield from self._hits(tree, batch)

    def _hits(self, tree: KdTree, queries: pa.RecordBatch) -> Batches:
        distance_type = queries["kth"].type
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": distance_type}
        )
        for start in range(0, len(queries), QUERIES_PER_GROUP):
            group = queries.slice(start, QUERIES_PER_GROUP)
            query_ids = group["vec_id"].to_numpy()
            vectors = self.packing.unpack(group["vector"])
            kth_hits = zip(group["kth"].to_pylist(), group["kth_id"].to_pylist())
            limits = [
                None if kth is None else (kth, kth_id) for kth, kth_id in kth_hits
            ]
            skip_ids = query_ids if self.exclude_self else None
            query_idx, ids, distances = tree.search(vectors, self.k, limits, skip_ids)
            yield pa.record_batch([query_ids[query_idx], ids, distances], schema=schema)

    def _region_bounds(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        boxes = zip(self.regions.value["lows"], self.regions.value["highs"])
        return (_compute_box_distances(box, queries, self.metric) for box in boxes)


def _split_batches_by_shard(batches: Batches) -> Batches:
    """Split batches so that each holds only candidates or only queries, from a single shard."""
    for batch in rebatch_by_size(batches):
        is_run_start = run_start_mask(
            batch["shard"].to_numpy(), batch["asks"].to_numpy()
        )
        yield from (
            batch[a:b] for a, b in pairwise([*np.flatnonzero(is_run_start), len(batch)])
        )


def _compute_box_distances(
    box: tuple[np.ndarray, np.ndarray], queries: np.ndarray, metric: str
) -> np.ndarray:
    """Return the minimum distance from each query to any point in a bounding box."""
    low, high = box
    if metric == INNER_PRODUCT:
        return _distances(np.where(queries > 0, high, low), queries, metric)
    return _distances(np.minimum(np.maximum(queries, low), high), queries, metric)


def _distances(points: np.ndarray, queries: np.ndarray, metric: str) -> np.ndarray:
    """Compute row-wise distances.

    Boxes and points use the same summation order, so rounding never makes a bound too tight.
    """
    terms = points * -queries if metric == INNER_PRODUCT else (points - queries) ** 2
    distances = terms.sum(axis=1)
    if distances.dtype == object:
        return np.clip(distances, -_MAX_LONG, _MAX_LONG).astype(np.int64)
    return distances


class KdTree:
    """A KD-tree split at the median of the widest axis, with a tight bounding box per node.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``, and all leaves have the same depth. Distance
    is the squared Euclidean distance or the negated inner product, so smaller is always better.
    Ties are broken by a point's *place*, its index in the sorted ids.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, metric: str):
        id_order = np.argsort(ids)
        self._ids, self._metric = ids[id_order], metric
        self._first_leaf = 2 ** ((len(ids) - 1) // POINTS_PER_LEAF).bit_length() - 1
        self._leaves = []
        self._boxes = []
        self._least_places = []
        places_by_node = [np.arange(len(ids))]
        for node in range(2 * self._first_leaf + 1):
            places = places_by_node[node]
            node_points = points[id_order[places]]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            self._boxes.append((low, high))
            self._least_places.append(int(places.min()))
            if node < self._first_leaf:
                split_order = np.argsort(
                    node_points[:, np.argmax(high - low)], kind="stable"
                )
                places_by_node += np.array_split(places[split_order], 2)
            else:
                self._leaves.append((places, node_points))
        self.leaves_visited = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        limits: Sequence[tuple | None] = (),
        skip_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` hits in rank order, as query indices, ids and distances.

        A query's limit is an exclusive (distance, id) upper bound from an earlier search. Nodes are
        visited best-first, and only for the queries whose kth hit they could still improve.
        """
        top_k = _TopKHits(
            *self._starting_limits(queries, limits), min(k, len(self._ids))
        )
        frontier = []

        def push_node(node: int, query_idx: np.ndarray) -> None:
            bounds = _compute_box_distances(
                self._boxes[node], queries[query_idx], self._metric
            )
            heapq.heappush(
                frontier,
                (bounds.min(), self._least_places[node], node, query_idx, bounds),
            )

        push_node(0, np.arange(len(queries)))
        distance_fn = (
            self._by_product if self._products_are_exact(queries) else self._one_by_one
        )
        while frontier:
            _, min_place, node, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[top_k.could_gain(query_idx, bounds, min_place)]
            if not len(query_idx):
                continue
            if node < self._first_leaf:
                push_node(2 * node + 1, query_idx)
                push_node(2 * node + 2, query_idx)
                continue
            self.leaves_visited += len(query_idx)
            places, points = self._leaves[node - self._first_leaf]
            distances = distance_fn(points, queries[query_idx])
            can_improve = top_k.could_gain(query_idx, distances.min(axis=1), min_place)
            query_idx, distances = query_idx[can_improve], distances[can_improve]
            allowed = skip_ids is None or self._ids[places] != skip_ids[query_idx, None]
            top_k.add(query_idx, distances, places, allowed)
        query_idx, places, distances = top_k.found()
        return query_idx, self._ids[places], distances

    def _starting_limits(
        self, queries: np.ndarray, limits: Sequence[tuple | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert limits to distances and places. A missing limit sorts after every point."""
        distances = np.full(
            len(queries), math.inf if queries.dtype.kind == "f" else _MAX_LONG
        )
        places = np.full(len(queries), len(self._ids))
        for row, limit in enumerate(limits):
            if limit:
                distances[row], places[row] = limit[0], self._ids.searchsorted(limit[1])
        return distances, places

    def _products_are_exact(self, queries: np.ndarray) -> bool:
        """Check that all sums are integers below 2 ** 53, which doubles add exactly in any order."""
        if queries.dtype.kind != "i":
            return False
        max_abs = max(
            int(np.abs(values).max()) for values in (queries, *self._boxes[0])
        )
        return queries.shape[1] * (2 * max_abs) ** 2 < 2**53

    def _by_product(self, points: np.ndarray, queries: np.ndarray) -> np.ndarray:
        negated_products = -queries.astype(float) @ points.astype(float).T
        if self._metric == INNER_PRODUCT:
            return negated_products
        return (
            (queries**2).sum(axis=1, keepdims=True)
            + 2 * negated_products
            + (points**2).sum(axis=1)
        )

    def _one_by_one(self, points: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.array([_distances(points, query, self._metric) for query in queries])


class _TopKHits:
    """The ``k`` smallest (distance, place) pairs per query. Empty slots hold the query's limit."""

    def __init__(self, distances: np.ndarray, places: np.ndarray, k: int):
        self._limits = distances[:, None], places[:, None]
        self._distances, self._places = (
            limit.repeat(k, axis=1) for limit in self._limits
        )

    def could_gain(
        self, query_idx: np.ndarray, bounds: np.ndarray, min_place: int
    ) -> np.ndarray:
        """Return a mask of queries that could improve, given lower bounds on distance and place."""
        kth_distance = self._distances[query_idx, -1]
        kth_place = self._places[query_idx, -1]
        return ~(
            (bounds > kth_distance)
            | (bounds == kth_distance) & (min_place >= kth_place)
        )

    def add(
        self,
        query_idx: np.ndarray,
        distances: np.ndarray,
        places: np.ndarray,
        allowed: np.ndarray | bool,
    ) -> None:
        """Merge each query's row of distances into its top k, where ``allowed`` is true."""
        distances, places = (
            np.hstack(
                [
                    current[query_idx],
                    np.where(allowed, new.astype(current.dtype), limit[query_idx]),
                ]
            )
            for current, new, limit in zip(
                (self._distances, self._places), (distances, places), self._limits
            )
        )
        top_k_idx = np.lexsort((places, distances))[:, : self._places.shape[1]]
        self._distances[query_idx] = np.take_along_axis(distances, top_k_idx, axis=1)
        self._places[query_idx] = np.take_along_axis(places, top_k_idx, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, place and distance of every hit."""
        is_hit = (self._distances != self._limits[0]) | (
            self._places != self._limits[1]
        )
        return np.nonzero(is_hit)[0], self._places[is_hit], self._distances[is_hit]
