"""Spatially partition vectors into shards of bounded size.

The top levels of a KD-tree, split at the medians of a bounded sample, define at most
``2 ** MAX_DEPTH`` *regions*. Region sizes and tight bounding boxes are then computed over all
vectors. A region too large for one task, e.g. when a third of the vectors are identical, is salted
across several shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tripleloom.llm.arrays import lengths_to_offsets, run_start_mask
from tripleloom.llm.batches import Batches, as_bytes, rebatch_by_size
from tripleloom.llm.corpus import hash_sample, compute_num_tasks
from tripleloom.llm.words import to_binary_array
from tripleloom.storage.scratch import checkpoint_to_scratch

COMPONENTS_PER_SHARD = 4 * 1024**2
MAX_DEPTH = 10
# Sample limits: total components and vectors per region. They also cap the bounding box data.
SAMPLE_COMPONENTS, SAMPLE_PER_REGION = 2**21, 32

_CORNER_SCHEMA = "region long, points long, vector binary"


@dataclass(frozen=True)
class VectorCodec:
    """Encodes vectors as bytes, zero-padded to a fixed ``width``, in the narrowest dtype that fits."""

    width: int
    stored: type
    computed: type

    @classmethod
    def holding(cls, width: int, min_value: float, max_value: float) -> VectorCodec:
        """Build a codec for a value range, computing with Python ints if products could overflow."""
        if isinstance(min_value, float):
            return cls(width, np.float64, np.float64)
        int_dtypes = (np.int8, np.int16, np.int32, np.int64)
        storage_dtype = next(
            dtype
            for dtype in int_dtypes
            if max(max_value, -min_value - 1) <= np.iinfo(dtype).max
        )
        fits_int64 = max(max_value, -min_value) < math.sqrt(2**60 / width)
        return cls(width, storage_dtype, np.int64 if fits_int64 else object)

    def padded(self, vectors: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), self.stored)
        has_value = np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]
        matrix[has_value] = vectors.flatten().to_numpy()
        return matrix.astype(self.computed)

    def pack(self, matrix: np.ndarray) -> pa.Array:
        offsets = (
            np.arange(len(matrix) + 1) * self.width * np.dtype(self.stored).itemsize
        )
        return to_binary_array(matrix.astype(self.stored).tobytes(), offsets).cast(
            pa.binary()
        )

    def unpack(self, vectors: pa.Array) -> np.ndarray:
        values = np.frombuffer(b"".join(as_bytes(vectors)), self.stored)
        return values.reshape(-1, self.width).astype(self.computed)


@dataclass(frozen=True)
class RegionIndex:
    """The bounding boxes and shard ranges of the non-empty regions."""

    lows: np.ndarray
    highs: np.ndarray
    first_shards: np.ndarray

    @property
    def shards(self) -> int:
        return int(self.first_shards[-1])


def assign_shards(
    vectors: DataFrame, num_rows: int, packing: VectorCodec
) -> tuple[DataFrame, RegionIndex]:
    """Return each row's ``shard``, ``vec_id`` and packed ``vector``, along with the region index.

    ``num_rows`` is the row count of ``vectors`` and must be at least 1.
    """
    num_shards = compute_num_tasks(
        vectors.sparkSession, num_rows * (packing.width + 8), COMPONENTS_PER_SHARD
    )
    max_regions = max(1, SAMPLE_COMPONENTS // SAMPLE_PER_REGION // packing.width)
    depth = min((num_shards - 1).bit_length(), max_regions.bit_length() - 1, MAX_DEPTH)
    sample = hash_sample(vectors, num_rows, SAMPLE_PER_REGION << depth).toArrow()[
        "embedding"
    ]
    splits = _compute_median_splits(
        packing.padded(sample.combine_chunks()).astype(float), depth
    )

    assign_regions = partial(_assign_regions, splits=splits, packing=packing)
    with_region_df = vectors.mapInArrow(
        assign_regions, "region long, vec_id long, vector binary"
    )
    salted_df = checkpoint_to_scratch(
        with_region_df.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )
    compute_boxes = partial(_compute_bounding_boxes, packing=packing)
    points_df = salted_df.selectExpr("region", "1L AS points", "vector")
    corners_df = points_df.mapInArrow(compute_boxes, _CORNER_SCHEMA).repartition(
        "region"
    )
    merged_corners = corners_df.mapInArrow(compute_boxes, _CORNER_SCHEMA).toArrow()
    region_ids, sizes, lows, highs = _boxes(merged_corners.to_batches(), packing)

    shard_counts = np.zeros(2**depth, np.int64)
    shard_counts[region_ids] = np.maximum(1, np.round(sizes / num_rows * num_shards))
    first_shard, shard_count = (
        lit(lookup)[col("region").cast("int")]
        for lookup in (lengths_to_offsets(shard_counts), shard_counts)
    )
    sharded_df = salted_df.select(
        (first_shard + pmod("lot", shard_count)).alias("shard"), "vec_id", "vector"
    )
    return sharded_df, RegionIndex(
        lows, highs, lengths_to_offsets(shard_counts[region_ids])
    )


def _compute_median_splits(
    sample: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's widest axis and its median. Node n has children 2n + 1 and 2n + 2."""
    axes = np.zeros(2**depth - 1, int)
    medians = np.zeros(2**depth - 1)
    queue = [sample]
    for node in range(len(axes)):
        node_points = queue.pop(0)
        if len(node_points):
            axes[node] = np.ptp(node_points, axis=0).argmax()
            axis_values = node_points[:, axes[node]]
            # If the median equals the maximum, split just below it to separate that value.
            medians[node] = min(
                np.median(axis_values), np.nextafter(axis_values.max(), -math.inf)
            )
        is_above = node_points[:, axes[node]] > medians[node]
        queue += [node_points[~is_above], node_points[is_above]]
    return axes, medians


def _assign_regions(
    batches: Batches, splits: tuple[np.ndarray, np.ndarray], packing: VectorCodec
) -> Batches:
    axes, medians = splits
    for batch in rebatch_by_size(batches):
        points = packing.padded(batch["embedding"])
        row_idx = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(axes).bit_length()):
            nodes = 2 * nodes + 1 + (points[row_idx, axes[nodes]] > medians[nodes])
        columns = [nodes - len(axes), batch["vec_id"], packing.pack(points)]
        yield pa.record_batch(columns, ["region", "vec_id", "vector"])


def _compute_bounding_boxes(batches: Batches, packing: VectorCodec) -> Batches:
    """Reduce each region's vectors to the two corners of their bounding box.

    The corners span the same box, so this can be reapplied to merge partial results.
    """
    corners = []
    for batch in rebatch_by_size(batches):
        region_ids, sizes, lows, highs = _boxes([*corners, batch], packing)
        vectors = packing.pack(np.concatenate([lows, highs]))
        columns = [np.tile(region_ids, 2), np.append(sizes, 0 * sizes), vectors]
        corners = [pa.record_batch(columns, schema=batch.schema)]
    yield from corners


def _boxes(
    batches: list[pa.RecordBatch], packing: VectorCodec
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct region ids with their point counts and bounding box corners."""
    rows = pa.concat_batches(batches).sort_by("region")
    regions = rows["region"].to_numpy()
    vectors = packing.unpack(rows["vector"])
    region_starts = np.flatnonzero(run_start_mask(regions))
    corners = (
        ufunc.reduceat(vectors, region_starts) for ufunc in (np.minimum, np.maximum)
    )
    return (
        regions[region_starts],
        np.add.reduceat(rows["points"].to_numpy(), region_starts),
        *corners,
    )
