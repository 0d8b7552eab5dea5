"""Reliable storage for intermediate results, tolerant of executor loss.

All data is written under the shared scratch directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripleloom.session import get_conf_bytes
from tripleloom.storage import files

Key = Column | str

# Hashes are 64 bits, so this limit caps the broadcast table at roughly 100 MB.
MAX_BROADCAST_HASHES = 2_000_000
# Per-partition size limit for the build side of a shuffle hash join, which cannot spill.
MAX_HASHED_BYTES = 256 * 1024**2
# A checkpoint inherits its plan's size estimate, which every join multiplies. In a long loop the
# estimate grows so large that planning stalls. Writing to Parquet resets it to the actual size.
ITERATIONS_PER_MATERIALIZATION = 5
MAX_REPEATED_SCANS = 6
MAX_PARTS = 12

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_BYTES_PER_FIELD = 16
# With more keys per 64-bit word, the bitmap's false positive rate would exceed about 40%.
_KEYS_PER_BITMAP_WORD = 32
_SCRATCH_DIR_LOCK = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        scratch_dir = (
            spark.conf.get(_CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        )
        if not scratch_dir:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that every executor can read and write."
                )
            scratch_dir = tempfile.mkdtemp(prefix="tripleloom-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.join_path(get_scratch_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint_to_scratch(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch directory, truncating its lineage."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_if_complex(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame if its plan has more than ``MAX_REPEATED_SCANS`` scans.

    Use in steps that reference their input more than once. Chaining such steps would otherwise
    double the plan size at each step.
    """
    num_scans = frame._jdf.queryExecution().analyzed().collectLeaves().size()
    return frame if num_scans <= MAX_REPEATED_SCANS else checkpoint_to_scratch(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache an expensive DataFrame while writing several outputs. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with the metrics collected while it was written."""

    frame: DataFrame
    rows: int
    size: int
    widest_row: int
    metrics: dict[str, Any] = field(default_factory=dict)

    def is_small(self) -> bool:
        """Return whether the measured size is within the session's broadcast threshold."""
        threshold = get_conf_bytes(
            self.frame.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size <= threshold

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small() else self.frame

    def lookup_side(self) -> DataFrame:
        """Like :meth:`join_side`, but may hint a shuffle hash join. Join keys must be unique.

        Unique keys partition evenly, so each task can build a hash table. The probe side is then
        streamed without sorting, and its skewed keys need no extra memory.
        """
        num_partitions = int(
            self.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if self.is_small() or self.size > num_partitions * MAX_HASHED_BYTES:
            return self.join_side()
        return self.frame.hint("shuffle_hash")

    def can_prefilter(self) -> bool:
        return self.rows <= MAX_BROADCAST_HASHES * _KEYS_PER_BITMAP_WORD

    def prefilter(
        self, large: DataFrame, key: Sequence[Key], snapshot_key: Sequence[Key]
    ) -> DataFrame:
        """Filter ``large`` during its scan to the rows whose ``key`` may be in this snapshot.

        False positives are possible, so an exact join must follow, but that join no longer shuffles
        the whole table. Only key hashes are broadcast or, above ``MAX_BROADCAST_HASHES`` rows, a
        bitmap of that many words. If the bitmap would be saturated, ``large`` is returned as is.
        """
        if not self.can_prefilter():
            return large
        if self.rows > MAX_BROADCAST_HASHES:
            (probe_word, probe_bit), (build_word, build_bit) = _get_bitmap_position(
                key
            ), _get_bitmap_position(snapshot_key)
            bitmap_df = (
                self.frame.groupBy(build_word)
                .agg(bit_or(build_bit))
                .toDF("_word", "_bits")
            )
            is_set = (probe_word == col("_word")) & (
                probe_bit.bitwiseAND(col("_bits")) != 0
            )
            return large.join(broadcast(bitmap_df), is_set, "left_semi")
        hashes_df = broadcast(
            self.frame.select(xxhash64(*snapshot_key).alias("_wanted"))
        )
        return large.join(hashes_df, xxhash64(*key) == col("_wanted"), "left_semi")

    def part(self, subset_df: DataFrame, max_rows: int) -> Snapshot:
        """Wrap a subset of the rows in a snapshot whose row count and size are upper bounds."""
        size = min(self.size, max_rows * self.widest_row)
        return Snapshot(subset_df, max_rows, size, self.widest_row)

    def union(self, other: Snapshot) -> Snapshot:
        return Snapshot(
            self.frame.unionByName(other.frame),
            self.rows + other.rows,
            self.size + other.size,
            max(self.widest_row, other.widest_row),
        )


def _get_bitmap_position(key: Sequence[Key]) -> tuple[Column, Column]:
    """Return the key's word index in the bitmap and its bit mask within that word."""
    key_hash = xxhash64(*key)
    bit_mask = call_function(
        "shiftleft", expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 6) % MAX_BROADCAST_HASHES, bit_mask


class SnapshotAccumulator:
    """Accumulates the results of an iterative algorithm as per-iteration snapshots.

    Size-tiered compaction bounds the number of snapshots: recent ones are merged once their total
    size reaches that of the preceding one. Each row is thus rewritten only a few times, even in
    long loops.
    """

    def __init__(self, initial: Snapshot):
        self._parts = [initial]

    def add(self, part: Snapshot) -> None:
        if part.rows:
            self._parts.append(part)
        if len(self._parts) > MAX_PARTS:
            start = find_compaction_start([p.size for p in self._parts])
            merged = reduce(Snapshot.union, self._parts[start:])
            self._parts[start:] = [
                snapshot(merged.frame, ITERATIONS_PER_MATERIALIZATION)
            ]

    def whole(self) -> Snapshot:
        return reduce(Snapshot.union, self._parts)


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first part no larger than all later parts combined, or else -2."""
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])), -2
    )


def snapshot(frame: DataFrame, loop_pass: int = 0, **metrics: Column) -> Snapshot:
    """Materialize the DataFrame, collecting its size and the given aggregates in the same job.

    Loops should pass their 1-based iteration number as ``loop_pass`` to keep planning cheap.
    """
    spark = frame.sparkSession
    observation = Observation()
    observed_df = frame.observe(
        observation,
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({row_size_sql(frame)}), 0) AS size"),
        expr(f"coalesce(max({row_size_sql(frame)}), 0) AS widest_row"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    if loop_pass and loop_pass % ITERATIONS_PER_MATERIALIZATION == 0:
        location = new_scratch_path(spark, "pass")
        observed_df.write.parquet(location)
        materialized_df = spark.read.schema(frame.schema).parquet(location)
    else:
        materialized_df = checkpoint_to_scratch(observed_df)
    metric_values = observation.get
    size_stats = [metric_values.pop(name) for name in ("rows", "size", "widest_row")]
    return Snapshot(materialized_df, *size_stats, metric_values)


def measure_size_bytes(frame: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size in bytes in one scan, without materializing it."""
    return frame.selectExpr(f"coalesce(sum({row_size_sql(frame)}), 0)").first()[0]


def row_size_sql(frame: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in bytes."""
    return " + ".join(
        _value_size_sql(f"`{column.name}`", column.dataType) for column in frame.schema
    )


def _value_size_sql(value: str, value_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes within a row."""
    match value_type:
        case StringType() | BinaryType():
            content_size = f"octet_length({value})"
        case StructType():
            content_size = " + ".join(
                _value_size_sql(f"{value}.`{f.name}`", f.dataType) for f in value_type
            )
        case ArrayType():
            item_size = _value_size_sql("item", value_type.elementType)
            content_size = (
                f"aggregate({value}, 0L, (total, item) -> total + {item_size})"
            )
        case _:
            content_size = "0"
    return f"{_BYTES_PER_FIELD}L + coalesce({content_size}, 0)"
