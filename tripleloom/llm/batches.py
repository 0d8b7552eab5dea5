"""Utilities for passing Arrow batches to Python UDFs in size-bounded chunks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tripleloom.llm.arrays import lengths_to_offsets, portions, run_start_mask
from tripleloom.session import DEFAULT_SETTINGS

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[..., pa.Array]

# A transform's intermediate arrays take roughly 30x the memory of its input text.
CHUNK_BYTES = 2 * 1024**2
_BYTES_PER_VALUE = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONF, DEFAULT_SETTINGS[_BATCH_BYTES_CONF])
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONF)


def make_chunked_udf(
    transform_factory: Callable[[], BatchTransform],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that creates one transform per task and applies it chunk by chunk."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            for chunk in rebatch_by_size(
                [pa.RecordBatch.from_struct_array(batch)], chunk_bytes
            ):
                yield transform(*chunk.columns)

    udf = arrow_udf(evaluate, result_type)
    return lambda *columns: udf(struct(*columns))


def get_or_build_on_worker(broadcast: Broadcast, build: Callable[[Any], Any]) -> Any:
    """Return ``build(broadcast.value)``, cached on the worker's broadcast object.

    Later tasks reuse the result, which matters for libraries that leak memory with each instance.
    """
    if not hasattr(broadcast, "built"):
        broadcast.built = build(broadcast.value)
    return broadcast.built


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield rows in order, in batches of about ``max_bytes``. Larger rows get their own batch."""
    for batch in batches:
        for row_slice in portions(sum(map(_sizes, batch.columns)), max_bytes):
            yield batch[row_slice]
        _release_free_memory()


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by the integer column ``key`` so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_run_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_run_start:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts, treating nulls as empty. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def list_array(values, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _release_free_memory() -> None:
    """Return unused memory to the OS, so a reused worker's allocators don't stay at their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _sizes(column: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if isinstance(column, pa.ListArray):
        offsets = column.offsets.to_numpy().astype(np.int64)
        if pa.types.is_primitive(column.type.value_type):
            return (
                _BYTES_PER_VALUE + np.diff(offsets) * column.type.value_type.byte_width
            )
        return _BYTES_PER_VALUE + np.diff(
            lengths_to_offsets(_sizes(column.values))[offsets]
        )
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return _BYTES_PER_VALUE + pc.binary_length(column).fill_null(
            0
        ).to_numpy().astype(np.int64)
    return np.full(len(column), _BYTES_PER_VALUE)
