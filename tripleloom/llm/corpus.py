"""Helpers for sizing jobs by corpus volume and filtering documents without shuffling their text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tripleloom.storage import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text``, dropping rows with a null id."""
    return docs_df.selectExpr("CAST(doc_id AS long) AS doc_id", "text").where(
        "doc_id IS NOT NULL"
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_num_tasks(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return a task count targeting ``size_per_task``, rounded to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, round(total_size / size_per_task / num_cores))


def hash_sample(df: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows whose first column has the lowest hashes.

    ``num_rows`` is the row count of ``df``. A hash threshold pre-filters each partition, so the
    final task reads only slightly more rows than it keeps, regardless of the partition count.
    """
    key_hash = xxhash64(df.columns[0])
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 20) / max(num_rows, 1)
    candidates_df = (
        df.where(key_hash < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates_df.orderBy(key_hash, *df.columns).limit(sample_size)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def anti_join_keys(
    docs_df: DataFrame, join_key: Column, keys: scratch.Snapshot
) -> DataFrame:
    """Return rows whose ``join_key`` is not in ``keys``, which has a single fixed-width column.

    The keys are broadcast if their row count is small enough; otherwise both sides are shuffled.
    """
    return _filtered(docs_df, join_key, keys, "left_anti")


def semi_join_keys(
    docs_df: DataFrame, join_key: Column, keys: scratch.Snapshot
) -> DataFrame:
    """Return rows whose ``join_key`` is in ``keys``; the complement of :func:`anti_join_keys`."""
    return _filtered(docs_df, join_key, keys, "left_semi")


def _filtered(
    docs_df: DataFrame, join_key: Column, keys: scratch.Snapshot, how: str
) -> DataFrame:
    keys_df = keys.frame.toDF(unique_column_name(docs_df))
    if keys.rows <= scratch.MAX_BROADCAST_HASHES:
        keys_df = broadcast(keys_df)
    return docs_df.join(keys_df, join_key == col(keys_df.columns[0]), how)


def unique_column_name(df: DataFrame, name: str = "_key") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
