"""Shuffles whose partition count scales with the data, so that partition size stays bounded.

Spark sizes partitions by compressed bytes, but triples are many times larger in a hash table or a
sort. If ``size``, the in-memory size in bytes, is not given, it is estimated from the source files.
An inaccurate estimate only affects how work is distributed. Data that the session's cores can
process in a single wave of tasks keeps Spark's default plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tripleloom.session import get_conf_bytes

BYTES_PER_TASK = 64 * 1024**2

# Approximate ratio of in-memory size to on-disk size.
_PARQUET_GROWTH, _TEXT_GROWTH = 20, 2
# An aggregation directly after a shuffle holds its rows in both a partial and a final hash table.
_HASH_TABLES_PER_AGGREGATION = 2


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame's source files without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            relation = leaf.relation()
            expansion_factor = (
                _PARQUET_GROWTH if relation.toString() == "parquet" else _TEXT_GROWTH
            )
            size += expansion_factor * relation.sizeInBytes()
    return size


def estimate_num_partitions(df: DataFrame, size: int | None = None) -> int | None:
    """Return the number of partitions needed, or None if the default parallelism is enough."""
    num_partitions = math.ceil(
        (estimate_size_bytes(df) if size is None else size) / BYTES_PER_TASK
    )
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _estimate_aggregation_partitions(
    df: DataFrame, size: int | None = None
) -> int | None:
    """Like :func:`estimate_num_partitions`, but also account for map-side shuffle memory.

    Up to the bypass merge threshold, Spark streams rows to the shuffle files. Above it, each map
    task first buffers its whole input split. The count is therefore capped at the threshold until
    the larger partitions would need more memory than a buffered split.
    """
    spark = df.sparkSession
    if not (num_partitions := estimate_num_partitions(df, size)):
        return None
    conf = spark.sparkContext.getConf()
    bypass_threshold = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    split_bytes = _PARQUET_GROWTH * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    hash_table_bytes = _HASH_TABLES_PER_AGGREGATION * num_partitions * BYTES_PER_TASK
    return (
        min(num_partitions, bypass_threshold)
        if hash_table_bytes < bypass_threshold * split_bytes
        else num_partitions
    )


def repartition_for_aggregation(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that aggregating on them uses bounded memory per task.

    There is no map-side aggregation before the shuffle, so use this for keys with few rows each.
    """
    num_partitions = _estimate_aggregation_partitions(df)
    return (
        df.repartition(num_partitions, *(f"`{key}`" for key in keys))
        if num_partitions
        else df
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate mostly unique rows without building a hash table over a whole input split."""
    return repartition_for_aggregation(df, df.columns).distinct()


def count_distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of distinct rows per key, for high-cardinality, skewed ``keys``.

    Each partition is pre-aggregated, so a hot key contributes only one row per partition.
    """
    # Each partition goes through two aggregations, so halve the partition size.
    if not (
        num_partitions := _estimate_aggregation_partitions(
            df, 2 * estimate_size_bytes(df)
        )
    ):
        return df.distinct().groupBy(*keys).count()
    partition_id = pmod(xxhash64(*df.columns), lit(num_partitions)).cast("int")
    partitioned_df = df.withColumn("_share", partition_id).repartitionById(
        num_partitions, "_share"
    )
    partial_counts_df = partitioned_df.distinct().groupBy("_share", *keys).count()
    return (
        repartition_for_aggregation(partial_counts_df, keys)
        .groupBy(*keys)
        .agg(expr("sum(count) AS count"))
    )


def sort_globally(
    df: DataFrame,
    order: Sequence[Column | str],
    size: int | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Sort rows within and across partitions, deduplicating them if ``distinct`` is set."""
    if num_partitions := estimate_num_partitions(df, size):
        partitioned_df = df.repartitionByRange(num_partitions, *order)
        return (
            partitioned_df.distinct() if distinct else partitioned_df
        ).sortWithinPartitions(*order)
    return (df.distinct() if distinct else df).orderBy(*order)
