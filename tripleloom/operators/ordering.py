"""Sorting, row numbering, pagination and top-k without sending unbounded data to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tripleloom.functions import values
from tripleloom.operators.routing import equi_join
from tripleloom.operators.solutions import as_term
from tripleloom.storage.scratch import checkpoint_to_scratch

DEFAULT_LIMIT = 100
# Largest k handled by a single-task top-k. Deeper pages use distributed row numbering.
MAX_TOP_K = 100_000
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33

Order = Sequence[Column | str]


def order_by(
    solutions: DataFrame, *keys: str | Column, with_position: bool = False
) -> DataFrame:
    """Sort by variables using the ordering of :func:`tripleloom.functions.values.sort_key`.

    ``"-name"`` sorts descending, and a Column is used unchanged.
    """
    keyed_df, order = solutions, []
    for key in keys:
        if isinstance(key, Column):
            order.append(key)
            continue
        # Project the sort key so it is computed once per row rather than in every comparison.
        key_column = f"_key{len(order)}"
        keyed_df = keyed_df.withColumn(
            key_column, values.sort_key(as_term(solutions, key.removeprefix("-")))
        )
        order.append(desc(key_column) if key.startswith("-") else asc(key_column))
    if with_position:
        return with_row_numbers(keyed_df, order).select("position", *solutions.columns)
    return keyed_df.orderBy(*order).select(*solutions.columns)


def sorted_slice(
    solutions: DataFrame, keys: Sequence[str], offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Sort like :func:`order_by`, skip ``offset`` solutions and return the next ``limit``, or all.

    Ties are broken by the lexical form of all variables, so the result is deterministic.
    """
    variables = [key.removeprefix("-") for key in keys]
    sort_keys = {
        f"_key{i}": values.sort_key(as_term(solutions, v))
        for i, v in enumerate(variables)
    }
    keyed_df = solutions.withColumns({"_row": struct("*"), **sort_keys}).select(
        "_row", *sort_keys
    )
    order = [
        *(desc(c) if key.startswith("-") else c for c, key in zip(sort_keys, keys)),
        "_row",
    ]
    if limit is None and not offset:
        return keyed_df.orderBy(*order).select("_row.*")
    ranked_df = top_k(keyed_df, order, None if limit is None else offset + limit)
    return (
        ranked_df.where(col("position") > offset).orderBy("position").select("_row.*")
    )


def limit_deterministically(df: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows ordered by all columns, or every row for ``None``."""
    return df if limit is None else df.orderBy(*df.columns).limit(limit)


def top_k(df: DataFrame, order: Order, k: int | None) -> DataFrame:
    """Return the first ``k`` rows, or all for ``None``, with a 1-based ``position`` prepended."""
    if k is None or k > MAX_TOP_K:
        ranked_df = with_row_numbers(df, order)
        return ranked_df if k is None else ranked_df.where(col("position") <= k)
    # The unpartitioned window is safe because it only sees the k rows left after the limit.
    position = row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int | None
) -> DataFrame:
    """Return the first ``k`` rows per group, or all for ``None``, with a 1-based ``position``.

    Each input partition emits at most ``k`` rows per group, so a skewed group is reduced before
    it is shuffled to a single task. Spark applies this optimization itself for small ``k``.
    """
    if k is None:
        numbered_df = with_row_numbers(df, [*keys, *order]).withColumn(
            "_group", struct(*keys)
        )
        group_starts = numbered_df.groupBy("_group").agg(
            F.min("position").alias("_start")
        )
        position = expr("position - _start + 1 AS position")
        return equi_join(numbered_df, group_starts, ["_group"]).select(
            *df.columns, position
        )

    def limit_per_group(input_df: DataFrame, *group_keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return input_df.withColumn("position", position).where(col("position") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(1024)))
        df = limit_per_group(salted_df, *keys, "_salt").drop("position", "_salt")
    return limit_per_group(df, *keys).withColumn(
        "position", col("position").cast("bigint")
    )


def with_int_position(ranked_df: DataFrame) -> DataFrame:
    """Cast ``position`` from the bigint used by operators to the int used in short reports."""
    return ranked_df.withColumn("position", col("position").cast("int"))


def with_row_numbers(df: DataFrame, order: Order) -> DataFrame:
    """Prepend a consecutive, 1-based ``position`` column that follows the given order.

    The rows are sorted into range partitions and checkpointed with their index in the partition.
    Only the partition sizes are collected, to compute each partition's starting position.
    """
    indexed_df = checkpoint_to_scratch(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_id, {_INDEX_BITS}) AS int)"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_sql = "array({})[{}]".format(
        ", ".join(f"{offset}L" for offset in offsets), partition_id_sql
    )
    position = expr(f"{offset_sql} + (_id & {2**_INDEX_BITS - 1}L)")
    return indexed_df.select(position.alias("position"), *df.columns)


def page(df: DataFrame, order: Order, offset: int, limit: int) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, with their global ``position``."""
    if offset < 0 or limit < 0:
        raise ValueError("A page's offset and limit cannot be negative")
    return top_k(df, order, offset + limit).where(col("position") > offset)
