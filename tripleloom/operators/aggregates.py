"""Grouped aggregations over solutions. Unbound keys form their own group.

Distinct aggregations shuffle on both key and value, which spreads a skewed group across the
cluster. To filter groups on an aggregate, use ``where`` on the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tripleloom.functions import numeric, values
from tripleloom.operators.solutions import as_term


def group_count(
    solutions: DataFrame,
    keys: Sequence[str],
    *,
    bound: Mapping[str, str] | None = None,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the rows in each group as ``solutions``.

    ``bound`` and ``distinct`` map additional output columns to variables. ``bound`` columns count
    the solutions that bind the variable; ``distinct`` columns count its distinct values.
    """
    return solutions.groupBy(*keys).agg(
        expr("count(*) AS solutions"),
        *(F.count(variable).alias(name) for name, variable in (bound or {}).items()),
        *(
            count_distinct(variable).alias(name)
            for name, variable in (distinct or {}).items()
        ),
    )


def group_stats(solutions: DataFrame, keys: Sequence[str], variable: str) -> DataFrame:
    """Compute ``count``, ``sum``, ``avg``, their ``distinct_`` variants, ``min`` and ``max``.

    Unbound values are skipped. Sums and averages are unbound if any value in the group is not a
    finite number, and 0 if the group has no values. ``min`` and ``max`` are terms. Distinctness
    uses term equality, so 100 and 100.00 count as two values.
    """
    term = col("_term")
    frequency = col("_times")
    value = col("_value")
    term_counts = (
        solutions.withColumn("_term", as_term(solutions, variable))
        .groupBy(*keys, "_term")
        .agg(F.count(term).alias("_times"))
        .withColumns({"_value": values.number(term), "_key": values.sort_key(term)})
        .withColumn("_value", numeric.finite_or_null(value))
    )
    count = coalesce(F.sum(frequency), lit(0))
    distinct_count = F.count(term)
    sortable = when(term.isNotNull(), struct("_key", "_term"))

    def when_all_numeric(result: Column) -> Column:
        return when(F.count(value) == distinct_count, coalesce(result, lit(0.0)))

    return term_counts.groupBy(*keys).agg(
        count.alias("count"),
        distinct_count.alias("distinct_count"),
        when_all_numeric(F.sum(value * frequency)).alias("sum"),
        when_all_numeric(try_divide(F.sum(value * frequency), count)).alias("avg"),
        when_all_numeric(F.sum(value)).alias("distinct_sum"),
        when_all_numeric(avg(value)).alias("distinct_avg"),
        F.min(sortable)["_term"].alias("min"),
        F.max(sortable)["_term"].alias("max"),
    )


def summarize(
    solutions: DataFrame, keys: Sequence[str], agg_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate several variables at once.

    ``agg_specs`` maps each output column to a ``(function, variable)`` pair. Supported functions
    are ``count``, ``distinct_count``, ``sum``, ``avg``, ``min`` and ``max``, as in
    :func:`group_stats`. All use map-side partial aggregation, so a skewed group shuffles one row
    per task.
    """
    agg_exprs = (
        _build_aggregate(solutions, *spec).alias(name)
        for name, spec in agg_specs.items()
    )
    return solutions.groupBy(*keys).agg(*agg_exprs)


def _build_aggregate(solutions: DataFrame, function: str, variable: str) -> Column:
    term = as_term(solutions, variable)
    match function:
        case "count":
            return F.count(variable)
        case "distinct_count":
            return count_distinct(variable)
        case "sum" | "avg":
            value = numeric.finite_or_null(values.number(term))
            result = F.sum(value) if function == "sum" else avg(value)
            return when(F.count(value) == F.count(variable), coalesce(result, lit(0.0)))
        case "min" | "max":
            sortable = when(
                term.isNotNull(), struct(values.sort_key(term), term.alias("term"))
            )
            return (F.min(sortable) if function == "min" else F.max(sortable))["term"]
    raise ValueError(f"Unknown aggregate {function!r}")


def group_concat(
    solutions: DataFrame, keys: Sequence[str], variable: str, separator: str = " "
) -> DataFrame:
    """Concatenate each group's sorted text values into ``joined`` and ``distinct_joined``.

    ``sample`` holds the first value in sort order. Values are sorted and concatenated within range
    partitions first, so a single task only merges a group's partial results, which are no larger
    than its final output.
    """
    text = col("_text")
    counts = solutions.groupBy(
        *keys, as_term(solutions, variable)["text"].alias("_text")
    ).count()
    repeats = repeat(concat(lit(separator), text), expr("CAST(count - 1 AS int)"))
    fragments = counts.repartitionByRange(*keys, text).select(
        *keys,
        spark_partition_id().alias("_run"),
        text.alias("sample"),
        concat(text, repeats).alias("joined"),
        text.alias("distinct_joined"),
    )

    def concat_sorted(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        bound_part = expr(
            "if(sample IS NULL, NULL, struct(sample, joined, distinct_joined))"
        )
        return (
            df.groupBy(*group_cols)
            .agg(sort_array(collect_list(bound_part)).alias("_parts"))
            .select(
                *keys,
                array_join("_parts.joined", separator).alias("joined"),
                array_join("_parts.distinct_joined", separator).alias(
                    "distinct_joined"
                ),
                array_min("_parts.sample").alias("sample"),
            )
        )

    return concat_sorted(concat_sorted(fragments, [*keys, "_run"]), keys)
