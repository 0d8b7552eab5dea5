"""Token accounting for graph query request logs.

A request's input is the concatenation of ``prompt`` and ``query_text``, and its output is
``result_text``. The ``with_*`` operators only add columns, so they support both batch and
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tripleloom.functions.tokens import token_count

DEFAULT_MAX_TOKENS = 10_000
TOKEN_COLUMNS = ("input_tokens", "output_tokens", "total_tokens")
USAGE_COLUMNS = ("accepted", *TOKEN_COLUMNS)


def _with_token_counts(
    requests: DataFrame, max_tokens: int, **extra_cols: Column
) -> DataFrame:
    if max_tokens <= 0:
        raise ValueError(f"The token limit must be positive, not {max_tokens}")
    counts = requests.withColumns(
        {"input_tokens": token_count("prompt", "query_text"), **extra_cols}
    )
    return counts.withColumn("accepted", col("input_tokens") <= max_tokens)


def with_budget(requests: DataFrame, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """Add ``input_tokens`` and ``accepted``, which is false only if the input exceeds the limit."""
    return _with_token_counts(requests, max_tokens)


def with_usage(requests: DataFrame, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """Add the :func:`with_budget` columns plus ``output_tokens`` and ``total_tokens``."""
    counts = _with_token_counts(
        requests, max_tokens, output_tokens=token_count("result_text")
    )
    return counts.withColumn("total_tokens", expr("input_tokens + output_tokens"))


def aggregate_usage(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``requests`` and ``rejected`` requests per group, and sum accepted requests' tokens."""
    return usage.groupBy(*keys).agg(
        expr("count(*) AS requests"),
        expr("count_if(NOT accepted) AS rejected"),
        *(expr(f"sum(if(accepted, {name}, 0)) AS {name}") for name in TOKEN_COLUMNS),
    )
