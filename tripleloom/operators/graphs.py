"""Operators on whole graphs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, overlay, when

from tripleloom.model import BLANK, BLANK_PREFIX, TRIPLE_COLUMNS
from tripleloom.operators.ordering import DEFAULT_LIMIT, top_k, top_k_per_group
from tripleloom.sizing import repartition_for_aggregation


def select_remote_graph(remote_graphs: DataFrame, endpoint: str) -> DataFrame:
    """Select one graph from a table of remote graph copies keyed by ``endpoint``."""
    return remote_graphs.where(col("endpoint") == endpoint).select(*TRIPLE_COLUMNS)


def merge(*graphs: DataFrame, shared_blank_nodes: bool = True) -> DataFrame:
    """Return the deduplicated union of the graphs.

    Graphs loaded separately may use the same blank node label for different nodes. If
    ``shared_blank_nodes`` is false, labels are first prefixed per graph to avoid collisions.
    """
    if not shared_blank_nodes:
        graphs = tuple(
            _scope_blank_nodes(graph, f"g{index}g")
            for index, graph in enumerate(graphs)
        )
    return reduce(
        DataFrame.union, (graph.select(*TRIPLE_COLUMNS) for graph in graphs)
    ).distinct()


def _scope_blank_nodes(graph: DataFrame, scope: str) -> DataFrame:
    return rename_blank_nodes(
        graph, lambda name: overlay(name, lit(scope), len(BLANK_PREFIX) + 1, 0)
    )


def rename_blank_nodes(
    graph: DataFrame, rename: Callable[[Column], Column]
) -> DataFrame:
    """Rename every blank node in the subject or object position."""
    subject, obj = col("s"), col("o")
    return graph.withColumns(
        {
            "s": when(subject.startswith(BLANK_PREFIX), rename(subject)).otherwise(
                subject
            ),
            "o": when(col("o_kind") == BLANK, rename(obj)).otherwise(obj),
        }
    )


def occurrences(graphs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each distinct triple, with one count column per graph."""
    tagged_dfs = (
        graph.select(*TRIPLE_COLUMNS, lit(index).alias("_graph"))
        for index, graph in enumerate(graphs.values())
    )
    count_cols = (
        count_if(col("_graph") == index).alias(name)
        for index, name in enumerate(graphs)
    )
    combined_df = repartition_for_aggregation(
        reduce(DataFrame.union, tagged_dfs), TRIPLE_COLUMNS
    )
    return combined_df.groupBy(*TRIPLE_COLUMNS).agg(*count_cols)


def preview(
    graph: DataFrame, limit: int | None = DEFAULT_LIMIT, by: str | None = None
) -> DataFrame:
    """Return the first ``limit`` triples with their ``position``, overall or per ``by`` group."""
    if by is None:
        return top_k(graph.select(*TRIPLE_COLUMNS).distinct(), TRIPLE_COLUMNS, limit)
    triples = graph.select(by, *TRIPLE_COLUMNS).distinct()
    ranked_df = top_k_per_group(triples, [by], TRIPLE_COLUMNS, limit)
    return ranked_df.select(by, "position", *TRIPLE_COLUMNS)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Return the rows in which all six triple columns are non-null."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in TRIPLE_COLUMNS))


def filter_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows with any null triple column, adding a ``reason`` that lists those columns."""
    missing_cols_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in TRIPLE_COLUMNS
    )
    return df.where(
        " OR ".join(f"{name} IS NULL" for name in TRIPLE_COLUMNS)
    ).selectExpr(
        "*", f"concat('Missing ', concat_ws(', ', {missing_cols_sql})) AS reason"
    )
