"""Attach ``rdfs:label`` values, in every language, to the nodes in solutions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripleloom.operators.routing import left_join
from tripleloom.operators.solutions import as_node
from tripleloom.storage.scratch import snapshot
from tripleloom.vocabulary import RDFS


def with_labels(
    solutions: DataFrame, graph: DataFrame, variable: str, by: Sequence[str] = ()
) -> DataFrame:
    """Left join each node's distinct ``label`` and ``label_lang`` pairs; nulls if it has none.

    ``by`` lists additional join keys, such as an endpoint, that identify separate graphs in both
    DataFrames.
    """
    labels = (
        graph.where(col("p") == RDFS.label)
        .selectExpr(*by, "s AS _labelled", "o AS label", "o_lang AS label_lang")
        .distinct()
    )
    keyed_df = solutions.withColumn("_labelled", as_node(solutions, variable))
    return left_join(keyed_df, labels, [*by, "_labelled"]).drop("_labelled")


def look_up_labels(
    solutions: DataFrame, graph: DataFrame, variable: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`with_labels`, for when there are likely far fewer solutions than labels.

    The solutions are materialized eagerly so that the scan can filter out other nodes' labels.
    """
    solutions_snapshot = snapshot(solutions)
    filtered_graph = solutions_snapshot.prefilter(
        graph, ["s"], [as_node(solutions, variable)]
    )
    return with_labels(solutions_snapshot.frame, filtered_graph, variable, by)
