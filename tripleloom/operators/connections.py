"""Edge-by-edge shortest paths that show how nodes are related.

A single multi-source search runs backwards from all goals, so its cost is independent of the
number of subjects. Each node then keeps one next-hop edge towards its nearest goal. These edges
form non-branching chains, which :func:`.paths.find_reachable` traverses by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripleloom.frames import create_local_df
from tripleloom.model import LITERAL
from tripleloom.operators.paths import find_reachable
from tripleloom.operators.routing import equi_join
from tripleloom.sizing import deduplicate_rows
from tripleloom.storage.scratch import snapshot


def compute_distances_to(graph: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a goal, with its minimum distance in ``hops``.

    ``goals`` is a single-column DataFrame. Edges are followed forwards, regardless of predicate.
    A goal has 0 hops even if it is not in the graph.
    """
    # Search from a virtual source linked to every goal. Real nodes are prefixed to avoid colliding
    # with it.
    virtual_source = create_local_df(graph.sparkSession, [("",)], "node string")
    seed_edges = (
        goals.toDF("goal").dropna().selectExpr("'' AS source", "'>' || goal AS target")
    )
    reversed_edges = _links(graph).selectExpr(
        "'>' || o AS source", "'>' || s AS target"
    )
    reachable = find_reachable(
        virtual_source, deduplicate_rows(seed_edges.union(reversed_edges))
    )
    return reachable.where("hops > 0").selectExpr(
        "substr(target, 2) AS node", "hops - 1 AS hops"
    )


def find_shortest_routes(
    graph: DataFrame, subjects: DataFrame, goals: DataFrame
) -> DataFrame:
    """Return a shortest path from each ``subject`` to the nearest of the ``goals``.

    ``subjects`` is a single-column DataFrame. Each output row is one edge (``s``, ``p``, ``o``)
    with its 1-based ``position`` and the path ``length``. Ties are broken by the smallest
    predicate, then object. Subjects that are null, are goals or cannot reach a goal produce no
    rows. Duplicate subjects count once.
    """
    distances = snapshot(compute_distances_to(graph, goals))
    edges = distances.prefilter(_links(graph), ["o"], ["node"])
    for endpoint, distance_col in (("o", "after"), ("s", "before")):
        edges = equi_join(
            edges, distances.lookup_side().toDF(endpoint, distance_col), [endpoint]
        )
    candidates = edges.where("before = after + 1").groupBy("s", "before")
    min_edges = candidates.agg(expr("min(struct(p, o)) AS link"))
    next_hops = snapshot(min_edges.select("s", "link.*", "before"))

    visited = find_reachable(
        subjects, next_hops.frame.selectExpr("s AS source", "o AS target")
    )
    path_edges = equi_join(
        visited.withColumnRenamed("target", "s"), next_hops.join_side(), ["s"]
    )
    return path_edges.selectExpr(
        "source AS subject",
        "hops + 1 AS position",
        "s",
        "p",
        "o",
        "hops + before AS length",
    )


def _links(graph: DataFrame) -> DataFrame:
    return graph.where(col("o_kind") != LITERAL).select("s", "p", "o")
