"""Structural graph checks: orphans, reciprocal links, triangles and links between classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripleloom.model import LITERAL, TRIPLE_COLUMNS
from tripleloom.operators.joins import join
from tripleloom.operators.ordering import limit_deterministically
from tripleloom.operators.patterns import links
from tripleloom.operators.routing import equi_join
from tripleloom.sizing import deduplicate_rows
from tripleloom.storage.scratch import checkpoint_to_scratch
from tripleloom.vocabulary import RDF

_ROWS_PER_CHUNK = 10_000


def orphans(
    graph: DataFrame, limit: int | None = None, *, distinct: bool = False
) -> DataFrame:
    """Return subjects ``s`` with no incoming links, once per outgoing triple unless ``distinct``."""
    triples = graph if distinct else deduplicate_rows(graph.select(*TRIPLE_COLUMNS))
    node_occurrences = triples.selectExpr("s", "false AS is_target").union(
        graph.where(col("o_kind") != LITERAL).selectExpr("o", "true")
    )
    orphan_counts = (
        node_occurrences.groupBy("s")
        .agg(expr("count(*) AS triples"), expr("bool_or(is_target) AS linked"))
        .where("NOT linked")
    )
    return limit_deterministically(
        orphan_counts.select("s") if distinct else _explode_counts(orphan_counts), limit
    )


def _explode_counts(counts: DataFrame) -> DataFrame:
    """Explode counts into rows, first repartitioning large counts in chunks to avoid skew."""
    chunks = counts.selectExpr(
        "s", f"explode(sequence(triples, 1, -{_ROWS_PER_CHUNK})) AS remaining"
    )
    explode_sql = (
        f"explode(array_repeat(s, int(least(remaining, {_ROWS_PER_CHUNK})))) AS s"
    )
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions, "s", "remaining").selectExpr(explode_sql)


def reciprocal_links(
    graph: DataFrame, limit: int | None = None, *, distinct: bool = False
) -> DataFrame:
    """Return links from ``s`` to ``o`` via ``p`` that have a reverse link via ``q``.

    Includes self-loops and both directions of each pair. With ``distinct``, returns only the
    distinct node pairs, without predicates.
    """
    # Each link goes to only one side of the join, based on the order of its endpoints, and the
    # matches are then mirrored. Self-loops go to both sides, so they are not mirrored.
    forward_links = links(graph.where("s <= o"), "?s", "?p", "?o")
    reverse_links = links(graph.where("s >= o"), "?o", "?q", "?s")
    both_directions_sql = (
        "array(struct(s, p, o, q), struct(o AS s, q AS p, s AS o, p AS q))"
    )
    pairs = join(forward_links, reverse_links).selectExpr(
        f"inline(slice({both_directions_sql}, 1, if(s = o, 1, 2)))"
    )
    return limit_deterministically(
        pairs.select("s", "o").distinct() if distinct else pairs, limit
    )


def find_triangles(edges: DataFrame) -> DataFrame:
    """Find all cycles ``a -> b -> c -> a`` in a two-column DataFrame of distinct edges.

    Nodes may repeat, and each rotation is a separate row. A naive self-join would pair every
    incoming edge of a high-degree node with every outgoing edge. Instead, each triangle is found
    from its lowest-degree node, which limits the candidates to O(m^1.5) for m edges
    (Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011).
    """
    edges = edges.toDF("source", "target")
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    for endpoint in ("source", "target"):
        edges = equi_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    is_ascending_sql = "source_degree < target_degree OR (source_degree = target_degree AND source < target)"
    edges = checkpoint_to_scratch(
        edges.selectExpr("source", "target", f"{is_ascending_sql} AS rises")
    )

    outgoing = edges.where("rises OR source = target").selectExpr(
        "source AS a", "target AS b"
    )
    incoming = edges.where("NOT rises").selectExpr("target AS a", "source AS c")
    closing_edges = edges.selectExpr("source AS b", "target AS c")
    # A cycle with a self-loop can visit its lowest-ranked node twice. Keep only the rotation that
    # starts with the self-loop.
    wedges = equi_join(outgoing, incoming, ["a"], condition=expr("a != c OR a = b"))
    triangles = equi_join(wedges, closing_edges, ["b", "c"], "left_semi")
    rotations_sql = (
        "array_distinct(array(array(a, b, c), array(b, c, a), array(c, a, b)))"
    )
    return triangles.selectExpr(f"explode({rotations_sql}) AS ring").selectExpr(
        "ring[0] AS a", "ring[1] AS b", "ring[2] AS c"
    )


def count_class_links(graph: DataFrame) -> DataFrame:
    """Count triples by subject class, predicate, and object class or datatype.

    Objects are replaced by their types and pre-aggregated per subject, so a subject with many
    triples is reduced to a few rows before it is joined to its own classes.
    """
    node_types = links(graph, "?node", RDF.type, "?class")
    non_type_triples = graph.where(col("p") != RDF.type)
    node_objects = equi_join(
        links(non_type_triples, "?s", "?p", "?o"),
        node_types.toDF("o", "object_type"),
        ["o"],
        "left",
    ).selectExpr("s", "p AS predicate", "false AS to_literal", "object_type")
    literal_objects = (
        non_type_triples.where(col("o_kind") == LITERAL)
        .select(*TRIPLE_COLUMNS)
        .distinct()
        .selectExpr("s", "p AS predicate", "true AS to_literal", "o_dt AS object_type")
    )
    group_columns = ("predicate", "to_literal", "object_type")
    counts_per_subject = (
        node_objects.unionByName(literal_objects).groupBy("s", *group_columns).count()
    )
    return (
        equi_join(
            counts_per_subject, node_types.toDF("s", "subject_class"), ["s"], "left"
        )
        .groupBy("subject_class", *group_columns)
        .agg(F.sum("count").alias("triples"))
    )
