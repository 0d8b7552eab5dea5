"""Traverse node neighbourhoods and arbitrarily nested RDF structures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tripleloom.model import (
    BLANK,
    BLANK_PREFIX,
    IRI,
    LITERAL,
    OBJECT_COLUMNS,
    TRIPLE_COLUMNS,
)
from tripleloom.operators import paths
from tripleloom.operators.components import connected_components, find_canonical_nodes
from tripleloom.operators.ordering import top_k_per_group
from tripleloom.operators.patterns import links, match
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import snapshot
from tripleloom.vocabulary import OWL, RDF, RDFS


def get_outgoing_triples(
    graph: DataFrame, subjects: DataFrame | str, limit: int | None = None
) -> DataFrame:
    """Return the outgoing triples of one subject, or of each subject in a one-column DataFrame.

    ``limit`` caps the number of triples per subject, ordered by predicate and object.
    """
    graph = graph.select(*TRIPLE_COLUMNS)
    if isinstance(subjects, str):
        outgoing = graph.where(col("s") == subjects).distinct()
    else:
        outgoing = equi_join(
            graph, subjects.toDF("s").distinct(), ["s"], "left_semi"
        ).distinct()
    if limit is None:
        return outgoing
    return top_k_per_group(outgoing, ["s"], ["p", *OBJECT_COLUMNS], limit).drop(
        "position"
    )


def describe(graph: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return each ``subject`` with its outgoing triples, following blank nodes recursively."""
    blank_node_links = links(
        graph.where(col("o_kind") == BLANK), "?source", None, "?target"
    )
    reachable = paths.find_reachable(subjects, blank_node_links)
    subject_nodes = snapshot(reachable.selectExpr("source AS subject", "target AS s"))
    outgoing = subject_nodes.prefilter(
        graph.select(*TRIPLE_COLUMNS), ["s"], ["s"]
    ).distinct()
    return equi_join(subject_nodes.join_side(), outgoing, ["s"])


def get_collection_members(graph: DataFrame, heads: DataFrame) -> DataFrame:
    """Return ``head``, ``position`` and ``member`` for the RDF collections starting at ``heads``.

    A broken collection returns the cells before the break, a cyclic one returns each cell once, and
    a branching one returns every branch.
    """
    cells = paths.find_reachable(heads, paths.step(graph, RDF.rest)).selectExpr(
        "source AS head", "target AS cell", "CAST(hops + 1 AS int) AS position"
    )
    return equi_join(cells, match(graph, "?cell", RDF.first, "?member"), ["cell"]).drop(
        "cell"
    )


def count_inherited_instances(graph: DataFrame) -> DataFrame:
    """Count each class's ``direct_instances``, and its total ``instances`` including subclasses."""
    is_type_assertion = (col("p") == RDF.type) & (col("o_kind") != LITERAL)
    type_assertions = graph.where(is_type_assertion).selectExpr(
        "s AS entity", "o AS source"
    )
    superclass_links = paths.step(graph, RDFS.subClassOf)
    ancestors = snapshot(
        paths.find_reachable(type_assertions.select("source"), superclass_links)
    )
    memberships = (
        equi_join(type_assertions, ancestors.join_side(), ["source"])
        .groupBy("entity", col("target").alias("class"))
        .agg(expr("min(hops) AS hops"))
    )
    return memberships.groupBy("class").agg(
        expr("count_if(hops = 0) AS direct_instances"), expr("count(*) AS instances")
    )


def get_links_by_predicates(graph: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return the subject and object of links with any of the ``predicates``, keeping duplicates."""
    return graph.where(col("p").isin(*predicates) & (col("o_kind") != LITERAL)).select(
        "s", "o"
    )


def _is_same_as_link() -> Column:
    is_between_iris = (col("o_kind") == IRI) & ~col("s").startswith(BLANK_PREFIX)
    return (col("p") == OWL.sameAs) & is_between_iris


def get_same_as_links(graph: DataFrame) -> DataFrame:
    """Return the subject and object of each ``owl:sameAs`` link between two IRIs."""
    return graph.where(_is_same_as_link()).select("s", "o")


def compute_same_as_groups(graph: DataFrame) -> DataFrame:
    """Return each IRI in an ``owl:sameAs`` link with the minimum IRI and size of its group."""
    return connected_components(get_same_as_links(graph))


def canonicalize_iris(graph: DataFrame) -> DataFrame:
    """Replace each subject and object IRI with the minimum IRI in its ``owl:sameAs`` group.

    The ``owl:sameAs`` links between IRIs are dropped. Predicates and literals are unchanged, and
    the result may contain duplicates.
    """
    canonical_nodes = find_canonical_nodes(get_same_as_links(graph))
    aliases = snapshot(canonical_nodes.where("node != canonical")).lookup_side()
    canonicalized = graph.where(~_is_same_as_link())
    # Literals keep their own text as the join key, so they are not all shuffled to one task.
    for column, is_node in (("s", lit(True)), ("o", col("o_kind") == IRI)):
        joined = equi_join(
            canonicalized, aliases.toDF(column, "canonical"), [column], "left", is_node
        )
        canonicalized = joined.withColumn(column, coalesce("canonical", column)).drop(
            "canonical"
        )
    return canonicalized
