"""Data quality checks to run before a graph is used or published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    stack,
    when,
)

from tripleloom.functions import syntax, terms, values
from tripleloom.model import IRI, LITERAL, TRIPLE_COLUMNS
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import snapshot
from tripleloom.vocabulary import OWL, RDF, XSD

FINDING_TYPES = (
    "dangling_link",
    "ill_formed_value",
    "literal_for_node",
    "node_for_literal",
    "unwritable",
)


def run_quality_checks(graph: DataFrame) -> DataFrame:
    """Return one row per ``finding`` and distinct affected triple. No inference is applied.

    * ``dangling_link``: the target is not the subject of any triple. Classes (the targets of
      ``rdf:type``) and ``rdf:nil`` are exempt.
    * ``ill_formed_value``: a number, boolean, date or dateTime with an invalid lexical form.
    * ``literal_for_node``, ``node_for_literal``: the object contradicts the predicate's declaration
      as an ``owl:ObjectProperty`` or an ``owl:DatatypeProperty``.
    * ``unwritable``: an IRI is relative, or contains a character that Turtle forbids.
    """
    graph = graph.select(*TRIPLE_COLUMNS)
    is_literal = col("o_kind") == LITERAL
    checks = {
        "ill_formed_value": _is_ill_formed(terms.object_term()),
        "literal_for_node": is_literal & col("takes_nodes"),
        "node_for_literal": ~is_literal & col("takes_literals"),
        "unwritable": ~syntax.is_serializable(),
    }
    finding_names = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    with_declarations = equi_join(
        graph, snapshot(_get_property_declarations(graph)).join_side(), ["p"], "left"
    )
    row_findings = with_declarations.select(
        explode(finding_names).alias("finding"), *TRIPLE_COLUMNS
    )
    dangling_findings = find_dangling_links(graph).select(
        lit("dangling_link"), *TRIPLE_COLUMNS
    )
    return row_findings.where("finding IS NOT NULL").union(dangling_findings).distinct()


def count_findings(findings: DataFrame) -> DataFrame:
    """Count the ``triples`` for each ``finding`` type, including types with a count of 0."""
    counts = findings.agg(
        *(count_if(col("finding") == name).alias(name) for name in FINDING_TYPES)
    )
    return counts.unpivot([], list(FINDING_TYPES), "finding", "triples")


def find_dangling_links(graph: DataFrame) -> DataFrame:
    """Return the non-exempt links whose target is never a subject. Only node names are shuffled."""
    needs_description = (
        (col("o_kind") != LITERAL) & (col("p") != RDF.type) & (col("o") != RDF.nil)
    )
    occurrences = stack(
        lit(2), "s", lit(True), when(needs_description, col("o")), lit(False)
    )
    by_node = (
        graph.select(occurrences.alias("o", "is_subject"))
        .where("o IS NOT NULL")
        .groupBy("o")
    )
    node_flags = by_node.agg(expr("bool_or(is_subject) AS is_described"))
    missing_nodes = snapshot(node_flags.where("NOT is_described").select("o"))
    candidates = missing_nodes.prefilter(graph.where(needs_description), ["o"], ["o"])
    return equi_join(candidates, missing_nodes.join_side(), ["o"], "left_semi")


def _get_property_declarations(graph: DataFrame) -> DataFrame:
    property_types = {
        "takes_nodes": OWL.ObjectProperty,
        "takes_literals": OWL.DatatypeProperty,
    }
    is_type_triple = (col("p") == RDF.type) & (col("o_kind") == IRI)
    declarations = graph.where(is_type_triple & col("o").isin(*property_types.values()))
    flags = (
        bool_or(col("o") == type_iri).alias(name)
        for name, type_iri in property_types.items()
    )
    return declarations.groupBy("s").agg(*flags).withColumnRenamed("s", "p")


def _is_ill_formed(term: Column) -> Column:
    datatype = term["datatype"]
    return (
        when(datatype.isin(*values.NUMERIC_DATATYPES), ~values.is_numeric(term))
        .when(datatype == XSD.boolean, values.boolean(term).isNull())
        .when(datatype == XSD.date, values.day(term).isNull())
        .when(datatype == XSD.dateTime, values.instant(term).isNull())
    )
