"""Jobs that search a graph and explore node neighbourhoods.

Each job reads the main graph or, if ``endpoint`` is set, the local copy of that remote graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.operators import reports, search, structure, traversal
from tripleloom.plans.inputs import asked_subjects, graph_at
from tripleloom.sinks.results import to_text_lines, write_json, write_lines
from tripleloom.sources.tables import read_table
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import checkpoint_to_scratch


def subject_relationships(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    subject: str = "",
    endpoint: str = "",
) -> DataFrame:
    """Return outgoing triples for ``subject`` or all requested subjects, up to ``limit`` each."""
    subjects = subject or asked_subjects(spark, data_dir)
    triples = traversal.get_outgoing_triples(
        graph_at(spark, data_dir, endpoint), subjects, limit
    )
    return write_json(triples, Outputs(spark, out_dir).folder("relationships"))


def describe_subjects(
    spark: SparkSession, data_dir: str, subject: str = "", endpoint: str = ""
) -> DataFrame:
    """Describe ``subject`` or all requested subjects, following blank nodes recursively."""
    subjects = asked_subjects(spark, data_dir, subject)
    return traversal.describe(graph_at(spark, data_dir, endpoint), subjects)


def neighbourhood_dot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_edges: int = reports.DEFAULT_MAX_EDGES,
    subject: str = "",
    endpoint: str = "",
) -> DataFrame:
    """Render the first ``max_edges`` outgoing edges of each requested subject as Graphviz DOT.

    If ``subject`` is set, only that subject is rendered, and its DOT is also written to ``drawing``.
    """
    subjects = subject or asked_subjects(spark, data_dir)
    dot_graphs = reports.render_neighbourhood_dot(
        graph_at(spark, data_dir, endpoint), subjects, max_edges
    )
    if subject:
        write_lines(dot_graphs.select("dot"), Outputs(spark, out_dir).folder("drawing"))
    return dot_graphs


def full_text_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expression: str = "quél.o|city_[0-9]*7$",
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """Return the subjects with a value that matches a regular expression, with their labels."""
    matches = checkpoint_to_scratch(
        search.search(graph_at(spark, data_dir, endpoint), expression, limit)
    )
    write_lines(to_text_lines(matches), Outputs(spark, out_dir).folder("search"))
    return matches


def batch_text_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, endpoint: str = ""
) -> DataFrame:
    """Run all saved searches in one batch, and write rejected ones to ``refused_searches``."""
    graph = graph_at(spark, data_dir, endpoint, spread=True)
    results = search.run_searches(graph, read_table(spark, data_dir, "search_terms"))
    write_json(results.refused, Outputs(spark, out_dir).folder("refused_searches"))
    return results.matches


def orphan_subjects(
    spark: SparkSession, data_dir: str, limit: int | None = None, endpoint: str = ""
) -> DataFrame:
    """Find subjects with no incoming links, returning one row per outgoing triple."""
    return structure.orphans(graph_at(spark, data_dir, endpoint), limit)


def reciprocal_links(
    spark: SparkSession, data_dir: str, limit: int | None = None, endpoint: str = ""
) -> DataFrame:
    """Find the nodes that link to each other or to themselves."""
    return structure.reciprocal_links(graph_at(spark, data_dir, endpoint), limit)
