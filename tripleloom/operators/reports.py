"""Human-readable graph reports: a Markdown overview and DOT diagrams.

``by`` lists extra grouping columns, such as an endpoint, that split the rows into separate graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tripleloom.frames import create_local_df
from tripleloom.functions import strings, syntax, terms
from tripleloom.model import OBJECT_COLUMNS, TRIPLE_COLUMNS
from tripleloom.operators import statistics
from tripleloom.operators.labels import look_up_labels
from tripleloom.operators.ordering import DEFAULT_LIMIT, top_k, top_k_per_group
from tripleloom.operators.routing import equi_join
from tripleloom.operators.solutions import union
from tripleloom.storage.scratch import checkpoint_to_scratch
from tripleloom.vocabulary import RDF

DEFAULT_MAX_EDGES = 50

REPORT_TITLE = "# Overview of the graph"
# Report sections in display order, each mapped to its heading and two column headers.
REPORT_SECTIONS = {
    "classes": ("Classes", "class", "label"),
    "used_properties": ("Used Properties", "property", "label"),
    "top_predicates": ("Top Predicates", "predicate", "triples"),
}


def _escape_markdown_cell(text: Column) -> Column:
    return strings.substitute(
        coalesce(text, lit("")), {"|": "\\|", "\r": " ", "\n": " "}
    )


def build_overview_rows(
    graph: DataFrame, top: int | None = DEFAULT_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Build the overview table rows: ``section``, ``position``, ``item``, ``value`` and ``line``.

    Lists all classes and predicates in use with their labels, followed by the ``top`` most frequent
    predicates.
    """
    frequencies = checkpoint_to_scratch(statistics.predicate_frequencies(graph, by))
    classes = graph.where(col("p") == RDF.type).select(*by, *OBJECT_COLUMNS).distinct()
    used_terms = union(
        classes.select(
            *by, terms.object_term().alias("item"), lit("classes").alias("section")
        ),
        frequencies.selectExpr(
            *by, "predicate AS item", "'used_properties' AS section"
        ),
    )
    labelled = look_up_labels(used_terms, graph, "item", by).selectExpr(
        *by, "section", "0L AS rank", "item.text AS item", "label AS value"
    )
    order = [desc("triples"), "predicate"]
    top_predicates = (
        top_k_per_group(frequencies, by, order, top)
        if by
        else top_k(frequencies, order, top)
    )
    ranking = top_predicates.selectExpr(
        *by, "'top_predicates'", "position", "predicate", "string(triples)"
    )
    entries = labelled.distinct().union(ranking)
    rows = top_k_per_group(entries, [*by, "section"], ["rank", "item", "value"], None)
    line = concat(
        lit("| "),
        _escape_markdown_cell(col("item")),
        lit(" | "),
        _escape_markdown_cell(col("value")),
        lit(" |"),
    )
    return rows.select(*by, "section", "position", "item", "value", line.alias("line"))


def render_overview_markdown(
    rows: DataFrame, graphs: DataFrame | None = None
) -> DataFrame:
    """Render the output of :func:`build_overview_rows` as Markdown.

    Each ``line`` comes with its sort keys, ``section`` and ``position``. If the rows span multiple
    graphs, list them in ``graphs`` so that each gets its own headings.
    """
    graphs = rows.sparkSession.range(1).select() if graphs is None else graphs
    headings = [REPORT_TITLE] + [
        f"\n## {heading}\n\n| {item} | {value} |\n| --- | --- |"
        for heading, item, value in REPORT_SECTIONS.values()
    ]
    heading_rows = graphs.select(
        "*", posexplode(lit(headings)).alias("section", "line")
    )
    section_index = array_position(lit(list(REPORT_SECTIONS)), col("section"))
    body_rows = rows.select(*graphs.columns, section_index, "line", "position")
    return heading_rows.withColumn("position", lit(0)).union(body_rows)


def render_neighbourhood_dot(
    graph: DataFrame,
    subjects: DataFrame | str,
    max_edges: int = DEFAULT_MAX_EDGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Render the first ``max_edges`` outgoing edges of each subject as a DOT digraph.

    ``subjects`` is a single node, or a DataFrame with the ``by`` columns followed by a node column.
    Returns each ``subject`` with the number of ``edges`` rendered and the ``dot`` source.
    """
    keys = [*by, "s"]
    graph = graph.select(*by, *TRIPLE_COLUMNS)
    if isinstance(subjects, str):
        # Use a filter: joining on a single subject could shuffle all its triples to one task.
        requested_subjects = create_local_df(
            graph.sparkSession, [(subjects,)], "s string"
        )
        outgoing = graph.where(col("s") == subjects)
    else:
        requested_subjects = subjects.toDF(*keys).dropna().distinct()
        outgoing = equi_join(graph, requested_subjects, keys, "left_semi")
    top_edges = top_k_per_group(
        outgoing.distinct(), keys, ["p", *OBJECT_COLUMNS], max_edges
    )

    source, label, target = (syntax.quote_string(col(name)) for name in "spo")
    edge = concat(source, lit(" -> "), target, lit(" [label="), label, lit("];"))
    sorted_edges = sort_array(
        collect_list(struct("p", *OBJECT_COLUMNS, edge.alias("line")))
    )
    edge_lines = top_edges.groupBy(*keys).agg(sorted_edges["line"].alias("lines"))
    return equi_join(requested_subjects, edge_lines, keys, "left").select(
        *by,
        col("s").alias("subject"),
        coalesce(array_size("lines"), lit(0)).alias("edges"),
        concat_ws("\n", lit("digraph G {"), "lines", lit("}")).alias("dot"),
    )
