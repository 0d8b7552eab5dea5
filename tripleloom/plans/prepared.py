"""Jobs for an indexed graph that is loaded once and queried repeatedly.

Each job reads the graph stored in the data directory by a previous load. If that directory has a
``triples`` table instead, a copy is written to ``out_dir`` on the first run. Any missing indexes a
job needs are built alongside the stored graph, so only the first run incurs the indexing cost.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleloom.indexes.prepared import PreparedGraph
from tripleloom.indexes.stars import SubjectBuckets
from tripleloom.model import TRIPLE_COLUMNS
from tripleloom.operators.graphs import filter_complete_rows, filter_incomplete_rows
from tripleloom.operators.labels import with_labels
from tripleloom.operators.solutions import texts
from tripleloom.plans.inputs import KG, asked_subjects, get_main_graph_store
from tripleloom.session import run_concurrently
from tripleloom.sinks.results import append_missing_rows, write_json
from tripleloom.sources.tables import read_table
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import checkpoint_to_scratch
from tripleloom.vocabulary import RDF

log = logging.getLogger(__name__)


def _get_prepared_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> PreparedGraph:
    graph = PreparedGraph(get_main_graph_store(spark, data_dir, out_dir))
    log.info("Indexed %d triples", graph.prepare())
    return graph


def indexed_text_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expression: str = "quél.o|city_[0-9]*7$",
) -> DataFrame:
    """Search the trigram index and return subjects with a matching value, with their labels."""
    graph = _get_prepared_graph(spark, data_dir, out_dir)
    results = graph.search(expression)
    if rejected_row := results.refused.first():
        raise ValueError(
            f"Malformed search expression {expression!r}: {rejected_row.reason}"
        )
    subjects = checkpoint_to_scratch(results.matches.select("s").distinct())
    return with_labels(subjects, graph.outgoing(subjects), "s")


def incoming_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, subject: str = ""
) -> DataFrame:
    """Look up incoming edges of ``subject``, or of each requested node, in the object index."""
    return _get_prepared_graph(spark, data_dir, out_dir).incoming(
        asked_subjects(spark, data_dir, subject)
    )


def prepared_graph_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the graph, merge new triples, and run all saved searches and lookups.

    Each row has the query type in ``question`` (search, outgoing or incoming), the search
    expression or lookup key in ``asked``, and a matching triple. Incomplete input rows are
    quarantined, and malformed expressions are written to ``refused_searches``.
    """
    outputs = Outputs(spark, out_dir)
    graph = _get_prepared_graph(spark, data_dir, outputs.location)

    new_triples = read_table(spark, data_dir, "triple_arrivals")
    append_missing_rows(
        filter_incomplete_rows(new_triples), outputs.quarantine("arrivals")
    )
    log.info("Merged in %d new triples", graph.merge(filter_complete_rows(new_triples)))

    nodes = asked_subjects(spark, data_dir)
    queries = (
        partial(
            graph.search,
            read_table(spark, data_dir, "search_terms").select("search_term"),
        ),
        partial(graph.outgoing, nodes),
        partial(graph.incoming, nodes),
    )
    search_results, outgoing, incoming = run_concurrently(spark, queries)
    write_json(search_results.refused, outputs.folder("refused_searches"))
    query_results = (
        ("search", "expression", search_results.matches),
        ("outgoing", "s", outgoing),
        ("incoming", "o", incoming),
    )
    result_dfs = (
        df.selectExpr(
            f"'{query_type}' AS question", f"{key_column} AS asked", *TRIPLE_COLUMNS
        )
        for query_type, key_column, df in query_results
    )
    return reduce(DataFrame.union, result_dfs)


def bucketed_star_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize orders, with an optional delivery city, using a shuffle-free bucketed join."""
    buckets = SubjectBuckets(get_main_graph_store(spark, data_dir, out_dir))
    buckets.prepare()
    required_patterns = [
        (RDF.type, KG.Order),
        (KG.orderedBy, "?buyer"),
        (KG.orderDate, "?order_date"),
        (KG.total, "?total"),
        (KG.contains, "?item"),
    ]
    return texts(
        buckets.star("?order_node", required_patterns, optional=[(KG.shipTo, "?city")])
    )
