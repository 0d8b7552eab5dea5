"""Jobs that validate raw inputs and load them into stored graphs.

A job's ``source`` is a table, a directory or a single file, given either relative to the data
directory or as an absolute path.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tripleloom.frames import create_local_df
from tripleloom.functions import syntax, temporal, terms
from tripleloom.model import BLANK, BLANK_PREFIX, TRIPLE_COLUMNS
from tripleloom.operators import statistics
from tripleloom.operators.graphs import (
    filter_complete_rows,
    filter_incomplete_rows,
    rename_blank_nodes,
)
from tripleloom.operators.routing import equi_join
from tripleloom.plans.inputs import KG, read_main_graph
from tripleloom.sinks.results import append_missing_rows, write_json, write_table
from tripleloom.sources import feeds, ntriples, tables, turtle
from tripleloom.sources.records import triples_from_records
from tripleloom.storage import files
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import cached, measure_size_bytes
from tripleloom.vocabulary import RDF, RDFS, XSD

log = logging.getLogger(__name__)

DEFAULT_BASE_IRI = str(KG)


def load_turtle(
    source: str, outputs: Outputs, base: str = DEFAULT_BASE_IRI, strict: bool = True
) -> int:
    """Load the Turtle documents at ``source`` into ``graph`` and return the triple count.

    In ``strict`` mode, a missing or invalid document fails the load and leaves the stored graph
    unchanged. Otherwise it is written to ``quarantine/turtle`` with the rejection reason.
    """
    documents = turtle.read_documents(outputs.spark, source)
    with cached(turtle.parse_documents(documents, base)) as parsed:
        triples = turtle.stated_triples(parsed, strict=strict)
        # Chunks of large files are checkpointed, so there is no input file to estimate size from.
        size_bytes = None if documents.lines is None else measure_size_bytes(triples)
        num_loaded = outputs.graph().replace(triples, size=size_bytes)
        write_table(turtle.rejected_documents(parsed), outputs.quarantine("turtle"))
    log.info("Loaded %d triples from %s", num_loaded, source)
    return num_loaded


def load_ntriples(source: str, outputs: Outputs, strict: bool = True) -> int:
    """Load the N-Triples dump at ``source`` into ``graph`` and return the triple count.

    A malformed line fails a ``strict`` load. Otherwise it is written to ``quarantine/ntriples``.
    """
    with cached(
        ntriples.parse_lines(ntriples.read_lines(outputs.spark, source))
    ) as parsed:
        num_loaded = outputs.graph().replace(
            ntriples.stated_triples(parsed, strict=strict)
        )
        write_table(ntriples.rejected_lines(parsed), outputs.quarantine("ntriples"))
    log.info("Loaded %d triples from %s", num_loaded, source)
    return num_loaded


def take_in_feeds(
    source: str,
    outputs: Outputs,
    endpoint_mode: bool = False,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> None:
    """Ingest titles from a table of feed fetches into ``feed_graph``, then merge it into ``graph``.

    In ``endpoint_mode`` the main graph is externally owned and is left unchanged. Unparseable
    documents and incomplete entries are appended to ``quarantine/feeds``. Only the first
    ``max_entries`` entries of each fetch are ingested; ``None`` means no limit.
    """
    fetches = tables.read_table_at(outputs.spark, source, "feed_fetches", spread=True)
    feed_graph = outputs.graph("feed_graph")
    with cached(
        feeds.explode_entries(feeds.parse_fetches(fetches, max_entries))
    ) as entries:
        num_added = feed_graph.merge(feeds.build_title_triples(entries))
        append_missing_rows(
            feeds.get_rejected_entries(entries), outputs.quarantine("feeds")
        )
    log.info("Added %d triples from %s to the feed graph", num_added, source)
    if not endpoint_mode:
        outputs.graph().absorb(feed_graph)


def build_graph(
    spark: SparkSession,
    turtle_source: str,
    feed_source: str,
    out_dir: str | None = None,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Load Turtle, ingest feeds and merge them. Return the graph's size at each ``stage``.

    Writes ``graph``, ``feed_graph``, the quarantine tables and ``statistics``. Reruns are
    idempotent, even after a partial run.
    """
    for source in (turtle_source, feed_source):
        files.require_exists(spark, source)
    outputs = Outputs(spark, out_dir)
    load_turtle(turtle_source, outputs, strict=False)
    stages = {"loaded": outputs.graph().read()}
    take_in_feeds(feed_source, outputs, max_entries=max_entries)
    stages |= {
        "feed": outputs.graph("feed_graph").read(),
        "merged": outputs.graph().read(),
    }

    stage_dfs = (
        graph.withColumn("stage", lit(stage)) for stage, graph in stages.items()
    )
    sizes = statistics.compute_graph_size(
        reduce(DataFrame.union, stage_dfs), ["stage"], has_repeats=False
    )
    all_stages = create_local_df(spark, [(stage,) for stage in stages], "stage string")
    report = all_stages.join(sizes, "stage", "left").fillna(0)
    return write_json(report, outputs.folder("statistics"))


def _format_triple_listing(graph: DataFrame, *, with_label: bool) -> DataFrame:
    """Relabel blank nodes for display, and count the stored ``triples`` that map to each row."""
    has_blank_node = col("s").startswith(BLANK_PREFIX) | (col("o_kind") == BLANK)
    format_blank_node = partial(syntax.readable_blank, with_label=with_label)
    relabelled = rename_blank_nodes(graph.where(has_blank_node), format_blank_node)
    triple_counts = relabelled.groupBy(*TRIPLE_COLUMNS).agg(expr("count(*) AS triples"))
    return triple_counts.unionByName(
        graph.where(~has_blank_node).selectExpr("*", "1L AS triples")
    )


def load_turtle_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "turtle_docs",
    base: str = DEFAULT_BASE_IRI,
    strict: bool = False,
) -> DataFrame:
    """Load the Turtle documents into one stored graph.

    Returns the stored triples with blank nodes labelled by source document. Rows that become
    identical are grouped and counted.
    """
    outputs = Outputs(spark, out_dir)
    load_turtle(
        tables.resolve_rdf_source(spark, data_dir, source), outputs, base, strict
    )
    return _format_triple_listing(outputs.graph().read(), with_label=False)


def load_large_turtle_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "turtle_lines",
    base: str = DEFAULT_BASE_IRI,
    strict: bool = False,
) -> DataFrame:
    """Load Turtle files that are too large for one task, from a path or a table of their lines.

    Returns the stored triples with blank nodes identified by source file and original label, if any.
    """
    outputs = Outputs(spark, out_dir)
    load_turtle(
        tables.resolve_rdf_source(spark, data_dir, source), outputs, base, strict
    )
    return _format_triple_listing(outputs.graph().read(), with_label=True)


def validate_turtle_docs(
    spark: SparkSession,
    data_dir: str,
    source: str = "turtle_docs",
    base: str = DEFAULT_BASE_IRI,
) -> DataFrame:
    """Report whether each Turtle document is valid and how many triples it contains."""
    documents = turtle.read_documents(
        spark, tables.resolve_rdf_source(spark, data_dir, source)
    )
    return turtle.document_report(turtle.parse_documents(documents, base))


def load_ntriples_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "dump_lines",
    strict: bool = False,
) -> DataFrame:
    """Load the N-Triples dump into one stored graph; return it with blank nodes labelled by file."""
    outputs = Outputs(spark, out_dir)
    load_ntriples(tables.resolve_rdf_source(spark, data_dir, source), outputs, strict)
    return rename_blank_nodes(outputs.graph().read(), syntax.readable_blank)


def validate_ntriples_dump(
    spark: SparkSession, data_dir: str, source: str = "dump_lines"
) -> DataFrame:
    """Report the line counts and the first malformed line of each dump file."""
    location = tables.resolve_rdf_source(spark, data_dir, source)
    lines = ntriples.read_lines(spark, location, numbered=True)
    return ntriples.file_report(ntriples.parse_lines(lines))


def tables_to_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map the nation, customer, order and line item tables to a stored graph."""

    def entity_iri(entity_type: str, key_col: str) -> Column:
        return terms.iri(col(key_col), KG[f"{entity_type}_"])

    def to_decimal(column: str) -> Column:
        return col(column).try_cast("decimal(18,2)")

    def to_triples(
        records: DataFrame, entity_type: str, key_col: str, objects_by_predicate: dict
    ) -> DataFrame:
        return triples_from_records(
            records, entity_iri(entity_type, key_col)["text"], objects_by_predicate
        )

    nation, customer, lineitem = (
        tables.read_table(spark, data_dir, name)
        for name in ("nation", "customer", "lineitem")
    )
    orders = tables.read_table(spark, data_dir, "orders", spread=True)
    ordered_at = temporal.format_timestamp_ntz(col("o_orderdate"), fraction=False)
    # Customer and order keys are unique. Deduplicate line items early, on their two numeric keys.
    triple_dfs = (
        to_triples(
            nation.select("n_nationkey", "n_name"),
            "nation",
            "n_nationkey",
            {RDF.type: terms.constant(KG.Nation), RDFS.label: "n_name"},
        ).distinct(),
        to_triples(
            customer,
            "customer",
            "c_custkey",
            {
                RDF.type: terms.constant(KG.Customer),
                RDFS.label: "c_name",
                KG.segment: "c_mktsegment",
                KG.balance: to_decimal("c_acctbal"),
                KG.locatedIn: entity_iri("nation", "c_nationkey"),
            },
        ),
        to_triples(
            orders,
            "order",
            "o_orderkey",
            {
                RDF.type: terms.constant(KG.Order),
                KG.total: to_decimal("o_totalprice"),
                KG.orderDate: terms.literal(ordered_at, XSD.dateTime),
                KG.orderedBy: entity_iri("customer", "o_custkey"),
            },
        ),
        to_triples(
            lineitem.select("l_orderkey", "l_partkey").distinct(),
            "order",
            "l_orderkey",
            {KG.contains: entity_iri("part", "l_partkey")},
        ),
    )
    graph = Outputs(spark, out_dir).graph()
    graph.replace(reduce(DataFrame.union, triple_dfs), has_repeats=False)
    return graph.read()


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint_mode: bool = False,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Ingest the fetched feeds into the feed graph and the main graph.

    The main graph is stored in ``out_dir`` and initialized from ``data_dir`` if it does not exist.
    Returns the feed graph, with ``is_new`` flagging titles absent from the initial main graph.
    """
    outputs = Outputs(spark, out_dir)
    graph = outputs.graph()
    triples_path = tables.table_location(data_dir, "triples")
    if files.exists(spark, triples_path):
        graph.adopt(triples_path)
    elif not graph.exists():
        graph.start_from(read_main_graph(spark, data_dir))
    take_in_feeds(
        tables.table_location(data_dir, "feed_fetches"),
        outputs,
        endpoint_mode,
        max_entries,
    )
    initial_titles = graph.read_with_origin().where(
        (col("p") == feeds.TITLE_PREDICATE) & ~col("is_new")
    )
    feed_titles = equi_join(
        outputs.graph("feed_graph").read(), initial_titles, TRIPLE_COLUMNS, "left"
    )
    return feed_titles.selectExpr("s AS link", "o AS title", "is_new IS NULL AS is_new")


def feed_fetch_report(
    spark: SparkSession,
    data_dir: str,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Summarize the contents of each feed fetch and the number of entries accepted."""
    fetches = tables.read_table(spark, data_dir, "feed_fetches", spread=True)
    return feeds.build_fetch_report(feeds.parse_fetches(fetches, max_entries))


def merge_graphs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming triples into the stored main graph and return it with new triples flagged."""
    outputs = Outputs(spark, out_dir)
    incoming_triples = tables.read_table(spark, data_dir, "triple_arrivals")
    graph = outputs.graph()
    graph.start_from(read_main_graph(spark, data_dir))
    append_missing_rows(
        filter_incomplete_rows(incoming_triples), outputs.quarantine("arrivals")
    )
    log.info(
        "Merged in %d new triples", graph.merge(filter_complete_rows(incoming_triples))
    )
    return graph.read_with_origin()


def build_and_profile_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Build the graph from the Turtle documents and feeds, and return its size at each stage."""
    turtle_source = tables.resolve_rdf_source(spark, data_dir, "turtle_docs")
    feed_source = tables.table_location(data_dir, "feed_fetches")
    return build_graph(spark, turtle_source, feed_source, out_dir, max_entries)
