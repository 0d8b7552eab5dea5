"""End-to-end graph workflows, for a graph loaded from files or hosted by an endpoint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tripleloom.model import BLANK, BLANK_PREFIX, OBJECT_COLUMNS
from tripleloom.operators import discovery, reports, search, statistics
from tripleloom.plans import exploring, loading
from tripleloom.plans.inputs import KG, read_remote_graphs, graph_at, read_main_graph
from tripleloom.sinks.results import format_text_line, write_documents, write_json
from tripleloom.sources import feeds, tables
from tripleloom.storage import files
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import checkpoint_to_scratch

_GRAPH_KEYS = ["endpoint"]


def file_mode_session(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    subject: str = KG.catalog,
    source: str = "turtle_lines",
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Load Turtle, count the triples, merge the feeds, count again, and query one subject.

    Each step reads the graph from ``out_dir``, as the standalone jobs do. The ``answer`` column
    labels the triple counts ('loaded' and 'merged') and the subject's 'relationships', in which all
    blank node objects share one label. The relationships are also written as JSON and Graphviz DOT.
    """
    fetches_path = tables.table_location(data_dir, "feed_fetches")
    files.require_exists(spark, fetches_path)
    outputs = Outputs(spark, out_dir)
    store_path = outputs.location

    def get_graph_size(stage: str) -> DataFrame:
        count_df = statistics.count_triples(read_main_graph(spark, store_path))
        return count_df.select(
            lit(stage).alias("answer"), col("triple_count").alias("triples")
        )

    loading.load_turtle(
        tables.resolve_rdf_source(spark, data_dir, source), outputs, strict=False
    )
    loaded_size_df = get_graph_size("loaded")
    loading.take_in_feeds(fetches_path, outputs, max_entries=max_entries)
    sizes_df = loaded_size_df.union(get_graph_size("merged"))

    exploring.neighbourhood_dot(spark, store_path, store_path, subject=subject)
    relationships_df = exploring.subject_relationships(
        spark, store_path, store_path, subject=subject
    )
    normalized_df = relationships_df.withColumn(
        "o", when(col("o_kind") == BLANK, BLANK_PREFIX).otherwise(col("o"))
    )
    grouped = normalized_df.groupBy(
        lit("relationships").alias("answer"), "p", *OBJECT_COLUMNS
    )
    return grouped.agg(expr("count(*) AS triples")).unionByName(
        sizes_df, allowMissingColumns=True
    )


def explore_remote_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = "",
    expression: str = "quél.o",
    subject: str = "http://music.example/artist/headliner",
) -> DataFrame:
    """Report the schema, overview, search hits and a subject's triples for one or all remote graphs.

    Returns the columns ``endpoint``, ``section``, ``item`` and ``value``. Per-graph documents are
    written to ``schema``, ``report``, ``search`` and ``drawing``, and JSON to ``relationships``.
    """
    if endpoint:
        graphs_df = graph_at(spark, data_dir, endpoint).select(
            lit(endpoint).alias("endpoint"), "*"
        )
    else:
        graphs_df = read_remote_graphs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    endpoints_df = checkpoint_to_scratch(graphs_df.select(_GRAPH_KEYS).distinct())

    def write_output(name: str, lines_df: DataFrame, *sort_columns: str) -> None:
        write_documents(lines_df, "endpoint", sort_columns, outputs.folder(name))

    hits_df = checkpoint_to_scratch(
        search.search(graphs_df, expression, by=_GRAPH_KEYS)
    )
    write_output(
        "search",
        hits_df.withColumn("line", format_text_line(["s", "label", "label_lang"])),
        "line",
    )
    schema_df = discovery.find_schema_declarations(graphs_df, _GRAPH_KEYS)
    write_output(
        "schema",
        schema_df.withColumn("line", discovery.format_schema_line()),
        "type",
        "entity",
    )
    overview_df = reports.build_overview_rows(graphs_df, by=_GRAPH_KEYS)
    write_output(
        "report",
        reports.render_overview_markdown(overview_df, endpoints_df),
        "section",
        "position",
    )
    outgoing_df = graphs_df.where(col("s") == subject).distinct()
    relationships_df = write_json(outgoing_df, outputs.folder("relationships"))
    dot_df = reports.render_neighbourhood_dot(
        relationships_df, endpoints_df.select("*", lit(subject)), by=_GRAPH_KEYS
    )
    write_output("drawing", dot_df.withColumnRenamed("dot", "line"))

    section_dfs = (
        overview_df.select("endpoint", "section", "item", "value"),
        schema_df.select("endpoint", lit("schema"), "entity", "type"),
        hits_df.select("endpoint", lit("search"), "s", "label").distinct(),
        relationships_df.select("endpoint", lit("relationships"), "p", "o").distinct(),
    )
    return reduce(DataFrame.union, section_dfs)
