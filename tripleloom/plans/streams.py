"""Streaming jobs. Each processes the files that have arrived since its last run in ``out_dir``.

To run one continuously, start its stream from :mod:`tripleloom.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.operators.accounting import DEFAULT_MAX_TOKENS
from tripleloom.operators.traversal import get_same_as_links, get_links_by_predicates
from tripleloom.plans.inputs import KG, read_remote_graphs, read_main_graph
from tripleloom.sources import feeds, tables
from tripleloom.storage.closures import StoredClosure
from tripleloom.storage.groups import StoredComponents
from tripleloom.storage.outputs import Outputs
from tripleloom.streaming import graphs, totals

PLACE_LINKS = (KG.shipTo, KG.locatedIn)


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table_stream(spark, tables.table_location(data_dir, name), name)


def stream_feed_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Append deduplicated title triples from incoming fetches to the feed graph."""
    outputs = Outputs(spark, out_dir)
    fetches_df = _read_input_stream(spark, data_dir, "feed_fetches")
    graphs.start_feed_graph_stream(
        fetches_df, outputs, max_entries=max_entries
    ).awaitTermination()
    return outputs.graph("feed_graph").read()


def stream_merge_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming triples into the stored main graph."""
    outputs = Outputs(spark, out_dir)
    outputs.graph().start_from(read_main_graph(spark, data_dir))
    graphs.start_graph_merge_stream(
        _read_input_stream(spark, data_dir, "triple_arrivals"), outputs
    ).awaitTermination()
    return outputs.graph().read()


def stream_graph_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored main graph's exact sizes, class and predicate counts."""
    outputs = Outputs(spark, out_dir)
    outputs.graph().start_from(read_main_graph(spark, data_dir))
    arrivals_df = _read_input_stream(spark, data_dir, "triple_arrivals")
    graphs.start_graph_merge_stream(
        arrivals_df, outputs, counting=True
    ).awaitTermination()
    return outputs.statistics().read()


def stream_place_closure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the transitive closure of the ``shipTo`` and ``locatedIn`` links.

    The closure is seeded from the main graph, so a roll-up by city, region or country is one join.
    """
    outputs = Outputs(spark, out_dir)
    name = "place_closure"
    closure = StoredClosure(outputs.folder(name))
    if not closure.exists():
        closure.replace(
            get_links_by_predicates(read_main_graph(spark, data_dir), PLACE_LINKS)
        )
    arrivals_df = _read_input_stream(spark, data_dir, "triple_arrivals")
    graphs.start_closure_stream(
        arrivals_df, outputs, name, PLACE_LINKS
    ).awaitTermination()
    return closure.read()


def stream_same_as_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored groups of equivalent IRIs from incoming triples.

    The groups are seeded from the ``owl:sameAs`` links of all remote graphs. Links from the
    ``triples`` table are then streamed in.
    """
    outputs = Outputs(spark, out_dir)
    components = StoredComponents(outputs.folder("same_as_groups"))
    if not components.exists():
        components.add(
            get_same_as_links(read_remote_graphs(spark, data_dir, required=False))
        )
    graphs.start_same_as_stream(
        _read_input_stream(spark, data_dir, "triples"), outputs
    ).awaitTermination()
    return components.read()


def stream_predicate_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of incoming messages and triples per predicate."""
    counts_df = totals.running_predicate_counts(
        _read_input_stream(spark, data_dir, "triple_arrivals")
    )
    table = totals.TotalsTable(
        Outputs(spark, out_dir), "predicate_counts", counts_df, "predicate"
    )
    table.keep_current().awaitTermination()
    return table.read()


def stream_session_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_tokens: int = DEFAULT_MAX_TOKENS,
) -> DataFrame:
    """Maintain running token totals per session from incoming requests."""
    usage_df = totals.running_session_tokens(
        _read_input_stream(spark, data_dir, "prompt_requests"), max_tokens
    )
    table = totals.TotalsTable(
        Outputs(spark, out_dir), "session_tokens", usage_df, "session_id"
    )
    table.keep_current().awaitTermination()
    return table.read()
