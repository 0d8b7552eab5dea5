"""Streaming queries that update a stored graph or its statistics, components and closures.

Records are deduplicated against the stored tables. The queries are therefore stateless, batch
replays are idempotent, and batch jobs can write to the same tables between streaming runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripleloom.operators.graphs import filter_complete_rows, filter_incomplete_rows
from tripleloom.operators.traversal import get_same_as_links, get_links_by_predicates
from tripleloom.sinks.results import append_missing_rows
from tripleloom.sources import feeds
from tripleloom.storage.closures import StoredClosure
from tripleloom.storage.groups import StoredComponents
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import cached
from tripleloom.streaming import core


def start_feed_graph_stream(
    fetches: DataFrame,
    outputs: Outputs,
    every: str | None = None,
    *,
    max_entries: int | None = feeds.DEFAULT_MAX_ENTRIES,
    into_main_graph: bool = False,
) -> StreamingQuery:
    """Append each new title triple to ``feed_graph``, and to ``graph`` if ``into_main_graph``."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_outputs = _bind_to_batch_session(batch_df, outputs)
        with cached(batch_df) as entries_df:
            batch_outputs.graph("feed_graph").merge(
                feeds.build_title_triples(entries_df)
            )
            append_missing_rows(
                feeds.get_rejected_entries(entries_df),
                batch_outputs.quarantine("feeds"),
            )
        if into_main_graph:
            batch_outputs.graph().absorb(batch_outputs.graph("feed_graph"))

    entries_stream = feeds.explode_entries(feeds.parse_fetches(fetches, max_entries))
    return core.start(entries_stream, write_batch, outputs, "feed_titles", every)


def start_graph_merge_stream(
    triples: DataFrame,
    outputs: Outputs,
    every: str | None = None,
    *,
    counting: bool = False,
) -> StreamingQuery:
    """Merge incoming triples into ``graph``, refreshing its statistics if ``counting`` is set."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = filter_incomplete_rows(batch_df)
        quarantine = outputs.quarantine("arrivals")
        if not rejected_df.isEmpty():
            quarantine.append_batch(rejected_df.write.format("parquet"), batch_id)
            quarantine.combine_additions(rejected_df.schema)
        batch_outputs = _bind_to_batch_session(batch_df, outputs)
        batch_outputs.graph().merge(filter_complete_rows(batch_df))
        if counting:
            batch_outputs.statistics().refresh()

    return core.start(triples, write_batch, outputs, "graph", every)


def start_same_as_stream(
    triples: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``same_as_groups`` from incoming ``owl:sameAs`` edges between IRIs."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        StoredComponents(
            _bind_to_batch_session(batch_df, outputs).folder("same_as_groups")
        ).add(batch_df)

    return core.start(
        get_same_as_links(triples), write_batch, outputs, "same_as_groups", every
    )


def start_closure_stream(
    triples: DataFrame,
    outputs: Outputs,
    name: str,
    predicates: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Update the transitive closure ``name`` from incoming edges with any of the ``predicates``."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        StoredClosure(_bind_to_batch_session(batch_df, outputs).folder(name)).add(
            batch_df
        )

    edges_stream = get_links_by_predicates(filter_complete_rows(triples), predicates)
    return core.start(edges_stream, write_batch, outputs, name, every)


def _bind_to_batch_session(batch_df: DataFrame, outputs: Outputs) -> Outputs:
    """Bind the store to the micro-batch's own session, which must also read the stored tables."""
    return Outputs(batch_df.sparkSession, outputs.location)
