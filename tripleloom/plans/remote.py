"""Jobs that query local copies of remote graphs, alone or together with the main graph."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from importlib import resources
from urllib.parse import quote

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripleloom.frames import create_local_df
from tripleloom.model import Literal
from tripleloom.operators import described
from tripleloom.operators.graphs import select_remote_graph
from tripleloom.operators.joins import federated_join, join, optional
from tripleloom.operators.labels import with_labels
from tripleloom.operators.patterns import (
    PatternTerm,
    match_instances,
    match_label,
    links,
    match,
)
from tripleloom.operators.solutions import texts
from tripleloom.plans.inputs import (
    KG,
    MUSIC_ENDPOINT,
    PLACES_ENDPOINT,
    REMOTE,
    REVIEWS_ENDPOINT,
    read_remote_graphs,
    graph_at,
    has_remote_graphs,
    read_main_graph,
)
from tripleloom.session import run_concurrently
from tripleloom.sinks.results import to_text_lines, write_lines
from tripleloom.storage import files
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import checkpoint_to_scratch
from tripleloom.storage.versions import VersionedFolder
from tripleloom.vocabulary import OWL, RDF, RDFS

log = logging.getLogger(__name__)

Query = Callable[[DataFrame], DataFrame]

_QUERY_ERROR_TYPES = AnalysisException, LookupError, TypeError, ValueError
# SQLSTATE classes for cardinality violations, data exceptions and errors raised by the query.
_DATA_ERROR_SQLSTATE_CLASSES = ("21", "22", "P0")
_STATUS_SCHEMA = "query string, failed boolean"


def named_instances(graph: DataFrame) -> DataFrame:
    """Return each typed node with its class and optional label. Works on any graph."""
    typed_nodes = links(graph, "?node", RDF.type, "?class")
    return optional(typed_nodes, match(graph, "?node", RDFS.label, "?name"))


def build_pattern_query(patterns: Sequence[Sequence[PatternTerm | dict]]) -> Query:
    """Build a query that joins triple patterns in order. Dict terms are converted to literals."""

    def query(graph: DataFrame) -> DataFrame:
        parsed_patterns = (
            [Literal(**term) if isinstance(term, dict) else term for term in row]
            for row in patterns
        )
        return join(*(match(graph, *pattern) for pattern in parsed_patterns))

    return query


def _is_query_error(error: Exception) -> bool:
    """Return whether the error was caused by the query rather than the cluster or storage."""
    return (
        isinstance(error, _QUERY_ERROR_TYPES)
        or (error.getSqlState() or "")[:2] in _DATA_ERROR_SQLSTATE_CLASSES
    )


def _write_query_error(
    error: Exception, subject: str, folder: VersionedFolder
) -> DataFrame:
    """Log a query error and write it as the only output line. Re-raise any other error."""
    if not _is_query_error(error):
        raise error
    message = str(error).strip().partition("\n")[0]
    log.error("%s: %s", subject, message)
    error_df = create_local_df(
        folder.spark, [(f"Query error: {message}",)], "line string"
    )
    return write_lines(error_df, folder)


def _execute_query(
    spark: SparkSession,
    data_dir: str,
    query: Query,
    endpoint: str | None,
    folder: VersionedFolder,
) -> DataFrame:
    try:
        solutions = query(graph_at(spark, data_dir, endpoint))
        status, lines = "ok", write_lines(to_text_lines(solutions), folder)
    except (PySparkException, *_QUERY_ERROR_TYPES) as error:
        log_prefix = f"The query failed on {endpoint or 'the main graph'}"
        status, lines = "error", _write_query_error(error, log_prefix, folder)
    return lines.select(
        lit(endpoint).cast("string").alias("endpoint"),
        lit(status).alias("status"),
        "line",
    )


def adhoc_graph_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query: Query = named_instances,
    endpoints: Sequence[str | None] = (),
    patterns: Sequence[Sequence[PatternTerm | dict]] = (),
) -> DataFrame:
    """Run an ad hoc query against each of ``endpoints``, where ``None`` is the main graph.

    The query is either a function from a graph to solutions, composed of the library's operators,
    or a list of triple ``patterns`` to join. Solutions for the n-th graph are written to
    ``solutions/n``, one ``line`` each. A query error is reported as a single line with ``status``
    set to error, and the remaining graphs are still queried. Any other failure, such as a full
    disk, aborts the job and leaves the previous output intact.

    By default, queries the main graph, plus the music graph if ``data_dir`` has remote graphs.
    """
    if not endpoints:
        endpoints = (
            (None, MUSIC_ENDPOINT) if has_remote_graphs(spark, data_dir) else (None,)
        )
    query = build_pattern_query(patterns) if patterns else query
    outputs = Outputs(spark, out_dir)
    result_dfs = (
        _execute_query(
            spark, data_dir, query, endpoint, outputs.folder(f"solutions/{index}")
        )
        for index, endpoint in enumerate(endpoints, start=1)
    )
    return reduce(DataFrame.union, result_dfs)


def run_query_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queries_file: str = "",
) -> DataFrame:
    """Run the named queries in a JSON file against the main and remote graphs.

    The file contains ``queries`` keyed by name, in the :mod:`tripleloom.operators.described`
    format, and optional ``prefixes``. It defaults to ``example_queries.json`` in this package. Each
    query's solutions, or its error, are written to ``solutions/query=NAME`` as text lines.

    Returns the distinct solutions as strings, with a ``query`` column, one column per variable and
    a ``failed`` flag. A failed query produces a single row with ``failed`` set to true.
    """
    if queries_file:
        batch = json.loads(files.read_text(spark, queries_file))
    else:
        batch = _load_json_resource("example_queries.json")
    return _execute_query_batch(spark, data_dir, Outputs(spark, out_dir), batch)


def run_report_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the standard reports: rankings, a paginated query, and totals by month and city.

    The queries are defined in ``report_queries.json`` and executed as in :func:`run_query_batch`.
    """
    return _execute_query_batch(
        spark,
        data_dir,
        Outputs(spark, out_dir),
        _load_json_resource("report_queries.json"),
    )


def _load_json_resource(file_name: str) -> dict:
    return json.loads(resources.read_text(__package__, file_name))


def _execute_query_batch(
    spark: SparkSession, data_dir: str, outputs: Outputs, batch: dict
) -> DataFrame:
    @cache
    def get_graph(endpoint: str | None) -> DataFrame:
        if endpoint is None:
            return read_main_graph(spark, data_dir)
        return select_remote_graph(
            read_remote_graphs(spark, data_dir, required=False), endpoint
        )

    def run_query(name: str) -> DataFrame:
        query_fn = partial(
            described.answer, batch["queries"][name], get_graph, batch.get("prefixes")
        )
        return _execute_named_query(
            name, query_fn, outputs.folder(f"solutions/query={quote(name, safe='')}")
        )

    combined_df = create_local_df(spark, [], _STATUS_SCHEMA)
    for result_df in run_concurrently(
        spark, (partial(run_query, name) for name in batch["queries"])
    ):
        combined_df = combined_df.unionByName(result_df, allowMissingColumns=True)
    return combined_df.select(*combined_df.drop("failed").columns, "failed")


def _execute_named_query(
    name: str, query_fn: Callable[[], DataFrame], folder: VersionedFolder
) -> DataFrame:
    try:
        result_df = texts(query_fn())
        if conflicting_columns := {"query", "failed"}.intersection(result_df.columns):
            raise ValueError(
                f"A query of a batch cannot return a variable named {min(conflicting_columns)}"
            )
        result_df = checkpoint_to_scratch(
            result_df.select(
                *(col(column).cast("string") for column in result_df.columns)
            )
        )
    except (PySparkException, *_QUERY_ERROR_TYPES) as error:
        _write_query_error(error, f"The query {name} failed", folder)
        return create_local_df(folder.spark, [(name, True)], _STATUS_SCHEMA)
    write_lines(to_text_lines(result_df), folder)
    return result_df.distinct().withColumns({"query": lit(name), "failed": lit(False)})


def endpoint_songs_by_artist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = MUSIC_ENDPOINT,
    artist: str = "Brindosk Zulthe",
) -> DataFrame:
    """List the songs in a remote graph whose performer is labeled ``artist``."""
    graph = select_remote_graph(read_remote_graphs(spark, data_dir), endpoint)
    songs = join(
        links(graph, "?song", REMOTE.performer, "?artist"),
        match_label(graph, "?artist", artist),
        match_instances(graph, "?song", REMOTE.Song),
    )
    labeled_songs = checkpoint_to_scratch(with_labels(songs, graph, "song"))
    write_lines(to_text_lines(labeled_songs), Outputs(spark, out_dir).folder("songs"))
    return labeled_songs


def federated_review_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews from one remote graph to their authors' cities and populations from another."""
    main_graph = read_main_graph(spark, data_dir)
    remote_graphs = read_remote_graphs(spark, data_dir)
    reviews = select_remote_graph(remote_graphs, REVIEWS_ENDPOINT)
    places = select_remote_graph(remote_graphs, PLACES_ENDPOINT)
    rows = federated_join(
        match(places, "?place", REMOTE.population, "?population"),
        join(
            links(main_graph, "?customer", KG.locatedIn, "?city"),
            links(main_graph, "?city", OWL.sameAs, "?place"),
        ),
        join(
            links(reviews, "?review", REMOTE.author, "?customer"),
            match(reviews, "?review", REMOTE.stars, "?stars"),
        ),
    )
    return texts(rows, "review", "customer", "city", "place", "stars", "population")
