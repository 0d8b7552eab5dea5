"""Case-insensitive regex search over the literal and IRI objects of a graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, expr, when

from tripleloom.frames import create_local_df
from tripleloom.functions import regex
from tripleloom.model import BLANK, TRIPLE_COLUMNS
from tripleloom.operators.labels import look_up_labels
from tripleloom.operators.ordering import limit_deterministically
from tripleloom.storage.outputs import Outputs

SEARCHES_PER_SCAN = 200
_REGEX_FLAGS = "i"
_REJECTED_SEARCH_SCHEMA = "term_id bigint, search_term string, reason string"


@dataclass(frozen=True)
class SearchResults:
    """The matches for a table of searches, and the searches rejected as invalid."""

    matches: DataFrame
    refused: DataFrame


def search(
    graph: DataFrame, expression: str, limit: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the subjects ``s`` with an object that contains a regex match, with their labels.

    ``by`` lists grouping columns, such as an endpoint, that split the rows into separate graphs.
    """
    if error := get_regex_error(graph.sparkSession, expression):
        raise ValueError(f"Malformed search expression {expression!r}: {error}")
    matches = graph.where(
        (col("o_kind") != BLANK) & regex.matches(col("o"), expression, _REGEX_FLAGS)
    )
    return limit_deterministically(
        look_up_labels(matches.select(*by, "s").distinct(), graph, "s", by), limit
    )


def run_searches(
    graph: DataFrame, searches: DataFrame, batch_size: int = SEARCHES_PER_SCAN
) -> SearchResults:
    """Run each search in a table of ``term_id`` and ``search_term``, skipping invalid expressions.

    ``matches`` has the ``term_id``, the subject ``s`` and its count of distinct matching triples as
    ``matches``. ``refused`` has the ``term_id``, ``search_term`` and ``reason`` of each rejected
    search.
    """
    searches = searches.select("term_id", "search_term")
    return run_searches_in_batches(searches, partial(_search_once, graph), batch_size)


def run_searches_in_batches(
    searches: DataFrame,
    run_batch: Callable[[Sequence[Row]], SearchResults],
    batch_size: int = SEARCHES_PER_SCAN,
) -> SearchResults:
    """Fetch and run a table of searches in batches of ``batch_size`` rows.

    The expressions become literals in the query plan, so each is compiled once per task, and each
    batch needs only one scan of the graph.
    """
    first_rows = searches.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        return run_batch(first_rows)
    scratch = Outputs(searches.sparkSession)
    matches_folder = scratch.folder("matches")
    rejected_folder = scratch.folder("refused")
    for results in map(run_batch, _iter_search_batches(searches, batch_size)):
        matches_folder.append(results.matches.write.format("parquet"))
        rejected_folder.append(results.refused.write.format("parquet"))
    return SearchResults(
        matches_folder.read(results.matches.schema),
        rejected_folder.read(results.refused.schema),
    )


def get_regex_error(spark: SparkSession, expression: str | None) -> str | None:
    """Return an error message if the expression is missing or invalid, otherwise ``None``."""
    return (
        "No expression"
        if expression is None
        else regex.find_syntax_error(spark, expression, _REGEX_FLAGS)
    )


def find_matching_triples(graph: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Return each ``expression`` with the triples it matches, using a single scan."""
    return _find_labelled_matches(
        graph, {pattern: pattern for pattern in expressions}, "expression", "string"
    )


def _iter_search_batches(searches: DataFrame, size: int) -> Iterator[list[Row]]:
    num_partitions = searches.count() // size + 1
    rows = searches.repartition(num_partitions, "term_id").toLocalIterator()
    while batch := list(islice(rows, size)):
        yield batch


def _search_once(graph: DataFrame, searches: Sequence[Row]) -> SearchResults:
    spark = graph.sparkSession
    valid_expressions, rejected_rows = {}, []
    for term_id, expression in searches:
        if error := get_regex_error(spark, expression):
            rejected_rows.append((term_id, expression, error))
        else:
            valid_expressions[term_id] = expression
    rejected_df = create_local_df(spark, rejected_rows, _REJECTED_SEARCH_SCHEMA)
    matches = _find_labelled_matches(
        graph, valid_expressions, "term_id", "bigint"
    ).distinct()
    return SearchResults(
        matches.groupBy("term_id", "s").agg(expr("count(*) AS matches")), rejected_df
    )


def _find_labelled_matches(
    graph: DataFrame, expressions: Mapping[int | str, str], name: str, label_type: str
) -> DataFrame:
    match_labels = [
        when(regex.matches(col("o"), expression, _REGEX_FLAGS), label)
        for label, expression in expressions.items()
    ]
    labels = explode(array(*match_labels).cast(f"array<{label_type}>")).alias(name)
    searchable = graph.where(col("o_kind") != BLANK)
    return searchable.select(labels, *TRIPLE_COLUMNS).where(col(name).isNotNull())
