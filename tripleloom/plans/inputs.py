"""Input readers shared by the jobs, and the namespaces used in the company's graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.frames import create_local_df
from tripleloom.operators.graphs import select_remote_graph
from tripleloom.sources.tables import SCHEMAS, read_table, table_location
from tripleloom.storage import files
from tripleloom.storage.graphs import StoredGraph
from tripleloom.storage.outputs import Outputs
from tripleloom.vocabulary import Namespace

KG = Namespace("http://example.org/kg/")
REMOTE = Namespace("http://vocab.example/")

MUSIC_ENDPOINT = "http://music.example/sparql"
PLACES_ENDPOINT = "http://places.example/sparql"
REVIEWS_ENDPOINT = "http://reviews.example/sparql"


def read_main_graph(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read the ``triples`` table, falling back to the graph a load job stored in ``data_dir``."""
    store = _find_loaded_graph(spark, data_dir)
    return (
        store.read() if store else read_table(spark, data_dir, "triples", spread=spread)
    )


def get_main_graph_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StoredGraph:
    """Return the main graph's store. A ``triples`` table is copied to ``out_dir`` on first use."""
    store = _find_loaded_graph(spark, data_dir) or Outputs(spark, out_dir).graph()
    if not store.exists():
        store.replace(read_table(spark, data_dir, "triples"))
    return store


def _find_loaded_graph(spark: SparkSession, data_dir: str) -> StoredGraph | None:
    store = Outputs(spark, data_dir).graph()
    has_table = files.exists(spark, table_location(data_dir, "triples"))
    return store if not has_table and store.exists() else None


def has_remote_graphs(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, table_location(data_dir, "endpoint_triples"))


def read_remote_graphs(
    spark: SparkSession, data_dir: str, *, required: bool = True
) -> DataFrame:
    """Read the triples of all remote graphs, each tagged with its ``endpoint``.

    If ``required`` is false and the table is missing, returns an empty DataFrame.
    """
    if not required and not has_remote_graphs(spark, data_dir):
        return create_local_df(spark, [], SCHEMAS["endpoint_triples"])
    return read_table(spark, data_dir, "endpoint_triples")


def graph_at(
    spark: SparkSession, data_dir: str, endpoint: str | None, *, spread: bool = False
) -> DataFrame:
    """Read the local copy of the graph at ``endpoint``, or the main graph if none is given."""
    if not endpoint:
        return read_main_graph(spark, data_dir, spread=spread)
    graph = select_remote_graph(
        read_remote_graphs(spark, data_dir, required=False), endpoint
    )
    if graph.isEmpty():
        raise ValueError(f"There is no copy of the graph at {endpoint}")
    return graph


def asked_subjects(spark: SparkSession, data_dir: str, subject: str = "") -> DataFrame:
    """Return ``subject`` as a single row if given, otherwise the ``asked_subjects`` table."""
    if subject:
        return create_local_df(spark, [(subject,)], SCHEMAS["asked_subjects"])
    return read_table(spark, data_dir, "asked_subjects")
