"""Job input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tripleloom.model import TRIPLE_SCHEMA
from tripleloom.session import get_conf_bytes
from tripleloom.storage import files

SCHEMAS = {
    "triples": TRIPLE_SCHEMA,
    "triple_arrivals": f"arrival_id bigint, sent_at timestamp_ntz, {TRIPLE_SCHEMA}",
    "endpoint_triples": f"endpoint string, {TRIPLE_SCHEMA}",
    "graph_versions": f"version string, {TRIPLE_SCHEMA}",
    "turtle_docs": "doc_id string, text string",
    "dump_lines": "file_name string, line_no bigint, line string",
    "turtle_lines": "file_name string, line_no bigint, line string",
    "feed_fetches": "fetch_id bigint, url string, fetched_at timestamp_ntz, content string",
    "asked_subjects": "subject string",
    "search_terms": "term_id bigint, search_term string",
    "prompt_requests": (
        "request_id bigint, session_id bigint, asked_at timestamp_ntz, endpoint string, "
        "prompt string, query_text string, result_text string"
    ),
}
_PARQUET_SUFFIX = ".parquet"


def table_location(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, name + _PARQUET_SUFFIX)


def is_table(location: str) -> bool:
    return str(location).rstrip("/").endswith(_PARQUET_SUFFIX)


def resolve_rdf_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a raw RDF source: an absolute location, or a table, folder or file in ``data_dir``."""
    if re.match(r"/|[a-z][a-z0-9]*:/", name):
        return name
    table_path = table_location(data_dir, name)
    return (
        table_path
        if files.exists(spark, table_path)
        else files.join_path(data_dir, name)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the named table from the data directory; see :func:`read_table_at`."""
    return read_table_at(spark, table_location(data_dir, name), name, spread=spread)


def read_table_at(
    spark: SparkSession, location: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table, applying its declared schema if it has one.

    Set ``spread`` for expensive per-row work. A table with too few files and bytes to give every
    core an input split is then repartitioned across all cores; a larger one is never shuffled.
    """
    files.require_exists(spark, location)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(str(location))
    return repartition_if_small(df, location) if spread else df


def repartition_if_small(df: DataFrame, location: str) -> DataFrame:
    """Repartition across all cores if the source files yield too few splits to use them all."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    file_count, total_bytes = files.get_file_count_and_size(spark, location)
    return (
        df.repartition(parallelism)
        if file_count < parallelism and total_bytes < parallelism * split_bytes
        else df
    )


def read_table_stream(
    spark: SparkSession,
    location: str,
    name: str,
    max_bytes_per_batch: int = 64 * 1024**3,
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    files.require_exists(spark, location)
    if not files.is_folder(spark, location):
        # Spark's file source needs a directory or a glob, so wrap a single file name in a glob.
        folder, separator, file_name = str(location).rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
        str(location)
    )
