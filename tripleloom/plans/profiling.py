"""Jobs that compute profiling statistics for the main and remote graphs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripleloom.operators import statistics
from tripleloom.operators.ordering import DEFAULT_LIMIT, with_int_position
from tripleloom.plans.inputs import read_remote_graphs, read_main_graph
from tripleloom.sinks.results import write_json
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import checkpoint_to_scratch


def _measure_all_graphs(
    spark: SparkSession, data_dir: str, measure: Callable[..., DataFrame]
) -> DataFrame:
    """Return one row of statistics per endpoint, plus a null-endpoint row for the main graph."""
    remote_stats = measure(
        read_remote_graphs(spark, data_dir, required=False), by=["endpoint"]
    )
    return remote_stats.unionByName(
        measure(read_main_graph(spark, data_dir)), allowMissingColumns=True
    )


def graph_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the exact graph size, and write it and the per-class instance counts as JSON."""
    outputs = Outputs(spark, out_dir)
    write_json(class_frequencies(spark, data_dir), outputs.folder("class_frequencies"))
    return write_json(
        statistics.compute_graph_size(read_main_graph(spark, data_dir)),
        outputs.folder("size"),
    )


def count_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triples in the main graph and in each remote graph."""
    return _measure_all_graphs(spark, data_dir, statistics.count_triples)


def approx_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the main graph and of each remote graph in a single scan."""
    return _measure_all_graphs(spark, data_dir, statistics.estimated_graph_size)


def approx_predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate triple, subject and object counts per predicate.

    Useful for identifying candidate keys and multi-valued predicates.
    """
    return statistics.estimate_predicate_profile(read_main_graph(spark, data_dir))


def endpoint_capped_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cap: int | None = statistics.DISTINCT_CAP,
    class_cap: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Compute capped statistics for each remote graph and write one JSON object per endpoint."""
    remote_graphs = read_remote_graphs(spark, data_dir)
    stats = checkpoint_to_scratch(
        statistics.compute_capped_stats(remote_graphs, "endpoint", cap, class_cap)
    )
    class_freq_expr = (
        "if(measure = 'class_freq', struct(class, value AS instances), NULL)"
    )
    count_exprs = (
        f"max(if(measure = '{m}', value, NULL)) AS {m}"
        for m in statistics.TERM_MEASURES
    )
    summaries = stats.groupBy("endpoint").agg(
        *map(expr, count_exprs),
        expr(f"sort_array(collect_list({class_freq_expr})) AS class_freq"),
    )
    write_json(summaries, Outputs(spark, out_dir).folder("endpoint_statistics"))
    return stats


def class_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances of every class."""
    return statistics.class_frequencies(read_main_graph(spark, data_dir)).selectExpr(
        "class.text AS class",
        "class.kind AS class_kind",
        "class.datatype AS class_dt",
        "class.lang AS class_lang",
        "instances",
    )


def top_predicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Rank the most frequent predicates."""
    ranking = statistics.top_predicates(read_main_graph(spark, data_dir), limit)
    return write_json(
        with_int_position(ranking), Outputs(spark, out_dir).folder("top_predicates")
    )


def rarest_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Rank the least frequent predicates."""
    ranking = statistics.rarest_predicates(read_main_graph(spark, data_dir), limit)
    return write_json(
        with_int_position(ranking), Outputs(spark, out_dir).folder("rarest_properties")
    )


def rarest_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Rank the classes with the fewest instances."""
    ranking = statistics.rarest_classes(
        read_main_graph(spark, data_dir), limit
    ).selectExpr(
        "position", "class.text AS class", "class.kind AS class_kind", "instances"
    )
    return write_json(
        with_int_position(ranking), Outputs(spark, out_dir).folder("rarest_classes")
    )
