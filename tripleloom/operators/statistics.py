"""Exact, capped and approximate graph size statistics.

``by`` lists extra grouping columns, such as an endpoint, that split the rows into separate graphs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from tripleloom.frames import may_have_duplicates
from tripleloom.functions import terms
from tripleloom.model import OBJECT_COLUMNS, TRIPLE_COLUMNS
from tripleloom.operators.ordering import DEFAULT_LIMIT, top_k, top_k_per_group
from tripleloom.sizing import count_distinct_by_key, deduplicate_rows
from tripleloom.vocabulary import RDF

DISTINCT_CAP = 1000

# Maps each size measure to the columns whose distinct values it counts.
SIZE_MEASURES = {
    "triple_count": TRIPLE_COLUMNS,
    "unique_subjects": ("s",),
    "unique_predicates": ("p",),
    "unique_objects": OBJECT_COLUMNS,
}
TERM_MEASURES = ("unique_subjects", "unique_predicates", "unique_objects")


def _count_distinct(graph: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    distinct_values = graph.select(*by, *SIZE_MEASURES[measure]).distinct()
    return distinct_values.groupBy(*by).agg(expr(f"count(*) AS {measure}"))


def _deduplicate_triples(graph: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        deduplicate_rows(graph.select(*by, *TRIPLE_COLUMNS))
        if may_have_duplicates(graph)
        else graph
    )


def count_triples(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct triples as ``triple_count``."""
    return (
        _deduplicate_triples(graph, by)
        .groupBy(*by)
        .agg(expr("count(*) AS triple_count"))
    )


def compute_graph_size(
    graph: DataFrame, by: Sequence[str] = (), *, has_repeats: bool = True
) -> DataFrame:
    """Compute exact distinct counts of triples, subjects, predicates and object terms.

    Subjects and predicates are counted with separate single-column scans. This is much cheaper than
    four distinct counts in one aggregation, which would expand every row into four copies.
    """
    if has_repeats and may_have_duplicates(graph):
        counts_per_object = count_distinct_by_key(
            graph.select(*by, *TRIPLE_COLUMNS), [*by, *OBJECT_COLUMNS]
        )
    else:
        counts_per_object = graph.groupBy(*by, *OBJECT_COLUMNS).count()
    measure_dfs = [
        counts_per_object.groupBy(*by).agg(
            expr("sum(count) AS triple_count"), expr("count(*) AS unique_objects")
        ),
        _count_distinct(graph, by, "unique_subjects"),
        _count_distinct(graph, by, "unique_predicates"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), measure_dfs
    )
    return combined.groupBy(*by).agg(
        *(
            expr(f"coalesce(sum({measure}), 0) AS {measure}")
            for measure in SIZE_MEASURES
        )
    )


def class_frequencies(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``instances`` of each ``class`` term, without subclass inference."""
    type_assertions = graph.where(col("p") == RDF.type).select(
        *by, "s", *OBJECT_COLUMNS
    )
    by_class = deduplicate_rows(type_assertions).groupBy(*by, *OBJECT_COLUMNS)
    counts = by_class.agg(expr("count(*) AS instances"))
    return counts.select(*by, terms.object_term().alias("class"), "instances")


def predicate_frequencies(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct ``triples`` for each ``predicate``."""
    triples = _deduplicate_triples(graph, by)
    return triples.groupBy(*by, col("p").alias("predicate")).agg(
        expr("count(*) AS triples")
    )


def top_predicates(graph: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the most frequent predicates, breaking ties by IRI."""
    return top_k(predicate_frequencies(graph), [desc("triples"), "predicate"], limit)


def rarest_predicates(graph: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the least frequent predicates, breaking ties by IRI."""
    return top_k(predicate_frequencies(graph), ["triples", "predicate"], limit)


def rarest_classes(graph: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the classes with the fewest instances, breaking ties by class term."""
    return top_k(class_frequencies(graph), ["instances", "class"], limit)


def compute_capped_stats(
    graphs: DataFrame,
    by: str,
    cap: int | None = DISTINCT_CAP,
    class_cap: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Compute bounded-size statistics per graph, as rows of ``measure``, ``class`` and ``value``.

    The three distinct counts are capped at ``cap``. The first ``class_cap`` classes get exact
    counts. Pass ``None`` to disable either cap.

    The capped counts shuffle no terms. The theta sketch retains every 64-bit hash until it holds
    several times ``cap`` entries, so it only becomes approximate well above the cap.
    """

    def capped_count(measure: str) -> Column:
        lg_nom_entries = max(10, cap.bit_length() + 2)
        sketch = theta_sketch_agg(xxhash64(*SIZE_MEASURES[measure]), lg_nom_entries)
        return least(theta_sketch_estimate(sketch), lit(cap)).alias(measure)

    if cap is None:
        counts = compute_graph_size(graphs, [by]).select(by, *TERM_MEASURES)
    else:
        counts = graphs.groupBy(by).agg(*map(capped_count, TERM_MEASURES))
    classes = top_k_per_group(
        class_frequencies(graphs, [by]), [by], ["class"], class_cap
    )
    return classes.selectExpr(
        by, "'class_freq' AS measure", "class.text AS class", "instances AS value"
    ).unionByName(
        counts.unpivot(by, None, "measure", "value"), allowMissingColumns=True
    )


def _approx_distinct_count(measure: str, precision: int) -> Column:
    """Return a HyperLogLog count with a standard error of about 1.04 / sqrt(2 ** precision)."""
    value_hash = xxhash64(*SIZE_MEASURES[measure])
    return hll_sketch_estimate(hll_sketch_agg(value_hash, precision))


def estimated_graph_size(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate :func:`compute_graph_size` with a standard error of 0.8%.

    Uses a single scan and shuffles no triples.
    """
    return graph.groupBy(*by).agg(
        *(_approx_distinct_count(name, 14).alias(name) for name in SIZE_MEASURES)
    )


def estimate_predicate_profile(graph: DataFrame) -> DataFrame:
    """Estimate ``triples``, ``subjects`` and ``objects`` per predicate (1.6% standard error)."""
    measures = {
        "triples": "triple_count",
        "subjects": "unique_subjects",
        "objects": "unique_objects",
    }
    return graph.groupBy(col("p").alias("predicate")).agg(
        *(
            _approx_distinct_count(measure, 12).alias(name)
            for name, measure in measures.items()
        )
    )
