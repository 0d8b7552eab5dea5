"""Predict a class for untyped subjects from their incoming and outgoing predicates.

The *shape* of a subject is its set of outgoing predicates together with its set of incoming ones,
excluding ``rdf:type``. Subjects with the same shape get the same prediction, so the model scores
distinct shapes, which are far fewer than subjects. It is count-based and uses the first rule that
applies:

1. Majority vote among training subjects with the same shape, if there are enough of them.
2. Majority vote among training subjects with the same outgoing predicates, if there are any.
3. Naive Bayes over the individual predicates that occur in enough training subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    get,
    lit,
    md5,
    pmod,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripleloom.model import BLANK_PREFIX, IRI
from tripleloom.operators.joins import with_scalars
from tripleloom.operators.routing import equi_join
from tripleloom.sizing import (
    deduplicate_rows,
    repartition_for_aggregation,
    estimate_num_partitions,
)
from tripleloom.storage.scratch import Snapshot, checkpoint_to_scratch, snapshot
from tripleloom.vocabulary import RDF

# A labelled subject is held out if the hex MD5 of its IRI starts with one of these (a 3/16 split).
HELD_OUT_DIGITS = ("0", "1", "2")
DEFAULT_MIN_EXAMPLES = 20
_SMOOTHING = 0.05
# Hub nodes repeat the same feature many times. Salt their rows to avoid skew when deduplicating.
_NUM_SALTS = 256


def suggest_types(
    graph: DataFrame, classes: Sequence[str], min_examples: int = DEFAULT_MIN_EXAMPLES
) -> DataFrame:
    """Return a ``predicted_class`` and ``confidence`` for each held-out or untyped subject ``s``.

    IRIs typed with exactly one of ``classes`` form the training set, except for those with the
    ``role`` ``held_out``, which are used for evaluation and also have an ``actual_class``. IRIs
    without any type have the role ``untyped``.

    ``min_examples`` is the number of training subjects required for an exact-shape vote, and for a
    predicate to be used as a Naive Bayes feature. It does not scale with the size of the graph.
    """
    classes = sorted(classes)
    features = _extract_features(graph, classes)
    subjects = checkpoint_to_scratch(_aggregate_subject_features(features))
    shapes = snapshot(
        subjects.groupBy("shape", "outgoing_shape").agg(
            F.min("s").alias("s"),
            _aggregate_per_class(
                classes, "count_if(role = 'train' AND class_number = {})"
            ).alias("examples"),
        )
    )
    outgoing_counts = shapes.frame.groupBy("outgoing_shape").agg(
        _sum_examples_per_class(classes).alias("kin")
    )
    probabilities = (
        when(_array_sum("examples") >= min_examples, _smoothed_vote_shares("examples"))
        .when(_array_sum("kin") > 0, _smoothed_vote_shares("kin"))
        .otherwise(col("chances"))
    )
    scored = equi_join(
        _score_naive_bayes(shapes, features, classes, min_examples),
        outgoing_counts,
        ["outgoing_shape"],
    )

    class_names = lit(classes)
    confidence = array_max("chances")
    predicted_class = get(
        class_names, array_position("chances", confidence).cast("int") - 1
    )
    suggestions = scored.withColumn("chances", probabilities).select(
        "shape",
        predicted_class.alias("predicted_class"),
        confidence.alias("confidence"),
    )
    return equi_join(subjects.where("role != 'train'"), suggestions, ["shape"]).select(
        "s",
        "role",
        "predicted_class",
        "confidence",
        get(class_names, col("class_number")).alias("actual_class"),
    )


def compute_held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the ``held_out`` count, the ``correct`` count and the ``accuracy``."""
    return (
        suggestions.where("role = 'held_out'")
        .selectExpr(
            "count(*) AS held_out",
            "count_if(predicted_class = actual_class) AS correct",
        )
        .selectExpr("*", "try_divide(correct, held_out) AS accuracy")
    )


def _extract_features(graph: DataFrame, classes: list[str]) -> DataFrame:
    """Return feature rows for each IRI: hashed ``out`` and ``in`` predicates, and ``type`` rows."""
    is_type = col("p") == RDF.type
    is_link = col("o_kind") == IRI
    class_position = array_position(lit(classes), col("o")).cast("int")
    graph = graph.withColumn("portion", pmod(xxhash64("s", "o"), _NUM_SALTS))
    outgoing = graph.where(~col("s").startswith(BLANK_PREFIX)).select(
        "s",
        "portion",
        when(is_type, "type").otherwise("out").alias("kind"),
        expr("xxhash64('out', p) AS feature"),
        when(is_type & is_link & (class_position > 0), class_position - 1).alias(
            "class_number"
        ),
    )
    incoming = graph.where(is_link & ~is_type).selectExpr(
        "o AS s", "portion", "'in' AS kind", "xxhash64('in', p) AS feature"
    )
    return outgoing.unionByName(incoming, allowMissingColumns=True)


def _aggregate_subject_features(features: DataFrame) -> DataFrame:
    """Return one row per subject that has a role. A shape is the XOR of distinct feature hashes."""
    salted_features = (
        deduplicate_rows(features) if estimate_num_partitions(features) else features
    )
    distinct_features = repartition_for_aggregation(
        salted_features.drop("portion"), ["s"]
    ).distinct()
    summary = distinct_features.groupBy("s").agg(
        expr("bool_or(kind = 'type') AS typed"),
        expr("bool_or(kind = 'out') AS described"),
        expr("count(class_number) AS classes"),
        expr("min(class_number) AS class_number"),
        expr("bit_xor(if(kind = 'out', feature, 0)) AS outgoing_shape"),
        expr("bit_xor(if(kind = 'type', 0, feature)) AS shape"),
    )
    is_held_out = md5("s").substr(1, 1).isin(*HELD_OUT_DIGITS)
    role = when(
        col("classes") == 1, when(is_held_out, "held_out").otherwise("train")
    ).when(expr("described AND NOT typed"), "untyped")
    subjects = summary.select(
        "s", role.alias("role"), "class_number", "outgoing_shape", "shape"
    )
    return subjects.where("role IS NOT NULL")


def _aggregate_per_class(classes: Sequence[str], agg_template: str) -> Column:
    return expr(
        "array({})".format(", ".join(map(agg_template.format, range(len(classes)))))
    )


def _sum_examples_per_class(classes: Sequence[str]) -> Column:
    return _aggregate_per_class(classes, "sum(examples[{}])")


def _array_sum(array_col: str) -> Column:
    return expr(
        f"aggregate({array_col}, 0D, (sum, number) -> sum + coalesce(number, 0))"
    )


def _smoothed_vote_shares(counts_col: str) -> Column:
    """Return each class's vote share, adding 1 to the total to discount small samples."""
    return transform(counts_col, lambda count: count / (_array_sum(counts_col) + 1))


def _score_naive_bayes(
    shapes: Snapshot, features: DataFrame, classes: Sequence[str], min_examples: int
) -> DataFrame:
    """Add per-class probabilities as ``chances``; null for a class without training subjects."""
    # Look up each shape's features from one representative subject.
    predicate_features = features.where("kind != 'type'").select("s", "feature")
    representatives = equi_join(
        shapes.prefilter(predicate_features, ["s"], ["s"]).distinct(),
        shapes.frame,
        ["s"],
    )
    shape_features = checkpoint_to_scratch(
        representatives.select("shape", "examples", "feature")
    )
    feature_counts = shape_features.groupBy("feature").agg(
        _sum_examples_per_class(classes).alias("uses")
    )
    log_count_sums = (
        equi_join(
            shape_features,
            feature_counts.where(_array_sum("uses") >= min_examples),
            ["feature"],
        )
        .groupBy("shape")
        .agg(
            expr("count(*) AS features"),
            _aggregate_per_class(classes, f"sum(ln(uses[{{}}] + {_SMOOTHING}D))").alias(
                "support"
            ),
        )
    )
    class_counts = shapes.frame.agg(_sum_examples_per_class(classes).alias("sizes"))
    log_scores_sql = f"""
        transform(sizes, (size, n) -> ln(nullif(size, 0))
            + coalesce(support[n] - features * ln(size + 2 * {_SMOOTHING}D), 0))
    """
    return (
        with_scalars(
            equi_join(shapes.frame, log_count_sums, ["shape"], "left"), class_counts
        )
        .withColumn("scores", expr(log_scores_sql))
        .withColumn(
            "odds", expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .withColumn(
            "chances",
            transform("odds", lambda weight: try_divide(weight, _array_sum("odds"))),
        )
    )
