"""A copy of a stored graph bucketed by subject, for shuffle-free star joins.

All triples of a regular subject are in one bucket, so a task can join a bucket's patterns without a
shuffle. A *hub* (high-degree subject) would skew its bucket and cause a straggler, so hubs are
stored separately and use shuffle joins, which can split them. Subjects updated by later merges also
use shuffle joins, which keeps results current without rewriting buckets. The graph can be
rebucketed after compaction.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.functions import terms
from tripleloom.indexes.prepared import index_outputs
from tripleloom.model import TRIPLE_SCHEMA
from tripleloom.operators import joins
from tripleloom.operators.patterns import (
    Pattern,
    PatternTerm,
    match,
    build_pattern_filter,
    variable_name,
)
from tripleloom.operators.routing import equi_join
from tripleloom.storage import files
from tripleloom.storage.graphs import StoredGraph
from tripleloom.storage.scratch import snapshot

HUB_TRIPLES = 10_000
TRIPLES_PER_BUCKET = 8_000_000

StarArm = tuple[PatternTerm, PatternTerm]

_MARKER_FILE = "_BUCKETED"


@dataclass(frozen=True)
class SubjectBuckets:
    """A bucketed copy of a stored graph's first part, usable from any session and catalog."""

    stored: StoredGraph

    def prepare(self) -> None:
        """Write the bucketed table and hub table for the graph's first part, unless they exist."""
        spark = self.stored.folder.spark
        part_name, triples = next(iter(self.stored.parts().items()))
        outputs = index_outputs(self.stored, part_name)
        if files.read_marker(spark, outputs.path(_MARKER_FILE)):
            return
        subject_counts = triples.groupBy("s").count()
        hubs = snapshot(
            subject_counts.where(col("count") > HUB_TRIPLES).select("s")
        ).join_side()
        hub_triples = equi_join(triples, hubs, ["s"], "left_semi")
        outputs.folder("hubs").replace(hub_triples.write.format("parquet"))

        target_buckets = max(
            spark.sparkContext.defaultParallelism, triples.count() // TRIPLES_PER_BUCKET
        )
        buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        metadata = {"folder": f"buckets-{uuid.uuid4().hex}", "buckets": buckets}
        location = files.join_path(
            files.qualify_path(spark, outputs.location), metadata["folder"]
        )
        non_hub_triples = equi_join(triples, hubs, ["s"], "left_anti").repartition(
            buckets, "s"
        )
        writer = (
            non_hub_triples.write.format("parquet")
            .bucketBy(buckets, "s")
            .sortBy("p", "s")
        )
        writer.option("path", location).saveAsTable(_table_name(location))
        files.write_marker(spark, outputs.path(_MARKER_FILE), json.dumps(metadata))

    def star(
        self, subject: str, arms: Sequence[StarArm], optional: Sequence[StarArm] = ()
    ) -> DataFrame:
        """Join triple patterns that share only the ``subject`` variable and return the solutions.

        Each arm is the (predicate, object) pair of a pattern. ``optional`` arms are left-joined.
        Falls back to shuffle joins over the whole graph if it has not been bucketed yet.
        """
        required, optional = (
            [(subject, *arm) for arm in group] for group in (arms, optional)
        )
        _validate_star(subject, required, optional)
        spark = self.stored.folder.spark
        parts = self.stored.parts()
        outputs = index_outputs(self.stored, next(iter(parts), ""))
        if not (
            metadata := json.loads(
                files.read_marker(spark, outputs.path(_MARKER_FILE)) or "{}"
            )
        ):
            return _shuffle_star_join(self.stored.read(), required, optional)

        table = _register_bucketed_table(
            spark, outputs.path(metadata["folder"]), metadata["buckets"]
        )
        bucketed_result = _bucketed_star_join(table, required, optional)
        shuffle_input = outputs.folder("hubs").read(TRIPLE_SCHEMA)
        if delta_parts := list(parts.values())[1:]:
            delta_df = reduce(DataFrame.union, delta_parts)
            updated_subjects = snapshot(delta_df.select("s").distinct()).join_side()
            bucketed_result = bucketed_result.join(
                updated_subjects.toDF(subject[1:]), subject[1:], "left_anti"
            )
            shuffle_input = shuffle_input.union(delta_df).union(
                table.join(updated_subjects, "s", "left_semi")
            )
        shuffle_result = _shuffle_star_join(shuffle_input, required, optional)
        # File sources make every column nullable. Restore non-nullability so that downstream joins
        # know which variables are always bound.
        bound_columns = [
            column.name for column in shuffle_result.schema if not column.nullable
        ]
        return shuffle_result.unionByName(bucketed_result.fillna("", bound_columns))


def _validate_star(
    subject: str, required: Sequence[Pattern], optional: Sequence[Pattern]
) -> None:
    if not variable_name(subject) or not required:
        raise ValueError(
            "A star needs a variable as its subject, and an arm that is not optional"
        )
    counts = Counter(
        name
        for pattern in (*required, *optional)
        for name in set(map(variable_name, pattern))
    )
    if {name for name, count in counts.items() if count > 1} - {
        variable_name(subject),
        None,
    }:
        raise ValueError(
            f"The patterns of a star may share no variable but {subject!r}"
        )


def _shuffle_star_join(
    graph: DataFrame, required: Sequence[Pattern], optional: Sequence[Pattern]
) -> DataFrame:
    arm_dfs = [
        match(graph, *pattern, has_repeats=False) for pattern in (*required, *optional)
    ]
    joined_df = joins.star_join(
        variable_name(required[0][0]), *arm_dfs[: len(required)]
    )
    return reduce(joins.optional, arm_dfs[len(required) :], joined_df)


def _bucketed_star_join(
    table: DataFrame, required: Sequence[Pattern], optional: Sequence[Pattern]
) -> DataFrame:
    """Join directly on the bucket column. The merge hint stops Spark from broadcasting an arm."""

    def match_arm(pattern: Pattern) -> DataFrame:
        values = terms.object_term(), col("p"), col("s")
        bindings = dict(zip(map(variable_name, pattern[::-1]), values))
        matches = table.where(build_pattern_filter(*pattern))
        return matches.select(
            *(value.alias(name) for name, value in bindings.items() if name)
        )

    joined_df = match_arm(required[0])
    subject = variable_name(required[0][0])
    for how, patterns in (("inner", required[1:]), ("left", optional)):
        for pattern in patterns:
            joined_df = joined_df.join(match_arm(pattern).hint("merge"), subject, how)
    return joined_df


def _register_bucketed_table(
    spark: SparkSession, location: str, buckets: int
) -> DataFrame:
    """Register the files as a table, since Spark reads bucketing metadata only from the catalog."""
    location = files.qualify_path(spark, location)
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_table_name(location)} ({TRIPLE_SCHEMA}) USING parquet "
        f"CLUSTERED BY (s) SORTED BY (p, s) INTO {int(buckets)} BUCKETS LOCATION '{escaped_path}'"
    )
    return spark.table(_table_name(location))


def _table_name(location: str) -> str:
    return f"subject_buckets_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
