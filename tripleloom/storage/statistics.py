"""Exact statistics of a stored graph, updated incrementally as triples are merged.

Each part of the graph gets a table of *deltas*: triple counts by predicate, instance counts by
class, and the number of subjects and objects not seen in earlier parts. A part and its predecessors
are immutable, so each table is written once and the statistics are simple sums. It does not matter
which job wrote a part, and failed or repeated jobs never double count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tripleloom.frames import create_local_df
from tripleloom.model import OBJECT_COLUMNS
from tripleloom.operators.routing import equi_join
from tripleloom.storage import files
from tripleloom.storage.graphs import StoredGraph
from tripleloom.storage.scratch import snapshot
from tripleloom.storage.versions import VersionedFolder
from tripleloom.vocabulary import RDF

_ITEM_COLUMNS = ("item", "item_kind", "item_dt", "item_lang")
_SCHEMA = (
    "measure string, item string, item_kind tinyint, item_dt string, item_lang string,"
    " amount bigint"
)


@dataclass(frozen=True)
class StoredStatistics:
    """Statistics for ``graph``, stored at a ``location`` that no other graph may share."""

    graph: StoredGraph
    location: str

    def read(self) -> DataFrame:
        """Run :meth:`refresh` and return the current ``amount`` of each ``measure``.

        ``triple_count``, ``unique_subjects``, ``unique_predicates`` and ``unique_objects`` have one
        row each, even for an empty graph. ``predicate_triples`` has one row per predicate (in
        ``item``), and ``class_instances`` one per class, with its kind, datatype and language tag.
        """
        spark = self.graph.folder.spark
        paths = self.refresh()
        empty_df = create_local_df(spark, [], _SCHEMA)
        deltas_df = spark.read.schema(_SCHEMA).parquet(*paths) if paths else empty_df
        summed_df = deltas_df.groupBy("measure", *_ITEM_COLUMNS).agg(
            expr("sum(amount) AS amount")
        )
        wide_totals_df = summed_df.selectExpr(
            f"{_sum_measure_sql('predicate_triples')} AS triple_count",
            f"{_sum_measure_sql('new_subjects')} AS unique_subjects",
            "count_if(measure = 'predicate_triples') AS unique_predicates",
            f"{_sum_measure_sql('new_objects')} AS unique_objects",
        )
        totals_df = wide_totals_df.unpivot(
            [], wide_totals_df.columns, "measure", "amount"
        )
        return _union_by_name([summed_df.where("item IS NOT NULL"), totals_df])

    def refresh(self) -> list[str]:
        """Compute deltas for any unprocessed parts and return the paths of all current deltas.

        Earlier parts are scanned for a new part's subjects and objects, and are shuffled only when
        there are millions of those keys.
        """
        paths, previous_parts = [], []
        for name, part_df in self.graph.parts().items():
            folder = VersionedFolder(
                self.graph.folder.spark, files.join_path(self.location, name)
            )
            if not folder.current_paths():
                folder.replace(
                    _compute_stats_delta(part_df, previous_parts).write.format(
                        "parquet"
                    )
                )
            paths += folder.current_paths()
            previous_parts.append(part_df)
        return paths


def _sum_measure_sql(measure: str) -> str:
    return f"coalesce(sum(amount) FILTER (WHERE measure = '{measure}'), 0)"


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _compute_stats_delta(
    part_df: DataFrame, previous_parts: Sequence[DataFrame]
) -> DataFrame:
    type_triples_df = part_df.where(col("p") == RDF.type)
    counts_by_measure = {
        "class_instances": type_triples_df.groupBy(*OBJECT_COLUMNS)
        .count()
        .toDF(*_ITEM_COLUMNS, "amount"),
        "predicate_triples": part_df.groupBy("p").count().toDF("item", "amount"),
        "new_subjects": _count_new_keys(part_df, previous_parts, ["s"]),
        "new_objects": _count_new_keys(part_df, previous_parts, OBJECT_COLUMNS),
    }
    return _union_by_name(
        [df.withColumn("measure", lit(name)) for name, df in counts_by_measure.items()]
    )


def _count_new_keys(
    part_df: DataFrame, previous_parts: Sequence[DataFrame], key_columns: Sequence[str]
) -> DataFrame:
    """Count the distinct keys in ``part_df`` that do not appear in any previous part."""
    keys_df = part_df.select(*key_columns).distinct()
    if previous_parts:
        part_keys = snapshot(keys_df)
        existing_keys_df = part_keys.prefilter(
            _union_by_name(previous_parts).select(*key_columns),
            key_columns,
            key_columns,
        ).distinct()
        keys_df = equi_join(part_keys.frame, existing_keys_df, key_columns, "left_anti")
    return keys_df.selectExpr("count(*) AS amount")
