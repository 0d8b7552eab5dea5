"""An RDF graph stored as a deduplicated Parquet triple table.

Every version is globally sorted by predicate and subject, so filters on those columns can skip
files and pages. Triples merged after the initial load are flagged with ``is_new``.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripleloom.frames import mark_distinct, create_local_df
from tripleloom.model import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleloom.operators.routing import equi_join
from tripleloom.sizing import sort_globally
from tripleloom.storage import files
from tripleloom.storage.scratch import Snapshot, snapshot
from tripleloom.storage.versions import MAX_ADDITIONS, VersionedFolder

MAX_PRUNING_RANGES = 64

_LOCATION_SCHEMA = "location string"
_STORED_SCHEMA = f"{TRIPLE_SCHEMA}, is_new boolean"


@dataclass(frozen=True)
class StoredGraph:
    """A persisted graph that supports full overwrites and insert-only merges."""

    folder: VersionedFolder

    def exists(self) -> bool:
        return bool(self.folder.current_paths() or self._link().current_paths())

    def read(self) -> DataFrame:
        """Return the current triples. Later writes do not affect the returned DataFrame."""
        return mark_distinct(self.read_with_origin().drop("is_new"))

    def read_with_origin(self) -> DataFrame:
        """Return the triples with an ``is_new`` flag, which is false for the initial load."""
        stored_df = self.folder.read(_STORED_SCHEMA)
        external_df = self._adopted_table()
        if external_df is not None:
            stored_df = stored_df.unionByName(
                external_df.distinct(), allowMissingColumns=True
            )
        return stored_df.fillna({"is_new": False})

    def as_of(self, version: int) -> StoredGraph:
        """Return the graph as of the given version number, inclusive."""
        return StoredGraph(
            VersionedFolder(self.folder.spark, self.folder.location, version)
        )

    def parts(self) -> dict[str, DataFrame]:
        """Return the graph's disjoint, immutable parts keyed by name, oldest first."""
        reader = self.folder.spark.read.schema(TRIPLE_SCHEMA)
        external_df = self._adopted_table()
        paths = self.folder.current_paths()
        versions = {path.rpartition("/")[2]: reader.parquet(path) for path in paths}
        return (
            versions
            if external_df is None
            else {"adopted": external_df.distinct()} | versions
        )

    def replace(
        self, triples: DataFrame, *, has_repeats: bool = True, size: int | None = None
    ) -> int:
        """Overwrite the graph and return the number of triples written.

        ``size`` is the in-memory size in bytes, if known. It determines the sort parallelism.
        """
        triples = triples.select(*TRIPLE_COLUMNS)
        return _write_sorted(triples, self.folder.replace, has_repeats, size)

    def replace_as(self, operation_id: str, triples: DataFrame) -> int:
        """Overwrite with already distinct triples and record ``operation_id`` for ``has_done``."""
        return _write_sorted(
            triples.select(*TRIPLE_COLUMNS),
            partial(self.folder.replace_as, operation_id),
        )

    def start_from(self, triples: DataFrame) -> None:
        """Initialize the graph with a copy of the triples, unless it already exists."""
        if not self.exists():
            self.replace(triples)

    def adopt(self, table_path: str) -> None:
        """Initialize the graph from an external triple table, unless the graph already exists.

        The table is neither copied nor modified. It is read in place until the graph is compacted.
        """
        if not self.exists():
            spark = self.folder.spark
            location_df = create_local_df(
                spark, [(files.qualify_path(spark, table_path),)], _LOCATION_SCHEMA
            )
            self._link().replace(location_df.write.format("json"))

    def merge(self, triples: DataFrame) -> int:
        """Insert the triples that are not already in the graph and return the number inserted.

        The scan is pruned to the batch's predicate and subject ranges. Unless the batch is very
        large, a hash prefilter selects candidate duplicates so the stored table is not shuffled.
        """
        if not self.exists():
            return self.replace(triples)
        bounds = {
            f"{agg}_{column}": expr(f"{agg}({column})")
            for column in "ps"
            for agg in ("min", "max")
        }
        batch = snapshot(triples.select(*TRIPLE_COLUMNS).distinct(), **bounds)
        if batch.rows == 0:
            return 0
        stored_df = self.folder.read(TRIPLE_SCHEMA)
        external_df = self._adopted_table()
        pruned_df = (
            stored_df if external_df is None else stored_df.union(external_df)
        ).where(_build_pruning_filter(batch))
        candidates_df = batch.prefilter(pruned_df, TRIPLE_COLUMNS, TRIPLE_COLUMNS)
        if external_df is not None:
            candidates_df = candidates_df.distinct()
        new_triples = snapshot(
            equi_join(batch.frame, candidates_df, TRIPLE_COLUMNS, "left_anti")
        )
        if new_triples.rows:
            inserts_df = new_triples.frame.withColumn("is_new", lit(True))
            _write_sorted(inserts_df, self.folder.append, size=new_triples.size)
            self.folder.combine_additions(_STORED_SCHEMA, _sort_triples, MAX_ADDITIONS)
        return new_triples.rows

    def absorb(self, other: StoredGraph) -> int:
        """Incrementally merge another stored graph, skipping versions that were already merged."""
        spark = self.folder.spark
        pending_paths = [
            p
            for p in other.folder.current_paths()
            if not files.exists(spark, self._receipt(p))
        ]
        num_inserted = (
            self.merge(spark.read.schema(TRIPLE_SCHEMA).parquet(*pending_paths))
            if pending_paths
            else 0
        )
        for path in pending_paths:
            files.write_marker(spark, self._receipt(path))
        return num_inserted

    def compact(self) -> int:
        """Rewrite the graph and all its appended versions as a single version."""
        return _write_sorted(self.read_with_origin(), self.folder.replace)

    def _receipt(self, merged_path: str) -> str:
        """Return the marker path recording a merge. Replacing the graph invalidates the marker."""
        base_path = (
            self.folder.current_paths()[0] if self.folder.has_full_version() else ""
        )
        digest = hashlib.sha256(f"{base_path}\n{merged_path}".encode()).hexdigest()
        return files.join_path(self.folder.location, f"_merged/{digest}")

    def _link(self) -> VersionedFolder:
        return VersionedFolder(
            self.folder.spark, files.join_path(self.folder.location, "adopted")
        )

    def _adopted_table(self) -> DataFrame | None:
        if self.folder.has_full_version() or not self._link().current_paths():
            return None
        location = self._link().read(_LOCATION_SCHEMA, "json").first().location
        external_df = self.folder.spark.read.schema(TRIPLE_SCHEMA).parquet(location)
        return external_df.select(*TRIPLE_COLUMNS)


def _build_pruning_filter(batch: Snapshot) -> Column:
    """Build a range filter that covers the whole batch and can use Parquet min/max statistics."""
    p = col("p")
    s = col("s")
    bounds = batch.metrics
    if bounds["min_p"] != bounds["max_p"]:
        ranges = (
            batch.frame.groupBy("p")
            .agg(F.min(s), F.max(s))
            .take(MAX_PRUNING_RANGES + 1)
        )
        if len(ranges) <= MAX_PRUNING_RANGES:
            return reduce(
                operator.or_,
                (
                    (p == predicate) & s.between(*s_range)
                    for predicate, *s_range in ranges
                ),
            )
    return p.between(bounds["min_p"], bounds["max_p"]) & s.between(
        bounds["min_s"], bounds["max_s"]
    )


def _sort_triples(
    triples: DataFrame, has_repeats: bool = False, size: int | None = None
) -> DataFrame:
    # Include the object in the sort key so that a heavily skewed subject is split across files.
    return sort_globally(triples, ["p", "s", "o"], size, distinct=has_repeats)


def _write_sorted(
    triples: DataFrame,
    publish: Callable[[DataFrameWriter], str],
    has_repeats: bool = False,
    size: int | None = None,
) -> int:
    observation = Observation()
    sorted_df = _sort_triples(triples, has_repeats, size)
    observed_df = sorted_df.observe(observation, expr("count(*) AS triples"))
    publish(observed_df.write.format("parquet"))
    return observation.get["triples"]
