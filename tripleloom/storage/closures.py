"""A persisted transitive closure that is updated incrementally as edges are added.

Any path that a batch creates consists of a stored pair, a *span* from its first new edge to its
last, and another stored pair. Spans are the closure of the subgraph on the batch's nodes: its edges
and the stored pairs between those nodes. One join at each end yields the remaining pairs,
regardless of the stored graph's depth. Only new pairs are written, and the stored closure is
shuffled only when there are millions of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripleloom.operators.paths import transitive_closure
from tripleloom.operators.routing import equi_join, salted_join
from tripleloom.storage.scratch import Snapshot, snapshot
from tripleloom.storage.versions import VersionedFolder

_PAIR_COLUMNS = ("source", "target")
_SCHEMA = "source string, target string"
_OPPOSITE_COLUMN = {"source": "target", "target": "source"}


@dataclass(frozen=True)
class StoredClosure:
    """The node pairs connected by a directed path of one or more of the edges added so far."""

    folder: VersionedFolder

    def exists(self) -> bool:
        return bool(self.folder.current_paths())

    def read(self) -> DataFrame:
        """Return the distinct ``source``, ``target`` pairs. Self-pairs occur only on cycles."""
        return self.folder.read(_SCHEMA)

    def replace(self, edges_df: DataFrame) -> int:
        """Rebuild the closure from a two-column edge list and return the number of pairs.

        Use this to remove edges.
        """
        pairs = transitive_closure(
            edges_df.toDF(*_PAIR_COLUMNS).dropna().distinct()
        ).select(*_PAIR_COLUMNS)
        self.folder.replace(_sort_pairs(pairs).write.format("parquet"))
        return self.read().count()

    def add(self, edges_df: DataFrame) -> int:
        """Add a two-column edge list and return the number of new pairs.

        New pairs are committed atomically. Edges with a null node and edges already implied by the
        stored pairs are ignored, so replaying a batch is idempotent.
        """
        if not self.exists():
            return self.replace(edges_df)
        new_edges = self._unknown(edges_df.toDF(*_PAIR_COLUMNS).dropna())
        if not new_edges.rows:
            return 0
        connecting_df = _find_adjacent_pairs(
            _find_adjacent_pairs(self.read(), "source", new_edges), "target", new_edges
        )
        # The stored pairs are transitively closed, so each step only needs to extend new pairs.
        pairs = self._unknown(
            transitive_closure(new_edges.frame.union(connecting_df)).select(
                *_PAIR_COLUMNS
            )
        )
        for join_column in ("target", "source"):
            pairs = self._extended(pairs, join_column)
        self.folder.append(_sort_pairs(pairs.frame).write.format("parquet"))
        self.folder.combine_additions(_SCHEMA, _sort_pairs)
        return pairs.rows

    def _unknown(self, pairs: DataFrame) -> Snapshot:
        candidates = snapshot(pairs.distinct())
        existing_df = candidates.prefilter(self.read(), _PAIR_COLUMNS, _PAIR_COLUMNS)
        return snapshot(
            equi_join(candidates.frame, existing_df, _PAIR_COLUMNS, "left_anti")
        )

    def _extended(self, pairs: Snapshot, join_column: str) -> Snapshot:
        """Return ``pairs`` plus new pairs from joining them to the closure's ``join_column``."""
        adjacent = snapshot(
            _find_adjacent_pairs(self.read(), join_column, pairs).withColumnRenamed(
                join_column, "middle"
            )
        )
        if not adjacent.rows:
            return pairs
        batch_df = pairs.frame.withColumnRenamed(
            _OPPOSITE_COLUMN[join_column], "middle"
        )
        extended_df = salted_join(batch_df, adjacent.frame, ["middle"])
        return self._unknown(pairs.frame.union(extended_df.select(*_PAIR_COLUMNS)))


def _find_adjacent_pairs(
    stored_df: DataFrame, join_column: str, pairs: Snapshot
) -> DataFrame:
    """Return the stored pairs whose ``join_column`` matches the opposite column of ``pairs``."""
    opposite_column = _OPPOSITE_COLUMN[join_column]
    nodes = pairs.part(
        pairs.frame.selectExpr(f"{opposite_column} AS {join_column}").distinct(),
        pairs.rows,
    )
    candidates_df = (
        stored_df
        if nodes.is_small()
        else pairs.prefilter(stored_df, [join_column], [opposite_column])
    )
    return equi_join(candidates_df, nodes.join_side(), [join_column], "left_semi")


def _sort_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.orderBy(*_PAIR_COLUMNS)
