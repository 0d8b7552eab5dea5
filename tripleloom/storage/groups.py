"""Persisted connected components, updated incrementally as edges are added.

Implements union-find with union by size on a table. Every node references its component's *root*,
and only the root's row holds the component's current minimum node and size. When components merge,
the largest keeps its root, so its other members are not rewritten. A non-root node is therefore
rewritten only when its component at least doubles, and the write cost of growing a giant component
is proportional to the number of nodes that join it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripleloom.operators.components import connected_components, find_canonical_nodes
from tripleloom.operators.routing import equi_join
from tripleloom.storage.keyed import UpsertTable
from tripleloom.storage.scratch import Snapshot, snapshot
from tripleloom.storage.versions import VersionedFolder

_SCHEMA = "node string, root string, canonical string, group_size bigint"


@dataclass(frozen=True)
class StoredComponents:
    """The connected components of all edges added so far, treated as undirected."""

    folder: VersionedFolder

    def exists(self) -> bool:
        return bool(self.folder.current_paths())

    def read(self) -> DataFrame:
        """Return each ``node`` with its component's minimum (``canonical``) and ``group_size``."""
        nodes_df = self._table().read()
        components_df = nodes_df.where("node = root").drop("node")
        return equi_join(nodes_df.select("node", "root"), components_df, ["root"]).drop(
            "root"
        )

    def add(self, edges: DataFrame) -> int:
        """Add a two-column edge list and return the number of rows upserted.

        The update is atomic and idempotent. The stored table is scanned for the affected nodes and
        is shuffled only when there are millions of them.
        """
        if self.exists():
            edges = snapshot(edges.toDF("one", "other").dropna().distinct())
            if not edges.rows:
                return 0
            updates_df = self._rewritten(snapshot(self._unions(edges)))
        else:
            components_df = connected_components(edges)
            updates_df = components_df.selectExpr(
                "node", "canonical AS root", "canonical", "group_size"
            )
        updates = snapshot(updates_df)
        if updates.rows:
            self._table().upsert(updates.frame)
        return updates.rows

    def _table(self) -> UpsertTable:
        # group_size orders revisions because a node is rewritten only when its component grows.
        return UpsertTable(self.folder, _SCHEMA, key="node", progress="group_size")

    def _rows_of(self, nodes: Snapshot) -> DataFrame:
        """Look up distinct nodes. Unknown nodes become singleton components flagged ``is_new``."""
        table = self._table()
        stored_df = table.newest(nodes.prefilter(table.revisions(), ["node"], ["node"]))
        return equi_join(nodes.frame, stored_df, ["node"], "left").selectExpr(
            "node",
            "coalesce(root, node) AS root",
            "coalesce(canonical, node) AS canonical",
            "coalesce(group_size, 1) AS group_size",
            "root IS NULL AS is_new",
        )

    def _unions(self, edges: Snapshot) -> DataFrame:
        """Return updated rows for the existing roots and new nodes whose component changes."""
        endpoints_df = edges.frame.selectExpr(
            "explode(array(one, other)) AS node"
        ).distinct()
        node_roots = snapshot(
            self._rows_of(edges.part(endpoints_df, 2 * edges.rows)).select(
                "node", "root"
            )
        )
        root_edges_df = edges.frame
        for endpoint in ("one", "other"):
            root_edges_df = equi_join(
                root_edges_df,
                node_roots.join_side().toDF(endpoint, f"{endpoint}_root"),
                [endpoint],
            )
        labels_df = find_canonical_nodes(
            root_edges_df.select("one_root", "other_root")
        ).toDF("node", "united")
        roots_df = self._rows_of(
            node_roots.part(labels_df.select("node"), node_roots.rows)
        )
        labeled_roots_df = equi_join(roots_df, labels_df, ["node"])
        merged_df = labeled_roots_df.groupBy("united").agg(
            expr("max(struct(group_size, node)).node AS root"),
            expr("min(canonical) AS canonical"),
            expr("sum(group_size) AS group_size"),
            expr("count(*) > 1 OR bool_or(is_new) AS has_changed"),
        )
        changed_df = equi_join(
            labeled_roots_df.select("node", "united"),
            merged_df.where("has_changed"),
            ["united"],
        )
        return changed_df.select("node", "root", "canonical", "group_size")

    def _rewritten(self, root_updates: Snapshot) -> DataFrame:
        """Return the root updates plus reassigned rows for the members of demoted roots."""
        demoted_roots = root_updates.frame.where("node != root").withColumnRenamed(
            "node", "former"
        )
        demoted_roots = root_updates.part(demoted_roots, root_updates.rows)
        # Superseded revisions cannot match: they reference only roots that were demoted earlier.
        members_df = (
            self._table().revisions().where("node != root").select("node", "root")
        )
        candidates_df = demoted_roots.prefilter(
            members_df.toDF("node", "former"), ["former"], ["former"]
        )
        reassigned_df = equi_join(candidates_df, demoted_roots.join_side(), ["former"])
        return root_updates.frame.unionByName(reassigned_df.drop("former"))
