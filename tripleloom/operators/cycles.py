"""Strongly connected components (SCCs) of a directed graph.

Each round runs four steps, each on the edges left by the previous one.

1. Trim: drop edges whose source has no incoming edges or whose target has no outgoing edges.
2. Solve locally: each weakly connected component of bounded size is resolved in a single task. For
   a large graph, this step is skipped until step 4 has had a chance to split it.
3. Contract: low-degree nodes are removed and their predecessors linked to their successors. Each
   iteration removes a fixed fraction of them, so deep, narrow subgraphs shrink geometrically. At
   the end, in reverse order, each contracted node is assigned to the SCC that contains both one of
   its predecessors and one of its successors.
4. Colour: every node is a pivot with a random rank, and takes two *colours*: the lowest-ranked
   pivot that reaches it and the lowest-ranked pivot that it reaches (based on Orzan, "On
   Distributed Verification and Verified Distribution", 2004). Nodes whose two colours match form
   that pivot's SCC. All nodes on a cycle share the same colours, so a large component splits into
   many at once.

Nodes of a large graph are first mapped to numeric IDs to avoid shuffling their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    monotonically_increasing_id,
)

from tripleloom.operators.components import find_canonical_nodes
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import (
    ITERATIONS_PER_MATERIALIZATION,
    SnapshotAccumulator,
    Snapshot,
    snapshot,
)
from tripleloom.workers import Rows, map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 500_000
# Maximum number of shortcut edges (in-degree * out-degree) that contracting a node may add.
MAX_CONTRACTION_ROUNDS = 12

# Stop trimming once an iteration retains this fraction of edges; a long chain loses only its ends.
_TRIM_THRESHOLD = 0.7
# Stop contracting once an iteration would replace less than this fraction of edges.
_CONTRACTION_THRESHOLD = 0.05
# Also stop once an iteration retains this fraction of edges, as the graph is not deep and narrow.
_NARROW_GRAPH_THRESHOLD = 0.85
_EDGE_COLUMNS = ("source", "target")


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the minimum node and the size of its SCC.

    ``edges`` is a two-column edge list. A node whose only cycle is a self-loop is an SCC of size 1.
    """
    # The array coerces both endpoints to one type, so a node hashes the same in either column.
    endpoints = edges.toDF(*_EDGE_COLUMNS).select(array(*_EDGE_COLUMNS).alias("ends"))
    inputs = snapshot(endpoints.selectExpr("ends[0] AS source", "ends[1] AS target"))
    non_loop_edges = inputs.frame.where("source != target")
    if inputs.rows > EDGES_PER_TASK:
        labels = _label_sccs_with_numeric_ids(non_loop_edges)
    else:
        labels = _label_sccs(inputs.part(non_loop_edges.distinct(), inputs.rows))
    self_loops = inputs.frame.where("source = target").distinct().toDF("node", "label")
    members = labels.union(
        equi_join(self_loops, labels.select("node"), ["node"], "left_anti")
    )
    scc_stats = members.groupBy("label").agg(
        expr("min(node) AS cycle_group"), expr("count(*) AS group_size")
    )
    return equi_join(members, scc_stats, ["label"]).drop("label")


def _label_sccs_with_numeric_ids(edges: DataFrame) -> DataFrame:
    """Run :func:`_label_sccs` on numeric node IDs and map the result back to the original nodes."""
    nodes = _find_inner_nodes(edges).sortWithinPartitions("node")
    node_ids = snapshot(
        nodes.select("node", monotonically_increasing_id().alias("number"))
    )
    for endpoint in _EDGE_COLUMNS:
        edges = node_ids.prefilter(edges, [endpoint], ["node"])
    for endpoint in _EDGE_COLUMNS:
        edges = equi_join(
            edges, node_ids.lookup_side().toDF(endpoint, "number"), [endpoint]
        )
        edges = edges.withColumn(endpoint, col("number")).drop("number")
    members = _label_sccs(snapshot(edges.distinct(), ITERATIONS_PER_MATERIALIZATION))
    for column in members.columns:
        members = equi_join(
            members, node_ids.lookup_side().toDF("name", column), [column]
        )
        members = members.withColumn(column, col("name")).drop("name")
    return snapshot(members).frame


def _label_sccs(edges: Snapshot) -> DataFrame:
    """Return each ``node`` in a multi-node SCC, with a representative member as its ``label``."""
    labels = SnapshotAccumulator(
        edges.part(edges.frame.toDF("node", "label").limit(0), 0)
    )
    contractions = []
    for round_number in count(1):
        edges = _trim_edges(edges)
        if round_number > 1 or edges.rows <= EDGES_PER_TASK:
            edges = _resolve_small_components(edges, labels)
        if not edges.rows:
            break
        while edges.rows > EDGES_PER_TASK and (
            result := _contract_nodes(edges, len(contractions) + 1)
        ):
            prev_count, (edges, incident_edges) = edges.rows, result
            contractions.append(incident_edges)
            if edges.rows >= _NARROW_GRAPH_THRESHOLD * prev_count:
                break
        if edges.rows > EDGES_PER_TASK:
            edges = _split_by_colours(edges, labels, round_number)
    for iteration, incident_edges in enumerate(reversed(contractions), 1):
        labels.add(
            snapshot(_label_contracted_nodes(incident_edges, labels.whole()), iteration)
        )
    return labels.whole().frame


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has both incoming and outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, source, false, target, true) AS (node, incoming)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("min(incoming) != max(incoming) AS on_both")
    )
    return node_flags.where("on_both").select("node")


def _trim_edges(edges: Snapshot) -> Snapshot:
    """Drop most edges whose source has no incoming edges or whose target has no outgoing edges.

    Leftover edges do not affect correctness, so a prefilter is sufficient and avoids a shuffle.
    """
    for iteration in count(1):
        trimmed = edges.frame
        inner_nodes = snapshot(_find_inner_nodes(edges.frame))
        for endpoint in _EDGE_COLUMNS:
            if inner_nodes.can_prefilter():
                trimmed = inner_nodes.prefilter(trimmed, [endpoint], ["node"])
            else:
                trimmed = equi_join(
                    trimmed,
                    inner_nodes.lookup_side().toDF(endpoint),
                    [endpoint],
                    "left_semi",
                )
        prev_count = edges.rows
        edges = snapshot(trimmed, iteration)
        if edges.rows >= _TRIM_THRESHOLD * prev_count or edges.rows <= EDGES_PER_TASK:
            return edges


def _resolve_small_components(edges: Snapshot, labels: SnapshotAccumulator) -> Snapshot:
    """Add the SCCs of components that fit in one task to ``labels``; return the remaining edges."""
    components = find_canonical_nodes(edges.frame).toDF("source", "part")
    tagged_edges = equi_join(edges.frame, components, ["source"])
    oversized = snapshot(
        tagged_edges.groupBy("part").count().where(col("count") > EDGES_PER_TASK)
    )
    local_edges = equi_join(tagged_edges, oversized.join_side(), ["part"], "left_anti")
    partitioned = local_edges.repartition("part").sortWithinPartitions("part")
    labels.add(
        snapshot(map_rows(partitioned, _find_local_sccs, labels.whole().frame.schema))
    )
    remaining = equi_join(
        tagged_edges, oversized.join_side(), ["part"], "left_semi"
    ).select(*_EDGE_COLUMNS)
    return snapshot(remaining) if oversized.rows else edges.part(remaining, 0)


def _contract_nodes(
    edges: Snapshot, iteration: int
) -> tuple[Snapshot, Snapshot] | None:
    """Contract low-degree nodes, returning the new edges and the removed nodes' incident edges.

    A node is selected only if its hash is lower than that of every neighbour, so the selected nodes
    form an independent set. Return ``None`` if too few edges would be replaced or the edge count
    would grow.
    """
    adjacency = edges.frame.selectExpr(
        "stack(2, source, target, false, target, source, true) AS (node, neighbour, incoming)"
    )
    is_low_degree = (
        f"count_if(incoming) * count_if(NOT incoming) <= {MAX_CONTRACTION_ROUNDS}"
    )
    is_local_min = (
        f"min(xxhash64(neighbour, {iteration})) > xxhash64(node, {iteration})"
    )
    selected = (
        adjacency.groupBy("node")
        .agg(expr(f"{is_low_degree} AND {is_local_min} AS goes"))
        .where("goes")
    )
    incident_edges = snapshot(equi_join(adjacency, selected, ["node"], "left_semi"))
    if incident_edges.rows < _CONTRACTION_THRESHOLD * edges.rows:
        return None
    in_edges = incident_edges.frame.where("incoming").selectExpr(
        "neighbour AS source", "node"
    )
    out_edges = incident_edges.frame.where("NOT incoming").selectExpr(
        "node", "neighbour AS target"
    )
    shortcuts = equi_join(
        in_edges,
        incident_edges.part(out_edges, incident_edges.rows).join_side(),
        ["node"],
    )
    replaced = incident_edges.part(
        in_edges.union(out_edges).toDF(*_EDGE_COLUMNS), incident_edges.rows
    )
    retained = equi_join(edges.frame, replaced.join_side(), _EDGE_COLUMNS, "left_anti")
    combined = retained.union(
        shortcuts.select(*_EDGE_COLUMNS).where("source != target")
    )
    new_edges = snapshot(combined.distinct(), iteration)
    return (new_edges, incident_edges) if new_edges.rows <= edges.rows else None


def _label_contracted_nodes(incident_edges: Snapshot, labels: Snapshot) -> DataFrame:
    """Return SCC labels for contracted nodes and for neighbours on a cycle only through them."""
    neighbour_labels = incident_edges.prefilter(
        labels.frame, ["node"], ["neighbour"]
    ).toDF("neighbour", "known")
    labelled = equi_join(incident_edges.frame, neighbour_labels, ["neighbour"], "left")
    candidates = labelled.groupBy(
        "node", coalesce("known", "neighbour").alias("label")
    ).agg(
        expr("bool_or(incoming) != bool_and(incoming) AS on_both"),
        expr("count(known) = 0 AS is_new"),
    )
    members = expr("explode(if(is_new, array(node, label), array(node))) AS node")
    return candidates.where("on_both").select(members, "label").distinct()


def _split_by_colours(
    edges: Snapshot, labels: SnapshotAccumulator, round_number: int
) -> Snapshot:
    """Add the SCCs found by colouring to ``labels``; return other edges that may be on a cycle."""
    colours = _propagate_colours(edges, round_number).groupBy("node")
    colour_pairs = colours.agg(
        expr("max(if(forwards, pivot, NULL)) AS label"),
        expr("max(if(forwards, NULL, pivot)) AS goal"),
    )
    non_pivot_members = colour_pairs.where("label = goal AND node != label")
    members = non_pivot_members.selectExpr(
        "explode(array(node, label)) AS node", "label"
    )
    labels.add(snapshot(members.distinct()))
    unresolved = colour_pairs.where("label != goal")
    remaining = equi_join(
        edges.frame, unresolved.withColumnRenamed("node", "source"), ["source"]
    )
    target_colours = unresolved.withColumnRenamed("node", "target")
    remaining = equi_join(
        remaining, target_colours, target_colours.columns, "left_semi"
    )
    return snapshot(remaining.select(*_EDGE_COLUMNS), ITERATIONS_PER_MATERIALIZATION)


def _propagate_colours(edges: Snapshot, round_number: int) -> DataFrame:
    """Find the lowest-ranked pivot that reaches each ``node``, both ``forwards`` and backwards.

    Only changed colours are propagated. Each node also receives messages from its current pivot, so
    a lower-ranked colour reaches all of that pivot's nodes in one iteration. Once few colours
    change, neither the edges nor the colours are shuffled. Nodes are 64-bit IDs here, so their
    ranks never collide.
    """
    rank = f"xxhash64({round_number}, {{}})".format
    node_keys = ["forwards", "node"]
    sender_keys = ["forwards", "giver"]
    adjacency = edges.frame.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forwards, giver, node)"
    )
    colours = (
        adjacency.select("node")
        .distinct()
        .selectExpr(
            "explode(array(true, false)) AS forwards",
            "node",
            "node AS pivot",
            "true AS changed",
        )
    )
    for iteration in count(1):
        state = snapshot(colours, iteration, changed=count_if("changed"))
        if not state.metrics["changed"]:
            return state.frame
        changed = (
            state.frame.where("changed").drop("changed").toDF(*sender_keys, "offer")
        )
        frontier = state.part(changed, state.metrics["changed"])
        pivot_edges = state.frame.where("pivot != node").select(
            "forwards", "pivot", "node"
        )
        message_edges = adjacency.union(pivot_edges)
        if iteration > 1 and not frontier.is_small():
            message_edges = frontier.prefilter(message_edges, sender_keys, sender_keys)
        messages = equi_join(message_edges, frontier.lookup_side(), sender_keys)
        min_colour = expr(f"min_by(offer, {rank('offer')}) AS offer")
        candidates = snapshot(
            messages.where(f"{rank('offer')} < {rank('node')}")
            .groupBy(*node_keys)
            .agg(min_colour)
        )
        has_lower_rank = f"offer IS NOT NULL AND {rank('offer')} < {rank('pivot')}"
        colours = equi_join(
            state.frame, candidates.lookup_side(), node_keys, "left"
        ).selectExpr(
            *node_keys,
            f"if({has_lower_rank}, offer, pivot) AS pivot",
            f"{has_lower_rank} AS changed",
        )


def _find_local_sccs(edges: Rows) -> Rows:
    """Label the multi-node SCCs of each component in a partition using Kosaraju's algorithm."""
    for _, component_edges in groupby(edges, itemgetter("part")):
        successors = defaultdict(list)
        predecessors = defaultdict(list)
        for edge in component_edges:
            successors[edge["source"]].append(edge["target"])
            predecessors[edge["target"]].append(edge["source"])
        visited = set()
        for root in reversed(
            list(_iter_dfs_postorder(list(successors), successors, set()))
        ):
            if (
                len(scc := sorted(_iter_dfs_postorder([root], predecessors, visited)))
                > 1
            ):
                yield from ({"node": node, "label": scc[0]} for node in scc)


def _iter_dfs_postorder(roots: Iterable, adjacency: dict, visited: set) -> Iterator:
    """Yield unvisited nodes reachable from ``roots`` in DFS postorder, updating ``visited``."""
    stack = [(None, iter(roots))]
    while stack:
        for node in stack[-1][1]:
            if node not in visited:
                visited.add(node)
                stack.append((node, iter(adjacency.get(node, ()))))
                break
        else:
            finished, _ = stack.pop()
            if stack:
                yield finished
