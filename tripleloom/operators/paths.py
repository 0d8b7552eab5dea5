"""Property paths over the links of a graph.

A fixed-length path is a DataFrame of ``source``, ``target`` and ``routes``, the number of distinct
triple sequences between the two. Variable-length path operators accept such a DataFrame, or any
other with distinct ``source`` and ``target`` nodes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, isnull, lit

from tripleloom.operators.components import find_canonical_nodes
from tripleloom.operators.patterns import links
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import (
    ITERATIONS_PER_MATERIALIZATION,
    SnapshotAccumulator,
    Snapshot,
    snapshot,
)
from tripleloom.workers import Rows, map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

STEPS_BEFORE_FINISHING = 20
EDGES_PER_TASK = 500_000
EDGE_VISITS_PER_TASK = 20_000_000
# Route budget per closure iteration: a fixed total or an amount per known pair, whichever is larger.
ROUTES_PER_PASS, ROUTES_PER_PAIR = 50_000_000, 8
# A wide frontier has at least WIDE_FRONTIER pairs and 1 / FOUND_PER_OPEN_PAIR of all visited pairs.
WIDE_FRONTIER, FOUND_PER_OPEN_PAIR = 50_000, 20

_STEPS_PER_SHORTCUT = 5
_SHORTCUT_GROWTH_FACTOR = 4
_PAIR_COLUMNS = ("source", "target")


def _sum_routes(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(expr("sum(routes) AS routes"))


def _build_filtered_step(graph: DataFrame, usable: Column) -> DataFrame:
    edges = links(graph.where(usable), "?source", "?via", "?target")
    return edges.groupBy("source", "target").agg(expr("count(*) AS routes"))


def step(graph: DataFrame, predicate: str, *alternatives: str) -> DataFrame:
    """Build a one-hop forward path over any of the given predicates."""
    if alternatives:
        return _build_filtered_step(graph, col("p").isin(predicate, *alternatives))
    return links(graph, "?source", predicate, "?target").selectExpr("*", "1L AS routes")


def step_except(graph: DataFrame, *predicates: str) -> DataFrame:
    """Build a one-hop forward path over any predicate except those given."""
    return _build_filtered_step(graph, ~col("p").isin(*predicates))


def inverse(path: DataFrame) -> DataFrame:
    """Reverse a path by swapping ``source`` and ``target``."""
    return path.selectExpr("target AS source", "source AS target", "routes")


def alternative(*paths: DataFrame) -> DataFrame:
    """Union the paths and sum their route counts."""
    return _sum_routes(reduce(DataFrame.unionByName, paths))


def _chain(
    left: DataFrame, right: DataFrame, measure: str, sql_operator: str
) -> DataFrame:
    """Join two paths end to start, combining their ``measure`` with an arithmetic operator."""
    incoming = left.selectExpr("source", "target AS middle", f"{measure} AS before")
    outgoing = right.selectExpr("source AS middle", "target", f"{measure} AS after")
    return equi_join(incoming, outgoing, ["middle"]).selectExpr(
        "source", "target", f"before {sql_operator} after AS {measure}"
    )


def sequence(*paths: DataFrame) -> DataFrame:
    """Concatenate paths. Route counts are summed after each join, so routes are never enumerated."""
    return reduce(
        lambda acc, path: _sum_routes(_chain(acc, path, "routes", "*")), paths
    )


def transitive_closure(path: DataFrame) -> DataFrame:
    """Return all pairs connected by one or more steps, with the minimum ``hops`` between them.

    Each iteration extends only the pairs at the maximum depth covered so far, and stores only new
    pairs. It normally doubles that depth, but takes a shorter stride in a dense graph, where
    doubling would reach each pair by too many routes. The result can be quadratic in the size of
    the graph; use :func:`find_reachable` if the start nodes are known.
    """
    edges = delta = snapshot(
        path.selectExpr(*_PAIR_COLUMNS, "1L AS hops"), farthest=F.count("*")
    )
    closure, depth = SnapshotAccumulator(edges), 1
    for iteration in count(2):
        known_pairs = closure.whole()
        if not delta.metrics["farthest"]:
            return known_pairs.frame
        frontier = delta.part(
            delta.frame.where(f"hops = {depth}"), delta.metrics["farthest"]
        )
        route_budget = max(ROUTES_PER_PASS, ROUTES_PER_PAIR * known_pairs.rows)
        stride = depth
        # The edge count is an upper bound on the number of targets any node can reach.
        if depth > 1 and frontier.rows * edges.rows > route_budget:
            stride = min(
                depth,
                _choose_max_stride(frontier.frame, known_pairs.frame, route_budget),
            )
        routes = _chain(
            frontier.join_side(),
            known_pairs.frame.where(f"hops <= {stride}"),
            "hops",
            "+",
        )
        existing_df = known_pairs.frame
        if not known_pairs.is_small():
            existing_df = frontier.prefilter(existing_df, ["source"], ["source"])
        shortest = (
            routes.unionByName(existing_df)
            .groupBy(*_PAIR_COLUMNS)
            .agg(expr("min(hops) AS hops"))
        )
        new_pairs = shortest.where(f"hops > {depth}")
        depth += stride
        frontier_count = expr(f"count_if(hops = {depth})")
        delta = snapshot(
            new_pairs,
            min(iteration, ITERATIONS_PER_MATERIALIZATION),
            farthest=frontier_count,
        )
        closure.add(delta)


def _choose_max_stride(
    farthest: DataFrame, pairs: DataFrame, route_budget: int
) -> float:
    """Return the largest stride, at least 1, that extends ``farthest`` within the route budget.

    Routes are counted without being enumerated, in power-of-two buckets by hop count.
    """
    incoming = farthest.groupBy(expr("target AS middle")).agg(
        expr("count(*) AS arrivals")
    )
    outgoing = pairs.groupBy(
        expr("source AS middle"), expr("ceil(log2(hops)) AS power")
    ).count()
    by_power = equi_join(outgoing, incoming, ["middle"]).groupBy("power")
    for power, route_count in sorted(
        by_power.agg(expr("sum(double(arrivals) * count)")).collect()
    ):
        route_budget -= route_count
        if route_budget < 0:
            return 2 ** max(power - 1, 0)
    return math.inf


def zero_or_one(seeds: DataFrame, path: DataFrame) -> DataFrame:
    """Pair each node in the single-column ``seeds`` with itself and its direct targets."""
    start_nodes = _prepare_seeds(seeds)
    direct_pairs = equi_join(
        path.select("source", "target"), start_nodes, ["source"], "left_semi"
    )
    return (
        start_nodes.selectExpr("source", "source AS target")
        .unionByName(direct_pairs)
        .distinct()
    )


def find_reachable(seeds: DataFrame, path: DataFrame) -> DataFrame:
    """Find the nodes reachable in zero or more steps from each node in the single-column ``seeds``.

    Returns one row per ``source`` and ``target``, with the minimum ``hops``. Each iteration stores
    and extends only new or improved pairs. A deep search adds increasingly long shortcut edges
    along chains, such as RDF collections, so the iteration count is logarithmic in chain length.
    A still deeper search finishes with a local BFS, unless its connected component is too large for
    one task. Steps from a wide frontier do not count towards depth, because shortcuts would only
    rediscover its many pairs several times over.
    """
    edges = snapshot(
        path.where("source != target").selectExpr(*_PAIR_COLUMNS, "1L AS hops")
    )
    frontier = _prepare_seeds(seeds).selectExpr(
        "source", "source AS target", "0L AS hops", "true AS open"
    )
    search_edges = edges
    shortcuts = _iter_shortcuts(edges)
    depth = 0
    local_bfs_depth = STEPS_BEFORE_FINISHING
    visited = frontier_snapshot = None
    for iteration in count(1):
        previous_depth = depth
        if depth >= local_bfs_depth:
            updates = _finish_small_components(frontier, edges.frame)
            local_bfs_depth = math.inf
        elif search_edges.is_small():
            for _ in range(_STEPS_PER_SHORTCUT):
                frontier = _extend_with_broadcast(frontier, search_edges.join_side())
            updates = _filter_improved_pairs(frontier, visited)
            depth = depth + _STEPS_PER_SHORTCUT
        else:
            frontier_snapshot = frontier_snapshot or snapshot(frontier)
            updates = _extend_frontier(frontier_snapshot, search_edges.frame, visited)
            depth += 0 if _is_wide_frontier(frontier_snapshot, visited) else 1
        delta = snapshot(updates, iteration, open=count_if("open"))
        if visited is None:
            visited = SnapshotAccumulator(delta)
        else:
            visited.add(delta)
        if not delta.metrics["open"]:
            # Plain BFS reaches each pair by its shortest path first, so it stores no duplicates.
            is_plain_bfs = search_edges is edges and local_bfs_depth < math.inf
            pairs = visited.whole().frame
            return (pairs if is_plain_bfs else _keep_min_hops(pairs)).drop("open")
        frontier = delta.frame.where("open")
        frontier_snapshot = delta.part(frontier, delta.metrics["open"])
        should_add_shortcuts = (
            depth > previous_depth and depth % _STEPS_PER_SHORTCUT == 0
        )
        if should_add_shortcuts and (next_shortcuts := next(shortcuts, None)):
            search_edges = search_edges.union(next_shortcuts)


def _prepare_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.toDF("source").dropna().distinct()


def _is_wide_frontier(frontier: Snapshot, visited: SnapshotAccumulator | None) -> bool:
    known_pairs = visited.whole() if visited else frontier
    return frontier.rows >= max(WIDE_FRONTIER, known_pairs.rows / FOUND_PER_OPEN_PAIR)


def _filter_improved_pairs(
    candidates: DataFrame, visited: SnapshotAccumulator | None
) -> DataFrame:
    """Keep the candidate pairs that are new or shorter, without shuffling all visited pairs."""
    if visited is None:
        return candidates
    known_pairs = visited.whole()
    existing_df = known_pairs.join_side()
    if not known_pairs.is_small():
        candidate_snapshot = snapshot(candidates)
        candidates = candidate_snapshot.frame
        existing_df = candidate_snapshot.prefilter(
            known_pairs.frame, _PAIR_COLUMNS, _PAIR_COLUMNS
        )
    existing_df = existing_df.selectExpr(*_PAIR_COLUMNS, "hops AS known_hops")
    return equi_join(
        candidates, existing_df, _PAIR_COLUMNS, "left_anti", expr("known_hops <= hops")
    )


def _extend_frontier(
    frontier: Snapshot, edges: DataFrame, visited: SnapshotAccumulator | None
) -> DataFrame:
    """Advance one step over a large edge set and return the new or shorter pairs.

    The join can split the skewed keys of hub nodes. Edges that do not start at the frontier, and
    known pairs that are not candidates again, are filtered out before the shuffle. A single
    aggregation then deduplicates the pairs and keeps the shortest.
    """
    key_types_match = (
        frontier.frame.schema["target"].dataType == edges.schema["source"].dataType
    )
    if key_types_match and not frontier.is_small():
        edges = frontier.prefilter(edges, ["source"], ["target"])
    candidates = _chain(frontier.join_side(), edges, "hops", "+")
    known_pairs = visited.whole() if visited else frontier
    closed_pairs = known_pairs.frame.withColumn("open", lit(False))
    if visited and not known_pairs.is_small():
        candidate_snapshot = snapshot(candidates)
        candidates = candidate_snapshot.frame
        closed_pairs = candidate_snapshot.prefilter(
            closed_pairs, _PAIR_COLUMNS, _PAIR_COLUMNS
        )
    shortest = _keep_min_hops(
        closed_pairs.unionByName(candidates.selectExpr("*", "true AS open"))
    )
    return shortest.where("open") if visited else shortest


def _extend_with_broadcast(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance one step over broadcast edges. Pairs are read once, so several steps fit in a job."""
    outgoing = edges.selectExpr("source AS middle", "target AS next", "hops AS more")
    expanded = pairs.join(
        outgoing, expr("open AND target = middle"), "left"
    ).selectExpr(
        "source",
        "stack(2, target, hops, false, next, hops + more, true) AS (target, hops, open)",
    )
    return _keep_min_hops(expanded.where("target IS NOT NULL"))


def _finish_small_components(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Finish open searches with a local BFS in the connected components that fit in one task.

    A component with many searches is replicated to several tasks, each running a shard of them.
    """
    edges = edges.select("source", "target")
    open_sources = pairs.where("open").select("source").distinct()
    edges_and_sources = edges.unionByName(open_sources, allowMissingColumns=True)
    with_component = equi_join(
        edges_and_sources,
        find_canonical_nodes(edges).toDF("source", "part"),
        ["source"],
    )
    component_sizes = with_component.groupBy("part").agg(
        expr("count(target) AS edges"), expr("count_if(target IS NULL) AS searches")
    )
    small_components = component_sizes.where(
        f"searches > 0 AND edges <= {EDGES_PER_TASK}"
    ).selectExpr("part", f"ceil(edges * searches / {EDGE_VISITS_PER_TASK}) AS shares")
    shard_ids_sql = "if(target IS NULL, array(pmod(xxhash64(source), shares)), sequence(0, shares - 1))"
    sharded_df = equi_join(with_component, small_components, ["part"]).withColumn(
        "share", explode(expr(shard_ids_sql))
    )
    sorted_df = sharded_df.repartition("part", "share").sortWithinPartitions(
        "part", "share", isnull("target")
    )
    return _keep_min_hops(
        pairs.union(map_rows(sorted_df, _run_local_bfs, pairs.schema))
    )


def _run_local_bfs(rows: Rows) -> Rows:
    """Run a BFS from each start node (a row with no target). A shard's edges must come first."""
    for _, shard in groupby(rows, itemgetter("part", "share")):
        adjacency = defaultdict(list)
        for row in shard:
            source = row["source"]
            if row["target"] is not None:
                adjacency[source].append(row["target"])
                continue
            hops, queue = {source: 0}, [source]
            for node in queue:
                yield {
                    "source": source,
                    "target": node,
                    "hops": hops[node],
                    "open": False,
                }
                discovered = {
                    neighbor: hops[node] + 1
                    for neighbor in adjacency[node]
                    if neighbor not in hops
                }
                hops |= discovered
                queue += discovered


def _keep_min_hops(pairs: DataFrame) -> DataFrame:
    """Keep the minimum hops per pair. ``open`` is packed in the lowest bit, so closed wins ties."""
    min_ranks = pairs.groupBy("source", "target").agg(
        expr("min(hops * 2 + int(open)) AS rank")
    )
    return min_ranks.selectExpr(
        "source", "target", "rank DIV 2 AS hops", "rank % 2 = 1 AS open"
    )


def _iter_shortcuts(edges: Snapshot) -> Iterator[Snapshot]:
    """Lazily yield increasingly long shortcut edges from nodes with a single outgoing edge.

    When none remain, dead ends are pruned, which turns chains with short branches into plain chains.
    """
    while edges.rows:
        shortcuts = _find_single_exit_edges(edges)
        level = 1
        while shortcuts.rows and _SHORTCUT_GROWTH_FACTOR**level <= edges.rows:
            shortcuts = _extend_shortcuts(shortcuts, level)
            level = level + 1
            yield shortcuts
        non_sink_nodes = edges.frame.selectExpr("source AS target").distinct()
        pruned = snapshot(
            equi_join(edges.frame, non_sink_nodes, ["target"], "left_semi")
        )
        if pruned.rows == edges.rows:
            return
        edges = pruned


def _find_single_exit_edges(edges: Snapshot) -> Snapshot:
    out_degrees = edges.frame.groupBy("source").agg(
        expr("min(target) AS target"), expr("count(*) AS exits")
    )
    single_exit_edges = out_degrees.where("exits = 1").selectExpr(
        "source", "target", "1L AS hops"
    )
    return edges.part(single_exit_edges, edges.rows)


def _extend_shortcuts(shortcuts: Snapshot, level: int) -> Snapshot:
    """Chain shortcuts into longer ones. A node has at most one per length, so joins never fan out."""
    extended = shortcuts.frame
    for _ in range(_SHORTCUT_GROWTH_FACTOR - 1):
        extended = _chain(extended, shortcuts.join_side(), "hops", "+")
    return snapshot(extended.where("source != target"), level)
