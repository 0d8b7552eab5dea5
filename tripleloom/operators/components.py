"""Connected components of an undirected graph."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import Snapshot, snapshot
from tripleloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_BYTES_PER_TASK = 32 * 1024**2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum node and size."""
    members = find_canonical_nodes(edges)
    sizes = members.groupBy("canonical").agg(expr("count(*) AS group_size"))
    return equi_join(members, sizes, ["canonical"])


def find_canonical_nodes(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``canonical``, its component's minimum node.

    Each size-bounded partition is first reduced to star graphs locally. Every iteration then sets
    each node's parent to its minimum neighbour and rewires each edge to its endpoints' parents,
    until each component is a single star centred on its minimum node (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never grows,
    the iteration count is polylogarithmic, and no step collects a node's neighbours, so
    high-degree nodes are safe.
    """
    inputs = snapshot(edges.toDF("one", "other").dropna())
    partitioned = inputs.frame.repartition(
        max(1, math.ceil(inputs.size / EDGE_BYTES_PER_TASK))
    )
    current = snapshot(
        _orient_edges(
            partitioned.mapInArrow(_reduce_to_local_stars, inputs.frame.schema)
        )
    )
    for iteration in count(1):
        nodes = _compute_parents(current.frame)
        if not nodes.metrics["unsettled"]:
            return nodes.frame.selectExpr("node", "parent AS canonical")
        current = snapshot(
            _rewire_to_parents(current.frame, nodes.join_side()), iteration
        )


def _reduce_to_local_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the minimum node of its partition-local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch[name] for name in ("one", "other") for batch in batches]
    )
    nodes = endpoints.unique().sort()
    edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"one": nodes, "other": nodes.take(parent)})


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def _compute_parents(edges: DataFrame) -> Snapshot:
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    nodes = adjacency.groupBy("node").agg(
        expr("least(node, min(neighbour)) AS parent"),
        expr("count_if(neighbour != node) AS degree"),
    )
    # Convergence check: in a star, every node except the centre has degree 1.
    return snapshot(nodes, unsettled=expr("count_if(parent < node AND degree > 1)"))


def _rewire_to_parents(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("high", "low"):
        parents = nodes.selectExpr(
            f"node AS {endpoint}", f"parent AS {endpoint}_parent"
        )
        edges = equi_join(edges, parents, [endpoint])
    # Keep the edge from a node to its own parent attached to the node, or it would be dropped.
    return _orient_edges(
        edges.selectExpr(
            "if(low = high_parent, high, high_parent) AS one", "low_parent AS other"
        )
    )
