"""Canonical digests of connected graphs, equal if and only if the graphs are isomorphic.

The input, ``marks``, is one table of node and edge records for many connected components, with the
columns ``piece`` (the component ID), ``node``, ``other`` and ``label``. Each node has one record
with a null ``other``, whose label is its initial colour, and one edge record per neighbour. Node
names are unique across components.

Colour refinement runs until no colour class splits any further. Then:

* If the component has at most one cycle, the colours fully determine it.
* Otherwise uniquely coloured nodes are removed, since their neighbours' colours already encode
  them. The remaining nodes form smaller components, which are digested recursively.
* If no node is uniquely coloured, each node of the rarest colour is individualized in turn, and the
  minimum digest is used (McKay and Piperno, "Practical Graph Isomorphism, II", 2014).

Small components are processed within a single task. Large ones use joins and aggregations that
never collect a whole component or a node's neighbours. Digests have at least 120 bits, derived from
SHA-256, and are comparable only within the result of a single call.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, count_if, expr, sha2

from tripleloom.operators.components import find_canonical_nodes
from tripleloom.operators.routing import equi_join, salted_join
from tripleloom.storage.scratch import Snapshot, checkpoint_to_scratch, snapshot
from tripleloom.workers import Rows, map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

MARKS_PER_TASK = 2000

Colours = dict[str, str]
Neighbours = dict[str, dict[str, str]]


def multiset_digest(item: Column) -> Column:
    """Aggregate strings into an order-independent digest, using sums for partial aggregation."""
    digest = sha2(item, 256)
    sums = (
        F.sum(conv(digest.substr(start, 15), 16, 10).cast("decimal(28)"))
        for start in (1, 16)
    )
    return sha2(concat_ws(" ", *sums), 256).substr(1, 32)


def compute_component_digests(marks: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each component, keyed by ``piece``."""
    marks = checkpoint_to_scratch(marks)
    sizes = marks.groupBy("piece").agg(
        expr("count(*) AS marks"),
        expr("count(other) <= 2 * count_if(other IS NULL) AS is_plain"),
    )
    large_components = snapshot(
        sizes.where(col("marks") > MARKS_PER_TASK).drop("marks")
    )
    small_records = equi_join(
        marks, large_components.join_side(), ["piece"], "left_anti"
    )
    partitioned = small_records.repartition("piece").sortWithinPartitions("piece")
    small_digests = map_rows(
        partitioned, _digest_components, "piece string, digest string"
    )
    if not large_components.rows:
        return small_digests
    large_records = snapshot(
        equi_join(marks, large_components.join_side(), ["piece"], "left_semi")
    )
    return small_digests.union(_large_digests(large_records.frame, large_components))


def _large_digests(marks: DataFrame, components: Snapshot) -> DataFrame:
    links = marks.where("other IS NOT NULL")
    nodes = _refine_colours(
        marks.where("other IS NULL").selectExpr("piece", "node", "label"), links
    )
    class_sizes = nodes.groupBy("piece", "label").agg(expr("count(*) AS alike"))
    rarest_class = class_sizes.groupBy("piece").agg(
        expr("min(struct(alike, label)) AS rarest")
    )
    class_stats = equi_join(
        class_sizes,
        equi_join(rarest_class, components.join_side(), ["piece"]),
        ["piece"],
    )
    flagged_nodes = snapshot(
        equi_join(nodes, class_stats, ["piece", "label"]).selectExpr(
            *nodes.columns,
            "NOT is_plain AND rarest.alike > 1 AS branches",
            "NOT is_plain AND rarest.alike = 1 AND alike > 1 AS stays",
            "label = rarest.label AS is_rarest",
        ),
        branching=count_if("branches"),
        staying=count_if("stays"),
    )

    def compute_child_digests(child_records: DataFrame) -> DataFrame:
        """Digest child components, each named after a node, and key them by that node's component."""
        child_digests = compute_component_digests(child_records).toDF("node", "digest")
        return equi_join(child_digests, nodes, ["node"]).select("piece", "digest")

    digest_inputs = flagged_nodes.frame.where("NOT branches").select("piece", "label")
    if flagged_nodes.metrics["staying"]:
        digest_inputs = digest_inputs.union(
            compute_child_digests(
                _build_residual_components(flagged_nodes.frame.where("stays"), links)
            )
        )
    digests = digest_inputs.groupBy("piece").agg(
        multiset_digest(col("label")).alias("digest")
    )
    if flagged_nodes.metrics["branching"]:
        variant_digests = compute_child_digests(
            _individualize_nodes(flagged_nodes.frame.where("branches"), links)
        )
        digests = digests.union(variant_digests.groupBy("piece").agg(F.min("digest")))
    return digests


def _refine_colours(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Run colour refinement and return the nodes with their stable colours as ``label``.

    Where a node has exactly one link with a given label, as RDF collection cells do, pointer
    jumping also follows such links 1, 2, 4, ... hops ahead. The number of iterations for a chain is
    therefore logarithmic in its length.
    """
    unique_target = expr("if(count(*) = 1, min(other), NULL) AS other")
    unique_links = (
        links.groupBy("piece", "node", "label")
        .agg(unique_target)
        .where("other IS NOT NULL")
    )
    shortcuts = snapshot(unique_links.select(*links.columns))
    class_count = 0
    for iteration in count(1):
        colours = nodes.selectExpr("node AS other", "label AS colour")
        all_links = links.union(
            shortcuts.frame.withColumn("label", expr("'far ' || label"))
        )
        neighbour_colours = equi_join(all_links, colours, ["other"]).selectExpr(
            "piece", "node", "label || colour"
        )
        new_colour = multiset_digest(col("label")).alias("label")
        nodes = snapshot(
            nodes.union(neighbour_colours).groupBy("piece", "node").agg(new_colour),
            iteration,
        ).frame
        previous_count = class_count
        class_count = nodes.select("piece", "label").distinct().count()
        if class_count == previous_count:
            return nodes
        if shortcuts.rows:
            next_hops = shortcuts.join_side().selectExpr(
                "node AS other", "label", "other AS beyond"
            )
            doubled = equi_join(shortcuts.frame, next_hops, ["other", "label"])
            shortcuts = snapshot(
                doubled.withColumn("other", col("beyond")).drop("beyond"), iteration
            )


def _to_node_records(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("piece", "node", "string(NULL) AS other", "label")


def _build_residual_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Build the records of the induced subgraph, naming each component after its minimum node."""
    for endpoint in ("node", "other"):
        links = equi_join(
            links, nodes.selectExpr(f"node AS {endpoint}"), [endpoint], "left_semi"
        )
    records = checkpoint_to_scratch(_to_node_records(nodes).union(links).drop("piece"))
    components = find_canonical_nodes(
        records.selectExpr("node", "coalesce(other, node)")
    )
    return equi_join(
        components.selectExpr("canonical AS piece", "node"), records, ["node"]
    )


def _individualize_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Copy each component once per node of its rarest colour, recolouring only that node."""
    candidates = nodes.where("is_rarest").selectExpr("piece", "node AS chosen")
    return salted_join(
        _to_node_records(nodes).union(links), candidates, ["piece"]
    ).selectExpr(
        "chosen AS piece",
        "sha2(chosen || ' ' || node, 256) AS node",
        "sha2(chosen || ' ' || other, 256) AS other",
        "if(other IS NULL AND node = chosen, 'chosen ' || label, label) AS label",
    )


def _digest_components(marks: Rows) -> Rows:
    for component_id, records in groupby(marks, itemgetter("piece")):
        colours, neighbours = {}, defaultdict(dict)
        for record in records:
            if record["other"] is None:
                colours[record["node"]] = record["label"]
            else:
                neighbours[record["node"]][record["other"]] = record["label"]
        yield {
            "piece": component_id,
            "digest": compute_component_digest(colours, neighbours),
        }


def compute_component_digest(
    colours: Colours, neighbours: Neighbours, tries_all: bool = True
) -> str:
    """Compute the digest of one small component in memory.

    With ``tries_all=False``, only the first candidate node is individualized. Isomorphic components
    may then get different digests, but non-isomorphic ones never share one. This cheaper digest is
    used to deduplicate symmetric candidates, so that each is explored only once.
    """
    neighbours = {
        node: {
            other: label
            for other, label in neighbours[node].items()
            if other in colours
        }
        for node in colours
    }
    previous_count, class_sizes = 0, Counter(colours.values())
    while len(class_sizes) > previous_count:
        colours = {
            node: _hash_sorted_items(
                [
                    colours[node],
                    *(f"{label}>{colours[other]}" for other, label in edges.items()),
                ]
            )
            for node, edges in neighbours.items()
        }
        previous_count, class_sizes = len(class_sizes), Counter(colours.values())
    if sum(map(len, neighbours.values())) <= 2 * len(colours):
        return _hash_sorted_items(colours.values())
    min_class_size, rarest_colour = min(
        (size, colour) for colour, size in class_sizes.items()
    )
    if min_class_size == 1:
        residual = {
            node: colour for node, colour in colours.items() if class_sizes[colour] > 1
        }
        child_digests = (
            compute_component_digest(component, neighbours, tries_all)
            for component in _parts(residual, neighbours)
        )
        return _hash_sorted_items([*colours.values(), *child_digests])
    variants = (
        colours | {node: f"chosen {rarest_colour}"}
        for node in colours
        if colours[node] == rarest_colour
    )
    if not tries_all:
        return compute_component_digest(next(variants), neighbours, tries_all)
    distinct_variants = {
        compute_component_digest(variant, neighbours, tries_all=False): variant
        for variant in variants
    }
    return min(
        compute_component_digest(variant, neighbours)
        for variant in distinct_variants.values()
    )


def _parts(unvisited: Colours, neighbours: Neighbours) -> Iterator[Colours]:
    while unvisited:
        component = [unvisited.popitem()]
        for node, _ in component:
            adjacent = [other for other in neighbours[node] if other in unvisited]
            component += [(other, unvisited.pop(other)) for other in adjacent]
        yield dict(component)


def _hash_sorted_items(items: Iterable[str]) -> str:
    return hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()[:32]
