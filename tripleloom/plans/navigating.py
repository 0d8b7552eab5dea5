"""Graph traversal and property path jobs over the company graph."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, substring_index, when

from tripleloom.frames import create_local_df
from tripleloom.functions import syntax
from tripleloom.model import BLANK_PREFIX, LITERAL
from tripleloom.operators import connections, cycles, paths, structure, traversal
from tripleloom.operators.graphs import rename_blank_nodes
from tripleloom.operators.path_expressions import (
    Path,
    backwards,
    either,
    evaluate_paths,
    one_or_more,
    then,
    zero_or_more,
    zero_or_one,
)
from tripleloom.operators.patterns import links
from tripleloom.operators.routing import equi_join
from tripleloom.plans.inputs import (
    KG,
    asked_subjects,
    read_remote_graphs,
    read_main_graph,
)
from tripleloom.storage.outputs import Outputs
from tripleloom.vocabulary import RDF

NESTED_PATHS = {
    "contacts": one_or_more(then(KG.knows, zero_or_more(KG.reportsTo))),
    "parts": one_or_more(then(KG.components, zero_or_more(RDF.rest), RDF.first)),
    "places": then(
        zero_or_one(KG.lists),
        one_or_more(either(KG.shipTo, then(zero_or_one(KG.orderedBy), KG.locatedIn))),
    ),
    "skip_levels": then(
        zero_or_more(then(backwards(KG.reportsTo), backwards(KG.reportsTo))),
        zero_or_one(KG.memberOf),
    ),
}

# Suffix for stored remote blank node labels. Main graph labels have no hyphen, so cannot collide.
_REMOTE_SUFFIX = "-remote"


def fixed_length_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths to home cities, delivery cities and divisions, and via a negated property set."""
    graph = read_main_graph(spark, data_dir)
    ordered_by = paths.step(graph, KG.orderedBy)
    paths_by_name = {
        "sequence": paths.sequence(ordered_by, paths.step(graph, KG.locatedIn)),
        "inverse": paths.sequence(
            paths.inverse(ordered_by), paths.step(graph, KG.shipTo)
        ),
        "alternative": paths.sequence(
            paths.step(graph, KG.knows, KG.reportsTo), paths.step(graph, KG.memberOf)
        ),
        "negated": paths.step_except(graph, RDF.type, KG.lists, KG.contains),
    }
    path_dfs = (
        path.select(lit(name).alias("path"), "*")
        for name, path in paths_by_name.items()
    )
    return reduce(DataFrame.unionByName, path_dfs)


def triangle_join_acquaintances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed triangles formed by ``knows`` edges."""
    return structure.find_triangles(
        links(read_main_graph(spark, data_dir), "?who", KG.knows, "?whom")
    )


def reporting_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of ``reportsTo`` as (employee, superior) pairs."""
    closure = paths.transitive_closure(
        paths.step(read_main_graph(spark, data_dir), KG.reportsTo)
    )
    return closure.selectExpr("source AS employee", "target AS superior")


def reachable_from_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes reachable from each requested subject via ``knows`` and ``reportsTo``."""
    contact_edges = paths.step(read_main_graph(spark, data_dir), KG.knows, KG.reportsTo)
    return paths.find_reachable(
        asked_subjects(spark, data_dir), contact_edges
    ).selectExpr("source AS subject", "target AS node", "hops <= 1 AS within_one")


def nested_property_paths(
    spark: SparkSession,
    data_dir: str,
    named_paths: Mapping[str, Path] = NESTED_PATHS,
    subject: str = "",
) -> DataFrame:
    """Evaluate nested property paths from ``subject``, or from each requested subject."""
    subjects = asked_subjects(spark, data_dir, subject)
    return evaluate_paths(read_main_graph(spark, data_dir), subjects, named_paths)


def routes_to_node(
    spark: SparkSession, data_dir: str, goal: str = KG.city_capital, subject: str = ""
) -> DataFrame:
    """List the edges of a shortest path to ``goal`` from ``subject`` or each requested subject."""
    goals = create_local_df(spark, [(goal,)], "goal string")
    subjects = asked_subjects(spark, data_dir, subject)
    return connections.find_shortest_routes(
        read_main_graph(spark, data_dir), subjects, goals
    )


def inherited_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instances per class, including instances of its transitive subclasses."""
    return traversal.count_inherited_instances(read_main_graph(spark, data_dir))


def collection_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's components with their positions in the RDF collection."""
    graph = read_main_graph(spark, data_dir)
    list_heads = links(graph, "?product", KG.components, "?head")
    members = traversal.get_collection_members(graph, list_heads.select("head"))
    return equi_join(list_heads, members, ["head"]).selectExpr(
        "product",
        "head",
        "position",
        "member.text AS member",
        "member.kind AS member_kind",
    )


def same_as_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IRIs that identify the same entity across the main graph and all remote graphs."""
    remote_graphs = read_remote_graphs(spark, data_dir, required=False).drop("endpoint")
    return traversal.compute_same_as_groups(
        read_main_graph(spark, data_dir).unionByName(remote_graphs)
    )


def consolidate_linked_graphs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the main and remote graphs into one stored graph with one canonical node per entity.

    Blank nodes are scoped to their source graph. The returned DataFrame formats remote blank nodes
    as ``_:endpoint/label``.
    """

    def to_stored_name(name: Column) -> Column:
        label = substr(name, lit(len(BLANK_PREFIX) + 1))
        return concat(syntax.scoped_blank(col("endpoint"), label), lit(_REMOTE_SUFFIX))

    def to_display_name(name: Column) -> Column:
        display_name = syntax.readable_blank(substring_index(name, _REMOTE_SUFFIX, 1))
        return when(name.endswith(_REMOTE_SUFFIX), display_name).otherwise(name)

    remote_graphs = rename_blank_nodes(
        read_remote_graphs(spark, data_dir, required=False), to_stored_name
    )
    all_triples = read_main_graph(spark, data_dir).unionByName(
        remote_graphs.drop("endpoint")
    )
    graph_store = Outputs(spark, out_dir).graph("combined_graph")
    graph_store.replace(traversal.canonicalize_iris(all_triples))
    return rename_blank_nodes(graph_store.read(), to_display_name)


def cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the nodes on cycles of any length into strongly connected components."""
    edges = read_main_graph(spark, data_dir).where(col("o_kind") != LITERAL)
    return cycles.find_strongly_connected_components(edges.select("s", "o"))
