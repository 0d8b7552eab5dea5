"""Test nested property paths against a set-based reference implementation."""

import random

import pytest

from tests.support import EX, row_multiset, make_graph_df
from tripleloom import Literal
from tripleloom.frames import create_local_df
from tripleloom.operators import path_expressions as px
from tripleloom.operators import paths

PREDICATES = [EX.a, EX.b, EX.c]


def brute_force_path_ends(
    path, start_nodes: set, edges: list[tuple], forward: bool = True
) -> set:
    operator, operand = (
        ("link", path) if isinstance(path, str) else next(iter(path.items()))
    )
    if operator in ("link", "none_of"):
        matching_edges = [
            (s, o)
            for s, p, o in edges
            if (p == operand if operator == "link" else p not in operand)
        ]
        return {
            o if forward else s
            for s, o in matching_edges
            if (s if forward else o) in start_nodes
        }
    if operator == "backwards":
        return brute_force_path_ends(operand, start_nodes, edges, not forward)
    if operator == "either":
        return set().union(
            *(
                brute_force_path_ends(subpath, start_nodes, edges, forward)
                for subpath in operand
            )
        )
    if operator == "then":
        for subpath in operand if forward else operand[::-1]:
            start_nodes = brute_force_path_ends(subpath, start_nodes, edges, forward)
        return start_nodes
    reached = brute_force_path_ends(operand, start_nodes, edges, forward)
    while operator != "zero_or_one" and (
        frontier := brute_force_path_ends(operand, reached, edges, forward) - reached
    ):
        reached |= frontier
    return reached if operator == "one_or_more" else reached | start_nodes


def random_path(rng: random.Random, depth: int):
    if not depth:
        return rng.choice([*PREDICATES, *PREDICATES, px.none_of(EX.a, EX.b)])
    if rng.random() < 0.5:
        subpaths = (
            random_path(rng, rng.randrange(depth)) for _ in range(rng.randint(2, 3))
        )
        return rng.choice([px.then, px.then, px.either])(*subpaths)
    unary_op = rng.choice(
        [px.backwards, px.zero_or_one, px.zero_or_more, px.one_or_more]
    )
    return unary_op(random_path(rng, depth - 1))


def make_seeds_df(spark, nodes):
    return create_local_df(spark, [(node,) for node in nodes], "seed string")


def test_random_paths_on_cyclic_graph(spark):
    rng = random.Random(4)
    nodes = [*(EX[f"n {n}"] for n in range(16)), "_:b", ""]
    edges = [tuple(map(rng.choice, (nodes, PREDICATES, nodes))) for _ in range(45)]
    literal_triples = [(node, EX.a, Literal(nodes[0])) for node in nodes]
    named_paths = {f"path {n}": random_path(rng, 4) for n in range(25)}
    named_paths["(a/b*)+"] = px.one_or_more(px.then(EX.a, px.zero_or_more(EX.b)))
    seeds = [*nodes[1::2], " unknown "]
    graph = make_graph_df(spark, edges * 2 + literal_triples)
    seeds_df = make_seeds_df(spark, [*seeds, seeds[0], None])
    expected = [
        (name, seed, node)
        for name, path in named_paths.items()
        for seed in seeds
        for node in brute_force_path_ends(path, {seed}, edges)
    ]
    assert row_multiset(
        px.evaluate_paths(graph, seeds_df, named_paths)
    ) == row_multiset(expected)


@pytest.fixture
def sizes(monkeypatch):
    """Record the row count of each intermediate result materialized during traversal."""
    row_counts, original_snapshot = [], paths.snapshot

    def snapshot_spy(*args, **metrics):
        result = original_snapshot(*args, **metrics)
        row_counts.append(result.rows)
        return result

    monkeypatch.setattr(paths, "snapshot", snapshot_spy)
    return row_counts


def test_high_fanout_path_does_not_slow_deep_path(spark, configure, sizes):
    """Over links too many to broadcast, each of the 18 steps would be a pass of its own."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    chain_edges = [(f"n{n}", EX.a, f"n{n + 1}") for n in range(18)]
    fanout_edges = [("n0", EX.b, f"leaf{n}") for n in range(2000)]
    named_paths = {"deep": px.one_or_more(EX.a), "broad": EX.b}
    result_df = px.evaluate_paths(
        make_graph_df(spark, chain_edges + fanout_edges),
        make_seeds_df(spark, ["n0"]),
        named_paths,
    )
    expected = [
        ("deep" if p == EX.a else "broad", "n0", o)
        for _, p, o in chain_edges + fanout_edges
    ]
    assert row_multiset(result_df) == row_multiset(expected)
    assert len(sizes) < 15


def test_no_paths_returns_empty_result(spark):
    result_df = px.evaluate_paths(
        make_graph_df(spark, []), make_seeds_df(spark, ["n0"]), {}
    )
    assert result_df.columns == ["path", "subject", "node"] and result_df.isEmpty()


def test_transitive_closure_is_computed_only_from_seeds(spark, sizes):
    """The full transitive closure of b alone would contain two million pairs."""
    edges = [(f"n{n}", EX.b, f"n{n + 1}") for n in range(2000)] + [
        ("start", EX.a, "n1990")
    ]
    path = px.one_or_more(px.then(EX.a, px.zero_or_more(EX.b)))
    result_df = px.evaluate_path(
        make_graph_df(spark, edges), make_seeds_df(spark, ["start"]), path
    )
    assert row_multiset(result_df) == row_multiset(
        ("start", f"n{n}") for n in range(1990, 2001)
    )
    assert max(sizes) < 2010


@pytest.mark.parametrize(
    "path", [None, {}, {"then": []}, {"twice": EX.a}, {"none_of": [{}]}]
)
def test_rejects_malformed_path(path):
    with pytest.raises(ValueError, match="Not a path"):
        px.Automaton(px.one_or_more(path))
