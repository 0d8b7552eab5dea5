"""Tests for path, connected component and triangle operators against plain graph searches."""

import random

import pytest
from tests.support import EX, row_multiset, make_graph_df
from tripleloom.frames import create_local_df
from tripleloom.operators import components, paths, structure


def make_edges_df(spark, edges):
    return create_local_df(spark, sorted(edges), "source string, target string")


def make_seeds_df(spark, seeds):
    return create_local_df(spark, [(seed,) for seed in seeds], "seed string")


def random_edges(num_nodes: int, max_edges: int) -> set[tuple[str, str]]:
    rng = random.Random(num_nodes)
    return {
        (str(rng.randrange(num_nodes)), str(rng.randrange(num_nodes)))
        for _ in range(max_edges)
    }


def chain_edges(length: int) -> list[tuple[str, str]]:
    node_ids = [str(i) for i in range(length + 1)]
    random.Random(length).shuffle(node_ids)
    return list(zip(node_ids, node_ids[1:]))


@pytest.fixture
def stored_tables(monkeypatch):
    """Record the row count of each snapshot written by the iterative operators."""
    row_counts, original_snapshot = [], paths.snapshot

    def recording_snapshot(*args, **metrics):
        snapshot = original_snapshot(*args, **metrics)
        row_counts.append(snapshot.rows)
        return snapshot

    for module in (paths, components):
        monkeypatch.setattr(module, "snapshot", recording_snapshot)
    return row_counts


@pytest.fixture
def never_in_one_task(monkeypatch):
    monkeypatch.setattr(paths, "STEPS_BEFORE_FINISHING", 10**9)


def ladder_edges(name: str, depth: int) -> list[tuple[str, str]]:
    return [
        (f"{name}{n}{a}", f"{name}{n + 1}{b}")
        for n in range(depth)
        for a in "lr"
        for b in "lr"
    ]


def test_chain_closure_still_uses_path_doubling_when_paths_are_counted(
    spark, monkeypatch, stored_tables
):
    monkeypatch.setattr(paths, "ROUTES_PER_PASS", 0)
    assert (
        paths.transitive_closure(make_edges_df(spark, chain_edges(15))).count()
        == 15 * 16 // 2
    )
    assert len(stored_tables) == 5


def test_reachability_on_deep_graph_takes_few_iterations(spark, stored_tables):
    reachable_df = paths.find_reachable(
        make_seeds_df(spark, ["0l"]), make_edges_df(spark, ladder_edges("", 3000))
    )
    expected = [
        ("0l", 0),
        *((f"{n}{side}", n) for n in range(1, 3001) for side in "lr"),
    ]
    assert row_multiset(reachable_df.drop("source")) == row_multiset(expected)
    assert len(stored_tables) < 20


def test_chain_closure_takes_logarithmic_iterations(spark, stored_tables):
    assert (
        paths.transitive_closure(make_edges_df(spark, chain_edges(100))).count()
        == 100 * 101 // 2
    )
    assert len(stored_tables) == 8


def test_closure_materializes_each_pair_once(spark, stored_tables):
    assert (
        paths.transitive_closure(make_edges_df(spark, chain_edges(30))).count()
        == sum(stored_tables)
        == 465
    )


def test_iterative_operators_survive_executor_loss(spark, monkeypatch):
    original_snapshot = paths.snapshot
    jsc = spark.sparkContext._jsc

    def snapshot_then_simulate_executor_loss(*args, **metrics):
        snapshot = original_snapshot(*args, **metrics)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return snapshot

    monkeypatch.setattr(paths, "snapshot", snapshot_then_simulate_executor_loss)
    edges = chain_edges(8)
    assert paths.transitive_closure(make_edges_df(spark, edges)).count() == 8 * 9 // 2
    assert (
        paths.find_reachable(
            make_seeds_df(spark, edges[0][:1]), make_edges_df(spark, edges)
        ).count()
        == 9
    )


def test_zero_or_one_and_alternative_paths(spark):
    graph_df = make_graph_df(
        spark, [(EX.a, EX.p, EX.b), (EX.b, EX.p, EX.c), (EX.b, EX.q, EX.a)]
    )
    forward_df = paths.step(graph_df, EX.p)
    inverse_df = paths.inverse(paths.step(graph_df, EX.q))
    assert row_multiset(paths.alternative(forward_df, inverse_df)) == row_multiset(
        [(EX.a, EX.b, 2), (EX.b, EX.c, 1)]
    )
    result_df = paths.zero_or_one(make_seeds_df(spark, [EX.a, EX.z, None]), forward_df)
    assert row_multiset(result_df) == row_multiset(
        [(EX.a, EX.a), (EX.a, EX.b), (EX.z, EX.z)]
    )


def test_triangles_with_self_loops_and_rotations(spark):
    edges = random_edges(9, 45)
    assert any(a == b for a, b in edges)
    expected = [
        (a, b, c) for a, b in edges for via, c in edges if via == b and (c, a) in edges
    ]
    assert row_multiset(
        structure.find_triangles(make_edges_df(spark, edges))
    ) == row_multiset(expected)


def test_triangles_avoid_join_explosion_on_hub_node(spark):
    """A naive self-join of the edges would produce 40 billion candidate pairs here."""
    spokes_df = spark.range(200_000).selectExpr(
        "'hub' AS hub", "CAST(id AS string) AS spoke"
    )
    edges_df = spokes_df.union(spokes_df.select("spoke", "hub")).union(
        make_edges_df(spark, [("1", "2")])
    )
    expected = [("hub", "1", "2"), ("1", "2", "hub"), ("2", "hub", "1")]
    assert row_multiset(structure.find_triangles(edges_df)) == row_multiset(expected)
