"""Tests that per-task load stays bounded as the graph grows and that iterative jobs limit their shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, substring, xxhash64

from tests.support import (
    EX,
    row_multiset,
    make_graph_df,
    latest_version_dir,
    get_physical_plan,
)
from tests.task_metrics import measured
from tripleloom import RDF, TRIPLE_COLUMNS, sizing
from tripleloom.indexes import blocks, trigrams
from tripleloom.operators import (
    connections,
    cycles,
    difference,
    graphs,
    path_expressions,
    paths,
    reports,
    shapes,
    statistics,
    structure,
    traversal,
)
from tripleloom.plans import loading, profiling, schema
from tripleloom.storage import scratch
from tripleloom.storage.outputs import Outputs

NUM_NODES = 20_000
NUM_TRIPLES = 3 * NUM_NODES


@pytest.fixture(scope="module")
def graph_dir(spark, tmp_path_factory) -> str:
    """Write a skewed graph: one hub links to every node, each with a class and a partner. Includes duplicates."""
    data_dir = tmp_path_factory.mktemp("hub")
    node, partner = (
        f"'{EX}' || md5(string({id_expr}))" for id_expr in ("id", "id ^ 1")
    )
    ids = spark.range(0, NUM_NODES + 100, numPartitions=1).selectExpr(
        f"id % {NUM_NODES} AS id"
    )
    rows = ids.selectExpr(
        f"stack(3, '{EX.hub}', '{EX.lists}', {node}, {node}, '{RDF.type}', '{EX.Thing}',"
        f" {node}, '{EX.partner}', {partner})"
    )
    triples = rows.selectExpr("*", "2Y", "''", "''").toDF(*TRIPLE_COLUMNS)
    triples.write.parquet(str(data_dir / "triples.parquet"))
    return str(data_dir)


@pytest.fixture
def graph(spark, graph_dir):
    return spark.read.parquet(f"{graph_dir}/triples.parquet")


@pytest.fixture
def small_tasks(spark, monkeypatch, graph):
    """Lower the target task size so the graph needs more tasks than there are cores."""
    num_tasks = spark.sparkContext.defaultParallelism + 16
    monkeypatch.setattr(
        sizing, "BYTES_PER_TASK", sizing.estimate_size_bytes(graph) // num_tasks
    )


def test_frequent_trigram_posting_lists_are_split_across_tasks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 64 * 1024)
    table = blocks.BlockTable(
        Outputs(spark, tmp_path).folder("grams"), trigrams.POSTINGS_SCHEMA, 8
    )
    index = trigrams.TrigramIndex(table)
    texts = spark.range(0, NUM_NODES, numPartitions=1).selectExpr(
        "id text_id", f"'{EX}' || id text"
    )
    with measured(spark) as metrics:
        index.write(texts)
    assert metrics.most_bytes_in_a_task < metrics.shuffled_bytes / 10
    assert (
        table.read().where("size(text_ids) > 256 OR size(text_ids) != texts").isEmpty()
    )
    assert row_multiset(index.propose(["example"], NUM_NODES).text_ids) == row_multiset(
        (n,) for n in range(NUM_NODES)
    )


def test_filtered_block_scan_avoids_read_amplification(spark, graph, tmp_path):
    folder = Outputs(spark, tmp_path).folder("blocks")
    table = blocks.BlockTable(
        folder, "s string, p string, o string, o_kind tinyint", 10
    )
    table.write(graph, xxhash64("o"), "ops")
    with measured(spark) as metrics:
        assert (
            table.read().where("o_kind != 1 AND o IS NOT NULL").count()
            == NUM_TRIPLES + 300
        )
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert metrics.input_bytes < 1.2 * stored_bytes


def test_scc_shuffle_is_bounded_for_large_component_with_many_cycles(
    spark, monkeypatch
):
    monkeypatch.setattr(cycles, "EDGES_PER_TASK", 2000)
    target_exprs = (f"id - id % 10 + (id + {step}) % 10" for step in (1, 3, 4))
    id_pairs = spark.range(4000).selectExpr(
        "id", f"explode(array({', '.join(target_exprs)}, id DIV 3)) n"
    )
    edges = id_pairs.selectExpr("sha2(string(id), 256)", "sha2(string(n), 256)")
    with measured(spark) as metrics:
        result = cycles.find_strongly_connected_components(edges).collect()
    assert len(result) == 4000 and {row.group_size for row in result} == {10}
    assert len({row.cycle_group for row in result}) == 400
    assert metrics.shuffled_bytes < 8 * 16_000 * 128


def test_sorted_graph_write_bounds_rows_per_task(spark, graph, small_tasks, tmp_path):
    with measured(spark) as metrics:
        assert Outputs(spark, tmp_path).graph().replace(graph) == NUM_TRIPLES
    assert (
        metrics.most_rows_in_a_task < NUM_TRIPLES / 10
        and metrics.shuffled_rows < 1.5 * NUM_TRIPLES
    )
    part_files = sorted(latest_version_dir(tmp_path / "graph").glob("part-*"))
    rows = [
        (r["p"], r["s"], r["o"])
        for path in part_files
        for r in pq.read_table(path).to_pylist()
    ]
    assert rows == sorted(row_multiset(graph.select("p", "s", "o")))


def test_canonicalize_iris_avoids_sort_on_skewed_graph(spark, graph, as_if_large):
    same_as_df = make_graph_df(
        spark, [(EX.hub, "http://www.w3.org/2002/07/owl#sameAs", EX.centre)]
    )
    canonical_df = traversal.canonicalize_iris(graph.union(same_as_df))
    assert "Sort" not in get_physical_plan(canonical_df)
    assert row_multiset(canonical_df) == row_multiset(graph.replace(EX.hub, EX.centre))


def test_suggest_missing_types_bounds_rows_per_task(spark, graph_dir, small_tasks):
    with measured(spark) as metrics:
        result = schema.suggest_missing_types(
            spark, graph_dir, classes=(EX.Thing,)
        ).collect()
    assert {row.predicted_class for row in result} == {EX.Thing}
    assert [row.s for row in result if row.role == "untyped"] == [EX.hub]
    assert metrics.most_rows_in_a_task < NUM_TRIPLES / 20


def test_diff_skips_refinement_of_unmatched_blank_node_block(spark, monkeypatch):
    monkeypatch.setattr(shapes, "MARKS_PER_TASK", 20)
    monkeypatch.setattr(
        shapes, "_large_digests", lambda *_: pytest.fail("Refined a lone block")
    )
    chain = [(f"_:n{n}", EX.next, f"_:n{n + 1}") for n in range(50)]
    old_df = make_graph_df(spark, [*chain, ("_:a", EX.next, "_:b")])
    diff_df = difference.diff_graphs(
        old_df, make_graph_df(spark, [("_:y", EX.next, "_:x")])
    )
    assert row_multiset(diff_df) == row_multiset(
        make_graph_df(spark, chain).selectExpr("'removed'", "*")
    )


@pytest.fixture
def long_file(spark, tmp_path) -> str:
    """Write a Parquet table with the lines of one long Turtle file and one short, invalid one."""
    lines = spark.range(0, NUM_NODES + 1, numPartitions=1).selectExpr(
        "if(id = 0, 'bad.ttl', 'long.ttl') AS file_name",
        "id AS line_no",
        "if(id = 0, '<a> .', '<a> <b> <' || md5(string(id)) || '> .') AS line",
    )
    lines.write.parquet(path := str(tmp_path / "turtle_lines.parquet"))
    return path


def test_shortest_routes_shuffle_only_edges_leading_to_target(
    spark, graph, as_if_large
):
    route = [(EX.a, EX.next, EX.b), (EX.b, EX.next, EX.c), (EX.c, EX.next, EX.d)]
    source_df, target_df = (spark.range(1).select(lit(node)) for node in (EX.a, EX.d))
    with measured(spark) as metrics:
        result = row_multiset(
            connections.find_shortest_routes(
                graph.union(make_graph_df(spark, route)), source_df, target_df
            )
        )
    assert result == row_multiset(
        (EX.a, n, *edge, 3) for n, edge in enumerate(route, 1)
    )
    assert metrics.shuffled_rows < 4 * NUM_TRIPLES


def test_bitmap_prefilter_handles_keys_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_HASHES", 200)
    keys = scratch.snapshot(spark.range(0, NUM_NODES, 20))
    filtered = row_multiset(keys.prefilter(spark.range(NUM_NODES), ["id"], ["id"]))
    assert (
        row_multiset(keys.frame) <= filtered
        and filtered.total() < NUM_NODES / 5
        and max(filtered.values()) == 1
    )


def test_find_reachable_shuffles_only_frontier_edges(spark, as_if_large):
    edges = (
        spark.range(NUM_NODES)
        .where("id % 4 < 3")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    with measured(spark) as metrics:
        result = row_multiset(paths.find_reachable(spark.range(0, 40, 4), edges))
    assert result == row_multiset(
        (n, n + hops, hops) for n in range(0, 40, 4) for hops in range(4)
    )
    assert metrics.shuffled_rows < NUM_NODES / 10


@pytest.fixture
def one_partition(configure, small_tasks):
    """Use one shuffle partition, so relying on the session default sends all triples to one task."""
    configure({"spark.sql.shuffle.partitions": "1"})


def test_count_triples_bounds_rows_per_task(spark, graph_dir, one_partition):
    with measured(spark) as metrics:
        result = row_multiset(profiling.count_triples(spark, graph_dir))
    assert result == {(None, NUM_TRIPLES): 1}
    assert metrics.most_rows_in_a_task < 0.9 * NUM_TRIPLES


def test_exploration_report_bounds_rows_per_task(spark, graph_dir, one_partition):
    with measured(spark) as metrics:
        result = schema.exploration_report(spark, graph_dir).collect()
    assert [row.value for row in result if row.section == "top_predicates"] == [
        str(NUM_NODES)
    ] * 3
    assert metrics.most_rows_in_a_task < 0.9 * NUM_TRIPLES


def test_top_predicates_bounds_rows_per_task(spark, graph_dir, one_partition):
    with measured(spark) as metrics:
        result = row_multiset(
            profiling.top_predicates(spark, graph_dir).select("triples")
        )
    assert result == {(NUM_NODES,): 3}
    assert metrics.most_rows_in_a_task < 0.9 * NUM_TRIPLES


def test_rarest_properties_bounds_rows_per_task(spark, graph_dir, one_partition):
    with measured(spark) as metrics:
        result = row_multiset(
            profiling.rarest_properties(spark, graph_dir).select("triples")
        )
    assert result == {(NUM_NODES,): 3}
    assert metrics.most_rows_in_a_task < 0.9 * NUM_TRIPLES


def test_schema_usage_gaps_bounds_rows_per_task(spark, graph_dir, one_partition):
    with measured(spark) as metrics:
        result = row_multiset(
            schema.schema_usage_gaps(spark, graph_dir).select("role", "uses")
        )
    assert result == {("property", NUM_NODES): 3, ("class", NUM_NODES): 1}
    assert metrics.most_rows_in_a_task < 0.9 * NUM_TRIPLES


def test_graph_stats_bounds_rows_per_task(spark, graph_dir, one_partition):
    with measured(spark) as metrics:
        result = row_multiset(profiling.graph_stats(spark, graph_dir))
    assert result == {(NUM_TRIPLES, NUM_NODES + 1, 3, NUM_NODES + 1): 1}
    assert metrics.most_rows_in_a_task < 0.9 * NUM_TRIPLES


def test_orphan_triples_are_deduplicated_across_partitions(spark, graph, small_tasks):
    orphans = structure.orphans(graph)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(s#.*o_lang#\d+, (\d+)\)", get_physical_plan(orphans)
    )
    assert int(num_partitions) > 16 and row_multiset(orphans) == {(EX.hub,): NUM_NODES}


def test_graph_comparison_bounds_rows_per_task(spark, graph, small_tasks):
    counts_df = graphs.occurrences(
        {"whole": graph, "part": graph.where(graph.p == EX.lists)}
    )
    with measured(spark) as metrics:
        result = row_multiset(counts_df.select("whole", "part"))
    assert result == {
        (1, 0): 2 * NUM_NODES - 200,
        (2, 0): 200,
        (1, 1): NUM_NODES - 100,
        (2, 2): 100,
    }
    assert metrics.most_rows_in_a_task < NUM_TRIPLES / 20


def test_load_turtle_splits_long_file_across_tasks(
    spark, long_file, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 64 * 1024)
    outputs = Outputs(spark, tmp_path / "out")
    with measured(spark) as metrics:
        assert loading.load_turtle(long_file, outputs, strict=False) == NUM_NODES
    assert metrics.most_rows_in_a_task < NUM_NODES / 6
    assert len(row_multiset(outputs.graph().read())) == NUM_NODES


def test_rendering_hub_neighbourhood_bounds_rows_per_task(spark, graph, as_if_large):
    with measured(spark) as metrics:
        (result,) = reports.render_neighbourhood_dot(graph, EX.hub).collect()
    neighbours = sorted(
        node for (node,) in row_multiset(graph.where(graph.s == EX.hub).select("o"))
    )
    assert (
        result.edges == 50 and re.findall(r'-> "(.*?)"', result.dot) == neighbours[:50]
    )
    assert metrics.most_rows_in_a_task < NUM_NODES / 4


def test_edge_used_by_multiple_path_steps_is_shuffled_once(spark, graph, as_if_large):
    path = path_expressions.then(*[path_expressions.zero_or_one(EX.partner)] * 4)
    node, partner = graph.where(graph.p == EX.partner).select("s", "o").first()
    with measured(spark) as metrics:
        result = row_multiset(
            path_expressions.evaluate_path(
                graph, spark.range(1).select(lit(node)), path
            )
        )
    assert result == row_multiset([(node, node), (node, partner)])
    assert metrics.shuffled_rows < 1.1 * NUM_NODES


def test_find_reachable_with_many_seeds_bounds_shuffles_per_pair(spark, as_if_large):
    num_seeds, depth = 50_000, 8
    chain = spark.range(depth - 1).selectExpr("id AS source", "id + 1 AS target")
    seeds = spark.range(-num_seeds, 0)
    with measured(spark) as metrics:
        reachable_df = paths.find_reachable(
            seeds, chain.union(seeds.selectExpr("id", "0L"))
        )
        counts_by_hops = row_multiset(reachable_df.groupBy("hops").count())
    assert counts_by_hops == row_multiset(
        (hops, num_seeds) for hops in range(depth + 1)
    )
    assert metrics.shuffled_rows < 2.5 * num_seeds * (depth + 1)


def test_find_reachable_returns_each_pair_once_in_cycle(spark, as_if_large):
    cycle_edges = spark.range(3).selectExpr("id AS source", "(id + 1) % 3 AS target")
    reachable_df = paths.find_reachable(spark.range(2), cycle_edges)
    assert row_multiset(reachable_df) == row_multiset(
        (n, (n + hops) % 3, hops) for n in range(2) for hops in range(3)
    )


@pytest.fixture
def very_many_tasks(monkeypatch, graph):
    """Make the graph need more partitions than Spark's shuffle writer can stream to without buffering."""
    monkeypatch.setattr(
        sizing, "BYTES_PER_TASK", sizing.estimate_size_bytes(graph) // 300
    )


def test_exploration_report_scans_do_not_buffer_input_splits(
    spark, graph_dir, very_many_tasks
):
    with measured(spark) as metrics:
        result = schema.exploration_report(spark, graph_dir).collect()
    assert [row.value for row in result if row.section == "top_predicates"] == [
        str(NUM_NODES)
    ] * 3
    assert metrics.most_rows_held_by_a_scan < 100


def test_partition_count_is_not_capped_for_small_input_splits(
    graph, very_many_tasks, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*, (\d+)\)",
        get_physical_plan(sizing.deduplicate_rows(graph)),
    )
    assert int(num_partitions) >= 300


def test_top_predicates_scans_do_not_buffer_input_splits(
    spark, graph_dir, very_many_tasks
):
    with measured(spark) as metrics:
        result = row_multiset(
            profiling.top_predicates(spark, graph_dir).select("triples")
        )
    assert result == {(NUM_NODES,): 3}
    assert metrics.most_rows_held_by_a_scan < 100


def test_rarest_properties_scans_do_not_buffer_input_splits(
    spark, graph_dir, very_many_tasks
):
    with measured(spark) as metrics:
        result = row_multiset(
            profiling.rarest_properties(spark, graph_dir).select("triples")
        )
    assert result == {(NUM_NODES,): 3}
    assert metrics.most_rows_held_by_a_scan < 100


def test_class_usage_count_bounds_rows_per_task(
    spark, graph_dir, very_many_tasks, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    with measured(spark) as metrics:
        result = row_multiset(
            schema.schema_usage_gaps(spark, graph_dir).select("role", "uses")
        )
    assert result == {("property", NUM_NODES): 3, ("class", NUM_NODES): 1}
    assert (
        metrics.most_rows_held_by_a_scan < 100
        and metrics.most_rows_in_a_task < NUM_NODES / 10
    )


def test_class_frequencies_bounds_rows_per_task(spark, graph, one_partition):
    with measured(spark) as metrics:
        result = row_multiset(
            statistics.class_frequencies(graph).select("class.text", "instances")
        )
    assert result == {(EX.Thing, NUM_NODES): 1}
    assert (
        metrics.most_rows_held_by_a_scan < 100
        and metrics.most_rows_in_a_task < NUM_NODES / 10
    )


def test_graph_size_bounds_rows_per_task_with_skewed_high_cardinality_objects(
    spark, graph, one_partition
):
    truncated_df = graph.withColumns(
        {"s": substring("s", 20, 2), "p": substring("s", 22, 2)}
    )
    triples = row_multiset(truncated_df)
    distinct_terms = [
        {row[position] for row in triples} for position in (0, 1, slice(2, None))
    ]
    with measured(spark) as metrics:
        result = row_multiset(statistics.compute_graph_size(truncated_df))
    assert result == {(len(triples), *map(len, distinct_terms)): 1}
    assert metrics.most_rows_in_a_task < NUM_NODES / 5
