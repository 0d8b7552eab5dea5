"""Tests for versioned outputs, stored graphs and the shared scratch directory."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, repeat

from tests.support import (
    EX,
    row_multiset,
    make_graph_df,
    latest_version_dir,
    make_triple_row,
    read_output_rows,
)
from tripleloom import TRIPLE_COLUMNS, Literal
from tripleloom.plans import loading
from tripleloom.storage import graphs, scratch
from tripleloom.storage.outputs import Outputs


def test_replace_is_atomic(spark, tmp_path):
    folder = Outputs(spark, tmp_path).folder("numbers")
    assert folder.read("id bigint").count() == 0
    folder.replace(spark.range(2).write)
    folder.append(spark.range(2, 3).write)
    with pytest.raises(Exception, match="on purpose"):
        folder.replace(spark.range(9).where("raise_error('Stopped on purpose')").write)
    assert row_multiset(folder.read("id bigint")) == row_multiset([(0,), (1,), (2,)])

    folder.replace(folder.read("id bigint").where("id = 1").write)
    assert row_multiset(folder.read("id bigint")) == row_multiset([(1,)])


def test_append_batch_is_idempotent_after_compaction(spark, tmp_path):
    folder = Outputs(spark, tmp_path).folder("numbers")
    assert folder.append_batch(spark.range(1).write, 7)
    folder.replace(folder.read("id bigint").write)
    assert not folder.append_batch(spark.range(1).write, 7)
    assert folder.read("id bigint").count() == 1


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers/notes.txt").write_text("keep me")
    Outputs(spark, tmp_path).folder("numbers").replace(spark.range(1).write)
    assert (tmp_path / "numbers/notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("broadcast_up_to", [0, scratch.MAX_BROADCAST_HASHES])
def test_merge_inserts_only_new_triples(spark, tmp_path, monkeypatch, broadcast_up_to):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_HASHES", broadcast_up_to)
    existing, lang_tagged, iri_valued = (
        (EX.s, EX.p, o) for o in (Literal(EX.o), Literal(EX.o, lang="en"), EX.o)
    )
    graph = Outputs(spark, tmp_path).graph()
    assert graph.replace(make_graph_df(spark, [existing, existing])) == 1
    batch_df = make_graph_df(spark, [existing, lang_tagged, iri_valued, iri_valued])
    assert [graph.merge(batch_df), graph.merge(batch_df)] == [2, 0]
    expected = [
        (*make_triple_row(*existing), False),
        (*make_triple_row(*lang_tagged), True),
        (*make_triple_row(*iri_valued), True),
    ]
    assert row_multiset(graph.read_with_origin()) == row_multiset(expected)

    assert graph.compact() == 3
    assert len(graph.folder.current_paths()) == 1


def test_merge_extends_external_table_without_copying_it(spark, tmp_path):
    existing = (EX.s, EX.p, EX.old)
    new = (EX.s, EX.p, EX.new)
    make_graph_df(spark, [existing, existing]).write.parquet(str(tmp_path / "table"))
    Outputs(spark, tmp_path).graph().adopt(str(tmp_path / "table"))

    graph = Outputs(spark, tmp_path).graph()
    assert graph.merge(make_graph_df(spark, [existing, new])) == 1
    assert row_multiset(graph.read_with_origin()) == row_multiset(
        [(*make_triple_row(*existing), False), (*make_triple_row(*new), True)]
    )
    assert len(read_output_rows(tmp_path / "graph")) == 1
    assert (
        graph.compact()
        == len(read_output_rows(tmp_path / "graph"))
        == graph.read().count()
        == 2
    )


def test_interrupted_merge_can_be_retried(spark, tmp_path):
    triples = [(EX.s, EX.p, EX[name]) for name in "abc"]
    graph = Outputs(spark, tmp_path).graph()
    graph.replace(make_graph_df(spark, triples[:1]))
    uncommitted_writer = make_graph_df(spark, triples[1:2]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "graph/v000002-added"))
    assert graph.merge(make_graph_df(spark, triples)) == 2
    assert row_multiset(graph.read()) == row_multiset(make_graph_df(spark, triples))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    scratch.checkpoint_to_scratch(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert Outputs(spark).location.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_only_snapshots_measured_below_threshold_are_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    snapshot = scratch.snapshot(
        spark.range(20).select(repeat(lit("é"), 500).alias("text"))
    )
    assert snapshot.size > 20_000 and not snapshot.is_small()
    assert snapshot.part(snapshot.frame.limit(5), 5).is_small()


def test_compaction_preserves_triple_origin(spark, untidy_dir, tmp_path):
    before = row_multiset(loading.merge_graphs(spark, untidy_dir, str(tmp_path)))
    Outputs(spark, tmp_path).graph().compact()
    assert any(row[-1] for row in before)
    assert (
        row_multiset(loading.merge_graphs(spark, untidy_dir, str(tmp_path))) == before
    )


def test_active_version_count_stays_bounded_across_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_ADDITIONS", 2)
    graph = Outputs(spark, tmp_path).graph()
    triples = [(EX.s, EX.p, EX[f"o{i}"]) for i in range(8)]
    for triple in triples:
        graph.merge(make_graph_df(spark, [triple]))
        version_names = [Path(path).name for path in graph.folder.current_paths()]
        assert len(version_names) <= 3 and version_names[0] == "v000001-full"
        assert (tmp_path / "graph/_CURRENT").read_text().split() == version_names
    expected = [(*make_triple_row(*triple), triple != triples[0]) for triple in triples]
    assert row_multiset(graph.read_with_origin()) == row_multiset(expected)


@pytest.mark.parametrize("predicates", [["p3"], ["p0", "p9"]])
def test_merge_skips_files_without_batch_predicates(
    spark, as_if_large, tmp_path, predicates
):
    triples_df = spark.range(20_000).selectExpr(
        "md5(string(id))", "'p' || id % 10", "'o'", "2Y", "''", "''"
    )
    graph = Outputs(spark, tmp_path).graph()
    assert graph.replace(triples_df.toDF(*TRIPLE_COLUMNS)) == 20_000
    skipped_rows = 0
    for path in latest_version_dir(tmp_path / "graph").glob("*.parquet"):
        table = pq.read_table(path)
        if set(predicates).isdisjoint(table["p"].to_pylist()):
            # Deliberately corrupt the file so that reading more than its footer fails.
            with path.open("r+b") as file:
                file.write(bytes(200))
            skipped_rows += len(table)
    existing_subject = hashlib.md5(predicates[0][1:].encode()).hexdigest()
    assert (
        graph.merge(
            make_graph_df(spark, [(existing_subject, p, "o") for p in predicates])
        )
        == len(predicates) - 1
    )
    assert skipped_rows > 12_000


def test_source_graph_versions_are_merged_once_until_target_is_replaced(
    spark, tmp_path, monkeypatch
):
    main_graph, feed_graph = map(
        Outputs(spark, tmp_path).graph, ["graph", "feed_graph"]
    )
    feed_graph.replace(make_graph_df(spark, [(EX.s, EX.p, EX.title)]))
    for _ in range(2):
        main_graph.replace(make_graph_df(spark, [(EX.s, EX.p, EX.o)]))
        assert main_graph.absorb(feed_graph) == 1
    monkeypatch.delattr(graphs.StoredGraph, "merge")
    assert main_graph.absorb(feed_graph) == 0
