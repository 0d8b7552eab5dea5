"""Streams give the batch result, whatever the batch boundaries, stops and replays."""

import random
from pathlib import Path

import pytest

from tests import untidy_tables
from tests.support import row_multiset, get_physical_plan, read_table_rows
from tripleloom.plans import loading, streams
from tripleloom.sources import tables
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.versions import VersionedFolder
from tripleloom.streaming import core, graphs, totals

JOBS = {
    streams.stream_feed_graph: ("feed_fetches", "feeds"),
    streams.stream_merge_graph: ("triple_arrivals", "arrivals"),
    streams.stream_graph_stats: ("triple_arrivals", "arrivals"),
    streams.stream_place_closure: ("triple_arrivals", None),
    streams.stream_same_as_groups: ("triples", None),
    streams.stream_predicate_counts: ("triple_arrivals", None),
    streams.stream_session_tokens: ("prompt_requests", None),
}


def fail_before_commit(monkeypatch):
    """Make streams fail once a batch is written, but before Spark has recorded it as done."""
    start = core.start

    def failing_start(stream, write_batch, *arguments):
        def write_then_fail(batch, batch_id):
            write_batch(batch, batch_id)
            raise RuntimeError("Stopped on purpose")

        return start(stream, write_then_fail, *arguments)

    monkeypatch.setattr(core, "start", failing_start)


def read_quarantined_rows(spark, out_dir, name):
    return row_multiset(
        spark.read.parquet(*Outputs(spark, out_dir).quarantine(name).current_paths())
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_resumes_without_loss_or_repeats(
    spark, untidy_dir, tmp_path, monkeypatch, job
):
    name, quarantine = JOBS[job]
    data = tmp_path / "data"
    resumed = tmp_path / "resumed"
    at_once = tmp_path / "at_once"
    rows = [tuple(row.values()) for row in read_table_rows(untidy_dir, name)]
    random.Random(name).shuffle(rows)

    def deliver(number: int) -> None:
        untidy_tables.write_table(
            data / f"{name}.parquet/{number}.parquet", name, rows[number::3]
        )

    deliver(0)
    start = "endpoint_triples.parquet" if name == "triples" else "triples.parquet"
    (data / start).write_bytes(Path(untidy_dir, start).read_bytes())
    job(spark, str(data), str(resumed))
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="Stopped on purpose"
    ):
        fail_before_commit(patch)
        job(spark, str(data), str(resumed))
    deliver(2)

    assert row_multiset(job(spark, str(data), str(resumed))) == row_multiset(
        job(spark, untidy_dir, str(at_once))
    )
    if quarantine:
        set_aside = read_quarantined_rows(spark, resumed, quarantine)
        assert set_aside and set_aside == read_quarantined_rows(
            spark, at_once, quarantine
        )


def test_streamed_titles_can_flow_into_the_main_graph(spark, untidy_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    outputs.graph().adopt(f"{untidy_dir}/triples.parquet")
    before = row_multiset(outputs.graph().read())
    fetches = tables.read_table_stream(
        spark, f"{untidy_dir}/feed_fetches.parquet", "feed_fetches"
    )
    graphs.start_feed_graph_stream(
        fetches, outputs, into_main_graph=True
    ).awaitTermination()
    assert (
        row_multiset(outputs.graph().read())
        == before | row_multiset(outputs.graph("feed_graph").read())
        != before
    )


def test_totals_stay_current_while_the_stream_runs_and_after_compaction(
    spark, tmp_path
):
    source = tmp_path / "arrivals"

    def deliver(number: int, obj: str) -> None:
        row = number, None, "a:s", "a:p", obj, 2, "", ""
        untidy_tables.write_table(
            source / f"{number}.parquet", "triple_arrivals", [row, row]
        )

    deliver(1, "a:one")
    deliver(2, "a:one")
    arrivals = tables.read_table_stream(
        spark, source, "triple_arrivals", max_bytes_per_batch=1
    )
    counts = totals.running_predicate_counts(arrivals)
    table = totals.TotalsTable(Outputs(spark, tmp_path), "counts", counts, "predicate")
    running = table.keep_current(every="100 milliseconds")
    running.processAllAvailable()
    assert row_multiset(table.read()) == row_multiset([("a:p", 2, 1)])
    running.stop()

    table.compact()
    assert len(VersionedFolder(spark, str(tmp_path / "counts")).current_paths()) == 1
    deliver(3, "a:two")
    table.keep_current().awaitTermination()
    assert row_multiset(table.read()) == row_multiset([("a:p", 3, 2)])


def test_a_stream_adds_nothing_that_a_batch_job_has_stored(spark, untidy_dir, tmp_path):
    titles = loading.ingest_feeds(spark, untidy_dir, str(tmp_path)).count()
    rejects = read_quarantined_rows(spark, tmp_path, "feeds")
    assert streams.stream_feed_graph(spark, untidy_dir, str(tmp_path)).count() == titles
    assert read_quarantined_rows(spark, tmp_path, "feeds") == rejects


def test_counting_predicates_runs_no_python(spark, untidy_dir):
    arrivals = tables.read_table(spark, untidy_dir, "triple_arrivals")
    assert "Arrow" not in get_physical_plan(totals.running_predicate_counts(arrivals))


@pytest.mark.parametrize(
    "job, name, quarantine",
    [
        (loading.merge_graphs, "triple_arrivals", "arrivals"),
        (loading.ingest_feeds, "feed_fetches", "feeds"),
    ],
)
def test_the_rejects_of_all_batches_stay_once_each(
    spark, untidy_dir, tmp_path, job, name, quarantine
):
    rows = [tuple(row.values()) for row in read_table_rows(untidy_dir, name)]
    untidy_tables.write_table(tmp_path / "triples.parquet", "triples", [])
    for batch in (rows[::2], rows[1::2], rows[::3], []):
        untidy_tables.write_table(tmp_path / f"{name}.parquet", name, batch)
        job(spark, str(tmp_path), str(tmp_path / "in turn"))
    job(spark, untidy_dir, str(tmp_path / "at once"))
    in_turn, at_once = (
        read_quarantined_rows(spark, tmp_path / own, quarantine)
        for own in ("in turn", "at once")
    )
    assert in_turn == at_once != {}
