"""Test the files that jobs read and write in addition to their returned results."""

import gzip
import json

import pytest
from pyspark.sql import functions as F
from tests.support import (
    row_multiset,
    read_table_rows,
    read_output_files,
    read_output_lines,
    read_output_rows,
)
from tests.untidy_tables import DUMP_LINES, write_table
from tripleloom import TRIPLE_COLUMNS
from tripleloom.operators.patterns import match
from tripleloom.plans import exploring, loading, profiling, remote, schema, tokens
from tripleloom.plans.inputs import KG, MUSIC_ENDPOINT, REMOTE
from tripleloom.sources.feeds import TITLE_PREDICATE


def read_output_json(folder) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(folder)]


def test_dump_files_read_in_splits_match_table_input(
    spark, untidy_dir, configure, tmp_path
):
    folder = tmp_path / "dump_lines"
    folder.mkdir()
    (folder / "all é.nt").write_bytes("\r\n".join(DUMP_LINES).encode())
    (folder / "good.nt").write_bytes("\n".join(DUMP_LINES[:8]).encode() + b"\n")
    expected_report = row_multiset(
        loading.validate_ntriples_dump(spark, untidy_dir).where("file_name != ''")
    )
    expected_graph = row_multiset(loading.load_ntriples_dump(spark, untidy_dir))

    configure({"spark.sql.files.maxPartitionBytes": "100"})
    assert (
        row_multiset(loading.validate_ntriples_dump(spark, str(tmp_path)))
        == expected_report
    )
    assert (
        row_multiset(
            loading.load_ntriples_dump(spark, str(tmp_path), str(tmp_path / "out"))
        )
        == expected_graph
    )
    quarantined_rows = read_output_rows(tmp_path / "out/quarantine/ntriples")
    assert row_multiset(row.values() for row in quarantined_rows) == row_multiset(
        ("all é.nt", x) for x in DUMP_LINES[10:]
    )
    with pytest.raises(Exception, match="Malformed N-Triples line in all é.nt"):
        loading.load_ntriples_dump(spark, str(tmp_path), strict=True)
    with pytest.raises(FileNotFoundError):
        loading.load_ntriples_dump(spark, str(tmp_path / "absent"))


def test_merge_is_idempotent(spark, untidy_dir, tmp_path):
    first, second = (
        row_multiset(loading.merge_graphs(spark, untidy_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    reasons = {
        row["reason"] for row in read_output_rows(tmp_path / "quarantine/arrivals")
    }
    assert reasons == {f"Missing {name}" for name in TRIPLE_COLUMNS}


def test_schema_lines_are_written_in_order(spark, sample_dir, as_if_large, tmp_path):
    rows = (
        schema.schema_listing(spark, sample_dir, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert len(read_output_files(tmp_path / "schema")) > 1
    assert read_output_lines(tmp_path / "schema") == [row.line for row in rows]


def test_exploration_report_is_written_as_markdown(
    spark, untidy_dir, as_if_large, tmp_path
):
    rows = (
        schema.exploration_report(spark, untidy_dir, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    expected = ["# Overview of the graph"]
    for heading, header in {
        "Classes": "| class | label |",
        "Used Properties": "| property | label |",
        "Top Predicates": "| predicate | triples |",
    }.items():
        expected += ["", f"## {heading}", "", header, "| --- | --- |"]
        expected += [
            row.line for row in rows if row.section == heading.lower().replace(" ", "_")
        ]
    assert read_output_lines(tmp_path / "report") == expected


def test_json_omits_unbound_fields_but_keeps_empty_strings(spark, untidy_dir, tmp_path):
    schema.classes_in_use(spark, untidy_dir, str(tmp_path))
    classes = read_output_json(tmp_path / "classes")
    assert {tuple(row) for row in classes} == {
        ("class",),
        ("class", "label", "label_lang"),
    }


def test_statistics_are_written_as_json(spark, sample_dir, tmp_path):
    stats = profiling.graph_stats(spark, sample_dir, str(tmp_path)).first()
    assert read_output_json(tmp_path / "size") == [stats.asDict()]
    classes = read_output_json(tmp_path / "class_frequencies")
    frequencies_df = profiling.class_frequencies(spark, sample_dir)
    assert row_multiset(row.values() for row in classes) == row_multiset(frequencies_df)

    profiling.endpoint_capped_stats(
        spark, sample_dir, str(tmp_path), cap=3, class_cap=2
    )
    summaries = {
        row["endpoint"]: row
        for row in read_output_json(tmp_path / "endpoint_statistics")
    }
    endpoint_triples = read_table_rows(sample_dir, "endpoint_triples")
    assert summaries.keys() == {row["endpoint"] for row in endpoint_triples}
    assert summaries[MUSIC_ENDPOINT]["unique_objects"] == 3
    assert [set(c) for c in summaries[MUSIC_ENDPOINT]["class_freq"]] == [
        {"class", "instances"}
    ] * 2


def test_search_jobs_write_matches_and_rejected_searches(spark, untidy_dir, tmp_path):
    matches_df = exploring.full_text_search(
        spark, untidy_dir, str(tmp_path), expression=""
    )
    lines = read_output_lines(tmp_path / "search")
    assert len(lines) == matches_df.count() and {
        line.count("\t") for line in lines
    } == {2}
    exploring.batch_text_search(spark, untidy_dir, str(tmp_path))
    rejected = read_output_json(tmp_path / "refused_searches")
    reasons = {row["term_id"]: row["reason"] for row in rejected}
    assert reasons == {9: "Unclosed group", 10: "No expression"}


def test_requests_are_accepted_or_rejected_by_token_limit(spark, untidy_dir, tmp_path):
    token_counts_df = tokens.request_token_budget(
        spark, untidy_dir, str(tmp_path), max_tokens=2
    )
    accepted = read_output_rows(tmp_path / "accepted_requests")
    rejected = read_output_rows(tmp_path / "rejected_requests")
    assert len(accepted) + len(rejected) == token_counts_df.count()
    assert max(row["input_tokens"] for row in accepted) == 2
    assert all(row["input_tokens"] > row["max_tokens"] == 2 for row in rejected)


def test_adhoc_query_returns_result_or_error_per_graph(spark, untidy_dir, tmp_path):
    def run_query(query, endpoints):
        return remote.adhoc_graph_query(
            spark, untidy_dir, str(tmp_path), query, endpoints
        )

    def get_min_predicate(graph):
        return match(graph, None, "?p", None).agg(F.min("p"))

    assert row_multiset(
        run_query(get_min_predicate, [None, "a:unknown", MUSIC_ENDPOINT])
    ) == row_multiset(
        [
            (None, "ok", KG.address),
            (
                "a:unknown",
                "error",
                "Query error: There is no copy of the graph at a:unknown",
            ),
            (MUSIC_ENDPOINT, "ok", REMOTE.author),
        ]
    )
    assert read_output_lines(tmp_path / "solutions/3") == [REMOTE.author]
    for failing_query in (
        lambda g: g.select("nothing"),
        lambda g: g.selectExpr("raise_error(p) AS x"),
    ):
        (report,) = run_query(failing_query, [None]).collect()
        assert report.status == "error" and read_output_lines(
            tmp_path / "solutions/1"
        ) == [report.line]


def test_loaded_graph_can_be_queried_from_output_dir(spark, tmp_path):
    (tmp_path / "my graph.ttl").write_text("<a> <knows> <b>, <c> . <b> <knows> <a> .")
    out_dir = str(tmp_path / "out")
    loading.load_turtle_graph(
        spark, str(tmp_path), out_dir, source="my graph.ttl", base="x:/"
    )
    reciprocal_df = exploring.reciprocal_links(spark, out_dir).select("s", "o")
    assert row_multiset(reciprocal_df) == row_multiset(
        [("x:/a", "x:/b"), ("x:/b", "x:/a")]
    )
    with pytest.raises(FileNotFoundError):
        exploring.reciprocal_links(spark, str(tmp_path))


def test_storage_failure_is_not_reported_as_query_error(spark, untidy_dir, tmp_path):
    (tmp_path / "solutions").write_text("A file where a folder is needed.")
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        remote.adhoc_graph_query(spark, untidy_dir, str(tmp_path))
