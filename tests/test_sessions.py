"""End-to-end session tests on loaded files and remote graphs, against a pure Python reference."""

import json
import re
from collections import Counter

import pytest

from tests import slow_turtle, untidy_tables
from tests.support import (
    row_multiset,
    latest_version_dir,
    read_table_rows,
    read_output_lines,
)
from tripleloom import OWL, RDF, RDFS, TRIPLE_COLUMNS
from tripleloom.plans import (
    exploring,
    loading,
    navigating,
    profiling,
    remote,
    schema,
    sessions,
)
from tripleloom.plans.inputs import KG, MUSIC_ENDPOINT
from tripleloom.sources.feeds import TITLE_PREDICATE

HEADLINER = "http://music.example/artist/headliner"
DECLARATIONS = {RDFS.Class: "rdfs:Class", RDF.Property: "rdf:Property"} | {
    OWL[name]: f"owl:{name}"
    for name in ("Class", "ObjectProperty", "DatatypeProperty", "AnnotationProperty")
}


def rename_blank_nodes(row: tuple, rename) -> tuple:
    s, p, o, kind, *rest = row
    return (
        rename(s) if s.startswith("_:") else s,
        p,
        rename(o) if kind == 1 else o,
        kind,
        *rest,
    )


def parse_line_files(data_dir: str) -> tuple[set[tuple], set[str]]:
    """Return the valid files' triples (blank nodes as _:file/label) and the invalid file names."""
    text_by_file = {}
    graph = set()
    invalid_files = set()
    for row in sorted(
        read_table_rows(data_dir, "turtle_lines"), key=lambda row: row["line_no"]
    ):
        text_by_file[row["file_name"]] = (
            text_by_file.get(row["file_name"], "") + row["line"] + "\n"
        )
    for name, text in text_by_file.items():
        triples = slow_turtle.read(text, str(KG))
        invalid_files |= {name} if triples is None else set()
        graph |= {
            rename_blank_nodes(row, lambda node: f"_:{name}/{node[2:]}")
            for row in triples or ()
        }
    return graph, invalid_files


def load_remote_graphs(data_dir: str) -> dict[str, set[tuple]]:
    graphs = {}
    for row in read_table_rows(data_dir, "endpoint_triples"):
        graphs.setdefault(row["endpoint"], set()).add(
            tuple(row[name] for name in TRIPLE_COLUMNS)
        )
    return graphs


def test_separate_jobs_share_one_loaded_graph(spark, tmp_path):
    (tmp_path / "my.ttl").write_text(
        f"<a> a <C> ; <p> [ <q> 1 ] ; <{OWL.sameAs}> <b> ."
    )
    feed_xml = (
        "<rss><channel><item><link>x:/a</link><title>A</title></item></channel></rss>"
    )
    untidy_tables.write_table(
        tmp_path / "feed_fetches.parquet", "feed_fetches", [(1, "u", None, feed_xml)]
    )
    store_dir = str(tmp_path / "store")
    loading.load_turtle_graph(
        spark, str(tmp_path), store_dir, source="my.ttl", base="x:/"
    )
    assert row_multiset(profiling.count_triples(spark, store_dir)) == row_multiset(
        [(None, 4)]
    )
    for _ in range(2):
        assert row_multiset(
            loading.ingest_feeds(spark, str(tmp_path), store_dir)
        ) == row_multiset([("x:/a", "A", True)])
    assert row_multiset(profiling.count_triples(spark, store_dir)) == row_multiset(
        [(None, 5)]
    )
    assert profiling.approx_graph_stats(spark, store_dir).first().triple_count == 5
    assert navigating.same_as_groups(spark, store_dir).count() == 2
    assert row_multiset(remote.adhoc_graph_query(spark, store_dir)) == row_multiset(
        [(None, "ok", "x:/a\tx:/C\t")]
    )
    assert (
        exploring.subject_relationships(spark, store_dir, subject="x:/a").count() == 4
    )
    assert exploring.describe_subjects(spark, store_dir, subject="x:/a").count() == 5
    assert (
        exploring.neighbourhood_dot(spark, store_dir, subject="x:/a").first().edges == 4
    )


def expected_exploration(graph: set[tuple], subject: str) -> set[tuple]:
    def attach_labels(section: str, items: set[tuple]) -> set[tuple]:
        labels = [(s, o) for s, p, o, *_ in graph if p == RDFS.label]
        return {
            (section, item, label)
            for item, kind in items
            for label in [o for s, o in labels if s == item and kind != 3] or [None]
        }

    type_triples = [row for row in graph if row[1] == RDF.type]
    predicate_counts = sorted(
        Counter(row[1] for row in graph).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    search_hits = {
        (s, 2)
        for s, _, o, kind, *_ in graph
        if kind != 1 and re.search("(?i)quél[^\n\r]o", o)
    }
    return (
        {
            ("schema", t[0], DECLARATIONS[t[2]])
            for t in type_triples
            if t[3] == 2 and t[2] in DECLARATIONS
        }
        | attach_labels("classes", {row[2:4] for row in type_triples})
        | attach_labels("used_properties", {(row[1], 2) for row in graph})
        | attach_labels("search", search_hits)
        | {
            ("top_predicates", predicate, str(count))
            for predicate, count in predicate_counts[:100]
        }
        | {("relationships", p, o) for s, p, o, *_ in graph if s == subject}
    )


def test_explore_remote_graph(spark, data_dir, sample_dir):
    subject = HEADLINER if data_dir == sample_dir else KG.n1
    graphs = load_remote_graphs(data_dir).items()
    expected = [
        (endpoint, *row)
        for endpoint, graph in graphs
        for row in expected_exploration(graph, subject)
    ]
    assert row_multiset(
        sessions.explore_remote_graph(spark, data_dir, subject=subject)
    ) == row_multiset(expected)


def test_single_endpoint_session_output_matches_standalone_jobs(
    spark, sample_dir, as_if_large, tmp_path
):
    session_dir = tmp_path / "together"
    standalone_dir = tmp_path / "single"
    sessions.explore_remote_graph(spark, sample_dir, str(session_dir), MUSIC_ENDPOINT)
    jobs = {
        "schema": (schema.schema_listing, {}),
        "report": (schema.exploration_report, {}),
        "search": (exploring.full_text_search, {"expression": "quél.o"}),
        "drawing": (exploring.neighbourhood_dot, {"subject": HEADLINER}),
    }
    for name, (job, options) in jobs.items():
        job(spark, sample_dir, str(standalone_dir), endpoint=MUSIC_ENDPOINT, **options)
        expected = read_output_lines(standalone_dir / name)
        assert read_output_lines(session_dir / name) == (
            sorted(expected) if name == "search" else expected
        )
        assert len(
            list(latest_version_dir(session_dir / name).glob("document=*"))
        ) == bool(expected)
    relationships = map(json.loads, read_output_lines(session_dir / "relationships"))
    assert {(row["endpoint"], row["s"]) for row in relationships} == {
        (MUSIC_ENDPOINT, HEADLINER)
    }
    with pytest.raises(ValueError, match="no copy of the graph at a:unknown"):
        sessions.explore_remote_graph(spark, sample_dir, endpoint="a:unknown")
