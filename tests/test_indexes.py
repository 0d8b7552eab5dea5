"""Tests that indexed queries match a full scan while reading only a fraction of the data."""

import random
import re
import sys
from collections import defaultdict
from hashlib import md5
from itertools import product

import pytest
import regex as regex_package
from pyspark.sql.functions import col

from tests.support import (
    EX,
    row_multiset,
    make_graph_df,
    get_physical_plan,
    count_scanned_rows,
    make_triple_row,
    read_output_lines,
)
from tripleloom import RDF, Literal
from tripleloom.frames import create_local_df
from tripleloom.functions.regex import extract_required_literals
from tripleloom.indexes import blocks, stars, trigrams
from tripleloom.indexes.prepared import PreparedGraph
from tripleloom.operators import search
from tripleloom.operators.solutions import texts
from tripleloom.plans import prepared
from tripleloom.storage import files
from tripleloom.storage.outputs import Outputs

NUM_ROWS = 120_000
EDGE_CASE_TEXTS = [
    "",
    "Straße",
    "STRAẞE",
    "ΟΔΟΣ",
    "οδοσα",
    "İstanbul",
    "Kelvin",
    "東京",
    "a🦉",
    "x\ny\0z",
]
EDGE_CASE_REGEXES = [
    *[
        "straße",
        "οδος",
        "İst",
        "kelvin",
        "東京",
        "🦉",
        r"x\ny",
        "stra(ß|ss)e$",
        "^$",
        "",
        "_:blank",
    ],
    *[
        "(?!straße)kelvin",
        "nowhere|ΟΔΟΣ",
        r"\x53traße",
        "(?x) s t r a ß e",
        "(?:kel){0}vin",
    ],
]


def make_values_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "value string")


def hashed_word(number: int) -> str:
    return md5(str(number).encode()).hexdigest()


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory):
    """Yield an indexed graph: a third of the triples share a subject, a third share an object, a third hold literals."""
    rows = spark.range(NUM_ROWS // 3).selectExpr(
        f"stack(3, '{EX.catalog}', '{EX.lists}', '{EX.n}' || id, 2Y, '{EX.n}' || id, '{RDF.type}',"
        f" '{EX.Thing}', 2Y, '{EX.n}' || id, '{EX.text}', md5(string(id)), 3Y) AS (s, p, o, kind)"
    )
    edge_cases = [
        (EX.odd, EX.text, Literal(text)) for text in [*EDGE_CASE_TEXTS, EX.n7]
    ]
    edge_cases += [(EX.odd, EX.near, "_:blank")]
    stored_graph = Outputs(spark, tmp_path_factory.mktemp("prepared")).graph()
    stored_graph.replace(
        make_graph_df(spark, edge_cases).union(rows.selectExpr("*", "''", "''"))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "FOLDER_BITS", 8)
        assert PreparedGraph(stored_graph).prepare() == NUM_ROWS + len(edge_cases)
        yield PreparedGraph(stored_graph)


@pytest.mark.parametrize(
    "expression, literals",
    [
        ("quél.o|city_[0-9]*7$", [["quél", "o"], ["city_", "7"]]),
        (r"ab(c|d)e\.f+g", [["abce.f", "g"], ["abde.f", "g"]]),
        ("colou?r{1,2}s{0,2}", [["colo", "r"]]),
        (r"(?<=one|two)three(?P<name>four)\d", [["threefour"]]),
        ("word|", [["word"], []]),
        (r"\x41bcd", [[]]),
    ],
)
def test_extract_required_literals(expression, literals):
    assert extract_required_literals(expression) == literals


def test_random_regex_matches_contain_required_trigrams():
    rng, num_checked = random.Random(1), 0
    tokens = [
        *"ab|()().?*+^$",
        "abb",
        "BAB",
        "[ab]",
        "{2}",
        "{0,2}",
        "(?=",
        "(?!",
        "(?:",
        r"\w",
    ]
    samples = ["".join(rng.choices("abAB", k=rng.randrange(9))) for _ in range(60)]
    sample_grams = [trigrams.grams_of([text]) for text in samples]
    for _ in range(6000):
        expression = "".join(rng.choices(tokens, k=rng.randint(1, 8)))
        try:
            compiled = regex_package.compile(expression, re.IGNORECASE)
        except regex_package.error:
            continue
        alternatives = list(
            map(trigrams.grams_of, extract_required_literals(expression))
        )
        for match_grams in (
            grams for text, grams in zip(samples, sample_grams) if compiled.search(text)
        ):
            assert any(required <= match_grams for required in alternatives), expression
            num_checked += all(alternatives)
    assert num_checked > 500


def test_case_folding_normalizes_all_case_variants():
    for character in map(chr, range(sys.maxunicode + 1)):
        for variant in {character.lower(), character.upper(), character.casefold()} - {
            character
        }:
            assert trigrams.folded(f"a{variant}") == "A" + trigrams.folded(character)


def test_indexed_search_matches_full_scan(spark, graph):
    expressions = [
        *EDGE_CASE_REGEXES,
        hashed_word(5)[3:9].upper(),
        "n1234[0-9]$",
        "example",
    ]
    result = graph.search(
        make_values_df(spark, [*expressions, *expressions[:2], None, "(open"])
    )
    assert row_multiset(result.matches) == row_multiset(
        search.find_matching_triples(graph.stored.read(), expressions)
    )
    assert row_multiset(result.refused) == row_multiset([("(open", "Unclosed group")])


def test_selective_search_scans_small_fraction_of_rows(graph):
    matches_df = graph.search(
        f"{hashed_word(5)[4:14]}|{hashed_word(6)[:8].upper()}.+"
    ).matches
    assert {row.s for row in matches_df.collect()} == {EX.n5, EX.n6}
    assert 0 < count_scanned_rows(matches_df) < NUM_ROWS / 20


@pytest.mark.parametrize("direction, count", [("outgoing", 2), ("incoming", 1)])
def test_lookups_skip_most_row_groups(spark, graph, direction, count):
    single_df = getattr(graph, direction)(EX.n7)
    assert (
        len(single_df.collect()) == count
        and 0 < count_scanned_rows(single_df) < NUM_ROWS / 25
    )
    batch_df = getattr(graph, direction)(
        make_values_df(spark, [EX[f"n{n}"] for n in range(12)])
    )
    assert (
        len(batch_df.collect()) == 12 * count
        and count_scanned_rows(batch_df) < NUM_ROWS / 4
    )


@pytest.mark.parametrize("most_listed", [10_000, 9, 1])
def test_lookups_match_full_scan_regardless_of_key_count(
    spark, graph, monkeypatch, most_listed
):
    monkeypatch.setattr(blocks, "MAX_LISTED", most_listed)
    nodes = [
        *(EX[f"n{n}"] for n in range(40)),
        EX.catalog,
        EX.Thing,
        "_:blank",
        "",
        EX.N1,
    ]
    keys_df = make_values_df(spark, [*nodes, *nodes[:5], None])
    triples_df = graph.stored.read()
    assert row_multiset(graph.outgoing(keys_df)) == row_multiset(
        triples_df.where(col("s").isin(nodes))
    )
    edges_df = triples_df.where("o_kind < 3")
    assert row_multiset(graph.incoming(keys_df)) == row_multiset(
        edges_df.where(col("o").isin(nodes))
    )


def test_merge_indexes_only_new_triples(spark, tmp_path):
    graph = PreparedGraph(Outputs(spark, tmp_path).graph())
    assert graph.prepare() == graph.search("any").matches.count() == 0
    triples = [(EX[name], EX.knows, EX.zoe) for name in ("ann", "bob", "cyd", "dan")]
    assert graph.merge(make_graph_df(spark, triples[:2])) == 2
    initial_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("graph/indexes/**/part-*")
    }
    assert graph.merge(make_graph_df(spark, triples[1:3])) == 1

    graph.stored.merge(make_graph_df(spark, triples[3:]))
    for num_unindexed in (1, 0):
        assert row_multiset(graph.incoming(EX.zoe)) == row_multiset(
            make_triple_row(*triple) for triple in triples
        )
        assert graph.search("ZOE$").matches.count() == 4
        assert graph.prepare() == num_unindexed
    assert initial_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )


def test_jobs_report_invalid_input(spark, untidy_dir, tmp_path):
    prepared.prepared_graph_lookups(spark, untidy_dir, str(tmp_path))
    assert len(read_output_lines(tmp_path / "refused_searches")) == 1
    quarantine_paths = Outputs(spark, tmp_path).quarantine("arrivals").current_paths()
    assert spark.read.parquet(*quarantine_paths).count() == 6
    with pytest.raises(ValueError, match="Malformed"):
        prepared.indexed_text_search(spark, str(tmp_path), expression="(open")


def brute_force_star_join(triples) -> list[tuple]:
    objects_by_key = defaultdict(list)
    for s, p, o in set(triples):
        objects_by_key[s, p].append(o)
    subjects = [
        s
        for (s, p), objects in objects_by_key.items()
        if p == RDF.type and EX.Thing in objects
    ]
    candidates = (
        (
            s,
            objects_by_key[s, EX.a],
            objects_by_key[s, EX.b],
            objects_by_key[s, EX.c] or [None],
        )
        for s in subjects
    )
    return [
        (s, *combination)
        for s, *object_lists in candidates
        for combination in product(*object_lists)
    ]


def test_bucketed_star_join_avoids_shuffle_and_handles_hubs_and_merges_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stars, "HUB_TRIPLES", 30)
    rng = random.Random(3)
    objects = [EX.Thing, EX.x, "_:y"]

    def make_random_triples(count: int, num_subjects: int) -> list[tuple]:
        choices = (
            [EX[f"s{n}"] for n in range(num_subjects)],
            [RDF.type, EX.a, EX.b, EX.c],
            objects,
        )
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    hub_triples = [(EX.hub, RDF.type, EX.Thing), (EX.hub, EX.b, EX.x)]
    triples = (
        make_random_triples(400, 60)
        + hub_triples
        + [(EX.hub, EX.a, EX[f"o{n}"]) for n in range(200)]
    )
    buckets = stars.SubjectBuckets(Outputs(spark, tmp_path / "it's a store").graph())
    buckets.stored.replace(make_graph_df(spark, triples))

    def run_star_join():
        patterns = [(RDF.type, EX.Thing), (EX.a, "?a"), (EX.b, "?b")]
        return texts(buckets.star("?thing", patterns, optional=[(EX.c, "?c")]))

    assert row_multiset(run_star_join()) == row_multiset(brute_force_star_join(triples))
    buckets.prepare()
    (buckets_dir,) = tmp_path.rglob("buckets-*")
    table_name = stars._table_name(files.qualify_path(spark, buckets_dir))
    assert spark.table(table_name).where(col("s") == EX.hub).count() == 0
    # Simulate a new session, which starts without the table in its catalog.
    spark.sql(f"DROP TABLE {table_name}")
    assert row_multiset(run_star_join()) == row_multiset(brute_force_star_join(triples))
    bucketed_plan = get_physical_plan(run_star_join()).rpartition("\n   +- Project")[2]
    assert (
        bucketed_plan.count("Bucketed: true") == 4 and "Exchange" not in bucketed_plan
    )

    new_triples = make_random_triples(60, 90) + [
        (EX.hub, EX.c, EX.x),
        *((EX.new, p, EX.Thing) for _, p, _ in hub_triples),
    ]
    buckets.stored.merge(make_graph_df(spark, new_triples))
    assert row_multiset(run_star_join()) == row_multiset(
        brute_force_star_join(triples + new_triples)
    )


def test_star_join_rejects_shared_non_subject_variable(spark, tmp_path):
    buckets = stars.SubjectBuckets(Outputs(spark, tmp_path).graph())
    with pytest.raises(ValueError, match="share no variable"):
        buckets.star("?s", [(EX.a, "?x")], optional=[(EX.b, "?x")])
