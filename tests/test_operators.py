"""Test patterns, aggregates, ordering, search and reports on graphs with known results."""

import random

import pytest
from pyspark.sql.functions import desc

from tests.support import EX, row_multiset, make_graph_df, typed_literal
from tripleloom import OWL, RDF, TRIPLE_COLUMNS, Literal
from tripleloom.frames import create_local_df
from tripleloom.functions import values
from tripleloom.operators import (
    aggregates,
    discovery,
    ordering,
    search,
    statistics,
    structure,
    traversal,
    type_suggestions,
)
from tripleloom.operators.patterns import match
from tripleloom.operators.solutions import (
    bind,
    create_values_table,
    project,
    texts,
    union,
)

PEOPLE_TURTLE = """
@prefix :     <http://example.org/> .
@prefix rdfs: <http://www.w3.org/2000/01/rdf-schema#> .
@prefix owl:  <http://www.w3.org/2002/07/owl#> .

:Person a owl:Class ; rdfs:label "Person"@en, "Personne"@fr .
:Team   a rdfs:Class .
:knows  a owl:ObjectProperty ; rdfs:label "knows" .
:age    a owl:DatatypeProperty .

:a a :Person ; rdfs:label "Émile" ; :age 30 ; :knows :b ; :likes :b .
:b a :Person ; :age 9 ; :knows :a, :c .
:c :knows :c ; :note "30", "http://example.org/d" .
:d a :Person ; :knows :a ; :address [ :note "rue émile" ] .
:a :knows :b .
"""


def test_orphan_with_high_out_degree(spark):
    hub_df = spark.range(25_001).selectExpr(
        "'hub'", "'p'", "string(id)", "2Y", "''", "''"
    )
    assert row_multiset(structure.orphans(hub_df.toDF(*TRIPLE_COLUMNS), None)) == {
        ("hub",): 25_001
    }


def test_repeated_variables_and_unsatisfiable_patterns(spark):
    graph = make_graph_df(
        spark, [(EX.p, EX.p, EX.p), (EX.p, EX.p, Literal(EX.p)), (EX.s, EX.p, EX.s)]
    )
    assert row_multiset(match(graph, "?x", "?x", "?x")) == row_multiset([(EX.p,)])
    assert row_multiset(match(graph, "?x", None, "?x")) == row_multiset(
        [(EX.p,), (EX.s,)]
    )
    assert match(graph, Literal(EX.s), "?p", "?o").count() == 0
    with pytest.raises(ValueError, match="lower-case"):
        match(graph, "?X", "?x", None)


def test_aggregates_skip_unbound_values_but_not_errors(spark):
    integer_one = typed_literal("1", "integer")
    decimal_one = typed_literal("1.0", "decimal")
    groups = {
        EX.a: [integer_one, integer_one, decimal_one, None],
        EX.b: [None],
        EX.c: [integer_one, Literal("")],
    }
    df = create_values_table(
        spark, ["k", "v"], [(k, v) for k, terms in groups.items() for v in terms]
    )
    assert row_multiset(texts(aggregates.group_stats(df, ["k"], "v"))) == row_multiset(
        [
            (EX.a, 3, 2, 3.0, 1.0, 2.0, 1.0, "1", "1.0"),
            (EX.b, 0, 0, 0.0, 0.0, 0.0, 0.0, None, None),
            (EX.c, 2, 2, None, None, None, None, "", "1"),
        ]
    )
    assert row_multiset(
        texts(aggregates.group_concat(df, ["k"], "v", "|"))
    ) == row_multiset(
        [(EX.a, "1|1|1.0", "1|1.0", "1"), (EX.b, "", "", None), (EX.c, "|1", "|1", "")]
    )
    assert (
        aggregates.group_stats(create_values_table(spark, ["v"], []), [], "v").first()[
            "sum"
        ]
        == 0
    )


def test_group_concat_is_sorted_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "'hot' AS k", "if(id < 900, NULL, string(id % 7)) AS v"
    )
    result = aggregates.group_concat(df, ["k"], "v").first()
    assert result.joined == " ".join(sorted(str(i % 7) for i in range(900, 3000)))
    assert result.distinct_joined == "0 1 2 3 4 5 6"


def test_row_numbers_and_deep_pagination_across_partitions(spark, as_if_large):
    df = spark.range(120_000).selectExpr("(id * 7919) % 120000 AS x")
    assert ordering.with_row_numbers(df, ["x"]).where("position != x + 1").count() == 0
    last_page_df = ordering.page(df, [desc("x")], 119_998, 5)
    assert row_multiset(last_page_df) == row_multiset([(119_999, 1), (120_000, 0)])


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(spark, k):
    df = spark.range(6000).selectExpr("id < 5990 AS hot", "id")
    expected = [(True, n, n + 1) for n in range(k)]
    expected += [(False, 5990 + n, n + 1) for n in range(min(k, 10))]
    assert row_multiset(
        ordering.top_k_per_group(df, ["hot"], ["id"], k)
    ) == row_multiset(expected)


def test_held_out_types_do_not_influence_suggestions(spark):
    rng = random.Random(3)
    class_predicates = {
        EX.Cat: [EX.purrs, EX.eats, EX.naps],
        EX.Dog: [EX.barks, EX.eats, EX.digs],
    }
    types = {EX[f"pet{i}"]: rng.choice(sorted(class_predicates)) for i in range(120)}
    triples = [
        (s, p, Literal(""))
        for s, c in types.items()
        for p in rng.sample(class_predicates[c], 2)
    ]
    triples += [
        (EX.stray, EX.barks, Literal("")),
        (EX.stray, EX.unheard_of, Literal("")),
    ]

    def get_suggestions(known_types: dict):
        graph = make_graph_df(
            spark, triples + [(s, RDF.type, c) for s, c in known_types.items()]
        )
        return type_suggestions.suggest_types(graph, [*class_predicates, EX.Fish]).drop(
            "actual_class"
        )

    suggestions = row_multiset(get_suggestions(types))
    held_out = {row[0]: row[2] for row in suggestions if row[1] == "held_out"}
    assert held_out and held_out.items() <= types.items()
    assert [row[2] for row in suggestions if row[0] == EX.stray] == [EX.Dog]
    assert (
        row_multiset(get_suggestions(types | dict.fromkeys(held_out, EX.Fish)))
        == suggestions
    )
    assert {row[2:] for row in row_multiset(get_suggestions(held_out))} == {
        (None, None)
    }


def test_regex_search_handles_repeated_groups_in_large_text(spark):
    documents = {
        EX.hit: "abc\n🦉" * 200_000 + "abc" * 200_000 + "xzzzz",
        EX.miss: "abc" * 400_000,
    }
    graph = make_graph_df(
        spark, [(subject, EX.p, Literal(text)) for subject, text in documents.items()]
    )
    regexes = [r"^(.|\n)*zzzz", "(ab|c)*x", "^abc", "^(?=a)(ab|c)*$", "(?s)^.*?z"]
    searches_df = create_local_df(
        spark, list(enumerate(regexes)), "term_id bigint, search_term string"
    )
    matches_df = search.run_searches(graph, searches_df).matches.drop("matches")
    expected = [
        (0, EX.hit),
        (1, EX.hit),
        (2, EX.hit),
        (2, EX.miss),
        (3, EX.miss),
        (4, EX.hit),
    ]
    assert row_multiset(matches_df) == row_multiset(expected)
    assert row_multiset(search.search(graph, regexes[0]).select("s")) == row_multiset(
        [(EX.hit,)]
    )


def test_listings_are_not_truncated_by_default(spark):
    nodes = [EX[f"n{i}"] for i in range(130)]
    property_types = OWL.ObjectProperty, OWL.DatatypeProperty
    triples = [
        (node, RDF.type, rdf_type)
        for node in nodes
        for rdf_type in (*property_types, node + "Class")
    ]
    triples += [(EX.hub, node, node + "Class") for node in nodes]
    graph = make_graph_df(
        spark, triples + [(node + "Class", node, EX.hub) for node in nodes]
    )
    expected_counts = {
        discovery.schema_elements: 260,
        discovery.classes_in_use: 132,
        discovery.object_properties: 130,
        discovery.data_properties: 130,
        discovery.used_properties: 131,
        discovery.typed_entities: 390,
        structure.orphans: 390,
        structure.reciprocal_links: 260,
        lambda graph: search.search(graph, "hub"): 130,
        lambda graph: traversal.get_outgoing_triples(graph, EX.hub): 130,
    }
    assert [query(graph).count() for query in expected_counts] == list(
        expected_counts.values()
    )


def test_position_is_bigint_for_any_limit(spark):
    df = spark.range(3).selectExpr("id", "0 AS key")
    for k in (2, 10**6, None):
        ranked_dfs = ordering.top_k(df, ["id"], k), ordering.top_k_per_group(
            df, ["key"], ["id"], k
        )
        assert {dict(ranked_df.dtypes)["position"] for ranked_df in ranked_dfs} == {
            "bigint"
        }
