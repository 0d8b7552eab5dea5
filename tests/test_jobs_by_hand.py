"""Test jobs on small synthetic graphs against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import row_multiset, make_triple_row, typed_literal
from tests.untidy_tables import write_table
from tripleloom import OWL, RDF, RDFS, XSD, Literal
from tripleloom.plans import (
    exploring,
    literals,
    loading,
    lookups,
    navigating,
    orders,
    people,
    schema,
)
from tripleloom.plans.inputs import KG


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a graph with every triple duplicated."""

    def run_job(job, triples, subjects=()):
        write_table(
            tmp_path / "triples.parquet",
            "triples",
            [make_triple_row(*triple) for triple in triples] * 2,
        )
        write_table(
            tmp_path / "asked_subjects.parquet",
            "asked_subjects",
            [(s,) for s in subjects],
        )
        return row_multiset(job(spark, str(tmp_path)))

    return run_job


def datetime_literal(text: str) -> Literal:
    return typed_literal(text, "dateTime")


def test_frequent_buyers(run):
    def make_order(name: str, buyer, order_date: Literal, *items) -> list[tuple]:
        properties = [
            (KG.orderedBy, buyer),
            (KG.orderDate, order_date),
            *((KG.contains, i) for i in items),
        ]
        return [(name, *prop) for prop in properties]

    june = datetime_literal("2024-06-15T12:00:00")
    graph = [
        *make_order("first", "ann", datetime_literal("2024-06-01T00:00:00Z"), *"abc"),
        *make_order(
            "zoned in", "ann", datetime_literal("2024-07-01T01:00:00+02:00"), *"cd"
        ),
        *make_order("five", "_:bo", june, *"abcde"),
        *make_order("three", "cy", june, *"abc", Literal("d")),
        *make_order("too late", "cy", datetime_literal("2024-07-01T00:00:00Z"), "e"),
        *make_order(
            "zoned out", "cy", datetime_literal("2024-06-01T01:00:00+02:00"), "f"
        ),
        *make_order("no such day", "cy", datetime_literal("2024-06-31T00:00:00Z"), "g"),
        *make_order("plain text", "cy", Literal(june.text), "h"),
        *make_order("literal buyer", Literal("cy"), june, *"wxyz"),
        *(
            ("ann", RDFS.label, name)
            for name in (Literal("Ann"), Literal("Ann", lang="en"))
        ),
        ("ann", RDFS.label, typed_literal("Ann", "token")),
    ]
    expected = [("ann", "Ann", "", 4), ("ann", "Ann", "en", 4), ("_:bo", None, None, 5)]
    assert run(orders.frequent_buyers, graph) == row_multiset(expected)


def test_oldest_customers(run):
    birth_dates = {
        "a": "1950-01-01",
        "B": "1950-01-01",
        "c": "1940-02-29",
        "d": "1990-01-01",
    }
    birth_dates |= {
        "e": "1991-01-01",
        "f": "1992-01-01",
        "leap": "1900-02-29",
        "staff": "1800-01-01",
    }
    graph = [
        (person, KG.birthDate, typed_literal(text, "date"))
        for person, text in birth_dates.items()
    ]
    graph += [
        ("f", KG.birthDate, typed_literal("1930-01-01", "date")),
        ("e", KG.birthDate, Literal("1900-01-01")),
    ]
    graph += [
        (person, RDF.type, Literal(KG.Customer) if person == "staff" else KG.Customer)
        for person in birth_dates
    ]
    oldest = [
        ("f", 1930, 1, 1),
        ("c", 1940, 2, 29),
        ("B", 1950, 1, 1),
        ("a", 1950, 1, 1),
        ("d", 1990, 1, 1),
    ]
    expected = [
        (position, person, date(*ymd))
        for position, (person, *ymd) in enumerate(oldest, 1)
    ]
    assert run(people.oldest_customers, graph) == row_multiset(expected)


def test_division_members(run):
    names = {
        "one": Literal("Sales"),
        "two": Literal("Sales", lang="de"),
        "lower": Literal("sales"),
    }
    graph = [(division, RDF.type, KG.Division) for division in names]
    graph += [(division, RDFS.label, name) for division, name in names.items()]
    graph += [
        ("one", RDFS.label, Literal("Sales", lang="en")),
        ("club", RDFS.label, Literal("Sales")),
    ]
    graph += [(employee, RDF.type, KG.Employee) for employee in ("ann", "bo", "cy")]
    graph += [
        ("ann", KG.memberOf, "one"),
        ("ann", KG.memberOf, "two"),
        ("bo", KG.memberOf, "one"),
    ]
    graph += [("cy", KG.memberOf, group) for group in ("lower", "club", Literal("one"))]
    graph += [
        ("guest", KG.memberOf, "one"),
        ("ann", RDFS.label, Literal("Ann", lang="fr")),
    ]
    expected = [
        ("ann", "one", "Ann", "fr"),
        ("ann", "two", "Ann", "fr"),
        ("bo", "one", None, None),
    ]
    assert run(people.division_members, graph) == row_multiset(expected)


def test_filter_orders(run):
    old = datetime_literal("2024-07-01T01:00:00+02:00")
    new = datetime_literal("2024-06-30T23:00:00-01:00")
    included_orders = {
        "large": (typed_literal("500.01", "decimal"), old),
        "undated": (typed_literal("6e2", "double"), None),
        "not a number": (typed_literal("NaN", "double"), old),
        "recent": (typed_literal("1", "integer"), new),
        "error or true": (Literal("900"), new),
    }
    excluded_orders = {
        "at the limit": (typed_literal("500", "integer"), old),
        "false or error": (
            typed_literal("1", "integer"),
            typed_literal("2024-08-01", "date"),
        ),
        "error or false": (Literal("900"), old),
    }
    graph = [
        (name, predicate, value)
        for name, values in (included_orders | excluded_orders).items()
        for predicate, value in zip((KG.total, KG.orderDate), values)
        if value
    ]
    graph += [("recent", KG.orderDate, old), ("no total", KG.orderDate, new)]
    expected = [
        (name, total.text, order_date and order_date.text)
        for name, (total, order_date) in included_orders.items()
    ]
    assert run(orders.filter_orders, graph) == row_multiset(expected)


def test_tables_to_graph(spark, tmp_path):
    tables = {
        "nation": [(1, ""), (1, ""), (2, None)],
        "customer": [(1, " Ann", 9, 2.675, None), (2, None, None, -0.004, "AUTO")],
        "orders": [
            (1, 7, 1e16, datetime(2024, 1, 2, 3, 4, 5, 999_999)),
            (2, None, -1.005, None),
        ],
        "lineitem": [(8, 3), (8, 3), (1, None)],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    class_names = "Nation", "Customer", "Order"
    expected = [
        (KG[f"{class_name.lower()}_{key}"], RDF.type, KG[class_name])
        for class_name in class_names
        for key in (1, 2)
    ]
    expected += [
        (KG.nation_1, RDFS.label, Literal("")),
        (KG.customer_1, RDFS.label, Literal(" Ann")),
        (KG.customer_1, KG.locatedIn, KG.nation_9),
        (KG.customer_1, KG.balance, typed_literal("2.68", "decimal")),
        (KG.customer_2, KG.balance, typed_literal("0.00", "decimal")),
        (KG.customer_2, KG.segment, Literal("AUTO")),
        (KG.order_1, KG.orderedBy, KG.customer_7),
        (KG.order_1, KG.orderDate, datetime_literal("2024-01-02T03:04:05")),
        (KG.order_2, KG.total, typed_literal("-1.01", "decimal")),
        (KG.order_8, KG.contains, KG.part_3),
    ]
    assert row_multiset(loading.tables_to_graph(spark, str(tmp_path))) == row_multiset(
        make_triple_row(*t) for t in expected
    )


def test_value_comparisons(run):
    # Flags per operand pair: eq, ne, lt, le, gt, ge, lt or ne, le and ne, IN, NOT IN ("-" = error).
    cases = {
        "numbers": (
            typed_literal("07", "integer"),
            typed_literal("7.0", "decimal"),
            "TFFTFTFFTF",
            "not less",
        ),
        "seven": (
            typed_literal("7", "integer"),
            typed_literal("1e1", "double"),
            "FTTTFFTTTF",
            "less",
        ),
        "strings": (Literal("10"), Literal("9"), "FTTTFFTT--", "less"),
        "instants": (
            datetime_literal("2024-01-01T00:30:00Z"),
            datetime_literal("2024-01-01T01:00:00+01:00"),
            "FTFFTTTF--",
            "not less",
        ),
        "booleans": (
            typed_literal("0", "boolean"),
            typed_literal("true", "boolean"),
            "FTTTFFTT--",
            "less",
        ),
        "nan": (
            typed_literal("NaN", "double"),
            typed_literal("1", "integer"),
            "FTFFFFTFFT",
            "not less",
        ),
        "node": ("x", Literal("y"), "FT----T-FT", "error"),
        "unlike": (
            Literal("a", lang="en"),
            typed_literal("1", "integer"),
            "----------",
            "error",
        ),
    }
    graph = [(name, KG.note, note) for name, case in cases.items() for note in case[:2]]
    result = run(literals.value_comparisons, graph)
    assert result.total() == 4 * len(cases)
    cases["same term"] = *cases["unlike"][:1] * 2, "TF-----FTF", "error"
    for name, (a, b, flags, outcome) in cases.items():
        subject = "unlike" if name == "same term" else name
        assert result[
            subject,
            make_triple_row("", "", a)[2],
            b.text,
            *map({"T": True, "F": False}.get, flags),
            outcome,
        ]


def test_datetime_fields(run):
    cases = {
        datetime_literal("2024-12-31T23:59:59.9999999-09:30"): (
            2024,
            12,
            31,
            23,
            59,
            Decimal("59.999999"),
            "-09:30",
            -570,
        ),
        datetime_literal("0001-01-02T03:04:05Z"): (1, 1, 2, 3, 4, 5, "Z", 0),
        datetime_literal("2024-02-29T00:00:00"): (2024, 2, 29, 0, 0, 0, "", None),
        datetime_literal("2023-02-29T00:00:00"): [None] * 8,
        datetime_literal("2024-01-01T00:00:00+14:01"): [None] * 8,
        typed_literal("2024-01-01", "date"): [None] * 8,
        Literal("2024-01-01T00:00:00"): [None] * 8,
    }
    expected = [
        ("s", *make_triple_row("", "", term)[2:], *fields)
        for term, fields in cases.items()
    ]
    assert run(
        literals.datetime_fields, [("s", KG.orderDate, term) for term in cases]
    ) == row_multiset(expected)


def test_neighbourhood_dot(run):
    graph = [
        ("a", "q", "b"),
        ("a", "q", Literal("b")),
        ("a", "p", Literal('"\\\n\r')),
        ("b", "p", "a"),
    ]
    graph += [("hub", "p", f"{i:02}") for i in range(60)]
    a_edges = ['"a" -> "\\"\\\\\\n\\r" [label="p"];', *['"a" -> "b" [label="q"];'] * 2]
    hub_edges = [f'"hub" -> "{i:02}" [label="p"];' for i in range(50)]
    edges_by_subject = {"a": a_edges, "hub": hub_edges, "A": []}
    expected = [
        (s, len(lines), "\n".join(["digraph G {", *lines, "}"]))
        for s, lines in edges_by_subject.items()
    ]
    assert run(
        exploring.neighbourhood_dot, graph, ["a", "a", "A", "hub", None]
    ) == row_multiset(expected)


def test_describe_subjects(run):
    blank_node_triples = [
        ("_:x", "p", "_:y"),
        ("_:y", "p", "_:x"),
        ("_:y", "p", "c"),
        ("_:y", "p", Literal("_:z")),
    ]
    direct_triples = {"a": ("a", "p", "_:x"), "b": ("b", "p", "_:y")}
    graph = [
        *blank_node_triples,
        *direct_triples.values(),
        ("c", "p", "a"),
        ("_:z", "p", "d"),
    ]
    expected = [
        (name, *make_triple_row(*t))
        for name, direct in direct_triples.items()
        for t in [direct, *blank_node_triples]
    ]
    assert run(
        exploring.describe_subjects, graph, ["a", "a", "b", "unknown", None]
    ) == row_multiset(expected)


def test_collection_members(run):
    rest_edges = [
        ("_:1", "_:2"),
        ("_:2", "_:3"),
        ("_:3", RDF.nil),
        ("_:4", "_:5"),
        ("_:5", "_:4"),
    ]
    rest_edges += [
        ("_:6", "_:empty"),
        ("_:6", "_:3"),
        ("_:empty", "_:3"),
        ("_:7", Literal("_:1")),
    ]
    first_by_node = {
        "_:1": "x",
        "_:2": "_:4",
        "_:3": "x",
        "_:4": Literal("y"),
        "_:5": "z",
        "_:6": "u",
        "_:7": "v",
    }
    heads = {
        "whole": "_:1",
        "ring": "_:4",
        "fork": "_:6",
        "broken": "_:7",
        "none": RDF.nil,
    }
    graph = [(node, RDF.rest, rest) for node, rest in rest_edges]
    graph += [(node, RDF.first, member) for node, member in first_by_node.items()]
    graph += [(product, KG.components, head) for product, head in heads.items()]
    members = {
        "whole": [("x", 2), ("_:4", 1), ("x", 2)],
        "ring": [("y", 3), ("z", 2)],
        "fork": [("u", 2), ("x", 2)],
        "broken": [("v", 2)],
    }
    expected = [
        (p, heads[p], n, *member)
        for p in members
        for n, member in enumerate(members[p], 1)
    ]
    assert run(navigating.collection_members, graph) == row_multiset(expected)


def test_inherited_class_counts(run):
    subclass_edges = [
        ("Low", "Left"),
        ("Low", "_:r"),
        ("Left", "Top"),
        ("_:r", "Top"),
        ("Top", "Twin"),
    ]
    subclass_edges += [("Twin", "Top"), ("Unused", "Top"), ("Top", Literal("Text"))]
    types = [
        ("a", "Low"),
        ("a", "Left"),
        ("b", "Left"),
        ("c", "Twin"),
        ("d", Literal("Low")),
    ]
    graph = [
        (subclass, RDFS.subClassOf, superclass)
        for subclass, superclass in subclass_edges
    ] + [(s, RDF.type, c) for s, c in types]
    expected = [
        ("Low", 1, 1),
        ("Left", 2, 2),
        ("_:r", 0, 1),
        ("Top", 0, 3),
        ("Twin", 1, 3),
    ]
    assert run(navigating.inherited_class_counts, graph) == row_multiset(expected)


def test_class_link_summary(run):
    graph = [
        ("a", RDF.type, "A"),
        ("a", RDF.type, "B"),
        ("b", RDF.type, "B"),
        ("c", RDF.type, Literal("C")),
    ]
    graph += [
        ("a", "p", "b"),
        ("b", "p", "a"),
        ("b", "p", "c"),
        ("c", "q", Literal("a")),
    ]
    expected = [
        ("A", "p", False, "B", 1),
        ("B", "p", False, "B", 2),
        ("B", "p", False, "A", 1),
        ("B", "p", False, None, 1),
        (None, "q", True, XSD.string, 1),
    ]
    assert run(schema.class_link_summary, graph) == row_multiset(expected)


def test_values_segment_offers(run):
    web, shop = Literal("web"), Literal("shop")
    customers = {
        "both cells": ([Literal("retail")], [web]),
        "two rows": ([Literal("trade")], [shop]),
        "any term": ([Literal("closed")], ["web", "_:b"]),
        "every pair": ([Literal("retail"), typed_literal("7", "integer")], [web, shop]),
        "case": ([Literal("Retail")], [web]),
        "other terms": (
            [Literal("trade", lang="en"), "trade"],
            [typed_literal("shop", "token")],
        ),
        "no channel": ([Literal("trade")], []),
    }
    graph = [
        (customer, KG.segment, segment)
        for customer, (segments, _) in customers.items()
        for segment in segments
    ]
    graph += [
        (customer, KG.channel, channel)
        for customer, (_, channels) in customers.items()
        for channel in channels
    ]
    assert run(people.values_segment_offers, graph) == row_multiset(
        [
            ("both cells", "retail", "web", "A"),
            ("two rows", "trade", "shop", "B"),
            ("two rows", "trade", "shop", "C"),
            ("any term", "closed", "web", "D"),
            ("any term", "closed", "_:b", "D"),
            ("every pair", "retail", "web", "A"),
            ("every pair", "retail", "shop", "C"),
            ("every pair", "7", "shop", "C"),
        ]
    )


NEAR_MISSES = [
    (KG.faxNumber, RDF.type, RDF.Property),
    ("ann", RDF.type, KG.Employee),
    ("ann", RDF.type, Literal(KG.Customer)),
    ("bo", RDF.type, KG.Customer),
    ("order", RDF.type, KG.Order),
    ("order", KG.orderedBy, Literal("anyone")),
    ("no order", RDF.type, Literal(KG.Order)),
    (KG.catalog, KG.note, Literal(KG.catalog)),
]
WITNESS_TRIPLES = {
    "any_triple": ("s", "p", "o"),
    "uses_fax": ("ann", KG.faxNumber, Literal("1")),
    "employee_is_customer": ("ann", RDF.type, KG.Customer),
    "order_without_buyer": ("_:other", RDF.type, KG.Order),
    "catalog_is_linked": ("ann", KG.note, KG.catalog),
}


@pytest.mark.parametrize("proven", [None, *WITNESS_TRIPLES])
def test_ask_patterns(run, proven):
    graph, matched_patterns = (
        ([*NEAR_MISSES, WITNESS_TRIPLES[proven]], {proven, "any_triple"})
        if proven
        else ([], ())
    )
    assert run(lookups.ask_patterns, graph) == row_multiset(
        (name, name in matched_patterns) for name in WITNESS_TRIPLES
    )


def test_fixed_length_paths(run):
    graph = [
        *(("o1", KG.orderedBy, buyer) for buyer in ("ann", "_:bo", Literal("cy"))),
        ("o2", KG.orderedBy, "ann"),
        *((buyer, KG.locatedIn, "town") for buyer in ("ann", "_:bo", "cy")),
        *((order, KG.shipTo, "town") for order in ("o1", "o2")),
        ("o2", KG.shipTo, Literal("port")),
        *(("di", predicate, "ed") for predicate in (KG.knows, KG.reportsTo)),
        ("ed", KG.memberOf, "di"),
        *(
            ("o1", predicate, "left out")
            for predicate in (RDF.type, KG.lists, KG.contains)
        ),
    ]
    single_edges = [("o1", "ann"), ("o1", "_:bo"), ("o2", "ann"), ("ed", "di")]
    single_edges += [(source, "town") for source in ("ann", "_:bo", "cy", "o1", "o2")]
    assert run(navigating.fixed_length_paths, graph) == row_multiset(
        [
            ("sequence", "o1", "town", 2),
            ("sequence", "o2", "town", 1),
            ("inverse", "ann", "town", 2),
            ("inverse", "_:bo", "town", 1),
            ("alternative", "di", "di", 2),
            ("negated", "di", "ed", 2),
            *(("negated", *edge, 1) for edge in single_edges),
        ]
    )


def test_term_inspection(run):
    # Flags per term: IRI, blank node, literal, numeric, the integer 7; then whether it is English.
    notes = {
        "http://example.org/7": ("10000", None),
        "_:b": ("01000", None),
        typed_literal("7", "integer"): ("00111", False),
        typed_literal("07", "integer"): ("00110", False),
        typed_literal("7", "decimal"): ("00110", False),
        typed_literal("NaN", "double"): ("00110", False),
        typed_literal("7.0", "integer"): ("00100", False),
        Literal("7"): ("00100", False),
        Literal("_:b", lang="en"): ("00100", True),
        Literal("a", lang="en-gb"): ("00100", True),
        Literal("a", lang="eng"): ("00100", False),
    }
    graph = [("ann", KG.note, note) for note in notes] + [
        ("cy", RDF.type, Literal(KG.Customer))
    ]
    graph += [(customer, RDF.type, KG.Customer) for customer in ("ann", "bo")]
    expected = [("bo", None, None, None, None, False, *[None] * 8)]
    for note, (flags, is_english) in notes.items():
        _, _, *term = make_triple_row("ann", KG.note, note)
        literal_metadata = term[2:] if isinstance(note, Literal) else (None, None)
        expected.append(
            (
                "ann",
                *term,
                True,
                *(f == "1" for f in flags),
                *literal_metadata,
                is_english,
            )
        )
    assert run(literals.term_inspection, graph) == row_multiset(expected)


def test_numeric_operations(run):
    # Each case: balance, limit, (sum, difference, product, quotient), unary results for the balance.
    cases = [
        ("7 integer", "2 integer", (9, 5, 14, 3.5), (-7, 7, 7, 7, 7)),
        ("-2.5 decimal", "0 integer", (-2.5, -2.5, 0, None), (2.5, 2.5, -2, -3, -2)),
        ("+2.5 decimal", "-5e-1 float", (2, 3, -1.25, -5), (-2.5, 2.5, 3, 2, 3)),
        ("-0.6 decimal", "2 string", [None] * 4, (0.6, 0.6, 0, -1, -1)),
        ("1.5 integer", "2 integer", [None] * 4, [None] * 5),
        ("1e308 double", "1e308 double", (None, 0, None, 1), (-1e308, *[1e308] * 4)),
        ("3 integer", "INF double", (None, None, None, 0), (-3, 3, 3, 3, 3)),
        ("NaN double", "1 integer", [None] * 4, [None] * 5),
        ("-INF float", "1 integer", [None] * 4, [None] * 5),
    ]
    graph = [("no limit", KG.balance, typed_literal("1", "integer"))]
    expected = []
    for subject, (*operands, binary_results, unary_results) in zip(
        "abcdefghi", cases, strict=True
    ):
        balance, limit = (typed_literal(*operand.split()) for operand in operands)
        graph += [(subject, KG.balance, balance), (subject, KG.creditLimit, limit)]
        results = (
            None if value is None else float(value)
            for value in (*binary_results, *unary_results)
        )
        expected.append((subject, balance.text, limit.text, *results))
    graph.append(("a", KG.creditLimit, typed_literal("02", "integer")))
    expected.append(("a", "7", "02", *expected[0][3:]))
    assert run(literals.numeric_operations, graph) == row_multiset(expected)


def test_schema_usage_gaps(run):
    property_types = (
        RDF.Property,
        OWL.ObjectProperty,
        OWL.DatatypeProperty,
        OWL.AnnotationProperty,
    )
    graph = [
        ("Cat", RDF.type, OWL.Class),
        ("Cat", RDF.type, RDFS.Class),
        ("_:Animal", RDF.type, RDFS.Class),
        ("Cat", RDFS.subClassOf, "_:Animal"),
        *((f"p{i}", RDF.type, rdf_type) for i, rdf_type in enumerate(property_types)),
        *(
            ("tom", RDF.type, rdf_type)
            for rdf_type in ("Cat", "Pet", Literal("Cat"), Literal(OWL.Class))
        ),
        *(
            ("tom", predicate, Literal(text))
            for predicate in ("p0", "Cat")
            for text in "ab"
        ),
    ]
    assert run(schema.schema_usage_gaps, graph) == row_multiset(
        [
            ("class", "Cat", True, 1),
            ("class", "_:Animal", True, 0),
            ("class", RDFS.Class, False, 2),
            *(
                ("class", name, False, 1)
                for name in ("Pet", OWL.Class, *property_types)
            ),
            ("property", "p0", True, 2),
            *(("property", name, True, 0) for name in ("p1", "p2", "p3")),
            ("property", "Cat", False, 2),
            ("property", RDFS.subClassOf, False, 1),
            ("property", RDF.type, False, 11),
        ]
    )
