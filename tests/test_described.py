"""Tests for declarative queries against hand-computed expected results."""

import json

import pytest

from tests import untidy_tables
from tests.support import (
    EX,
    row_multiset,
    make_graph_df,
    get_physical_plan,
    make_triple_row,
    typed_literal,
    read_output_lines,
)
from tripleloom import XSD, Literal
from tripleloom.operators import described
from tripleloom.operators.solutions import texts
from tripleloom.plans import remote

MAIN_TRIPLES = [
    (EX.ann, EX.age, typed_literal("31", "integer")),
    (EX.bob, EX.age, typed_literal("4.0E1", "double")),
    (EX.cyd, EX.age, Literal("old")),
    (EX.ann, EX.knows, EX.bob),
    (EX.bob, EX.knows, EX.cyd),
    (EX.bob, EX.knows, EX.ann),
    (EX.cyd, EX.knows, "_:b"),
    (EX.ann, EX.name, Literal("Ann", lang="en")),
]
REMOTE_TRIPLES = [(EX.bob, EX.city, "_:b"), ("_:b", EX.name, Literal("Oslo"))]
MATCH_AGE = {"match": ["?who", "ex:age", "?age"]}
MATCH_KNOWS = {"match": ["?who", "ex:knows", "?whom"]}
ORDER_BY_AGE_DESC = {"order": [{"descending": "?age"}]}
KNOWS_OLDER_STEPS = [
    MATCH_KNOWS,
    {"match": ["?whom", "ex:age", "?more"]},
    {"filter": {"greater": ["?more", "?age"]}},
]


def remote_match_step(*pattern) -> dict:
    return {"endpoint": "other", "where": [{"match": list(pattern)}]}


def select_query(variables: str, *steps) -> dict:
    return {"select": variables.split(), "where": list(steps)}


def aggregate_step(variable: str, *functions: str, by: str = "") -> dict:
    aggregations = {f"?{function}": {function: variable} for function in functions}
    return {"aggregate": {"by": by.split(), "as": aggregations}}


def values(variables: str, *rows) -> dict:
    return {"values": {"variables": variables.split(), "rows": list(rows)}}


CASES = {
    "a null among values matches anything": (
        [
            MATCH_KNOWS,
            values(
                "?who ?whom ?n", ["ex:bob", None, 1], [None, "ex:bob", 2], [7, None, 3]
            ),
        ],
        [(EX.bob, EX.cyd, "1"), (EX.bob, EX.ann, "1"), (EX.ann, EX.bob, "2")],
    ),
    "a failed computation leaves its variable unbound": (
        select_query(
            "?who ?half",
            MATCH_AGE,
            {
                "bind": {
                    "?next": {"add": ["?age", 1]},
                    "?half": {"divide": ["?next", 2]},
                }
            },
        ),
        [(EX.ann, 16.0), (EX.bob, 20.5), (EX.cyd, None)],
    ),
    "one text spoils a sum, and sorts below the numbers": (
        [MATCH_AGE, aggregate_step("?age", "count", "sum", "avg", "min", "max")],
        [(3, None, None, "old", "4.0E1")],
    ),
    "aggregates skip what is unbound": (
        [
            MATCH_KNOWS,
            {
                "optional": [
                    {"match": ["?whom", "ex:age", "?n"]},
                    {"filter": {"less": [0, "?n"]}},
                ]
            },
            aggregate_step("?n", "distinct_count", "sum", "avg", "min", by="?who"),
        ],
        [
            (EX.ann, 1, 40.0, 40.0, "4.0E1"),
            (EX.bob, 1, 31.0, 31.0, "31"),
            (EX.cyd, 0, 0.0, 0.0, None),
        ],
    ),
    "a limited subquery": (
        [
            {
                "group": select_query("?who", MATCH_AGE)
                | ORDER_BY_AGE_DESC
                | {"limit": 1}
            },
            MATCH_KNOWS,
        ],
        [(EX.bob, EX.cyd), (EX.bob, EX.ann)],
    ),
    "a limit counts distinct solutions": (
        select_query("?who", MATCH_KNOWS) | {"distinct": True, "offset": 1, "limit": 2},
        [(EX.bob,), (EX.cyd,)],
    ),
    "a limit of none": ({"where": [MATCH_KNOWS], "limit": 0}, []),
    "numbers compare by value": (
        select_query("?who", MATCH_AGE, {"filter": {"equal": ["?age", 40]}}),
        [(EX.bob,)],
    ),
    "an error stays one under not": (
        select_query("?who", MATCH_AGE, {"filter": {"not": {"less": ["?age", 35.5]}}}),
        [(EX.bob,)],
    ),
    "any outweighs an error": (
        select_query(
            "?who",
            MATCH_AGE,
            {"filter": {"any": [{"less": ["?age", 35]}, {"matches": ["?age", "^o"]}]}},
        ),
        [(EX.ann,), (EX.cyd,)],
    ),
    "an optional part's filter sees outer variables": (
        select_query("?who ?whom", MATCH_AGE, {"optional": KNOWS_OLDER_STEPS}),
        [(EX.ann, EX.bob), (EX.bob, None), (EX.cyd, None)],
    ),
    "exists": (
        select_query("?who", MATCH_AGE, {"exists": KNOWS_OLDER_STEPS}),
        [(EX.ann,)],
    ),
    "not exists": (
        select_query("?who", MATCH_AGE, {"not_exists": KNOWS_OLDER_STEPS}),
        [(EX.bob,), (EX.cyd,)],
    ),
    "minus needs a shared variable": (
        select_query(
            "?who",
            MATCH_AGE,
            {"minus": [{"match": ["?x", "ex:name", "?y"]}]},
            {"minus": [{"match": ["?who", "?p", {"text": "Ann", "lang": "EN"}]}]},
        ),
        [(EX.bob,), (EX.cyd,)],
    ),
    "counts over a union": (
        [
            {"union": [[MATCH_AGE], [MATCH_KNOWS]]},
            {"count": {"by": ["?who"], "as": "?n"}},
        ],
        [(EX.ann, 2), (EX.bob, 3), (EX.cyd, 2)],
    ),
    "a distinct count": (
        [MATCH_KNOWS, {"count": {"of": "?who", "distinct": True, "as": "?n"}}],
        [(3,)],
    ),
    "a path from bound nodes": (
        select_query(
            "?end",
            {"match": ["?who", "ex:name", "?name"]},
            {
                "path": [
                    "?who",
                    {"one_or_more": {"then": ["ex:knows", "ex:knows"]}},
                    "?end",
                ]
            },
        ),
        [(EX.ann,), (EX.cyd,)],
    ),
    "blank nodes join only within their graph": (
        select_query(
            "?whom ?place ?name",
            {"match": ["?who", "ex:knows", "?whom"]},
            {"not_exists": remote_match_step("?whom", "ex:name", "?any")},
            {
                "filter": {
                    "any": [{"is_blank": ["?whom"]}, {"equal": ["?whom", "ex:bob"]}]
                }
            },
            {
                "optional": [
                    {"group": remote_match_step("?whom", "ex:city", "?place")},
                    {"group": remote_match_step("?place", "ex:name", "?name")},
                ]
            },
        ),
        [(EX.bob, "_:b", "Oslo"), ("_:b", None, None)],
    ),
}


def run_query(spark, query):
    graphs = {
        None: make_graph_df(spark, MAIN_TRIPLES * 2),
        "other": make_graph_df(spark, REMOTE_TRIPLES),
    }
    return texts(described.answer(query, graphs.get, {"ex": str(EX)}))


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, name):
    query, expected = CASES[name]
    assert row_multiset(run_query(spark, query)) == row_multiset(expected)


@pytest.mark.parametrize("offset", [0, 1])
def test_results_respect_order_and_offset(spark, offset):
    result_df = run_query(
        spark, select_query("?who", MATCH_AGE) | ORDER_BY_AGE_DESC | {"offset": offset}
    )
    assert [row.who for row in result_df.collect()] == [EX.bob, EX.ann, EX.cyd][offset:]


def test_builtin_functions_return_expected_values(spark):
    name = {"text": "Ann Lee", "lang": "EN"}
    date = {"text": "1999-02-28", "datatype": "xsd:date"}
    timestamp = {"text": "2023-12-31T23:30:00-05:00", "datatype": "xsd:dateTime"}
    calls = [
        *[("negate", [2], -2.0), ("abs", [-2], 2.0), ("round", [-2.5], -2.0)],
        *[("ceil", [1.2], 2.0), ("floor", [-1.2], -2.0), ("integer", [-7.9], -7)],
        *[
            ("add", [1, name], None),
            ("subtract", [1, 3], -2.0),
            ("multiply", [1.5, 4], 6.0),
        ],
        *[("divide", [1, 0], None), ("double", [{"text": " 1e2"}], 100.0)],
        *[
            ("str", ["ex:a"], EX.a),
            ("lang", [name], "en"),
            ("datatype", [date], XSD.date),
        ],
        *[
            ("length", [name], 7),
            ("lower", [name], "ann lee"),
            ("upper", [name], "ANN LEE"),
        ],
        *[
            ("before", [name, {"text": " "}], "Ann"),
            ("after", [name, {"text": " "}], "Lee"),
        ],
        *[("year", [timestamp], 2023), ("month", [date], 2), ("day", [timestamp], 31)],
        *[
            ("concat", [name, {"text": "!"}], "Ann Lee!"),
            ("coalesce", ["?none", 5, 6], "5"),
        ],
    ]
    bindings = {
        f"?v{n}": {function: args} for n, (function, args, _) in enumerate(calls)
    }
    result_df = run_query(spark, [values("?none", [None]), {"bind": bindings}])
    assert list(result_df.first())[1:] == [expected for *_, expected in calls]


def test_plan_size_grows_linearly_with_chained_bindings(spark):
    def get_plan_size(depth: int) -> int:
        bindings = {f"?v{n + 1}": {"add": [f"?v{n}", f"?v{n}"]} for n in range(depth)}
        filter_step = {"filter": {"greater": [f"?v{depth}", 35 * 2**depth]}}
        result_df = run_query(
            spark,
            [{"match": ["?who", "ex:age", "?v0"]}, {"bind": bindings}, filter_step],
        )
        assert row_multiset(result_df.select("who")) == row_multiset([(EX.bob,)])
        return len(get_physical_plan(result_df))

    assert get_plan_size(6) < 3 * get_plan_size(3)


@pytest.mark.parametrize(
    "query, fault",
    [
        ("SELECT * WHERE { ?s ?p ?o }", "Expected 'where'"),
        ({"where": [MATCH_AGE], "top": 3}, "at most"),
        ({"where": [MATCH_AGE], "limit": -1}, "whole number"),
        ({"where": [MATCH_AGE], "order": [{"down": "?age"}]}, "Expected 'descending'"),
        (
            [MATCH_AGE, {"optional": {"where": KNOWS_OLDER_STEPS, "limit": 1}}],
            "outer variables",
        ),
        ([MATCH_AGE, {"bind": {"?x": {"add": ["?age"]}}}], "no function 'add' of 1"),
        ([MATCH_AGE, {"bind": {"?age": {"abs": ["?age"]}}}], "already in use"),
        ([MATCH_AGE, aggregate_step("?age", "median")], "Unknown aggregate"),
        ([values("?a ?b", [1])], "a cell for each"),
        ([], "at least one step"),
        ([{"match": ["?s", "?p"]}], "Not the parts of a match"),
        ([{"match": ["?s", "?p", None]}], "Not a term"),
        ([{"optional": [MATCH_AGE]}], "starts with"),
        ([MATCH_AGE, {"sort": "?age"}], "Unknown step"),
        (
            [MATCH_AGE, {"filter": {"less": ["?typo", 1]}}],
            r"No earlier step binds \?typo",
        ),
        ([MATCH_AGE, {"filter": {"matches": ["?age", "("]}}], "Malformed expression"),
        ([MATCH_AGE, {"match": ["?a", "?b", "?c"]}], "share no variable"),
    ],
)
def test_invalid_query_raises_descriptive_error(spark, query, fault):
    with pytest.raises(ValueError, match=fault):
        run_query(spark, query)


def test_query_batch_continues_after_invalid_query(spark, tmp_path):
    untidy_tables.write_table(
        tmp_path / "triples.parquet",
        "triples",
        [make_triple_row(*triple) for triple in MAIN_TRIPLES],
    )
    queries = {"../bad": [{"match": []}], "sociable": select_query("?who", MATCH_KNOWS)}
    query_file = tmp_path / "queries.json"
    query_file.write_text(json.dumps({"prefixes": {"ex": str(EX)}, "queries": queries}))
    result_df = remote.run_query_batch(
        spark, str(tmp_path), str(tmp_path / "out"), str(query_file)
    )
    success_rows = [("sociable", person, False) for person in (EX.ann, EX.bob, EX.cyd)]
    assert row_multiset(result_df) == row_multiset(
        [("../bad", None, True), *success_rows]
    )
    solutions_dir = tmp_path / "out/solutions"
    assert sorted(read_output_lines(solutions_dir / "query=sociable")) == [
        EX.ann,
        EX.bob,
        EX.bob,
        EX.cyd,
    ]
    assert read_output_lines(solutions_dir / "query=..%2Fbad")[0].startswith(
        "Query error: Not the parts"
    )
