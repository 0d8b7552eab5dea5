"""Test solution joins against nested-loop reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import EX, row_multiset, make_graph_df, get_physical_plan
from tripleloom import Literal
from tripleloom.frames import create_local_df
from tripleloom.operators import joins
from tripleloom.operators.patterns import links, match
from tripleloom.operators.ranges import range_join
from tripleloom.operators.solutions import texts

# Each case: (join keys always bound on both sides, join keys that may be unbound).
JOIN_KEY_CASES = [(["k"], []), (["k"], ["u"]), ([], ["u"]), ([], ["u", "v"])]


def make_solutions(
    spark, value_col: str, required_keys: list[str], nullable_keys: list[str]
):
    rng = random.Random(value_col)
    rows = [
        {value_col: rng.randrange(6)}
        | {name: rng.choice("abcdefghij") for name in required_keys}
        | {name: rng.choice([None, *"abcdef"]) for name in nullable_keys}
        for _ in range(40 if value_col == "x" else 9)
    ]
    rows += rows[:3]
    columns = [
        f"{value_col} int",
        *(f"{name} string NOT NULL" for name in required_keys),
    ]
    columns += [f"{name} string" for name in nullable_keys]
    return rows, create_local_df(
        spark, [tuple(row.values()) for row in rows], ", ".join(columns)
    )


def find_matching_rows(
    row: dict, candidates: list[dict], condition=lambda merged: True
) -> list[dict]:
    bindings = {name: value for name, value in row.items() if value is not None}
    merged = (
        row | candidate | bindings
        for candidate in candidates
        if all(candidate.get(name) in (None, value) for name, value in bindings.items())
    )
    return list(filter(condition, merged))


def assert_join_result(df, expected):
    assert row_multiset(df) == row_multiset(
        [row.get(name) for name in df.columns] for row in expected
    )
    assert "NestedLoop" not in get_physical_plan(
        df
    ) and "Cartesian" not in get_physical_plan(df)


def x_below_y(row: dict) -> bool:
    return row["x"] < row["y"]


@pytest.fixture(params=JOIN_KEY_CASES, ids=str)
def sides(request, spark):
    return *make_solutions(spark, "x", *request.param), *make_solutions(
        spark, "y", *request.param
    )


def test_join(sides):
    left_rows, left_df, right_rows, right_df = sides
    expected = [
        merged for row in left_rows for merged in find_matching_rows(row, right_rows)
    ]
    assert_join_result(joins.join(left_df, right_df), expected)


@pytest.mark.parametrize(
    "hot_from, task_size", [("256MB", "64MB"), ("1b", "64MB"), ("1b", "50b")]
)
def test_optional(sides, configure, hot_from, task_size):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": hot_from,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size,
        }
    )
    left_rows, left_df, right_rows, right_df = sides
    assert_join_result(
        joins.optional(left_df, right_df),
        [
            merged
            for row in left_rows
            for merged in find_matching_rows(row, right_rows) or [row]
        ],
    )
    assert_join_result(
        joins.optional(left_df, right_df, expr("x < y")),
        [
            merged
            for row in left_rows
            for merged in find_matching_rows(row, right_rows, x_below_y) or [row]
        ],
    )


def test_exists_and_not_exists_are_complementary(sides):
    left_rows, left_df, right_rows, right_df = sides
    for operator, expect_match in ((joins.exists, True), (joins.not_exists, False)):
        assert_join_result(
            operator(left_df, right_df),
            [
                row
                for row in left_rows
                if bool(find_matching_rows(row, right_rows)) == expect_match
            ],
        )
        assert_join_result(
            operator(left_df, right_df, expr("x < y")),
            [
                row
                for row in left_rows
                if bool(find_matching_rows(row, right_rows, x_below_y)) == expect_match
            ],
        )


def test_minus_requires_variable_bound_on_both_sides(sides):
    left_rows, left_df, right_rows, right_df = sides

    def find_overlapping_rows(row):
        return [
            other
            for other in right_rows
            if any(None not in (row[name], other.get(name)) for name in row)
        ]

    expected = [
        row
        for row in left_rows
        if not find_matching_rows(row, find_overlapping_rows(row))
    ]
    assert 0 < len(expected) < len(left_rows)
    assert_join_result(joins.minus(left_df, right_df), expected)


def test_joins_without_shared_variables(spark):
    left_df = spark.range(3).toDF("x")
    right_df = spark.range(2).toDF("y")
    assert joins.minus(left_df, right_df).count() == 3
    assert joins.exists(left_df, right_df).count() == 3
    assert joins.not_exists(left_df, right_df).count() == 0
    assert joins.not_exists(left_df, right_df.where("y > 5")).count() == 3
    with_max_df = joins.with_scalars(left_df, right_df.agg(F.max("y").alias("top")))
    assert row_multiset(with_max_df) == row_multiset([(0, 1), (1, 1), (2, 1)])
    with pytest.raises(ValueError, match="share no variable"):
        joins.join(left_df, right_df)


def test_literal_does_not_join_iri_with_same_text(spark):
    graph = make_graph_df(
        spark,
        [(EX.a, EX.p, EX.b), (EX.c, EX.p, Literal(EX.b)), (EX.b, EX.q, Literal("1"))],
    )
    left_df = match(graph, "?s", EX.p, "?m")
    right_df = match(graph, "?m", EX.q, "?v")
    for joined_df in (joins.join(left_df, right_df), joins.join(right_df, left_df)):
        assert row_multiset(texts(joined_df, "s", "m", "v")) == row_multiset(
            [(EX.a, EX.b, "1")]
        )
    assert row_multiset(texts(joins.optional(left_df, right_df))) == row_multiset(
        [(EX.a, EX.b, "1"), (EX.c, EX.b, None)]
    )
    assert row_multiset(texts(joins.minus(left_df, right_df), "s")) == row_multiset(
        [(EX.c,)]
    )


def test_blank_nodes_do_not_join_across_graphs(spark):
    local_graph = make_graph_df(spark, [("_:r", EX.p, "_:b"), ("_:r", EX.p, EX.b)])
    remote_graph = make_graph_df(spark, [("_:b", EX.q, EX.wrong), (EX.b, EX.q, "_:r")])
    joined_df = joins.federated_join(
        match(local_graph, "?s", EX.p, "?m"), links(remote_graph, "?m", EX.q, "?o")
    )
    assert row_multiset(joined_df) == row_multiset([("_:r", EX.b, "_:r")])


def test_star_join_rejects_shared_non_subject_variables(spark):
    pattern_df = match(make_graph_df(spark, []), "?s", EX.p, "?o")
    with pytest.raises(ValueError, match="no variable but"):
        joins.star_join("s", pattern_df, pattern_df)


@pytest.mark.parametrize("ends", ["[)", "[]", "(]", "()"])
def test_range_join_with_varying_range_widths(spark, as_if_large, ends):
    rng = random.Random(7)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        1.0,
        math.nextafter(1, 2),
        1.7e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    numbers = edge_cases + [
        rng.uniform(-1, 1) * 10 ** rng.randint(-15, 15) for _ in range(120)
    ]
    intervals = [(low, high) for low in edge_cases for high in edge_cases]
    intervals += [(x, x + abs(x) * 10 ** rng.randint(-14, 3)) for x in numbers]
    points_df = create_local_df(
        spark, list(enumerate([*numbers, None])), "point int, x double"
    )
    range_rows = [(range_id, *interval) for range_id, interval in enumerate(intervals)]
    ranges_df = create_local_df(spark, range_rows, "span int, a double, b double")

    joined_df = range_join(points_df, col("x"), ranges_df, col("a"), col("b"), ends)
    expected = [
        {"point": point_id, "span": range_id}
        for point_id, x in enumerate(numbers)
        for range_id, (low, high) in enumerate(intervals)
        if (low <= x if "[" in ends else low < x)
        and (x <= high if "]" in ends else x < high)
    ]
    assert_join_result(joined_df.select("point", "span"), expected)
