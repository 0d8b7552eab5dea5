"""Evaluate declarative queries specified as plain data, such as JSON, instead of Python code.

A *query* is ``{"where": steps, "select": variables, "distinct": bool, "endpoint": url}``, of which
only ``where`` is required. It may also have an ``order`` such as ``[{"descending": "?n"}, "?name"]``,
an ``offset`` and a ``limit``; a distinct query can only be ordered by selected variables. Steps run
in order, and each one maps to a single operator call:

=====================================================  =========================================
``{"match": [subject, predicate, object]}``            join a triple pattern
``{"path": [start, path, "?end"]}``                    follow a path from a node or bound variable
``{"group": query}``                                   join a subquery, optionally on another graph
``{"union": [query, ...]}``                            join the union of the branches
``{"optional": query}``                                left join a subquery
``{"exists": query}``, ``not_exists``, ``minus``       semi join or anti join a subquery
``{"values": {"variables": [...], "rows": [...]}}``    join constant rows; null matches anything
``{"bind": {"?x": {function: [terms]}, ...}}``         compute variables, each from earlier ones
``{"filter": condition}``                              keep solutions that satisfy the condition
``{"count": {"as": "?n", "by": [...], "of": "?x"}}``   count by group; accepts ``"distinct": true``
``{"aggregate": {"by": [...], "as": results}}``        aggregate, e.g. ``{"?n": {"sum": "?x"}}``
=====================================================  =========================================

A list of steps is accepted wherever a query is expected. A *condition* is ``{test: [operands]}``,
``{"all": [...]}``, ``{"any": [...]}`` or ``{"not": condition}``. Inside an optional or existence
subquery it may also reference variables of the outer query. A *term* is ``"?variable"``, an
IRI, a number, a boolean, or a literal's fields such as ``{"text": "Sales", "lang": "en"}``.
See :mod:`tripleloom.functions.by_name` for the supported functions and
:func:`~tripleloom.operators.aggregates.summarize` for the supported aggregates.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
    substring_index,
    when,
)

from tripleloom.functions import by_name, logic, regex, terms
from tripleloom.model import BLANK, BLANK_PREFIX, Constant, Literal
from tripleloom.operators import aggregates, joins, ordering, solutions
from tripleloom.operators.path_expressions import evaluate_path
from tripleloom.operators.patterns import match, variable_name
from tripleloom.storage.scratch import materialize_if_complex
from tripleloom.vocabulary import OWL, RDF, RDFS, XSD

STANDARD_PREFIXES = {
    "rdf": str(RDF),
    "rdfs": str(RDFS),
    "owl": str(OWL),
    "xsd": str(XSD),
}

_SLICE_FIELDS = {"order", "offset", "limit"}
_QUERY_FIELDS = {"where", "select", "distinct", "endpoint"} | _SLICE_FIELDS
_COUNT_FIELDS = {"as", "by", "of", "distinct"}
_CORRELATED_JOINS = {
    "optional": joins.optional,
    "exists": joins.exists,
    "not_exists": joins.not_exists,
}
_COMPARISONS = {
    "equal": logic.equal,
    "not_equal": logic.not_equal,
    "less": logic.less,
    "at_most": logic.at_most,
    "greater": logic.greater,
    "at_least": logic.at_least,
}
_TERM_TESTS = {
    "is_bound": terms.is_bound,
    "is_iri": terms.is_iri,
    "is_blank": terms.is_blank,
    "is_literal": terms.is_literal,
}


def answer(
    query: Any,
    graph_at: Callable[[str | None], DataFrame],
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate a query and return its solutions. Raise a descriptive ``ValueError`` if malformed.

    ``graph_at`` returns the graph for an endpoint, or the main graph for ``None``. Blank nodes from
    different graphs never join. IRIs may use the standard prefixes or the supplied ``prefixes``.
    """
    result_df = _Scope(graph_at, STANDARD_PREFIXES | dict(prefixes or {})).query(query)
    return _rename_blank_nodes(result_df, _strip_graph_scope)


@dataclass(frozen=True)
class _Scope:
    """Query evaluation context: the active graph and the outer query's variables, if any."""

    graph_at: Callable[[str | None], DataFrame]
    prefixes: Mapping[str, str]
    endpoint: str | None = None
    outer_variables: frozenset[str] = frozenset()
    outer_conditions: list = field(default_factory=list)

    def query(self, query_spec: Any) -> DataFrame:
        clauses = {"where": query_spec} if isinstance(query_spec, list) else query_spec
        _require_fields(clauses, "where", _QUERY_FIELDS)
        scope = replace(self, endpoint=clauses.get("endpoint", self.endpoint) or None)
        if (df := reduce(scope._step, _require_list(clauses["where"]), None)) is None:
            raise ValueError("A query needs at least one step")
        selected_vars = df.columns
        if "select" in clauses:
            selected_vars = list(map(_parse_variable, _require_list(clauses["select"])))
        if clauses.get("distinct"):
            df = solutions.project(df, *selected_vars).distinct()
        if _SLICE_FIELDS.intersection(clauses):
            df = _apply_slice(scope._settled(df), clauses)
        return solutions.project(df, *selected_vars)

    def _step(self, df: DataFrame | None, step: Any) -> DataFrame:
        kind, args = _get_single_item(step)
        inner_scope = replace(self, outer_variables=frozenset(), outer_conditions=[])
        match kind, args:
            case "match", [_, _, _]:
                step_df = self._own(
                    match(self.graph_at(self.endpoint), *map(self._term, args))
                )
            case "path", [str() as start, path, str() as end] if start != end:
                df = df if df is None else materialize_if_complex(df)
                step_df = self._own(self._path(df, start, path, _parse_variable(end)))
            case "group", _:
                step_df = inner_scope.query(args)
            case "union", [_, *_]:
                step_df = solutions.union(*map(inner_scope.query, args))
            case "values", {"variables": [_, *_] as variables, "rows": [*rows]}:
                step_df = self._constants(variables, rows)
            case (("match" | "path" | "union" | "values"), _):
                raise ValueError(f"Not the parts of a {kind}: {args!r}")
            case _ if df is None:
                raise ValueError(
                    f"A query starts with a step that gives solutions, not {kind!r}"
                )
            case "minus", _:
                return joins.minus(df, inner_scope.query(args))
            case "filter", _:
                return self._filtered(df, args)
            case "bind", _:
                return reduce(self._bound, _parse_definitions(args), df)
            case "count", _:
                return _apply_count(self._settled(df), args)
            case "aggregate", _:
                return _apply_aggregates(self._settled(df), args)
            case _ if kind in _CORRELATED_JOINS:
                return inner_scope._correlated(_CORRELATED_JOINS[kind], df, args)
            case _:
                raise ValueError(f"Unknown step {kind!r}")
        return step_df if df is None else joins.join(df, step_df)

    def _settled(self, df: DataFrame) -> DataFrame:
        """Return ``df`` for a cross-row operation, raising if a correlated filter is pending."""
        if self.outer_conditions:
            raise ValueError(
                "No aggregate, order or limit may follow a filter on outer variables"
            )
        return df

    def _constants(self, variables: list, rows: list) -> DataFrame:
        if any(len(_require_list(row)) != len(variables) for row in rows):
            raise ValueError(f"Each row of values needs a cell for each of {variables}")
        parsed_rows = (
            [None if cell is None else self._term(cell) for cell in row] for row in rows
        )
        spark = self.graph_at(self.endpoint).sparkSession
        # Safe to broadcast: the table holds only query constants, so it does not grow with the data.
        return broadcast(
            solutions.create_values_table(
                spark, list(map(_parse_variable, variables)), parsed_rows
            )
        )

    def _bound(self, df: DataFrame, definition: tuple[str, str, Any]) -> DataFrame:
        name, function, operands = definition
        value = by_name.call(
            function,
            [self._operand(df, operand) for operand in _require_list(operands)],
        )
        # Spark inlines an expression at every use, so chained bindings grow the plan exponentially.
        # Making the expression appear partition-dependent prevents the inlining.
        return solutions.bind(df, name, when(spark_partition_id() >= 0, value))

    def _correlated(
        self, join_fn: Callable, left: DataFrame, query_spec: Any
    ) -> DataFrame:
        right = replace(self, outer_variables=frozenset(left.columns)).query(query_spec)
        if not self.outer_conditions:
            return join_fn(left, right)
        condition_vars = set(_iter_variables(self.outer_conditions))
        left, right = (
            side.withColumns(
                {
                    v: solutions.as_term(side, v)
                    for v in condition_vars
                    if v in side.columns
                }
            )
            for side in (left, right)
        )
        combined_df = solutions.union(left, right)
        return join_fn(
            left, right, self._condition(combined_df, {"all": self.outer_conditions})
        )

    def _filtered(self, df: DataFrame, condition: Any) -> DataFrame:
        if self.outer_variables.intersection(_iter_variables(condition)).difference(
            df.columns
        ):
            self.outer_conditions.append(condition)
            return df
        return df.where(self._condition(df, condition))

    def _condition(self, df: DataFrame, condition: Any) -> Column:
        match _get_single_item(condition):
            case (("all" | "any") as kind, [_, *_] as subconditions):
                combine = operator.and_ if kind == "all" else operator.or_
                return reduce(
                    combine,
                    (
                        self._condition(df, subcondition)
                        for subcondition in subconditions
                    ),
                )
            case "not", subcondition:
                return ~self._condition(df, subcondition)
            case "matches", [operand, str() as pattern, *flags] if len(flags) < 2:
                if syntax_error := regex.find_syntax_error(
                    df.sparkSession, pattern, *flags
                ):
                    raise ValueError(
                        f"Malformed expression {pattern!r}: {syntax_error}"
                    )
                return regex.matches(
                    terms.text(self._operand(df, operand)), pattern, *flags
                )
            case test, [operand] if test in _TERM_TESTS:
                return _TERM_TESTS[test](self._operand(df, operand))
            case test, [_, _] as operands if test in _COMPARISONS:
                operand_cols = (
                    logic.comparable(self._operand(df, operand)) for operand in operands
                )
                return _COMPARISONS[test](*operand_cols)
        raise ValueError(f"Not a condition: {condition!r}")

    def _operand(self, df: DataFrame, given: Any) -> Column:
        if not (name := variable_name(given)):
            return terms.constant(self._term(given))
        return solutions.as_term(df, _require_known_variable(df, name))

    def _path(self, df: DataFrame | None, start: str, path: Any, end: str) -> DataFrame:
        graph = self.graph_at(self.endpoint)
        if name := variable_name(start):
            node = solutions.as_node(df, _require_known_variable(df, name))
            seeds = df.select(_strip_graph_scope(node))
        else:
            seeds = graph.sparkSession.range(1).select(lit(self._term(start)))
        pairs = evaluate_path(graph, seeds, self._in_full(path)).fillna("")
        return pairs.toDF(name, end) if name else pairs.select(col("node").alias(end))

    def _term(self, given: Any) -> Constant:
        match given:
            case str():
                return self._in_full(given)
            case bool():
                return Literal(str(given).lower(), XSD.boolean)
            case int() | float():
                return Literal(
                    repr(given), XSD.integer if isinstance(given, int) else XSD.double
                )
            case {"text": str(), **rest} if all(
                isinstance(value, str) for value in rest.values()
            ):
                _require_fields(given, "text", {"text", "datatype", "lang"})
                return Literal(given["text"], **self._in_full(rest))
        raise ValueError(f"Not a term: {given!r}")

    def _in_full(self, given: Any) -> Any:
        if isinstance(given, str):
            prefix, colon, local_name = given.partition(":")
            return (
                self.prefixes[prefix] + local_name
                if colon and prefix in self.prefixes
                else given
            )
        if isinstance(given, Mapping):
            return {key: self._in_full(value) for key, value in given.items()}
        return list(map(self._in_full, given)) if isinstance(given, list) else given

    def _own(self, df: DataFrame) -> DataFrame:
        """Append an endpoint hash to remote blank node labels. Labels never contain spaces."""
        if self.endpoint is None:
            return df
        suffix = " " + hashlib.sha256(self.endpoint.encode()).hexdigest()[:16]
        return _rename_blank_nodes(df, lambda name: concat(name, lit(suffix)))


def _strip_graph_scope(node: Column) -> Column:
    """Remove the endpoint suffix from a blank node label, leaving other nodes unchanged."""
    return when(node.startswith(BLANK_PREFIX), substring_index(node, " ", 1)).otherwise(
        node
    )


def _apply_count(df: DataFrame, given: Any) -> DataFrame:
    _require_fields(given, "as", _COUNT_FIELDS)
    group_keys = [
        _require_known_variable(df, _parse_variable(key))
        for key in _require_list(given.get("by", []))
    ]
    input_col = (
        col(_require_known_variable(df, _parse_variable(given["of"])))
        if "of" in given
        else struct("*")
    )
    count = count_distinct(input_col) if given.get("distinct") else F.count(input_col)
    if (name := _parse_variable(given["as"])) in group_keys:
        raise ValueError(f"Variable {given['as']!r} is already in use")
    return df.groupBy(*group_keys).agg(count.alias(name))


def _apply_aggregates(df: DataFrame, given: Any) -> DataFrame:
    _require_fields(given, "as", {"as", "by"})
    group_keys = [
        _require_known_variable(df, _parse_variable(key))
        for key in _require_list(given.get("by", []))
    ]
    aggregations = {
        name: (function, _require_known_variable(df, _parse_variable(operand)))
        for name, function, operand in _parse_definitions(given["as"])
    }
    if conflicts := aggregations.keys() & group_keys:
        raise ValueError(f"Variable '?{min(conflicts)}' is already in use")
    return aggregates.summarize(df, group_keys, aggregations)


def _apply_slice(df: DataFrame, given: Mapping) -> DataFrame:
    bounds = {name: given[name] for name in ("offset", "limit") if name in given}
    if any(type(bound) is not int or bound < 0 for bound in bounds.values()):
        raise ValueError(f"An offset or a limit is a whole number from 0: {bounds}")
    sort_keys = [
        _parse_sort_key(df, key) for key in _require_list(given.get("order", []))
    ]
    return ordering.sorted_slice(df, sort_keys, **bounds)


def _parse_sort_key(df: DataFrame, given: Any) -> str:
    if isinstance(given, Mapping):
        _require_fields(given, "descending", {"descending"})
        return "-" + _require_known_variable(df, _parse_variable(given["descending"]))
    return _require_known_variable(df, _parse_variable(given))


def _parse_definitions(given: Any) -> list[tuple[str, str, Any]]:
    """Parse ``{"?variable": {function: ...}}`` into (variable, function, operands) tuples."""
    if not isinstance(given, Mapping) or not given:
        raise ValueError(f"Expected variables with their definitions: {given!r}")
    return [
        (_parse_variable(name), *_get_single_item(definition))
        for name, definition in given.items()
    ]


def _rename_blank_nodes(df: DataFrame, rename: Callable[[Column], Column]) -> DataFrame:
    updated_cols = {}
    for name in df.columns:
        value = col(name)
        if solutions.is_node_column(df, name):
            updated_cols[name] = when(
                value.startswith(BLANK_PREFIX), rename(value)
            ).otherwise(value)
        elif solutions.is_term_column(df, name):
            text = when(value["kind"] == BLANK, rename(value["text"])).otherwise(
                value["text"]
            )
            updated_cols[name] = value.withField("text", text)
    return df.withColumns(updated_cols)


def _iter_variables(given: Any) -> Iterator[str]:
    if isinstance(given, Mapping) and "text" not in given:
        for test, operands in given.items():
            yield from _iter_variables(
                _require_list(operands)[:1] if test == "matches" else operands
            )
    elif isinstance(given, list):
        for item in given:
            yield from _iter_variables(item)
    elif name := variable_name(given):
        yield name


def _parse_variable(given: Any) -> str:
    if not (name := variable_name(given)):
        raise ValueError(f"Not a variable: {given!r}")
    return name


def _require_known_variable(df: DataFrame | None, name: str) -> str:
    if df is None or name not in df.columns:
        raise ValueError(f"No earlier step binds ?{name}")
    return name


def _get_single_item(given: Any) -> tuple[str, Any]:
    if not isinstance(given, Mapping) or len(given) != 1:
        raise ValueError(f"Expected an object with one field: {given!r}")
    return next(iter(given.items()))


def _require_list(given: Any) -> list:
    if not isinstance(given, list):
        raise ValueError(f"Expected a list: {given!r}")
    return given


def _require_fields(given: Any, required: str, allowed: set[str]) -> None:
    if (
        not isinstance(given, Mapping)
        or required not in given
        or not allowed.issuperset(given)
    ):
        raise ValueError(
            f"Expected {required!r} and at most {sorted(allowed)}: {given!r}"
        )
