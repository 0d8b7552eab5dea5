"""Match triple patterns against a graph, and construct graphs from the solutions.

Each position of a pattern is a variable (``"?name"``), a node (its IRI or ``_:label``), a
:class:`~tripleloom.model.Literal`, or ``None`` for a wildcard that is not returned. Constants
become filters on the flat triple columns, so they are pushed down to the file scan.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tripleloom.frames import may_have_duplicates
from tripleloom.functions import terms
from tripleloom.model import (
    LITERAL,
    OBJECT_COLUMNS,
    TRIPLE_COLUMNS,
    Constant,
    Literal,
    to_term_fields,
)
from tripleloom.operators.solutions import as_term, project
from tripleloom.vocabulary import RDF, RDFS

PatternTerm = Constant | None
Pattern = tuple[PatternTerm, PatternTerm, PatternTerm]


def variable_name(position: PatternTerm) -> str | None:
    """Return the name of the variable at a pattern position, or ``None`` if it is not one."""
    if not (isinstance(position, str) and position.startswith("?")):
        return None
    # Spark column names are case-insensitive, and a leading underscore marks internal columns.
    if not re.fullmatch(r"\?[a-z][a-z0-9_]*", position):
        raise ValueError(
            f"Variable {position!r} may hold only lower-case letters, digits and _"
        )
    return position[1:]


def build_pattern_filter(
    subject: PatternTerm, predicate: PatternTerm, obj: PatternTerm
) -> Column:
    """Build the filter for a triple pattern. A repeated variable must bind to the same node."""
    conditions, column_by_variable = [], {}
    for column, position in zip("spo", (subject, predicate, obj)):
        if name := variable_name(position):
            if column_by_variable.setdefault(name, column) != column:
                conditions.append(col(column) == col(column_by_variable[name]))
                if column == "o":
                    conditions.append(col("o_kind") != LITERAL)
        elif position is None:
            continue
        elif column != "o":
            can_match = not isinstance(position, Literal)
            conditions.append(col(column) == position if can_match else lit(False))
        else:
            match_columns = (
                OBJECT_COLUMNS if isinstance(position, Literal) else ("o", "o_kind")
            )
            conditions += [
                col(c) == value
                for c, value in zip(match_columns, to_term_fields(position))
            ]
    return reduce(operator.and_, conditions) if conditions else lit(True)


def _project_solutions(
    df: DataFrame, pattern: Pattern, has_repeats: bool, object_is_node: bool
) -> DataFrame:
    column_by_variable: dict[str, str] = {}
    for column, position in zip("spo", pattern):
        if name := variable_name(position):
            column_by_variable.setdefault(name, column)
    df = df.where(build_pattern_filter(*pattern))
    if not column_by_variable:
        return df.select().limit(1)
    required_columns, variables = [], []
    for name, column in column_by_variable.items():
        if column == "o" and not object_is_node:
            required_columns += OBJECT_COLUMNS
            variables.append(terms.object_term().alias(name))
        else:
            # File columns are always nullable; coalesce tells later joins this one is always bound.
            required_columns.append(f"coalesce({column}, '') AS {column}")
            variables.append(expr(f"{column} AS `{name}`"))
    df = df.selectExpr(*required_columns)
    return (df.distinct() if has_repeats or None in pattern else df).select(*variables)


def match(
    graph: DataFrame,
    subject: PatternTerm,
    predicate: PatternTerm,
    obj: PatternTerm,
    *,
    has_repeats: bool = True,
) -> DataFrame:
    """Return one solution for each distinct binding of the pattern's variables.

    If the graph has no duplicate triples, ``has_repeats=False`` avoids a shuffle. Stored graphs
    are already known to be deduplicated.
    """
    has_repeats = has_repeats and may_have_duplicates(graph)
    return _project_solutions(
        graph, (subject, predicate, obj), has_repeats, object_is_node=False
    )


def links(
    graph: DataFrame,
    subject: PatternTerm,
    predicate: PatternTerm,
    target: PatternTerm,
    *,
    has_repeats: bool = True,
) -> DataFrame:
    """Like :func:`match`, but only where the object is a node. Cheaper to join and to group."""
    has_repeats = has_repeats and may_have_duplicates(graph)
    link_triples = graph.where(f"o_kind < {LITERAL}")
    return _project_solutions(
        link_triples, (subject, predicate, target), has_repeats, object_is_node=True
    )


def match_instances(graph: DataFrame, variable: str, class_iri: str) -> DataFrame:
    """Return the subjects explicitly typed with a class, without subclass inference."""
    return match(graph, variable, RDF.type, class_iri)


def match_label(graph: DataFrame, variable: str, text: str) -> DataFrame:
    """Return the subjects that have a label with exactly this text, in any language."""
    return match(graph.where(col("o") == text), variable, RDFS.label, None)


def filter_by_predicates(graph: DataFrame, *predicates: str) -> DataFrame:
    """Return the distinct triples with any of the given predicates."""
    return graph.where(col("p").isin(*predicates)).select(*TRIPLE_COLUMNS).distinct()


def match_named_patterns(
    graph: DataFrame, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Return the triples that match each named pattern, using a single scan."""
    conditions = {
        name: build_pattern_filter(*pattern) for name, pattern in patterns.items()
    }
    matched_df = (
        graph.where(reduce(operator.or_, conditions.values()))
        .select(*TRIPLE_COLUMNS)
        .distinct()
    )
    pattern_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return matched_df.select(explode(pattern_names).alias("pattern"), *TRIPLE_COLUMNS)


def ask(solutions: DataFrame) -> DataFrame:
    """Return a single row whose ``answer`` is true if any solution exists."""
    return solutions.limit(1).selectExpr("count(*) > 0 AS answer")


def construct(
    solutions: DataFrame, templates: Iterable[tuple[Constant, Constant, Constant]]
) -> DataFrame:
    """Build a graph by instantiating every template with every solution.

    Invalid triples are skipped: those with an unbound term, a literal subject or a predicate that
    is not an IRI.
    """
    templates = list(templates)
    variables = {
        variable_name(position) for template in templates for position in template
    }
    solutions = project(solutions, *sorted(filter(None, variables)))

    def resolve_term(position: Constant) -> Column:
        name = variable_name(position)
        return as_term(solutions, name) if name else terms.constant(position)

    triple_structs = (
        struct(
            *(
                resolve_term(position).alias(column)
                for column, position in zip("spo", template)
            )
        )
        for template in templates
    )
    subject = col("s")
    predicate = col("p")
    obj = col("o")
    return (
        solutions.select(inline(array(*triple_structs)))
        .where(~terms.is_literal(subject) & terms.is_iri(predicate) & obj.isNotNull())
        .select(expr("s.text AS s"), expr("p.text AS p"), *terms.object_columns(obj))
        .distinct()
    )
