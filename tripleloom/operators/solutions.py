"""Row-level operators on query solutions.

The schema fully describes each variable: a string column holds nodes, a term struct holds any term,
and any other type holds a computed value. Only nullable columns can be unbound. Solutions are a
multiset; use ``DataFrame.distinct`` to deduplicate them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StringType, StructType

from tripleloom.functions import casts, logic, terms
from tripleloom.model import TERM_TYPE, Constant


def is_term_column(solutions: DataFrame, variable: str) -> bool:
    return isinstance(solutions.schema[variable].dataType, StructType)


def is_node_column(solutions: DataFrame, variable: str) -> bool:
    return isinstance(solutions.schema[variable].dataType, StringType)


def may_be_unbound(solutions: DataFrame, variable: str) -> bool:
    return solutions.schema[variable].nullable


def as_term(solutions: DataFrame, variable: str) -> Column:
    """Return a variable as a term struct, regardless of its column type."""
    column = col(variable)
    if is_term_column(solutions, variable):
        return column
    if not is_node_column(solutions, variable):
        return casts.to_literal(column, solutions.schema[variable].dataType)
    if may_be_unbound(solutions, variable):
        return when(column.isNotNull(), terms.node(column))
    return terms.node(column)


def as_node(solutions: DataFrame, variable: str) -> Column:
    """Return a variable as a node name, or null where it is unbound or a literal."""
    if is_node_column(solutions, variable):
        return col(variable)
    return terms.node_name(as_term(solutions, variable))


def project(solutions: DataFrame, *variables: str) -> DataFrame:
    """Select the given variables, keeping duplicate rows. Missing variables are left unbound."""
    missing_columns = {
        v: lit(None).cast(TERM_TYPE) for v in variables if v not in solutions.columns
    }
    return solutions.withColumns(missing_columns).select(*variables)


def texts(solutions: DataFrame, *variables: str) -> DataFrame:
    """Select the given variables (all by default), converting terms to their text for reporting."""
    return solutions.selectExpr(
        *(
            (
                f"`{name}`.text AS `{name}`"
                if is_term_column(solutions, name)
                else f"`{name}`"
            )
            for name in variables or solutions.columns
        )
    )


def bind(solutions: DataFrame, variable: str, expression: Column) -> DataFrame:
    """Add a computed variable, unbound where evaluation fails. String results become literals."""
    if variable in solutions.columns:
        raise ValueError(f"Variable {variable!r} is already in use")
    bound = solutions.withColumn(variable, expression)
    if is_node_column(bound, variable):
        return bound.withColumn(variable, terms.literal(col(variable)))
    return bound


def filter_solutions(solutions: DataFrame, condition: Column) -> DataFrame:
    """Filter on a boolean or term condition, dropping rows where it evaluates to false or an error."""
    is_term = is_term_column(
        solutions.select(condition.alias("condition")), "condition"
    )
    return solutions.where(
        logic.effective_boolean_value(condition) if is_term else condition
    )


def union(*branches: DataFrame) -> DataFrame:
    """Union the branches by name, keeping duplicates. Missing variables are left unbound."""
    types_by_column: dict[str, set[str]] = {}
    for branch in branches:
        for name, column_type in branch.dtypes:
            types_by_column.setdefault(name, set()).add(column_type)
    aligned = (
        branch.withColumns(
            {
                v: as_term(branch, v)
                for v in branch.columns
                if len(types_by_column[v]) > 1
            }
        )
        for branch in branches
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned
    )


def create_values_table(
    spark: SparkSession,
    variables: Sequence[str],
    rows: Iterable[Sequence[Constant | None]],
) -> DataFrame:
    """Create solutions from inline rows of constants. ``None`` leaves a variable unbound."""
    unbound = lit(None).cast(TERM_TYPE)

    def row_to_struct(row: Sequence[Constant | None]) -> Column:
        fields = (unbound if value is None else terms.constant(value) for value in row)
        return struct(
            *(field.alias(name) for field, name in zip(fields, variables, strict=True))
        )

    structs = [row_to_struct(row) for row in rows]
    if not structs:
        return project(spark.range(0).select(), *variables)
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
