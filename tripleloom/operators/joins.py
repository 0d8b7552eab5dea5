"""Join solutions on their shared variables.

Two solutions are *compatible* if each shared variable is the same term in both or unbound in at
least one. Every join here runs as an equi-join, even when variables may be unbound.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tripleloom.functions import terms
from tripleloom.model import Constant
from tripleloom.operators.routing import (
    ROUTING_HASH_COLUMN,
    equi_join,
    left_join,
    may_hold_hot_key,
    with_routing_hash,
    salted_join,
)
from tripleloom.operators.solutions import (
    as_term,
    create_values_table,
    is_node_column,
    is_term_column,
    may_be_unbound,
)
from tripleloom.storage.scratch import materialize_if_complex

# Binding cases in which two solutions are compatible on a variable. Exactly one applies to a pair.
_BOTH_BOUND = 0
_LEFT_UNBOUND = 1
_ONLY_RIGHT_UNBOUND = 2
# Possible cases for a row on each side, as (cases if the variable is bound, cases if unbound).
_LEFT_BINDING_CASES = [_BOTH_BOUND, _ONLY_RIGHT_UNBOUND], [_LEFT_UNBOUND]
_RIGHT_BINDING_CASES = [_BOTH_BOUND, _LEFT_UNBOUND], [
    _LEFT_UNBOUND,
    _ONLY_RIGHT_UNBOUND,
]


@dataclass(frozen=True)
class _JoinOperands:
    """Left and right join operands whose shared variables have matching types."""

    left: DataFrame
    right: DataFrame
    firm: list[str]
    """Non-nullable join keys: shared variables that are always bound on both sides."""
    loose: list[str]
    """Nullable join keys: shared variables that may be unbound on either side."""

    @property
    def shared(self) -> list[str]:
        return self.firm + self.loose

    def with_reusable_left(self) -> _JoinOperands:
        return replace(self, left=materialize_if_complex(self.left))


def _align_operands(
    left: DataFrame, right: DataFrame, *, keeps_left: bool
) -> _JoinOperands:
    shared_vars = [name for name in left.columns if name in right.columns]
    nullable_vars = [
        name
        for name in shared_vars
        if may_be_unbound(left, name) or may_be_unbound(right, name)
    ]
    bound_vars = [name for name in shared_vars if name not in nullable_vars]
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in shared_vars:
        if left_types[name] == right_types[name]:
            continue
        if name in bound_vars and _can_narrow(right, left, name):
            right = _narrow_to_nodes(right, name)
        elif name in bound_vars and _can_narrow(left, right, name) and not keeps_left:
            left = _narrow_to_nodes(left, name)
        else:
            left, right = (
                side.withColumn(name, as_term(side, name)) for side in (left, right)
            )
    return _JoinOperands(left, right, bound_vars, nullable_vars)


def _can_narrow(df: DataFrame, other_df: DataFrame, name: str) -> bool:
    """Return whether a term column can be narrowed to match the other side's node column.

    Literals never match a node-only column, and plain strings make a cheaper join key.
    """
    return is_term_column(df, name) and is_node_column(other_df, name)


def _narrow_to_nodes(solutions: DataFrame, name: str) -> DataFrame:
    term = col(name)
    return solutions.where(~terms.is_literal(term)).withColumn(name, term["text"])


def _get_join_key_names(nullable_vars: Sequence[str]) -> list[str]:
    return [f"_meet_{name}" for name in nullable_vars]


def _explode_join_keys(
    solutions: DataFrame,
    nullable_vars: Sequence[str],
    binding_cases: tuple[list[int], list[int]],
) -> DataFrame:
    """Explode each row by binding case, adding join keys that only compatible rows share."""
    bound_cases, unbound_cases = map(lit, binding_cases)
    for name, key in zip(nullable_vars, _get_join_key_names(nullable_vars)):
        value, binding_case = col(name), col(key)
        solutions = solutions.withColumn(
            key, explode(when(value.isNull(), unbound_cases).otherwise(bound_cases))
        ).withColumn(
            key,
            struct(
                binding_case.alias("way"),
                when(binding_case == _BOTH_BOUND, value).alias("value"),
            ),
        )
    return solutions


def _merge_compatible(
    operands: _JoinOperands,
    condition: Column | None = None,
    join_fn: Callable[..., DataFrame] = equi_join,
) -> DataFrame:
    """Merge compatible pairs. If all join keys are nullable, ``join_fn`` must be an inner join."""
    if not operands.shared:
        raise ValueError(
            "The solutions share no variable, so every row would pair with every other. "
            "Use range_join for a range condition, or with_scalars for a one-row result."
        )
    left = operands.left
    right = operands.right
    join_keys = operands.firm
    nullable_vars = operands.loose
    if not nullable_vars:
        return join_fn(left, right, join_keys, condition=condition)
    if not join_keys:
        join_keys = _get_join_key_names(nullable_vars)
        left = _explode_join_keys(left, nullable_vars, _LEFT_BINDING_CASES)
        right = _explode_join_keys(right, nullable_vars, _RIGHT_BINDING_CASES)
    right_aliases = {name: f"_other_{name}" for name in nullable_vars}
    compatibility_sql = " AND ".join(
        f"coalesce(`{name}` = `{alias}`, true)" for name, alias in right_aliases.items()
    )
    merged_df = (
        join_fn(
            left,
            right.withColumnsRenamed(right_aliases),
            join_keys,
            condition=expr(compatibility_sql),
        )
        .withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
        .drop(*right_aliases.values(), *_get_join_key_names(nullable_vars))
    )
    return merged_df if condition is None else merged_df.where(condition)


def _filter_by_null_safe_keys(
    left: DataFrame, matched_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join on ``join_keys`` with null-safe equality, so unbound matches unbound."""
    key_struct = struct(*join_keys).alias("_row")
    keyed_df = left.select("*", key_struct)
    return equi_join(
        keyed_df, matched_df.select(key_struct).distinct(), ["_row"], how
    ).drop("_row")


def _filter_by_compatibility(
    operands: _JoinOperands, how: str, *, needs_overlap: bool = False
) -> DataFrame:
    """Semi or anti join on compatibility. The right side is reduced to its distinct keys first."""
    left = operands.left
    right = operands.right.select(*operands.shared)
    nullable_vars = operands.loose
    if not operands.shared:
        has_rows = operands.right.exists()
        return left.where(has_rows if how == "left_semi" else ~has_rows)
    if not nullable_vars:
        return equi_join(left, right.distinct(), operands.firm, how)
    left = materialize_if_complex(left)
    join_keys = operands.firm + _get_join_key_names(nullable_vars)
    left_keys_df = _explode_join_keys(
        left.select(*operands.shared).distinct(), nullable_vars, _LEFT_BINDING_CASES
    )
    right_keys_df = _explode_join_keys(right, nullable_vars, _RIGHT_BINDING_CASES)
    if needs_overlap and not operands.firm:
        overlap_sql = " OR ".join(f"`{key}`.way = {_BOTH_BOUND}" for key in join_keys)
        left_keys_df = left_keys_df.where(overlap_sql)
        right_keys_df = right_keys_df.where(overlap_sql)
    matched_df = equi_join(
        left_keys_df,
        right_keys_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return _filter_by_null_safe_keys(left, matched_df, operands.shared, how)


def join(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Inner join compatible solutions from left to right, preserving duplicates.

    Operands may be any solutions, including aggregated or limited subquery results.
    """
    for other in others:
        first = _merge_compatible(_align_operands(first, other, keeps_left=False))
    return first


def many_to_many_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like :func:`join`, for keys that may be skewed on both sides. Counts the keys first."""
    operands = _align_operands(left, right, keeps_left=False)
    if operands.loose or not operands.firm:
        return _merge_compatible(operands)
    return salted_join(operands.left, operands.right, operands.firm)


def star_join(subject: str, *patterns: DataFrame) -> DataFrame:
    """Join patterns that share only their subject.

    Patterns too small to contain a hot key are joined in a single stage. Spark cannot split a
    skewed key in such a stage, so larger patterns are joined one at a time.
    """
    variable_counts = Counter(name for pattern in patterns for name in pattern.columns)
    if {name for name, count in variable_counts.items() if count > 1} - {subject}:
        raise ValueError(
            f"The patterns of a star may share no variable but {subject!r}"
        )
    if any(map(may_hold_hot_key, patterns)):
        joined_df = reduce(lambda acc, df: equi_join(acc, df, [subject]), patterns)
    else:
        hashed_dfs = (with_routing_hash(pattern, [subject]) for pattern in patterns)
        joined_df = reduce(
            lambda acc, df: acc.join(df, [ROUTING_HASH_COLUMN, subject]), hashed_dfs
        )
    return joined_df.select(*variable_counts)


def optional(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Left outer join compatible solutions, keeping unmatched left solutions unchanged.

    ``condition`` is part of the join: it restricts matches and never drops a left solution. Hot
    keys are split on either side, as in :func:`~tripleloom.operators.routing.left_join`.
    """
    operands = _align_operands(left, right, keeps_left=True)
    if operands.firm and (condition is None or not operands.loose):
        return _merge_compatible(operands, condition, left_join)
    operands = operands.with_reusable_left()
    matched_df = _join_with_left_row(operands, condition)
    unmatched_df = _filter_by_null_safe_keys(
        operands.left, matched_df.select("_left.*"), left.columns, "left_anti"
    )
    return matched_df.drop("_left").unionByName(unmatched_df, allowMissingColumns=True)


def _join_with_left_row(operands: _JoinOperands, condition: Column | None) -> DataFrame:
    return _merge_compatible(
        replace(operands, left=operands.left.withColumn("_left", struct("*"))),
        condition,
    )


def _filter_by_condition(
    left: DataFrame, right: DataFrame, condition: Column | None, how: str
) -> DataFrame:
    operands = _align_operands(left, right, keeps_left=True)
    if condition is None:
        return _filter_by_compatibility(operands, how)
    operands = operands.with_reusable_left()
    matched_df = _join_with_left_row(operands, condition).select("_left.*")
    return _filter_by_null_safe_keys(operands.left, matched_df, left.columns, how)


def exists(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return the left solutions that have a compatible right solution (left semi join)."""
    return _filter_by_condition(left, right, condition, "left_semi")


def not_exists(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return the left solutions that have no compatible right solution (left anti join)."""
    return _filter_by_condition(left, right, condition, "left_anti")


def minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like :func:`not_exists`, but solutions match only if both bind a common variable."""
    operands = _align_operands(left, right, keeps_left=True)
    return (
        _filter_by_compatibility(operands, "left_anti", needs_overlap=True)
        if operands.shared
        else left
    )


def join_inline_values(
    solutions: DataFrame,
    variables: Sequence[str],
    rows: Iterable[Sequence[Constant | None]],
) -> DataFrame:
    """Join solutions with an inline table of constants. ``None`` matches anything."""
    values_df = create_values_table(solutions.sparkSession, variables, rows)
    # Safe to broadcast: the table holds only plan constants, so it does not grow with the data.
    return join(solutions, broadcast(values_df))


def with_scalars(solutions: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the variables of a single-row subquery, such as a global average, to every solution."""
    return solutions.withColumns(
        {name: scalars_df.select(name).scalar() for name in scalars_df.columns}
    )


def federated_join(*groups: DataFrame) -> DataFrame:
    """Join groups of solutions that each come from a different graph.

    Blank node labels are local to their graph, so blank nodes never join across groups.
    """
    variable_counts = Counter(name for group in groups for name in group.columns)

    def filter_out_blank_keys(group: DataFrame) -> DataFrame:
        shared_terms = (
            as_term(group, name) for name in group.columns if variable_counts[name] > 1
        )
        conditions = (term.isNull() | ~terms.is_blank(term) for term in shared_terms)
        return group.where(reduce(operator.and_, conditions, lit(True)))

    return join(*map(filter_out_blank_keys, groups))
