"""Compare terms by value, using three-valued logic where null represents an error.

Spark's ``&``, ``|``, ``~`` and ``coalesce`` treat null the way SPARQL treats an error, so they can
combine these results directly. The comparisons take operands built by :func:`comparable`. Select an
operand into a column first to parse its text only once, however many times it is compared.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, struct, when

from tripleloom.functions import terms, values
from tripleloom.vocabulary import XSD


def comparable(term: Column) -> Column:
    """Build a struct of the term, its type family and its parsed value.

    The type families are numeric, dateTime, date, boolean and plain string.
    """
    number = values.number(term)
    boolean = values.boolean(term)
    micros = values.epoch_micros(term)
    text = values.plain_string(term)
    has_value = micros.isNotNull() | boolean.isNotNull() | text.isNotNull()
    type_family = when(number.isNotNull(), XSD.double).when(has_value, term["datatype"])
    value = struct(
        coalesce(number, boolean.cast("double")).alias("number"),
        micros.alias("time"),
        text.alias("text"),
    )
    return struct(term.alias("term"), type_family.alias("family"), value.alias("value"))


def _compare_by_value(
    left: Column, right: Column, compare: Callable[[Column, Column], Column]
) -> Column:
    left_value = left["value"]
    right_value = right["value"]
    has_nan = isnan(left_value["number"]) | isnan(right_value["number"])
    return when(
        left["family"] == right["family"], ~has_nan & compare(left_value, right_value)
    )


def equal(left: Column, right: Column) -> Column:
    """Test equality by value within a type family, and by term identity otherwise.

    Comparing two different literals that share no type family is an error (null).
    """
    left_term = left["term"]
    right_term = right["term"]
    is_same_term = left_term == right_term
    both_literals = terms.is_literal(left_term) & terms.is_literal(right_term)
    return _compare_by_value(left, right, operator.eq).when(
        is_same_term | ~both_literals, is_same_term
    )


def not_equal(left: Column, right: Column) -> Column:
    return ~equal(left, right)


def less(left: Column, right: Column) -> Column:
    return _compare_by_value(left, right, operator.lt)


def at_most(left: Column, right: Column) -> Column:
    return _compare_by_value(left, right, operator.le)


def greater(left: Column, right: Column) -> Column:
    return _compare_by_value(left, right, operator.gt)


def at_least(left: Column, right: Column) -> Column:
    return _compare_by_value(left, right, operator.ge)


def is_in(operand: Column, *candidates: Column) -> Column:
    """Return true if any candidate equals the operand, even if another comparison is an error."""
    return reduce(
        operator.or_,
        (equal(operand, candidate) for candidate in candidates),
        lit(False),
    )


def if_else(condition: Column, then: Column | str, otherwise: Column | str) -> Column:
    """Branch on the condition. Unlike ``when(...).otherwise(...)``, errors (nulls) propagate."""
    return when(condition, then).when(~condition, otherwise)


def effective_boolean_value(term: Column) -> Column:
    """Evaluate a term as a condition. Zero, NaN, empty strings and malformed values are false."""
    datatype = term["datatype"]
    truth_value = coalesce(
        values.boolean(term), values.sortable_number(term) != 0, lit(False)
    )
    is_boolean_or_numeric = datatype.isin(XSD.boolean, *values.NUMERIC_DATATYPES)
    return when(is_boolean_or_numeric, truth_value).otherwise(values.string(term) != "")
