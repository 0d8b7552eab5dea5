"""Registry of the scalar functions that declarative queries can call by name. All take terms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    length,
    lower,
    month,
    upper,
    year,
)

from tripleloom.functions import casts, numeric, strings, temporal, terms, values

Function = Callable[..., Column]


def _lift_to_terms(extract_value: Function, func: Function) -> Function:
    """Wrap a function of values so that it accepts terms."""
    return lambda *operands: func(*map(extract_value, operands))


def _preserve_language(func: Function) -> Function:
    return lambda term, *args: strings.with_text(
        term, _lift_to_terms(values.string, func)(term, *args)
    )


def _calendar_field(name: str, extract_from_date: Function) -> Function:
    return lambda term: coalesce(
        temporal.lexical_fields(term)[name], extract_from_date(values.day(term))
    )


_UNARY_FUNCTIONS = {
    "negate": _lift_to_terms(values.number, numeric.negate),
    "abs": _lift_to_terms(values.number, numeric.magnitude),
    "ceil": _lift_to_terms(values.number, numeric.ceiling),
    "floor": _lift_to_terms(values.number, numeric.floor),
    "round": _lift_to_terms(values.number, numeric.nearest_whole),
    "integer": casts.to_integer,
    "double": casts.to_double,
    "str": terms.text,
    "lang": terms.lang,
    "datatype": _lift_to_terms(terms.datatype, terms.iri),
    "length": _lift_to_terms(values.string, length),
    "lower": _preserve_language(lower),
    "upper": _preserve_language(upper),
    "year": _calendar_field("year", year),
    "month": _calendar_field("month", month),
    "day": _calendar_field("day", dayofmonth),
}
_BINARY_FUNCTIONS = {
    "add": _lift_to_terms(values.number, numeric.add),
    "subtract": _lift_to_terms(values.number, numeric.subtract),
    "multiply": _lift_to_terms(values.number, numeric.multiply),
    "divide": _lift_to_terms(values.number, numeric.divide),
    "before": _preserve_language(strings.before),
    "after": _preserve_language(strings.after),
}
_VARIADIC_FUNCTIONS = {
    "concat": _lift_to_terms(values.string, concat),
    "coalesce": coalesce,
}


def call(name: str, operands: Sequence[Column]) -> Column:
    """Apply the named function. Returns a term, string or number, or null for invalid operands."""
    registry = {1: _UNARY_FUNCTIONS, 2: _BINARY_FUNCTIONS}.get(
        len(operands), {}
    ) | _VARIADIC_FUNCTIONS
    if not operands or name not in registry:
        raise ValueError(f"There is no function {name!r} of {len(operands)} operands")
    return registry[name](*operands)
