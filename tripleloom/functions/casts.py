"""Casts between RDF terms and Spark values.

Numbers and booleans can be cast to each other. A plain string can be cast only to datatypes whose
lexical form it matches, ignoring leading and trailing whitespace. Any other cast returns null, as
does any result that is non-finite or overflows its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    nanvl,
    regexp_extract,
    replace,
    rpad,
    transform,
    when,
    year,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripleloom.functions import numeric, temporal, terms, values
from tripleloom.vocabulary import XSD

DECIMAL_PLACES = 12
# More integer digits than any target type holds. Caps the string length for very large exponents.
_MAX_WHOLE_DIGITS = 40


def _trimmed_string(term: Column) -> Column:
    return btrim(values.plain_string(term), lit(" \t\n\r"))


def _numeric_text(term: Column, string_pattern: str) -> Column:
    """Return the numeric string to use as the input of a numeric cast."""
    trimmed = _trimmed_string(term)
    return (
        when(values.is_numeric(term), term["text"])
        .when(values.fits(trimmed, string_pattern), trimmed)
        .otherwise(values.boolean(term).cast("int").cast("string"))
    )


def _scaled_digits(numeric_text: Column, scale: int) -> Column:
    """Return the exact lexical value times 10 ** ``scale`` as a string, truncated toward zero.

    Shifts the decimal point within the string, since casting to double or decimal would round first.
    """

    def shift_decimal_point(text: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(text, r"([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)", group)
            for group in (1, 2, 3, 4)
        )
        digits = ltrim(concat(integer_part, fraction), lit("0"))
        exponent_value = coalesce(exponent.try_cast("double"), lit(0.0))
        width = length(digits) - length(fraction) + exponent_value + scale
        width = greatest(lit(0), least(width, lit(_MAX_WHOLE_DIGITS + scale)))
        scaled = concat(sign, lit("0"), rpad(digits, width.cast("int"), "0"))
        return when(text.rlike("[0-9]"), scaled)

    # The single-element array makes Spark evaluate the input once instead of once per reference.
    return transform(array(numeric_text), shift_decimal_point)[0]


def to_string(term: Column) -> Column:
    return terms.text(term)


def to_boolean(term: Column) -> Column:
    """Cast to boolean. Zero and NaN are false; all other numbers are true."""
    number = values.number(term)
    from_number = nanvl(number, lit(0.0)) != 0
    return coalesce(
        values.boolean(term), from_number, values.parse_boolean(_trimmed_string(term))
    )


def to_integer(term: Column) -> Column:
    """Cast to bigint, truncating the exact lexical value toward zero."""
    return _scaled_digits(_numeric_text(term, values.INTEGER_PATTERN), 0).try_cast(
        "bigint"
    )


def to_decimal(term: Column) -> Column:
    """Cast to decimal, rounding half away from zero to 12 places (the 13th digit decides)."""
    scale = DECIMAL_PLACES + 1
    scaled = _scaled_digits(_numeric_text(term, values.DECIMAL_PATTERN), scale)
    return concat(scaled, lit(f"E-{scale}")).try_cast(DecimalType(38, DECIMAL_PLACES))


def to_double(term: Column) -> Column:
    return numeric.finite_or_null(
        _numeric_text(term, values.DOUBLE_PATTERN).try_cast("double")
    )


def to_float(term: Column) -> Column:
    return numeric.finite_or_null(
        _numeric_text(term, values.DOUBLE_PATTERN).try_cast("double").cast("float")
    )


def to_instant(term: Column) -> Column:
    """Cast to a TIMESTAMP_NTZ in UTC. Returns null outside the years 1 to 9999."""
    instant = coalesce(
        values.instant(term), values.parse_instant(_trimmed_string(term))
    )
    utc_timestamp = temporal.to_utc_ntz(instant)
    return when(year(utc_timestamp).between(1, 9999), utc_timestamp)


def to_literal(value: Column, value_type: DataType) -> Column:
    """Convert a Spark value to a literal of the matching XML Schema datatype."""
    text = value.cast("string")
    match value_type:
        case StringType():
            return terms.literal(text)
        case BooleanType():
            return terms.literal(text, XSD.boolean)
        case IntegralType():
            return terms.literal(text, XSD.integer)
        case DecimalType():
            return terms.literal(value.try_cast("string"), XSD.decimal)
        case FloatType() | DoubleType():
            lexical_form = replace(text, lit("Infinity"), lit("INF"))
            return terms.literal(lexical_form, XSD[value_type.typeName()])
        case DateType():
            return terms.literal(text, XSD.date)
        case TimestampNTZType():
            return terms.literal(temporal.format_timestamp_ntz(value), XSD.dateTime)
        case TimestampType():
            return terms.literal(temporal.format_instant(value), XSD.dateTime)
    raise TypeError(f"No literal datatype stands for {value_type.simpleString()}")
