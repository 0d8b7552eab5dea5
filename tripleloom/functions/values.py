"""Parse RDF literals into typed values. Malformed terms and terms of other types yield null.

Spark's casts are more lenient than XML Schema (``1d`` is a double, ``yes`` a boolean), so each
text is validated against the datatype's lexical form before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nanvl,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tripleloom.vocabulary import RDF, XSD

# Lexical forms of the XML Schema datatypes.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DOUBLE_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?|-?INF|NaN"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))"

NUMERIC_DATATYPES = (XSD.integer, XSD.decimal, XSD.float, XSD.double)

# Blank nodes, IRIs and literals rank by kind (1 to 3). Temporal and numeric literals sort last.
_UNBOUND_RANK, _TIME_RANK, _NUMBER_RANK = 0, 4, 5


def fits(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_numeric(term: Column) -> Column:
    """Check whether the term is a well-formed number, including NaN and the infinities."""
    text, datatype = term["text"], term["datatype"]
    return (
        when(datatype == XSD.integer, fits(text, INTEGER_PATTERN))
        .when(datatype == XSD.decimal, fits(text, DECIMAL_PATTERN))
        .otherwise(datatype.isin(XSD.float, XSD.double) & fits(text, DOUBLE_PATTERN))
    )


def number(term: Column) -> Column:
    """Cast a numeric literal to the nearest double."""
    return when(is_numeric(term), term["text"].try_cast("double"))


def sortable_number(term: Column) -> Column:
    """Like :func:`number`, but return null for NaN, which Spark sorts above all other numbers."""
    return nanvl(number(term), lit(None).cast("double"))


def parse_boolean(text: Column) -> Column:
    return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)


def boolean(term: Column) -> Column:
    return when(term["datatype"] == XSD.boolean, parse_boolean(term["text"]))


def day(term: Column) -> Column:
    """Parse an ``xsd:date`` that has no time zone into a date."""
    text = term["text"]
    return when(
        (term["datatype"] == XSD.date) & fits(text, DATE_PATTERN), text.try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse a timestamp. A missing time zone means UTC, regardless of the session time zone."""
    naive_pattern = f"{DATE_PATTERN}T{TIME_PATTERN}"
    zoned = when(fits(text, naive_pattern + TIMEZONE_PATTERN), text)
    return zoned.when(fits(text, naive_pattern), concat(text, lit("Z"))).try_cast(
        "timestamp_ltz"
    )


def instant(term: Column) -> Column:
    """The timestamp of an ``xsd:dateTime``, cut to microseconds."""
    return when(term["datatype"] == XSD.dateTime, parse_instant(term["text"]))


def plain_string(term: Column) -> Column:
    """Return the text of a string literal that has no language tag."""
    return when(term["datatype"] == XSD.string, term["text"])


def string(term: Column) -> Column:
    """Return the text of a plain or language-tagged string literal."""
    return when(term["datatype"].isin(XSD.string, RDF.langString), term["text"])


def epoch_micros(term: Column) -> Column:
    """Convert a timestamp, or a date at midnight UTC, to microseconds since the Unix epoch."""
    midnight_micros = unix_date(day(term)).cast("long") * 86_400_000_000
    return coalesce(unix_micros(instant(term)), midnight_micros)


def sort_key(term: Column) -> Column:
    """Build a struct that totally orders terms, with text, datatype and tag as final tiebreakers.

    Unbound terms sort first, then blank nodes, IRIs, other literals, dates and timestamps
    chronologically, and numbers by value.
    """
    value = sortable_number(term)
    time = epoch_micros(term)
    rank = (
        when(value.isNotNull(), _NUMBER_RANK)
        .when(time.isNotNull(), _TIME_RANK)
        .otherwise(coalesce(term["kind"], lit(_UNBOUND_RANK)))
    )
    tiebreakers = (term[name].alias(name) for name in ("text", "datatype", "lang"))
    return struct(
        rank.alias("rank"), value.alias("number"), time.alias("time"), *tiebreakers
    )
