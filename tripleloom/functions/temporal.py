"""Extract fields from dateTime literals and format timestamps as dateTime strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    unix_micros,
    when,
)

from tripleloom.functions import values

# Start position and length of each fixed-width field in YYYY-MM-DDThh:mm.
_FIELD_SPANS = {
    "year": (1, 4),
    "month": (6, 2),
    "day": (9, 2),
    "hours": (12, 2),
    "minutes": (15, 2),
}


def lexical_fields(term: Column) -> Column:
    """Return a struct of a dateTime's fields without converting to UTC, or null for other terms.

    If the literal has no time zone, ``zone_text`` is empty and ``offset_minutes`` is null.
    """
    text = term["text"]
    fields = [
        text.substr(*span).cast("int").alias(name)
        for name, span in _FIELD_SPANS.items()
    ]
    seconds = regexp_extract(text, r"T..:..:(..(?:\.[0-9]{1,6})?)", 1)
    zone = regexp_extract(text, rf"{values.TIMEZONE_PATTERN}\z", 0)
    abs_offset = zone.substr(2, 2).cast("int") * 60 + zone.substr(5, 2).cast("int")
    offset = (
        when(zone == "Z", 0)
        .when(zone.startswith("+"), abs_offset)
        .when(zone.startswith("-"), -abs_offset)
    )
    return when(
        values.instant(term).isNotNull(),
        struct(
            *fields,
            seconds.cast("decimal(8,6)").alias("seconds"),
            zone.alias("zone_text"),
            offset.alias("offset_minutes"),
        ),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def format_timestamp_ntz(timestamp_ntz: Column, *, fraction: bool = True) -> Column:
    """Format a TIMESTAMP_NTZ as ``YYYY-MM-DDThh:mm:ss``, with optional fractional seconds."""
    text = replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))
    return text if fraction else substring_index(text, ".", 1)


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ssZ`` in UTC, keeping any fractional seconds."""
    return concat(format_timestamp_ntz(to_utc_ntz(timestamp)), lit("Z"))
