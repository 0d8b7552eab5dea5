"""Non-deterministic terms, generated per row or per run.

Spark regenerates them when it recomputes a partition. Checkpoint or write the rows before they are
shuffled or read twice, so that all consumers see the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, expr, rand

from tripleloom.functions import temporal, terms
from tripleloom.vocabulary import XSD


def blank_node() -> Column:
    """Generate a globally unique blank node."""
    return terms.blank(expr("concat('u', replace(uuid(), '-', ''))"))


def uuid_iri() -> Column:
    return terms.iri(expr("uuid()"), "urn:uuid:")


def uuid_string() -> Column:
    return terms.literal(expr("uuid()"))


def random_number() -> Column:
    """Generate a random double literal, uniformly distributed in [0, 1)."""
    return terms.literal(rand().cast("string"), XSD.double)


def now() -> Column:
    """Return the query start time, which is the same for every row."""
    return terms.literal(temporal.format_instant(current_timestamp()), XSD.dateTime)
