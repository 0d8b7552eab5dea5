"""Map the rows of a table to triples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from tripleloom.functions import casts, terms


def triples_from_records(
    records_df: DataFrame, subject: Column, objects: Mapping[str, Column | str]
) -> DataFrame:
    """Build one triple per record and predicate in a single scan, skipping nulls.

    ``subject`` is each record's node identifier as a string. ``objects`` maps predicates to terms,
    or to plain columns, which are cast to literals of the matching datatype. There is no shuffle,
    so duplicate records produce duplicate triples.
    """
    object_values = (
        col(value) if isinstance(value, str) else value for value in objects.values()
    )
    projected_df = records_df.select(
        subject.alias("s"), *(v.alias(f"v{i}") for i, v in enumerate(object_values))
    )
    predicate_objects = []
    for predicate, field in zip(objects, projected_df.schema.fields[1:]):
        term = col(field.name)
        if not isinstance(field.dataType, StructType):
            term = casts.to_literal(term, field.dataType)
        predicate_objects.append(struct(lit(predicate).alias("p"), term.alias("term")))
    return (
        projected_df.select("s", inline(array(*predicate_objects)))
        .where("s IS NOT NULL AND term IS NOT NULL")
        .select("s", "p", *terms.object_columns(col("term")))
    )
