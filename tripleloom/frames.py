"""Helpers for tracking distinct DataFrames, converting schemas to Arrow and loading local rows."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_KNOWN_DISTINCT: WeakSet[DataFrame] = WeakSet()


def mark_distinct(df: DataFrame) -> DataFrame:
    """Mark this DataFrame instance as duplicate-free. Derived DataFrames don't inherit the mark."""
    _KNOWN_DISTINCT.add(df)
    return df


def may_have_duplicates(df: DataFrame) -> bool:
    return df not in _KNOWN_DISTINCT


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Embed the rows in the plan as a local relation. Uses Arrow to avoid starting Python workers."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)
