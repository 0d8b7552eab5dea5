"""Helpers for the few transformations that run Python code on executors."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripleloom.frames import arrow_schema

Rows = Iterator[dict]

# Rows take at least 10x more memory as Python objects, so decode batches in slices of this size.
_MAX_DECODED_BYTES = 2 * 1024**2


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so they are shipped with the tasks that use them.

    Executors then do not need this package installed. These functions may reference plain constants
    from other modules in the package, but not their functions or classes.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def map_rows(
    df: DataFrame, step: Callable[[Rows], Rows], schema: StructType | str
) -> DataFrame:
    """Apply the generator function ``step`` to each partition's rows, passed in order as dicts."""
    return df.mapInArrow(
        partial(_map_arrow_batches, step=step, schema=arrow_schema(schema)), schema
    )


def _arrow_to_python(column: pa.Array) -> Sequence:
    """Convert an Arrow array to Python values, via NumPy for strings and their lists (10x faster)."""
    item_type = column.type.value_type if pa.types.is_list(column.type) else column.type
    if pa.types.is_string(item_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _map_arrow_batches(
    batches: Iterator[pa.RecordBatch], step: Callable[[Rows], Rows], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    decoded_rows = []

    def decode_rows() -> Rows:
        for batch in batches:
            column_names = batch.schema.names
            rows_per_slice = max(
                1, batch.num_rows * _MAX_DECODED_BYTES // max(1, batch.nbytes)
            )
            for offset in range(0, batch.num_rows, rows_per_slice):
                columns = map(
                    _arrow_to_python, batch.slice(offset, rows_per_slice).columns
                )
                decoded_rows[:] = (
                    dict(zip(column_names, row)) for row in zip(*columns)
                )
                yield from decoded_rows

    results = []
    for result in step(decode_rows()):
        results.append(result)
        if len(results) >= len(decoded_rows):
            yield pa.RecordBatch.from_pylist(results, schema)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results, schema)
