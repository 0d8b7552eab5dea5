"""Shared helpers for streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from tripleloom.storage.outputs import Outputs


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, for use as a fixed-size streaming state key."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` query.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is ``None``, the query
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", outputs.path(f"progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
