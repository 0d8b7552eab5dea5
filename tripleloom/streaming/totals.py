"""Streaming aggregations that maintain a stored table of running totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripleloom.model import TRIPLE_COLUMNS
from tripleloom.operators import accounting
from tripleloom.operators.graphs import filter_complete_rows
from tripleloom.storage.keyed import UpsertTable
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import snapshot
from tripleloom.streaming import core


def running_predicate_counts(triples: DataFrame) -> DataFrame:
    """Return running counts of distinct ``messages`` and distinct ``triples`` per ``predicate``."""
    dedup_keys = array(
        struct(
            lit(True).alias("is_message"), core.fingerprint("arrival_id").alias("key")
        ),
        struct(
            lit(False).alias("is_message"),
            core.fingerprint(*TRIPLE_COLUMNS).alias("key"),
        ),
    )
    keyed_df = filter_complete_rows(triples).select(
        col("p").alias("predicate"), inline(dedup_keys)
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .groupBy("predicate")
        .agg(
            expr("count_if(is_message) AS messages"),
            expr("count_if(NOT is_message) AS triples"),
        )
    )


def running_session_tokens(
    requests: DataFrame, max_tokens: int = accounting.DEFAULT_MAX_TOKENS
) -> DataFrame:
    """Return running request and token totals per session.

    Tokens are counted first, so the request text is never shuffled.
    """
    usage_df = accounting.with_usage(requests, max_tokens)
    counts_df = usage_df.select("request_id", "session_id", *accounting.USAGE_COLUMNS)
    return accounting.aggregate_usage(
        counts_df.dropDuplicates(["request_id"]), ["session_id"]
    )


@dataclass(frozen=True)
class TotalsTable:
    """The stored result of a streaming aggregation grouped by ``key``.

    Each micro-batch upserts only the totals that changed, and reads return the latest row per key.
    A replayed batch writes the same totals again, so nothing is double counted.
    """

    outputs: Outputs
    name: str
    totals: DataFrame
    key: str

    def keep_current(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` if it is unset."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates = snapshot(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            if updates.rows:
                self._table().upsert(updates.frame)

        return core.start(
            self.totals, write_batch, self.outputs, self.name, every, "update"
        )

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        return self._table().read().drop("batch_id")

    def compact(self) -> None:
        """Rewrite the table with only the latest totals. Run only while the query is stopped."""
        self._table().compact()

    def _table(self) -> UpsertTable:
        schema = StructType(list(self.totals.schema)).add("batch_id", "long")
        return UpsertTable(self.outputs.folder(self.name), schema, self.key, "batch_id")
