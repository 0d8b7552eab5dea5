"""Parquet tables clustered by key hash, so that key lookups can skip most of the data.

The leading bits of a key's hash are its *block* ID. The bit count grows with the table to keep
blocks small. Rows are sorted by block into small row groups, which Spark can skip using Parquet
statistics and dictionaries. Consecutive blocks share a partition folder, so scans also prune
unrelated partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright, shiftrightunsigned

from tripleloom.frames import create_local_df
from tripleloom.sizing import sort_globally
from tripleloom.storage import files
from tripleloom.storage.versions import VersionedFolder

ROWS_PER_BLOCK = 64
ROWS_PER_GROUP, BYTES_PER_GROUP = 2048, 1024**2
# Each partition folder holds 2**FOLDER_BITS blocks, or about a million rows.
FOLDER_BITS = 14
# Maximum number of IDs a scan filters on. Above it, block pruning falls back to partition pruning,
# and partition pruning to a full scan.
MAX_LISTED = 10_000


def block_bits_for_rows(rows: int) -> int:
    """Return the number of hash bits to use as the block ID for a given row count."""
    return max(1, (rows // ROWS_PER_BLOCK).bit_length())


def prefix(key_hash: Column, bits: int) -> Column:
    return shiftrightunsigned(key_hash, 64 - bits)


@dataclass(frozen=True)
class BlockTable:
    """A hash-clustered table. Lookups return a superset, so callers must filter on exact keys."""

    folder: VersionedFolder
    schema: str
    bits: int

    def write(
        self,
        rows: DataFrame,
        key_hash: Column,
        order: Sequence[Column | str],
        size: int | None = None,
    ) -> None:
        """Write the rows. ``order`` sorts within a block and spreads a hot key across tasks.

        ``size`` is the size in bytes of ``rows``, for input that is not file-backed.
        """
        bucketed_df = rows.withColumn("block", prefix(key_hash, self.bits))
        bucketed_df = bucketed_df.withColumn("folder", shiftright("block", FOLDER_BITS))
        options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.block.size": BYTES_PER_GROUP,
            "parquet.writer.version": "v2",
        }
        writer = sort_globally(
            bucketed_df, ["folder", "block", *order], size
        ).write.format("parquet")
        self.folder.replace(writer.partitionBy("folder").options(**options))

    def read(self) -> DataFrame:
        return self._scan().drop("block")

    def near_hashes(self, hashes: Iterable[int]) -> DataFrame:
        """Read the blocks for a driver-side collection of key hashes."""
        return self._blocks({key_hash % 2**64 >> 64 - self.bits for key_hash in hashes})

    def near(self, keys: DataFrame, key_hash: Column) -> DataFrame:
        """Read the blocks for a DataFrame of keys, which may be arbitrarily large."""
        blocks = keys.select(prefix(key_hash, self.bits).alias("block"))
        if (block_ids := _collect_values_if_small(blocks)) is not None:
            return self._blocks(block_ids)
        folder_ids = _collect_values_if_small(
            blocks.select(shiftright("block", FOLDER_BITS))
        )
        return self._scan(folder_ids).drop("block")

    def _blocks(self, blocks: Collection[int]) -> DataFrame:
        df = self._scan({block >> FOLDER_BITS for block in blocks}, is_selective=True)
        return df.where(isin_numbers("block", blocks)).drop("block")

    def _scan(
        self, folder_ids: Collection[int] | None = None, *, is_selective: bool = False
    ) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, block bigint"
        paths = self.folder.current_paths()
        if folder_ids is not None:
            partition_paths = (
                files.join_path(paths[0], f"folder={n}") for n in sorted(folder_ids)
            )
            paths = [path for path in partition_paths if files.exists(spark, path)]
        if not paths:
            return create_local_df(spark, [], schema)
        # Seeking to a page index or dictionary reads more bytes than these small row groups hold.
        # Only dictionary filtering is worth the cost, and only when it prunes most row groups.
        options = {
            "parquet.filter.columnindex.enabled": False,
            "parquet.filter.dictionary.enabled": is_selective,
        }
        return (
            spark.read.schema(schema).options(**options).parquet(*paths).drop("folder")
        )


def isin_numbers(column: str, numbers: Collection[int]) -> Column:
    """Build an ``IN`` predicate like ``isin``, but without a JVM call per value."""
    in_list = ", ".join(f"{number}L" for number in sorted(numbers))
    return expr(f"{column} IN ({in_list})" if numbers else "false")


def _collect_values_if_small(df: DataFrame) -> list[int] | None:
    values = df.distinct().limit(MAX_LISTED + 1).toArrow()[0].to_pylist()
    return values if len(values) <= MAX_LISTED else None
