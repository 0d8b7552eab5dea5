"""A merge-on-read table whose write cost is proportional to the number of changed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tripleloom.storage.versions import VersionedFolder


@dataclass(frozen=True)
class UpsertTable:
    """Appends changed rows; reads return the row with the highest ``progress`` for each ``key``.

    Appended versions are compacted as they accumulate, which also drops their superseded rows.
    """

    folder: VersionedFolder
    schema: StructType | str
    key: str
    progress: str

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows atomically."""
        self.folder.append(df.write.format("parquet"))
        self.folder.combine_additions(self.schema, self.newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.newest(self.revisions())

    def revisions(self) -> DataFrame:
        """Scan the table without deduplicating. The result may include superseded rows."""
        return self.folder.read(self.schema)

    def newest(self, revisions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*revisions_df.columns), self.progress).alias("_row")
        return revisions_df.groupBy(self.key).agg(latest_row).select("_row.*")

    def compact(self) -> None:
        """Rewrite the latest rows as a single version."""
        self.folder.replace(self.read().write.format("parquet"))
