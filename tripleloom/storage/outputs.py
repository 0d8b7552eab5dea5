"""The output location of a job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripleloom.storage import files, scratch
from tripleloom.storage.graphs import StoredGraph
from tripleloom.storage.statistics import StoredStatistics
from tripleloom.storage.versions import VersionedFolder


class Outputs:
    """Named outputs under one base location, which defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location) if location else scratch.new_scratch_path(spark, "run")
        )

    def path(self, name: str) -> str:
        return files.join_path(self.location, name)

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def graph(self, name: str = "graph") -> StoredGraph:
        return StoredGraph(self.folder(name))

    def statistics(self, graph_name: str = "graph") -> StoredStatistics:
        return StoredStatistics(
            self.graph(graph_name), self.path(f"{graph_name}_tallies")
        )

    def quarantine(self, name: str) -> VersionedFolder:
        """Return the folder for rejected input records and their rejection reasons."""
        return self.folder(f"quarantine/{name}")
