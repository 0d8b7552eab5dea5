"""Versioned output folders with atomic overwrite and append.

Every write goes to a new numbered subfolder and is committed only once its ``_SUCCESS`` marker
exists. A failed job therefore leaves the previous data intact, and a job can read an output while
writing its next version. Nothing is ever deleted. Each folder supports one writer at a time.

For external readers, the ``_CURRENT`` file lists the active version subfolders.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tripleloom.frames import create_local_df
from tripleloom.storage import files
from tripleloom.storage.scratch import find_compaction_start

_VERSION_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?P<label>full|added|batch\d+|since\d+)"
)
_FULL = "full"
_ADDED = "added"
_BATCH = "batch"
_SINCE = "since"
CURRENT_POINTER_FILE = "_CURRENT"
MAX_ADDITIONS = 8
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class VersionedFolder:
    """A dataset made up of the latest full version and all versions appended after it."""

    spark: SparkSession
    location: str
    last_version: float = math.inf
    """Upper bound for time travel reads. Later versions are ignored."""

    def replace(self, writer: DataFrameWriter) -> str:
        """Write a full version that supersedes all earlier ones, and return its path."""
        return self._write(writer, _FULL)

    def replace_with(self, write_files: Callable[[str], None]) -> str:
        """Like :meth:`replace`, but with a callback that writes its files under the given path."""
        path = self._next_path(_FULL)
        write_files(path)
        files.write_marker(self.spark, files.join_path(path, "_SUCCESS"))
        self._write_pointer()
        return path

    def replace_as(self, operation_id: str, writer: DataFrameWriter) -> str:
        """Like :meth:`replace`, but atomically record ``operation_id`` for :meth:`has_done`."""

        def write_files(path: str) -> None:
            writer.option(_SUCCESS_MARKER_CONF, "false").save(path)
            files.write_marker(
                self.spark, self._receipt(operation_id), path.rpartition("/")[2]
            )

        return self.replace_with(write_files)

    def has_done(self, operation_id: str) -> bool:
        version = _VERSION_PATTERN.fullmatch(
            files.read_marker(self.spark, self._receipt(operation_id))
        )
        return bool(version) and self._is_complete(version)

    def append(self, writer: DataFrameWriter) -> str:
        """Append the data as a new version and return its path."""
        return self._write(writer, _ADDED)

    def replace_since(self, path: str, writer: DataFrameWriter) -> str:
        """Write one version that supersedes the active append at ``path`` and all later ones."""
        version = _VERSION_PATTERN.fullmatch(path.rpartition("/")[2])
        return self._write(writer, f"{_SINCE}{_get_oldest_covered_version(version)}")

    def append_batch(self, writer: DataFrameWriter, batch_id: int) -> bool:
        """Append a streaming micro-batch, unless it is a replay of the last committed batch."""
        label = f"{_BATCH}{batch_id}"
        batches = (v for v in self._newest_first() if v["label"].startswith(_BATCH))
        last_batch = next(filter(self._is_complete, batches), None)
        if last_batch and last_batch["label"] == label:
            return False
        self._write(writer, label)
        return True

    def combine_additions(
        self,
        schema: StructType | str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_additions: int = MAX_ADDITIONS,
    ) -> None:
        """Compact the most recent Parquet appends when there are more than ``max_additions``.

        Compaction is size-tiered to limit write amplification: a large append is skipped until
        later ones add up to its size.
        """
        append_paths = self.current_paths()[self.has_full_version() :]
        if len(append_paths) > max_additions:
            sizes = [
                files.get_file_count_and_size(self.spark, path)[1]
                for path in append_paths
            ]
            paths_to_compact = append_paths[find_compaction_start(sizes) :]
            compacted_df = transform(
                self.spark.read.schema(schema).parquet(*paths_to_compact)
            )
            self.replace_since(
                paths_to_compact[0], compacted_df.write.format("parquet")
            )

    def current_paths(self) -> list[str]:
        """Return the paths of the active versions, oldest first."""
        paths, oldest_covered = [], math.inf
        for version in self._newest_first():
            if int(version["number"]) < oldest_covered and self._is_complete(version):
                paths.append(files.join_path(self.location, version.string))
                oldest_covered = _get_oldest_covered_version(version)
        return paths[::-1]

    def has_full_version(self) -> bool:
        return any(
            v["label"] == _FULL and self._is_complete(v) for v in self._newest_first()
        )

    def read(self, schema: StructType | str, file_format: str = "parquet") -> DataFrame:
        """Return the current data. Later writes do not affect the returned DataFrame."""
        paths = self.current_paths()
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).format(file_format).load(paths)

    def _receipt(self, operation_id: str) -> str:
        return files.join_path(
            self.location, f"_done/{hashlib.sha256(operation_id.encode()).hexdigest()}"
        )

    def _newest_first(self) -> list[re.Match]:
        versions = map(
            _VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.location)
        )
        visible_versions = (
            v for v in versions if v and int(v["number"]) <= self.last_version
        )
        return sorted(visible_versions, key=lambda version: -int(version["number"]))

    def _is_complete(self, version: re.Match) -> bool:
        return files.exists(
            self.spark, files.join_path(self.location, f"{version.string}/_SUCCESS")
        )

    def _write(self, writer: DataFrameWriter, label: str) -> str:
        path = self._next_path(label)
        writer.option(_SUCCESS_MARKER_CONF, "true").save(path)
        self._write_pointer()
        return path

    def _next_path(self, label: str) -> str:
        if self.last_version < math.inf:
            raise ValueError(
                f"An earlier state of {self.location} cannot be written to"
            )
        versions = self._newest_first()
        next_number = int(versions[0]["number"]) + 1 if versions else 1
        return files.join_path(self.location, f"v{next_number:06d}-{label}")

    def _write_pointer(self) -> None:
        manifest = "".join(
            f"{path.rpartition('/')[2]}\n" for path in self.current_paths()
        )
        files.write_marker(
            self.spark, files.join_path(self.location, CURRENT_POINTER_FILE), manifest
        )


def _get_oldest_covered_version(version: re.Match) -> int:
    """Return the lowest version number this version supersedes, or its own for a plain append."""
    if version["label"].startswith(_SINCE):
        return int(version["label"].removeprefix(_SINCE))
    return 0 if version["label"] == _FULL else int(version["number"])
