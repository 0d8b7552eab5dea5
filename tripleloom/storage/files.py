"""Path and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

MAX_TEXT_BYTES = 64 * 1024**2


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_path(location: str, name: str) -> str:
    return f"{str(location).rstrip('/')}/{name}"


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def require_exists(spark: SparkSession, location: str) -> None:
    """Fail fast with ``FileNotFoundError`` if an input location does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"Input location does not exist: {location}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of an existing location, usable from any session."""
    require_exists(spark, location)
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return qualify_path(spark, location)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def get_file_count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files at a location and their total size in bytes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def walk(spark: SparkSession, location: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's relative path and size. A single file yields its own name."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stack = [("", path)]
    while stack:
        prefix, path = stack.pop()
        for status in file_system.listStatus(path):
            relative_path = prefix + (path := status.getPath()).getName()
            if status.isDirectory():
                stack.append((f"{relative_path}/", path))
            else:
                yield relative_path, status.getLen()


def folder_depth(spark: SparkSession, location: str) -> int:
    """Return the number of path segments of a folder, or of a file's parent folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return status.getPath().depth() - (0 if status.isDirectory() else 1)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    require_exists(spark, location)
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.getFileStatus(path).getLen() > MAX_TEXT_BYTES:
        raise ValueError(f"{location} is larger than {MAX_TEXT_BYTES} bytes")
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_range(spark: SparkSession, location: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes starting at ``offset``, or fewer at the end of the file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a marker file. Returns an empty string if it is missing or its write was interrupted."""
    return read_text(spark, location) if exists(spark, location) else ""


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker file, used to store metadata alongside outputs."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
