"""Local tokenizer vocabulary files. They are read on the driver, so executors need no copy."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 * 1024**2


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read the file as bytes, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: over {MAX_FILE_BYTES} bytes"
        )
    return Path(path).read_bytes()


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the file's contents to all executors."""
    return spark.sparkContext.broadcast(read_vocabulary(path))
