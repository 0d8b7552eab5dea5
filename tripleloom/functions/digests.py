"""Standard hash functions for plain strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import md5, sha1, sha2

from tripleloom.functions import values

ALGORITHMS = {
    "md5": md5,
    "sha1": sha1,
    "sha256": lambda text: sha2(text, 256),
    "sha384": lambda text: sha2(text, 384),
    "sha512": lambda text: sha2(text, 512),
}


def digest(term: Column, algorithm: str) -> Column:
    """Return the lowercase hex digest of a plain string's UTF-8 bytes, or null for other terms."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown digest {algorithm!r}; choose from {', '.join(ALGORITHMS)}"
        )
    return ALGORITHMS[algorithm](values.plain_string(term))
