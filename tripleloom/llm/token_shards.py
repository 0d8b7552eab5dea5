"""Binary shard format for token ids, with random access to individual documents.

All integers are little-endian::

    header  "TOKZSTD1", bytes per id (uint32), SHA-256 of the zstandard dictionary (32 bytes)
    frames  per document: its token ids as one zstandard frame compressed with that dictionary
    index   per document: doc_id (int64), frame offset, frame size, token count (uint64 each)
    footer  byte offset of the index (uint64)
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

from tripleloom.llm.arrays import lengths_to_offsets, portions

MAGIC = b"TOKZSTD1"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u8"), ("ids", "<u8")]
)
_HEADER, _FOOTER = "<8sI32s", "<Q"
_IDS_PER_READ = 1024**2


class CorruptShardError(ValueError):
    """The file is not a token shard, is corrupt, or was written with a different dictionary."""


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or absolute path to a PyArrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def serialize_ids(ids: np.ndarray, id_bytes: int) -> bytes:
    return ids.astype(f"<u{id_bytes}").tobytes()


def write_shard(
    location: str,
    documents: Iterable[tuple[int, np.ndarray]],
    dictionary: bytes,
    id_bytes: int,
    level: int,
) -> np.ndarray:
    """Stream ``(doc_id, token_ids)`` pairs to a shard file in input order and return its index."""
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    filesystem, path = resolve_filesystem(location)
    index_bytes = bytearray()
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1024**2
    ) as file:
        offset = file.write(
            struct.pack(_HEADER, MAGIC, id_bytes, hashlib.sha256(dictionary).digest())
        )
        for doc_id, ids in documents:
            frame = compressor.compress(serialize_ids(ids, id_bytes))
            index_bytes += struct.pack("<qQQQ", doc_id, offset, len(frame), len(ids))
            offset += file.write(frame)
        file.write(index_bytes + struct.pack(_FOOTER, offset))
    return np.frombuffer(index_bytes, INDEX_ENTRY_DTYPE)


class ShardReader:
    """Reader for an open shard file. Validates the file layout and the dictionary checksum."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes):
        header_size = struct.calcsize(_HEADER)
        footer_size = struct.calcsize(_FOOTER)
        index_end = file.size() - footer_size
        if index_end < header_size:
            raise CorruptShardError("The file is too short for a token shard.")
        magic, id_bytes, digest = struct.unpack(_HEADER, file.read_at(header_size, 0))
        (index_start,) = struct.unpack(_FOOTER, file.read_at(footer_size, index_end))
        index_size = index_end - index_start
        if magic != MAGIC or index_size < 0 or index_size % INDEX_ENTRY_DTYPE.itemsize:
            raise CorruptShardError("The file is not a complete token shard.")
        if digest != hashlib.sha256(dictionary).digest():
            raise CorruptShardError("The shard was written with another dictionary.")
        self.index = np.frombuffer(
            file.read_at(index_size, index_start), INDEX_ENTRY_DTYPE
        )
        self.id_offsets = lengths_to_offsets(self.index["ids"])
        self._file, self._id_type = file, f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def rows_of(self, doc_id: int) -> slice:
        """Return the slice of index rows that match ``doc_id``."""
        return slice(
            *(
                self.index["doc_id"].searchsorted(doc_id, side)
                for side in ("left", "right")
            )
        )

    def portions(self) -> Iterator[slice]:
        return portions(self.index["ids"], _IDS_PER_READ)

    def read(self, rows: slice) -> list[np.ndarray]:
        """Return the token ids of consecutive documents, using one range read of their frames."""
        entries = self.index[rows]
        if not len(entries):
            return []
        bounds = lengths_to_offsets(entries["size"]).tolist()
        frames = memoryview(self._file.read_at(bounds[-1], int(entries["offset"][0])))
        try:
            data = [
                self._decompressor.decompress(frames[a:b])
                for a, b in zip(bounds, bounds[1:])
            ]
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"A document's frame is damaged: {error}"
            ) from error
        return [np.frombuffer(ids, self._id_type) for ids in data]
