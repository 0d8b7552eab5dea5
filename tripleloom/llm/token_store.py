"""Binary storage for a tokenized corpus, giving trainers random access to short documents.

Each document is compressed independently. Short documents compress poorly on their own, so all
share one zstandard dictionary, trained on serialized token id arrays. A store directory contains::

    dictionary.zstd   the dictionary; empty if the corpus is too small to train one
    shard-*.tok       documents sorted by ascending id; see :mod:`tripleloom.llm.token_shards`
    manifest/         Parquet, one row per shard: file name, doc_id range and starting token offset

Every task attempt writes to a unique file name, and only files listed in the manifest are part of
the store. The manifest is written last, so a lost executor or an aborted job never leaves a partial
store that looks complete. Executors access the directory through ``pyarrow.fs``, which takes
credentials from their environment rather than from the session's Hadoop configuration.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, octet_length, xxhash64

from tripleloom.frames import create_local_df
from tripleloom.llm.batches import (
    Batches,
    as_strings,
    rebatch_by_size,
    list_array,
    get_or_build_on_worker,
    small_batches,
)
from tripleloom.llm.corpus import hash_sample, select_texts_with_id, compute_num_tasks
from tripleloom.llm.piece_encoder import PieceEncoder
from tripleloom.llm.token_shards import (
    ShardReader,
    resolve_filesystem,
    serialize_ids,
    write_shard,
)
from tripleloom.sources.vocabularies import broadcast_file
from tripleloom.storage import files
from tripleloom.storage.versions import VersionedFolder

MAX_DICTIONARY_BYTES = 16 * 1024**2
_DICTIONARY = "dictionary.zstd"
_MANIFEST = "manifest"
_SHARD_SCHEMA = (
    "name string, first_doc_id long, last_doc_id long, documents long, tokens long"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long, dictionary_sha256 string"


@dataclass(frozen=True)
class StoreConfig:
    """Settings for writing a token store.

    ``end_id`` is appended to every document. Each shard holds about ``shard_text_bytes`` of text.

    The dictionary targets short documents. It is trained on at most ``sample_documents`` documents,
    sampled by id hash from those no larger than ``sample_text_bytes``.
    """

    end_id: int = 0
    shard_text_bytes: int = 128 * 1024**2
    dictionary_bytes: int = 110 * 1024
    sample_documents: int = 2_000
    sample_text_bytes: int = 4_096
    level: int = 3

    def __post_init__(self):
        if not 0 <= self.end_id < 2**31 or self.dictionary_bytes > MAX_DICTIONARY_BYTES:
            raise ValueError("end_id or dictionary_bytes is out of range")


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    location: str

    @classmethod
    def publish(
        cls,
        folder: VersionedFolder,
        docs: DataFrame,
        tokenizer_file: str,
        layout: StoreConfig = StoreConfig(),
    ) -> TokenStore:
        """Write a store as the folder's next version.

        The previous version stays current until the write completes.
        """

        def write_version(path: str) -> None:
            cls(folder.spark, path).write(docs, tokenizer_file, layout)

        return cls(folder.spark, folder.replace_with(write_version))

    @classmethod
    def current(cls, folder: VersionedFolder) -> TokenStore:
        """Return the latest store published to ``folder``."""
        if not (paths := folder.current_paths()):
            raise FileNotFoundError(
                f"No token store was published to {folder.location}."
            )
        return cls(folder.spark, paths[-1])

    def write(
        self, docs: DataFrame, tokenizer_file: str, layout: StoreConfig = StoreConfig()
    ) -> None:
        """Tokenize the full texts with a ``tokenizers`` file and write the store, at most once.

        A null or empty text is stored as just the end id. Rows with duplicate ids are all kept,
        ordered by text hash. Rows with a null id cannot be ordered and are dropped.
        """
        if files.exists(self.spark, files.join_path(self.location, _MANIFEST)):
            raise FileExistsError(f"There is a token store at {self.location} already.")
        folder = files.make_folder(self.spark, self.location)
        tokenizer = broadcast_file(self.spark, tokenizer_file)
        texts_df = select_texts_with_id(docs)
        is_short = octet_length("text") <= layout.sample_text_bytes
        total_bytes_expr = expr(
            "coalesce(sum(64 + coalesce(octet_length(text), 0)), 0)"
        )
        total_bytes, num_short_texts = texts_df.agg(
            total_bytes_expr, count_if(is_short)
        ).first()
        sample_df = hash_sample(
            texts_df.where(is_short), num_short_texts, layout.sample_documents
        )
        dictionary = _train_dictionary(sample_df, tokenizer, layout)
        filesystem, path = resolve_filesystem(files.join_path(folder, _DICTIONARY))
        with filesystem.open_output_stream(path, compression=None) as file:
            file.write(dictionary)

        sort_keys = "doc_id", xxhash64("text")
        num_tasks = compute_num_tasks(self.spark, total_bytes, layout.shard_text_bytes)
        sorted_df = texts_df.repartitionByRange(
            num_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        dictionary_bc = self.spark.sparkContext.broadcast(dictionary)
        write_fn = partial(
            _write_partition_shard,
            folder=folder,
            tokenizer=tokenizer,
            dictionary=dictionary_bc,
            layout=layout,
        )
        with small_batches(self.spark):
            # Safe to collect: one small row per task, less than Spark's own per-task metadata.
            shards = sorted(sorted_df.mapInArrow(write_fn, _SHARD_SCHEMA).collect())
        token_offsets = np.cumsum([0, *(shard.tokens for shard in shards)]).tolist()
        digest = hashlib.sha256(dictionary).hexdigest()
        rows = [(*shard, start, digest) for shard, start in zip(shards, token_offsets)]
        manifest_df = create_local_df(self.spark, rows, _MANIFEST_SCHEMA).coalesce(1)
        manifest_df.write.parquet(files.join_path(folder, _MANIFEST))

    def manifest(self) -> DataFrame:
        location = files.join_path(self.location, _MANIFEST)
        files.require_exists(self.spark, location)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(location)

    def read(self, *, packed: bool = False) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

        With ``packed``, ``ids`` is a single binary value of little-endian 32-bit integers.
        """
        folder = files.qualify_path(self.spark, self.location)
        shards_df = self.manifest().select("name", "start")
        dictionary_bc = self.spark.sparkContext.broadcast(self._dictionary())
        read_fn = partial(
            _read_shards, folder=folder, dictionary=dictionary_bc, packed=packed
        )
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return shards_df.repartition(max(1, shards_df.count())).mapInArrow(
            read_fn, schema
        )

    def fetch(self, doc_id: int) -> list[int] | None:
        """Return one document's token ids, or None if it is not in the store.

        Uses the shard's index to read only that document's frame.
        """
        in_id_range = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        shard = self.manifest().where(in_id_range).orderBy("start").first()
        if shard is None:
            return None
        with _open(files.qualify_path(self.spark, self.location), shard.name) as file:
            reader = ShardReader(file, self._dictionary())
            rows = reader.rows_of(doc_id)
            matches = reader.read(slice(rows.start, min(rows.stop, rows.start + 1)))
        return matches[0].tolist() if matches else None

    def _dictionary(self) -> bytes:
        with _open(files.qualify_path(self.spark, self.location), _DICTIONARY) as file:
            return file.read(MAX_DICTIONARY_BYTES)


def _open(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(f"{folder}/{name}")
    return filesystem.open_input_file(path)


class _DocumentEncoder:
    def __init__(self, tokenizer: Broadcast, layout: StoreConfig):
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoder = get_or_build_on_worker(tokenizer, PieceEncoder)
        self._end = np.array([layout.end_id], np.uint32)
        self.id_bytes = 2 if max(self._encoder.largest_id, layout.end_id) < 2**16 else 4

    def documents(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in rebatch_by_size(batches):
            encoded = self._encoder.encode(as_strings(chunk["text"]))
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
                yield doc_id, np.concatenate([ids, self._end])


def _train_dictionary(
    sample_df: DataFrame, tokenizer: Broadcast, layout: StoreConfig
) -> bytes:
    train_fn = partial(_train_dictionary_partition, tokenizer=tokenizer, layout=layout)
    return b"".join(
        row.content
        for row in sample_df.mapInArrow(train_fn, "content binary").collect()
    )


def _train_dictionary_partition(
    batches: Batches, tokenizer: Broadcast, layout: StoreConfig
) -> Batches:
    encoder = _DocumentEncoder(tokenizer, layout)
    samples = [
        serialize_ids(ids, encoder.id_bytes) for _, ids in encoder.documents(batches)
    ]
    dict_size = min(layout.dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(
            dict_size, samples, k=200, d=6, level=layout.level
        )
    except zstandard.ZstdError:
        return
    yield pa.record_batch({"content": [dictionary.as_bytes()]})


def _write_partition_shard(
    batches: Batches,
    folder: str,
    tokenizer: Broadcast,
    dictionary: Broadcast,
    layout: StoreConfig,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
    encoder = _DocumentEncoder(tokenizer, layout)
    documents = encoder.documents(chain([first_batch], batches))
    del first_batch
    index = write_shard(
        f"{folder}/{name}", documents, dictionary.value, encoder.id_bytes, layout.level
    )
    shard_metadata = {
        "name": name,
        "first_doc_id": int(index["doc_id"][0]),
        "last_doc_id": int(index["doc_id"][-1]),
        "documents": len(index),
        "tokens": int(index["ids"].sum()),
    }
    yield pa.RecordBatch.from_pylist([shard_metadata])


def _read_shards(
    batches: Batches, folder: str, dictionary: Broadcast, packed: bool
) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(folder, shard["name"]) as file:
            reader = ShardReader(file, dictionary.value)
            for rows in reader.portions():
                documents = reader.read(rows)
                token_counts = [len(ids) for ids in documents]
                if packed:
                    ids = pa.array(
                        [serialize_ids(ids, 4) for ids in documents], pa.binary()
                    )
                else:
                    ids = list_array(
                        np.concatenate(documents).astype(np.int32), token_counts
                    )
                yield pa.record_batch(
                    {
                        "doc_id": reader.index["doc_id"][rows],
                        "start": shard["start"] + reader.id_offsets[rows],
                        "n_tokens": token_counts,
                        "ids": ids,
                    }
                )
