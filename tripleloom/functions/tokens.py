"""Token counting with the GPT-2 byte-pair encoding (BPE) vocabulary."""

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws

from tripleloom.sources.vocabularies import read_vocabulary, resolve_vocabulary_path
from tripleloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_RANK_FILE = "byte_bpe_50k.tiktoken"
# GPT-2 pre-tokenization pattern. Each match is encoded independently.
_SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"
)
# tiktoken overflows its stack on a very long whitespace run, unless the run ends the text. A
# pre-token always ends before a run's last character, so splitting there preserves the count.
_SPACE = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_WHITESPACE = re.compile(f"(?<={_SPACE})(?={_SPACE}(?!{_SPACE}).)")
_LONG_TEXT_CHARS = 100_000


@lru_cache(maxsize=1)
def _broadcast_encoding(context: SparkContext, rank_file: str) -> Broadcast:
    entries = map(bytes.split, read_vocabulary(rank_file).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "counting", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return context.broadcast(encoding)


def _count(encoding: tiktoken.Encoding, text: str) -> int:
    chunks = (
        _BEFORE_LAST_WHITESPACE.split(text) if len(text) > _LONG_TEXT_CHARS else [text]
    )
    return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def token_count(*texts: Column | str, tokenizer_dir: str | None = None) -> Column:
    """Count the tokens in ``texts``, concatenated without a separator. Nulls count as empty.

    Special tokens are encoded as ordinary text. Duplicates within a batch are encoded once. The
    vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` directory.
    """
    rank_file = resolve_vocabulary_path(_RANK_FILE, tokenizer_dir)
    encoding = _broadcast_encoding(SparkSession.active().sparkContext, rank_file)

    def _count_tokens(batch: pa.Array) -> pa.Array:
        dict_array = batch.dictionary_encode()
        counts = [
            _count(encoding.value, text) for text in dict_array.dictionary.to_pylist()
        ]
        return pa.array(counts, pa.int64()).take(dict_array.indices)

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in a downstream filter.
    count_udf = arrow_udf(_count_tokens, "bigint").asNondeterministic()
    return count_udf(concat_ws("", *texts))
