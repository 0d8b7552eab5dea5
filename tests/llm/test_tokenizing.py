import re
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, split, xxhash64

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, with_clashes
from tests.support import row_multiset, get_physical_plan, read_table_rows
from tripleloom.frames import create_local_df
from tripleloom.llm import jobs
from tripleloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, split_at_token_boundaries
from tripleloom.llm.corpus import hash_sample
from tripleloom.llm.piece_encoder import PieceEncoder
from tripleloom.llm.token_shards import CorruptShardError, ShardReader
from tripleloom.llm.token_store import StoreConfig, TokenStore
from tripleloom.sources.vocabularies import resolve_vocabulary_path
from tripleloom.storage.versions import VersionedFolder

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 \u3000aZ1.'é漢😀’\u0301",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(resolve_vocabulary_path(jobs.MULTILINGUAL_RANKS_FILE))


@pytest.fixture(scope="module")
def piece_encoder():
    return PieceEncoder(
        Path(resolve_vocabulary_path(jobs.STORE_TOKENIZER_FILE)).read_bytes()
    )


def stored(
    spark, docs, folder, layout=StoreConfig(), name=jobs.STORE_TOKENIZER_FILE
) -> TokenStore:
    store = TokenStore(spark, str(folder))
    store.write(docs, resolve_vocabulary_path(name), layout)
    return store


@settings(max_examples=500, deadline=None)
@given(
    TRICKY_TEXTS,
    st.sampled_from(["", " " * 1100, "\n" * 1100]),
    TRICKY_TEXTS,
    st.integers(1, 9),
)
def test_splitting_at_token_boundaries_preserves_pretokenization(
    prefix, whitespace, suffix, chunk_size
):
    text = prefix + whitespace + suffix
    matches = [
        match
        for chunk in split_at_token_boundaries(text, chunk_size)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


@settings(max_examples=500, deadline=None)
@given(st.lists(TRICKY_TEXTS | st.text(), min_size=1, max_size=4))
def test_cached_piece_encoding_matches_reference(piece_encoder, texts):
    assert [ids.tolist() for ids in piece_encoder.encode(texts)] == list(
        map(brute_force.token_ids, texts)
    )


def test_small_cache_does_not_change_token_ids(sample_dir, monkeypatch):
    monkeypatch.setattr("tripleloom.llm.piece_encoder.CACHE_SLOTS", 16)
    monkeypatch.setattr("tripleloom.llm.piece_encoder.CACHED_IDS", 3000)
    encoder = PieceEncoder(
        Path(resolve_vocabulary_path(jobs.STORE_TOKENIZER_FILE)).read_bytes()
    )
    similar_words = [
        f" {'a' * size}{suffix}"
        for size in range(5, 18)
        for suffix in ("", "b", "\0", "\0\0")
    ] * 2
    for text in similar_words + [
        row["text"] for row in read_table_rows(sample_dir, "documents")
    ]:
        assert encoder.encode([text])[0].tolist() == brute_force.token_ids(text)


def test_encoding_matches_tiktoken_without_shuffle(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  42 words,\n\n  no more. " * 100_000,
        "a" + " " * 50_000 + "b",
    ]
    result = with_clashes(documents(spark, texts)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    encode = brute_force.tiktoken_encoding(jobs.MULTILINGUAL_RANKS_FILE).encode_ordinary
    assert collect_by_id(result) == {
        doc_id: {"ids": encode(text or "")} for doc_id, text in enumerate(texts)
    }
    assert "Exchange" not in get_physical_plan(result)


def test_long_character_runs_round_trip(spark, codec):
    texts = [
        "a" + " " * 3_000_000 + "b",
        "\n" * 2_000_000,
        "x" * 2_000_000,
        "漢。" * 300_000,
    ]
    matches_input = codec.decode(codec.encode("text")) == col("text").cast("binary")
    assert documents(spark, texts).where(matches_input).count() == len(texts)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, codec):
    lead_byte_id = brute_force.tiktoken_encoding(
        jobs.MULTILINGUAL_RANKS_FILE
    ).encode_single_token(b"\xc3")
    ids_df = create_local_df(
        spark,
        [([lead_byte_id],), ([],), (None,), ([None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    decoded = ids_df.select(codec.decode("ids")).toArrow()[0].to_pylist()
    assert decoded == [b"\xc3", b"", b"", None, None, None]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        invalid_df.select(codec.round_trip("text")["decoded"]).first()[0]
        == "a\ufffd".encode()
    )


@pytest.mark.parametrize(
    "name, end_id", [(jobs.STORE_TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_store_round_trips_edge_case_rows_in_id_order(spark, tmp_path, name, end_id):
    rows = [(7 - i * 2**40, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(9, "twice"), (9, "twice"), (8, "A long text, whole. " * 120_000)]
    docs = with_clashes(documents(spark, [*rows, (None, "no id")]))
    store = stored(
        spark, docs, tmp_path / "a store%20", StoreConfig(end_id=end_id), name
    )
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*brute_force.token_ids(text, name), end_id]
        expected.append(
            {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        )
        start += len(ids)
    assert store.read().toArrow().sort_by("start").to_pylist() == expected
    assert [store.fetch(9), store.fetch(7), store.fetch(6)] == [
        expected[-1]["ids"],
        [end_id],
        None,
    ]


def test_dictionary_improves_compression_of_short_documents(
    spark, sample_dir, tmp_path
):
    lines_df = jobs.documents(spark, sample_dir).select(
        "doc_id", explode(split("text", "\n")).alias("text")
    )
    sizes = []
    for name, config in (
        ("with", StoreConfig()),
        ("without", StoreConfig(sample_documents=0)),
    ):
        stored(spark, lines_df, tmp_path / name, config)
        sizes.append(
            sum(path.stat().st_size for path in (tmp_path / name).glob("*.tok"))
        )
    assert sizes[0] < 0.85 * sizes[1]


def test_detects_corrupt_shards_and_ignores_orphan_files(spark, tmp_path):
    docs = documents(spark, ["Some words to store."])
    store = stored(spark, docs, tmp_path)
    (shard,) = (path.read_bytes() for path in tmp_path.glob("*.tok"))
    (tmp_path / "shard-00000000-lost.tok").write_bytes(shard[:50])
    assert store.read().count() == 1
    bit_flipped = shard[:56] + bytes([shard[56] ^ 1]) + shard[57:]
    for content, dictionary in (
        (shard, b"other"),
        (shard[:-3], b""),
        (b"", b""),
        (bit_flipped, b""),
    ):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(content), dictionary).read(slice(1))
    with pytest.raises(FileExistsError):
        stored(spark, docs, tmp_path)


def test_publish_updates_current_version_only_on_success(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    tokenizer_path = resolve_vocabulary_path(jobs.STORE_TOKENIZER_FILE)
    with pytest.raises(FileNotFoundError):
        TokenStore.current(folder)
    for text in ("first", "second"):
        TokenStore.publish(folder, documents(spark, [text]), tokenizer_path)
    with pytest.raises(FileNotFoundError):
        TokenStore.publish(
            folder, documents(spark, ["third"]), str(tmp_path / "missing.json")
        )
    assert TokenStore.current(folder).fetch(0) == [*brute_force.token_ids("second"), 0]


def test_hash_sample_prefilters_rows_across_many_partitions(spark):
    ids_df = spark.range(10**6, numPartitions=1000).toDF("doc_id")
    sample_df = hash_sample(ids_df, 10**6, 2000)
    (threshold,) = re.findall(r"xxhash64\(.*\) < (-\d+)", get_physical_plan(sample_df))
    prefiltered_df = ids_df.coalesce(8).where(xxhash64("doc_id") < int(threshold))
    assert 2000 <= prefiltered_df.count() < 2500
    assert row_multiset(sample_df) == row_multiset(
        ids_df.coalesce(8).orderBy(xxhash64("doc_id")).limit(2000)
    )
