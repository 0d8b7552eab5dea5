"""Token counts match the reference libraries regardless of how texts and batches are split."""

import json
import os
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_unique_words,
    with_clashes,
)
from tests.support import row_multiset, get_physical_plan, read_table_rows
from tripleloom.llm import jobs, token_counts
from tripleloom.llm.batches import make_chunked_udf, get_or_build_on_worker
from tripleloom.llm.token_counts import (
    JsonTokenizer,
    SentencePieceTokenizer,
    TokenCounter,
)
from tripleloom.sources.vocabularies import resolve_vocabulary_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *[" "] * 12,
    *"\n\t\r\x0b\x1c\x00\x7f\x85\xa0   　▁́﻿",
    *[
        "the",
        "The",
        "'s",
        "'",
        "ll",
        "12",
        "3",
        ".",
        "?!",
        "é",
        "ΟΔΟΣ",
        "Σ",
        "漢字",
        "かな",
        "😀",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|", "<s>", "</s>", "<unk>"],
]


def make_reference_counter(path: str):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def load_tokenizer(path: str):
    return (SentencePieceTokenizer if path.endswith(".model") else JsonTokenizer)(
        Path(path).read_bytes()
    )


def write_modified_tokenizer(tmp_path, **overrides) -> str:
    definition = (
        json.loads(Path(resolve_vocabulary_path(FILES[0])).read_text("utf-8"))
        | overrides
    )
    (tmp_path / "changed.json").write_text(json.dumps(definition))
    return str(tmp_path / "changed.json")


@pytest.mark.parametrize("name", FILES)
def test_counts_are_independent_of_batch_and_segment_size(name, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_WORDS", 500)
    rng = random.Random(name)
    path = resolve_vocabulary_path(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += EDGE_CASE_TEXTS
    tokenizer = load_tokenizer(path)
    expected = list(map(make_reference_counter(path), texts))
    assert tokenizer.has_safe_boundaries
    for batch_bytes, segment_bytes in ((10**6, 10**5), (300, 7)):
        counts = TokenCounter(tokenizer).count(
            pa.array(texts), batch_bytes, segment_bytes
        )
        assert counts.to_pylist() == expected


def test_tokenizer_batch_size_is_bounded_for_long_text(monkeypatch):
    tokenizer = load_tokenizer(resolve_vocabulary_path(FILES[0]))
    batches = []
    original_lengths = tokenizer.lengths
    monkeypatch.setattr(
        tokenizer,
        "lengths",
        lambda t: batches.append("".join(t)) or original_lengths(t),
    )
    TokenCounter(tokenizer).count(
        pa.array([" ".join(generate_unique_words(1, 20_000)), "short"]), 4096, 512
    )
    sizes = [len(text) for text in batches if len(text) > 100]
    assert max(sizes) <= 4096 and min(sizes[:-1]) > 3000


@pytest.mark.parametrize("separator", ["\n", "\r\n", "\t"])
def test_long_text_without_spaces_is_split_at_line_breaks_and_tabs(
    monkeypatch, separator
):
    path = resolve_vocabulary_path(FILES[0])
    tokenizer, batches = load_tokenizer(path), []
    original_lengths = tokenizer.lengths
    monkeypatch.setattr(
        tokenizer,
        "lengths",
        lambda t: batches.append("".join(t)) or original_lengths(t),
    )
    text = separator.join(
        f"{word}漢字かな。" for word in generate_unique_words(1, 5_000)
    )
    counts = TokenCounter(tokenizer).count(pa.array([text]), 4096, 512)
    assert counts.to_pylist() == [make_reference_counter(path)(text)]
    assert max(len(batch.encode()) for batch in batches) <= 4096


def test_no_safe_boundary_after_whitespace():
    spaces = [*(c for c in map(chr, range(0x10000)) if c.isspace()), "\u180e", "▁"]
    for space in spaces:
        for next_char in " \n":
            assert not token_counts.find_safe_boundaries(
                f"{space}{next_char}x".encode(), True
            ).any()


def test_added_token_with_line_break_is_not_split(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(FILES[0]))
    path = str(tmp_path / "added.json")
    tokenizer.add_tokens(["end\nstart"])
    tokenizer.save(path)
    counts = TokenCounter(load_tokenizer(path)).count(pa.array(["end\nstart"]), 100, 2)
    assert counts.to_pylist() == [1]


def test_cache_distinguishes_words_with_common_prefix():
    path = resolve_vocabulary_path(FILES[0])
    counter = TokenCounter(load_tokenizer(path))
    reference_count = make_reference_counter(path)
    for text in [
        f"x {'a' * n}{suffix}" for n in range(5, 19) for suffix in ("", "q.z", "\0")
    ] * 2:
        assert counter.count(pa.array([text]), 100, 100).to_pylist() == [
            reference_count(text)
        ]


def test_worker_reuses_cached_instance_across_tasks(spark):
    broadcast = spark.sparkContext.broadcast(b"")
    num_tasks = 64

    def make_batch_fn():
        instance_id = get_or_build_on_worker(
            broadcast, lambda _: f"{os.getpid()} {uuid.uuid4()}"
        )
        return lambda ids: pa.array([instance_id] * len(ids))

    instances_df = spark.range(0, num_tasks, 1, num_tasks).select(
        make_chunked_udf(make_batch_fn, "string")("id")
    )
    instance_ids = {instance_id for (instance_id,) in instances_df.collect()}
    assert (
        len(instance_ids)
        == len({instance_id.split()[0] for instance_id in instance_ids})
        < num_tasks
    )


def test_text_without_safe_boundary_is_not_split():
    assert token_counts.segments(b"x" * 100 + b" y z", 8) == [b"x" * 100 + b" y z"]
    assert token_counts.segments(b"ab cd  ef\n gh", 3) == [b"ab", b" cd", b"  ef\n gh"]


@pytest.mark.parametrize("name", FILES)
def test_counts_edge_cases_duplicates_and_long_text(spark, name):
    path = resolve_vocabulary_path(name)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (9, "long words. " * 100_000),
    ]
    counts_df = token_counts.with_token_counts(
        with_clashes(documents(spark, rows)), path, limit=3000
    )
    reference_count = make_reference_counter(path)
    expected = [
        (doc_id, len((text or "").encode()), n := reference_count(text), n > 3000)
        for doc_id, text in rows
    ]
    assert row_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    ) == row_multiset(expected)
    assert set(counts_df.columns) >= set(
        CONFLICTING_COLUMNS
    ) and "Exchange" not in get_physical_plan(counts_df)


def test_special_token_counts_as_one_and_limit_is_inclusive(spark):
    docs = documents(spark, ["<|endoftext|>", "a<|endoftext|>"])
    counts_df = token_counts.with_token_counts(
        docs, resolve_vocabulary_path(FILES[0]), limit=1
    )
    assert row_multiset(counts_df.select("n_tokens", "over_limit")) == row_multiset(
        [(1, False), (2, True)]
    )


def test_tokenizer_truncation_config_is_ignored(tmp_path):
    truncation = {
        "max_length": 3,
        "stride": 0,
        "strategy": "LongestFirst",
        "direction": "Right",
    }
    counter = TokenCounter(
        load_tokenizer(write_modified_tokenizer(tmp_path, truncation=truncation))
    )
    assert counter.count(pa.array(["a.b.c.d.e"]), 100, 10).to_pylist() == [9]


def test_tokenizer_without_safe_boundaries_receives_unsplit_texts(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, normalizer={"type": "Prepend", "prepend": "so: "}
    )
    tokenizer = load_tokenizer(path)
    texts = ["one two three four", None, "five"]
    assert not tokenizer.has_safe_boundaries
    counts = TokenCounter(tokenizer).count(pa.array(texts), 8, 4)
    assert counts.to_pylist() == list(map(make_reference_counter(path), texts))


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="ends in .json or .model"):
        token_counts.count_tokens(
            "text", resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        )


def test_job_counts_tokens_for_every_document(spark, corpus_dir):
    reference_count = make_reference_counter(resolve_vocabulary_path(FILES[0]))
    expected = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            n := reference_count(row["text"]),
            n > 1024,
        )
        for row in read_table_rows(corpus_dir, "documents")
    ]
    assert row_multiset(jobs.token_lengths(spark, corpus_dir)) == row_multiset(expected)
