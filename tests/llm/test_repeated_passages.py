import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    generate_unique_words,
    with_clashes,
)
from tests.support import row_multiset, get_physical_plan
from tripleloom.llm import reference_index, repeated_passages
from tripleloom.llm.reference_index import (
    RadixPlan,
    index_windows,
    find_reference_links,
)
from tripleloom.llm.repeated_passages import find_repeats, remove_repeats
from tripleloom.storage import scratch


@pytest.mark.parametrize(
    "min_words, block_words, fan_out", [(13, 64, 64), (7, 3, 8), (1, 1, 4)]
)
def test_small_vocabulary_texts_match_brute_force(
    spark, as_if_large, monkeypatch, min_words, block_words, fan_out
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(reference_index, "ENTRIES_PER_MERGE", 10)
    monkeypatch.setattr(reference_index, "FAN_OUT", fan_out)
    rng = random.Random(min_words)
    vocabulary = {13: "ab", 7: "abcd", 1: generate_unique_words(0, 9000)}[min_words]
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randrange(300)))
        for doc_id in rng.sample(range(-(2**61), 2**61), 60)
    }
    docs = documents(spark, list(texts.items()))
    result = collect_by_id(find_repeats(docs, min_words, block_words))
    for doc_id, removed in brute_force.find_repeated_positions(
        texts, min_words
    ).items():
        words = texts[doc_id].split()
        assert result[doc_id] == {
            "text": " ".join(word for i, word in enumerate(words) if i not in removed),
            "n_words": len(words),
            "n_removed": len(removed),
            "spans": brute_force.positions_to_spans(removed),
        }


def test_finds_duplicate_spanning_greedy_factor_boundary(spark):
    words = generate_unique_words(1, 30)
    docs = documents(spark, [words[:20], words[10:25], words, words[18:]])
    result = collect_by_id(find_repeats(docs))
    assert [result[doc_id]["spans"] for doc_id in range(4)] == [
        [],
        [],
        [{"start": 0, "end": 25}],
        [],
    ]


def test_preserves_whitespace_outside_spans_and_is_case_sensitive(spark):
    texts = [
        "a b c",
        " x\n\na\tb  c\ny\tz\n",
        "x y\na b c\n",
        "a b c z",
        "A b c",
        "p q r p q r",
    ]
    result = collect_by_id(find_repeats(documents(spark, texts), min_words=3))
    expected = ["a b c", " x\n\ny\tz\n", "x y", "z", "A b c", "p q r p q r"]
    assert [result[doc_id]["text"] for doc_id in range(6)] == expected


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (None, "x y z"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (0, None),
    ]
    rows += [(2, "x y z d e f"), (2, "q a b c")]
    result = find_repeats(documents(spark, rows), min_words=3).select("doc_id", "text")
    assert row_multiset(result) == row_multiset(
        [*rows[:5], (0, ""), (2, "x y z"), (2, "q")]
    )


def test_remove_repeats_preserves_other_columns_and_drops_emptied_documents(spark):
    docs = with_clashes(documents(spark, ["a b c", "a b c", "a b c d", None, " "]))
    result = remove_repeats(docs, min_words=3)
    assert result.columns == docs.columns
    rows = [(0, "a b c"), (2, "d"), (3, None), (4, " ")]
    assert row_multiset(result) == row_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    assert get_physical_plan(result).count("ArrowEvalPython") == 1


def test_long_texts_are_not_truncated(spark):
    long_doc = generate_unique_words(1, 400_000)
    texts = [
        long_doc,
        ["new", *long_doc],
        long_doc[-13:],
        "la " * 300_000,
        "la " * 300_001,
        "x" * 3_000_000,
    ]
    result = collect_by_id(find_repeats(documents(spark, texts)))
    assert [result[doc_id]["n_removed"] for doc_id in range(6)] == [
        0,
        400_000,
        13,
        0,
        300_001,
        0,
    ]


def test_passage_shared_by_all_documents_yields_one_link_per_duplicate(spark):
    docs = documents(
        spark, [[*generate_unique_words("shared", 13), f"own{i}"] for i in range(3000)]
    )
    links = find_reference_links(docs, 13, 64).collect()
    assert sorted(link.doc_id for link in links) == list(range(1, 3000))
    assert all(link.reference_id < link.doc_id for link in links)


def test_indexing_cost_per_text_is_independent_of_corpus_size():
    texts = [" ".join(generate_unique_words(i, 300)) for i in range(1500)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    bucket_bytes = (
        reference_index.TEXT_BYTES_PER_TASK // reference_index.BUCKETS_PER_TASK
    )
    sizes = []
    for corpus_bytes, shuffles in ((5 * 10**8, 1), (10**12, 2), (10**14, 3)):
        radix_plan = RadixPlan.to_reach(corpus_bytes // bucket_bytes)
        assert radix_plan.shuffles == shuffles
        assert radix_plan.fan_out**shuffles >= corpus_bytes // bucket_bytes
        (index_batch,) = index_windows([batch], 13, 64, radix_plan)
        assert len(index_batch) <= reference_index.FAN_OUT
        sizes.append(index_batch.nbytes)
    assert max(sizes) < 1.1 * min(sizes)


def test_unlinked_documents_skip_parsing(spark, monkeypatch):
    original_cut = repeated_passages._cut

    def checked_cut(texts, blocks, min_words):
        assert texts.to_pylist() == ["a b c d"]
        return original_cut(texts, blocks, min_words)

    monkeypatch.setattr(repeated_passages, "_cut", checked_cut)
    result = remove_repeats(
        documents(spark, ["a b c", "x y z", "a b c d"]), min_words=3
    )
    assert row_multiset(result) == row_multiset([(0, "a b c"), (1, "x y z"), (2, "d")])
