import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import plain_toxicity
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    generate_unique_words,
    with_clashes,
)
from tests.support import row_multiset, read_table_rows
from tripleloom.frames import create_local_df
from tripleloom.llm import jobs, toxicity
from tripleloom.llm.toxicity import FtrlState, TrainingConfig, drop_toxic, fit_toxicity


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, toxic int")


def generate_comments(seed, count: int) -> list[list[str]]:
    """Generate synthetic comments. Every third is toxic, marked only by 'zork' two words before 'blat'."""
    rng = random.Random(seed)
    vocabulary = generate_unique_words(0, 300)
    texts = []
    for i in range(count):
        words = rng.choices(vocabulary, k=30)
        words[10], words[20 if i % 3 else 12] = "zork", "blat"
        texts.append(words)
    return texts


@pytest.fixture(scope="module")
def examples(spark):
    labels = make_labels_df(
        spark, ((doc_id, int(doc_id % 3 == 0)) for doc_id in range(600))
    )
    return documents(spark, generate_comments(1, 600)), labels


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*map(with_clashes, examples))


def test_ftrl_applies_per_coordinate_learning_rates_and_l1_sparsity():
    state = FtrlState(3, TrainingConfig(alpha=1, beta=1, l1=0.25, l2=0))
    state.update(np.array([0, 1, 2]), np.array([1, 4, 0.25]), 1)
    assert state.weights(slice(None)).tolist() == [0.25 / 1.5, 1.75 / 3, 0]
    state.update(np.array([0]), np.array([1.0]), 1)
    gradient = 1 / (1 + math.exp(-1 / 6)) - 1
    sqrt_n = math.sqrt(0.25 + gradient**2)
    z = -0.5 + gradient - (sqrt_n - 0.5) / 6
    assert state.weights(slice(2)) == pytest.approx(
        [(-z - 0.25) / (1 + sqrt_n), 1.75 / 3]
    )


def test_learns_skip_gram_with_sparse_weights(spark, model):
    clean_df = drop_toxic(documents(spark, generate_comments(2, 300)), model)
    assert set(collect_by_id(clean_df)) == {
        doc_id for doc_id in range(300) if doc_id % 3
    }
    assert len(model.weights) < 300


def test_caps_training_sample_and_rejects_oversized_model(examples, monkeypatch):
    assert len(fit_toxicity(*examples, TrainingConfig(max_examples=1)).weights) == 0
    monkeypatch.setattr(toxicity, "MAX_FEATURES", 10)
    with pytest.raises(ValueError, match="too many to broadcast"):
        fit_toxicity(*examples)


def test_model_is_independent_of_partitioning(examples, model, as_if_large):
    repartitioned_model = fit_toxicity(*(df.repartition(5) for df in examples))
    assert repartitioned_model.features.tolist() == model.features.tolist()
    assert (repartitioned_model.weights.tolist(), repartitioned_model.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_scores_match_reference_implementation(spark, examples):
    config, (docs, labels) = TrainingConfig(stride=8), examples
    train_df = docs.join(labels, "doc_id").selectExpr("text", "bigint(toxic) AS toxic")
    reference_score = plain_toxicity.fit(
        train_df.orderBy(xxhash64("text", "toxic")).collect(), config
    )
    texts = [
        " ".join(words[:length])
        for length, words in enumerate(generate_comments(3, 60))
    ]
    scores_df = documents(spark, texts).select(
        fit_toxicity(docs, labels, config).score("text")
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_edge_case_rows_are_classified_independently(spark, model):
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (4, "fine " * 10**6),
    ]
    docs = with_clashes(
        documents(spark, [*clean_rows, (None, "Zork, you BLAT!"), (3, "zork a blat")])
    )
    result = drop_toxic(docs, model)
    assert row_multiset(result) == row_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


def test_clean_padding_does_not_dilute_toxicity_score(spark, model):
    paddings = [(0, 0), (10**6, 0), (0, 10**6), (127, 500), (255, 500)]
    docs = documents(
        spark,
        [
            f"{'fine ' * before}zork a blat{' fine' * after}"
            for before, after in paddings
        ],
    )
    ((score,),) = docs.select(model.score("text")).distinct().collect()
    assert score > 0.5


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 7)], [(0, 0), (1, 0)]]
)
def test_keeps_all_rows_without_toxic_training_examples(spark, labels):
    docs = documents(spark, ["a b", None])
    assert (
        drop_toxic(docs, fit_toxicity(docs, make_labels_df(spark, labels))).count() == 2
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_table_rows(sample_dir, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert row_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == row_multiset(
        jobs.toxicity_scores(spark, sample_dir)
    )


def test_held_out_precision_and_recall_with_and_without_padding(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    labels = read_table_rows(data_dir, "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    clean_texts, toxic_texts = (
        [texts[r["doc_id"]] for r in held_out if r["toxic"] == label]
        for label in (0, 1)
    )
    padding = " ".join(" ".join(clean_texts).split()[:10_000])
    model = jobs.train_toxicity_model(spark, data_dir)

    def count_flagged(samples: list[str]) -> int:
        return len(samples) - drop_toxic(documents(spark, samples), model).count()

    true_positives = count_flagged(toxic_texts)
    assert true_positives >= 0.95 * (true_positives + count_flagged(clean_texts))
    assert true_positives >= 0.9 * len(toxic_texts)
    assert count_flagged([padding]) == 0
    assert count_flagged([f"{text} {padding}" for text in toxic_texts]) >= 0.9 * len(
        toxic_texts
    )
