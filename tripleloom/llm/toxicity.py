"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) uses a
per-feature learning rate, and its L1 penalty drives most weights to exactly zero. The sparse model
is small enough to broadcast, so scoring is a single scan with no shuffle.

Each text is split into sliding windows with 50% overlap. Both training and scoring use the
highest-scoring window (max pooling), so surrounding clean text cannot dilute an insult.

Spark counts features over the whole labelled sample and reduces each example to its few
discriminative features. The examples are then streamed through a single learner in a deterministic
order, so the model does not depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, xxhash64

from tripleloom.llm.arrays import (
    distinct_rows,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
)
from tripleloom.llm.batches import (
    Batches,
    as_bytes,
    make_chunked_udf,
    rebatch_by_size,
    list_array,
    get_or_build_on_worker,
)
from tripleloom.llm.corpus import hash_sample
from tripleloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tripleloom.storage.scratch import Snapshot, snapshot

# Limit on candidate features (64 MB of hashes). Above it, fitting fails rather than truncating.
MAX_FEATURES = 2**23

# Word offsets per feature type: unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word stems are features too, so that unseen inflections of a known insult still match.
STEM_BYTES = 5
# Added to every weight when selecting the highest-scoring window, so feature values break ties.
TIE_BREAK_WEIGHT = 1e-6
_HASH_BITS = 48
_PREFILTER_BITS = 22
# Each word yields five features, so texts are processed in smaller chunks than elsewhere.
_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    ``max_examples`` caps the number of labelled rows, which are sampled by id hash. Windows start
    every ``stride`` words and are ``2 * stride`` words long. ``alpha``, ``beta``, ``l1`` and ``l2``
    are the FTRL parameters; ``l1`` alone controls sparsity.

    A feature is selected if it occurs in at least ``min_count`` toxic examples and is at least
    ``min_ratio`` times as likely in toxic examples as in clean ones, with ``prior`` as the
    smoothing pseudo-count. Its value grows with the log of that ratio (following Wang and Manning,
    "Baselines and Bigrams", 2012), and is scaled by ``pair_value`` for two-word features.
    """

    max_examples: int = 40_000
    stride: int = 128
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    min_count: int = 2
    min_ratio: float = 2.0
    prior: float = 4.0
    pair_value: float = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their weights, the bias and the stride in words."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stride: int

    def score(self, text: Column | str) -> Column:
        """Return the toxicity score, from 0 to 1, of the text's highest-scoring window.

        A text that is null or has no words is scored by the bias alone.
        """
        sc = SparkSession.active().sparkContext
        features_bc = sc.broadcast(self.features)
        weights_bc = sc.broadcast(self.weights)
        score_fn = partial(_score_texts, bias=self.bias, stride=self.stride)

        def make_scorer():
            return partial(
                score_fn,
                get_or_build_on_worker(features_bc, _Vocabulary),
                weights_bc.value,
            )

        return make_chunked_udf(make_scorer, "double", _CHUNK_BYTES)(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Features come from the text only. Other label values and null ids are ignored, and examples are
    deduplicated by text and label. With no examples, the model scores every text 0.25.
    """
    examples = _sample_examples(docs, labels, training.max_examples)
    if not examples.rows:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), -math.log(3), training.stride
        )
    features, values = _select_features(examples, training)
    sc = docs.sparkSession.sparkContext
    encode_fn = partial(
        _encode_examples, features=sc.broadcast(features), stride=training.stride
    )
    encoded_df = examples.frame.withColumn(
        "place", xxhash64("text", "toxic")
    ).mapInArrow(
        encode_fn, "place long, toxic long, windows array<int>, numbers array<int>"
    )
    epoch = explode(sequence(lit(1), lit(training.epochs)))
    train_df = encoded_df.repartition(1).withColumn("epoch", epoch)
    train_fn = partial(_learn, values=sc.broadcast(values), training=training)
    sorted_df = train_df.sortWithinPartitions("epoch", "place", "toxic")
    weights_table = sorted_df.mapInArrow(
        train_fn, "number long, weight double"
    ).toArrow()
    feature_ids, weights = (
        column.to_numpy() for column in weights_table.sort_by("number").columns
    )
    return ToxicityModel(
        features[feature_ids[:-1]], weights[:-1], float(weights[-1]), training.stride
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all columns. Rows are scored independently."""
    return docs.where(model.score("text") < threshold)


def _sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> Snapshot:
    """Sample distinct (``text``, ``toxic``) pairs, recording the toxic count as a metric."""
    texts_df = docs.select("doc_id", "text")
    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS long) AS toxic").where(
        "toxic IN (0, 1)"
    )
    matched = snapshot(
        valid_labels.distinct().join(texts_df.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = texts_df.join(
        broadcast(hash_sample(matched.frame, matched.rows, max_examples)), "doc_id"
    )
    return snapshot(sample_df.select("text", "toxic").distinct(), toxic=F.sum("toxic"))


def _select_features(
    examples: Snapshot, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes in ascending order, and their values."""
    toxic_df, clean_df = (
        examples.frame.where(col("toxic") == label) for label in (1, 0)
    )
    counts_df = _sum_feature_counts(
        toxic_df.mapInArrow(_count_all_features, "feature long, examples long")
    )
    candidates = snapshot(counts_df.where(col("examples") >= training.min_count))
    if candidates.rows > MAX_FEATURES:
        raise ValueError(
            f"{candidates.rows} features are too many to broadcast. "
            "Raise min_count or lower max_examples."
        )
    features, toxic_counts = (
        c.to_numpy() for c in candidates.frame.toArrow().sort_by("feature").columns
    )
    count_fn = partial(
        _count_known_features,
        features=clean_df.sparkSession.sparkContext.broadcast(features),
    )
    matches = _sum_feature_counts(
        clean_df.mapInArrow(count_fn, "feature int, examples long")
    ).toArrow()
    clean_counts = np.bincount(
        matches["feature"].to_numpy(), matches["examples"].to_numpy(), len(features)
    )

    toxic_rate = (examples.metrics["toxic"] + 1) / (examples.rows + 2)
    ratios = (toxic_counts / toxic_rate + training.prior) / (
        clean_counts / (1 - toxic_rate) + training.prior
    )
    features, ratios = (
        column[ratios >= training.min_ratio] for column in (features, ratios)
    )
    scales = np.where(features >> _HASH_BITS, training.pair_value, 1)
    return features, scales * (np.log(ratios) / 2) ** 2


def _sum_feature_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("feature").agg(F.sum("examples").alias("examples"))


def _count_all_features(batches: Batches) -> Batches:
    """Yield the document frequency of every feature within each chunk."""
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        words = _tokenize(chunk["text"])
        features, starts = _features(words)
        doc_features, _ = distinct_rows(features, words.owners()[starts])
        yield pa.record_batch(
            [*np.unique(doc_features, return_counts=True)], ["feature", "examples"]
        )


def _count_known_features(batches: Batches, features: Broadcast) -> Batches:
    """Yield the partition's document frequencies for the given features, keyed by feature id."""
    vocabulary = get_or_build_on_worker(features, _Vocabulary)
    counts = np.zeros(len(features.value), np.int64)
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        words = _tokenize(chunk["text"])
        starts, feature_ids = vocabulary.occurrences(words)
        _, doc_feature_ids = _deduplicate_pairs(words.owners()[starts], feature_ids)
        counts += np.bincount(doc_feature_ids, minlength=len(counts))
    nonzero_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {"feature": nonzero_ids.astype(np.int32), "examples": counts[nonzero_ids]}
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(as_bytes(texts), NON_ALPHANUMERIC, lower=True)


def _features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word position of every feature occurrence.

    The bit above the hash flags two-word features.
    """
    hashes = words.hashes()
    features = []
    start_positions = []
    feature_types = [(hashes, offsets) for offsets in NGRAM_OFFSETS] + [
        (words.stem_hashes(STEM_BYTES), (0,))
    ]
    for type_id, (token_hashes, offsets) in enumerate(feature_types):
        starts, _ = words.windows(offsets[-1] + 1)
        ngram_hashes = np.full(len(starts), type_id, np.uint64)
        for offset in offsets:
            ngram_hashes = splitmix64(ngram_hashes + token_hashes[starts + offset])
        is_pair = len(offsets) > 1
        features.append(
            (ngram_hashes >> 64 - _HASH_BITS).view(np.int64) | is_pair << _HASH_BITS
        )
        start_positions.append(starts)
    return np.concatenate(features), np.concatenate(start_positions)


def _deduplicate_pairs(
    group_ids: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(group_ids << 32 | numbers)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs.astype(np.int32)


class _Vocabulary:
    """Maps feature hashes to feature ids, their indices in the sorted hash array.

    A bitmap prefilter skips the binary search for most out-of-vocabulary hashes.
    """

    def __init__(self, features: np.ndarray):
        self._features = features
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[features & len(self._sieve) - 1] = True

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and feature id of each in-vocabulary occurrence."""
        features, starts = _features(words)
        candidates = np.flatnonzero(self._sieve[features & len(self._sieve) - 1])
        feature_ids = np.searchsorted(self._features, features[candidates])
        is_known = self._features.take(feature_ids, mode="clip") == features[candidates]
        return starts[candidates[is_known]], feature_ids[is_known]

    def in_windows(
        self, words: TokenizedTexts, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text window offsets and the sorted, distinct (window id, feature id) pairs.

        A feature belongs to the windows that contain its first word. Window ids are consecutive
        across the batch, and every text has at least one window, even if it has no words.
        """
        window_offsets = lengths_to_offsets(
            np.maximum(words.counts - 1, 0) // stride + 1
        )
        starts, feature_ids = self.occurrences(words)
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        local_window = (starts - words.offsets[text_ids]) // stride
        window_ids = np.concatenate(
            [
                window_offsets[text_ids] + local_window,
                window_offsets[text_ids] + np.maximum(local_window - 1, 0),
            ]
        )
        return window_offsets, *_deduplicate_pairs(window_ids, np.tile(feature_ids, 2))


def _sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


def _score_texts(
    vocabulary: _Vocabulary,
    weights: np.ndarray,
    texts: pa.Array,
    bias: float,
    stride: int,
) -> pa.Array:
    window_offsets, window_ids, feature_ids = vocabulary.in_windows(
        _tokenize(texts), stride
    )
    window_scores = np.bincount(window_ids, weights[feature_ids], window_offsets[-1])
    return pa.array(
        _sigmoid(bias + np.maximum.reduceat(window_scores, window_offsets[:-1]))
    )


def _encode_examples(batches: Batches, features: Broadcast, stride: int) -> Batches:
    """Encode each example as parallel lists of window ids (0-based per text) and feature ids."""
    vocabulary = get_or_build_on_worker(features, _Vocabulary)
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        window_offsets, window_ids, feature_ids = vocabulary.in_windows(
            _tokenize(chunk["text"]), stride
        )
        lengths = np.diff(np.searchsorted(window_ids, window_offsets))
        window_ids = (window_ids - np.repeat(window_offsets[:-1], lengths)).astype(
            np.int32
        )
        list_columns = {
            "windows": list_array(window_ids, lengths),
            "numbers": list_array(feature_ids, lengths),
        }
        yield pa.record_batch(
            {"place": chunk["place"], "toxic": chunk["toxic"]} | list_columns
        )


def _learn(batches: Batches, values: Broadcast, training: TrainingConfig) -> Batches:
    """Train with FTRL and yield the nonzero weights, multiplied by their feature values.

    The bias is always included, under the last feature id.
    """
    feature_values = np.append(values.value, 1)
    optimizer = FtrlState(len(feature_values), training)
    bias_id = np.array([len(feature_values) - 1])
    for batch in batches:
        columns = (
            batch[name].to_numpy(False) for name in ("windows", "numbers", "toxic")
        )
        for window_ids, feature_ids, label in zip(*columns):
            if len(window_ids) and window_ids[0] != window_ids[-1]:
                contributions = (
                    optimizer.weights(feature_ids) + TIE_BREAK_WEIGHT
                ) * feature_values[feature_ids]
                window_scores = np.bincount(window_ids, contributions)[window_ids]
                feature_ids = feature_ids[
                    window_ids == window_ids[window_scores.argmax()]
                ]
            coordinates = np.concatenate([feature_ids, bias_id])
            optimizer.update(coordinates, feature_values[coordinates], label)
    weights = optimizer.weights(slice(None)) * feature_values
    active_ids = np.concatenate([np.flatnonzero(weights[:-1]), bias_id])
    yield pa.record_batch({"number": active_ids, "weight": weights[active_ids]})


class FtrlState:
    """FTRL-proximal optimizer state for logistic loss, with two accumulators per coordinate."""

    def __init__(self, size: int, training: TrainingConfig):
        self._rule = training
        self._adjusted_gradients = np.zeros(size)
        self._squared_gradients = np.zeros(size)

    def weights(self, coordinates: np.ndarray | slice) -> np.ndarray:
        config = self._rule
        z = self._adjusted_gradients[coordinates]
        inverse_rate = (
            config.beta + np.sqrt(self._squared_gradients[coordinates])
        ) / config.alpha
        return (np.clip(z, -config.l1, config.l1) - z) / (inverse_rate + config.l2)

    def update(self, coordinates: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one FTRL step for a sparse example, given its distinct coordinates and values."""
        weights = self.weights(coordinates)
        gradient = (_sigmoid(weights @ values) - label) * values
        old_sum_squares = self._squared_gradients[coordinates]
        new_sum_squares = old_sum_squares + gradient**2
        sigma = (np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares)) / self._rule.alpha
        self._adjusted_gradients[coordinates] += gradient - sigma * weights
        self._squared_gradients[coordinates] = new_sum_squares
