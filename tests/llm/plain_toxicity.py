"""Pure-Python reference implementation of the toxicity classifier, without feature hashing."""

import math
from collections import Counter, defaultdict

BIAS = ("bias",)


def windows(text: str, stride: int) -> list[set]:
    words = text.split()

    def extract_features(i: int) -> set:
        pairs = {
            (gap, words[i], words[i + gap]) for gap in (1, 2, 3) if i + gap < len(words)
        }
        return {("word", words[i]), ("stem", words[i][:5])} | pairs

    starts = range(0, max(len(words), 1), stride)
    spans = (range(start, min(start + 2 * stride, len(words))) for start in starts)
    return [set().union(*map(extract_features, span)) for span in spans]


def compute_feature_values(examples: list, training) -> dict:
    counts = [Counter(), Counter()]
    for doc_windows, label in examples:
        counts[label].update(set().union(*doc_windows))
    toxic_rate = (sum(label for _, label in examples) + 1) / (len(examples) + 2)
    values = {}
    for feature, n_toxic in counts[1].items():
        n_clean = counts[0][feature]
        ratio = (n_toxic / toxic_rate + training.prior) / (
            n_clean / (1 - toxic_rate) + training.prior
        )
        if n_toxic >= training.min_count and ratio >= training.min_ratio:
            scale = training.pair_value if len(feature) == 3 else 1
            values[feature] = scale * (math.log(ratio) / 2) ** 2
    return values


def fit(labeled_texts: list[tuple[str, int]], training):
    """Train with FTRL-Proximal on the labeled texts, in order, and return a scoring function."""
    examples = [
        (windows(text, training.stride), label) for text, label in labeled_texts
    ]
    values = compute_feature_values(examples, training) | {BIAS: 1}
    z, n = defaultdict(float), defaultdict(float)

    def weight(feature) -> float:
        if abs(z[feature]) <= training.l1:
            return 0.0
        inverse_rate = (
            training.beta + math.sqrt(n[feature])
        ) / training.alpha + training.l2
        return (math.copysign(training.l1, z[feature]) - z[feature]) / inverse_rate

    def margin(window: set, epsilon: float = 0) -> float:
        return math.fsum(
            (weight(f) + epsilon) * values[f] for f in window if f in values
        )

    def predict_proba(window: set) -> float:
        return 1 / (1 + math.exp(-margin(window | {BIAS})))

    for doc_windows, label in examples * training.epochs:
        candidates = [
            features for window in doc_windows if (features := window & values.keys())
        ]
        top_window = max(
            candidates, key=lambda window: margin(window, 1e-6), default=set()
        )
        error = predict_proba(top_window) - label
        for feature in top_window | {BIAS}:
            gradient = error * values[feature]
            sigma = (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) / training.alpha
            z[feature] += gradient - sigma * weight(feature)
            n[feature] += gradient**2
    return lambda text: max(map(predict_proba, windows(text, training.stride)))
