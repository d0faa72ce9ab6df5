"""A text classifier: a linear support vector machine over naive Bayes features (NBSVM).

A text is represented as a set of hashed n-grams: word unigrams, word bigrams, byte trigrams, and
bitmasks marking which words in an eight-word window repeat the previous word. Each binary feature
is scaled by its log-count ratio between the two classes, and the hinge loss is minimised by dual
coordinate descent. Platt scaling, fitted on a holdout set, converts margins to probabilities.

See Wang and Manning, "Baselines and Bigrams" (2012), and Hsieh et al., "A Dual Coordinate Descent
Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.batches import changes, make_row_udf
from chainloom.llm.texts import hash_shingles, utf8
from chainloom.workspace import stage, temporary_stages

# The model is two arrays of 2^FEATURE_BITS entries (8 MB in total), regardless of corpus size.
FEATURE_BITS = 20
# Fibonacci hashing: the odd integer nearest to 2^64 / golden ratio spreads small values evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The eight-word repetition bitmask uses the byte above the 24 bits of a byte trigram.
_ECHO_BITS = np.uint32(1) << np.arange(24, 32, dtype=np.uint32)
_CALIBRATION_STRIDE = 5
_TOLERANCE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses a seeded sample of the labelled documents: at most `max_examples` full texts
    with at most `max_features` features in total. `cost` is the SVM's C parameter, which trades
    hinge loss against regularisation, and `smoothing` is added to every feature count.
    """

    max_examples: int = 10_000
    max_features: int = 12_000_000
    cost: float = 1.0
    smoothing: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: log-count ratios, SVM weights and bias, and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, feature_ids: np.ndarray) -> float:
        """Return the signed SVM margin for a set of features; positive values predict label 1."""
        return (
            float(
                self.weights[feature_ids]
                @ _normalize_features(self.ratios, feature_ids)
            )
            + self.bias
        )

    def score(self, text: bytes) -> float:
        """Return the probability of label 1."""
        return float(_sigmoid(self.slope * self.margin(features(text)) + self.offset))


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextClassifier:
    """Train a classifier on the documents whose `doc_id` has a `label` of 0 or 1.

    Null ids, other labels and ids with conflicting labels are dropped, and examples are
    deduplicated by id. With no examples every score is 0.5; with a single class all scores are
    biased towards that class.
    """
    examples, signs = _sample_examples(docs, labels, config)
    holdout = np.arange(len(signs)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    svm = _fit_svm(examples[~holdout], signs[~holdout], config)
    slope, offset = _fit_platt_scaling(
        np.array(list(map(svm.margin, examples[holdout]))), signs[holdout]
    )
    return replace(_fit_svm(examples, signs, config), slope=slope, offset=offset)


def score_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Return each row's `doc_id` and the `score` of its full text, from 0 to 1.

    Null and empty texts get the same score. Rows are scored independently, so null ids, duplicate
    rows and extra columns do not affect the scores. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", make_row_udf(model.score, "double")(utf8()).alias("score")
    )


def features(text: bytes) -> np.ndarray:
    """Return the distinct hashed feature ids of a text in ascending order."""
    words = text.split()
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    unigrams = hash_shingles(words, 1)
    repeat_masks = np.convolve(np.append(~changes(unigrams), False), _ECHO_BITS)
    patterns = np.sort(
        np.concatenate([data[:-2] << 16 | data[1:-1] << 8 | data[2:], repeat_masks])
    )
    hashes = [
        unigrams,
        hash_shingles(words, 2),
        patterns[changes(patterns)] * _HASH_MULTIPLIER,
    ]
    feature_ids = np.sort(
        (np.concatenate(hashes) >> (64 - FEATURE_BITS)).astype(np.int32)
    )
    return feature_ids[changes(feature_ids)]


def compute_log_count_ratios(
    examples: Sequence[np.ndarray], signs: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log of each feature's smoothed frequency in class 1 over class 0; 0 if unseen."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for feature_ids, sign in zip(examples, signs, strict=True):
        counts[int(sign > 0), feature_ids] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise hinge loss on sparse (feature ids, values) rows.

    Each step solves the dual problem exactly for one example's Lagrange multiplier. Passes repeat
    until no projected gradient exceeds the tolerance.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    alphas, labels = [0.0] * len(rows), signs.tolist()
    rng = np.random.default_rng(seed)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (feature_ids, values), sign, old_alpha = rows[i], labels[i], alphas[i]
            gradient = sign * (float(weights[feature_ids] @ values) + bias) - 1
            if (gradient > 0 and old_alpha > 0) or (gradient < 0 and old_alpha < cost):
                max_violation = max(max_violation, abs(gradient))
                alphas[i] = min(
                    max(old_alpha - gradient / (float(values @ values) + 1), 0), cost
                )
                step = sign * (alphas[i] - old_alpha)
                weights[feature_ids] += step * values
                bias += step
    return weights, bias


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Sample training examples and return their feature ids and +1/-1 labels in seeded order."""
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(2 * F.col("label") - 1).alias("sign"))
        .filter(F.abs("sign") == 1)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    texts = (
        docs.select("doc_id", utf8().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "sign")
        .agg(F.max("text").alias("text"))
    )
    feature_ids = make_row_udf(features, "array<int>")("text").alias("found")
    with temporary_stages():
        examples = stage(texts.select("draw", "sign", feature_ids)).rows
        sizes = (
            examples.select("draw", F.size("found").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        over_limit = sizes["draw"].filter(
            np.cumsum(sizes["size"]) > config.max_features
        )
        if len(over_limit):
            examples = examples.filter(F.col("draw") < over_limit[0].as_py())
        sample = examples.toArrow()
    order = np.argsort(sample["draw"])
    return sample["found"].to_numpy()[order], sample["sign"].to_numpy()[order]


def _fit_svm(
    examples: Sequence[np.ndarray], signs: np.ndarray, config: TrainingConfig
) -> TextClassifier:
    ratios = compute_log_count_ratios(examples, signs, config.smoothing)
    rows = [
        (feature_ids, _normalize_features(ratios, feature_ids))
        for feature_ids in examples
    ]
    return TextClassifier(
        ratios, *dual_coordinate_descent(rows, signs, config.cost, config.seed)
    )


def _normalize_features(ratios: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    """Return a text's L2-normalised log-count ratios, so that long texts do not dominate."""
    values = ratios[feature_ids]
    return values / (np.linalg.norm(values) or 1)


def _fit_platt_scaling(margins: np.ndarray, signs: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins, weakly regularised towards slope 1 and offset 0."""
    inputs = np.column_stack([margins, np.ones(len(signs))])
    prior = np.array([1.0, 0.0])
    l2_penalty = 0.1
    # The log loss has curvature at most 1/4, so steps using this Hessian bound never overshoot.
    inverse_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + l2_penalty * np.eye(2)
    )
    params, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        errors = _sigmoid(inputs @ params) - (signs > 0)
        step = inverse_hessian_bound @ (
            inputs.T @ errors + l2_penalty * (params - prior)
        )
        params = params - step
    return float(params[0]), float(params[1])


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
