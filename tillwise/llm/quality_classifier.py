"""Document quality classifier trained with positive-unlabelled (PU) learning.

The unlabelled web text is a mixture of good and bad documents. Given the class prior, the risk on
negatives can be estimated without negative labels, by subtracting the positives' contribution from
the risk on the mixture. A flexible model can drive that estimate below zero, so it is constrained
to be non-negative (Kiryo et al., 2017). The prior comes from best bin estimation (Garg et al., 2021).

Features are language-independent statistics of the full text. They are computed on executors, and
the model is fitted on a bounded sample. Scoring is a column function, so it needs no shuffle and
touches no other column. Null, empty and blank texts score 0. Null ids are excluded from training,
and duplicate ids count once. Without positive examples, all other texts score 0.5. Identical texts
get the same score, long texts are not truncated, and an empty table gives an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillwise.llm.batches import flatten_with_offsets, map_texts
from tillwise.llm.samples import sample_texts

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 20_000

# Byte classes. Lowercase letters and all non-ASCII bytes fall into class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(33)),
    b".,;:",
    b"!?",
    b"'\"()-",
    b"#$%&*+<=>@^_`~",
    b"/\\|[]{}",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_NUM_WORD_LENGTH_BINS = 16
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _NUM_WORD_LENGTH_BINS + 3

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``, with the estimated fraction of good documents."""

    weights: np.ndarray
    bias: float
    class_prior: float

    def score(self, text: Column) -> Column:
        """Score each full text from 0 to 1, where higher means more likely to be good."""
        weights, bias = self.weights, self.bias

        def score_text(content: bytes) -> float:
            features = text_features(content)
            return (
                0.0 if features is None else float(_logistic(features @ weights + bias))
            )

        return map_texts(text, score_text, "double")


def fit_quality_classifier(
    docs: DataFrame,
    positive_ids: DataFrame,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> QualityModel:
    """Fit on a sample of the documents in ``positive_ids`` and an unlabelled sample of ``docs``."""
    positives = _sample_features(docs, positive_ids, max_positives, seed=1)
    unlabelled = _sample_features(docs, docs, max_unlabelled, seed=2)
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros(NUM_FEATURES), 0.0, 0.5)
    feature_means = unlabelled.mean(axis=0)
    positives, unlabelled = (
        _with_intercept(rows - feature_means) for rows in (positives, unlabelled)
    )
    prior = estimate_class_prior(positives, unlabelled)
    # Overestimating the prior forces false positives, while a slight underestimate is harmless.
    conservative_prior = max(prior - 0.5 / len(unlabelled) ** 0.5, prior / 2)
    *weights, bias = minimize_non_negative_risk(
        positives, unlabelled, conservative_prior
    ).tolist()
    return QualityModel(np.array(weights), float(bias - feature_means @ weights), prior)


def text_features(content: bytes) -> np.ndarray | None:
    """Return the feature vector of a text, or None if it has no words.

    Features are square roots of byte-class bigram, word length and repetition frequencies.
    """
    words = content.split()
    if not words:
        return None
    classes = np.frombuffer((b" " + content).translate(_BYTE_TO_CLASS), np.uint8)
    bigram_freqs = np.bincount(
        classes[:-1] * _NUM_BYTE_CLASSES + classes[1:], minlength=_NUM_BYTE_CLASSES**2
    ) / len(content)
    lengths = np.fromiter(map(len, words), np.int64, len(words)).clip(
        max=_NUM_WORD_LENGTH_BINS
    )
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    trigram_hashes = np.sort((hashes[:-2] << 30) + (hashes[1:-1] << 15) + hashes[2:])
    lines = list(filter(None, content.splitlines()))
    repetition_rates = (
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / len(words),
        1 - len(set(lines)) / len(lines),
    )
    length_freqs = np.bincount(lengths - 1, minlength=_NUM_WORD_LENGTH_BINS) / len(
        words
    )
    return np.sqrt(
        np.concatenate([bigram_freqs, length_freqs, repetition_rates], dtype=np.float32)
    )


def estimate_class_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled rows by best bin estimation.

    A positive-versus-unlabelled classifier scores both samples using two-fold cross-fitting. Its
    top bin is assumed to hold only positives, so the prior is the fraction of unlabelled rows in
    that bin divided by the fraction of positives in it. The bin with the lowest upper confidence
    bound is used.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    positive_fractions = np.linspace(0.05, 1, 96)
    unlabelled_counts = np.zeros(len(positive_fractions))
    folds = list(zip(np.array_split(positives, 2), np.array_split(unlabelled, 2)))
    for train_fold, (holdout_positives, holdout_unlabelled) in zip(
        folds, reversed(folds)
    ):
        weights = _descend(_balanced_log_loss_gradient(*train_fold))
        thresholds = np.quantile(holdout_positives @ weights, 1 - positive_fractions)
        unlabelled_counts += (
            (holdout_unlabelled @ weights)[:, None] >= thresholds
        ).sum(axis=0)
    unlabelled_fractions = unlabelled_counts / len(unlabelled)
    error_margin = len(positives) ** -0.5 + len(unlabelled) ** -0.5
    best_bin = np.argmin((unlabelled_fractions + error_margin) / positive_fractions)
    return float(
        np.clip(
            unlabelled_fractions[best_bin] / positive_fractions[best_bin], *_PRIOR_RANGE
        )
    )


def minimize_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimize ``prior * P(+) + max(0, U(-) - prior * P(-))``.

    ``P(+)`` is the mean sigmoid loss of the positives against a positive label, ``U(-)`` that of
    the unlabelled rows against a negative label, and so on. While ``U(-) - prior * P(-)`` is
    negative, each step performs gradient ascent on that term instead.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_probs = _logistic(positives @ weights)
        unlabelled_probs = _logistic(unlabelled @ weights)
        positive_grad = (
            prior * (positive_probs * (1 - positive_probs)) @ positives / len(positives)
        )
        unlabelled_grad = (
            (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(unlabelled)
        )
        if unlabelled_probs.mean() < prior * positive_probs.mean():
            return positive_grad - unlabelled_grad
        return unlabelled_grad - 2 * positive_grad

    return _descend(gradient)


def _balanced_log_loss_gradient(
    positives: np.ndarray, unlabelled: np.ndarray
) -> Callable:
    """Return the gradient function of the class-balanced positive-versus-unlabelled log loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = (
            (_logistic(positives @ weights) - 1) @ positives / len(positives)
        )
        return positive_grad + _logistic(unlabelled @ weights) @ unlabelled / len(
            unlabelled
        )

    return gradient


def _descend(gradient: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Run full-batch Adam from zero weights with a linearly decaying learning rate."""
    weights, first_moment, second_moment = np.zeros((3, NUM_FEATURES + 1), np.float32)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient(weights) + _WEIGHT_DECAY * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        step_size = (
            _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS) / (1 - 0.9**step)
        )
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return weights


def _sample_features(
    docs: DataFrame, ids: DataFrame, max_docs: int, seed: int
) -> np.ndarray:
    """Return one feature row per sampled id with non-blank text, ordered by a hash of the row."""
    sample = sample_texts(docs, ids.select("doc_id").distinct(), max_docs, seed)
    features = map_texts(col("text"), text_features, "array<float>").alias("features")
    deduplicated = (
        sample.select("doc_id", features)
        .groupBy("doc_id")
        .agg(F.min("features").alias("row"))
    )
    table = (
        deduplicated.select("row", xxhash64("row").alias("lot"))
        .toArrow()
        .sort_by("lot")
    )
    return flatten_with_offsets(table["row"])[0].reshape(-1, NUM_FEATURES)


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def _logistic(log_odds):
    return 0.5 * (1 + np.tanh(log_odds / 2))
