"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed 1- to 3-grams, with document frequencies
computed over all training documents. Weights are trained with follow-the-regularised-leader (FTRL)
and an elastic-net penalty (McMahan et al., 2013): in each epoch, every task trains on its own shard
of a bounded sample, and Spark averages the updates. Finally, scores are calibrated by temperature
scaling on a holdout set (Guo et al., 2017).

Prediction is a column function, so it needs no shuffle and leaves other columns unchanged. Texts
that are null or contain no letters are labelled ``und`` with score 0, as are all texts if there was
no training data. Such texts and unlabelled rows are excluded from training, and the training sample
is deduplicated. Long texts are not truncated, ties go to the first language by name, and an empty
DataFrame produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from tillwise.llm.batches import limit_arrow_batch_size, flatten_with_offsets, map_texts
from tillwise.llm.columns import encode_utf8
from tillwise.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
DOCS_PER_LANGUAGE = 2000
EPOCHS = 2

_MAX_NGRAM_ORDER = 3
_FEATURE_BITS = 17
NUM_FEATURES = 2**_FEATURE_BITS
_DOCS_PER_SHARD = 1000
# One in every N sampled texts is held out for temperature scaling.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The optimizer state sums gradients and squared gradients per weight."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute weights from the optimizer state; exactly 0 where ``abs(grad_sums) <= l1``."""
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        grad_sums, sq_grad_sums = state[:, features]
        weights = self.weights(grad_sums, sq_grad_sums)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        grads = np.outer(values, errors)
        sigma = (np.sqrt(sq_grad_sums + grads**2) - np.sqrt(sq_grad_sums)) / self.alpha
        state[:, features] = (
            grad_sums + grads - sigma * weights,
            sq_grad_sums + grads**2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sparse classifier with one row of ``weights`` per feature in ``used``.

    All other features have zero weight.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    used: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of each full text's most likely ``lang`` and its probability ``score``."""
        languages = self.languages
        compute_logits = self.logit_kernel()

        def predict_text(content: bytes) -> tuple[str, float]:
            if not content or not languages:
                return UNDETERMINED, 0.0
            probs = _softmax(compute_logits(content).astype(float))
            return languages[probs.argmax()], probs.max()

        valid_text = when(_has_letter(text), text)
        return map_texts(
            valid_text, predict_text, "struct<lang: string, score: double>"
        )

    def logit_kernel(self):
        """Return a function that maps UTF-8 text bytes to one logit per language."""
        idf = self.idf
        weights = np.pad(self.weights, ((0, 1), (0, 0)))
        feature_to_row = np.full(NUM_FEATURES, len(self.used), np.int32)
        feature_to_row[self.used] = np.arange(len(self.used))

        def compute_logits(content: bytes) -> np.ndarray:
            features, values = tf_idf(content, idf)
            return values @ weights[feature_to_row[features]]

        return compute_logits


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    epochs: int = EPOCHS,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Weights are fitted on a sample of about ``docs_per_language`` documents per language.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    ).select(
        col("lang").cast("string").alias("lang"),
        encode_utf8(col("text")).alias("content"),
        xxhash64("text").alias("lot"),
    )
    distinct_count = approx_count_distinct("lot")
    counts = sorted(
        labelled_df.groupBy("lang")
        .agg(count("*"), distinct_count)
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} different values")
    languages = tuple(language for language, *_ in counts)
    idf = _inverse_document_frequencies(
        labelled_df, sum(num_rows for _, num_rows, _ in counts)
    )
    if not languages:
        return LanguageModel((), idf, np.zeros(0, int), np.zeros((0, 0)))

    def lookup_by_language(values) -> Column:
        return map_from_arrays(lit(list(languages)), lit(list(values)))[col("lang")]

    sample_fraction = lookup_by_language(
        docs_per_language / num_distinct for *_, num_distinct in counts
    )
    sample_size = sum(
        min(num_distinct, docs_per_language) for *_, num_distinct in counts
    )
    sample_df = materialize(
        labelled_df.filter(pmod(xxhash64("lot"), lit(2**40)) < sample_fraction * 2**40)
        .select(
            "lot", "content", lookup_by_language(range(len(languages))).alias("label")
        )
        .distinct()
    )
    is_holdout = pmod(F.hash("lot"), lit(_CALIBRATION_STRIDE)) == 0
    if sample_size < 2 * _CALIBRATION_STRIDE * len(languages):
        is_holdout = lit(False)

    state = np.zeros((2, NUM_FEATURES, len(languages)), np.float32)
    for _ in range(epochs):
        state = _train_epoch(
            sample_df.filter(~is_holdout),
            math.ceil(sample_size / _DOCS_PER_SHARD),
            idf,
            learner,
            state,
        )
    weights = learner.weights(*state)
    active_features = np.flatnonzero(weights.any(axis=1))
    model = LanguageModel(languages, idf, active_features, weights[active_features])
    return replace(
        model,
        weights=model.weights / _fit_temperature(sample_df.filter(is_holdout), model),
    )


def ngram_counts(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes of the full lowercased text, and their counts."""
    padded = f" {content.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for order in range(_MAX_NGRAM_ORDER):
        hashes = (hashes[:-1] ^ code_points[order:]) * np.uint32(0x9E3779B1)
        features.append(hashes >> (32 - _FEATURE_BITS))
    return np.unique(np.concatenate(features), return_counts=True)


def tf_idf(content: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalized TF-IDF values, using sublinear TF."""
    features, counts = ngram_counts(content)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _inverse_document_frequencies(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for content in batch["content"].to_pylist():
                doc_counts[ngram_counts(content)[0]] += 1
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": features, "documents": doc_counts[features]})

    partial_counts = docs.select("content").mapInArrow(
        count_documents, "feature long, documents long"
    )
    features, totals = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _train_epoch(
    train_df: DataFrame,
    num_shards: int,
    idf: np.ndarray,
    learner: Ftrl,
    state: np.ndarray,
) -> np.ndarray:
    """Train on each shard for one pass, starting from ``state``, and return the averaged state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        local_state = state.copy()
        for content, label in zip(shard["content"], shard["label"].to_pylist()):
            learner.learn(local_state, *tf_idf(content.as_py(), idf), label)
        deltas = (local_state - state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "change": deltas[indices]})

    by_shard = train_df.withColumn("shard", pmod("lot", lit(num_shards))).groupBy(
        "shard"
    )
    deltas = by_shard.applyInArrow(train_shard, "cell long, change float")
    indices, delta_sums = deltas.groupBy("cell").sum("change").toArrow().columns
    averaged = state.copy()
    averaged.flat[indices.to_numpy()] += delta_sums.to_numpy() / num_shards
    return averaged


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes the Brier score on ``holdout_df``, or 1 if it is empty.

    Unlike log loss, the Brier score keeps a few mislabelled texts from making the model
    underconfident. Labels are Laplace-smoothed so that a model with no holdout errors is not
    pushed to unbounded confidence.
    """
    logits_col = map_texts(col("content"), model.logit_kernel(), "array<float>")
    scored = holdout_df.select("label", logits_col.alias("logits")).toArrow()
    if not len(scored):
        return 1.0
    num_classes = len(model.languages)
    logits = (
        flatten_with_offsets(scored["logits"])[0].reshape(-1, num_classes).astype(float)
    )
    labels = np.eye(num_classes)[scored["label"].to_numpy()]
    smoothed_labels = (len(scored) * labels + 1) / (len(scored) + num_classes)

    def brier_loss(temperature: float) -> float:
        return ((_softmax(logits / temperature) - smoothed_labels) ** 2).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=brier_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
