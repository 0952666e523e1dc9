"""Tests for the quality classifier, which trains on positive and unlabelled examples only."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    junk,
    prose,
    values,
    add_conflicting_columns,
)
from tillwise.llm.quality_classifier import (
    NUM_FEATURES,
    estimate_class_prior,
    fit_quality_classifier,
)


@pytest.mark.parametrize("junk_in_ten", [0, 1, 4])
def test_held_out_accuracy_and_prior(spark, junk_in_ten):
    labels = [n % 10 >= junk_in_ten for n in range(900)]
    docs = make_documents_df(
        spark, [prose(n) if is_good else junk(n) for n, is_good in enumerate(labels)]
    )
    positives_df = docs.filter(f"doc_id < 400 AND doc_id % 10 >= {junk_in_ten}")
    model = fit_quality_classifier(docs.filter("doc_id < 700"), positives_df)
    assert model.class_prior == pytest.approx(1 - junk_in_ten / 10, abs=0.06)
    scores = np.array(values(docs, model.score(col("text"))))
    assert np.mean((scores >= 0.3)[700:] == labels[700:]) >= 0.99


def test_estimates_prior_for_overlapping_classes():
    rng = np.random.default_rng(0)

    def sample_features(num_rows, mean):
        features = np.zeros((num_rows, NUM_FEATURES + 1), np.float32)
        features[:, :2], features[:, -1] = rng.normal(mean, 1, (num_rows, 2)), 1
        return features

    unlabelled = rng.permutation(
        np.vstack([sample_features(1500, 2), sample_features(3500, 0)])
    )
    assert estimate_class_prior(sample_features(3000, 2), unlabelled) == pytest.approx(
        0.3, abs=0.04
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        *map(junk, range(9)),
        prose(0, 200_000),
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [rows[10], (None, prose(99), None, None)]
    runs = []
    for num_partitions in (1, 5):
        docs = add_conflicting_columns(
            make_df(spark, rows, num_partitions), "features lot score"
        )
        model = fit_quality_classifier(
            docs, docs.filter("doc_id < 40"), max_positives=30
        )
        runs.append(values(docs, model.score(col("text"))))
    assert runs[0] == runs[1]
    assert runs[0][:3] == [0, 0, 0] and all(0 <= score <= 1 for score in runs[0])


def test_empty_training_data(spark):
    docs = make_documents_df(spark, [None, "some text"])
    empty_df = make_documents_df(spark, [])
    assert values(docs, fit_quality_classifier(docs, empty_df).score(col("text"))) == [
        0,
        0.5,
    ]
    assert (
        values(empty_df, fit_quality_classifier(empty_df, empty_df).score(col("text")))
        == []
    )
