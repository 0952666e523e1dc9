"""Tests for language identification: held-out accuracy and score calibration."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_df,
    prose,
    values,
    add_conflicting_columns,
)
from tillwise.llm.language_id import Ftrl, fit_language_model

LANGUAGES = list(SYLLABLES)


def make_corpus(num_docs, wrong_share=0.0):
    rng, rows = random.Random(num_docs), []
    for n in range(num_docs):
        lang = LANGUAGES[n % 3]
        label = (
            LANGUAGES[(n + rng.choice([1, 2])) % 3]
            if rng.random() < wrong_share
            else lang
        )
        rows.append((n, prose(n, rng.choice([6, 40]), lang), label, None))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "xx", None),
        (1, "123", "xx", None),
        (2, "words", None, None),
    ]
    rows = make_corpus(240) + make_corpus(240)[:5] + edge_case_rows
    return fit_language_model(
        add_conflicting_columns(make_df(spark, rows), "lot label content shard")
    )


def test_held_out_accuracy(spark, model):
    rows = make_corpus(600)[300:]
    predictions = values(make_df(spark, rows), model.predict(col("text")))
    assert model.languages == ("de", "en", "fr")
    assert (
        np.mean([pred["lang"] == row[2] for pred, row in zip(predictions, rows)])
        >= 0.99
    )


def test_predicts_on_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    long_text = prose(1, 300, "en")[:200] + prose(1, 100_000, "de")
    docs = make_documents_df(spark, [None, "", " 12 ² ?!😀", "日", long_text])
    predictions = values(docs, model.predict(col("text")))
    assert predictions[:3] == [{"lang": "und", "score": 0}] * 3
    assert predictions[3]["lang"] in LANGUAGES and predictions[3]["score"] < 0.6
    assert predictions[4]["lang"] == "de"


def test_scores_are_calibrated_under_noisy_labels(spark):
    rows = make_corpus(4500, wrong_share=0.25)
    model = fit_language_model(make_df(spark, rows[:3600]))
    predictions = values(make_df(spark, rows[3600:]), model.predict(col("text")))
    accuracy = np.mean(
        [pred["lang"] == row[2] for pred, row in zip(predictions, rows[3600:])]
    )
    assert accuracy > 0.65
    assert np.mean([pred["score"] for pred in predictions]) == pytest.approx(
        accuracy, abs=0.07
    )


def test_l1_penalty_drops_features(spark, model):
    sparse_model = fit_language_model(
        make_df(spark, make_corpus(240)), learner=Ftrl(l1=0.2)
    )
    assert 0 < len(sparse_model.used) < len(model.used) / 2


def test_empty_and_single_language_training_data(spark):
    empty_df = make_documents_df(spark, [])
    prediction_col = fit_language_model(empty_df).predict(col("text"))
    assert values(make_documents_df(spark, ["words"]), prediction_col) == [
        {"lang": "und", "score": 0}
    ]
    assert values(empty_df, prediction_col) == []
    english_df = make_documents_df(spark, ["one language"])
    assert (
        values(english_df, fit_language_model(english_df).predict(col("text")))[0][
            "lang"
        ]
        == "en"
    )
