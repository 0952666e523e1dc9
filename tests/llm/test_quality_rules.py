"""Tests that signal counts match a Python reference and weighted votes reject low-quality text."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    junk,
    prose,
    split_words,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, get_physical_plan, tuples
from tillwise.llm.quality_rules import (
    RULES,
    QualityRule,
    fit_label_model,
    evaluate_quality,
    filter_by_quality_rules,
    text_signals,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def recount(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("ab#é😀  \n\t", k=rng.randrange(400))) for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \nx",
        prose(0, 200_000),
    ]
    actual = collect_dicts(evaluate_quality(make_documents_df(spark, texts)), "doc_id")
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == list(
        map(recount, texts)
    )
    assert not any(row["kept"] for row in actual if row["base_failed"])


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    hashes_df = spark.range(400_000).selectExpr(
        "string(id) AS word", "hash('a', 'b', word) AS h"
    )
    buckets_df = hashes_df.groupBy("h").agg({"word": "collect_list"}).toDF("h", "words")
    word_a, word_b = buckets_df.filter("size(words) = 2").first()["words"]
    (row,) = collect_dicts(
        evaluate_quality(make_documents_df(spark, [f"a b {word_a} a b {word_b}"]))
    )
    assert row["n_repeat_words"] == 0


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    numeric_text = (
        prose(1000) + " 1984" * 2 + "".join(f" {n}" for n in range(1000, 1040))
    )
    texts = [*map(prose, range(150)), numeric_text, *map(junk, range(30))]
    keep_flags = [
        row["kept"]
        for row in collect_dicts(
            evaluate_quality(make_documents_df(spark, texts)), "doc_id"
        )
    ]
    assert keep_flags == [True] * 151 + [False] * 30


@pytest.mark.parametrize("make, expected", [(prose, True), (junk, False)])
def test_single_class_corpus_gets_single_label(spark, make, expected):
    evaluated_df = evaluate_quality(make_documents_df(spark, map(make, range(90))))
    assert {row["kept"] for row in collect_dicts(evaluated_df)} == {expected}


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6}

    def sample_signal(label, accuracy):
        return (
            1 if rng.random() < 0.2 else 0 if label == (rng.random() < accuracy) else 2
        )

    labels = [rng.random() < 0.7 for _ in range(20_000)]
    rows = [
        ({"one": 1, **{n: sample_signal(label, a) for n, a in accuracies.items()}},)
        for label in labels
    ]
    schema = "signals struct<one: int, a: int, b: int, c: int, d: int>"
    rules = [
        QualityRule(name, name, "one", (0, 0), (0, 1), trusted_to=0.5)
        for name in accuracies
    ]
    model = fit_label_model(make_df(spark, rows, schema=schema), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for rule, estimate in model.accuracies.items():
        true_accuracy = pytest.approx(accuracies[rule.name], abs=0.04)
        assert estimate.on_good == true_accuracy and estimate.on_bad == true_accuracy


def test_filter_preserves_columns_and_edge_case_rows_without_python_udfs(spark):
    rows = [(1, prose(1), None, None)] * 2 + [
        (None, prose(2), "en", "a"),
        (3, None, None, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows), "signals kept n_words votes"
    ).checkpoint()
    filtered_df = filter_by_quality_rules(docs)
    assert tuples(filtered_df) == tuples(docs.filter("text IS NOT NULL"))
    assert [row["kept"] for row in collect_dicts(evaluate_quality(docs), "doc_id")] == [
        True
    ] * 3 + [False]
    assert not any(
        node in get_physical_plan(filtered_df) for node in ("Python", "Arrow", "regexp")
    )
    signals_plan = get_physical_plan(docs.select(text_signals(docs["text"])))
    assert not any(node in signals_plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_table_and_too_many_rules(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        evaluate_quality(empty_df).isEmpty()
        and filter_by_quality_rules(empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="different rules"):
        evaluate_quality(empty_df, RULES * 2)
