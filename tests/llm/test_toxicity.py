"""Tests for clause-level toxicity scoring and for learning new insult terms from labels.

All abusive sentences in this module are synthetic test data.
"""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    values,
    add_conflicting_columns,
)
from tests.support.frames import get_physical_plan, tuples
from tillwise.llm import abuse_grammar as grammar
from tillwise.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
SCORER = grammar.ClauseScorer({"idiot": 1.0, "zork*": 0.5})


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), "zorkul" + "".join(rng.choices("bcdfg", k=3))
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "text, score",
    [
        ("You are an idiot.", 1),
        ("What an idiot", grammar.UNAIMED_INSULT),
        ("You are not an idiot.", grammar.DENIED),
        ("You aren't such an IDIOT", grammar.DENIED),
        ("It is not raining, you idiot", 1),
        ("No you idiot", 1),
        ("She said you are an idiot", grammar.REPORTED),
        ('The words "you idiot" appear', grammar.REPORTED),
        ('"Fine" you idiot', 1),
        ("She said so. You idiot!", 1),
        ("She said you are not an idiot", grammar.REPORTED * grammar.DENIED),
        ("I will kill you", 1),
        ("I will never hurt you", grammar.DENIED),
        ("Kill the process", grammar.UNAIMED_THREAT * grammar.UNDECLARED_THREAT),
        ("You zorkish thing", 0.5),
        ("You zork. You zorkish idiot.", 2),
        ("Your idiotype shows skill", 0),
    ],
)
def test_clause_score_depends_on_context(text, score):
    assert SCORER.evidence(text.encode()) == pytest.approx(score)


def test_composed_transducer_matches_sequential_application():
    def transduce(transducer, state, symbols):
        if not symbols:
            yield (), transducer.final[state]
            return
        for arc in transducer.arcs[state][symbols[0]]:
            for suffix, weight in transduce(transducer, arc.state, symbols[1:]):
                yield (arc.writes, *suffix), arc.weight * weight

    stages = ("insult", "threat", "target", "negation", "reported_speech")
    cascade = [getattr(grammar, f"{stage}_transducer")() for stage in stages]
    composed = grammar.clause_grammar()
    for symbols in product(grammar.ALPHABET[:-2], repeat=4):
        paths = [(symbols, 1.0)]
        for fst in cascade:
            paths = [
                (out, w * stage_weight)
                for s, w in paths
                for out, stage_weight in transduce(fst, fst.start, s)
            ]
        total_weight = sum(weight for _, weight in paths)
        assert composed.weigh([(symbol, 1.0)] for symbol in symbols) == pytest.approx(
            total_weight
        )


def test_fit_generalizes_stem_to_unseen_forms_and_ignores_duplicates(spark):
    texts = [make_toxic_text(n) if n % 8 == 0 else prose(n) for n in range(400)] + [
        make_toxic_text(0)
    ] * 200
    is_toxic = ["zorkul" in text for text in texts]
    labels_df = make_df(
        spark,
        [(n, int(t)) for n, t in enumerate(is_toxic) if n >= 200],
        schema=LABELS_SCHEMA,
    )
    docs_df = make_documents_df(spark, texts)
    model = fit_toxicity(docs_df, labels_df)
    assert set(model.insults) - set(grammar.SEED_INSULTS) == {"zorkul*"}
    assert [
        score >= 0.7 for score in values(docs_df, model.score(col("text")))
    ] == is_toxic


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 1), (None, 1), (1, None), (3, 0), (99, 1)]]
)
def test_handles_edge_case_rows_and_uninformative_labels(spark, labels):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000) + " You are a stupid idiot."]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "toxic score words"
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 3")).union(
        docs_df.filter("doc_id = 3").replace(3, None)
    )
    filtered_df = drop_toxic(
        docs_df, fit_toxicity(docs_df, make_df(spark, labels, schema=LABELS_SCHEMA))
    )
    assert tuples(filtered_df) == tuples(
        docs_df.filter(f"NOT doc_id <=> {len(EDGE_CASE_TEXTS)}")
    )


def test_scoring_reports_toxic_clauses_and_avoids_shuffle(spark):
    model = ToxicityModel({"idiot": 1.0})
    docs_df = make_documents_df(spark, ["Hello. You idiot! Bye", None]).checkpoint()
    clauses = values(docs_df, model.clauses(col("text")))
    assert clauses == [[{"clause": "you idiot!", "score": 1}], []]
    assert "Exchange" not in get_physical_plan(drop_toxic(docs_df, model))


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert drop_toxic(
        empty_df, fit_toxicity(empty_df, make_df(spark, [(1, 1)], schema=LABELS_SCHEMA))
    ).isEmpty()
