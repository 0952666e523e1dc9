"""Toxicity scoring with a weighted finite-state clause grammar, fitted on labelled documents.

The grammar is fixed; see ``abuse_grammar``. Labels are used to learn the two corpus-specific parts:
a lexicon of insulting words and stems in any language, and a calibration curve that maps the
evidence from a text's matched clauses to a probability.

Scoring is a column function, so it needs no shuffle and leaves other columns unchanged. Null and
empty texts match nothing and get the lowest score. Labels with a null id or value are ignored, and
an id with conflicting labels counts as toxic. Unless both classes are present, the seed lexicon is
used and scores are uncalibrated. Texts are never truncated, and identical texts get identical
scores. A score equal to the threshold counts as toxic. Empty input produces an empty result.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    lit,
    substring,
    when,
)

from tillwise.llm.abuse_grammar import (
    SEED_INSULTS,
    SEED_WEIGHT,
    ClauseScorer,
    normalize_text,
    tokenize,
)
from tillwise.llm.batches import map_texts
from tillwise.llm.calibration import Sigmoid, fit_sigmoid
from tillwise.llm.columns import encode_utf8
from tillwise.llm.samples import sample_texts
from tillwise.session import materialize

MAX_TRAINING_DOCS = 20_000
MAX_CANDIDATES = 50_000
STEM_LENGTHS = range(4, 8)
# Thresholds for a lexicon entry: lift in toxic over clean text, document frequency, and surprisal
# (in nats). The surprisal threshold is strict enough to allow testing millions of candidates.
MIN_LIFT = 30
MIN_DOCUMENTS = 2
MIN_SURPRISE = 16.0
_SEED_PRIOR_CONTEXTS = 2
# The uncalibrated score is 0.5 when the evidence equals _HALF_SATURATION_EVIDENCE plus
# _CHANCE_MARGIN times the evidence expected from clean text of the same length.
_HALF_SATURATION_EVIDENCE = 0.5
_CHANCE_MARGIN = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon (a trailing ``*`` marks a stem) and its calibration parameters.

    ``chance_rate`` is the baseline evidence per byte in clean text.
    """

    insults: dict[str, float]
    chance_rate: float = 0.0
    curve: Sigmoid | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is toxic."""
        raw_score = _evidence_score(
            self.evidence(text), F.length(encode_utf8(text)), self.chance_rate
        )
        return self.curve.probability(raw_score) if self.curve else raw_score

    def evidence(self, text: Column) -> Column:
        """Return the sum of the matched clause scores for each text."""
        return map_texts(text, ClauseScorer(self.insults).evidence, "double")

    def clauses(self, text: Column) -> Column:
        """Return each matched ``clause`` and its ``score``, to explain a text's overall score."""
        scorer = ClauseScorer(self.insults)
        return map_texts(
            text,
            lambda content: list(scorer.matched_clauses(content)),
            "array<struct<clause: string, score: double>>",
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit a toxicity model on the full text of up to ``max_docs`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1).
    """
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    sample = materialize(
        sample_texts(docs, labels_by_doc.agg(expr("max(toxic) = 1 AS toxic")), max_docs)
    )
    lexicon = learn_toxic_lexicon(sample)
    text = col("text")
    evidence = ToxicityModel(lexicon).evidence(text).alias("evidence")
    scored = materialize(
        sample.select("toxic", evidence, F.length(encode_utf8(text)).alias("bytes"))
    )
    chance_rate_expr = "coalesce(try_divide(sum(evidence), sum(bytes)), 0)"
    rate = round(scored.filter("NOT toxic").selectExpr(chance_rate_expr).first()[0], 12)
    curve = fit_sigmoid(
        scored, _evidence_score(col("evidence"), col("bytes"), rate), col("toxic")
    )
    return ToxicityModel(lexicon, rate, curve if curve and curve.slope > 0 else None)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(model.score(col("text")) < threshold)


def learn_toxic_lexicon(sample: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict ``toxic`` in ``sample``, mapped to their precision.

    Entries are counted once per distinct preceding word rather than per occurrence, so duplicates
    of a toxic text do not add its benign words to the lexicon. Only the ``MAX_CANDIDATES``
    highest-precision entries are considered, which bounds the model size.
    """
    word_counts = materialize(_count_word_contexts(sample))
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return dict.fromkeys(SEED_INSULTS, SEED_WEIGHT)

    min_odds = MIN_LIFT * total_toxic / total_clean
    min_contexts = MIN_SURPRISE / math.log1p(total_clean / total_toxic)

    def meets_thresholds(toxic, clean):
        return (toxic >= min_odds * clean) & (toxic - clean >= min_contexts)

    candidates = (
        _count_entry_contexts(word_counts)
        .filter(meets_thresholds(col("toxic"), col("clean")))
        .filter(bit_count("documents") >= MIN_DOCUMENTS)
        .select("entry", "toxic", "clean")
        .orderBy(
            desc(col("toxic") / (col("clean") + 1)), desc(F.length("entry")), "entry"
        )
        .take(MAX_CANDIDATES)
    )
    lexicon = _seed_weights(word_counts)
    selected = set()
    covered_toxic = Counter()
    covered_clean = Counter()
    for entry, toxic, clean in candidates:
        # Evaluate a short stem only on contexts not already covered by a higher-precision entry.
        toxic, clean = toxic - covered_toxic[entry], clean - covered_clean[entry]
        prefix_stems = {entry.rstrip("*")[:length] + "*" for length in STEM_LENGTHS}
        if meets_thresholds(toxic, clean) and selected.isdisjoint(prefix_stems):
            lexicon[entry] = toxic / (toxic + clean + 1)
            selected.add(entry)
            covered_toxic.update(dict.fromkeys(prefix_stems, toxic))
            covered_clean.update(dict.fromkeys(prefix_stems, clean))
    return lexicon


def _evidence_score(evidence: Column, num_bytes: Column, chance_rate: float) -> Column:
    """Scale evidence to a 0-1 score, relative to the baseline for clean text of the same size."""
    half_saturation = (
        _HALF_SATURATION_EVIDENCE + _CHANCE_MARGIN * chance_rate * num_bytes
    )
    return 1 - half_saturation / (evidence + half_saturation)


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count each word's distinct contexts in ``toxic`` and in ``clean`` text.

    ``documents`` is a 64-bit bitmap; each text that adds a new toxic context hashes to one bit.
    """
    tokens = map_texts(
        col("text"), lambda content: tokenize(normalize_text(content)), "array<string>"
    )
    contexts = (
        sample.select("toxic", F.hash("text").alias("document"), tokens.alias("words"))
        .selectExpr("toxic", "document", "words", "array_prepend(words, '') AS before")
        .selectExpr(
            "toxic", "document", "inline(arrays_zip(words, before)) AS (word, before)"
        )
        .filter("word IS NOT NULL")
        .groupBy("word", F.hash("before"), "toxic")
        .agg(F.min("document").alias("document"))
    )
    return contexts.groupBy("word").agg(
        count_if("toxic").alias("toxic"),
        count_if(~col("toxic")).alias("clean"),
        expr("bit_or(if(toxic, shiftleft(1L, pmod(document, 64)), 0))").alias(
            "documents"
        ),
    )


def _count_entry_contexts(word_counts: DataFrame) -> DataFrame:
    """Aggregate the context counts and document bitmaps for each word and each of its stems."""
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    entries = word_counts.withColumn(
        "entry", explode(array_compact(array("word", *stems)))
    )
    return entries.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        bit_or("documents").alias("documents"),
    )


def _seed_weights(word_counts: DataFrame) -> dict[str, float]:
    """Estimate seed insult weights from the labelled counts, with the default weight as a prior."""
    weights = dict.fromkeys(SEED_INSULTS, SEED_WEIGHT)
    seed_counts = word_counts.filter(col("word").isin(SEED_INSULTS)).select(
        "word", "toxic", "clean"
    )
    for word, toxic, clean in seed_counts.collect():
        weights[word] = (toxic + _SEED_PRIOR_CONTEXTS * SEED_WEIGHT) / (
            toxic + clean + _SEED_PRIOR_CONTEXTS
        )
    return weights
