"""Quality filtering by weak supervision, using only built-in Spark SQL functions.

Each rule checks one text ratio and votes good, votes bad or abstains. No labels are needed:
expectation-maximization (EM) estimates each rule's accuracy from the agreement between rules (Dawid
and Skene, 1979). Texts are then filtered on their posterior probability of being good, so a single
outlying ratio does not reject a text.

Null and empty texts have no words: all counts are 0, all rules abstain, and they fail the base
test. Rows are evaluated independently, so duplicate rows and null ids are preserved.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillwise.llm.calibration import logistic, logistic_column
from tillwise.llm.columns import (
    WORD_PATTERN,
    let,
    empty_if_null,
    row_key,
    unique_column_name,
    extract_words,
)
from tillwise.llm.hot_keys import HotKeys
from tillwise.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one row per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by
    der die das und den von zu mit ist nicht ein eine auf sich
    de la le les et des un une du que pour dans est sur
    el los las y en por con una para del se es
""".split()

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 5.0
_EM_MAX_ITERATIONS = 200
_EM_TOLERANCE = 1e-7


@dataclass(frozen=True)
class QualityRule:
    """Votes on ``count / per``: good inside ``good``, bad outside ``tolerable``, else abstains.

    ``trusted_to`` is an assumed lower bound on the rule's accuracy on good texts. Without it, a
    mostly low-quality corpus would train the model to label low-quality text as good.
    """

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    trusted_to: float = 0.9

    def vote(self, signals: Column) -> Column:
        """Return the vote for a ``text_signals`` struct, abstaining when the denominator is 0."""
        ratio = try_divide(signals[self.count], signals[self.per])
        return (
            when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3.5, 7), tolerable=(3, 10)
    ),
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    QualityRule(
        "punctuation",
        "n_punctuation",
        "word_chars",
        good=(0, 0.07),
        tolerable=(0, 0.12),
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    QualityRule(
        "letterless_words",
        "n_letterless",
        "n_words",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    QualityRule(
        "stop_words", "n_stop_words", "n_words", good=(0.1, 0.7), tolerable=(0.04, 0.9)
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.15),
        tolerable=(0, 0.35),
    ),
)


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float = _PRIOR_ACCURACY
    on_bad: float = _PRIOR_ACCURACY

    def evidence(self, vote: int) -> float:
        """Return a vote's good-to-bad log-likelihood ratio, or 0 for a rule worse than chance."""
        if vote == GOOD:
            return max(0.0, math.log(self.on_good / (1 - self.on_bad)))
        if vote == BAD:
            return min(0.0, math.log((1 - self.on_good) / self.on_bad))
        return 0.0


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good texts in a corpus and each rule's accuracy on it."""

    good_share: float
    accuracies: dict[QualityRule, RuleAccuracy]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a text is good, given its votes."""
        pairs = zip(self.accuracies.values(), votes)
        return logistic(
            self._prior_log_odds()
            + sum(accuracy.evidence(vote) for accuracy, vote in pairs)
        )

    def probability(self, signals: Column) -> Column:
        """Return ``posterior`` as a column expression over a ``text_signals`` struct."""
        log_odds = lit(self._prior_log_odds())
        for rule, accuracy in self.accuracies.items():
            evidence_by_vote = array(
                *(lit(accuracy.evidence(vote)) for vote in (BAD, ABSTAIN, GOOD))
            )
            log_odds += evidence_by_vote[rule.vote(signals) - BAD]
        return logistic_column(log_odds)

    def keeps(self, signals: Column, threshold: float) -> Column:
        """Return whether a text passes the base test and its probability reaches ``threshold``."""
        return ~fails_base_test(signals) & (self.probability(signals) >= threshold)

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, signals, ``base_failed``, ``kept`` and ``quality_probability`` per row.

    Texts are scanned once and only their signals are materialized. Other columns are ignored.
    """
    doc_signals = _compute_signals(docs, col("doc_id"))
    model = fit_label_model(doc_signals, rules)
    signals = col("signals")
    return doc_signals.select(
        "doc_id",
        "signals.*",
        fails_base_test(signals).alias("base_failed"),
        model.keeps(signals, threshold).alias("kept"),
        model.probability(signals).alias("quality_probability"),
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all columns unchanged.

    Signals cost far more than a join, so they are computed once and rejected rows are anti-joined.
    """
    key_name = unique_column_name(docs, "key")
    key_expr = row_key(col("doc_id"), col("text"))
    doc_signals = _compute_signals(docs, key_expr.alias(key_name))
    rejected = doc_signals.filter(
        ~fit_label_model(doc_signals, rules).keeps(col("signals"), threshold)
    )
    keyed_docs = docs.withColumn(key_name, key_expr)
    hot_keys = HotKeys.of_rows(doc_signals, key_name)
    return hot_keys.join(
        keyed_docs, rejected.select(key_name).distinct(), "left_anti"
    ).drop(key_name)


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the rules, each computed over the full text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those duplicating an earlier one.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    text = empty_if_null(text)

    def count_matches(pattern: str) -> Column:
        return regexp_count(concat(lit(" "), text), lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_punctuation": count_matches(r"\p{Punct}"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_letterless": count_matches(r"\s[^\s\p{L}]++(?!\S)"),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def fails_base_test(signals: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of rule votes."""
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def fit_label_model(
    doc_signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from the ``signals`` column of a whole corpus.

    The model depends only on vote pattern counts, so one aggregation serves all EM iterations.
    Pseudo-counts smooth each accuracy toward 0.8 when votes are sparse or the corpus is empty.
    """
    if not 0 < len(rules) <= MAX_RULES or len(set(rules)) < len(rules):
        raise ValueError(f"Give 1 to {MAX_RULES} different rules")
    votes = let(
        col("signals"), lambda signals: array(*(r.vote(signals) for r in rules))
    )
    pattern_counts = sorted(doc_signals.groupBy(votes.alias("votes")).count().collect())

    model = LabelModel(_PRIOR_ACCURACY, dict.fromkeys(rules, RuleAccuracy()))
    posteriors = [model.posterior(votes) for votes, _ in pattern_counts]
    for _ in range(_EM_MAX_ITERATIONS):
        model = _maximization_step(rules, pattern_counts, posteriors)
        previous, posteriors = posteriors, [
            model.posterior(votes) for votes, _ in pattern_counts
        ]
        if all(
            abs(old - new) < _EM_TOLERANCE for old, new in zip(previous, posteriors)
        ):
            break
    return model


def _compute_signals(docs: DataFrame, key_expr: Column) -> DataFrame:
    return materialize(
        docs.select(key_expr, text_signals(col("text")).alias("signals"))
    )


def _maximization_step(
    rules: Sequence[QualityRule], pattern_counts: list, posteriors: list[float]
) -> LabelModel:
    """Run the M-step, given each vote pattern's posterior probability of being good."""
    good_counts = [
        (votes, count * prob)
        for (votes, count), prob in zip(pattern_counts, posteriors)
    ]
    bad_counts = [
        (votes, count * (1 - prob))
        for (votes, count), prob in zip(pattern_counts, posteriors)
    ]

    def smoothed_rate(successes: float, failures: float) -> float:
        return (successes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            successes + failures + _PRIOR_VOTES
        )

    def estimate_accuracy(weighted_counts: list, rule_index: int, label: int) -> float:
        correct = sum(
            count for votes, count in weighted_counts if votes[rule_index] == label
        )
        incorrect = sum(
            count for votes, count in weighted_counts if votes[rule_index] == -label
        )
        return smoothed_rate(correct, incorrect)

    accuracies = {
        rule: RuleAccuracy(
            max(estimate_accuracy(good_counts, i, GOOD), rule.trusted_to),
            estimate_accuracy(bad_counts, i, BAD),
        )
        for i, rule in enumerate(rules)
    }
    return LabelModel(
        smoothed_rate(sum(n for _, n in good_counts), sum(n for _, n in bad_counts)),
        accuracies,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. The first pass sorts longs that pack each trigram's
    hash (high bits) and position (low bits), which eliminates most trigrams. Only the remaining
    candidates are sorted by their text, to rule out hash collisions.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("phrase"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicates_by_key(
        transform(first_words, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["phrase"]
    )
    positions = transform(
        duplicates, lambda trigram: array(*(trigram["start"] + i for i in range(3)))
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. Sorting the items must order them by ``key``."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)
