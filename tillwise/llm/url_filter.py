"""Rule-based URL filtering, with two character language models as a fallback for unmatched URLs.

One variable-order Markov model is trained on the URLs that rules allow, and another on those they
block. Each predicts a character from up to three preceding ones, backing off to shorter contexts
where counts are sparse (Witten and Bell, 1991). A URL's score is its per-character log-likelihood
ratio. Some rule-matched URLs are held out to calibrate that score into a block probability. The
implementation uses only Spark SQL functions, joins and aggregations.

A null URL, or one without ``://``, has an empty host and path; it matches no rule and is scored
as is. Duplicate URLs are counted once and get the same verdict in every row. Unless the rules match
both allowed and blocked URLs, no score is computed and unmatched URLs are allowed. Block rules win
ties between rules of equal length. URLs are never truncated, and empty input gives an empty result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tillwise.llm.calibration import Sigmoid, fit_sigmoid
from tillwise.llm.columns import empty_if_null, salt
from tillwise.llm.hot_keys import HotKeys
from tillwise.operators import joins
from tillwise.session import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CONTEXT_CHARACTERS = 3

_START, _END = "\x02", "\x03"
# Alphabet size of the uniform base distribution used for unseen characters.
_UNSEEN_CHARACTERS = 256
# One in N rule-matched URLs is held out for calibration.
_CALIBRATION_STRIDE = 5
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path. The matching rule with the longest name takes priority."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model scores for each row.

    The scores are ``log_ratio``, which is higher for URLs that resemble blocked ones, and
    ``block_probability``. A URL that matches no rule is blocked if that probability exceeds
    ``threshold``. Other columns of ``pages`` are ignored.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}")
    # Salt the join key so that very common URLs do not skew the final join.
    salted_pages = pages.select(
        "page_id",
        empty_if_null(col("url")).alias("url"),
        salt(col("page_id")).alias("salt"),
    )
    distinct_urls = salted_pages.groupBy("url").agg(collect_set("salt").alias("salts"))
    urls = materialize(
        _with_matching_rule(distinct_urls, rules).select("url", "salts", "ruled")
    )

    is_holdout = _calibration_filter(urls)
    if is_holdout is None:
        scored = urls.withColumn("log_ratio", lit(None).cast("double"))
        curve = None
    else:
        scored = materialize(score_urls(urls, when(~is_holdout, col("ruled"))))
        curve = fit_sigmoid(
            scored.filter(is_holdout), col("log_ratio"), col("ruled") == BLOCK
        )
    if not curve or curve.slope <= 0:
        curve = Sigmoid(1.0, 0.0)

    probability = curve.probability(col("log_ratio"))
    model_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
    salted_scores = scored.select("url", explode("salts").alias("salt"), "log_ratio")
    return _with_matching_rule(
        salted_pages.join(salted_scores, ["url", "salt"]), rules
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("ruled", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def score_urls(urls: DataFrame, training_label: Column) -> DataFrame:
    """Add ``log_ratio`` to ``urls``, which must have one row per distinct ``url``.

    ``training_label`` is the verdict whose model a URL trains, or null to exclude it from training.
    """
    # Key by digest: referencing the URL after the explode would read a long one once per character.
    keyed_urls = urls.withColumn("digest", unhex(sha2("url", 224)))
    ngrams = keyed_urls.withColumn("trains", training_label).select(
        "digest", "trains", explode(_char_ngrams(col("url"))).alias("window")
    )
    verdict_counts = (
        count_if(col("trains") == verdict).alias(verdict) for verdict in VERDICTS
    )
    counts = materialize(
        ngrams.groupBy("window").agg(count("*").alias("count"), *verdict_counts)
    )
    # Fixed-point sums are order-independent, so verdicts at the threshold are deterministic.
    ratios = _log_ratios(counts).select(
        "window", F.round(col("log_ratio") * 1e9).cast("long").alias("billionths")
    )
    mean_log_ratio = (F.sum("billionths") / count("*") / 1e9).alias("log_ratio")
    scored_ngrams = _join_log_ratios(
        ngrams.select("digest", "window"), materialize(ratios), counts
    )
    return keyed_urls.join(
        scored_ngrams.groupBy("digest").agg(mean_log_ratio), "digest"
    ).drop("digest")


def _join_log_ratios(
    ngrams: DataFrame, ratios: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join n-grams to ``ratios``, broadcasting it if small, else only hot keys such as "http"."""
    if joins.estimate_size_bytes(ratios) <= joins.BROADCAST_BYTES:
        return ngrams.join(broadcast(ratios), "window")
    return HotKeys.of_counts(counts, "window").join(ngrams, ratios)


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the highest-priority matching ``rule`` and its verdict, ``ruled``."""
    host, path = col("host"), col("path")
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )

    def get_first_match(field: str) -> Column:
        matches = (
            when(rule.fits(host, path), getattr(rule, field))
            for rule in rules_by_priority
        )
        return coalesce(*matches, lit(None).cast("string"))

    parsed = df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed.withColumns(
        {"rule": get_first_match("name"), "ruled": get_first_match("verdict")}
    )


def _calibration_filter(urls: DataFrame) -> Column | None:
    """Return a predicate for the calibration holdout, or None if either verdict has no examples.

    The predicate is always false if the holdout would leave either model without training data.
    """
    is_sampled = pmod(xxhash64("url"), lit(_CALIBRATION_STRIDE)) == 0
    by_verdict = (
        urls.filter("ruled IS NOT NULL")
        .groupBy("ruled")
        .agg(bool_or(~is_sampled))
        .collect()
    )
    if len(by_verdict) < len(VERDICTS):
        return None
    return (
        is_sampled
        & col("ruled").isNotNull()
        & lit(all(can_train for _, can_train in by_verdict))
    )


def _char_ngrams(url: Column) -> Column:
    """Extract, in one pass, the n-gram ending at each character of the URL and at its end marker."""
    padded = concat(lit(_START * CONTEXT_CHARACTERS), url, lit(_END))
    return regexp_extract_all(
        padded, lit(f"(?s)(?=(.{{{CONTEXT_CHARACTERS + 1}}}))."), 1
    )


def _log_ratios(counts: DataFrame) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character."""
    suffixes = array(
        *(right("window", lit(n + 1)) for n in range(CONTEXT_CHARACTERS + 1))
    )
    by_order = counts.select("*", posexplode(suffixes).alias("order", "gram"))
    suffix_counts = by_order.groupBy("gram").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )

    # A context has one row per following character, so the alphabet size bounds each partition.
    context_window = Window.partitionBy(left("gram", length("gram") - 1))

    def compute_witten_bell(verdict: str) -> Column:
        """Return the discounted probability and the backoff weight for the shorter context."""
        distinct_next_chars = count_if(col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + distinct_next_chars
        discounted_prob = coalesce(try_divide(verdict, denominator), lit(0.0))
        backoff_weight = coalesce(
            try_divide(distinct_next_chars, denominator), lit(1.0)
        )
        return struct(
            discounted_prob.alias("own"), backoff_weight.alias("passed_on")
        ).alias(verdict)

    def interpolate_probability(verdict: str) -> Column:
        estimate = lit(1 / _UNSEEN_CHARACTERS)
        for order in range(CONTEXT_CHARACTERS + 1):
            term = when(col("order") == order, col(verdict))
            estimate = F.max(term["own"]) + F.max(term["passed_on"]) * estimate
        return estimate

    smoothing_terms = suffix_counts.select("gram", *map(compute_witten_bell, VERDICTS))
    backoff_chains = joins.join_lookup(
        by_order.select("window", "order", "gram"), smoothing_terms, ["gram"]
    )
    log_ratio = log(interpolate_probability(BLOCK) / interpolate_probability(ALLOW))
    return backoff_chains.groupBy("window").agg(log_ratio.alias("log_ratio"))
