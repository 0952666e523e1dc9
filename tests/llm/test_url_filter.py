"""Tests that matching URL rules take precedence and language model scores match a reference."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_df, add_conflicting_columns
from tests.support.frames import collect_dicts, get_physical_plan
from tillwise.llm.queries import URL_RULES
from tillwise.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, score_urls


def make_pages_df(spark, urls):
    return make_df(spark, enumerate(urls), schema="page_id long, url string")


def mean_log_likelihood(examples, url):
    def extract_ngrams(text):
        padded = f"\x02\x02\x02{text}\x03"
        return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]

    context_counts = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for offset in range(4):
            context_counts[context[offset:]][character] += 1
    log_likelihood = 0
    for context, character in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None, (context_counts[context[offset:]] for offset in (3, 2, 1, 0))
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(prob)
    return log_likelihood / (len(url) + 1)


def test_parses_urls_and_applies_rules(spark):
    long_path = "/de/" + "x" * 200_000
    cases = [
        (
            "https://WWW.Example.NET/en/1?a=/b#c",
            "www.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://planet/", "planet", "/", None),
        ("http://example.net", "example.net", "", None),
        ("http://example.net?x=/en/", "example.net", "", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("ftp://É.org/fr/\nx://y", "É.org", "/fr/\nx://y", "org/fr/"),
        (f"a/b://example.com{long_path}", "example.com", long_path, "example.com/de/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [url for url, *_ in cases]), "host rule verdict salt"
    )
    classified_df = classify_urls(pages_df.union(pages_df.replace(0, None)), URL_RULES)
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )
    rows = collect_dicts(classified_df)
    assert len(rows) == 2 * len(cases)
    rule_verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    for row in rows:
        assert (row["host"], row["path"], row["rule"]) == cases[row["page_id"] or 0][1:]
        model_verdict = BLOCK if row["block_probability"] > 0.5 else ALLOW
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)


def test_scores_match_reference_witten_bell(spark, at_both_sizes):
    rng = random.Random(0)
    urls = sorted(
        {"".join(rng.choices("ab/.😀", k=rng.randrange(12))) for _ in range(90)}
    )
    rows = [(url, [ALLOW, BLOCK, None][n % 3]) for n, url in enumerate(urls)] + [
        ("zz", None)
    ]
    allowed, blocked = (
        [url for url, label in rows if label == verdict] for verdict in (ALLOW, BLOCK)
    )
    scored_rows = collect_dicts(
        score_urls(make_df(spark, rows, schema="url string, kind string"), col("kind"))
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        expected = mean_log_likelihood(blocked, row["url"]) - mean_log_likelihood(
            allowed, row["url"]
        )
        assert row["log_ratio"] == pytest.approx(expected, abs=1e-8)


def test_unmatched_urls_are_classified_by_language_models(spark):
    rng = random.Random(1)
    words = {
        ALLOW: ["library", "science", "history"],
        BLOCK: ["casino", "jackpot", "pills"],
    }
    tlds = {ALLOW: ["aa", "cc"], BLOCK: ["bb", "cc"]}
    labels = rng.choices([ALLOW, BLOCK], k=500)
    urls = [
        "http://{}-{}.{ending}/{}/{n}".format(
            *rng.choices(words[label], k=3), ending=rng.choice(tlds[label]), n=n
        )
        for n, label in enumerate(labels)
    ]
    classified_df = classify_urls(
        make_pages_df(spark, urls), [UrlRule(ALLOW, "aa"), UrlRule(BLOCK, "bb")]
    )
    assert [row["verdict"] for row in collect_dicts(classified_df, "page_id")] == labels


def test_models_default_to_allow_without_examples_of_both_classes(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.net/", "http://a.com/"]), URL_RULES
    )
    assert [row["verdict"] for row in collect_dicts(classified_df, "page_id")] == [
        BLOCK,
        ALLOW,
    ]
    assert classify_urls(make_pages_df(spark, []), []).isEmpty()
