"""Synthetic text, edge-case inputs and DataFrame helpers for the corpus tests."""

import random
import re
from itertools import product

from tillwise.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er an ing ly on st he wh ea",
    "de": "ein sch ung keit ach ver tz ge pf ü",
    "fr": "eau oi que ier é ment aux ç elle ou",
}
STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to",
    "de": "der die und das",
    "fr": "le la et les",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "a\u00a0b\u2003c\x1cd",
    "😀 日本語 İ ß\r\n" * 3,
]


def prose(seed, words=120, lang="en"):
    """Generate sentences of synthetic words mixed with real stop words."""
    rng = random.Random(f"{seed} {lang}")
    stems = ["".join(parts) for parts in product(SYLLABLES[lang].split(), repeat=3)]
    stop_words = STOP_WORDS_BY_LANGUAGE[lang].split()
    tokens = [
        rng.choice(stop_words if rng.random() < 0.3 else stems) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(seed):
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    words = prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
    ][seed % 3]


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame with ids starting at 0 and a single language and source."""
    return make_df(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)], num_partitions
    )


def make_df(spark, rows, num_partitions=3, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return create_local_dataframe(spark, rows, schema).repartition(num_partitions)


def add_conflicting_columns(df, column_names):
    """Add dummy columns whose names collide with those the operators use internally."""
    return df.selectExpr(
        "*", *(f"'clutter' AS {name}" for name in column_names.split())
    )


def values(df, column):
    """Collect the values of a column expression as a list, ordered by ``doc_id``."""
    table = df.select("doc_id", column.alias("value")).toArrow().sort_by("doc_id")
    return table["value"].to_pylist()
