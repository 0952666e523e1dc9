"""Tests that byte-level BPE token ids match tiktoken and decode to the original bytes."""

import os
import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    values,
    add_conflicting_columns,
)
from tillwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    merge_bytes,
    pack_and_decode,
)
from tillwise.llm.perfect_hash import PerfectHash

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(rank_files):
    return Vocabulary.load()


def encode_with_tiktoken(vocabulary, texts):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = [b"key\x00" * (n % 3) + str(n).encode() for n in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert set(table.slots([b"", b"0\x00", *(key + b"?" for key in keys)])) == {-1}


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {**SINGLE_BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258}
    assert merge_bytes(b"abc", ranks) == (97, 256)
    assert merge_bytes(b"aaa", ranks) == (258, 97)


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    vocabulary = Vocabulary({**SINGLE_BYTE_RANKS, b"xyz": 256})
    assert vocabulary.encode_batch([b"xyz", b"xyzx"], {}).to_pylist() == [
        [256],
        list(b"xyzx"),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_unicode_matches_tiktoken(rank_files, name):
    vocabulary = Vocabulary.load(os.path.join(rank_files, name))
    rng = random.Random(0)
    parts = [
        *" \t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u200b\u3000\ufeff'aZé日٣²Ⅷ😀\u0301_.",
        "'ll",
        "  ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    chars = [
        chr(codepoint)
        for codepoint in range(0x33500)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts += [
        "".join(f" {c}'s" for c in chars[i : i + 64]) for i in range(0, len(chars), 64)
    ]
    actual = vocabulary.encode_batch([text.encode() for text in texts], {}).to_pylist()
    mismatches = [
        text
        for text, a, b in zip(texts, actual, encode_with_tiktoken(vocabulary, texts))
        if a != b
    ]
    assert not len(mismatches), ascii(mismatches[0])


def test_round_trip_on_spark(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 50_000,
        prose(1, 100_000),
        prose(2),
        prose(2),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, texts), "ids value")
    token_ids = encode(col("text"), vocabulary)
    assert values(docs, token_ids) == encode_with_tiktoken(vocabulary, texts)
    assert values(docs, decode(token_ids, vocabulary)) == [
        (text or "").encode() for text in texts
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", None]])
def test_round_trip_with_null_or_empty_input(spark, vocabulary, texts):
    token_ids = encode(col("text"), vocabulary)
    assert values(make_documents_df(spark, texts), decode(token_ids, vocabulary)) == [
        b""
    ] * len(texts)


def test_decode_handles_null_empty_and_invalid_token_ids(spark):
    rows = enumerate([None, [], [104, 105], [104, 256], [-1], [None, 104]])
    ids_df = make_df(spark, rows, 1, "doc_id long, ids array<int>")
    decoded = values(ids_df, decode(col("ids"), Vocabulary(SINGLE_BYTE_RANKS)))
    assert decoded == [b"", b"", b"hi", None, None, None]
    packed_and_decoded = pack_and_decode(col("ids"), Vocabulary(SINGLE_BYTE_RANKS))
    actual = [
        tuple(row.values())
        for row in values(ids_df.filter("doc_id < 3"), packed_and_decoded)
    ]
    assert actual == [(b"", b""), (b"", b""), (b"h\0\0\0i\0\0\0", b"hi")]
