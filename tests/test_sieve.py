"""Tests that the Bloom filter split preserves all rows and lets most lines skip replay detection."""

import pytest

from tests.support import shop
from tests.support.frames import count_shuffled_rows, tuples
from tillwise.operators.replays import mark_replays
from tillwise.operators.sieve import MAX_WORDS, split_by_bloom_filter
from tillwise.sources.tables import LANDED_LINES


@pytest.mark.parametrize(("words", "most_kept"), [(MAX_WORDS, 600), (1, 5000)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr("tillwise.operators.sieve.MAX_WORDS", words)
    hashes_df = spark.range(500).selectExpr("xxhash64(id)")
    candidates, unmatched = map(
        tuples,
        split_by_bloom_filter(
            spark.range(-1, 5000), "IF(id < 0, NULL, xxhash64(id))", hashes_df
        ),
    )
    assert candidates[:500] == [(row_id,) for row_id in range(500)]
    assert len(candidates) <= most_kept
    assert sorted(candidates + unmatched) == [(row_id,) for row_id in range(-1, 5000)]


def test_unique_lines_are_not_shuffled(spark, as_if_large):
    originals = [
        shop.make_line(line_id, invoice_no=str(line_id)) for line_id in range(400)
    ]
    replay = shop.make_line(400, shop.make_timestamp(1), invoice_no="7")
    marked_df = mark_replays(shop.make_df(spark, LANDED_LINES, [*originals, replay]))
    assert count_shuffled_rows(marked_df) < 20
    expected = [
        (line_id, line_id == 400, int(line_id in (7, 400))) for line_id in range(401)
    ]
    assert tuples(marked_df.select("line_id", "is_replay", "replay_count")) == expected
