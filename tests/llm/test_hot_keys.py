"""Data skew tests: results stay correct and tasks balanced when one row is a third of a table."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import make_df, junk, prose, add_conflicting_columns
from tests.support.frames import collect_dicts, get_physical_plan, tuples
from tillwise.llm import top_k
from tillwise.llm.hot_keys import HotKeys
from tillwise.llm.mixing import MixRecipe, mix_documents, plan_mix
from tillwise.llm.quality_rules import filter_by_quality_rules
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.url_filter import ALLOW, BLOCK, score_urls
from tillwise.llm.warc import read_archive, write_archive
from tillwise.session import materialize

NUM_PARTITIONS = 8
CONFLICTING_COLUMNS = "key count part before turn drawn"


@pytest.fixture(autouse=True)
def shuffled_joins(monkeypatch, settings):
    """Lower the hot key threshold to 20 rows; disable auto-broadcast and partition coalescing."""
    monkeypatch.setattr("tillwise.llm.hot_keys.MIN_HOT_ROWS", 20)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        }
    )


def keyed_rows(spark):
    rows = [
        (key, n) for n, key in enumerate([1] * 200 + [2] * 50 + list(range(3, 100)) * 2)
    ]
    return materialize(make_df(spark, rows, NUM_PARTITIONS, "key long, n long"))


def make_skewed_corpus(spark, *hot_rows):
    """Create 60 distinct clean documents plus 60 copies of each (id, text) in ``hot_rows``."""
    rows = [*((n, prose(n)) for n in range(60)), *hot_rows * 60]
    docs = make_df(spark, [(*row, "en", "web") for row in rows], NUM_PARTITIONS)
    return materialize(add_conflicting_columns(docs, CONFLICTING_COLUMNS))


def get_max_partition_share(df, condition):
    """Return the largest fraction of matching rows held by a single partition.

    Materialize first so that predicate pushdown cannot change the partitioning being measured.
    """
    counts = Counter(
        tuples(materialize(df).filter(condition).select(spark_partition_id()))
    )
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = keyed_rows(spark)
    lookup_df = spark.range(1, 120, 2).selectExpr("id AS key", "-id AS value")
    joined_df = HotKeys.of_rows(df, "key").join(df, lookup_df, how)
    assert tuples(joined_df) == tuples(df.join(lookup_df, "key", how))


def test_hot_key_count_stays_below_limit(spark, monkeypatch):
    df = keyed_rows(spark)
    assert tuples(HotKeys.of_rows(df, "key").values) == [(1,), (2,)]
    monkeypatch.setattr("tillwise.llm.hot_keys.MAX_HOT_KEYS", 2)
    assert tuples(HotKeys.of_rows(df, "key").values) == [(1,)]
    assert HotKeys.of_rows(df.filter("false"), "key").values is None


def test_row_numbers_are_consecutive_per_key(spark):
    df = keyed_rows(spark)
    lookup_df = spark.range(100).toDF("key")
    numbered_df = HotKeys.of_rows(df, "key").join_in_turns(df, lookup_df, "turn")
    counts = Counter(key for key, _ in tuples(df))
    expected = [
        (key, row_number)
        for key, count in counts.items()
        for row_number in range(count)
    ]
    assert tuples(numbered_df.select("key", "turn")) == expected


def test_quality_filter_distributes_hot_key_across_partitions(spark):
    docs = make_skewed_corpus(spark, (None, prose("copied")), (500, junk(0)))
    filtered_df = filter_by_quality_rules(docs)
    assert tuples(filtered_df) == tuples(docs.filter("NOT doc_id <=> 500"))
    assert get_max_partition_share(filtered_df, "doc_id IS NULL") <= 0.5
    assert "Python" not in get_physical_plan(filtered_df)


def test_deduplication_keeps_one_copy_of_hot_row(spark):
    docs = make_skewed_corpus(spark, (500, prose("copied")), (501, prose(7)))
    assert tuples(drop_near_duplicates(docs)) == tuples(
        docs.filter("doc_id != 501").distinct()
    )


def test_mix_distributes_hot_key_and_matches_plan(spark):
    docs = make_skewed_corpus(spark, (500, prose("copied")))
    recipe = MixRecipe([1], total=1.3, max_epochs=2)
    planned_counts = Counter()
    for row in collect_dicts(plan_mix(docs, recipe)):
        planned_counts[row["doc_id"]] += row["copies"]
    mixed_df = mix_documents(docs, recipe)
    assert mixed_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_dicts(mixed_df)) == planned_counts
    assert get_max_partition_share(mixed_df, "doc_id = 500") <= 0.6


def test_url_scores_are_unchanged_when_only_hot_keys_are_broadcast(spark, monkeypatch):
    rows = [
        (f"http://site{n * n}.example/{n}", [ALLOW, BLOCK, None][n % 3])
        for n in range(90)
    ]
    urls_df = make_df(spark, rows, schema="url string, kind string")
    broadcast_scores = tuples(score_urls(urls_df, col("kind")))
    monkeypatch.setattr("tillwise.operators.joins.BROADCAST_BYTES", 0)
    skew_join_df = score_urls(urls_df, col("kind"))
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(skew_join_df)
    assert tuples(skew_join_df) == broadcast_scores


@pytest.mark.parametrize("hot_id", [7, None])
def test_archive_splits_hot_page_id_across_shards(spark, tmp_path, hot_id):
    ids = [*range(200), *[hot_id] * 200]
    rows = [
        (page_id, "http://example.org/", f"<p>{n % 390}</p>")
        for n, page_id in enumerate(ids)
    ]
    pages_df = make_df(spark, rows, schema="page_id long, url string, html string")
    files = collect_dicts(
        write_archive(pages_df, str(tmp_path), shard_bytes=20_000), "name"
    )
    assert max(file["records"] for file in files) <= 60
    id_bounds = [
        file[column] for file in files for column in ("first_page_id", "last_page_id")
    ]
    assert id_bounds == sorted(
        id_bounds, key=lambda page_id: (page_id is None, page_id or 0)
    )
    records = collect_dicts(read_archive(spark, str(tmp_path)))
    assert Counter(record["page_id"] for record in records) == Counter(ids)
    assert sum(record["record_type"] == "response" for record in records) == 390


def test_top_k_shard_size_is_bounded_with_hot_candidate_ids(spark, monkeypatch):
    original_search_shard = top_k._search_shard

    def search_with_size_check(block, shard, *args):
        if len(shard) > 60:
            raise ValueError(f"A shard holds {len(shard)} rows")
        return original_search_shard(block, shard, *args)

    monkeypatch.setattr(top_k, "_search_shard", search_with_size_check)
    rows = (
        [(n, [n]) for n in range(100)]
        + [(500, [-n]) for n in range(100)]
        + [(600, [98])] * 100
    )
    vectors_df = make_df(spark, rows, schema="vec_id long, vector array<long>")
    result_df = top_k.top_k_search(
        vectors_df.filter("vec_id = 1"), vectors_df, k=4, shard_rows=30
    )
    assert tuples(result_df) == [
        (1, 1, 99, 99),
        (1, 2, 98, 98),
        (1, 3, 600, 98),
        (1, 4, 600, 98),
    ]
