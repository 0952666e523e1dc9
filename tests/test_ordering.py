"""Tests for ranks, quantiles, cut points and lookups on the small- and large-input code paths."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    tuples,
)
from tests.support.shop import make_timestamp
from tillwise.operators import joins
from tillwise.operators.ordering import top_n_per_group, with_rank
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.slices import find_keys_at_positions
from tillwise.session import create_local_dataframe

GROUPS = ("hot", "cold", None)


@pytest.fixture
def skewed_rows():
    rng = random.Random(3)
    groups = rng.choices(GROUPS, [8, 1, 1], k=400)
    return [
        (g, i, rng.choice([0.0, round(rng.gauss(0, 9), 1)]))
        for i, g in enumerate(groups)
    ]


def compute_expected_ranks(rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    per_group = ([row for row in sorted_rows if row[0] == group] for group in GROUPS)
    return [
        (*row, rank)
        for group_rows in per_group
        for rank, row in enumerate(group_rows, 1)
    ]


def test_ranks_rows_per_group_without_window(spark, skewed_rows, at_both_sizes):
    df = create_local_dataframe(spark, skewed_rows, "g string, id int, x double")
    ranked_df = with_rank(df, ["g"], [desc("x"), "id"], "place")
    assert_same_rows(ranked_df, compute_expected_ranks(skewed_rows))
    assert "Window" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_avoids_sorting_entire_group_in_one_task(
    spark, skewed_rows, settings, threshold
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df = create_local_dataframe(spark, skewed_rows, "g string, id int, x double")
    top_df = top_n_per_group(df, ["g"], [desc("x"), "id"], 5, "place")
    assert_same_rows(
        top_df, [row for row in compute_expected_ranks(skewed_rows) if row[-1] <= 5]
    )
    assert "5, Partial" in get_physical_plan(
        top_df
    ) or "Window" not in get_physical_plan(top_df)


def test_weighted_quantiles_match_numpy_on_expanded_rows(
    spark, skewed_rows, at_both_sizes
):
    weighted = [(g, x, 1 + i % 3) for g, i, x in skewed_rows] + [("single", 4.2, 1)]
    counts_df = create_local_dataframe(
        spark, weighted, "g string, value double, weight bigint"
    )
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.777, "most": 1.0}
    expected = []
    for group in (*GROUPS, "single"):
        expanded = [x for g, x, weight in weighted if g == group for _ in range(weight)]
        expected.append(
            (group, len(expanded), *np.quantile(expanded, list(probabilities.values())))
        )
    assert tuples(
        exact_quantiles(counts_df, ["g"], probabilities, len(weighted))
    ) == tuples(expected)


def test_find_keys_at_positions_matches_sort_order(spark, at_both_sizes):
    rng = random.Random(4)
    # The second timestamp falls in the ambiguous DST fall-back hour of the session time zone.
    timestamps = [
        make_timestamp(0),
        make_timestamp(307, 4.75 * 3600),
        make_timestamp(307, 4.75 * 3600),
        make_timestamp(320),
    ]
    rows = [
        (rng.choice(timestamps), rng.choice("aé￮\U0001f600"), i) for i in range(200)
    ]
    df = create_local_dataframe(spark, rows, "time timestamp, name string, id bigint")
    positions = [1, 66, 67, 132, 200]
    actual = find_keys_at_positions(df, ["time", "name", "id"], positions, len(rows))
    assert actual == [sorted(rows)[position - 1] for position in positions]


def test_lookup_join_is_null_safe_and_broadcasts_only_small_tables(spark, monkeypatch):
    df = create_local_dataframe(spark, [("a",), (None,), ("b",)], "k string")
    lookup_df = create_local_dataframe(
        spark, [("a", "x" * 5000), (None, "y")], "k string, v string"
    )
    expected = [("a", "x" * 5000), (None, "y"), ("b", None)]
    for threshold, strategy in [(6000, "BroadcastHashJoin"), (4000, "SortMergeJoin")]:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        joined_df = joins.join_lookup(df, lookup_df, ["k"], "left")
        assert_same_rows(joined_df, expected)
        assert strategy in get_physical_plan(joined_df)


def test_lookup_uses_skew_join_when_too_large_to_broadcast(
    spark, as_if_large, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr("IF(id % 20 = 0, id, NULL) AS k", "id")
    joined_df = joins.join_lookup(df, df.groupBy("k").count(), ["k"])
    assert sum(row["count"] == 38_000 for row in collect_dicts(joined_df)) == 38_000
    assert "skew=true" in get_physical_plan(joined_df)
