"""Tests that top-k search matches a brute-force ranking by inner product."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_df, add_conflicting_columns
from tests.support.frames import get_physical_plan, tuples
from tillwise.llm.top_k import quantize, top_k_search

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    max_score, rows = 2**63 - 1, []
    for query_id, query in queries:
        scores = [
            (
                -max(
                    -max_score,
                    min(max_score, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, v, -s) for rank, (s, v) in enumerate(sorted(scores)[:k], 1)
        ]
    return tuples(rows)


@pytest.mark.parametrize(
    "weights",
    [[-1, 0, 1], [0] * 30 + [-7, 3, 200], [-(2**20), 5, 2**25], [-(2**63), 1, 2**62]],
)
def test_handles_ties_overflow_and_sparse_or_ragged_vectors(spark, weights):
    rng = random.Random(0)
    rows = [
        (n - 50, rng.choices(weights, k=rng.choice([0, 5, 12, 12]))) for n in range(300)
    ]
    vectors_df = add_conflicting_columns(
        make_df(spark, rows, schema=VECTORS_SCHEMA), "score rank shard tile"
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, True, 70, 25
    )
    assert tuples(result_df) == brute_force_top_k(rows[::5], rows, 5)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3, 0]), (2, [3, 0])]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [9, 9]), (3, None), (4, [None, 9])],
        schema=VECTORS_SCHEMA,
    )
    assert tuples(top_k_search(vectors_df, vectors_df, 5)) == brute_force_top_k(
        valid_rows[:2], valid_rows, 5
    )
    with_self_df = top_k_search(vectors_df, vectors_df, 1, exclude_self=False)
    assert tuples(with_self_df) == [(1, 1, 1, 5), (2, 1, 2, 9)]
    empty_df = vectors_df.limit(0)
    single_row_df = vectors_df.filter("vec_id = 1")
    for queries_df, candidates_df in [
        (empty_df, vectors_df),
        (vectors_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(queries_df, candidates_df, 5).isEmpty()


def test_quantize_handles_edge_case_embeddings(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        [1e30],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    df = make_df(spark, enumerate(embeddings), schema="n int, embedding array<float>")
    actual = [
        vector for _, vector in tuples(df.select("n", quantize(col("embedding"))))
    ]
    assert actual == [[128, -1, 255], [], [2**63 - 1], None, None, None, None]
