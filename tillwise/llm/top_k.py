"""Exact top-k inner product search using term-at-a-time scoring.

Candidates are partitioned into shards and queries into blocks. Each (block, shard) tile is searched
separately, so neither side is broadcast or has to fit in memory. A task builds an inverted index of
its shard: each dimension is a term, with a posting for each vector that is nonzero in it. For each
term, the queries containing it add its weighted postings to their dense score arrays. A partial
sort selects each query's top k within the shard, and Spark merges the results across shards.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnan,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tillwise.llm.batches import flatten_with_offsets

SHARD_ROWS = 8192
BLOCK_QUERIES = 16384
# Number of scores accumulated per batch, sized to fit in the CPU cache.
_ACCUMULATORS = 2**17
_LONG_MAX = 2**63 - 1
_HITS = pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])


class Postings(NamedTuple):
    """A term's posting list: the indices of the rows containing it, and their weights.

    A term in over a quarter of the rows is stored densely, with ``rows`` set to None and a weight
    for every row, because adding a contiguous array is much faster than a scatter-add.
    """

    rows: np.ndarray | None
    weights: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start
    at 1, ties go to the smaller id, and ``exclude_self`` skips candidates with the query's id.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded.
    Duplicate query ids are deduplicated to their smallest vector; duplicate candidates are ranked
    separately. Scores are exact and saturate at +/-(2**63 - 1). A query with fewer than ``k``
    candidates returns all of them, and the result is empty if either input is empty.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k, shard_rows and block_queries must be positive")
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    # Set the task count explicitly: Spark sizes tasks by bytes, a poor proxy for compute cost here.
    num_tasks = min(
        num_blocks * num_shards,
        64 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k, exclude_self)

    def group_by_tile(rows: DataFrame, block: Column, shard: Column):
        tiled = rows.select(
            "vec_id", "vector", block.alias("block"), shard.alias("shard")
        )
        task_id = (
            (col("block").cast("long") * num_shards + col("shard")) % num_tasks
        ).cast("int")
        partitioned = tiled.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "block", "shard")

    hits = (
        group_by_tile(
            unique_queries, _hash_bucket(num_blocks), _explode_buckets(num_shards)
        )
        .cogroup(
            group_by_tile(
                _limit_duplicate_candidates(candidates, k),
                _explode_buckets(num_blocks),
                _hash_bucket(num_shards),
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _limit_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Cap identical rows at ``k`` copies, as any more cannot rank and would only inflate a shard."""
    counts = _filter_valid_vectors(candidates).groupBy("vec_id", "vector").count()
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    return counts.select("vec_id", explode(copies).alias("vector"))


def _hash_bucket(parts: int) -> Column:
    return pmod(F.hash("vec_id", "vector"), lit(parts))


def _explode_buckets(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS.empty_table()
    dtype = _accumulator_type(block["vector"], shard["vector"])
    index = {
        term: _build_postings(rows, weights, len(shard))
        for term, (rows, weights) in _build_inverted_index(
            shard["vector"], dtype
        ).items()
    }
    ids, hits = shard["vec_id"].to_numpy(), []
    for query_batch in block.to_batches(max(1, _ACCUMULATORS // len(shard))):
        scores = np.zeros((len(query_batch), len(shard)), dtype)
        for term, (query_rows, weights) in _build_inverted_index(
            query_batch["vector"], dtype
        ).items():
            if term in index:
                _accumulate_scores(scores, query_rows, weights, index[term])
        if dtype is object:
            scores = scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        for query_id, query_scores in zip(query_batch["vec_id"].to_pylist(), scores):
            eligible = ids != query_id if exclude_self else slice(None)
            hits += [
                (query_id, *hit)
                for hit in _select_top_k(ids[eligible], query_scores[eligible], k)
            ]
    return pa.table(list(np.array(hits, np.int64).reshape(-1, 3).T), schema=_HITS)


def _accumulator_type(*vector_columns: pa.ChunkedArray) -> type:
    """Return the narrowest integer type that no inner product of the two columns can overflow."""
    flattened = [flatten_with_offsets(vectors) for vectors in vector_columns]
    max_terms = max(1, min(int(np.diff(offsets).max()) for _, offsets in flattened))
    max_magnitudes = (
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in flattened
    )
    bound = max_terms * math.prod(max_magnitudes)
    return np.int32 if bound < 2**31 else np.int64 if bound <= _LONG_MAX else object


def _build_inverted_index(
    vectors: pa.Array, kind: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the row indices and weights of its nonzero entries."""
    values, offsets = flatten_with_offsets(vectors)
    nonzero = np.flatnonzero(values)
    rows = np.searchsorted(offsets, nonzero, side="right") - 1
    terms = nonzero - offsets[rows]
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    return {
        term: (rows[indices], values[nonzero[indices]].astype(kind))
        for term, indices in zip(unique_terms.tolist(), np.split(order, starts[1:]))
    }


def _build_postings(rows: np.ndarray, weights: np.ndarray, shard_rows: int) -> Postings:
    if 4 * len(rows) <= shard_rows:
        return Postings(rows, weights)
    dense_weights = np.zeros(shard_rows, weights.dtype)
    dense_weights[rows] = weights
    return Postings(None, dense_weights)


def _accumulate_scores(
    scores: np.ndarray, query_rows: np.ndarray, weights: np.ndarray, postings: Postings
) -> None:
    contributions = weights[:, None] * postings.weights
    if postings.rows is not None:
        scores[np.ix_(query_rows, postings.rows)] += contributions
    elif len(query_rows) < len(scores):
        scores[query_rows] += contributions
    else:
        scores += contributions


def _select_top_k(ids: np.ndarray, scores: np.ndarray, k: int):
    """Return the top ``k`` (id, score) pairs, unordered.

    ``ids`` must be sorted in ascending order so that ties go to the smaller id.
    """
    if len(scores) > k:
        threshold = np.partition(scores, -k)[-k]
        top_indices = np.concatenate(
            [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
        )[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return zip(ids.tolist(), scores.tolist())
