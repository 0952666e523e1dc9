"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Documents share an edge when their fingerprints are within Hamming distance ``max_distance``, and
each connected component is a group. The search is exact. Fingerprints are deduplicated first, so
exact duplicates become one point. The upper tree levels partition the points into overlapping
shards, each task searches one shard using the lower levels, and the edges from all shards are
merged into components.

Null, empty and blank texts have fingerprint 0 and are matched like any other. Identical rows count
as duplicates. Rows with a null id are grouped too, but never supply the group id, so a group of
only such rows has a null id. Long texts are hashed in full, and tied bits are set to 0. Other
columns are ignored or passed through regardless of name, and an empty table gives an empty result.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwise.llm.batches import map_texts
from tillwise.llm.columns import row_key, salt, unique_column_name
from tillwise.llm.components import connected_components
from tillwise.llm.hot_keys import HotKeys
from tillwise.llm.vantage_trees import ShardingForest
from tillwise.session import materialize

HASH_SEED = 42
# Approximate sample size for building the upper tree levels. The sampling rate is capped at 1/8.
SAMPLE_POINTS = 2**19
# Above this many fingerprints, shard overlap across all levels would cost more than the hashing.
DEEP_FOREST_POINTS = 2**24
_SHARD_POINTS_BOUNDS = (2**12, 2**23)
_ROUTING_CHUNK_BATCHES = 25
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return each full text's SimHash as a long: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts, and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def simhash(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    return map_texts(text, simhash, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) per row."""
    doc_fingerprints, points, groups = _build_duplicate_groups(
        docs, shingle_words, max_distance
    )
    # Salt the join so that a large group of duplicates does not skew a single task. Each
    # fingerprint is replicated once per salt value used by its documents.
    salted_components = points.join(groups, "root").select(
        "fingerprint",
        explode("salts").alias("salt"),
        col("keeper.id").alias("component_id"),
    )
    return (
        doc_fingerprints.withColumn("salt", salt(col("key")))
        .join(salted_components, ["fingerprint", "salt"])
        .select(col("key.id").alias("doc_id"), "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged."""
    doc_fingerprints, _, groups = _build_duplicate_groups(
        docs, shingle_words, max_distance
    )
    key_name = unique_column_name(docs, "key")
    canonical_keys = groups.select(col("keeper").alias(key_name))
    hot_keys = HotKeys.of_rows(
        doc_fingerprints.select(col("key").alias(key_name)), key_name
    )
    canonical_docs = hot_keys.join(
        docs.withColumn(key_name, _document_key()), canonical_keys, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_name]).drop(key_name)


def find_hamming_edges(
    points: DataFrame, max_distance: int, shard_points: int | None = None
) -> DataFrame:
    """Return ``(fingerprint, linked)`` edges that connect near-duplicate fingerprints.

    The edges yield exactly the same connected components as all pairs within ``max_distance``.
    ``points`` must be materialized and have distinct ``fingerprint`` values. ``shard_points`` is
    the approximate maximum shard size; it defaults to an even split across cores, capped at 2**23.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be from 0 to 64")
    points = points.select("fingerprint")
    num_points = points.count()
    points_per_core = num_points // points.sparkSession.sparkContext.defaultParallelism
    shard_points = shard_points or int(np.clip(points_per_core, *_SHARD_POINTS_BOUNDS))
    stride = max(8, shard_points // 256, math.ceil(num_points / SAMPLE_POINTS))
    sample = points.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0).toArrow()
    leaf_points = max(1, shard_points // stride)
    is_deep = num_points > DEEP_FOREST_POINTS
    forest = ShardingForest(_to_uint64(sample[0]), max_distance, leaf_points, is_deep)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_arrays = (_to_uint64(batch[0]) for batch in batches if len(batch))
        while chunk := list(islice(non_empty_arrays, _ROUTING_CHUNK_BATCHES)):
            for shard_ids, fingerprints in forest.route(np.concatenate(chunk)):
                yield pa.record_batch(
                    {"shard": shard_ids, "fingerprint": fingerprints.view(np.int64)}
                )

    def search_shard(rows: pa.Table) -> pa.Table:
        fingerprints = np.sort(rows["fingerprint"].to_numpy())
        linked = fingerprints[
            forest.search(rows["shard"][0].as_py(), fingerprints.view(np.uint64))
        ]
        is_edge = linked != fingerprints
        return pa.table(
            {"fingerprint": fingerprints[is_edge], "linked": linked[is_edge]}
        )

    return (
        points.mapInArrow(route_to_shards, "shard long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(search_shard, "fingerprint long, linked long")
    )


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, ...]:
    """Return document fingerprints, each fingerprint's ``root`` and each root's canonical key."""
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(_document_key().alias("key"), "text").select("key", simhash)
    )
    points = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), collect_set(salt(col("key"))).alias("salts")
        )
    )
    roots = connected_components(find_hamming_edges(points, max_distance))
    points_with_roots = points.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    points = points_with_roots.withColumn("root", coalesce("root", "fingerprint"))
    return (
        doc_fingerprints,
        points,
        materialize(points.groupBy("root").agg(F.min("key").alias("keeper"))),
    )


def _document_key() -> Column:
    return row_key(col("doc_id"), col("text"))


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
