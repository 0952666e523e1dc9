"""Tests that SimHash fingerprints and near-duplicate groups match brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    split_words,
    values,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, tuples
from tillwise.llm import vantage_trees
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    find_near_duplicate_groups,
)

ALL_BUT_ONE_SLICE_MASK = sum(1 << bit for bit in range(64) if bit % 3)


def plain_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(points, radius):
    """Label each point with the smallest index in its connected component."""
    labels = np.full(len(points), -1)
    for root in range(len(points)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            within_radius = np.bitwise_count(points ^ points[stack.pop()]) <= radius
            neighbors = np.flatnonzero(within_radius & (labels < 0))
            labels[neighbors] = root
            stack += neighbors.tolist()
    return labels


def generate_fingerprints(seed, count):
    """Generate random fingerprints, chains of near duplicates and one dense cluster."""
    rng, points = random.Random(seed), [0]
    while len(points) < count:
        base = rng.choice([rng.getrandbits(64), points[-1], points[-1], 2**64 - 1])
        points.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(points, np.uint64).view(np.int64)).view(np.uint64)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "É a B c",
        "a b c d e",
        "x " * 70_000,
        prose(1, 40_000),
    ]
    actual = values(make_documents_df(spark, texts), fingerprint(col("text")))
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("kept_bits", [2**64 - 1, ALL_BUT_ONE_SLICE_MASK])
def test_tree_search_is_exact(monkeypatch, radius, kept_bits):
    monkeypatch.setattr(vantage_trees, "_LEAF_POINTS", 8)
    points = np.unique(generate_fingerprints(radius, 2500) & np.uint64(kept_bits))
    forest = vantage_trees.ShardingForest(points[::8], radius, 60)
    labels = np.arange(len(points))
    shards, routed_points = map(np.concatenate, zip(*forest.route(points)))
    for shard in np.unique(shards):
        members = np.searchsorted(points, routed_points[shards == shard])
        for pair in zip(members, members[forest.search(shard, points[members])]):
            low, high = sorted(labels[list(pair)])
            if low < high:
                labels[labels == high] = low
    assert labels.tolist() == brute_force_components(points, radius).tolist()


def test_shard_size_is_bounded_when_no_vantage_point_splits_a_cluster():
    rng = np.random.default_rng(0)
    points = np.unique(
        rng.integers(0, 2**64, 30_000, np.uint64) & np.uint64(ALL_BUT_ONE_SLICE_MASK)
    )
    forest = vantage_trees.ShardingForest(rng.choice(points, 3000), 4, 300)
    assert (
        np.bincount(
            np.concatenate([shards for shards, _ in forest.route(points)])
        ).max()
        < 4500
    )


@pytest.mark.parametrize("deep_from", [0, 10_000])
@pytest.mark.parametrize("shard_points", [200, 32])
def test_sharded_hamming_edges_yield_exact_components(
    spark, monkeypatch, shard_points, deep_from
):
    monkeypatch.setattr("tillwise.llm.simhash.DEEP_FOREST_POINTS", deep_from)
    points = generate_fingerprints(9, 4000)
    signed = points.view(np.int64)
    df = make_df(
        spark, [(value,) for value in signed.tolist()], schema="fingerprint long"
    )
    components_df = connected_components(find_hamming_edges(df, 4, shard_points))
    expected = zip(signed.tolist(), signed[brute_force_components(points, 4)].tolist())
    assert tuples(components_df) == [
        (node, root) for node, root in expected if node != root
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    actual = dict(
        tuples(connected_components(make_df(spark, edges, schema="a long, b long")))
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_groups_and_drops_near_duplicate_documents(spark):
    long_text = prose(0, 3000)
    near_duplicates = [f"{long_text} tail {n}" for n in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        long_text.upper(),
        *near_duplicates,
        *[prose(3)] * 50,
    ]
    expected = brute_force_components(
        np.array(list(map(plain_fingerprint, texts)), np.uint64), 4
    ).tolist()
    assert len(set(expected[27:33])) == 1
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "key fingerprint root salt"
    )
    assert [
        r["component_id"]
        for r in collect_dicts(find_near_duplicate_groups(docs), "doc_id")
    ] == expected
    assert tuples(drop_near_duplicates(docs)) == tuples(
        docs.filter(col("doc_id").isin(expected))
    )


def test_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")]
    docs = make_df(spark, rows, schema="doc_id long, text string")
    groups = tuples(find_near_duplicate_groups(docs).drop("fingerprint"))
    assert groups == [(None, None)] * 2 + [(None, 1)] + [(1, 1)] * 3
    assert tuples(drop_near_duplicates(docs)) == [(None, "c"), (1, "a"), (1, "b")]


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
