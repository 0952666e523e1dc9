"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), for exact Hamming range joins.

A node splits points by their distance to its vantage point. By the triangle inequality, two points
within r of each other differ by at most r in that distance. If the inner branch extends r past the
boundary, every such pair therefore shares a branch, and no cross-branch comparisons are needed.

Over all 64 bits, distances concentrate around 32, and an overlap of 4 would replicate 38% of the
points at every level. A forest reduces this by giving each tree its own slice of the bits. Points
that differ in 4 bits differ in at most 1 within one of three slices, and an overlap of 1 replicates
17%. That still compounds in very deep trees, so those use five slices. A close pair then matches
exactly in one slice, and overlap is needed only within shards, on the remaining bits.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1
_LEAF_POINTS = 256
_VANTAGE_TRIALS = 3
# A split is accepted only if it reduces the candidate pairs to less than this fraction.
_USEFUL_SPLIT = 0.9
_COMPARISONS_AT_ONCE = 2**20


class Split(NamedTuple):
    """A split at distance ``boundary``, with the inner branch extending ``overlap`` past it."""

    vantage: int
    bits: int
    boundary: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. Overlap points are in both."""
        distances = _hamming_distances(points, self.vantage, self.bits)
        return distances <= self.boundary + self.overlap, distances > self.boundary


class InternalNode(NamedTuple):
    """A split with its inner and outer child nodes."""

    split: Split
    below: tuple


class Leaf(NamedTuple):
    """A leaf node, which usually maps to the single shard ``first_shard``.

    Points too densely clustered to split are hash-partitioned into more than two ``parts``, with
    one shard per pair of parts. This keeps shards small while still co-locating every pair.
    """

    first_shard: int
    parts: int

    def shards(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of shard ids that pair each point's part with each of the other parts."""
        hashes = (points * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        part = hashes.astype(np.int64) % self.parts
        for offset in range(1, self.parts):
            other_part = (part + offset) % self.parts
            low = np.minimum(part, other_part)
            high = np.maximum(part, other_part)
            yield self.first_shard + high * (high - 1) // 2 + low


class ShardingForest:
    """The upper tree levels, built from a sample with a target leaf size of ``leaf_size`` points.

    The sample affects only shard balance. Any two points within ``radius`` share a shard.
    """

    def __init__(
        self, sample: np.ndarray, radius: int, leaf_size: int, is_deep: bool = False
    ):
        self._radius = radius
        self.shard_count = 0
        self._trees = []
        self._ends = []
        self._slices, self._overlap = _partition_bits(
            _ALL_BITS, radius, 0 if is_deep else 1
        )
        for bits in self._slices:
            self._trees.append(self._grow(np.sort(sample), bits, leaf_size))
            self._ends.append(self.shard_count)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Assign points to shards, yielding (shard ids, points) batches of about the input size."""
        buffer, buffered_count = [], 0
        for leaf, leaf_points in self._descend(points):
            for shard_ids in leaf.shards(leaf_points):
                buffer.append((shard_ids, leaf_points))
                buffered_count += len(leaf_points)
                if buffered_count >= len(points):
                    yield tuple(map(np.concatenate, zip(*buffer)))
                    buffer, buffered_count = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def search(self, shard: int, points: np.ndarray) -> np.ndarray:
        """Return the smallest index in each point's connected component, using the shard's tree.

        Pairs are merged with union-find as they are found rather than collected, so near-duplicates
        need no extra memory.
        """
        parents = np.arange(len(points))
        for indices in self._lower_leaves(
            points, self._slices[bisect_right(self._ends, shard)]
        ):
            batch_size = max(1, _COMPARISONS_AT_ONCE // len(indices))
            for start in range(0, len(indices), batch_size):
                rows = indices[start : start + batch_size]
                columns = indices[start:]
                within_radius = (
                    np.bitwise_count(points[rows, None] ^ points[columns])
                    <= self._radius
                )
                if np.count_nonzero(within_radius) > len(rows):
                    roots = _find_roots(parents, columns)
                    if (roots == roots[0]).all():
                        break
                    left, right = np.nonzero(
                        within_radius & (roots[: len(rows), None] != roots)
                    )
                    _union_components(parents, rows[left], columns[right])
        return _find_roots(parents, np.arange(len(points)))

    def _descend(self, points: np.ndarray) -> Iterator[tuple[Leaf, np.ndarray]]:
        stack = [(tree, points) for tree in self._trees]
        while stack:
            node, node_points = stack.pop()
            if isinstance(node, Leaf):
                yield node, node_points
            else:
                branches = zip(node.below, node.split.branches(node_points))
                stack += [
                    (child, node_points[mask]) for child, mask in branches if mask.any()
                ]

    def _grow(
        self, sample: np.ndarray, bits: int, leaf_size: int
    ) -> InternalNode | Leaf:
        if len(sample) > leaf_size and (
            split := _find_best_split(sample, bits, self._overlap)
        ):
            subsets = (sample[mask] for mask in split.branches(sample))
            return InternalNode(
                split, tuple(self._grow(subset, bits, leaf_size) for subset in subsets)
            )
        leaf = Leaf(self.shard_count, max(2, math.ceil(2 * len(sample) / leaf_size)))
        self.shard_count += math.comb(leaf.parts, 2)
        return leaf

    def _lower_leaves(self, points: np.ndarray, tree_bits: int) -> Iterator[np.ndarray]:
        """Continue splitting within a shard and yield the point indices in each leaf."""
        stack = [
            (np.arange(len(points)), tree_bits, self._overlap, _ALL_BITS & ~tree_bits)
        ]
        while stack:
            indices, bits, overlap, unused_bits = stack.pop()
            node_points = points[indices]
            if len(indices) > _LEAF_POINTS and (
                split := _find_best_split(node_points, bits, overlap)
            ):
                stack += [
                    (indices[mask], bits, overlap, unused_bits)
                    for mask in split.branches(node_points)
                ]
            elif len(indices) > 32 * _LEAF_POINTS and unused_bits.bit_count() > 32:
                # This slice cannot separate the points, so build a new forest on the unused bits.
                slices, overlap = _partition_bits(unused_bits, self._radius)
                stack += [
                    (indices, bit_slice, overlap, unused_bits & ~bit_slice)
                    for bit_slice in slices
                ]
            elif len(indices) > 1:
                yield indices


def _partition_bits(
    bits: int, radius: int, max_overlap: int = 1
) -> tuple[list[int], int]:
    """Partition ``bits`` into disjoint masks and return them with the required overlap.

    Any pair within ``radius`` differs by at most that overlap in at least one of the masks.
    """
    num_trees = radius // (max_overlap + 1) + 1
    single_bits = [1 << position for position in range(64) if bits >> position & 1]
    return [
        sum(single_bits[tree::num_trees]) for tree in range(num_trees)
    ], radius // num_trees


def _find_best_split(points: np.ndarray, bits: int, overlap: int) -> Split | None:
    """Try all boundaries for a few vantage points and return the split with the fewest pairs."""
    best_split = None
    min_pairs = _USEFUL_SPLIT * len(points) ** 2
    for trial in range(_VANTAGE_TRIALS):
        vantage = int(points[(2 * trial + 1) * len(points) // (2 * _VANTAGE_TRIALS)])
        cum_counts = np.bincount(
            _hamming_distances(points, vantage, bits), minlength=65 + overlap
        ).cumsum()
        pair_counts = cum_counts[overlap:] ** 2 + (len(points) - cum_counts[:65]) ** 2
        if pair_counts.min() < min_pairs:
            best_split = Split(vantage, bits, int(pair_counts.argmin()), overlap)
            min_pairs = pair_counts.min()
    return best_split


def _hamming_distances(points: np.ndarray, vantage: int, bits: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(bits))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
