"""Compute every point's silhouette (Rousseeuw, 1987) without computing all pairwise distances.

A point's silhouette is ``(b - a) / max(a, b)``: ``a`` is its mean Euclidean distance to the rest
of its cluster, and ``b`` its smallest mean distance to another cluster. MLlib's evaluator squares
the distances, which is cheap but gives different scores and can favour a different model.

The plane is partitioned into strips with roughly equal point counts. Each strip is replicated to
every other strip as a summary that shrinks with distance (see ``tasks.distances``). Each strip then
scores its own points against the data it received. With about sqrt(n) strips for n points, both
the shuffle size and the computation grow only slightly faster than linearly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.functions.geometry import nearest_index, squared_distances
from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.values import unit_hash
from tillwise.operators.kmeans import Clustering
from tillwise.tasks.distances import Patch

# Grid orders that keep the silhouette error below 1e-10 (rounding level) and 1e-4, respectively.
EXACT_ORDER = 16
ESTIMATE_ORDER = 5

# Rotate the strips so that points with equal prices or quantities do not all fall into one strip.
_ANGLE = 1.0
_SAMPLES_PER_STRIP = 32
_MAX_STRIPS = 16_384


@dataclass(frozen=True)
class Silhouette:
    """Per-cluster row counts and sums of silhouette scores."""

    members: tuple[int, ...]
    sums: tuple[float, ...]

    @property
    def clusters_used(self) -> int:
        """The number of non-empty clusters."""
        return sum(size > 0 for size in self.members)

    @property
    def overall(self) -> float | None:
        """The mean score over all rows, or None with fewer than two clusters or only singletons."""
        is_defined = 2 <= self.clusters_used < sum(self.members)
        return math.fsum(self.sums) / sum(self.members) if is_defined else None

    def of_cluster(self, index: int) -> float | None:
        """Return a cluster's mean score, or None if it is empty or ``overall`` is None."""
        is_defined = self.overall is not None and self.members[index]
        return self.sums[index] / self.members[index] if is_defined else None


def compute_silhouettes(
    points: DataFrame, clusterings: Sequence[Clustering], exact: bool = False
) -> list[Silhouette]:
    """Compute each clustering's silhouette on its subset of the materialized, weighted ``points``.

    Every point is always scored; ``exact`` only increases the precision of the strip summaries.
    """
    if not clusterings:
        return []
    grid_order = EXACT_ORDER if exact else ESTIMATE_ORDER
    # Clusters are numbered consecutively across clusterings, each with its own weight column.
    offsets = np.cumsum(
        [0, *(len(clustering.centers) for clustering in clusterings)]
    ).tolist()
    cluster_slices = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
    label_exprs = (
        f"""IF(subset = {literal(c.subset)},
            {offset} + {nearest_index(squared_distances(c.centers))}, -1)"""
        for c, offset in zip(clusterings, offsets)
    )
    cos = literal(math.cos(_ANGLE))
    sin = literal(math.sin(_ANGLE))
    subsets = literal(sorted({clustering.subset for clustering in clusterings}))
    rotated_df = points.filter(f"array_contains({subsets}, subset)").select(
        *columns(
            across=f"z_quantity * {cos} + z_price * {sin}",
            along=f"z_price * {cos} - z_quantity * {sin}",
            weight="weight",
            labels=f"array({', '.join(label_exprs)})",
        )
    )
    edges = _compute_strip_edges(rotated_df, grid_order)
    strips_df = with_columns(rotated_df, strip=_strip_index_sql("across", edges))
    replicated_df = _replicate_to_strips(strips_df, edges, offsets[-1], grid_order)
    strip_stats = _score_strips(
        replicated_df, len(edges) - 1, cluster_slices, grid_order
    ).collect()
    member_counts = [
        sum(row.members[cluster] for row in strip_stats)
        for cluster in range(offsets[-1])
    ]
    score_sums = [
        math.fsum(row.sums[cluster] for row in strip_stats)
        for cluster in range(offsets[-1])
    ]
    return [
        Silhouette(tuple(member_counts[s]), tuple(score_sums[s]))
        for s in cluster_slices
    ]


def _compute_strip_edges(rotated_df: DataFrame, grid_order: int) -> list[float]:
    """Return edges that split the points about evenly. Only the edges depend on the sample."""
    point_count = rotated_df.count()
    strip_count = min(
        max(math.isqrt(point_count) // (4 * grid_order), min(point_count // 1000, 8)),
        _MAX_STRIPS,
    )
    if strip_count < 2:
        return [-math.inf, math.inf]
    sample_fraction = literal(strip_count * _SAMPLES_PER_STRIP / point_count)
    sample_df = rotated_df.filter(
        f"{unit_hash('across', 'along')} < {sample_fraction}"
    ).select("across")
    sample = sorted(row.across for row in sample_df.collect())
    quantiles = {
        sample[len(sample) * strip // strip_count]
        for strip in range(1, strip_count)
        if sample
    }
    # No strip is empty: the first contains the sample minimum and the rest start at a sampled point.
    return [-math.inf, *sorted(quantiles.difference(sample[:1])), math.inf]


def _strip_index_sql(position: str, edges: list[float]) -> str:
    """Return SQL that binary-searches for the index of the last edge at or before ``position``."""
    steps = [2**power for power in reversed(range(len(edges).bit_length()))]
    can_advance = f"get({literal(edges[:-1])}, strip + step) <= {position}"
    return f"aggregate({literal(steps)}, 0, (strip, step) -> IF({can_advance}, strip + step, strip))"


def _replicate_to_strips(
    strips_df: DataFrame, edges: list[float], cluster_count: int, grid_order: int
) -> DataFrame:
    """Return serialized ``points`` for each source (``sender``) and target (``strip``) pair.

    A strip receives its own points in full and a summary of every other strip.
    """

    def replicate_strip(table: pa.Table) -> pa.Table:
        labels = (
            table["labels"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        membership_mask = (labels[:, :, None] == np.arange(cluster_count)).any(axis=1)
        coords = table["across"].to_numpy() + 1j * table["along"].to_numpy()
        # Deduplicate points that appear in several subsets, keeping all their weights.
        coords, inverse_indices = np.unique(coords, return_inverse=True)
        weights = np.zeros((len(coords), cluster_count))
        np.add.at(
            weights,
            inverse_indices,
            membership_mask * table["weight"].to_numpy()[:, None],
        )
        patch = Patch(np.column_stack([coords.real, coords.imag, weights]), grid_order)

        source_strip = table["strip"][0].as_py()
        target_strips = range(len(edges) - 1)
        replicas = [
            (
                patch.points
                if strip == source_strip
                else patch.seen_from(
                    (edges[strip], -math.inf, edges[strip + 1], math.inf)
                )
            )
            for strip in target_strips
        ]
        payloads = [replica.tobytes() for replica in replicas]
        return pa.table(
            {
                "strip": target_strips,
                "sender": [source_strip] * len(payloads),
                "points": payloads,
            }
        )

    by_strip = strips_df.repartitionById(len(edges) - 1, "strip").groupBy("strip")
    return by_strip.applyInArrow(
        replicate_strip, "strip bigint, sender bigint, points binary"
    )


def _score_strips(
    replicated_df: DataFrame,
    strip_count: int,
    cluster_slices: list[slice],
    grid_order: int,
) -> DataFrame:
    """Return one row per strip with per-cluster ``members`` counts and silhouette ``sums``."""
    column_count = 2 + cluster_slices[-1].stop

    def sum_weighted_scores(
        distances: np.ndarray, weights: np.ndarray, cluster_sizes: np.ndarray
    ):
        membership_mask = weights > 0
        peer_counts = membership_mask @ cluster_sizes - 1
        a = (distances * membership_mask).sum(axis=1) / np.maximum(peer_counts, 1)
        b = np.where(
            membership_mask | (cluster_sizes == 0),
            np.inf,
            distances / np.maximum(cluster_sizes, 1),
        ).min(axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            scores = np.nan_to_num((b - a) / np.maximum(a, b)).clip(-1, 1)
        return (scores * (peer_counts > 0)) @ weights

    def score_strip(table: pa.Table) -> pa.Table:
        points_by_source = {
            row["sender"]: np.frombuffer(row["points"]).reshape(-1, column_count)
            for row in table.sort_by("sender").to_pylist()
        }
        local_points = points_by_source[table["strip"][0].as_py()]
        global_patch = Patch(
            np.concatenate(list(points_by_source.values())), grid_order
        )
        cluster_sizes = np.rint(global_patch.points[:, 2:].sum(axis=0))
        patches = list(Patch(local_points, grid_order).small_patches())
        distances = np.concatenate(
            [global_patch.distance_sums(patch) for patch in patches]
        )
        weights = np.concatenate([patch.points[:, 2:] for patch in patches])
        score_sums = [
            sum_weighted_scores(distances[:, s], weights[:, s], cluster_sizes[s])
            for s in cluster_slices
        ]
        member_counts = weights.astype(np.int64).sum(axis=0)
        return pa.table(
            {"members": [member_counts], "sums": [np.concatenate(score_sums)]}
        )

    partitioned_df = with_columns(replicated_df, strip="int(strip)").repartitionById(
        strip_count, "strip"
    )
    schema = "members array<bigint>, sums array<double>"
    return partitioned_df.groupBy("strip").applyInArrow(score_strip, schema)
