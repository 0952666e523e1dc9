"""Evaluate given centres on weighted points, and refine them with deterministic k-means."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.bundle import Point
from tillwise.functions.sql import columns, literal
from tillwise.operators.kmeans import (
    CLUSTER_AGGREGATES,
    Clustering,
    ClusteringFit,
    with_nearest_center,
)

_CLUSTERINGS = (
    "array<struct<index: int, applies_to: string, centers: array<array<double>>>>"
)


@dataclass(frozen=True)
class ClusteringEvaluation(ClusteringFit):
    """A fit with per-cluster means, and checksums that detect changes in cluster assignment.

    The mean of an empty cluster is its centre.
    """

    means: tuple[Point, ...]
    checksums: tuple[int, ...]

    def centered(self) -> ClusteringFit:
        """Return the same clusters with each centre moved to its cluster mean."""
        clusters = zip(self.inertias, self.members, self.centers, self.means)
        inertias = tuple(
            max(0.0, i - n * math.dist(c, m) ** 2) for i, n, c, m in clusters
        )
        return ClusteringFit(self.subset, self.means, self.members, inertias)


def evaluate_clusterings(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[ClusteringEvaluation]:
    """Assign points and compute cluster statistics for a few clusterings in a single pass."""
    if not clusterings:
        return []
    clustering_specs = [
        {"index": index, "applies_to": clustering.subset, "centers": clustering.centers}
        for index, clustering in enumerate(clusterings)
    ]
    # A single literal keeps the centres out of the generated code, so later passes can reuse it.
    exploded_df = points.selectExpr(
        "*",
        f"inline(from_json({literal(json.dumps(clustering_specs))}, '{_CLUSTERINGS}'))",
    ).filter("applies_to = subset")
    stats_df = (
        with_nearest_center(
            exploded_df, max(len(clustering.centers) for clustering in clusterings)
        )
        .groupBy("index", "slot")
        .agg(
            *columns(
                **CLUSTER_AGGREGATES, checksum="bit_xor(xxhash64(z_quantity, z_price))"
            )
        )
    )
    stats_by_cluster = {
        (row["index"], row.slot): (
            row.members,
            row.inertia,
            tuple(row.mean),
            row.checksum,
        )
        for row in stats_df.collect()
    }
    evaluations = []
    for index, clustering in enumerate(clusterings):
        clusters = [
            stats_by_cluster.get((index, slot), (0, 0.0, center, 0))
            for slot, center in enumerate(clustering.centers)
        ]
        evaluations.append(
            ClusteringEvaluation(clustering.subset, clustering.centers, *zip(*clusters))
        )
    return evaluations


def refine_clusterings(
    points: DataFrame,
    initial_clusterings: Sequence[Clustering],
    max_iterations: int = 300,
) -> list[tuple[ClusteringFit, int]]:
    """Run k-means from each initial clustering, and return the fits and iteration counts.

    A run converges when no point changes cluster; the iteration that detects this is counted.
    Centres keep their order, and the centre of an empty cluster does not move.
    """
    active: dict[int, Clustering] = dict(enumerate(initial_clusterings))
    assignments, results = {}, {}
    for iteration in range(1, max_iterations + 1):
        for index, evaluation in zip(
            list(active), evaluate_clusterings(points, list(active.values()))
        ):
            active[index] = evaluation.centered()
            results[index] = (active[index], iteration)
            if assignments.get(index) == (evaluation.members, evaluation.checksums):
                del active[index]
            assignments[index] = (evaluation.members, evaluation.checksums)
        if not active:
            break
    return list(results.values())
