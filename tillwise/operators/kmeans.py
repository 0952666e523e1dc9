"""Batched k-means training using joins and aggregations over weighted points.

Points have the columns ``subset``, ``z_quantity``, ``z_price`` and ``weight``. Models are fitted
per subset. All subsets, cluster counts and random starts share each pass over the points, whereas
MLlib would need a separate job for each. No subset is ever collected into a single task.

Centers are initialized from a grid summary of bounded size. Each start then runs Lloyd's algorithm
on the full set of points until the centers equal the cluster means and assignments are stable.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.bundle import Point
from tillwise.functions.geometry import nearest_index, squared_distance
from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.values import unit_hash
from tillwise.operators.joins import join_by_size, estimate_size_bytes
from tillwise.session import create_local_dataframe, materialize
from tillwise.tasks.seeding import initialize_centers

# Cell index along one axis of the grid summary: 513 cells, finest near 0 where most points lie.
_GRID_CELL = "int(rint(64 * least(greatest(asinh({z}), -4), 4)))"

# Points within this squared distance of their center never seed a new cluster.
_SQUARED_DISTANCE_TOLERANCE = 1e-18

# Expressions for ``_evaluate_convergence``. A missing cluster is reseeded at the farthest point.
_HAS_MISSING_CLUSTER = f"(size(centers) < cluster_count AND remoteness > {literal(_SQUARED_DISTANCE_TOLERANCE)})"
_IS_CONVERGED = (
    f"(shift <= {literal(_SQUARED_DISTANCE_TOLERANCE)} AND NOT {_HAS_MISSING_CLUSTER})"
)
_NEXT_CENTERS = f"IF({_HAS_MISSING_CLUSTER}, array_append(means, remotest), means)"

# Per-cluster aggregates over the output of ``with_nearest_center``.
CLUSTER_AGGREGATES = {
    "members": "sum(weight)",
    "inertia": "sum(weight * squared_gap)",
    "mean": "array(sum(weight * z_quantity) / sum(weight), sum(weight * z_price) / sum(weight))",
}

_FIT_KEYS = ("subset", "cluster_count", "first_start")
_INITIAL_CENTERS_SCHEMA = """subset string, cluster_count int, first_start int, starts array<int>,
    centers array<array<double>>"""


@dataclass(frozen=True)
class KMeansSettings:
    """Hyperparameters for k-means. Random start ``i`` is seeded with ``seed + i``.

    Up to ``summary_iterations`` cheap iterations on the grid summary avoid most of the
    ``max_iterations`` full passes. If it is 0, every iteration after random initialization
    runs on the full set of points.
    """

    clusters: int = 3
    seed: int = 42
    starts: int = 10
    max_iterations: int = 300
    summary_iterations: int = 300

    def __post_init__(self) -> None:
        if min(self.clusters, self.starts, self.max_iterations) < 1:
            raise ValueError(
                "k-means needs at least one cluster, one start and one iteration"
            )


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True)
class Clustering:
    """Cluster centers, ordered by cluster ID, and the subset of points they apply to."""

    subset: str
    centers: tuple[Point, ...]


@dataclass(frozen=True)
class ClusteringFit(Clustering):
    """A clustering with the row count and inertia of each cluster."""

    members: tuple[int, ...]
    inertias: tuple[float, ...]

    @property
    def size(self) -> int:
        """The total row count across all clusters."""
        return sum(self.members)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each row to its cluster center."""
        return sum(self.inertias)


def fit_starts(
    points: DataFrame,
    settings: KMeansSettings,
    cluster_counts: Sequence[int] | None = None,
    many_subsets: bool = False,
) -> DataFrame:
    """Fit every random start, returning one row per ``subset``, ``cluster_count`` and ``start_no``.

    Each start runs until it converges or reaches the iteration limit. ``centers``, ``members`` and
    ``inertias`` are arrays in cluster ID order: by price descending, then by quantity. Clusters are
    never empty, so fewer than requested are returned if there are too few distinct points.

    By default, centers are inlined as literals so that each pass is a single aggregation, which
    suits a few known subsets. If the number of subsets depends on the data, set ``many_subsets``
    to keep the centers in a DataFrame instead.
    """
    cluster_counts = list(cluster_counts or [settings.clusters])
    proposals = _initialize_centers(points, settings, cluster_counts)
    pending = with_columns(proposals, centers=_sort_centers("centers"))
    iterate = _iterate_with_join if many_subsets else _iterate_with_literals
    return iterate(
        points, pending, max(cluster_counts), settings.max_iterations
    ).selectExpr(
        "subset",
        "cluster_count",
        "explode(starts) AS start_no",
        "centers",
        "members",
        "inertias",
    )


def select_best_starts(fits: DataFrame) -> DataFrame:
    """Select the lowest-inertia start per subset and cluster count, taking the first on ties."""
    inertia = "aggregate(inertias, 0D, (total, part) -> total + part)"
    best_expr = f"min_by(struct(start_no, centers, members, inertias), struct({inertia}, start_no))"
    best_fits = fits.groupBy("subset", "cluster_count").agg(*columns(best=best_expr))
    return best_fits.select("subset", "cluster_count", "best.*")


def collect_fits(fits: DataFrame, key: str) -> dict[str | int, ClusteringFit]:
    """Collect a small number of fits into a dict, keyed and sorted by the unique column ``key``."""
    return {
        row[key]: ClusteringFit(
            row.subset,
            tuple(map(tuple, row.centers)),
            tuple(row.members),
            tuple(row.inertias),
        )
        for row in sorted(fits.collect(), key=lambda row: row[key])
    }


def fit_subsets(
    points: DataFrame, settings: KMeansSettings = DEFAULT_SETTINGS
) -> dict[str, ClusteringFit]:
    """Fit a small number of subsets and return the best model for each."""
    return collect_fits(select_best_starts(fit_starts(points, settings)), "subset")


def with_nearest_center(df: DataFrame, most_centers: int) -> DataFrame:
    """Assign each point to the nearest center in its ``centers`` column.

    Adds the center's index as ``slot`` and the squared distance to it as ``squared_gap``.
    """
    distances = ", ".join(
        squared_distance(f"get(centers, {index})[0]", f"get(centers, {index})[1]")
        for index in range(most_centers)
    )
    return df.selectExpr("*", f"array({distances}) AS gaps").selectExpr(
        "*", f"{nearest_index('gaps')} AS slot", "array_min(gaps) AS squared_gap"
    )


def _iterate_with_literals(
    points: DataFrame, proposals: DataFrame, most_centers: int, iterations: int
) -> DataFrame:
    pending = proposals.toArrow().to_pylist()
    finished = []
    points = points.withColumnRenamed("subset", "own_subset")
    for iterations_left in reversed(range(iterations)):
        # A single literal keeps the centers out of the generated code, so later passes reuse it.
        fits_expr = f"from_json({literal(json.dumps(pending))}, 'array<struct<{_INITIAL_CENTERS_SCHEMA}>>')"
        joined = points.selectExpr("*", f"inline({fits_expr})").where(
            "subset = own_subset"
        )
        evaluated = _evaluate_convergence(
            _aggregate_clusters(joined, most_centers).coalesce(1)
        )
        pending = []
        for fit in evaluated.collect():
            if fit.is_settled or not iterations_left:
                finished.append(fit)
            else:
                pending.append(fit.asDict() | {"centers": fit.next_centers})
        if not pending:
            break
    return create_local_dataframe(points.sparkSession, finished, evaluated.schema)


def _iterate_with_join(
    points: DataFrame, proposals: DataFrame, most_centers: int, iterations: int
) -> DataFrame:
    pending, finished = materialize(proposals), []
    pending_bytes = estimate_size_bytes(pending)
    for iterations_left in reversed(range(iterations)):
        joined = join_by_size(points, pending, ["subset"], pending_bytes)
        evaluated = materialize(
            _evaluate_convergence(_aggregate_clusters(joined, most_centers))
        )
        stop_condition = "is_settled" if iterations_left else "true"
        finished.append(evaluated.where(stop_condition))
        pending = evaluated.where(f"NOT {stop_condition}")
        pending = pending.selectExpr(*_FIT_KEYS, "starts", "next_centers AS centers")
        pending_bytes = estimate_size_bytes(pending)
        if not pending_bytes:
            break
    return reduce(DataFrame.union, finished)


def _aggregate_clusters(df: DataFrame, most_centers: int) -> DataFrame:
    """Compute the aggregates, center and farthest point of each non-empty cluster in each fit."""
    # The hash breaks ties between equidistant points deterministically.
    jittered_distance = f"squared_gap * (1 + 1e-9D * {unit_hash('float(z_quantity)', 'float(z_price)')})"
    return (
        with_columns(
            with_nearest_center(df, most_centers), remoteness=jittered_distance
        )
        .groupBy(*_FIT_KEYS, "starts", "slot")
        .agg(
            *columns(
                **CLUSTER_AGGREGATES,
                center="array(max(centers[slot][0]), max(centers[slot][1]))",
                remotest="array(max_by(z_quantity, remoteness), max_by(z_price, remoteness))",
                remoteness="max(remoteness)",
            )
        )
    )


def _evaluate_convergence(clusters: DataFrame) -> DataFrame:
    """Return each fit's clusters, convergence flag (``is_settled``) and ``next_centers``."""
    squared_shift = "(pow(mean[0] - center[0], 2) + pow(mean[1] - center[1], 2))"
    fits = clusters.groupBy(*_FIT_KEYS, "starts").agg(
        *columns(
            clusters="sort_array(collect_list(struct(slot, center, mean, members, inertia)))",
            shift=f"sum({squared_shift})",
            remotest="max_by(remotest, remoteness)",
            remoteness="max(remoteness)",
        )
    )
    return with_columns(
        fits, centers="clusters.center", means="clusters.mean"
    ).selectExpr(
        *_FIT_KEYS,
        "starts",
        "centers",
        "clusters.members AS members",
        "clusters.inertia AS inertias",
        f"{_IS_CONVERGED} AS is_settled",
        f"{_sort_centers(_NEXT_CENTERS)} AS next_centers",
    )


def _sort_centers(centers: str) -> str:
    # Downstream rules rely on cluster IDs, so the order must not depend on random initialization.
    keyed = f"transform({centers}, c -> struct(0 - round(c[1], 9), round(c[0], 9), c AS center))"
    return f"sort_array({keyed}).center"


def _initialize_centers(
    points: DataFrame, settings: KMeansSettings, cluster_counts: list[int]
) -> DataFrame:
    """Initialize centers from each subset's grid summary, merging identical starts into one row."""
    seed = settings.seed
    num_starts = settings.starts
    iterations = settings.summary_iterations
    schema = StructType.fromDDL(_INITIAL_CENTERS_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def initialize_group(key: tuple[pa.Scalar, ...], summary: pa.Table) -> pa.Table:
        subset, cluster_count = (scalar.as_py() for scalar in key)
        summary = summary.sort_by([("across", "ascending"), ("up", "ascending")])
        cells = np.column_stack([summary["z_quantity"], summary["z_price"]])
        weights = summary["weight"].to_numpy().astype(float)
        proposals = {}
        for start in range(num_starts):
            centers = initialize_centers(
                cells, weights, cluster_count, seed + start, iterations
            )
            dedup_key = frozenset(map(tuple, centers.round(9).tolist()))
            proposals.setdefault(
                dedup_key, (subset, cluster_count, start, [], centers.tolist())
            )
            proposals[dedup_key][3].append(start)
        return pa.Table.from_struct_array(pa.array(proposals.values(), row_type))

    cell_cols = columns(
        across=_GRID_CELL.format(z="z_quantity"), up=_GRID_CELL.format(z="z_price")
    )
    summaries = points.groupBy("subset", *cell_cols).agg(
        *columns(
            z_quantity="sum(weight * z_quantity) / sum(weight)",
            z_price="sum(weight * z_price) / sum(weight)",
            weight="sum(weight)",
        )
    )
    # Summaries are small but slow to process, so pin the partition count to prevent AQE coalescing.
    num_partitions = points.sparkSession.sparkContext.defaultParallelism
    return (
        summaries.selectExpr(
            "*", f"explode({literal(cluster_counts)}) AS cluster_count"
        )
        .repartition(num_partitions, "subset", "cluster_count")
        .groupBy("subset", "cluster_count")
        .applyInArrow(initialize_group, schema)
    )
