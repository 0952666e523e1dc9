"""Online k-means: update the served cluster centers from new purchases, by calendar month.

Each month's points are assigned to the nearest center as of the end of the preceding months. Each
center is then updated to the mean of all points ever assigned to it. Points are never reassigned,
so the state is just three sums per month and cluster.
"""

import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.bundle import Bundle, Point
from tillwise.functions.sql import with_columns
from tillwise.functions.times import utc_month
from tillwise.operators.features import distinct_points, standardize_points
from tillwise.operators.kmeans import Clustering
from tillwise.operators.refinement import ClusteringEvaluation, evaluate_clusterings
from tillwise.operators.scoring import scorable_purchases
from tillwise.session import create_local_dataframe
from tillwise.sources.manifests import ManifestStore
from tillwise.streaming.sinks import DEFAULT_INTERVAL, RETAINED_VERSIONS, start

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = """landed_month date, cluster_no int, batch_members bigint, total_members bigint,
    center_quantity double, center_price double"""


@dataclass
class _CenterState:
    """K-means state. ``sums`` maps a month to each cluster's point count and coordinate sums."""

    cluster_numbers: list[int]
    first_centers: list[Point]
    sums: dict[str, list[list[float]]] = field(default_factory=dict)
    last_batch: int = -1
    last_month: str = ""
    late_points: dict[str, int] = field(default_factory=dict)

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield each month in order, with the cumulative weights and updated centers."""
        running_sums = np.zeros((len(self.cluster_numbers), 3))
        for month in sorted(self.sums):
            running_sums = running_sums + self.sums[month]
            weights = running_sums[:, :1]
            means = running_sums[:, 1:] / np.maximum(weights, 1)
            yield month, running_sums[:, 0], np.where(
                weights > 0, means, self.first_centers
            )

    def start_of(self, month: str) -> Clustering:
        """Return the centers as of the start of ``month``, used to assign its points."""
        prior_centers = [
            centers.tolist()
            for step_month, _, centers in self.steps()
            if step_month < month
        ]
        return Clustering(
            month,
            tuple(
                map(tuple, prior_centers[-1] if prior_centers else self.first_centers)
            ),
        )

    def add(self, batch_id: int, evaluation: ClusteringEvaluation) -> None:
        """Merge a batch's points for one month into the state. Late points are only counted."""
        if evaluation.subset < max(self.sums, default=""):
            log.warning(
                "Ignoring %d points of %s: they came too late",
                evaluation.size,
                evaluation.subset,
            )
            self.late_points[evaluation.subset] = (
                self.late_points.get(evaluation.subset, 0) + evaluation.size
            )
        else:
            counts = np.array(evaluation.members, float)[:, None]
            batch_sums = np.hstack([counts, counts * evaluation.means])
            self.sums[evaluation.subset] = (
                batch_sums + self.sums.get(evaluation.subset, 0)
            ).tolist()
        self.last_batch, self.last_month = batch_id, evaluation.subset


def start_center_updates(
    lines_df: DataFrame,
    bundle: Bundle,
    state_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_z_score: float = 3.0,
) -> StreamingQuery:
    """Update the best model's centers from a stream of landed lines; see ``read_center_history``.

    Lines with an absolute z-score above ``max_z_score`` on either feature are dropped as outliers.
    Each micro-batch is applied month by month, in order, and the state is saved after each month.
    Splitting a month across batches gives the same result. Later centers depend on earlier months,
    so once a later month is applied, late-arriving points are only counted; see ``late_points``.
    """
    spark, model = lines_df.sparkSession, bundle.best
    manifest_store = ManifestStore(spark, state_folder, RETAINED_VERSIONS)
    if manifest_store.latest() is None:
        initial_state = _CenterState(list(model.centers), list(model.centers.values()))
        manifest_store.publish({"state": asdict(initial_state)}, None)

    def update_centers(batch_df: DataFrame, batch_id: int) -> None:
        manifest = manifest_store.latest()
        state = _CenterState(**manifest["state"])
        points_df = standardize_points(
            distinct_points(batch_df, subset="string(month)"), bundle.scaler
        )
        points_df = points_df.filter(
            f"greatest(abs(z_quantity), abs(z_price)) <= {float(max_z_score)}D"
        )
        for (month,) in sorted(points_df.select("subset").distinct().collect()):
            if (batch_id, month) > (state.last_batch, state.last_month):
                state.add(
                    batch_id,
                    evaluate_clusterings(points_df, [state.start_of(month)])[0],
                )
                manifest = manifest_store.publish({"state": asdict(state)}, manifest)

    purchases_df = with_columns(
        scorable_purchases(lines_df), month=utc_month("processed_time")
    )
    writer = purchases_df.select("month", "quantity", "price").writeStream.foreachBatch(
        update_centers
    )
    return start(spark, writer, f"{state_folder}/progress", interval)


def read_center_history(spark: SparkSession, state_folder: str) -> DataFrame:
    """Return each cluster's member counts and standardized center after each month so far."""
    state = _load_state(spark, state_folder)
    rows = [
        (date.fromisoformat(month), cluster_no, int(sums[0]), int(weight), *center)
        for month, weights, centers in state.steps()
        for cluster_no, sums, weight, center in zip(
            state.cluster_numbers, state.sums[month], weights, centers.tolist()
        )
    ]
    return create_local_dataframe(spark, rows, _HISTORY_SCHEMA)


def late_points(spark: SparkSession, state_folder: str) -> dict[str, int]:
    """Return the counts of points dropped as late, keyed by the first day of their month."""
    return _load_state(spark, state_folder).late_points


def _load_state(spark: SparkSession, state_folder: str) -> _CenterState:
    manifest = ManifestStore(spark, state_folder).latest()
    if manifest is None:
        raise FileNotFoundError(f"No centres have been saved in {state_folder}")
    return _CenterState(**manifest["state"])
