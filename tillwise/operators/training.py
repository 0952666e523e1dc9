"""Train a model bundle: a shared scaler and one k-means model for each of three nested slices."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tillwise.bundle import FEATURES, Bundle, Metrics, Model
from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.values import is_finite
from tillwise.operators import kmeans
from tillwise.operators.features import (
    PreprocessingParams,
    distinct_points,
    fit_preprocessing,
    fit_group_preprocessing,
    within_fences,
)
from tillwise.operators.joins import join_by_size, estimate_size_bytes
from tillwise.operators.kmeans import DEFAULT_SETTINGS, ClusteringFit, KMeansSettings
from tillwise.operators.silhouette import compute_silhouettes
from tillwise.operators.slices import MIN_TRAINING_ROWS, slice_points, slice_sizes
from tillwise.session import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SliceFits:
    """Fitted models keyed by slice name, with their preprocessing params and training points."""

    preparation: PreprocessingParams
    points: DataFrame
    fits: Mapping[str, ClusteringFit]


def fit_slices(
    features: DataFrame,
    order_by: Sequence[str],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> SliceFits | None:
    """Fit a model on each slice that has enough rows, or return None if no slice does.

    The IQR fences and scaler are fitted once, before slicing, so the models are comparable.
    """
    preprocessing = fit_preprocessing(features)
    row_count = preprocessing.fences.row_count
    inlier_count = preprocessing.inlier_count
    log.info(
        "Loaded %d records, of which %d lie within the fences", row_count, inlier_count
    )
    names = list(slice_sizes(inlier_count))
    if not names:
        return None
    points = slice_points(features, order_by, preprocessing)
    fits = kmeans.fit_subsets(
        points.filter(f"array_contains({literal(names)}, subset)"), settings
    )
    return SliceFits(preprocessing, points, fits)


def to_bundle(slice_fits: SliceFits) -> Bundle:
    """Compute each model's silhouette score on its own slice and bundle the models for serving."""
    scores = compute_silhouettes(slice_fits.points, list(slice_fits.fits.values()))
    trained_at = (
        datetime.now(timezone.utc)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )
    models = []
    for (name, fit), silhouette in zip(slice_fits.fits.items(), scores):
        log.info("%s: %d rows, silhouette %s", name, fit.size, silhouette.overall)
        metrics = Metrics(fit.size, silhouette.overall, trained_at)
        models.append(Model(name, dict(enumerate(fit.centers)), metrics))
    return Bundle(slice_fits.preparation.scaler, tuple(models))


def fit_groups(
    features: DataFrame, key: str, settings: KMeansSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Fit separate IQR fences, a scaler and a model for each value of the string column ``key``.

    Supports any number of groups of any size. Returns ``(models, skipped)``. ``models`` has one row
    per group and ``cluster_no``, with the standardized ``center`` and the group's scaler.
    ``skipped`` lists the groups without a model and their ``skip_reason``: 'too_few_inliers', or
    'not_scalable' if the inliers contain infinite values.
    """
    points = distinct_points(features, [key])
    scaler_cols = (
        f"{name}_stats.{stat}_value" for name in FEATURES for stat in ("mean", "scale")
    )
    reason = f"""CASE WHEN inlier_count < {MIN_TRAINING_ROWS} THEN 'too_few_inliers'
        WHEN ({" AND ".join(map(is_finite, scaler_cols))}) IS NOT TRUE THEN 'not_scalable' END"""
    stats = materialize(
        with_columns(fit_group_preprocessing(points, key), skip_reason=reason)
    )
    skipped = stats.filter("skip_reason IS NOT NULL").select(
        key, "inlier_count", "skip_reason"
    )
    for skip_reason, count in sorted(skipped.groupBy("skip_reason").count().collect()):
        log.warning("%d values of %s get no model: %s", count, key, skip_reason)
    valid_groups = stats.filter("skip_reason IS NULL")
    groups_bytes = estimate_size_bytes(valid_groups)

    standardized = {
        f"z_{name}": f"({name} - {name}_stats.mean_value) / {name}_stats.scale_value"
        for name in FEATURES
    }
    inliers = (
        join_by_size(points, valid_groups, [key], groups_bytes)
        .filter(
            within_fences("{feature}_stats.lower_fence", "{feature}_stats.upper_fence")
        )
        .select(*columns(subset=key, **standardized), "weight")
    )
    fits = kmeans.select_best_starts(
        kmeans.fit_starts(materialize(inliers), settings, many_subsets=True)
    )
    clusters = fits.selectExpr(
        f"subset AS {key}",
        "posexplode(centers) AS (cluster_no, center)",
        "members",
        "inertias",
    )
    models = join_by_size(clusters, valid_groups, [key], groups_bytes).select(
        key,
        "cluster_no",
        "center",
        *columns(
            data_size="inlier_count",
            members="members[cluster_no]",
            inertia="inertias[cluster_no]",
            **{f"{name}_mean": f"{name}_stats.mean_value" for name in FEATURES},
            **{f"{name}_scale": f"{name}_stats.scale_value" for name in FEATURES},
        ),
    )
    return models, skipped
