"""Training experiments for tuning the production trainer. Nothing is saved."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwise.bundle import FEATURES, Bundle, Scaler, argmax
from tillwise.functions.geometry import nearest_index, squared_distances, standardized
from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.values import unit_hash
from tillwise.operators import features, kmeans
from tillwise.operators.features import (
    ALL,
    fit_preprocessing,
    select_features,
    standardize_points,
)
from tillwise.operators.kmeans import (
    DEFAULT_SETTINGS,
    Clustering,
    ClusteringFit,
    KMeansSettings,
)
from tillwise.operators.refinement import evaluate_clusterings, refine_clusterings
from tillwise.operators.silhouette import compute_silhouettes
from tillwise.operators.slices import (
    LANDING_ORDER,
    MODEL_NAMES,
    NEWEST_THIRD,
    slice_points,
    slice_sizes,
)
from tillwise.operators.training import fit_slices
from tillwise.session import create_local_dataframe, materialize


def fit_single_model(
    lines: DataFrame, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one model on all standardized inliers and return its clusters."""
    points = fit_preprocessing(select_features(lines)).points
    return _build_cluster_table(
        lines.sparkSession, kmeans.fit_subsets(points, settings).get(ALL)
    )


def fit_model_on_sample(
    lines: DataFrame,
    fraction: float = 0.1,
    min_rows: int = 3000,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a model on a random ``fraction`` of the inliers and evaluate it on all inliers.

    Lines are sampled by a seeded hash of their ID. Sampling is skipped below ``min_rows`` inliers.
    """
    feature_rows = select_features(lines, keep=["line_id"])
    preprocessing = fit_preprocessing(feature_rows)
    sample = preprocessing.points
    if preprocessing.inlier_count >= min_rows:
        is_sampled = (
            f"{unit_hash(literal(settings.seed), 'line_id')} < {literal(fraction)}"
        )
        sampled_rows = feature_rows.filter(
            f"{preprocessing.fences.is_inlier} AND {is_sampled}"
        )
        sample = standardize_points(
            features.distinct_points(sampled_rows), preprocessing.scaler
        )
    fit = kmeans.fit_subsets(sample, settings).get(ALL)
    table = _build_cluster_table(
        lines.sparkSession, fit and evaluate_clusterings(preprocessing.points, [fit])[0]
    )
    sample_size_expr = f"{fit.size if fit else 0}L AS sample_size"
    return table.selectExpr(*table.columns[:2], sample_size_expr, *table.columns[2:])


def compare_cluster_counts(
    lines: DataFrame,
    cluster_counts: Sequence[int] = range(2, 9),
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute inertia and silhouette for each cluster count below the number of distinct points."""
    points = fit_preprocessing(select_features(lines)).points
    distinct_count = points.count()
    fits = {}
    if valid_counts := [k for k in cluster_counts if k < distinct_count]:
        best_starts = kmeans.select_best_starts(
            kmeans.fit_starts(points, settings, valid_counts)
        )
        fits = kmeans.collect_fits(best_starts, "cluster_count")
    scores = {
        k: s.overall
        for k, s in zip(fits, compute_silhouettes(points, list(fits.values())))
    }
    rows = [
        (
            k,
            fit.size,
            fit.centers,
            fit.inertia,
            min(fit.members),
            scores[k],
            k == argmax(scores),
        )
        for k, fit in fits.items()
    ]
    schema = """cluster_count int, data_size bigint, centers array<array<double>>, inertia double,
        smallest_cluster bigint, silhouette_score double, is_chosen boolean"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def compare_initializations(
    lines: DataFrame, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each random initialization's fit and its label agreement with the best fit.

    Every iteration uses all points, so the grid summary cannot mask differences between runs.
    """
    points = fit_preprocessing(select_features(lines)).points
    full_data_settings = replace(settings, summary_iterations=0)
    fits = kmeans.collect_fits(
        kmeans.fit_starts(points, full_data_settings), "start_no"
    )
    rows = []
    if fits:
        best_start = min(fits, key=lambda start: fits[start].inertia)
        labels = {
            start: nearest_index(squared_distances(f.centers))
            for start, f in fits.items()
        }
        match_count_exprs = (
            f"sum(IF({label} = best_label, weight, 0))" for label in labels.values()
        )
        match_counts = (
            with_columns(points, best_label=labels[best_start])
            .selectExpr(*match_count_exprs)
            .collect()[0]
        )
        rows = [
            (
                start,
                fit.size,
                fit.centers,
                fit.inertia,
                start == best_start,
                count / fit.size,
            )
            for (start, fit), count in zip(fits.items(), match_counts)
        ]
    schema = """start_no int, data_size bigint, centers array<array<double>>, inertia double,
        is_best boolean, same_cluster_share double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def compute_holdout_errors(
    lines: DataFrame, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the three slice models on the newest third, which only the last model trains on."""
    trained = fit_slices(
        select_features(lines, keep=LANDING_ORDER), LANDING_ORDER, settings
    )
    rows = []
    if trained:
        clusterings = [
            Clustering(NEWEST_THIRD, fit.centers) for fit in trained.fits.values()
        ]
        results = zip(
            evaluate_clusterings(trained.points, clusterings),
            compute_silhouettes(trained.points, clusterings),
        )
        for (name, fit), (holdout, silhouette) in zip(trained.fits.items(), results):
            metrics = (
                fit.inertia / fit.size,
                holdout.inertia / holdout.size,
                silhouette.overall,
            )
            rows.append(
                (
                    name,
                    fit.size,
                    holdout.size,
                    name == MODEL_NAMES[-1],
                    fit.centers,
                    *metrics,
                )
            )
    schema = """model_name string, data_size bigint, test_size bigint, saw_test boolean,
        centers array<array<double>>, train_error double, test_error double,
        test_silhouette double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def refine_centers(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Rerun k-means from each served model's centroids, preserving cluster IDs."""
    inliers, _ = features.distinct_inliers(select_features(lines))
    initial_clusterings = [
        Clustering(ALL, tuple(model.centers.values())) for model in bundle.fitted
    ]
    refined = refine_clusterings(
        standardize_points(inliers, bundle.scaler), initial_clusterings
    )
    rows = [
        (
            model.name,
            cluster_id,
            iterations,
            members,
            *center,
            math.dist(center, stored_center),
            inertia,
        )
        for model, (fit, iterations) in zip(bundle.fitted, refined)
        for (cluster_id, stored_center), center, members, inertia in zip(
            model.centers.items(), fit.centers, fit.members, fit.inertias
        )
    ]
    schema = """model_name string, cluster_no int, rounds int, members bigint,
        center_quantity double, center_price double, center_shift double, inertia double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def fit_warm_start_models(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Warm-start each slice model from the previous one, beginning with the best served model."""
    feature_rows = select_features(lines, keep=LANDING_ORDER)
    served_model = bundle.best
    preprocessing = fit_preprocessing(feature_rows)
    points = slice_points(feature_rows, LANDING_ORDER, preprocessing)
    scaler = preprocessing.scaler
    centers = tuple(
        scaler.standardize(bundle.scaler.restore(z))
        for z in served_model.centers.values()
    )
    rows = []
    for name in slice_sizes(preprocessing.inlier_count):
        ((fit, iterations),) = refine_clusterings(points, [Clustering(name, centers)])
        centers = fit.centers
        for cluster_id, center, members in zip(
            served_model.centers, centers, fit.members
        ):
            rows.append(
                (
                    name,
                    cluster_id,
                    fit.size,
                    iterations,
                    members,
                    *scaler.restore(center),
                )
            )
    schema = """model_name string, cluster_no int, data_size bigint, rounds int, members bigint,
        center_quantity double, center_price double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def cluster_customers(
    lines: DataFrame, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers by mean inlier quantity and price, weighting each customer equally."""
    feature_rows = select_features(lines, keep=["customer_id"])
    fences = features.fit_fences(features.distinct_points(feature_rows))
    customers = materialize(
        feature_rows.filter(f"customer_id != '' AND {fences.is_inlier}")
        .groupBy("customer_id")
        .agg(
            *columns(
                line_count="count(*)", **{name: f"avg({name})" for name in FEATURES}
            )
        )
    )
    points = features.distinct_points(customers)
    scaler, _ = features.fit_scaler(points, fences)
    fit = kmeans.fit_subsets(standardize_points(points, scaler), settings).get(ALL)
    return _with_centers(
        customers, scaler, fit.centers if fit else [(0.0, 0.0)]
    ).selectExpr(
        "customer_id",
        "line_count",
        "quantity AS mean_quantity",
        "price AS mean_price",
        "customer_cluster",
        "center[0] AS center_quantity",
        "center[1] AS center_price",
    )


def _with_centers(df: DataFrame, scaler: Scaler, centers: Sequence) -> DataFrame:
    points = with_columns(df, **standardized(scaler))
    clustered = with_columns(
        points, customer_cluster=nearest_index(squared_distances(centers))
    )
    unscaled_centers = literal(map(scaler.restore, centers))
    return with_columns(clustered, center=f"{unscaled_centers}[customer_cluster]")


def _build_cluster_table(spark: SparkSession, fit: ClusteringFit | None) -> DataFrame:
    clusters = zip(fit.members, fit.centers, fit.inertias) if fit else []
    rows = [
        (cluster_id, fit.size, members, *center, inertia)
        for cluster_id, (members, center, inertia) in enumerate(clusters)
    ]
    schema = """cluster_no int, data_size bigint, members bigint, center_quantity double,
        center_price double, inertia double"""
    return create_local_dataframe(spark, rows, schema)
