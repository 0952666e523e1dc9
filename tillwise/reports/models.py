"""Summarize a bundle's models and evaluate them on the current sales history."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from itertools import combinations
from math import comb

from pyspark.sql import DataFrame, SparkSession

from tillwise.bundle import FEATURES, Bundle, Model, argmax
from tillwise.functions.geometry import nearest_cluster, standardized
from tillwise.functions.sql import columns, literal, struct, with_columns
from tillwise.operators.features import (
    ALL,
    distinct_inliers,
    select_features,
    standardize_points,
)
from tillwise.operators.kmeans import Clustering, ClusteringFit
from tillwise.operators.scoring import scorable_purchases
from tillwise.operators.silhouette import Silhouette, compute_silhouettes
from tillwise.session import create_local_dataframe


def build_bundle_table(
    spark: SparkSession,
    bundle: Bundle | None,
    fits: Mapping[str, ClusteringFit] | None = None,
) -> DataFrame:
    """Return one row per centroid, with model metrics and scaler parameters.

    ``center`` is standardized; ``center_quantity`` and ``center_price`` are in original units.
    ``members`` is null unless the bundle's ``fits`` are given. Models without metrics are skipped.
    """
    rows = [
        (
            model.name,
            cluster_id,
            center,
            *bundle.scaler.restore(center),
            *astuple(model.metrics),
            model.name == bundle.best_name,
            *bundle.scaler.mean,
            *bundle.scaler.scale,
            fits[model.name].members[cluster_id] if fits else None,
        )
        for model in (bundle.fitted if bundle else [])
        if model.metrics
        for cluster_id, center in model.centers.items()
    ]
    schema = """model_name string, cluster_no int, center array<double>, center_quantity double,
        center_price double, data_size bigint, silhouette_score double, training_time string,
        is_best boolean, quantity_mean double, price_mean double, quantity_scale double,
        price_scale double, members bigint"""
    return create_local_dataframe(spark, rows, schema)


def compute_silhouette_by_cluster(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute the best model's exact silhouette score on the inliers, per cluster and overall."""
    (silhouette,) = _compute_model_silhouettes(lines, bundle, [bundle.best], exact=True)
    rows = [
        (
            cluster_id,
            silhouette.members[index],
            silhouette.of_cluster(index),
            silhouette.overall,
        )
        for index, cluster_id in enumerate(bundle.best.centers)
        if silhouette.members[index]
    ]
    schema = """customer_cluster int, members bigint, mean_silhouette double,
        overall_silhouette double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def reselect_best_model(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Compare stored and exact current silhouette scores, flagging the best model by each.

    Stored scores come from different slices; current scores use the same inliers and are comparable.
    """
    models = [model for model in bundle.fitted if model.metrics]
    silhouettes = _compute_model_silhouettes(lines, bundle, models, exact=True)
    best_names = (
        bundle.best_name,
        argmax({m.name: s.overall for m, s in zip(models, silhouettes)}),
    )
    rows = [
        (
            model.name,
            model.score,
            s.overall,
            s.clusters_used,
            *(model.name == name for name in best_names),
        )
        for model, s in zip(models, silhouettes)
    ]
    schema = """model_name string, stored_score double, current_score double, clusters_used int,
        stored_best boolean, current_best boolean"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def estimate_silhouettes(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Cheaply estimate each model's silhouette score on the inliers, to about four decimal places."""
    estimates = _compute_model_silhouettes(lines, bundle, bundle.fitted, exact=False)
    rows = [
        (m.name, sum(s.members), s.overall, True)
        for m, s in zip(bundle.fitted, estimates)
    ]
    schema = (
        "model_name string, point_count bigint, silhouette double, is_estimate boolean"
    )
    return create_local_dataframe(lines.sparkSession, rows, schema)


def _compute_model_silhouettes(
    lines: DataFrame, bundle: Bundle, models: Sequence[Model], exact: bool
) -> list[Silhouette]:
    inliers, _ = distinct_inliers(select_features(lines))
    clusterings = [Clustering(ALL, tuple(model.centers.values())) for model in models]
    return compute_silhouettes(
        standardize_points(inliers, bundle.scaler), clusterings, exact
    )


def compute_model_agreement(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Measure cluster assignment agreement on the purchases for each pair of models."""
    rows = []
    for model_pair, table in _build_contingency_tables(lines, bundle).items():
        total = sum(table.values())
        same_label_count = sum(count for (a, b), count in table.items() if a == b)
        rows.append(
            (
                *model_pair,
                total,
                same_label_count / total,
                _max_matching_count(table) / total,
                _adjusted_rand_index(table),
            )
        )
    schema = """model_a string, model_b string, line_count bigint, same_number_share double,
        matched_share double, adjusted_rand double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def _build_contingency_tables(
    lines: DataFrame, bundle: Bundle
) -> dict[tuple, dict[tuple, int]]:
    """Count lines per cluster pair for each model pair. The bundle bounds the collected size."""
    models_by_column = {f"label_{i}": model for i, model in enumerate(bundle.fitted)}
    pair_structs = [
        struct(
            model_a=literal(models_by_column[a].name),
            model_b=literal(models_by_column[b].name),
            a=a,
            b=b,
        )
        for a, b in combinations(models_by_column, 2)
    ]
    tables = defaultdict(dict)
    if pair_structs:
        points = with_columns(
            scorable_purchases(lines).select(*FEATURES), **standardized(bundle.scaler)
        )
        pair_counts = (
            points.groupBy(
                *columns(
                    **{name: nearest_cluster(m) for name, m in models_by_column.items()}
                )
            )
            .agg(*columns(lines="count(*)"))
            .selectExpr("lines", f"inline(array({', '.join(pair_structs)}))")
            .groupBy("model_a", "model_b", "a", "b")
            .agg(*columns(lines="sum(lines)"))
        )
        for row in pair_counts.collect():
            tables[row.model_a, row.model_b][row.a, row.b] = row.lines
    return tables


def _max_matching_count(table: Mapping[tuple, int]) -> int:
    """Return the line count of the maximum-weight bipartite matching of two models' clusters."""
    best_by_subset = {frozenset(): 0}
    for cluster_a in {a for a, _ in table}:
        candidates = [(b, count) for (a, b), count in table.items() if a == cluster_a]
        for matched, subtotal in list(best_by_subset.items()):
            for cluster_b, count in candidates:
                if cluster_b not in matched:
                    next_matched = matched | {cluster_b}
                    best_by_subset[next_matched] = max(
                        best_by_subset.get(next_matched, 0), subtotal + count
                    )
    return max(best_by_subset.values())


def _adjusted_rand_index(table: Mapping[tuple, int]) -> float:
    """Compute ARI (Hubert and Arabie, 1985) with Python ints, as pair counts can overflow 64 bits."""
    sizes_a, sizes_b = Counter(), Counter()
    for (a, b), count in table.items():
        sizes_a[a] += count
        sizes_b[b] += count
    pairs_ab, pairs_a, pairs_b = (
        sum(comb(n, 2) for n in t.values()) for t in (table, sizes_a, sizes_b)
    )
    total_pairs = comb(sum(table.values()), 2)
    denominator = total_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b
    return (
        2 * (total_pairs * pairs_ab - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )
