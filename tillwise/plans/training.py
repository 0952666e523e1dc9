"""Queries that train, store and evaluate cluster models."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.sql import columns, literal
from tillwise.jobs import train
from tillwise.plans import MID_YEAR
from tillwise.plans import shared_sql as sql
from tillwise.reports import customers, experiments, models
from tillwise.session import make_scratch_path
from tillwise.sources.bundles import (
    load_bundle,
    load_latest_bundle_version,
    save_bundle,
    load_served_bundle,
)
from tillwise.sources.tables import LANDED_LINES

SCALER_COLUMNS = ("quantity_mean", "quantity_scale", "price_mean", "price_scale")


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three prefix models; return each cluster with its standardized centre."""
    bundle_path = make_scratch_path(spark, "bundle")
    result = train.train_from_table(LANDED_LINES.load(spark, data_dir), bundle_path)
    saved_bundle = load_latest_bundle_version(spark, bundle_path)[1] if result else None
    return models.build_bundle_table(
        spark, saved_bundle, result.fits if result else {}
    ).selectExpr(
        "model_name",
        "cluster_no",
        "data_size",
        "members",
        "center[0] AS center_quantity",
        "center[1] AS center_price",
        "silhouette_score",
        "is_best",
        "training_time",
    )


def retrain_and_replace_bundle(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Train on lines before ``cutoff``, then on all, saving to one path and reloading each time."""
    lines = LANDED_LINES.load(spark, data_dir)
    bundle_path = make_scratch_path(spark, "bundle")
    run_tables = []
    for run_no, snapshot in enumerate(
        [lines.filter(col("processed_time") < cutoff), lines], 1
    ):
        bundle = (
            load_latest_bundle_version(spark, bundle_path)[1]
            if train.train_from_table(snapshot, bundle_path)
            else None
        )
        table = models.build_bundle_table(spark, bundle)
        run_tables.append(table.select(*columns(run_no=literal(run_no)), "*"))
    return reduce(DataFrame.union, run_tables).select(
        "run_no",
        "model_name",
        "cluster_no",
        "data_size",
        *SCALER_COLUMNS,
        "center_quantity",
        "center_price",
        "silhouette_score",
    )


def train_and_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the landed history, then aggregate its lifetime value using the best new model."""
    lines = LANDED_LINES.load(spark, data_dir)
    bundle_path = make_scratch_path(spark, "bundle")
    result = train.train_from_table(lines, bundle_path)
    return customers.lifetime_value_summary(
        lines, load_bundle(spark, bundle_path) if result else None
    )


def save_and_load_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the served bundle, reload it as the scoring service would, and return its centres."""
    bundle_path = make_scratch_path(spark, "bundle")
    save_bundle(spark, load_served_bundle(spark, data_dir), bundle_path)
    return models.build_bundle_table(spark, load_bundle(spark, bundle_path)).drop(
        "members", *SCALER_COLUMNS
    )


SAVE_AND_LOAD_BUNDLE_SQL = f"""WITH {sql.MODELS}
SELECT model_name, cluster_no, center, center[1] * s.q_scale + s.q_mean AS center_quantity,
    center[2] * s.p_scale + s.p_mean AS center_price, data_size, models.silhouette_score,
    training_time, model_name = (SELECT model_name FROM best) AS is_best
FROM model_centers JOIN model_scores USING (model_name) JOIN models USING (model_name)"""


def country_cluster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per country; return one row per cluster, in original units."""
    output_path = make_scratch_path(spark, "country-models")
    saved_models = train.train_by_country(
        LANDED_LINES.load(spark, data_dir), output_path
    ).read("models")
    return saved_models.selectExpr(
        "country",
        "cluster_no",
        "data_size",
        "members",
        "center[0] * quantity_scale + quantity_mean AS center_quantity",
        "center[1] * price_scale + price_mean AS center_price",
        "inertia",
    )


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single k-means model (k=3) on all standardized inliers."""
    return experiments.fit_single_model(LANDED_LINES.load(spark, data_dir))


def fit_kmeans_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on a 10% random sample of the inliers and evaluate it on all inliers."""
    return experiments.fit_model_on_sample(LANDED_LINES.load(spark, data_dir))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inertia and silhouette scores for k=2 to k=8 to validate the choice of k=3."""
    return experiments.compare_cluster_counts(LANDED_LINES.load(spark, data_dir))


def kmeans_restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten random initializations to determine how many a large training run needs."""
    return experiments.compare_initializations(LANDED_LINES.load(spark, data_dir))


def prefix_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three prefix models on the latest third to check whether more history helps."""
    return experiments.compute_holdout_errors(LANDED_LINES.load(spark, data_dir))


def customer_level_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers, rather than individual lines, by their typical quantity and price."""
    return experiments.cluster_customers(LANDED_LINES.load(spark, data_dir))


def refine_served_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the served models' centres on the current inliers, preserving cluster labels."""
    bundle = load_served_bundle(spark, data_dir)
    return experiments.refine_centers(LANDED_LINES.load(spark, data_dir), bundle)


def warm_start_prefix_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the prefix models deterministically, warm-starting each from the previous model."""
    bundle = load_served_bundle(spark, data_dir)
    return experiments.fit_warm_start_models(LANDED_LINES.load(spark, data_dir), bundle)


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best served model's exact silhouette score per cluster on the current inliers."""
    bundle = load_served_bundle(spark, data_dir)
    return models.compute_silhouette_by_cluster(
        LANDED_LINES.load(spark, data_dir), bundle
    )


SILHOUETTE_BY_CLUSTER_SQL = f"""WITH {sql.SILHOUETTES}
SELECT cluster_no AS customer_cluster, members,
    if(overall IS NULL, NULL, summed / members) AS mean_silhouette, overall AS overall_silhouette
FROM silhouettes WHERE model_name = (SELECT model_name FROM best)"""


def reselect_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all served models on current data to check if the stored best still ranks first."""
    bundle = load_served_bundle(spark, data_dir)
    return models.reselect_best_model(LANDED_LINES.load(spark, data_dir), bundle)


RESELECT_BEST_MODEL_SQL = f"""WITH {sql.SILHOUETTES},
compared AS (
    SELECT model_name, models.silhouette_score AS stored_score, max(overall) AS current_score,
        count(cluster_no)::INTEGER AS clusters_used
    FROM models JOIN model_scores USING (model_name) LEFT JOIN silhouettes USING (model_name)
    GROUP BY ALL)
SELECT *, model_name IN (SELECT model_name FROM best) AS stored_best,
    current_score IS NOT NULL
        AND row_number() OVER (ORDER BY round(current_score, 12) DESC NULLS LAST, model_name) = 1
        AS current_best
FROM compared"""


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast estimate of each served model's silhouette score on the current inliers."""
    bundle = load_served_bundle(spark, data_dir)
    return models.estimate_silhouettes(LANDED_LINES.load(spark, data_dir), bundle)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement of the served models, with and without cluster label alignment."""
    bundle = load_served_bundle(spark, data_dir)
    return models.compute_model_agreement(LANDED_LINES.load(spark, data_dir), bundle)


# Unlike the Spark query, this SQL only handles permutations of cluster labels 0, 1 and 2.
MODEL_AGREEMENT_SQL = f"""WITH {sql.LABELLED_LINES}, {sql.MODELS},
assigned AS (
    SELECT line_id, m.model_name, ({sql.NEAREST_CENTER}).cluster_no AS cluster_no
    FROM (SELECT *, unnest((SELECT list(models) FROM models)) AS m FROM purchases)),
cells AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.cluster_no AS x, b.cluster_no AS y,
        count(*) AS n, sum(n) OVER (PARTITION BY model_a, model_b, x) AS x_size,
        sum(n) OVER (PARTITION BY model_a, model_b, y) AS y_size
    FROM assigned a JOIN assigned b ON a.line_id = b.line_id AND a.model_name < b.model_name
    GROUP BY 1, 2, 3, 4),
sums AS (
    SELECT model_a, model_b, sum(n)::BIGINT AS line_count, sum(if(x = y, n, 0)) AS same,
        sum(n * (n - 1)) AS both_ways, sum(n * (x_size - 1)) AS in_a, sum(n * (y_size - 1)) AS in_b,
        sum(n) * (sum(n) - 1) AS pairs
    FROM cells GROUP BY ALL),
renumbered AS (
    SELECT model_a, model_b, sum(if(x = numbers[y + 1], n, 0)) AS matched
    FROM (
        SELECT *,
            unnest([[0, 1, 2], [0, 2, 1], [1, 0, 2], [1, 2, 0], [2, 0, 1], [2, 1, 0]]) AS numbers
        FROM cells)
    GROUP BY model_a, model_b, numbers)
SELECT model_a, model_b, line_count, same / line_count AS same_number_share,
    max(matched / line_count) AS matched_share,
    coalesce(2 * (pairs * both_ways - in_a * in_b)
        / nullif(pairs * (in_a + in_b) - 2 * in_a * in_b, 0), 1) AS adjusted_rand
FROM sums JOIN renumbered USING (model_a, model_b) GROUP BY ALL"""
