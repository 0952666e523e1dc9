"""Test the training job and experiments against brute-force reference implementations."""

import json
import math
from datetime import datetime

import numpy as np
import pytest

from tests.support import brute_force as plain
from tests.support import shop
from tests.support.frames import assert_same_rows, collect_dicts, run_sql
from tillwise.bundle import Bundle, Metrics, Model, Scaler, UnusableBundleError
from tillwise.jobs import train
from tillwise.plans import training
from tillwise.plans.analytics import CLV_BY_CLUSTER_AND_TIER_SQL
from tillwise.reports import experiments
from tillwise.sources.bundles import (
    load_bundle,
    load_latest_bundle_version,
    save_bundle,
    load_served_bundle,
)
from tillwise.sources.tables import LANDED_LINES


def group_rows_by(rows, column):
    groups = {}
    for row in rows:
        groups.setdefault(row[column], []).append(row)
    return groups


def get_standardized_inliers(data_dir):
    return plain.standardize(plain.inliers(plain.read_landed_lines(data_dir)))


def get_bundle_scaled_inliers(data_dir, bundle):
    return (
        plain.inliers(plain.read_landed_lines(data_dir)) - bundle.scaler.mean
    ) / bundle.scaler.scale


def make_lines_df(spark, quantities):
    rows = [
        shop.make_line(index, quantity=quantity)
        for index, quantity in enumerate(quantities)
    ]
    return shop.make_df(spark, LANDED_LINES, rows)


def test_fits_and_scores_one_model_per_training_slice(spark, filled_tables):
    models = group_rows_by(
        collect_dicts(training.train_models(spark, filled_tables), "cluster_no"),
        "model_name",
    )
    scores = {}
    for name, points in plain.get_training_slices(
        get_standardized_inliers(filled_tables)
    ).items():
        rows, centers = models[name], plain.extract_centers(models[name])
        plain.assert_good_fit(points, centers)
        labels, _ = plain.assign_clusters(points, centers)
        assert [row["members"] for row in rows] == list(np.bincount(labels))
        assert rows[0]["data_size"] == len(points)
        scores[name] = plain.mean_silhouette(points, centers)
        assert rows[0]["silhouette_score"] == pytest.approx(scores[name], abs=1e-4)
        assert datetime.fromisoformat(rows[0]["training_time"])
    assert [name for name in models if models[name][0]["is_best"]] == [
        max(scores, key=scores.get)
    ]


def test_retraining_replaces_the_scaler_and_all_models(spark, odd_tables):
    bundle_rows = collect_dicts(
        training.retrain_and_replace_bundle(spark, odd_tables), "cluster_no"
    )
    lines = plain.read_landed_lines(odd_tables)
    for run_no, train_lines in {
        1: lines[lines.processed_time < training.MID_YEAR],
        2: lines,
    }.items():
        mean, scale = plain.scaler(plain.inliers(train_lines))
        models = group_rows_by(
            group_rows_by(bundle_rows, "run_no")[run_no], "model_name"
        )
        for name, points in plain.get_training_slices(
            plain.standardize(plain.inliers(train_lines))
        ).items():
            first_row = models[name][0]
            actual = [
                first_row[column] for column in ("data_size", *training.SCALER_COLUMNS)
            ]
            assert actual == pytest.approx(
                [len(points), mean[0], scale[0], mean[1], scale[1]]
            )
            plain.assert_good_fit(
                points, (plain.extract_centers(models[name]) - mean) / scale
            )


def test_historical_clv_uses_newly_trained_model(spark, odd_tables, tmp_path):
    result_df = training.train_and_value_history(spark, odd_tables)
    rows = collect_dicts(result_df)
    scaler = Scaler(
        *map(tuple, plain.scaler(plain.inliers(plain.read_landed_lines(odd_tables))))
    )
    centers = {
        r["customer_cluster"]: scaler.standardize(plain.extract_centers([r])[0])
        for r in rows
    }
    bundle = Bundle(scaler, (Model("new", centers, Metrics(1, 0.5, "")),))
    data_dir = shop.write_tables(tmp_path, bundle, **shop.make_edge_case_rows())
    common_columns = [
        "customer_cluster",
        "value_tier",
        "line_count",
        "revenue",
        "total_clv",
    ]
    expected = run_sql(CLV_BY_CLUSTER_AND_TIER_SQL, data_dir).select(common_columns)
    assert_same_rows(result_df.select(common_columns), expected)
    assert rows[0]["scored_lines"] == sum(row["line_count"] for row in rows)
    assert rows[0]["scored_revenue"] == round(sum(row["revenue"] for row in rows), 2)


def test_training_reads_landed_files_in_write_order(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    pairs = [(index, 1.0 + index % 4) for index in range(1, 45)]
    payloads = [
        shop.payload(Quantity=quantity, UnitPrice=price) for quantity, price in pairs
    ]
    imported_payloads = [
        json.dumps({"quantity": str(q), "price": p}) for q, p in pairs[35:]
    ]
    landed_dir = tmp_path / "landed"
    # The first line is deliberately malformed; it is parsed as the point (0, 0).
    shop.write_files(
        landed_dir,
        {"z/first.json": "\n".join(["{cut off", *payloads[:20]])},
        shop.make_timestamp(1),
    )
    newer_files = {
        "a/b/2.json": "\n\n".join(payloads[20:35]),
        "import/3.json": "\r\n".join(imported_payloads),
    }
    shop.write_files(
        landed_dir, newer_files | {"a/ignored.txt": payloads[0]}, shop.make_timestamp(2)
    )

    train.train_from_folder(spark, str(landed_dir), str(tmp_path / "bundle"))

    bundle = load_bundle(spark, str(tmp_path / "bundle"))
    points = np.array([(0, 0), *pairs])
    np.testing.assert_allclose(
        [bundle.scaler.mean, bundle.scaler.scale], plain.scaler(points)
    )
    for name, train_points in plain.get_training_slices(
        plain.standardize(points)
    ).items():
        assert bundle.model(name).metrics.data_size == len(train_points)
        plain.assert_good_fit(train_points, list(bundle.model(name).centers.values()))


def test_empty_input_preserves_existing_bundle(spark, tmp_path, caplog):
    bundle_dir = str(tmp_path / "bundle")
    assert train.train_from_folder(spark, str(tmp_path / "missing"), bundle_dir) is None
    assert not (tmp_path / "bundle").exists()
    save_bundle(spark, shop.BUNDLE, bundle_dir)
    assert train.train_from_table(make_lines_df(spark, []), bundle_dir) is None
    assert load_bundle(spark, bundle_dir) == shop.BUNDLE
    assert "No data to train on" in caplog.text


def test_skips_slice_with_too_few_rows(spark, tmp_path, caplog):
    caplog.set_level("INFO", "tillwise")
    train.train_from_table(make_lines_df(spark, range(8)), str(tmp_path))
    sizes = {
        m.name: m.metrics.data_size for m in load_bundle(spark, str(tmp_path)).models
    }
    assert sizes == {"model_2": 4, "model_3": 8}
    assert "Loaded 8 records" in caplog.text and "Skipping model_1" in caplog.text


def test_identical_purchases_yield_no_silhouette_score(spark, tmp_path):
    train.train_from_table(make_lines_df(spark, [2] * 9), str(tmp_path))
    _, bundle = load_latest_bundle_version(spark, str(tmp_path))
    assert [(m.centers, m.score) for m in bundle.models] == [({0: (0, 0)}, None)] * 3
    with pytest.raises(UnusableBundleError, match="silhouette"):
        load_bundle(spark, str(tmp_path))


def test_trains_one_model_per_country(spark, filled_tables):
    clusters = collect_dicts(
        training.country_cluster_models(spark, filled_tables), "cluster_no"
    )
    models = group_rows_by(clusters, "country")
    for _, lines in plain.read_landed_lines(filled_tables).groupby(
        "country", dropna=False
    ):
        inliers = plain.inliers(lines)
        if len(inliers) >= 3:
            rows, (mean, scale) = models.pop(lines.country.iloc[0]), plain.scaler(
                inliers
            )
            points = (inliers - mean) / scale
            centers = (plain.extract_centers(rows) - mean) / scale
            plain.assert_good_fit(points, centers, slack=1.1)
            plain.assert_cluster_metrics(points, centers, rows)
    assert not models


def test_reports_skipped_countries_with_reason(spark, tmp_path, caplog):
    rows = [shop.make_line(i, quantity=i) for i in range(5)] + [
        shop.make_line(5, country=None)
    ]
    rows += [
        shop.make_line(9 + i, country="Odd", unit_price=math.inf) for i in range(4)
    ]
    output = train.train_by_country(
        shop.make_df(spark, LANDED_LINES, rows), str(tmp_path)
    )
    models = collect_dicts(output.read("models"))
    skipped = collect_dicts(output.read("skipped"), "country")
    assert [(row["country"], row["quantity_mean"]) for row in models] == [
        ("France", 2)
    ] * 3
    expected_skipped = [(None, 1, "too_few_inliers"), ("Odd", 4, "not_scalable")]
    assert [tuple(row.values()) for row in skipped] == expected_skipped
    assert "1 values of country get no model: not_scalable" in caplog.messages


def test_fits_single_kmeans_model(spark, filled_tables):
    rows = collect_dicts(training.fit_kmeans(spark, filled_tables), "cluster_no")
    plain.assert_good_fit(
        get_standardized_inliers(filled_tables), plain.extract_centers(rows)
    )
    plain.assert_cluster_metrics(
        get_standardized_inliers(filled_tables), plain.extract_centers(rows), rows
    )


def test_model_fitted_on_sample_is_evaluated_on_full_dataset(spark, filled_tables):
    rows = collect_dicts(
        training.fit_kmeans_on_sample(spark, filled_tables), "cluster_no"
    )
    points = get_standardized_inliers(filled_tables)
    fraction = 0.1 if len(points) >= 3000 else 1
    stddev = math.sqrt(len(points) * fraction * (1 - fraction))
    assert abs(rows[0]["sample_size"] - fraction * len(points)) <= 5 * stddev
    plain.assert_cluster_metrics(points, plain.extract_centers(rows), rows)
    assert sum(row["inertia"] for row in rows) <= 1.1 * plain.find_min_inertia(
        points, 3
    )


def test_selects_cluster_count_by_silhouette_score(spark, odd_tables):
    rows = collect_dicts(
        training.choose_cluster_count(spark, odd_tables), "cluster_count"
    )
    points = get_standardized_inliers(odd_tables)
    assert [row["cluster_count"] for row in rows] == list(range(2, 9))
    for row in rows:
        labels, sq_distances = plain.assign_clusters(points, row["centers"])
        plain.assert_good_fit(points, row["centers"], row["cluster_count"], slack=1.1)
        assert row["inertia"] == pytest.approx(sq_distances.sum())
        assert row["smallest_cluster"] == np.bincount(labels).min()
        score = plain.mean_silhouette(points, row["centers"])
        assert row["silhouette_score"] == pytest.approx(score, abs=1e-4)
        assert row["is_chosen"] == (
            row is max(rows, key=lambda r: r["silhouette_score"])
        )


def test_cluster_counts_stay_below_the_number_of_distinct_points(spark):
    rows = collect_dicts(
        experiments.compare_cluster_counts(make_lines_df(spark, [1, 2, 3, 4] * 2))
    )
    assert sorted(row["cluster_count"] for row in rows) == [2, 3]


def test_compares_kmeans_restarts_with_best_run(spark, sample_tables):
    rows = collect_dicts(
        training.kmeans_restart_stability(spark, sample_tables), "start_no"
    )
    points = get_standardized_inliers(sample_tables)
    best_run = min(rows, key=lambda row: row["inertia"])
    assert [row["start_no"] for row in rows] == list(range(10))
    plain.assert_good_fit(points, best_run["centers"])
    for row in rows:
        labels, sq_distances = plain.assign_clusters(points, row["centers"])
        plain.assert_converged(points, row["centers"])
        agreement = (
            labels == plain.assign_clusters(points, best_run["centers"])[0]
        ).mean()
        assert (row["inertia"], row["same_cluster_share"]) == pytest.approx(
            (sq_distances.sum(), agreement)
        )
        assert row["is_best"] == (row is best_run)


def test_evaluates_models_on_latest_third_of_data(spark, odd_tables):
    rows = collect_dicts(training.prefix_model_holdout(spark, odd_tables), "model_name")
    slices = plain.get_training_slices(get_standardized_inliers(odd_tables))
    test_points = slices["model_3"][len(slices["model_2"]) :]
    assert [row["saw_test"] for row in rows] == [False, False, True]
    for row, train_points in zip(rows, slices.values()):
        errors = [
            plain.assign_clusters(points, row["centers"])[1].mean()
            for points in (train_points, test_points)
        ]
        assert (row["data_size"], row["test_size"]) == (
            len(train_points),
            len(test_points),
        )
        assert [row["train_error"], row["test_error"]] == pytest.approx(errors)
        score = plain.mean_silhouette(test_points, row["centers"])
        assert row["test_silhouette"] == pytest.approx(score, abs=1e-4)


def test_clusters_customers_by_feature_means(spark, filled_tables):
    rows = collect_dicts(
        training.customer_level_clusters(spark, filled_tables), "customer_id"
    )
    lines = plain.read_landed_lines(filled_tables)
    lines = lines[
        plain.is_inlier(plain.extract_features(lines)) & (lines.customer_id != "")
    ]
    lines_by_customer = dict(list(lines.groupby("customer_id")))
    means = np.array(
        [
            plain.extract_features(group).mean(axis=0)
            for group in lines_by_customer.values()
        ]
    )
    line_counts = {
        customer_id: len(group) for customer_id, group in lines_by_customer.items()
    }
    assert {row["customer_id"]: row["line_count"] for row in rows} == line_counts
    np.testing.assert_allclose(
        [(r["mean_quantity"], r["mean_price"]) for r in rows], means
    )
    mean, scale = plain.scaler(means)
    clusters = group_rows_by(rows, "customer_cluster")
    centers = (
        plain.extract_centers(clusters[cluster_no][0] for cluster_no in range(3)) - mean
    ) / scale
    plain.assert_good_fit(plain.standardize(means), centers)
    labels, _ = plain.assign_clusters(plain.standardize(means), centers)
    assert [row["customer_cluster"] for row in rows] == list(labels)


def test_served_centers_are_refined(spark, filled_tables):
    bundle = load_served_bundle(spark, filled_tables)
    points = get_bundle_scaled_inliers(filled_tables, bundle)
    expected = []
    for model in bundle.models:
        initial_centers = list(model.centers.values())
        centers, labels, iterations = plain.run_lloyd(points, initial_centers)
        for cluster_no, center in enumerate(centers):
            cluster_points = points[labels == cluster_no]
            shift = math.dist(center, initial_centers[cluster_no])
            inertia = ((cluster_points - center) ** 2).sum()
            expected.append(
                (
                    model.name,
                    cluster_no,
                    iterations,
                    len(cluster_points),
                    *center,
                    shift,
                    inertia,
                )
            )
    assert_same_rows(training.refine_served_centers(spark, filled_tables), expected)


def test_each_slice_warm_starts_from_previous_centers(spark, filled_tables):
    bundle = load_served_bundle(spark, filled_tables)
    inliers = plain.inliers(plain.read_landed_lines(filled_tables))
    mean, scale = plain.scaler(inliers)
    centers = (
        [bundle.scaler.restore(z) for z in bundle.best.centers.values()] - mean
    ) / scale
    expected = []
    for name, points in plain.get_training_slices(plain.standardize(inliers)).items():
        centers, labels, iterations = plain.run_lloyd(points, centers)
        for cluster_no, center in enumerate(centers * scale + mean):
            cluster_size = (labels == cluster_no).sum()
            expected.append(
                (name, cluster_no, len(points), iterations, cluster_size, *center)
            )
    assert_same_rows(training.warm_start_prefix_models(spark, filled_tables), expected)


def test_silhouette_estimates_are_within_tolerance(spark, filled_tables):
    bundle = load_served_bundle(spark, filled_tables)
    points = get_bundle_scaled_inliers(filled_tables, bundle)
    expected = [
        (
            m.name,
            len(points),
            plain.mean_silhouette(points, list(m.centers.values())),
            True,
        )
        for m in bundle.models
    ]
    assert_same_rows(
        training.silhouette_estimate(spark, filled_tables), expected, tolerance=1e-4
    )
