"""Tests for k-means and silhouette scores against brute-force references on synthetic points."""

import numpy as np
import pytest

from tests.support import brute_force
from tillwise.operators.kmeans import (
    Clustering,
    KMeansSettings,
    select_best_starts,
    collect_fits,
    fit_starts,
    fit_subsets,
)
from tillwise.operators.refinement import refine_clusterings
from tillwise.operators.silhouette import ESTIMATE_ORDER, compute_silhouettes
from tillwise.session import create_local_dataframe
from tillwise.tasks.distances import Patch

THREE_CLUSTER_POINTS = brute_force.standardize(
    np.array(
        [
            (10, 10),
            (10, 11),
            (11, 10),
            (1, 1),
            (1, 2),
            (2, 1),
            (20, 1),
            (20, 2),
            (21, 1),
        ]
    )
)


def make_points_df(spark, **subsets):
    rows = [
        (name, *point, weight)
        for name, points in subsets.items()
        for point, weight in zip(
            *np.unique(np.array(points, float), axis=0, return_counts=True)
        )
    ]
    schema = "subset string, z_quantity double, z_price double, weight bigint"
    return create_local_dataframe(spark, rows, schema)


def make_blobs(num_points, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.choice([(-1, 1.5), (-0.5, -0.5), (1.5, -0.7)], num_points)
    return centers + rng.normal(0, 0.5, (num_points, 2))


def test_fits_three_well_separated_clusters(spark):
    points_df = make_points_df(spark, all=THREE_CLUSTER_POINTS)
    fit = fit_subsets(points_df)["all"]
    assert fit.members == (3, 3, 3)
    np.testing.assert_allclose(
        fit.centers, THREE_CLUSTER_POINTS.reshape(3, 3, 2).mean(axis=1)
    )
    assert fit.inertia == pytest.approx(0.142844, abs=1e-6)
    assert compute_silhouettes(points_df, [fit])[0].overall == pytest.approx(
        0.912296, abs=1e-6
    )


@pytest.mark.parametrize("many_subsets", [False, True])
def test_fits_multiple_subsets_with_different_distributions(
    spark, at_both_sizes, many_subsets
):
    subsets = {
        "spread": make_blobs(900),
        "one_heavy_point": np.vstack([make_blobs(60, seed=1), np.zeros((500, 2))]),
        "one_point": np.ones((4, 2)),
        "two_points": np.array([(0.1, 0.7)] * 3 + [(-1, 0.3)]),
        "closer_than_the_grid": np.array([(0, 0), (1e-4, 0), (0, 3e-4)]),
        "beyond_the_grid": np.array([(0, 0)] * 50 + [(100, 0), (900, 0)]),
    }
    starts_df = fit_starts(
        make_points_df(spark, **subsets), KMeansSettings(), many_subsets=many_subsets
    )
    fits = collect_fits(select_best_starts(starts_df), "subset")
    for name, points in subsets.items():
        brute_force.assert_good_fit(points, fits[name].centers)
        labels, sq_distances = brute_force.assign_clusters(points, fits[name].centers)
        assert fits[name].members == tuple(np.bincount(labels))
        assert fits[name].inertia == pytest.approx(sq_distances.sum())


def test_fit_does_not_depend_on_partitioning(spark):
    points_df = make_points_df(spark, all=make_blobs(500))
    settings = KMeansSettings(clusters=5)
    first, second = (
        fit_subsets(points_df.repartition(num_partitions), settings)["all"]
        for num_partitions in (1, 7)
    )
    assert first.members == second.members
    np.testing.assert_allclose(first.centers, second.centers, atol=1e-12)


@pytest.mark.parametrize("many_subsets", [False, True])
def test_every_start_converges_when_grid_cells_span_cluster_boundaries(
    spark, many_subsets
):
    points = make_blobs(3000) / 20
    starts_df = fit_starts(
        make_points_df(spark, all=points), KMeansSettings(), many_subsets=many_subsets
    )
    for centers in (
        fit.centers for fit in collect_fits(starts_df, "start_no").values()
    ):
        np.testing.assert_allclose(
            centers, brute_force.run_lloyd(points, centers)[0], atol=1e-12
        )


def test_fits_few_subsets_without_materializing(spark, monkeypatch):
    monkeypatch.delattr("tillwise.operators.kmeans.materialize")
    assert (
        fit_subsets(make_points_df(spark, all=make_blobs(300) / 20))["all"].size == 300
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        KMeansSettings(starts=0)


@pytest.mark.parametrize("max_iterations", [2, 300])
def test_refinement_matches_lloyds_algorithm(spark, max_iterations):
    points = np.round(make_blobs(200), 1)
    starts = [
        ((0.0, 1.0), (0.0, 0.0), (1.0, 0.0)),
        ((0.0, 0.0), (0.0, 0.0), (50.0, 50.0)),
    ]
    clusterings = [Clustering("all", start) for start in starts]
    refined = refine_clusterings(
        make_points_df(spark, all=points), clusterings, max_iterations
    )
    for start, (fit, iterations) in zip(starts, refined):
        centers, labels, expected_iterations = brute_force.run_lloyd(
            points, start, max_iterations
        )
        assert iterations == expected_iterations
        assert fit.members == tuple(np.bincount(labels, minlength=3))
        np.testing.assert_allclose(fit.centers, centers)
        assert fit.inertia == pytest.approx(((points - centers[labels]) ** 2).sum())


SHAPES = {
    "blobs": lambda points: points,
    "lattice with repeats": lambda points: np.round(points * (3, 400)) / (3, 400),
    "one line": lambda points: points * (1, 0),
    "dense core and far strays": lambda points: points**7 / 50,
}


@pytest.mark.parametrize("shape", SHAPES)
def test_silhouettes_match_pairwise_reference(spark, shape):
    points = SHAPES[shape](make_blobs(7000))
    centers = ((-1.0, 1.0), (0.0, 0.0), (1.0, -0.1), (1e6, 1e6))
    labels, _ = brute_force.assign_clusters(points, centers)
    scores = brute_force.silhouette_samples(points, labels)
    points_df = make_points_df(spark, all=points, other=points[:3000] + 1)
    for exact, tolerance in [(True, 1e-11), (False, 1e-4)]:
        (actual,) = compute_silhouettes(points_df, [Clustering("all", centers)], exact)
        assert actual.members == tuple(np.bincount(labels, minlength=4))
        assert actual.overall == pytest.approx(scores.mean(), abs=tolerance)
        for label in set(labels):
            expected = scores[labels == label].mean()
            assert actual.of_cluster(label) == pytest.approx(expected, abs=tolerance)


def test_overlapping_subsets_are_scored_independently_and_deterministically(spark):
    points = np.round(make_blobs(4000), 2)
    centers = ((-1.0, 1.0), (1.0, 0.0))
    points_df = make_points_df(spark, early=points[:1500], all=points)
    clusterings = [Clustering("early", centers), Clustering("all", centers)]
    actual = compute_silhouettes(points_df, clusterings)
    expected = [
        brute_force.mean_silhouette(subset, centers)
        for subset in (points[:1500], points)
    ]
    assert [silhouette.overall for silhouette in actual] == pytest.approx(
        expected, abs=1e-4
    )
    assert compute_silhouettes(points_df.repartition(5), clusterings) == actual


def test_silhouette_is_numerically_stable_for_nearly_identical_points(spark):
    points = make_blobs(3000)
    centers = np.array([(-1.0, 1.0), (1.0, 0.0)])
    scaled_clustering = Clustering("all", tuple(map(tuple, 100 + centers * 1e-7)))
    (actual,) = compute_silhouettes(
        make_points_df(spark, all=100 + points * 1e-7), [scaled_clustering]
    )
    assert actual.overall == pytest.approx(
        brute_force.mean_silhouette(points, centers), abs=1e-4
    )


def test_silhouette_of_degenerate_clusterings(spark):
    subsets = {
        "one_cluster": [(0, 0), (1, 0)],
        "all_alone": [(0, 0), (9, 0)],
        "pair_and_single": [(0, 0), (0, 0), (9, 0)],
    }
    clusterings = [
        Clustering(name, ((0.0, 0.0), (9.0, 0.0))) for name in (*subsets, "absent")
    ]
    actual = compute_silhouettes(
        make_points_df(spark, **subsets), clusterings, exact=True
    )
    assert [silhouette.overall for silhouette in actual] == [
        None,
        None,
        pytest.approx(2 / 3),
        None,
    ]
    assert [actual[2].of_cluster(index) for index in (0, 1)] == [1, 0]


def test_cost_per_point_grows_sublinearly():
    def count_visited_points(num_points):
        patch = Patch(
            np.column_stack([make_blobs(num_points), np.ones(num_points)]),
            ESTIMATE_ORDER,
        )
        return len(patch.seen_from((-0.5, -0.5, -0.5, -0.5)))

    assert count_visited_points(400_000) < 4 * count_visited_points(4_000)
