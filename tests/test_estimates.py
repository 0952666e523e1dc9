"""Tests that sketch-based approximate queries stay within their error bounds."""

import numpy as np

from tests.support import brute_force
from tests.support.frames import collect_dicts, run_sql, tuples
from tillwise.plans import analytics, features
from tillwise.plans import shared_sql as sql


def assert_within_rank_error(values, estimate, probability):
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate).mean() <= probability + tolerance
    assert (values <= estimate).mean() >= probability - tolerance


def test_approx_iqr_fences_within_error_bounds(spark, filled_tables):
    price, quantity = collect_dicts(
        features.iqr_fences_approx(spark, filled_tables), "feature"
    )
    points = brute_force.extract_features(brute_force.read_landed_lines(filled_tables))
    for row, values in zip((quantity, price), points.T):
        assert_within_rank_error(values, row["q1"], 0.25)
        assert_within_rank_error(values, row["q3"], 0.75)
        margin = 1.5 * (row["q3"] - row["q1"])
        assert (row["lower_fence"], row["upper_fence"]) == (
            row["q1"] - margin,
            row["q3"] + margin,
        )
        is_outlier = (values < row["lower_fence"]) | (values > row["upper_fence"])
        assert (row["row_count"], row["outside_count"]) == (
            len(values),
            is_outlier.sum(),
        )


def test_approx_clv_quantiles_within_error_bounds(spark, filled_tables):
    estimates = tuples(analytics.clv_quantiles_approx(spark, filled_tables))
    query = f"""WITH {sql.SCORED_LINES}
        SELECT customer_cluster, churn_risk, count(*), list(estimated_clv)
        FROM scored GROUP BY ALL"""
    for approx, exact in zip(
        estimates, tuples(run_sql(query, filled_tables)), strict=True
    ):
        assert approx[:3] == exact[:3]
        assert min(exact[3]) <= approx[3] <= approx[4] <= approx[5] <= max(exact[3])
        for estimate, probability in zip(approx[3:], (0.5, 0.9, 0.99)):
            assert_within_rank_error(np.array(exact[3]), estimate, probability)


def test_approx_persona_reach_within_error_bounds(spark, filled_tables):
    estimates = tuples(analytics.persona_reach_approx(spark, filled_tables))
    query = f"""WITH {sql.LABELLED_LINES}
        SELECT coalesce(landed, 'all'), coalesce(marketing_persona, 'all'), count(*),
            count(DISTINCT nullif(customer_id, '')), count(DISTINCT nullif(invoice_no, ''))
        FROM (SELECT *, strftime({sql.LANDED_MONTH}, '%Y-%m') AS landed FROM labelled)
        GROUP BY CUBE (landed, marketing_persona)"""
    for approx, exact in zip(
        estimates, tuples(run_sql(query, filled_tables)), strict=True
    ):
        assert approx[:3] == exact[:3]
        for estimate, count in zip(approx[3:], exact[3:]):
            assert abs(estimate - count) <= max(2, 0.05 * count)
