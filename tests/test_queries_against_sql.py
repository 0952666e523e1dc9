"""Tests that each named query returns the same rows as its equivalent SQL, if it has one."""

import math

import pytest

from tests.support import shop
from tests.support.frames import assert_same_rows, get_physical_plan, run_sql
from tillwise.bundle import Bundle, Metrics, Model
from tillwise.plans.catalog import equivalent_sql, named_queries

QUERIES = named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


def assert_query_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(equivalent_sql(QUERIES[name]), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Cartesian", "NestedLoop", "EvalPython")
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, filled_tables, name):
    assert_query_matches_sql(spark, name, filled_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    if name in WITH_SQL:
        assert_query_matches_sql(spark, name, empty_tables)
    else:
        bundle_row_counts = {"refine_served_centers": 9, "silhouette_estimate": 3}
        assert len(
            QUERIES[name](spark, empty_tables).collect()
        ) == bundle_row_counts.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "coerce_features",
        "country_fences_and_scalers",
        "drop_replayed_lines",
        "landing_lag_by_day",
        "monthly_cluster_mix",
        "retention_worklist",
        "training_prefixes",
    ],
)
def test_query_matches_sql_above_size_thresholds(spark, odd_tables, as_if_large, name):
    assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize(
    "name",
    [
        "cluster_profiles",
        "customer_value_rollup",
        "monthly_cluster_mix",
        "reselect_best_model",
    ],
)
def test_query_matches_sql_with_edge_case_bundle(spark, tmp_path, name):
    centers = {-1: (1.0, -1.0), 0: (-0.5, 2.0), 7: (-0.5, 0.0), 9: (-50.0, 5e9)}
    models = (
        Model("NaN score", {4: (0.0, 0.0)}, Metrics(1, math.nan, "")),
        Model("no centres", {}, Metrics(1, 0.9, "")),
        Model("no metrics", {0: (0.0, 0.0), 1: (0.0, 0.0)}),
        Model("the shop's best", centers, Metrics(1, 0.1, "")),
    )
    bundle = Bundle(shop.BUNDLE.scaler, models)
    assert_query_matches_sql(
        spark, name, shop.write_tables(tmp_path, bundle, **shop.make_edge_case_rows())
    )
