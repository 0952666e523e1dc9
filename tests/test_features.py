"""Tests for feature selection, IQR fences, scaling and training slices."""

import math

import pytest

from tests.support.frames import assert_same_rows, collect_dicts, tuples
from tillwise.bundle import Scaler, UnusableBundleError
from tillwise.operators.features import fit_preprocessing, select_features
from tillwise.operators.slices import slice_points, slice_sizes
from tillwise.session import create_local_dataframe


def make_quantities_df(spark, quantities):
    rows = [(index, float(quantity), 0.1) for index, quantity in enumerate(quantities)]
    return create_local_dataframe(
        spark, rows, "id bigint, quantity double, price double"
    )


def test_non_numeric_values_are_coerced_to_zero(spark):
    quantities = ["3", " 3 ", "x", "NaN", "1d", None]
    prices = [1.5, math.nan, None, -0.0, math.inf, 2.0]
    df = create_local_dataframe(
        spark, zip(quantities, prices), "quantity string, price double"
    )
    assert_same_rows(
        select_features(df), zip([3, 3, 0, 0, 0, 0], [1.5, 0, 0, 0, math.inf, 2])
    )


def test_message_columns_take_precedence_and_are_case_sensitive(spark):
    df = spark.sql(
        "SELECT 1 AS quantity, 2 AS Quantity, 3 AS price, 4 AS UnitPrice, 5 AS id"
    )
    assert collect_dicts(select_features(df, ["id"])) == [
        {"id": 5, "quantity": 2.0, "price": 4.0}
    ]
    with pytest.raises(ValueError, match="No price column"):
        select_features(spark.sql("SELECT 1 AS quantity, 2 AS PRICE"))


@pytest.mark.parametrize(
    ("quantities", "lower", "upper", "kept"),
    [
        ([1, 2, 3, 10], -2.75, 9.25, 3),
        ([1, 2, 3, 4, 7], -1, 7, 5),
        ([5, 5, 5, 5, 6], 5, 5, 4),
    ],
    ids=["interpolated", "on the fence", "no spread"],
)
def test_iqr_fences_and_inlier_count(spark, quantities, lower, upper, kept):
    preprocessing = fit_preprocessing(make_quantities_df(spark, quantities))
    fence = preprocessing.fences.of["quantity"]
    assert (fence.lower, fence.upper, preprocessing.inlier_count) == (
        lower,
        upper,
        kept,
    )


def test_constant_features_have_unit_scale_and_standardize_to_zero(spark):
    preprocessing = fit_preprocessing(make_quantities_df(spark, [5] * 7))
    assert preprocessing.scaler == Scaler((5.0, 0.1), (1.0, 1.0))
    assert tuples(preprocessing.points) == [("all", 0.0, 0.0, 7)]


def test_scaler_uses_numerically_stable_population_stddev(spark):
    scaler = fit_preprocessing(
        make_quantities_df(spark, [1e12 + delta for delta in (1, 2, 3, 4)])
    ).scaler
    assert (scaler.mean[0], scaler.scale[0]) == (1e12 + 2.5, math.sqrt(1.25))


def test_mostly_infinite_features_cannot_be_scaled(spark):
    with pytest.raises(UnusableBundleError, match="finite"):
        fit_preprocessing(make_quantities_df(spark, [1, math.inf, math.inf, math.inf]))


def test_slice_sizes_are_cumulative_thirds_and_skip_small_slices(caplog):
    assert slice_sizes(203) == {"model_1": 67, "model_2": 134, "model_3": 203}
    assert not caplog.messages
    assert slice_sizes(8) == {"model_2": 4, "model_3": 8}
    assert "Skipping model_1" in caplog.text
    assert slice_sizes(2) == {}


def test_slices_follow_sort_order_and_exclude_outliers(spark, at_both_sizes):
    df = make_quantities_df(spark, [4, 900, 4, 1, 2, 3, 2, 5]).repartition(3)
    preprocessing = fit_preprocessing(df)
    quantities_by_slice = {}
    for point in collect_dicts(slice_points(df, ["id"], preprocessing), "z_quantity"):
        quantity, _ = preprocessing.scaler.restore(
            (point["z_quantity"], point["z_price"])
        )
        quantities_by_slice.setdefault(point["subset"], []).extend(
            [round(quantity)] * point["weight"]
        )
    assert quantities_by_slice == {
        "model_1": [4, 4],
        "model_2": [1, 2, 4, 4],
        "model_3": [1, 2, 2, 3, 4, 4, 5],
        "newest_third": [2, 3, 5],
    }
