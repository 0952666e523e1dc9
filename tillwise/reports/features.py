"""Diagnostic reports for outlier filtering and feature scaling."""

from pyspark.sql import DataFrame

from tillwise.bundle import FEATURES, Scaler
from tillwise.functions import money
from tillwise.functions.moments import weighted_deviation, weighted_mean
from tillwise.functions.sql import columns, literal, struct, with_columns
from tillwise.functions.times import utc_month
from tillwise.operators import records
from tillwise.operators.features import (
    Fences,
    PreprocessingParams,
    distinct_points,
    fit_fences,
    fit_group_preprocessing,
    select_features,
)
from tillwise.operators.scoring import IS_SCORABLE, LINE_VALUE
from tillwise.operators.slices import MODEL_NAMES, slice_sizes
from tillwise.session import create_local_dataframe


def build_fence_table(points: DataFrame, fences: Fences) -> DataFrame:
    """Return each feature's quartiles, IQR fences and weighted counts of low and high outliers."""
    feature_structs = (
        struct(
            feature=literal(feature),
            row_count="sum(weight)",
            q1=literal(fence.q1),
            q3=literal(fence.q3),
            lower_fence=literal(fence.lower),
            upper_fence=literal(fence.upper),
            below_count=f"sum(IF({fence.below(feature)}, weight, 0))",
            above_count=f"sum(IF({fence.above(feature)}, weight, 0))",
        )
        for feature, fence in fences.of.items()
    )
    summary = points.agg(*columns(features=f"array({', '.join(feature_structs)})"))
    return summary.selectExpr("inline(features)").filter("row_count > 0")


def build_scaler_table(preprocessing: PreprocessingParams) -> DataFrame:
    """Return each feature's inlier mean and scale, or no rows if there are no inliers."""
    scaler = preprocessing.scaler
    count = preprocessing.inlier_count
    rows = zip(FEATURES, (count, count), scaler.mean, scaler.scale) if count else []
    schema = "feature string, row_count bigint, mean_value double, scale_value double"
    return create_local_dataframe(preprocessing.inliers.sparkSession, rows, schema)


def count_rows_by_stage(raw: DataFrame) -> DataFrame:
    """Dry-run a raw export and count the rows left after cleaning, outlier removal and slicing."""
    is_published = f"{records.is_complete(raw)} AND {records.is_serializable(raw)}"
    # Group unpublished rows into one all-null point so they are counted in the same pass.
    points = distinct_points(
        raw.select(
            *columns(
                quantity=f"IF({is_published}, double(try_cast(quantity AS int)), NULL)",
                price=f"IF({is_published}, unit_price, NULL)",
            )
        )
    )
    fences = fit_fences(points.filter("price IS NOT NULL"))
    totals = points.selectExpr(
        "sum(weight)", f"sum(IF({fences.is_inlier}, weight, 0))"
    ).collect()[0]
    raw_count, inlier_count = (count or 0 for count in totals)
    counts = {"raw": raw_count, "published": fences.row_count, "inliers": inlier_count}
    counts |= dict.fromkeys(MODEL_NAMES, 0) | slice_sizes(inlier_count)
    rows = [
        (stage, n, n / raw_count if raw_count else None) for stage, n in counts.items()
    ]
    return create_local_dataframe(
        raw.sparkSession, rows, "stage string, row_count bigint, raw_share double"
    )


def compute_monthly_feature_drift(lines: DataFrame, served_scaler: Scaler) -> DataFrame:
    """Compare each month's inlier mean and standard deviation with ``served_scaler``."""
    features = select_features(lines, keep=["processed_time"])
    monthly_features = with_columns(features, landed_month=utc_month("processed_time"))
    points = distinct_points(monthly_features, ["landed_month"])
    fences = fit_fences(points)
    moments = (
        struct(
            feature=literal(name),
            month_mean=weighted_mean(name, literal(fences.of[name].q1)),
            month_deviation=weighted_deviation(name, literal(fences.of[name].q1)),
            served_mean=literal(mean),
            served_scale=literal(scale),
        )
        for name, mean, scale in zip(FEATURES, served_scaler.mean, served_scaler.scale)
    )
    return (
        with_columns(
            points,
            **{name: f"IF({fences.is_inlier}, {name}, NULL)" for name in FEATURES},
        )
        .groupBy("landed_month")
        .agg(
            *columns(
                row_count="sum(weight)",
                inlier_count="sum(IF(price IS NULL, 0, weight))",
                moments=f"array({', '.join(moments)})",
            )
        )
        .filter("inlier_count > 0")
        .selectExpr("*", "inline(moments)")
        .selectExpr(
            "landed_month",
            "feature",
            "inlier_count",
            "inlier_count / row_count AS inlier_share",
            "month_mean",
            "month_deviation",
            "(month_mean - served_mean) / served_scale AS mean_shift",
            "month_deviation / served_scale AS scale_ratio",
        )
    )


def summarize_outliers_by_product(lines: DataFrame) -> DataFrame:
    """Return outlier counts and revenue for products with lines excluded from training."""
    lines_with_value = with_columns(
        lines, line_value=f"IF({IS_SCORABLE}, {LINE_VALUE}, 0)"
    )
    features = select_features(lines_with_value, keep=["stock_code", "line_value"])
    fences = fit_fences(distinct_points(features))
    return (
        with_columns(features, hidden_value=f"IF({fences.is_inlier}, 0, line_value)")
        .groupBy("stock_code")
        .agg(
            *columns(
                line_count="count(*)",
                quantity_outliers=f"count_if({fences.outside('quantity')})",
                price_outliers=f"count_if({fences.outside('price')})",
                outlier_count=f"count_if(NOT {fences.is_inlier})",
                outlier_share=f"count_if(NOT {fences.is_inlier}) / count(*)",
                outlier_revenue=money.total("hidden_value"),
            )
        )
        .filter("outlier_count > 0")
    )


def country_fences_and_scalers(lines: DataFrame) -> DataFrame:
    """Fit IQR fences and scaler parameters separately for each country and feature."""
    points = distinct_points(select_features(lines, keep=["country"]), ["country"])
    map_entries = ", ".join(f"'{name}', {name}_stats" for name in FEATURES)
    return (
        fit_group_preprocessing(points, "country")
        .selectExpr("*", f"explode(map({map_entries})) AS (feature, stats)")
        .select(
            "country",
            "feature",
            "row_count",
            "stats.lower_fence",
            "stats.upper_fence",
            "inlier_count",
            "stats.mean_value",
            "stats.scale_value",
        )
    )
