"""Feature preprocessing queries: type coercion, IQR fences, scaling and training slices."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.geometry import standardized
from tillwise.functions.sql import columns, with_columns
from tillwise.operators import features, slices
from tillwise.operators.features import distinct_points, fit_fences, fit_preprocessing
from tillwise.plans import shared_sql as sql
from tillwise.plans.ingestion import PUBLISH_INVOICE_LINES_SQL
from tillwise.reports import features as reports
from tillwise.sources.bundles import load_served_bundle
from tillwise.sources.landed import DATA_SET_EXPR, extract_archived_lines
from tillwise.sources.tables import BATCH_FILES, INVOICE_LINES, LANDED_LINES


def _load_line_features(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return features.select_features(LANDED_LINES.load(spark, data_dir), keep)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported lines that would remain after cleaning, outlier removal and slicing."""
    return reports.count_rows_by_stage(INVOICE_LINES.load(spark, data_dir))


STAGE_COUNTS_SQL = f"""
WITH features AS (SELECT quantity::DOUBLE AS q, unit_price AS p FROM ({PUBLISH_INVOICE_LINES_SQL})),
{sql.FENCED.format("")},
counts AS (
    SELECT (SELECT count(*) FROM invoice_lines) AS raw, count(*) AS published,
        count(*) FILTER (is_inlier) AS n
    FROM fenced),
stages AS (
    SELECT raw, unnest(['raw', 'published', 'inliers', 'model_1', 'model_2', 'model_3']) AS stage,
        unnest([raw, published, n, n // 3, n // 3 * 2, n]) AS size
    FROM counts)
SELECT stage, if(stage LIKE 'model%' AND size < 3, 0, size) AS row_count,
    row_count / nullif(raw, 0) AS raw_share
FROM stages"""


def coerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric quantity and price from each landed file line, under either naming scheme."""
    files = BATCH_FILES.load(spark, data_dir, spread=True)
    return features.parse_json_features(extract_archived_lines(files), DATA_SET_EXPR)


_NUMBER = rf"'\s*({sql.DECIMAL_PATTERN}|[+-]?Infinity)\s*'"

COERCE_FEATURES_SQL = f"""WITH {sql.FILE_LINES},
chosen AS (
    SELECT file_path, line_no,
        doc ->> if(bool_or(json_exists(doc, '$.Quantity')) OVER w, 'Quantity', 'quantity') AS q,
        doc ->> if(bool_or(json_exists(doc, '$.UnitPrice')) OVER w, 'UnitPrice', 'price') AS p
    FROM file_lines WINDOW w AS (PARTITION BY regexp_extract(file_path, '^([^/]*)/', 1)))
SELECT file_path, line_no,
    if(regexp_full_match(q, {_NUMBER}), try_cast(q AS DOUBLE), 0) AS quantity,
    if(regexp_full_match(p, {_NUMBER}), try_cast(p AS DOUBLE), 0) AS price
FROM chosen"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for quantity and price over all landed lines."""
    points = distinct_points(_load_line_features(spark, data_dir))
    return reports.build_fence_table(points, fit_fences(points))


IQR_FENCES_SQL = f"""WITH {sql.FENCED_LINES}
SELECT feature, count(*) AS row_count, quartiles[1] AS q1, quartiles[2] AS q3,
    low AS lower_fence, high AS upper_fence, count(*) FILTER (x < low) AS below_count,
    count(*) FILTER (x > high) AS above_count
FROM by_feature GROUP BY ALL"""


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with an exact count of values outside them."""
    df = _load_line_features(spark, data_dir)
    table = reports.build_fence_table(
        with_columns(df, weight="1L"), features.estimate_fences(df)
    )
    return table.selectExpr(
        *table.columns[:-2], "below_count + above_count AS outside_count"
    )


def filter_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training inliers: landed lines with both features within the IQR fences."""
    df = _load_line_features(spark, data_dir, "line_id")
    return df.filter(fit_fences(distinct_points(df)).is_inlier)


FILTER_IQR_OUTLIERS_SQL = f"""WITH {sql.FENCED_LINES}
SELECT line_id, q AS quantity, p AS price FROM fenced WHERE is_inlier"""


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler shared by all models on the inliers; return each feature's mean and scale."""
    return reports.build_scaler_table(
        fit_preprocessing(_load_line_features(spark, data_dir))
    )


FIT_SCALER_SQL = f"""WITH {sql.FENCED_LINES}
SELECT feature, count(*) AS row_count, favg(x) AS mean_value,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value
FROM by_feature WHERE is_inlier GROUP BY ALL"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix by standardizing the features of every inlier."""
    df = _load_line_features(spark, data_dir, "line_id")
    preprocessing = fit_preprocessing(df)
    inliers = df.filter(preprocessing.fences.is_inlier)
    return inliers.select("line_id", *columns(**standardized(preprocessing.scaler)))


STANDARDIZE_FEATURES_SQL = f"""WITH {sql.FENCED_LINES}
SELECT line_id,
    coalesce((q - favg(q) OVER ()) / nullif(stddev_pop(q) OVER (), 0), 0) AS z_quantity,
    coalesce((p - favg(p) OVER ()) / nullif(stddev_pop(p) OVER (), 0), 0) AS z_price
FROM fenced WHERE is_inlier"""


def training_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the inliers, in landing order, to the three nested training slices."""
    df = _load_line_features(spark, data_dir, *slices.LANDING_ORDER)
    preprocessing = fit_preprocessing(df)
    inliers = df.filter(preprocessing.fences.is_inlier).select(*slices.LANDING_ORDER)
    assignments = slices.assign_slices(
        inliers, slices.LANDING_ORDER, preprocessing.inlier_count
    )
    return assignments.select("model_name", "line_id", "row_position")


TRAINING_PREFIXES_SQL = f"""WITH {sql.FENCED_LINES},
numbered AS (
    SELECT line_id, row_number() OVER (ORDER BY processed_time, line_id) AS row_position,
        count(*) OVER () AS n
    FROM fenced WHERE is_inlier),
sliced AS (
    SELECT *, unnest(['model_1', 'model_2', 'model_3']) AS model_name,
        unnest([n // 3, n // 3 * 2, n]) AS size
    FROM numbered)
SELECT model_name, line_id, row_position FROM sliced WHERE row_position <= size AND size >= 3"""


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in quantity and price relative to the served scaler."""
    served_scaler = load_served_bundle(spark, data_dir).scaler
    return reports.compute_monthly_feature_drift(
        LANDED_LINES.load(spark, data_dir), served_scaler
    )


MONTHLY_FEATURE_DRIFT_SQL = f"""WITH {sql.FENCED_LINES},
months AS (
    SELECT {sql.LANDED_MONTH} AS landed_month, feature,
        count(*) FILTER (is_inlier) AS inlier_count, inlier_count / count(*) AS inlier_share,
        favg(x) FILTER (is_inlier) AS month_mean,
        stddev_pop(x) FILTER (is_inlier) AS month_deviation
    FROM by_feature GROUP BY 1, 2)
SELECT months.*, (month_mean - mean_value) / scale_value AS mean_shift,
    month_deviation / scale_value AS scale_ratio
FROM months JOIN scaler_stats USING (feature) WHERE inlier_count > 0"""


def outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and revenue of outliers excluded from training, by product."""
    return reports.summarize_outliers_by_product(LANDED_LINES.load(spark, data_dir))


OUTLIERS_BY_PRODUCT_SQL = f"""WITH {sql.FENCED_LINES}
SELECT stock_code, count(*) AS line_count,
    count(*) FILTER (q NOT BETWEEN q_low AND q_high) AS quantity_outliers,
    count(*) FILTER (p NOT BETWEEN p_low AND p_high) AS price_outliers,
    count(*) FILTER (NOT is_inlier) AS outlier_count, outlier_count / line_count AS outlier_share,
    {sql.REVENUE} AS outlier_revenue
FROM (SELECT *, if(NOT is_inlier AND isfinite(q * p), q * p, 0) AS v FROM fenced)
GROUP BY stock_code HAVING outlier_count > 0"""


def country_fences_and_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR fences and scaler parameters for each country."""
    return reports.country_fences_and_scalers(LANDED_LINES.load(spark, data_dir))


COUNTRY_FENCES_AND_SCALERS_SQL = f"""
WITH {sql.LINE_FEATURES}, {sql.FENCED.format("PARTITION BY country")}
SELECT country, feature, count(*) AS row_count, low AS lower_fence, high AS upper_fence,
    count(kept) AS inlier_count, favg(kept) AS mean_value,
    if(min(kept) = max(kept), 1, stddev_pop(kept)) AS scale_value
FROM (SELECT *, if(is_inlier, x, NULL) AS kept FROM by_feature) GROUP BY ALL"""
