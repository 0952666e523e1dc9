"""Queries that score requests and landed lines with the served bundle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.jobs import score
from tillwise.operators import requests, scoring
from tillwise.operators.scoring import flatten, scorable_purchases, with_cluster
from tillwise.plans import MID_YEAR
from tillwise.plans import shared_sql as sql
from tillwise.reports import storage, traffic
from tillwise.session import create_local_dataframe, make_scratch_path
from tillwise.sources.bundles import load_bundle, save_bundle, load_served_bundle
from tillwise.sources.manifests import ManifestStore
from tillwise.sources.tables import LANDED_LINES, SCORE_REQUESTS

_EARLIER_RUNS = (MID_YEAR.replace(month=5), MID_YEAR.replace(month=9))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return SCORE_REQUESTS.load(spark, data_dir, spread=True)


def _service_responses(
    spark: SparkSession, data_dir: str, service: scoring.Service
) -> DataFrame:
    requests_df = _load_requests(spark, data_dir)
    bundle = load_served_bundle(spark, data_dir)
    table = score.score_requests(
        requests_df, service, bundle, make_scratch_path(spark, service.name)
    )
    return flatten(table.read("responses").select("request_id", service.name))


def _clustered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = LANDED_LINES.load(spark, data_dir)
    bundle = load_served_bundle(spark, data_dir)
    return with_cluster(scorable_purchases(lines), bundle)


def validate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's quantity and price, or its reject reason if it was quarantined."""
    output_path = make_scratch_path(spark, "screened-requests")
    table = score.quarantine_invalid_requests(
        _load_requests(spark, data_dir), output_path
    )
    return table.read().select("request_id", "quantity", "price", "reject_reason")


VALIDATE_PURCHASES_SQL = f"""WITH {sql.REQUESTS}
SELECT request_id, q AS quantity, p AS price, reject_reason FROM requests"""


def request_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts and rejection rates for each scoring endpoint."""
    return traffic.summarize_request_outcomes_by_day(_load_requests(spark, data_dir))


REQUEST_OUTCOMES_BY_DAY_SQL = f"""WITH {sql.REQUESTS}
SELECT make_timestamp(epoch_us(received_at))::DATE AS request_day, endpoint,
    count(*) AS request_count, count(*) - count(reject_reason) AS accepted_count,
    count(*) FILTER (reject_reason = 'bad_body') AS bad_body_count,
    count(*) FILTER (reject_reason = 'bad_quantity') AS bad_quantity_count,
    count(*) FILTER (reject_reason = 'bad_price') AS bad_price_count,
    count(reject_reason) / count(*) AS reject_share
FROM requests GROUP BY ALL"""


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster, spend tier, purchase pattern and offer for recommendation requests."""
    leading_columns = "request_id, quantity, price, total_value"
    responses = _service_responses(spark, data_dir, scoring.RECOMMENDATION)
    return responses.selectExpr(
        *leading_columns.split(", "), f"* EXCEPT ({leading_columns})"
    )


RECOMMEND_PRODUCTS_SQL = f"""WITH {sql.SCORED_REQUESTS}, {sql.OFFERS}
SELECT request_id, q AS quantity, p AS price, total_value, customer_cluster, customer_type,
    purchase_pattern, recommended_products, marketing_strategy, recommended_price_range,
    model_used, confidence, cluster_center
FROM scored JOIN offers USING (customer_type) WHERE endpoint = '/recommend/products'"""


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bands, lifecycle stage, persona and campaign style for segment requests."""
    return _service_responses(spark, data_dir, scoring.SEGMENT)


SEGMENT_CUSTOMERS_SQL = f"""WITH {sql.SCORED_REQUESTS}
SELECT request_id, customer_cluster, price_category, quantity_category,
    ['High', 'Medium', 'Low'][price_band] AS price_sensitivity,
    ['Selective Buyer', 'Regular Buyer', 'Bulk Buyer'][volume_band] AS purchase_frequency,
    lifecycle_stage, marketing_persona, total_value,
    ['Low', 'Medium', 'High'][1 + (v > 50)::INT + (v > 1000)::INT] AS retention_priority,
    upsell_potential, cross_sell_opportunity, preferred_channels, message_tone, promotion_type,
    model_used, confidence
FROM scored WHERE endpoint = '/analyze/customer-segment'"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projections, value tier and retention actions for lifetime value requests."""
    return _service_responses(spark, data_dir, scoring.LIFETIME_VALUE)


CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {sql.SCORED_REQUESTS}
SELECT request_id, customer_cluster, total_value AS current_purchase_value, estimated_clv,
    printf('%.2f', v * purchase_frequency_per_year)::DOUBLE AS annual_value_estimate,
    three_year_value, value_tier, retention_probability, churn_risk, purchase_frequency_per_year,
    aov_growth_rate,
    CASE value_tier WHEN 'Platinum' THEN 'White Glove' WHEN 'Gold' THEN 'Premium'
        WHEN 'Silver' THEN 'Enhanced' ELSE 'Standard' END AS service_level,
    retention_actions,
    ['Low', 'Medium', 'High'][1 + (clv > 500)::INT + (clv > 1000)::INT] AS investment_priority,
    marketing_budget_allocation, model_used, confidence
FROM scored WHERE endpoint = '/predict/customer-lifetime-value'"""


def predict_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid request's cluster with the model it specifies, or the best model."""
    prediction_requests = _load_requests(spark, data_dir).filter(
        requests.IS_PREDICTION_REQUEST
    )
    valid_requests = requests.validate_requests(prediction_requests).filter(
        "reject_reason IS NULL"
    )
    return requests.with_prediction(
        valid_requests, load_served_bundle(spark, data_dir)
    ).selectExpr(
        "request_id",
        "prediction.model AS model_used",
        "prediction.cluster AS customer_cluster",
        "prediction.input.*",
        "prediction.silhouette_score",
    )


PREDICT_BY_MODEL_SQL = f"""WITH {sql.REQUESTS}, {sql.MODELS},
asked AS (
    SELECT *, CASE WHEN endpoint = '/predict/best' THEN (SELECT model_name FROM best)
        WHEN endpoint SIMILAR TO '/predict/model[123]' THEN 'model_' || endpoint[-1]
        END AS model_used
    FROM requests WHERE reject_reason IS NULL)
SELECT request_id, model_used, ({sql.NEAREST_CENTER}).cluster_no AS customer_cluster, q AS quantity,
    p AS price, silhouette_score
FROM asked LEFT JOIN models m ON model_used = model_name WHERE model_used IS NOT NULL"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed purchase's cluster and centre under the best served model."""
    return _clustered_lines(spark, data_dir).select(
        "line_id",
        "model_used",
        "confidence",
        "customer_cluster",
        "cluster_center",
        "distance",
    )


ASSIGN_CLUSTERS_SQL = f"""WITH {sql.SCORED_LINES}
SELECT line_id, model_used, confidence, customer_cluster, cluster_center, distance FROM scored"""


def tier_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed purchase's spend tier and the offer for that tier."""
    return scoring.with_offer(
        scorable_purchases(LANDED_LINES.load(spark, data_dir))
    ).select(
        "line_id",
        "customer_type",
        "recommended_products",
        "marketing_strategy",
        "recommended_price_range",
    )


TIER_OFFERS_SQL = f"""WITH {sql.LABELLED_LINES}, {sql.OFFERS}
SELECT line_id, offers.* FROM labelled JOIN offers USING (customer_type)"""


def marketing_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed purchase's marketing persona, channels and campaign style."""
    return scoring.with_persona(
        scorable_purchases(LANDED_LINES.load(spark, data_dir))
    ).select(
        "line_id",
        "marketing_persona",
        "preferred_channels",
        "message_tone",
        "promotion_type",
    )


MARKETING_PERSONAS_SQL = f"""WITH {sql.LABELLED_LINES}
SELECT line_id, marketing_persona, preferred_channels, message_tone, promotion_type FROM labelled"""


def clv_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer lifetime value (CLV) parameters for each landed purchase."""
    return scoring.with_retention(_clustered_lines(spark, data_dir)).select(
        "line_id",
        "customer_cluster",
        "clv_multiplier",
        "retention_probability",
        "purchase_frequency_per_year",
        "aov_growth_rate",
        "churn_risk",
    )


CLV_PARAMETERS_SQL = f"""WITH {sql.SCORED_LINES}
SELECT line_id, customer_cluster, clv_multiplier, retention_probability,
    purchase_frequency_per_year, aov_growth_rate, churn_risk
FROM scored"""


def score_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with all three services, write it and read back the main columns."""
    lines = LANDED_LINES.load(spark, data_dir, spread=True)
    bundle = load_served_bundle(spark, data_dir)
    scored = score.score_lines(
        lines, bundle, make_scratch_path(spark, "scored-lines")
    ).read("scored")
    return scored.select(
        "line_id",
        "customer_id",
        "recommendation.customer_cluster",
        "recommendation.current_purchase.total_value",
        "recommendation.customer_type",
        "recommendation.purchase_pattern",
        "segment.segment_analysis.lifecycle_stage",
        "segment.segment_analysis.marketing_persona",
        "segment.business_metrics.cross_sell_opportunity",
        "lifetime_value.lifetime_value_prediction.estimated_clv",
        "lifetime_value.lifetime_value_prediction.value_tier",
        "lifetime_value.retention_metrics.churn_risk",
    )


SCORE_LANDED_LINES_SQL = f"""WITH {sql.SCORED_LINES}
SELECT line_id, customer_id, customer_cluster, total_value, customer_type, purchase_pattern,
    lifecycle_stage, marketing_persona, cross_sell_opportunity, estimated_clv, value_tier,
    churn_risk
FROM scored"""


def rescore_after_model_switch(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = MID_YEAR,
    first_model: str = "model_1",
) -> DataFrame:
    """Score lines before ``cutoff`` with ``first_model``, then upsert best-model scores for all."""
    lines = LANDED_LINES.load(spark, data_dir)
    bundle = load_served_bundle(spark, data_dir)
    output_path = make_scratch_path(spark, "merged-scores")
    score.upsert_scores(
        lines.filter(col("processed_time") < cutoff), bundle, output_path, first_model
    )
    return (
        score.upsert_scores(lines, bundle, output_path)
        .read()
        .selectExpr(
            "line_id",
            """CASE WHEN table_version = 1 THEN 'unchanged'
                WHEN previous_cluster IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action""",
            "IF(table_version = 1, customer_cluster, previous_cluster) AS previous_cluster",
            "IF(table_version = 1, estimated_clv, previous_clv) AS previous_clv",
            "customer_cluster",
            "estimated_clv",
            "value_tier",
        )
    )


RESCORE_AFTER_MODEL_SWITCH_SQL = f"""
WITH first_run AS (
    WITH model_scores AS (SELECT 'model_1' AS model_name, 1e0 AS silhouette_score),
    {sql.SCORED_LINES}
    SELECT line_id, customer_cluster AS previous_cluster, estimated_clv AS previous_clv
    FROM scored WHERE processed_time < TIMESTAMPTZ '{MID_YEAR}'),
{sql.SCORED_LINES}
SELECT line_id, CASE WHEN previous_cluster IS NULL THEN 'inserted'
        WHEN previous_cluster = customer_cluster THEN 'unchanged'
        ELSE 'updated' END AS merge_action,
    previous_cluster, previous_clv, customer_cluster, estimated_clv, value_tier
FROM scored LEFT JOIN first_run USING (line_id)"""


def expire_superseded_outputs(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = _EARLIER_RUNS
) -> DataFrame:
    """Write the bundle and scores for each cutoff and the full history, then expire old versions.

    Returns one row per output with its current and stored record counts, and the number of files
    removed by a second expiry run (an idempotency check).
    """
    lines = LANDED_LINES.load(spark, data_dir)
    served_bundle = load_served_bundle(spark, data_dir)
    root = make_scratch_path(spark, "reruns")
    bundle_path = f"{root}/bundle"
    scores_path = f"{root}/scores"
    for snapshot in [
        *(lines.filter(col("processed_time") < cutoff) for cutoff in cutoffs),
        lines,
    ]:
        save_bundle(spark, served_bundle, bundle_path)
        score.score_lines(snapshot, load_bundle(spark, bundle_path), scores_path)
    bundle_store = ManifestStore(spark, bundle_path)
    score_store = ManifestStore(spark, scores_path)
    _, removed_on_rerun = (
        bundle_store.expire() + score_store.expire() for _ in range(2)
    )
    load_bundle(spark, bundle_path)
    record_counts = storage.count_line_records(
        spark, score_store, ["scored", "quarantine"]
    )
    record_counts += storage.count_bundle_records(spark, bundle_store)
    schema = f"{storage.RECORD_COUNTS_SCHEMA}, second_removed bigint"
    return create_local_dataframe(
        spark,
        [(*row, removed_on_rerun[row.output_name]) for row in record_counts],
        schema,
    )


EXPIRE_SUPERSEDED_OUTPUTS_SQL = """
SELECT output_name, records AS current_records, records AS stored_records,
    if(output_name IN ('scored', 'quarantine'), records, NULL) AS distinct_lines,
    0::BIGINT AS second_removed
FROM (
    SELECT count(*) FILTER (isfinite(quantity * unit_price)) AS scored,
        count(*) - scored AS quarantine, (SELECT count(*) FROM model_centers) AS centers,
        (SELECT count(*) FROM model_scores) AS metrics
    FROM landed_lines)
UNPIVOT (records FOR output_name IN (scored, quarantine, centers, metrics))"""
