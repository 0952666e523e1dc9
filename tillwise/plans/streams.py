"""Queries that run a streaming job over a full table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sql import columns
from tillwise.operators.records import FIELD_NAMES, TOPIC_POSITION_COLUMNS
from tillwise.operators.scoring import RESPONSES
from tillwise.plans import shared_sql as sql
from tillwise.plans.scoring import PREDICT_BY_MODEL_SQL
from tillwise.session import make_scratch_path
from tillwise.sources.bundles import load_served_bundle
from tillwise.sources.tables import (
    LANDED_LINES,
    SCORE_REQUESTS,
    TOPIC_MESSAGES,
    TableSpec,
)
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming import centers, landing, scoring, totals

# Summary columns for a scored request from any endpoint.
ANSWER_SUMMARY = {
    "model_used": f"coalesce({', '.join(f'{r}.model_used' for r in RESPONSES)}, prediction.model)",
    "customer_cluster": (
        f"coalesce({', '.join(f'{r}.customer_cluster' for r in RESPONSES)}, prediction.cluster)"
    ),
    "customer_type": "recommendation.customer_type",
    "marketing_persona": "segment.segment_analysis.marketing_persona",
    "estimated_clv": "lifetime_value.lifetime_value_prediction.estimated_clv",
}


def _read_stream(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    return table.follow(spark, table.path(data_dir), spread=True)


def _output_and_checkpoint_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = make_scratch_path(spark, purpose)
    return f"{root}/output", f"{root}/progress"


def land_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as JSON Lines files and read back one row per message."""
    output_path, checkpoint_path = _output_and_checkpoint_paths(spark, "landing")
    messages = _read_stream(spark, data_dir, TOPIC_MESSAGES)
    landing.start_landing(
        messages, output_path, checkpoint_path, interval=None
    ).awaitTermination()
    return landing.read_landed(spark, output_path).drop("file_path")


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deduplicated records, each with the partition and offset of one source message."""
    output_path, checkpoint_path = _output_and_checkpoint_paths(
        spark, "distinct-landing"
    )
    messages = _read_stream(spark, data_dir, TOPIC_MESSAGES)
    landing.start_distinct_landing(
        messages, output_path, checkpoint_path, interval=None
    ).awaitTermination()
    return landing.read_landed(spark, output_path).select(
        *FIELD_NAMES, *TOPIC_POSITION_COLUMNS
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming request by endpoint and score or reject it exactly once."""
    output_path, checkpoint_path = _output_and_checkpoint_paths(spark, "answers")
    requests = _read_stream(spark, data_dir, SCORE_REQUESTS)
    bundle = load_served_bundle(spark, data_dir)
    scoring.start_answering(
        requests, bundle, output_path, checkpoint_path, interval=None
    ).awaitTermination()
    responses = scoring.read_routed(spark, output_path)
    return responses.select(
        "request_id", "endpoint", "status", *columns(**ANSWER_SUMMARY)
    )


SCORE_REQUEST_STREAM_SQL = f"""WITH {sql.SCORED_REQUESTS},
answers AS (
    SELECT request_id, model_used, customer_cluster,
        if(endpoint = '/recommend/products', customer_type, NULL) AS customer_type,
        if(endpoint = '/analyze/customer-segment', marketing_persona, NULL) AS marketing_persona,
        if(endpoint = '/predict/customer-lifetime-value', estimated_clv, NULL) AS estimated_clv
    FROM scored WHERE endpoint IN (
        '/recommend/products', '/analyze/customer-segment', '/predict/customer-lifetime-value')
    UNION ALL BY NAME
    SELECT request_id, model_used, customer_cluster FROM ({PREDICT_BY_MODEL_SQL}))
SELECT request_id, endpoint,
    if(endpoint IN ('/recommend/products', '/analyze/customer-segment')
        OR endpoint SIMILAR TO '/predict/(customer-lifetime-value|best|model[123])',
        coalesce(reject_reason, 'ok'), 'unknown_endpoint') AS status,
    answers.* EXCLUDE (request_id)
FROM requests LEFT JOIN answers USING (request_id)"""


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions directly from the topic with all three services."""
    output_path, checkpoint_path = _output_and_checkpoint_paths(
        spark, "scored-messages"
    )
    messages = _read_stream(spark, data_dir, TOPIC_MESSAGES)
    bundle = load_served_bundle(spark, data_dir)
    scoring.start_transaction_scoring(
        messages, bundle, output_path, checkpoint_path, None
    ).awaitTermination()
    scored = scoring.read_routed(spark, output_path).filter("route = 'scored'")
    return scored.select(
        *TOPIC_POSITION_COLUMNS,
        "customer_id",
        "recommendation.customer_cluster",
        "recommendation.current_purchase.total_value",
        "recommendation.customer_type",
        "segment.segment_analysis.lifecycle_stage",
        "segment.segment_analysis.marketing_persona",
        "lifetime_value.lifetime_value_prediction.estimated_clv",
        "lifetime_value.retention_metrics.churn_risk",
    )


SCORE_TRANSACTION_STREAM_SQL = f"""WITH {sql.SCORED_MESSAGES}
SELECT topic_partition, topic_offset, customer_id, customer_cluster, total_value, customer_type,
    lifecycle_stage, marketing_persona, estimated_clv, churn_risk
FROM scored"""


def stream_daily_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate running totals by sale date and spend tier, including late-arriving lines."""
    output_path, checkpoint_path = _output_and_checkpoint_paths(spark, "daily-totals")
    messages = _read_stream(spark, data_dir, TOPIC_MESSAGES)
    totals.start_daily_totals(
        messages, output_path, checkpoint_path, interval=None
    ).awaitTermination()
    return totals.read_daily_totals(spark, output_path)


STREAM_DAILY_TIER_TOTALS_SQL = f"""WITH {sql.LABELLED_MESSAGES}
SELECT ({sql.SALE_TIME})::DATE AS sale_day, customer_type, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, {sql.REVENUE} AS revenue
FROM labelled WHERE sale_day IS NOT NULL GROUP BY ALL"""


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per customer from the topic, with cumulative spend and the latest scores."""
    output_path, checkpoint_path = _output_and_checkpoint_paths(spark, "customers")
    messages = _read_stream(spark, data_dir, TOPIC_MESSAGES)
    bundle = load_served_bundle(spark, data_dir)
    totals.start_customer_table(
        messages, bundle, output_path, checkpoint_path, None
    ).awaitTermination()
    return VersionedTable(spark, output_path).read().drop("bucket")


STREAM_CUSTOMER_UPSERT_SQL = f"""WITH {sql.SCORED_MESSAGES},
spend AS (
    SELECT customer_id, count(*) AS line_count, {sql.REVENUE} AS revenue
    FROM scored WHERE customer_id != '' GROUP BY ALL)
SELECT spend.*, sent_at AS last_sent_at, customer_cluster, customer_type, churn_risk
FROM spend JOIN scored USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1"""


def stream_center_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the served centres from each month's purchases, without retraining."""
    output_path = make_scratch_path(spark, "online-centers")
    lines = LANDED_LINES.follow(spark, LANDED_LINES.path(data_dir))
    bundle = load_served_bundle(spark, data_dir)
    centers.start_center_updates(
        lines, bundle, output_path, interval=None
    ).awaitTermination()
    return centers.read_center_history(spark, output_path)
