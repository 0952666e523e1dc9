"""Queries that aggregate the scored history for sales, marketing and retention reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.bundle import Bundle
from tillwise.jobs import merchandising
from tillwise.jobs.audiences import write_audiences
from tillwise.plans import MID_YEAR
from tillwise.plans import shared_sql as sql
from tillwise.reports import clusters, customers, marketing, sales
from tillwise.session import make_scratch_path
from tillwise.sources.bundles import load_served_bundle
from tillwise.sources.tables import LANDED_LINES


def _load_lines_and_bundle(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Bundle]:
    return LANDED_LINES.load(spark, data_dir), load_served_bundle(spark, data_dir)


def revenue_by_tier_and_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and revenue by spend tier and purchase pattern."""
    return sales.summarize_revenue_by_tier_and_pattern(
        LANDED_LINES.load(spark, data_dir)
    )


REVENUE_BY_TIER_AND_PATTERN_SQL = f"""WITH {sql.LABELLED_LINES}
SELECT customer_type, purchase_pattern, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    {sql.REVENUE} AS revenue
FROM labelled GROUP BY ALL"""


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and revenue by scoring rule and outcome, to check fixed thresholds."""
    return sales.compute_rule_coverage(*_load_lines_and_bundle(spark, data_dir))


RULE_COVERAGE_SQL = f"""WITH {sql.SCORED_LINES}
SELECT rule, outcome, count(*) AS line_count, {sql.REVENUE} AS revenue
FROM scored UNPIVOT (outcome FOR rule IN ({", ".join(sales.LABEL_COLUMNS)})) GROUP BY ALL"""


def invoice_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the spend rules to invoice totals, showing where line tiers understate basket value."""
    return sales.compute_invoice_spend_tiers(LANDED_LINES.load(spark, data_dir))


INVOICE_SPEND_TIERS_SQL = f"""WITH {sql.LABELLED_LINES}
SELECT invoice_no, count(*) AS line_count, {sql.REVENUE} AS invoice_value,
    {sql.SPEND_TIER.format("invoice_value")} AS customer_type,
    {sql.LIFECYCLE_STAGE.format("invoice_value")} AS lifecycle_stage,
    {sql.SPEND_TIER.format("max(v)")} AS top_line_type
FROM purchases WHERE invoice_no != '' GROUP BY invoice_no"""


def top_products_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten products by revenue, for comparison with the fixed offers."""
    return sales.get_top_products_per_cluster(*_load_lines_and_bundle(spark, data_dir))


TOP_PRODUCTS_PER_CLUSTER_SQL = f"""WITH {sql.SCORED_LINES},
products AS (
    SELECT customer_cluster, stock_code,
        first(description ORDER BY uses DESC, description) AS description, count(*) AS line_count,
        sum(quantity)::BIGINT AS units, {sql.REVENUE} AS revenue
    FROM (
        SELECT *, count(description) OVER (PARTITION BY customer_cluster, stock_code, description)
            AS uses
        FROM scored WHERE stock_code IS NOT NULL)
    GROUP BY ALL)
SELECT customer_cluster,
    row_number() OVER (PARTITION BY customer_cluster ORDER BY revenue DESC, stock_code)::INTEGER
        AS product_rank,
    * EXCLUDE (customer_cluster)
FROM products QUALIFY product_rank <= 10"""


def clv_by_cluster_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projected customer lifetime value (CLV) by cluster and value tier."""
    return customers.value_by_cluster_and_tier(*_load_lines_and_bundle(spark, data_dir))


CLV_BY_CLUSTER_AND_TIER_SQL = f"""WITH {sql.SCORED_LINES}
SELECT customer_cluster, value_tier, count(*) AS line_count, {sql.REVENUE} AS revenue,
    sum(printf('%.2f', estimated_clv)::DECIMAL(38, 2))::DOUBLE AS total_clv,
    sum(printf('%.2f', three_year_value)::DECIMAL(38, 2))::DOUBLE AS total_three_year_value,
    favg(retention_probability) AS mean_retention,
    count(*) FILTER (churn_risk = 'High') AS high_risk_lines
FROM scored GROUP BY ALL"""


def clv_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CLV quantiles by cluster and churn risk, to check the tier thresholds."""
    return customers.value_quantiles(*_load_lines_and_bundle(spark, data_dir))


def retention_action_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases and customers targeted by each retention action."""
    return customers.retention_action_load(*_load_lines_and_bundle(spark, data_dir))


RETENTION_ACTION_LOAD_SQL = f"""WITH {sql.SCORED_LINES}
SELECT churn_risk, unnest([1, 2, 3, 4]) AS action_no, unnest(retention_actions) AS retention_action,
    line_count, customer_count
FROM (
    SELECT churn_risk, retention_actions, count(*) AS line_count,
        count(DISTINCT nullif(customer_id, '')) AS customer_count
    FROM scored GROUP BY ALL)"""


def customer_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer: spend, most frequent cluster, top value tier and latest churn risk."""
    return customers.customer_profiles(*_load_lines_and_bundle(spark, data_dir))


CUSTOMER_VALUE_ROLLUP_SQL = f"""WITH {sql.SCORED_LINES}
SELECT customer_id, count(*) AS line_count, count(DISTINCT nullif(invoice_no, '')) AS invoice_count,
    {sql.REVENUE} AS revenue,
    first(customer_cluster ORDER BY votes DESC, customer_cluster) AS main_cluster,
    max(estimated_clv) AS top_clv, arg_max(value_tier, clv) AS best_tier,
    max(processed_time) AS last_seen,
    last(churn_risk ORDER BY processed_time, line_id) AS latest_churn_risk
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, customer_cluster) AS votes FROM scored)
WHERE customer_id != '' GROUP BY ALL"""


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers at high churn risk by descending revenue within each country."""
    return customers.retention_worklist(*_load_lines_and_bundle(spark, data_dir))


RETENTION_WORKLIST_SQL = f"""WITH {sql.SCORED_LINES},
spend AS (SELECT customer_id, {sql.REVENUE} AS revenue FROM scored GROUP BY ALL),
latest AS (
    SELECT * FROM scored WHERE customer_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY processed_time DESC, line_id DESC) = 1)
SELECT customer_id, country,
    row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS call_rank,
    revenue, processed_time AS last_seen, customer_cluster
FROM latest JOIN spend USING (customer_id) WHERE churn_risk = 'High'"""


def retention_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Compare assumed and observed retention for customers seen before ``cutoff``."""
    return customers.backtest_retention(
        *_load_lines_and_bundle(spark, data_dir), cutoff
    )


RETENTION_BACKTEST_SQL = f"""WITH {sql.SCORED_LINES},
latest AS (
    SELECT * FROM scored WHERE customer_id != '' AND processed_time < TIMESTAMPTZ '{MID_YEAR}'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY processed_time DESC, line_id DESC) = 1),
since AS (
    SELECT customer_id, max(sign(v)) = 1 AS came_back, {sql.REVENUE} AS spend
    FROM scored WHERE processed_time >= TIMESTAMPTZ '{MID_YEAR}' GROUP BY ALL)
SELECT customer_cluster, churn_risk, count(*) AS customer_count, favg(r) AS assumed_retention,
    avg(if(came_back, 1, 0)) AS observed_retention,
    favg(if(came_back, 1 - r, r) ** 2) AS brier_score,
    coalesce(sum(printf('%.2f', spend)::DECIMAL(38, 2)), 0)::DOUBLE AS later_revenue
FROM latest LEFT JOIN since USING (customer_id) GROUP BY ALL"""


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers' lifecycle stage transitions from one active month to the next."""
    return customers.compute_lifecycle_transitions(LANDED_LINES.load(spark, data_dir))


LIFECYCLE_TRANSITIONS_SQL = f"""WITH {sql.LABELLED_LINES},
months AS (
    SELECT customer_id, date_trunc('month', {sql.SALE_TIME}) AS sale_month, {sql.REVENUE} AS spend
    FROM purchases WHERE customer_id != '' AND sale_month IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT customer_id, {sql.LIFECYCLE_STAGE.format("spend")} AS from_stage,
        lead(from_stage) OVER (PARTITION BY customer_id ORDER BY sale_month) AS to_stage
    FROM months QUALIFY to_stage IS NOT NULL)
SELECT from_stage, to_stage, count(*) AS transition_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS from_share
FROM moves GROUP BY from_stage, to_stage"""


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each served cluster in unscaled units, to check the scoring rules' assumptions."""
    return clusters.cluster_profiles(*_load_lines_and_bundle(spark, data_dir))


CLUSTER_PROFILES_SQL = f"""WITH {sql.SCORED_LINES}
SELECT cluster_no AS customer_cluster, center[1] * s.q_scale + s.q_mean AS center_quantity,
    center[2] * s.p_scale + s.p_mean AS center_price, count(line_id) AS line_count,
    count(DISTINCT nullif(customer_id, '')) AS customer_count, favg(q) AS mean_quantity,
    favg(p) AS mean_price, median(q) AS median_quantity, median(p) AS median_price,
    {sql.REVENUE} AS revenue
FROM best JOIN model_centers USING (model_name)
LEFT JOIN scored ON scored.customer_cluster = cluster_no GROUP BY 1, 2, 3"""


def monthly_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served cluster's monthly share and median centroid distance, to detect drift."""
    return clusters.monthly_cluster_mix(*_load_lines_and_bundle(spark, data_dir))


MONTHLY_CLUSTER_MIX_SQL = f"""WITH {sql.SCORED_LINES},
dated AS (SELECT {sql.LANDED_MONTH} AS landed_month, customer_cluster, distance FROM scored),
grid AS (
    SELECT *, unnest((SELECT centers FROM best)).cluster_no AS customer_cluster
    FROM (SELECT landed_month, count(*) AS month_lines FROM dated GROUP BY ALL)),
cells AS (
    SELECT landed_month, customer_cluster, count(distance) AS line_count,
        line_count / max(month_lines) AS line_share, median(distance) AS median_distance
    FROM grid LEFT JOIN dated USING (landed_month, customer_cluster) GROUP BY 1, 2)
SELECT c.landed_month, c.customer_cluster, c.line_count, c.line_share,
    earlier.line_share AS previous_share, c.median_distance
FROM cells c LEFT JOIN cells earlier ON earlier.customer_cluster = c.customer_cluster
    AND earlier.landed_month + INTERVAL 1 MONTH = c.landed_month"""


def farthest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 100 purchases farthest from its centroid, as scoring keeps outliers."""
    return clusters.farthest_purchases(*_load_lines_and_bundle(spark, data_dir))


FARTHEST_PURCHASES_SQL = f"""WITH {sql.SCORED_LINES}
SELECT customer_cluster,
    row_number() OVER (PARTITION BY customer_cluster ORDER BY distance DESC, line_id)::INTEGER
        AS distance_rank,
    line_id, invoice_no, stock_code, quantity, unit_price, distance
FROM scored QUALIFY distance_rank <= 100"""


def country_persona_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's marketing persona mix with the overall mix."""
    return marketing.compute_country_persona_mix(LANDED_LINES.load(spark, data_dir))


COUNTRY_PERSONA_MIX_SQL = f"""WITH {sql.LABELLED_LINES}
SELECT country, marketing_persona, count(*) AS line_count, {sql.REVENUE} AS revenue,
    line_count / sum(line_count) OVER (PARTITION BY country) AS country_share,
    country_share * sum(line_count) OVER () / sum(line_count) OVER (PARTITION BY marketing_persona)
        AS lift
FROM labelled GROUP BY country, marketing_persona"""


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audience per marketing channel and message tone, and return the audience sizes."""
    return write_audiences(
        LANDED_LINES.load(spark, data_dir), make_scratch_path(spark, "audiences")
    )


CHANNEL_REACH_SQL = f"""WITH {sql.LABELLED_LINES}
SELECT channel, message_tone, count(*) AS line_count,
    count(DISTINCT nullif(customer_id, '')) AS customer_count, {sql.REVENUE} AS revenue
FROM (SELECT *, unnest(preferred_channels) AS channel FROM labelled) GROUP BY ALL"""


def persona_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and invoice counts by persona and month, with subtotals."""
    return marketing.estimate_persona_reach(LANDED_LINES.load(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized lifetime value by month for each monthly acquisition cohort."""
    return customers.compute_cohort_metrics(LANDED_LINES.load(spark, data_dir))


COHORT_LIFETIME_VALUE_SQL = f"""WITH {sql.LABELLED_LINES},
joined AS (
    SELECT *, min(sale_month) FILTER (q > 0) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT *, strftime({sql.SALE_TIME}, '%Y-%m') AS sale_month FROM labelled)
    WHERE customer_id != '' QUALIFY sale_month >= cohort_month),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM joined GROUP BY ALL),
cells AS (
    SELECT cohort_month, sale_month, cohort_size, {sql.REVENUE} AS revenue,
        count(DISTINCT customer_id) FILTER (q > 0) AS active_customers
    FROM sizes JOIN (SELECT DISTINCT sale_month FROM joined) ON sale_month >= cohort_month
    LEFT JOIN joined USING (cohort_month, sale_month) GROUP BY ALL)
SELECT cohort_month, sale_month,
    datediff('month', (cohort_month || '-01')::DATE, (sale_month || '-01')::DATE)::INT AS month_no,
    cohort_size, active_customers, active_customers / cohort_size AS retention_share, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY sale_month) / cohort_size
        AS value_per_customer
FROM cells"""


def recommend_from_baskets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Mine association rules and recommend up to five products each customer has not bought."""
    lines = LANDED_LINES.load(spark, data_dir)
    output = make_scratch_path(spark, "basket-offers")
    table = merchandising.write_basket_offers(
        lines, output, min_baskets, min_confidence
    )
    return table.read("offers")


RECOMMEND_FROM_BASKETS_SQL = """
WITH sold AS (SELECT * FROM landed_lines WHERE quantity > 0 AND stock_code != ''),
items AS (SELECT DISTINCT invoice_no, stock_code FROM sold WHERE invoice_no != ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM items),
owned AS (SELECT DISTINCT customer_id, stock_code FROM sold WHERE customer_id != ''),
rules AS (
    SELECT b.stock_code, a.stock_code AS because_of, count(*) AS pair_baskets,
        count(*) / a.baskets AS rule_confidence,
        count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT invoice_no) FROM items)) AS lift
    FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code != b.stock_code
    GROUP BY 1, 2, a.baskets, b.baskets HAVING pair_baskets >= 3 AND rule_confidence >= 0.1e0),
candidates AS (
    SELECT customer_id, rules.* FROM owned JOIN rules ON owned.stock_code = because_of
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, rules.stock_code ORDER BY rule_confidence DESC, because_of) = 1)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY rule_confidence DESC, stock_code)::INT
        AS offer_rank,
    * EXCLUDE (customer_id)
FROM candidates ANTI JOIN owned USING (customer_id, stock_code) QUALIFY offer_rank <= 5"""


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returned units to their original sales, write net sales and return the matches."""
    output = make_scratch_path(spark, "net-sales")
    return merchandising.write_net_sales(
        LANDED_LINES.load(spark, data_dir), output
    ).read("matches")
