"""Lifetime value and retention reports at line and customer level."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillwise.bundle import Bundle
from tillwise.functions import money, rules
from tillwise.functions.decisions import apply_decision_tables
from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.times import parse_sale_timestamp, utc_month
from tillwise.functions.values import normalize_id
from tillwise.operators.ordering import with_rank
from tillwise.operators.scoring import (
    as_purchases,
    scorable_purchases,
    with_cluster,
    with_lifetime_value,
    with_retention,
)
from tillwise.session import create_local_dataframe, materialize

# Encode landing order as a single number, since max() over a struct would make Spark sort all lines.
_LANDING_SORT_KEY = (
    f"CAST(unix_micros(processed_time) AS decimal(18, 0)) * {2**64} + line_id"
)
# Aggregates that select the most recently landed line. Their results can be re-aggregated, and the
# selected line is scored afterwards, once per customer.
_LATEST_LINE_AGGREGATES = {
    "landing_place": "max(landing_place)",
    "processed_time": "max(processed_time)",
    "quantity": "max_by(quantity, landing_place)",
    "unit_price": "max_by(unit_price, landing_place)",
}


def value_by_cluster_and_tier(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Aggregate historical revenue, projected value and retention by cluster and value tier."""
    return (
        with_lifetime_value(with_cluster(scorable_purchases(lines), bundle))
        .groupBy("customer_cluster", "value_tier")
        .agg(
            *columns(
                line_count="count(*)",
                revenue=money.total("purchase_value"),
                total_clv=money.total("estimated_clv"),
                total_three_year_value=money.total("three_year_value"),
                mean_retention="avg(retention_probability)",
                high_risk_lines="count_if(churn_risk = 'High')",
            )
        )
    )


def lifetime_value_summary(lines: DataFrame, bundle: Bundle | None) -> DataFrame:
    """Summarize revenue and lifetime value by cluster and tier, with centroids and overall totals.

    Returns an empty DataFrame if ``bundle`` is None because there was no training data.
    """
    # Safe to collect: at most one row per cluster and tier.
    segments = value_by_cluster_and_tier(lines, bundle).collect() if bundle else []
    totals = (
        sum(s.line_count for s in segments),
        round(math.fsum(s.revenue for s in segments), 2),
    )
    rows = [
        (
            segment.customer_cluster,
            segment.value_tier,
            bundle.best.name,
            *bundle.scaler.restore(bundle.best.centers[segment.customer_cluster]),
            segment.line_count,
            segment.revenue,
            segment.total_clv,
            *totals,
        )
        for segment in segments
    ]
    schema = """customer_cluster int, value_tier string, model_used string, center_quantity double,
        center_price double, line_count bigint, revenue double, total_clv double,
        scored_lines bigint, scored_revenue double"""
    return create_local_dataframe(lines.sparkSession, rows, schema)


def value_quantiles(
    lines: DataFrame, bundle: Bundle, accuracy: int = 10_000
) -> DataFrame:
    """Approximate CLV quantiles by cluster and churn risk, to a rank error of ``1 / accuracy``."""
    percentiles_expr = (
        f"percentile_approx(estimated_clv, array(0.5D, 0.9D, 0.99D), {accuracy})"
    )
    quantiles = {
        f"clv_p{percentile}": f"{percentiles_expr}[{i}]"
        for i, percentile in enumerate((50, 90, 99))
    }
    return (
        with_lifetime_value(with_cluster(scorable_purchases(lines), bundle))
        .groupBy("customer_cluster", "churn_risk")
        .agg(*columns(line_count="count(*)", **quantiles))
    )


def retention_action_load(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Count the lines and customers targeted by each retention action."""
    customer_count_expr = f"count(DISTINCT {normalize_id('customer_id')})"
    counts_by_risk = (
        apply_decision_tables(
            with_cluster(scorable_purchases(lines), bundle), rules.CHURN_RISK
        )
        .groupBy("churn_risk")
        .agg(*columns(line_count="count(*)", customer_count=customer_count_expr))
    )
    # Plain posexplode would add an empty-array filter, which Catalyst pushes down to every line.
    return (
        apply_decision_tables(counts_by_risk, rules.RETENTION_ACTIONS)
        .selectExpr(
            "*", "posexplode_outer(retention_actions) AS (place, retention_action)"
        )
        .selectExpr(
            "churn_risk",
            "place + 1 AS action_no",
            "retention_action",
            *counts_by_risk.columns[1:],
        )
    )


def customer_profiles(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each customer's spend, most frequent cluster, top value tier and latest churn risk."""
    cluster_ids = list(bundle.best.centers)
    cluster_count_exprs = {
        f"votes_{i}": f"count_if(customer_cluster = {n})"
        for i, n in enumerate(cluster_ids)
    }
    invoices = (
        with_lifetime_value(
            with_cluster(_get_purchases_with_landing_position(lines), bundle)
        )
        .groupBy("customer_id", "invoice_no")
        .agg(
            *columns(
                lines="count(*)",
                spend=money.subtotal("purchase_value"),
                clv="max(clv)",
                **_LATEST_LINE_AGGREGATES,
                **cluster_count_exprs,
            )
        )
    )
    customers = invoices.groupBy("customer_id").agg(
        *columns(
            line_count="sum(lines)",
            invoice_count=f"count({normalize_id('invoice_no')})",
            revenue=money.grand_total("spend"),
            clv="max(clv)",
            **_LATEST_LINE_AGGREGATES,
            votes=f"array({', '.join(f'sum({name})' for name in cluster_count_exprs)})",
        )
    )
    return _with_latest_scores(customers, bundle).select(
        "customer_id",
        "line_count",
        "invoice_count",
        "revenue",
        *columns(
            main_cluster=f"{literal(cluster_ids)}[array_position(votes, array_max(votes)) - 1]",
            top_clv=money.round_to_cents("clv"),
            best_tier=rules.VALUE_TIER.sql("value_tier"),
            last_seen="processed_time",
            latest_churn_risk="churn_risk",
        ),
    )


def retention_worklist(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Return customers whose latest line has high churn risk, ranked by revenue per country."""
    # Aggregating strings requires a sort, but that is cheaper than pre-aggregating by country.
    latest_line_expr = (
        "max(struct(processed_time, line_id, quantity, unit_price, country))"
    )
    customers = (
        scorable_purchases(lines)
        .filter("customer_id != ''")
        .groupBy("customer_id")
        .agg(*columns(revenue=money.total("purchase_value"), latest=latest_line_expr))
        .select("*", "latest.*")
    )
    at_risk = _with_latest_scores(customers, bundle).filter("churn_risk = 'High'")
    detail_columns = ("revenue", "last_seen", "customer_cluster")
    report = at_risk.withColumnRenamed("processed_time", "last_seen")
    report = report.select("customer_id", "country", *detail_columns)
    ranked = with_rank(
        report, ["country"], [desc("revenue"), "customer_id"], "call_rank"
    )
    return ranked.select("customer_id", "country", "call_rank", *detail_columns)


def compute_lifecycle_transitions(lines: DataFrame) -> DataFrame:
    """Count lifecycle stage transitions between each customer's consecutive active months."""
    stage_expr = rules.LIFECYCLE_STAGE.sql("lifecycle_stage", purchase_value="spend")
    monthly_spend = (
        scorable_purchases(lines)
        .filter("customer_id != ''")
        .groupBy(
            "customer_id",
            *columns(month=utc_month(parse_sale_timestamp("invoice_date"))),
        )
        .agg(*columns(spend=money.total("purchase_value")))
    )
    # Each window partition has one row per month. Null months sort first, so lead() never returns them.
    next_stage_expr = (
        f"lead({stage_expr}) OVER (PARTITION BY customer_id ORDER BY month NULLS FIRST)"
    )
    transitions = (
        with_columns(monthly_spend, from_stage=stage_expr, to_stage=next_stage_expr)
        .filter("month IS NOT NULL AND to_stage IS NOT NULL")
        .groupBy("from_stage", "to_stage")
        .agg(
            *columns(
                transition_count="count(*)",
                customer_count="count(DISTINCT customer_id)",
            )
        )
    )
    outgoing_total_expr = "sum(transition_count) OVER (PARTITION BY from_stage)"
    return with_columns(
        transitions, from_share=f"transition_count / {outgoing_total_expr}"
    )


def compute_cohort_metrics(lines: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly cohort.

    A customer's cohort is the month of their first sale; earlier returns are excluded. Starting
    from its first month, a cohort has one row for every month in which any cohort has lines.
    """
    monthly_spend = (
        with_columns(
            scorable_purchases(lines),
            month=utc_month(parse_sale_timestamp("invoice_date")),
        )
        .filter("customer_id != ''")
        .groupBy("customer_id", "month")
        .agg(
            *columns(spend=money.subtotal("purchase_value"), bought="max(quantity) > 0")
        )
    )
    # Window partitions have one row per month, both by customer here and by cohort below.
    cohort_activity = materialize(
        with_columns(
            monthly_spend,
            cohort="min(IF(bought, month, NULL)) OVER (PARTITION BY customer_id)",
        )
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(*columns(active="count_if(bought)", spend=money.merge_subtotals("spend")))
    )
    # Safe to collect: at most one row per calendar month.
    active_months = ",".join(
        month.isoformat()
        for (month,) in cohort_activity.select("month").distinct().collect()
    )
    months_expr = f"try_cast(split({literal(active_months)}, ',') AS array<date>)"
    date_spine = (
        cohort_activity.filter("month = cohort")
        .selectExpr(
            "cohort", "active AS cohort_size", f"explode({months_expr}) AS month"
        )
        .filter("month >= cohort")
    )
    cohort_window = "PARTITION BY cohort ORDER BY month"
    return date_spine.join(cohort_activity, ["cohort", "month"], "left").select(
        *columns(
            cohort_month="left(string(cohort), 7)",
            sale_month="left(string(month), 7)",
            month_no="12 * (year(month) - year(cohort)) + month(month) - month(cohort)",
            cohort_size="cohort_size",
            active_customers="coalesce(active, 0)",
            retention_share="coalesce(active, 0) / cohort_size",
            revenue=money.grand_total("spend", f"{cohort_window} ROWS CURRENT ROW"),
            value_per_customer=f"{money.grand_total('spend', cohort_window)} / cohort_size",
        )
    )


def backtest_retention(lines: DataFrame, bundle: Bundle, cutoff: datetime) -> DataFrame:
    """Compare the retention predicted by the rules at ``cutoff`` with observed retention.

    Customers are scored on their latest line before the cutoff, and grouped by its cluster and
    churn risk. A customer is retained if a positive-value purchase landed at or after the cutoff.
    """
    pre_cutoff_aggs = {
        name: f"{expr} FILTER (WHERE is_early)"
        for name, expr in _LATEST_LINE_AGGREGATES.items()
    }
    purchases = _get_purchases_with_landing_position(lines).withColumn(
        "is_early", col("processed_time") < cutoff
    )
    customers = (
        with_columns(purchases, later_value="IF(is_early, 0, purchase_value)")
        .groupBy("customer_id")
        .agg(
            *columns(
                **pre_cutoff_aggs,
                is_retained="max(later_value) > 0",
                later_spend=money.subtotal("later_value"),
            )
        )
        .filter("landing_place IS NOT NULL")
    )
    return (
        _with_latest_scores(customers, bundle)
        .groupBy("customer_cluster", "churn_risk")
        .agg(
            *columns(
                customer_count="count(*)",
                assumed_retention="avg(retention_probability)",
                observed_retention="count_if(is_retained) / count(*)",
                brier_score="avg(pow(retention_probability - int(is_retained), 2))",
                later_revenue=money.grand_total("later_spend"),
            )
        )
    )


def _get_purchases_with_landing_position(lines: DataFrame) -> DataFrame:
    """Return scorable purchases that have a customer ID, with the ``landing_place`` sort key."""
    return with_columns(
        scorable_purchases(lines).filter("customer_id != ''"),
        landing_place=_LANDING_SORT_KEY,
    )


def _with_latest_scores(customers: DataFrame, bundle: Bundle) -> DataFrame:
    return with_retention(with_cluster(as_purchases(customers), bundle))
