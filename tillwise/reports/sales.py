"""Historical revenue reports by tier, invoice and product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillwise.bundle import Bundle
from tillwise.functions import money, rules
from tillwise.functions.decisions import apply_decision_tables
from tillwise.functions.sql import columns
from tillwise.operators.ordering import top_n_per_group
from tillwise.operators.scoring import SERVICES, scorable_purchases, with_cluster

# The primary label column of each rule that categorizes purchases.
LABEL_COLUMNS = (
    "customer_type",
    "purchase_pattern",
    "price_category",
    "quantity_category",
    "lifecycle_stage",
    "marketing_persona",
    "message_tone",
    "upsell_potential",
    "cross_sell_opportunity",
    "churn_risk",
    "value_tier",
    "marketing_budget_allocation",
)


def summarize_revenue_by_tier_and_pattern(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by spend tier and purchase pattern."""
    return (
        apply_decision_tables(
            scorable_purchases(lines), rules.SPEND_TIER, rules.PURCHASE_PATTERN
        )
        .groupBy("customer_type", "purchase_pattern")
        .agg(
            *columns(
                line_count="count(*)",
                units="sum(quantity)",
                revenue=money.total("purchase_value"),
            )
        )
    )


def compute_rule_coverage(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Aggregate line count and revenue by scoring ``rule`` and ``outcome`` to find rare outcomes.

    Rules are evaluated once per distinct quantity and price rather than once per line.
    """
    scored = with_cluster(
        scorable_purchases(lines)
        .groupBy("quantity", "price", "purchase_value")
        .agg(*columns(lines="count(*)", spend=money.subtotal("purchase_value"))),
        bundle,
    )
    for service in SERVICES:
        scored = service.apply(scored)
    return (
        scored.unpivot(["lines", "spend"], list(LABEL_COLUMNS), "rule", "outcome")
        .groupBy("rule", "outcome")
        .agg(*columns(line_count="sum(lines)", revenue=money.grand_total("spend")))
    )


def compute_invoice_spend_tiers(lines: DataFrame) -> DataFrame:
    """Return each invoice's spend tier, lifecycle stage and the tier of its highest-value line."""
    invoices = (
        scorable_purchases(lines)
        .filter("invoice_no != ''")
        .groupBy("invoice_no")
        .agg(
            *columns(
                line_count="count(*)",
                invoice_value=money.total("purchase_value"),
                top_line="max(purchase_value)",
            )
        )
    )
    tier_rule = rules.SPEND_TIER
    stage_rule = rules.LIFECYCLE_STAGE
    return invoices.select(
        "invoice_no",
        "line_count",
        "invoice_value",
        *columns(
            customer_type=tier_rule.sql(
                "customer_type", purchase_value="invoice_value"
            ),
            lifecycle_stage=stage_rule.sql(
                "lifecycle_stage", purchase_value="invoice_value"
            ),
            top_line_type=tier_rule.sql("customer_type", purchase_value="top_line"),
        ),
    )


def get_top_products_per_cluster(
    lines: DataFrame, bundle: Bundle, count: int = 10
) -> DataFrame:
    """Return each cluster's top products by revenue, with their most frequent description."""
    description_totals = (
        with_cluster(scorable_purchases(lines).filter("stock_code IS NOT NULL"), bundle)
        .groupBy("customer_cluster", "stock_code", "description")
        .agg(
            *columns(
                uses="count(*)",
                units="sum(quantity)",
                spend=money.subtotal("purchase_value"),
            )
        )
    )
    most_frequent_expr = (
        "min(struct(-uses, description)) FILTER (WHERE description IS NOT NULL)"
    )
    products = description_totals.groupBy("customer_cluster", "stock_code").agg(
        *columns(
            description=f"({most_frequent_expr}).description",
            line_count="sum(uses)",
            units="sum(units)",
            revenue=money.grand_total("spend"),
        )
    )
    order_by = [desc("revenue"), "stock_code"]
    return top_n_per_group(
        products, ["customer_cluster"], order_by, count, "product_rank"
    ).select("customer_cluster", "product_rank", *products.columns[1:])
