"""Score each purchase with a cluster, a recommendation, a segment and a lifetime value.

All transformations are row-wise, with the bundle embedded in the plan as literals. There are no
joins or shuffles, and the same functions work for batch and streaming. Input columns pass through.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.bundle import Bundle, UnusableBundleError
from tillwise.functions import rules
from tillwise.functions.decisions import apply_decision_tables
from tillwise.functions.geometry import nearest_index, squared_distances, standardized
from tillwise.functions.money import round_to_cents
from tillwise.functions.sql import literal, with_columns
from tillwise.functions.values import is_finite

LINE_VALUE = "quantity * unit_price"

# Returns and outliers are scored like any other line; only lines without a finite value are skipped.
IS_SCORABLE = (
    f"(quantity IS NOT NULL AND unit_price IS NOT NULL AND {is_finite(LINE_VALUE)})"
)


def as_purchases(lines: DataFrame) -> DataFrame:
    """Add the ``price`` and unrounded ``purchase_value`` columns that the rules use."""
    return with_columns(lines, price="unit_price", purchase_value=LINE_VALUE)


def scorable_purchases(lines: DataFrame) -> DataFrame:
    """Filter to scorable lines and convert them to purchases."""
    return as_purchases(lines.filter(IS_SCORABLE))


def with_cluster(
    rows: DataFrame, bundle: Bundle, model_name: str | None = None
) -> DataFrame:
    """Assign each purchase to its nearest centre in the named model (default: the best model).

    Adds ``customer_cluster``, the standardized ``cluster_center`` and ``distance`` to it, and the
    ``model_used`` with its silhouette score as ``confidence``.
    """
    model = bundle.best if model_name is None else bundle.model(model_name)
    if not model.centers:
        raise UnusableBundleError(f"The bundle has no centres for {model.name}")
    standardized_df = with_columns(rows, **standardized(bundle.scaler))
    distances_df = with_columns(
        standardized_df, _gaps=squared_distances(model.centers.values())
    )
    return with_columns(
        distances_df,
        customer_cluster=f"get({literal(list(model.centers))}, {nearest_index('_gaps')})",
        cluster_center=f"get({literal(model.centers.values())}, {nearest_index('_gaps')})",
        distance="sqrt(array_min(_gaps))",
        model_used=literal(model.name),
        confidence=f"double({literal(model.score)})",
    ).drop("_gaps", "z_quantity", "z_price")


def with_offer(rows: DataFrame) -> DataFrame:
    """Add the spend tier and its offer to purchases. Does not require a model."""
    return apply_decision_tables(
        apply_decision_tables(rows, rules.SPEND_TIER), rules.TIER_OFFER
    )


def with_persona(rows: DataFrame) -> DataFrame:
    """Add the persona, its channels and the campaign style. Does not require a model."""
    return apply_decision_tables(
        apply_decision_tables(rows, rules.PERSONA),
        rules.PERSONA_CHANNELS,
        rules.CAMPAIGN_STYLE,
    )


def with_recommendation(rows: DataFrame) -> DataFrame:
    """Add the offer, purchase pattern and rounded ``total_value`` to purchases."""
    labeled_df = apply_decision_tables(with_offer(rows), rules.PURCHASE_PATTERN)
    return with_columns(labeled_df, total_value=round_to_cents("purchase_value"))


def with_segment(clustered: DataFrame) -> DataFrame:
    """Add bands, lifecycle stage, persona and upsell/cross-sell potential to clustered purchases."""
    band_tables = (rules.PRICE_BAND, rules.VOLUME_BAND, rules.LIFECYCLE_STAGE)
    labeled_df = apply_decision_tables(
        with_persona(clustered), *band_tables, rules.UPSELL, rules.CROSS_SELL
    )
    return with_columns(labeled_df, total_value=round_to_cents("purchase_value"))


def with_retention(clustered: DataFrame) -> DataFrame:
    """Add the lifetime value inputs (multiplier, retention and churn) to clustered purchases."""
    assumptions_df = apply_decision_tables(
        clustered, rules.CLUSTER_ASSUMPTIONS, rules.SPEND_ADJUSTMENT, rules.CHURN_RISK
    )
    retention_sql = "base_retention + retention_change"
    return with_columns(
        assumptions_df,
        clv_multiplier="base_multiplier * multiplier_factor",
        retention_probability=f"least(greatest({retention_sql}, retention_floor), retention_cap)",
    ).drop("base_multiplier", "base_retention", *rules.SPEND_ADJUSTMENT.outputs)


def with_lifetime_value(clustered: DataFrame) -> DataFrame:
    """Add projected values, the value tier and retention actions to clustered purchases."""
    retention_squared = "(retention_probability * retention_probability)"
    forecast_df = with_columns(
        with_retention(clustered),
        clv="purchase_value * clv_multiplier * retention_probability",
        _annual="purchase_value * purchase_frequency_per_year",
        _three_years=f"purchase_value * purchase_frequency_per_year * 3 * {retention_squared}",
    )
    return with_columns(
        apply_decision_tables(forecast_df, rules.VALUE_TIER, rules.RETENTION_ACTIONS),
        marketing_budget_allocation=rules.BUDGET_ALLOCATION,
        current_purchase_value=round_to_cents("purchase_value"),
        estimated_clv=round_to_cents("clv"),
        annual_value_estimate=round_to_cents("_annual"),
        three_year_value=round_to_cents("_three_years"),
    ).drop("_annual", "_three_years")


@dataclass(frozen=True)
class Service:
    """A scoring service: its endpoint, its transformation and the SQL for its response struct."""

    name: str
    endpoint: str
    apply: Callable[[DataFrame], DataFrame]
    response: str


RECOMMENDATION = Service(
    "recommendation",
    "/recommend/products",
    with_recommendation,
    """struct(
        customer_cluster, customer_type, purchase_pattern,
        struct(double(quantity) AS quantity, price, total_value) AS current_purchase,
        recommended_products, marketing_strategy, recommended_price_range,
        model_used, confidence, cluster_center)""",
)
SEGMENT = Service(
    "segment",
    "/analyze/customer-segment",
    with_segment,
    """struct(
        customer_cluster,
        struct(price_category, quantity_category, price_sensitivity, purchase_frequency,
            lifecycle_stage, marketing_persona) AS segment_analysis,
        struct(total_value, retention_priority, upsell_potential, cross_sell_opportunity)
            AS business_metrics,
        struct(preferred_channels, message_tone, promotion_type) AS marketing_strategy,
        model_used, confidence)""",
)
LIFETIME_VALUE = Service(
    "lifetime_value",
    "/predict/customer-lifetime-value",
    with_lifetime_value,
    """struct(
        customer_cluster, current_purchase_value,
        struct(estimated_clv, annual_value_estimate, three_year_value, value_tier)
            AS lifetime_value_prediction,
        struct(retention_probability, churn_risk, purchase_frequency_per_year, aov_growth_rate)
            AS retention_metrics,
        struct(service_level, retention_actions, investment_priority, marketing_budget_allocation)
            AS business_recommendations,
        model_used, confidence)""",
)
SERVICES = (RECOMMENDATION, SEGMENT, LIFETIME_VALUE)
RESPONSES = tuple(service.name for service in SERVICES)


def with_responses(rows: DataFrame, bundle: Bundle, *services: Service) -> DataFrame:
    """Add a response struct column named after each service. Defaults to all three services."""
    services = services or SERVICES
    scored_df = with_cluster(rows, bundle)
    # Each step copies the columns added before it, so run the service with the most steps first and
    # pack each response immediately: a struct is copied as one block, separate columns one by one.
    for service in sorted(services, key=lambda service: service != LIFETIME_VALUE):
        scored_df = with_columns(
            service.apply(scored_df), **{f"_{service.name}": service.response}
        )
    input_cols = (f"`{name}`" for name in rows.columns)
    return scored_df.selectExpr(
        *input_cols, *(f"_{s.name} AS {s.name}" for s in services)
    )


def flatten(rows: DataFrame) -> DataFrame:
    """Recursively replace every struct column with its fields."""
    struct_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StructType)
    ]
    if not struct_cols:
        return rows
    return flatten(
        rows.select(
            *(f"{name}.*" if name in struct_cols else name for name in rows.columns)
        )
    )
