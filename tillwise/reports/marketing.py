"""Marketing reports on persona distribution and channel reach."""

from pyspark.sql import DataFrame

from tillwise.functions import money, rules
from tillwise.functions.decisions import apply_decision_tables
from tillwise.functions.sql import columns
from tillwise.functions.times import utc_month
from tillwise.functions.values import normalize_id
from tillwise.operators.scoring import scorable_purchases, with_persona
from tillwise.session import materialize


def compute_country_persona_mix(lines: DataFrame) -> DataFrame:
    """Compute each persona's share of a country's lines and its ``lift`` over the global share."""
    country_personas = materialize(
        with_persona(scorable_purchases(lines))
        .groupBy("country", "marketing_persona")
        .agg(*columns(line_count="count(*)", revenue=money.total("purchase_value")))
    )
    # The map stays small: one entry per persona, and the rules define only a few.
    persona_counts = country_personas.groupBy("marketing_persona").agg(
        *columns(lines="sum(line_count)")
    )
    persona_count_map = persona_counts.selectExpr(
        "map_from_entries(collect_list(struct(*)))"
    ).scalar()
    total_lines_expr = (
        "aggregate(map_values(overall), 0L, (total, lines) -> total + lines)"
    )
    share_expr = "line_count / sum(line_count) OVER (PARTITION BY country)"
    lift_expr = f"({share_expr}) / (overall[marketing_persona] / {total_lines_expr})"
    return country_personas.withColumn("overall", persona_count_map).select(
        *country_personas.columns, *columns(country_share=share_expr, lift=lift_expr)
    )


def aggregate_channel_contacts(lines: DataFrame) -> DataFrame:
    """Aggregate lines and spend by channel, tone and customer. Unknown customers share a null ID."""
    customer_key = columns(customer_id=normalize_id("customer_id"))
    persona_totals = (
        with_persona(scorable_purchases(lines))
        .groupBy("marketing_persona", "message_tone", *customer_key)
        .agg(*columns(line_count="count(*)", spend=money.subtotal("purchase_value")))
    )
    return (
        apply_decision_tables(persona_totals, rules.PERSONA_CHANNELS)
        .selectExpr("*", "explode_outer(preferred_channels) AS channel")
        .groupBy("channel", "message_tone", "customer_id")
        .agg(
            *columns(line_count="sum(line_count)", spend=money.merge_subtotals("spend"))
        )
    )


def compute_channel_reach(contacts: DataFrame) -> DataFrame:
    """Roll up ``aggregate_channel_contacts`` to lines, customers and revenue by channel and tone."""
    return contacts.groupBy("channel", "message_tone").agg(
        *columns(
            line_count="sum(line_count)",
            customer_count="count(customer_id)",
            revenue=money.grand_total("spend"),
        )
    )


def estimate_persona_reach(lines: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate distinct customers and invoices by month and persona, with 'all' subtotals.

    HyperLogLog sketches are built once per group and merged for subtotals. The default size has a
    standard error of about 0.6% and is nearly exact at low cardinalities.
    """
    sketches = (
        with_persona(scorable_purchases(lines))
        .groupBy(
            *columns(month=utc_month("processed_time"), persona="marketing_persona")
        )
        .agg(
            *columns(
                lines="count(*)",
                customers=f"hll_sketch_agg({normalize_id('customer_id')}, {sketch_bits})",
                invoices=f"hll_sketch_agg({normalize_id('invoice_no')}, {sketch_bits})",
            )
        )
    )
    totals = sketches.cube("month", "persona").agg(
        *columns(
            line_count="sum(lines)",
            customer_count="hll_sketch_estimate(hll_union_agg(customers))",
            invoice_count="hll_sketch_estimate(hll_union_agg(invoices))",
        )
    )
    return totals.selectExpr(
        "coalesce(left(string(month), 7), 'all') AS landed_month",
        "coalesce(persona, 'all') AS marketing_persona",
        "line_count",
        "customer_count",
        "invoice_count",
    )
