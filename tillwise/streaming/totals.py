"""Running aggregates, kept in streaming state and written to a table after every micro-batch.

There are no watermarks, so records update their aggregates no matter how late they arrive.
Batches emit full current rows rather than increments, which makes writes idempotent.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.bundle import Bundle
from tillwise.functions import money, rules
from tillwise.functions.decisions import apply_decision_tables
from tillwise.functions.sql import columns, with_columns
from tillwise.functions.times import parse_sale_timestamp, utc_day
from tillwise.operators.records import decode_landed, decode_messages
from tillwise.operators.scoring import (
    IS_SCORABLE,
    as_purchases,
    scorable_purchases,
    with_cluster,
)
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.sinks import DEFAULT_INTERVAL, init_snapshot_table, start

log = logging.getLogger(__name__)


def start_daily_totals(
    messages: DataFrame,
    output: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate lines, units and revenue by ``sale_day`` and spend tier; see ``read_daily_totals``.

    Messages without a purchase value or a valid date are dropped; their count is logged and stored.
    """
    spark = messages.sparkSession
    day_expr = (
        f"IF({IS_SCORABLE}, {utc_day(parse_sale_timestamp('invoice_date'))}, NULL)"
    )
    tier_expr = f"IF(sale_day IS NULL, NULL, {rules.SPEND_TIER.sql('customer_type')})"
    totals_df = (
        with_columns(as_purchases(decode_messages(messages)), sale_day=day_expr)
        .groupBy("sale_day", *columns(customer_type=tier_expr))
        .agg(
            *columns(
                line_count="count(*)",
                units="sum(quantity)",
                revenue=money.total("purchase_value"),
            )
        )
    )
    totals_df = with_columns(totals_df, sale_year="year(sale_day)")
    table = init_snapshot_table(totals_df, output)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["sale_day", "customer_type"], "sale_year")
        log.info(
            "%d messages left out of the daily totals",
            read_dropped_message_count(spark, output),
        )

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(spark, writer, progress_folder, interval)


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current totals written by ``start_daily_totals``."""
    return (
        VersionedTable(spark, output)
        .read()
        .filter("sale_year IS NOT NULL")
        .drop("sale_year")
    )


def read_dropped_message_count(spark: SparkSession, output: str) -> int:
    """Return the number of messages ``start_daily_totals`` has dropped so far."""
    undated_row = (
        VersionedTable(spark, output).read().filter("sale_year IS NULL").first()
    )
    return undated_row.line_count if undated_row else 0


def start_customer_table(
    messages: DataFrame,
    bundle: Bundle,
    output: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    buckets: int = 16,
    fold_at: float = 0.5,
) -> StreamingQuery:
    """Maintain one row per customer, with cumulative spend and the latest purchase's scores.

    Purchases are ordered by event time (``sent_at``), so a late message adds to the totals without
    replacing a newer purchase. Each batch upserts only the customers it contains. Once the deltas
    reach ``fold_at`` times the table size, they are compacted into its hash buckets. ``buckets``
    must not change across restarts.
    """
    latest_expr = (
        "max(struct(sent_at, topic_partition, topic_offset, quantity, unit_price))"
    )
    customers_df = (
        scorable_purchases(decode_messages(messages))
        .filter("customer_id != ''")
        .groupBy("customer_id")
        .agg(
            *columns(
                line_count="count(*)",
                revenue=money.total("purchase_value"),
                latest=latest_expr,
            )
        )
        .select("customer_id", "line_count", "revenue", "latest.*")
    )
    clustered_df = with_cluster(as_purchases(customers_df), bundle)
    scored_df = apply_decision_tables(
        clustered_df, rules.SPEND_TIER, rules.CHURN_RISK
    ).selectExpr(
        "customer_id",
        "line_count",
        "revenue",
        "sent_at AS last_sent_at",
        "customer_cluster",
        "customer_type",
        "churn_risk",
        f"int(pmod(xxhash64(customer_id), {buckets})) AS bucket",
    )
    table = init_snapshot_table(scored_df, output)
    writer = scored_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, ["customer_id"], "bucket", fold_at)
    )
    return start(messages.sparkSession, writer, progress_folder, interval)


def start_cluster_health(
    lines_df: DataFrame,
    bundle: Bundle,
    output: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    outlier_distance: float = 3.0,
) -> StreamingQuery:
    """Maintain fit metrics for each served cluster over a stream of landed JSON lines."""
    metrics_df = (
        with_cluster(scorable_purchases(decode_landed(lines_df)), bundle)
        .groupBy("customer_cluster")
        .agg(
            *columns(
                line_count="count(*)",
                mean_quantity="avg(quantity)",
                mean_price="avg(price)",
                quantity_deviation="stddev_pop(quantity)",
                price_deviation="stddev_pop(price)",
                mean_distance="avg(distance)",
                far_lines=f"count_if(distance > {float(outlier_distance)}D)",
            )
        )
    )
    table = init_snapshot_table(metrics_df, output)
    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return start(lines_df.sparkSession, writer, progress_folder, interval)
