"""Data quality reports for raw exports, topic messages, landed data and scoring requests."""

from pyspark.sql import DataFrame

from tillwise.functions.sql import columns, with_columns
from tillwise.functions.times import parse_sale_timestamp, utc_day
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.records import IS_BLANK
from tillwise.operators.requests import REJECT_REASONS, validate_requests
from tillwise.operators.scoring import IS_SCORABLE, LINE_VALUE
from tillwise.session import materialize


def summarize_losses_by_missing_columns(lines: DataFrame) -> DataFrame:
    """Aggregate line count and value by ``missing_columns``, which is empty for complete lines."""
    losses = materialize(
        lines.groupBy(*columns(missing_columns="coalesce(missing_columns, '')")).agg(
            *columns(
                line_count="count(*)",
                purchase_value=f"sum(IF({IS_SCORABLE}, {LINE_VALUE}, 0))",
            )
        )
    )
    total_lines = losses.selectExpr("sum(line_count)").scalar()
    share = (losses["line_count"] / total_lines).alias("line_share")
    return losses.select("missing_columns", "line_count", share, "purchase_value")


def summarize_message_quality(classified_messages: DataFrame) -> DataFrame:
    """Return message count, payload bytes and offset range per topic partition and ``status``."""
    return classified_messages.groupBy("topic_partition", "status").agg(
        *columns(
            message_count="count(*)",
            payload_bytes="sum(payload_bytes)",
            first_offset="min(topic_offset)",
            last_offset="max(topic_offset)",
        )
    )


def find_offset_gaps(messages: DataFrame, block_bits: int = 20) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    A topic partition is too large for one task, so gaps are detected within blocks of
    ``2 ** block_bits`` offsets, and then between blocks using their first and last messages.
    """
    blocks = with_columns(messages, block=f"shiftright(topic_offset, {block_bits})")
    message_spans = with_columns(
        blocks,
        low="topic_offset",
        high="topic_offset",
        low_sent="sent_at",
        high_sent="sent_at",
    )
    block_spans = blocks.groupBy("topic_partition", "block").agg(
        *columns(
            low="min(topic_offset)",
            high="max(topic_offset)",
            low_sent="min_by(sent_at, topic_offset)",
            high_sent="max_by(sent_at, topic_offset)",
        )
    )
    return _find_gaps_between_spans(message_spans, "topic_partition, block").union(
        _find_gaps_between_spans(block_spans, "topic_partition")
    )


def _find_gaps_between_spans(spans: DataFrame, partition_by: str) -> DataFrame:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY low)"
    return spans.select(
        "topic_partition",
        *columns(
            first_missing=f"lag(high) {window} + 1",
            last_missing="low - 1",
            missing_count=f"low - lag(high) {window} - 1",
            sent_before=f"lag(high_sent) {window}",
            sent_after="low_sent",
        ),
    ).filter("missing_count > 0")


def compute_control_totals_by_day(compacted_df: DataFrame) -> DataFrame:
    """Compute control totals for a compacted table per ``landed_day``."""
    return compacted_df.groupBy("landed_day").agg(
        *columns(
            row_count="count(*)",
            source_files="count(DISTINCT file_path)",
            blank_rows=f"count_if({IS_BLANK})",
            quantity_sum="coalesce(sum(quantity), 0)",
        )
    )


def compute_control_totals_by_partition(
    landed_df: DataFrame, last_run_predicate: str = "false"
) -> DataFrame:
    """Compute control totals for landed rows per topic partition.

    ``last_run_predicate`` is a SQL condition that matches rows from the latest run. If
    ``landed_rows`` exceeds ``distinct_offsets``, duplicate messages were landed.
    """
    return landed_df.groupBy("topic_partition").agg(
        *columns(
            landed_rows="count(*)",
            distinct_offsets="count(DISTINCT topic_offset)",
            first_offset="min(topic_offset)",
            last_offset="max(topic_offset)",
            blank_rows=f"count_if({IS_BLANK})",
            quantity_sum="coalesce(sum(quantity), 0)",
            last_run_rows=f"count_if({last_run_predicate})",
        )
    )


def landing_lag_by_day(lines: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Summarize batch sizes, blank rows and sale-to-landing lag per landing day."""
    lag_expr = f"unix_seconds(processed_time) - unix_seconds({parse_sale_timestamp('invoice_date')})"
    # An invoice's lines share both timestamps, so aggregate first to parse fewer dates.
    lag_counts = materialize(
        lines.groupBy("processed_time", "invoice_date")
        .agg(*columns(weight="count(*)", blank=f"count_if({IS_BLANK})"))
        .select("*", *columns(landed_day=utc_day("processed_time"), value=lag_expr))
        .drop("invoice_date")
    )
    batch_stats = lag_counts.groupBy("landed_day", "processed_time").agg(
        *columns(
            size="sum(weight)",
            blank="sum(blank)",
            dated="sum(IF(value IS NULL, 0, weight))",
            late=f"sum(IF(value > {late_seconds}, weight, 0))",
            longest="max(value)",
        )
    )
    daily_stats = batch_stats.groupBy("landed_day").agg(
        *columns(
            row_count="sum(size)",
            batch_count="count(*)",
            largest_batch="max(size)",
            blank_rows="sum(blank)",
            dated_rows="sum(dated)",
            late_rows="sum(late)",
            max_lag="max(longest)",
        )
    )
    non_null_lags = lag_counts.filter("value IS NOT NULL")
    medians = exact_quantiles(
        non_null_lags, ["landed_day"], {"median_lag": 0.5}, lag_counts.count()
    )
    joined = daily_stats.join(medians.drop("row_count"), "landed_day", "left")
    return joined.selectExpr("* EXCEPT (max_lag)", "max_lag")


def summarize_request_outcomes_by_day(requests: DataFrame) -> DataFrame:
    """Count requests per day and endpoint, with rejections broken down by reason."""
    reject_count_exprs = {
        f"{reason}_count": f"count_if(reject_reason = '{reason}')"
        for reason in REJECT_REASONS
    }
    return (
        validate_requests(requests)
        .groupBy(*columns(request_day=utc_day("received_at")), "endpoint")
        .agg(
            *columns(
                request_count="count(*)",
                accepted_count="count_if(reject_reason IS NULL)",
                **reject_count_exprs,
                reject_share="count(reject_reason) / count(*)",
            )
        )
    )
