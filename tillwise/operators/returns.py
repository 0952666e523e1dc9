"""Match returned units to their original sales in FIFO order.

Units are numbered in purchase order per customer and product. Each sale covers an interval of those
numbers, and each return consumes the next interval, capped at the units sold so far. The overlap
between a return's interval and a sale's is their matched quantity. Running sums give the intervals
and a single sweep finds the overlaps, which avoids joining every return to every sale.
"""

from pyspark.sql import DataFrame

from tillwise.functions.sql import columns, with_columns, with_columns_evaluated_once
from tillwise.functions.times import parse_sale_timestamp, utc_day
from tillwise.operators.ordering import with_preceding_aggregates
from tillwise.operators.replays import mark_replays
from tillwise.operators.scoring import scorable_purchases
from tillwise.operators.sieve import split_by_bloom_filter
from tillwise.session import materialize

_MATCH_KEYS = ("customer_id", "stock_code")
_MATCH_KEY_HASH = f"xxhash64({', '.join(_MATCH_KEYS)})"


def match_returns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the return-to-sale matches, and the sales with their ``units_left`` after returns.

    Matches have one row per return and sale that share units, plus a row with a null sale for units
    that no earlier sale covers. Replays are excluded, as are lines without a value, a customer,
    a product or a valid date.

    Only lines whose customer has returned that product are sorted, and only sales with returned
    units are joined. All other sales pass straight through.
    """
    # Duplicates match on every filtered column, so filtering first does not affect replay detection.
    valid_df = scorable_purchases(lines).filter(
        "customer_id != '' AND stock_code != '' AND quantity != 0"
    )
    deduplicated_df = mark_replays(valid_df).filter("NOT is_replay")
    return_hashes_df = (
        valid_df.filter("quantity < 0").selectExpr(_MATCH_KEY_HASH).distinct()
    )
    candidates_df, _ = split_by_bloom_filter(
        deduplicated_df, _MATCH_KEY_HASH, return_hashes_df
    )
    transactions_df = materialize(
        _filter_dated_transactions(candidates_df).drop(
            "invoice_no", "country", "processed_time"
        )
    )
    max_group_size = (
        transactions_df.groupBy(*_MATCH_KEYS)
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    intervals_df = materialize(_with_unit_interval(transactions_df, max_group_size))
    matched_df = materialize(_find_interval_overlaps(intervals_df, max_group_size))
    unmatched_df = intervals_df.filter("quantity < 0").selectExpr(
        "line_id AS return_line_id", *_MATCH_KEYS, "-quantity - (stop - start) AS units"
    )
    allocations_df = matched_df.unionByName(
        unmatched_df.filter("units > 0"), allowMissingColumns=True
    )

    returned_units_df = matched_df.groupBy(*columns(line_id="sale_line_id")).agg(
        *columns(taken="sum(units)")
    )
    sale_hashes_df = matched_df.selectExpr("xxhash64(sale_line_id)")
    candidate_sales_df, passthrough_df = map(
        _filter_dated_transactions,
        split_by_bloom_filter(
            deduplicated_df.filter("quantity > 0"), "xxhash64(line_id)", sale_hashes_df
        ),
    )
    sales_df = candidate_sales_df.join(
        returned_units_df, "line_id", "left"
    ).unionByName(passthrough_df, allowMissingColumns=True)
    return allocations_df, sales_df.selectExpr(
        *passthrough_df.columns, "quantity - coalesce(taken, 0) AS units_left"
    )


def _filter_dated_transactions(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid date. Date parsing is slow, so apply this after other filters."""
    return (
        with_columns_evaluated_once(lines, sold_at=parse_sale_timestamp("invoice_date"))
        .filter("sold_at IS NOT NULL")
        .select(
            "line_id",
            "invoice_no",
            *_MATCH_KEYS,
            "sold_at",
            *columns(quantity="bigint(quantity)"),
            "unit_price",
            "country",
            "processed_time",
        )
    )


def _with_unit_interval(transactions_df: DataFrame, max_group_size: int) -> DataFrame:
    """Add the interval ``[start, stop)`` of unit numbers that each line sells or returns."""
    order_by = ["sold_at", "is_return", "line_id"]
    projected_df = transactions_df.selectExpr(
        "line_id",
        *_MATCH_KEYS,
        "sold_at",
        "quantity",
        "unit_price",
        "quantity < 0 AS is_return",
    )
    sum_aggs = {
        "sold": ("sum", "greatest(quantity, 0)"),
        "returned": ("sum", "greatest(-quantity, 0)"),
    }
    running_totals_df = with_preceding_aggregates(
        projected_df, _MATCH_KEYS, order_by, sum_aggs, max_group_size
    ).fillna(0, list(sum_aggs))
    # The unmatched units so far equal the running maximum of cumulative returns minus sales.
    shortfall_agg = {"uncovered": ("max", "returned - sold - quantity")}
    start_sql = "IF(is_return, returned - greatest(uncovered, 0), sold)"
    with_start_df = with_columns(
        with_preceding_aggregates(
            running_totals_df, _MATCH_KEYS, order_by, shortfall_agg, max_group_size
        ),
        start=start_sql,
    )
    stop_sql = "IF(is_return, least(start - quantity, sold), start + quantity)"
    return with_start_df.selectExpr(
        *projected_df.columns, "start", f"{stop_sql} AS stop"
    )


def _find_interval_overlaps(intervals_df: DataFrame, max_group_size: int) -> DataFrame:
    """Find overlapping sale and return intervals.

    At its start, an interval can overlap only the latest interval of the opposite type.
    """
    interval_sql = "struct(start, stop, line_id, sold_at, unit_price)"
    latest_aggs = {
        "last_sale": ("max", f"IF(is_return, NULL, {interval_sql})"),
        "last_return": ("max", f"IF(is_return, {interval_sql}, NULL)"),
    }
    non_empty_df = intervals_df.filter("stop > start")
    overlaps_df = with_columns(
        with_preceding_aggregates(
            non_empty_df,
            _MATCH_KEYS,
            ["start", "is_return"],
            latest_aggs,
            max_group_size,
        ),
        sale=f"IF(is_return, last_sale, {interval_sql})",
        back=f"IF(is_return, {interval_sql}, last_return)",
    ).filter("sale.stop > start AND back.stop > start")
    units_sql = "(least(sale.stop, back.stop) - start)"
    return overlaps_df.select(
        *columns(return_line_id="back.line_id", sale_line_id="sale.line_id"),
        *_MATCH_KEYS,
        *columns(
            units=units_sql,
            returned_value=f"{units_sql} * sale.unit_price",
            days_held=f"datediff({utc_day('back.sold_at')}, {utc_day('sale.sold_at')})",
        ),
    )
