"""Report tests on small inputs, with expected rows calculated by hand.

With ``shop.BUNDLE``, a price of 20 or more maps to cluster 0 and a small, cheap purchase to cluster 1.
"""

from datetime import date, datetime, timedelta, timezone

from tests.support import shop
from tests.support.frames import assert_same_rows, collect_dicts, get_physical_plan
from tillwise.reports import customers, sales, traffic
from tillwise.sources.tables import LANDED_LINES, TOPIC_MESSAGES


def make_lines_df(spark, columns, *rows):
    overrides = (dict(zip(columns.split(), row)) for row in rows)
    return shop.make_df(
        spark,
        LANDED_LINES,
        [shop.make_line(n, **row) for n, row in enumerate(overrides)],
    )


def test_transitions_skip_inactive_months_and_count_distinct_customers(spark):
    january, february, june = (f"2024-0{month}-01 00:00:00" for month in (1, 2, 6))
    lines_df = make_lines_df(
        spark,
        "customer_id invoice_date quantity unit_price",
        ("a", january, 1, 50.0),
        ("a", february, 1, 10.0),
        ("a", june, 1, 20.0),
        ("b", january, 1, 50.004),
        ("b", june, 3, 400.0),
        ("b", june, -1, 200.0),
        ("b", "2024-02-30 00:00:00", 1, 5000.0),
        ("", january, 1, 1.0),
        ("", june, 1, 1.0),
    )
    assert_same_rows(
        customers.compute_lifecycle_transitions(lines_df),
        [
            ("Acquisition", "Acquisition", 2, 1, 2 / 3),
            ("Acquisition", "Growth", 1, 1, 1 / 3),
        ],
    )


def test_top_products_break_ties_by_stock_code_and_use_most_common_description(spark):
    lines_df = make_lines_df(
        spark,
        "stock_code description quantity unit_price",
        ("b", "vase", 2, 25.0),
        ("b", "vase", 1, 25.0),
        ("b", "Vase", -1, 25.0),
        ("B", None, 2, 25.0),
        ("c", "lamp", 1, 49.0),
        (None, "unknown", 1, 900.0),
        ("m", "mug", 1, 2.675),
        ("m", "cup", 1, 2.675),
    )
    assert_same_rows(
        sales.get_top_products_per_cluster(lines_df, shop.BUNDLE, count=2),
        [
            (0, 1, "B", None, 1, 2, 50.0),
            (0, 2, "b", "vase", 3, 2, 50.0),
            (1, 1, "m", "cup", 2, 2, 5.34),
        ],
    )


def test_offset_gaps_are_detected_per_partition(spark):
    positions = [(0, 5, 9), (0, 6, 8), (0, 8, 7), (0, 2**40, 6), (1, 7, 5)]
    rows = [
        shop.make_message(offset, None, partition, shop.make_timestamp(day))
        for partition, offset, day in positions
    ]
    assert_same_rows(
        traffic.find_offset_gaps(shop.make_df(spark, TOPIC_MESSAGES, rows)),
        [
            (0, 7, 7, 1, shop.make_timestamp(8), shop.make_timestamp(7)),
            (
                0,
                9,
                2**40 - 1,
                2**40 - 9,
                shop.make_timestamp(7),
                shop.make_timestamp(6),
            ),
        ],
    )


def test_landing_lag_handles_multiple_batches_and_missing_invoice_dates(spark):
    first_batch_ts = shop.make_timestamp(0, 3600.9)
    second_batch_ts = shop.make_timestamp(0, 7200)
    lines_df = make_lines_df(
        spark,
        "landed invoice_date",
        (first_batch_ts, "2024-01-01 00:00:00"),
        (first_batch_ts, "2024-01-01 01:00:10"),
        (second_batch_ts, "2024-01-01 00:59:59"),
        (second_batch_ts, "2024-01-01 01:59:59"),
        (second_batch_ts, "1/1/24"),
    ).union(
        shop.make_df(
            spark,
            LANDED_LINES,
            [shop.make_line(9, shop.make_timestamp(1), **shop.NULL_LINE)],
        )
    )
    assert_same_rows(
        traffic.landing_lag_by_day(lines_df),
        [
            (date(2024, 1, 1), 5, 2, 3, 0, 4, 1, 1800.5, 3601),
            (date(2024, 1, 2), 1, 1, 1, 1, 0, 0, None, None),
        ],
    )


def test_rule_coverage_reflects_inclusive_and_exclusive_thresholds(spark):
    lines_df = make_lines_df(
        spark, "quantity unit_price", (2, 25.0), (2, 25.0), (1, 60.0), (None, 1.0)
    )
    coverage_df = sales.compute_rule_coverage(lines_df, shop.BUNDLE)
    assert_same_rows(
        coverage_df.filter("rule IN ('customer_type', 'lifecycle_stage')"),
        [
            ("customer_type", "Regular Shopper", 3, 160.0),
            ("lifecycle_stage", "Acquisition", 2, 100.0),
            ("lifecycle_stage", "Development", 1, 60.0),
        ],
    )


def test_backtest_counts_only_post_cutoff_purchases_by_existing_customers(spark):
    before_cutoff = shop.make_timestamp(1)
    after_cutoff = shop.make_timestamp(9)
    lines_df = make_lines_df(
        spark,
        "customer_id landed quantity unit_price",
        ("loyal", shop.make_timestamp(0), 1, 1.0),
        ("loyal", before_cutoff, 1, 30.0),
        ("loyal", after_cutoff, 2, 5.0),
        ("returner", before_cutoff, 1, 30.0),
        ("returner", after_cutoff, -1, 30.0),
        ("newcomer", after_cutoff, 1, 99.0),
    )
    assert_same_rows(
        customers.backtest_retention(lines_df, shop.BUNDLE, shop.make_timestamp(5)),
        [(0, "Low", 2, 0.85, 0.5, (0.15**2 + 0.85**2) / 2, -20.0)],
    )


def test_latest_line_is_selected_by_timestamp_then_id_without_sorting(spark):
    later_ts = datetime(2024, 3, 1, tzinfo=timezone.utc)
    earlier_ts = later_ts - timedelta(microseconds=1)
    rows = [
        shop.make_line(
            2**63 - 1, earlier_ts, country="Chile", quantity=1, unit_price=900.0
        ),
        shop.make_line(
            -(2**63), later_ts, country="Peru", quantity=1, unit_price=900.0
        ),
        shop.make_line(1 - 2**63, later_ts, country=None, quantity=1, unit_price=1.0),
    ]
    lines_df = shop.make_df(spark, LANDED_LINES, rows)
    profiles_df = customers.customer_profiles(lines_df, shop.BUNDLE)
    assert_same_rows(
        profiles_df.select("last_seen", "latest_churn_risk"), [(later_ts, "High")]
    )
    (report_row,) = collect_dicts(customers.retention_worklist(lines_df, shop.BUNDLE))
    assert (report_row["country"], report_row["revenue"]) == (None, 1801.0)
    backtest_df = customers.backtest_retention(lines_df, shop.BUNDLE, later_ts)
    assert "Sort" not in get_physical_plan(profiles_df) + get_physical_plan(backtest_df)
