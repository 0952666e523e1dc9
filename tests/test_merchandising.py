"""Tests for returns, baskets and cohorts against brute-force and hand-computed results."""

import math
import random
from collections import defaultdict
from datetime import datetime

from tests.support import shop
from tests.support.frames import assert_same_rows, count_shuffled_rows
from tillwise.jobs import merchandising
from tillwise.operators.baskets import recommend_from_rules, mine_association_rules
from tillwise.operators.returns import match_returns
from tillwise.reports.customers import compute_cohort_metrics
from tillwise.session import materialize
from tillwise.sources.tables import LANDED_LINES


def make_lines_df(spark, *overrides):
    return shop.make_df(
        spark,
        LANDED_LINES,
        [shop.make_line(n, **row) for n, row in enumerate(overrides)],
    )


def compute_expected_fifo_matches(lines):
    """Compute FIFO return matches and the remaining units per sale with a sequential loop."""
    sales_by_key = defaultdict(list)
    matches = []
    remaining = {}
    ordered = sorted(
        enumerate(lines), key=lambda t: (t[1]["invoice_date"], t[1]["quantity"] < 0)
    )
    for line_id, line in ordered:
        match_key = (line["customer_id"], line["stock_code"])
        unmatched_units = -line["quantity"]
        invoice_date = datetime.fromisoformat(line["invoice_date"]).date()
        if unmatched_units < 0:
            sales_by_key[match_key].append((line_id, invoice_date, line["unit_price"]))
            remaining[line_id] = -unmatched_units
        for sale_id, sale_date, price in sales_by_key[match_key]:
            if (units := min(unmatched_units, remaining[sale_id])) > 0:
                days_held = (invoice_date - sale_date).days
                matches.append(
                    (line_id, sale_id, *match_key, units, units * price, days_held)
                )
                unmatched_units, remaining[sale_id] = (
                    unmatched_units - units,
                    remaining[sale_id] - units,
                )
        if unmatched_units > 0:
            matches.append((line_id, None, *match_key, unmatched_units, None, None))
    return matches, remaining


def test_returns_match_sales_in_fifo_order(spark, tmp_path, at_both_sizes):
    rng = random.Random(3)
    lines = [
        {
            "invoice_no": str(i),
            "customer_id": rng.choice(["hot"] * 6 + ["a", "A", "b", "c"]),
            "stock_code": rng.choice(["mug"] * 4 + ["jug"]),
            "quantity": rng.choice([-9, -3, -2, -1, 0, 1, 2, 3, 9]),
            "unit_price": rng.choice([0.0, 1.5, -2.0]),
            "invoice_date": f"{shop.make_timestamp(seconds=rng.randrange(60) * 40_000):%Y-%m-%d %H:%M:%S}",
        }
        for i in range(600)
    ]
    lines += [
        lines[0] | {"stock_code": "huge", "quantity": q} for q in (2**31 - 1, -(2**31))
    ]
    invalid_lines = [
        {"customer_id": ""},
        {"stock_code": None},
        {"unit_price": math.nan},
    ]
    invalid_lines += [{"invoice_date": "2024-02-30 00:00:00"}]
    replayed_lines = [line | {"landed": shop.make_timestamp(1)} for line in lines[:50]]
    lines_df = make_lines_df(spark, *lines, *invalid_lines, *replayed_lines)
    table = merchandising.write_net_sales(lines_df, str(tmp_path))
    expected_matches, expected_remaining = compute_expected_fifo_matches(lines)
    assert_same_rows(table.read("matches"), expected_matches)
    assert_same_rows(
        table.read("sales").select("line_id", "units_left"), expected_remaining.items()
    )


def test_sales_without_returns_are_not_materialized_or_shuffled(
    spark, settings, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tillwise.operators.returns.materialize", spy_materialize)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales = [{"customer_id": str(i), "quantity": 3} for i in range(400)]
    matches_df, sales_df = match_returns(
        make_lines_df(spark, *sales, {"customer_id": "7", "quantity": -2})
    )
    assert max(df.count() for df in materialized_dfs) < 20
    assert count_shuffled_rows(sales_df) < 20
    assert_same_rows(
        matches_df.select("return_line_id", "sale_line_id", "units"), [(400, 7, 2)]
    )
    expected_remaining = [(i, 1 if i == 7 else 3) for i in range(400)]
    assert_same_rows(sales_df.select("line_id", "units_left"), expected_remaining)


def test_writes_association_rules_and_basket_offers(spark, tmp_path, at_both_sizes):
    baskets = {"1": "ABB", "2": "ABC", "3": "ABC", "4": "AC", "5": "D", "": "BC"}
    sales = [
        {"invoice_no": invoice, "stock_code": product, "customer_id": f"c{invoice}"}
        for invoice, products in baskets.items()
        for product in products
    ]
    return_line = {
        "invoice_no": "4",
        "stock_code": "B",
        "customer_id": "c4",
        "quantity": -1,
    }
    table = merchandising.write_basket_offers(
        make_lines_df(spark, *sales, return_line), str(tmp_path)
    )
    from_a, to_a = (3, 0.75, 1.25), (3, 1.0, 1.25)
    rules = [
        ("A", "B", *from_a),
        ("A", "C", *from_a),
        ("B", "A", *to_a),
        ("C", "A", *to_a),
    ]
    assert_same_rows(table.read("rules"), rules)
    offers = [
        ("c1", 1, "C", "A", *from_a),
        ("c4", 1, "B", "A", *from_a),
        ("c", 1, "A", "B", *to_a),
    ]
    assert_same_rows(table.read("offers"), offers)


def test_product_pairs_and_recommendation_candidates_are_not_shuffled(spark):
    products = [f"p{i:02}" for i in range(60)]
    sales = [
        {"invoice_no": n, "stock_code": p, "customer_id": ""}
        for n in "123"
        for p in products
    ]
    sales += [
        {"invoice_no": "", "stock_code": p, "customer_id": f"has {p}"} for p in products
    ]
    lines_df = make_lines_df(spark, *sales)
    rules_df = mine_association_rules(lines_df)
    assert count_shuffled_rows(rules_df) <= 2 * len(sales)
    assert_same_rows(
        rules_df, [(a, b, 3, 1.0, 1.0) for a in products for b in products if a != b]
    )

    offers_df = recommend_from_rules(lines_df, materialize(rules_df))
    assert count_shuffled_rows(offers_df) <= 2 * len(products)
    expected = [
        (f"has {purchased}", rank, recommended, purchased, 3, 1.0, 1.0)
        for purchased in products
        for rank, recommended in enumerate(
            [p for p in products if p != purchased][:5], 1
        )
    ]
    assert_same_rows(offers_df, expected)


def test_cohort_metrics_include_months_when_only_other_cohorts_are_active(spark):
    def make_transaction(customer_id, month, quantity):
        date = f"{month}-15 12:00:00"
        return dict(
            customer_id=customer_id,
            invoice_date=date,
            quantity=quantity,
            unit_price=1.0,
        )

    lines_df = make_lines_df(
        spark,
        make_transaction("a", "2023-11", -5),
        make_transaction("a", "2023-12", 4),
        make_transaction("b", "2023-12", 2),
        make_transaction("c", "2024-01", 7),
        make_transaction("a", "2024-03", -1),
        make_transaction("b", "2024-03", 3),
        make_transaction("only returns", "2024-02", -1),
    )
    assert_same_rows(
        compute_cohort_metrics(lines_df),
        [
            ("2023-12", "2023-12", 0, 2, 2, 1.0, 6.0, 3.0),
            ("2023-12", "2024-01", 1, 2, 0, 0.0, 0.0, 3.0),
            ("2023-12", "2024-03", 3, 2, 1, 0.5, 2.0, 4.0),
            ("2024-01", "2024-01", 0, 1, 1, 1.0, 7.0, 7.0),
            ("2024-01", "2024-03", 2, 1, 0, 0.0, 0.0, 7.0),
        ],
    )
