"""Tests for SQL expressions: money, numeric strings, timestamps, literals and decision tables."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest

from tests.support.frames import collect_dicts
from tests.support.shop import make_timestamp
from tillwise.functions import money, times, values
from tillwise.functions.decisions import OTHERWISE, DecisionTable
from tillwise.functions.sql import columns, literal
from tillwise.session import create_local_dataframe


def evaluate_expression(spark, expression, data_type, inputs):
    df = create_local_dataframe(spark, enumerate(inputs), f"i int, x {data_type}")
    result_df = df.repartition(2).selectExpr("i", f"{expression} AS y")
    return [row["y"] for row in collect_dicts(result_df, "i")]


def assert_expression_results(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases)))
        == cases
    )


def test_rounding_uses_exact_binary_value(spark):
    cases = {
        2.675: 2.67,
        2.665: 2.67,
        0.125: 0.12,
        0.375: 0.38,
        1.005: 1.0,
        -2.675: -2.67,
    }
    unchanged = {x: x for x in (None, math.inf, 1e300, 0.0)}
    assert_expression_results(
        spark, money.round_to_cents("x"), "double", cases | unchanged
    )


def test_rounding_matches_python_near_half_cent_boundaries(spark):
    rng = random.Random(1)
    midpoints = [
        (rng.randrange(10 ** rng.randint(1, 17)) + 0.5) / 100 for _ in range(20_000)
    ]
    amounts = [
        math.nextafter(mid, target)
        for mid in midpoints
        for target in (0, mid, math.inf)
    ]
    amounts += [-thousandths / 1000 for thousandths in range(20_000)]
    rounded = evaluate_expression(spark, money.round_to_cents("x"), "double", amounts)
    assert rounded == [round(amount, 2) for amount in amounts]


def test_totals_are_exact_regardless_of_grouping(spark):
    rng = random.Random(2)
    amounts = [rng.uniform(-1, 1) * 10 ** rng.randint(0, 11) for _ in range(3000)]
    expected = float(sum(Decimal(f"{amount:.2f}") for amount in amounts))
    df = create_local_dataframe(
        spark, enumerate([*amounts, None, 1e200, -1e200]), "i int, x double"
    )
    partial_df = df.groupBy(*columns(g="i % 7")).agg(*columns(part=money.subtotal("x")))
    merged_df = partial_df.groupBy(*columns(h="g % 2")).agg(
        *columns(part=money.merge_subtotals("part"))
    )
    assert df.selectExpr(money.total("x")).first()[0] == expected
    assert merged_df.selectExpr(money.grand_total("part")).first()[0] == expected


@pytest.mark.parametrize("middle", [1e14, 9e13 + 0.375, -(2.0**47) - 0.125, 0.01])
def test_large_amounts_cancel_exactly_in_any_order(spark, middle):
    orders = enumerate(
        permutations([1e30, middle, -1e30, 2.0**100, -(2.0**99), -(2.0**99)])
    )
    df = create_local_dataframe(
        spark, ((i, x) for i, order in orders for x in order), "i int, x double"
    )
    totals_df = df.groupBy("i").agg(*columns(total=money.total("x")))
    assert {row["total"] for row in collect_dicts(totals_df)} == {round(middle, 2)}


def test_total_handles_empty_input_and_extreme_amounts(spark):
    df = create_local_dataframe(spark, [[1e300], [0.01]], "x double")
    assert df.selectExpr(money.total("x")).first()[0] == 1e300
    assert df.filter("x < 0").selectExpr(money.total("x")).first()[0] == 0


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid = {"3": 3, " 3 ": 3, " -2.5\n": -2.5, "+.5": 0.5, "4.": 4, "1E2": 100}
    invalid = [
        "1d",
        "2f",
        "0x10",
        "2,50",
        "NaN",
        "Infinity",
        "",
        ".",
        "1e",
        "1 2",
        "٣",
        None,
    ]
    assert_expression_results(
        spark, values.parse_number("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_numbers_are_formatted_without_scientific_notation(spark):
    fractions = {2.5: "2.5", -1e-7: "-0.0000001", 12345678.9: "12345678.9", None: None}
    integers = {13085.0: "13085", 200031007.0: "200031007", 1e21: "1" + "0" * 21}
    assert_expression_results(
        spark, values.format_plain_decimal("x"), "double", fractions | integers
    )
    with_point = {number: f"{text}.0" for number, text in integers.items()}
    assert_expression_results(
        spark,
        values.format_plain_decimal("x", keep_point=True),
        "double",
        fractions | with_point,
    )


def test_day_and_month_truncation_uses_utc(spark):
    days = {
        make_timestamp(31): date(2024, 2, 1),
        make_timestamp(31, -0.001): date(2024, 1, 31),
    }
    days[make_timestamp(-19723, -0.5)] = date(1969, 12, 31)
    assert_expression_results(spark, times.utc_day("x"), "timestamp", days)
    months = {timestamp: day.replace(day=1) for timestamp, day in days.items()}
    assert_expression_results(spark, times.utc_month("x"), "timestamp", months)


def test_parse_sale_timestamp_rejects_invalid_values_and_formats(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    invalid += [" 2024-01-01 00:00:00", "2024-01-01 00:00:00.0"]
    cases = {"2024-03-10 02:30:00": make_timestamp(69, 9000)} | dict.fromkeys(invalid)
    assert_expression_results(spark, times.parse_sale_timestamp("x"), "string", cases)


def test_parse_iso_timestamp(spark):
    valid = [
        "2024-01-02T00:00:00Z",
        "2024-01-02T02:00:00.000+02:00",
        "2024-01-02T00:00:00",
    ]
    cases = dict.fromkeys(valid, make_timestamp(1)) | dict.fromkeys(
        ["2024", "now", "2024-13-01T00:00:00Z"]
    )
    assert_expression_results(spark, times.parse_iso_timestamp("x"), "string", cases)


def test_date_serials_are_rounded_to_the_second(spark):
    cases = {
        0.0: datetime(1899, 12, 30),
        45361 + 2.5 / 24: datetime(2024, 3, 10, 2, 30),
        45292.999999: datetime(2024, 1, 2),
    }
    out_of_range = dict.fromkeys([3e6, -1e300, math.inf])
    assert_expression_results(
        spark, times.from_date_serial("x"), "double", cases | out_of_range
    )


def test_sql_literals_round_trip(spark):
    originals = [
        "it's \\ ${spark.master} é\n",
        0.85,
        -5e-324,
        math.inf,
        -7,
        True,
        None,
        [[1.5]],
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, originals)).first()) == originals
    )


def test_decision_table_uses_first_matching_rule(spark):
    table = DecisionTable(
        ["size"], {"{n} > 9": ["L"], "{n} > 4": ["M"], OTHERWISE: ["S"]}
    )
    assert_expression_results(
        spark, table.sql("size", n="x"), "int", {10: "L", 9: "M", 4: "S"}
    )


@pytest.mark.parametrize(
    "rows", [{"{n} > 1": ["L"]}, {"{n} > 1": ["L", "XL"], OTHERWISE: ["S"]}]
)
def test_malformed_decision_tables_are_rejected(rows):
    with pytest.raises(ValueError):
        DecisionTable(["size"], rows)
