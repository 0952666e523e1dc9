"""Tests for scoring rule thresholds, response schemas, and the side outputs of batch jobs."""

import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import shop
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    tuples,
)
from tillwise.bundle import Bundle, Metrics, Model, Scaler, UnusableBundleError
from tillwise.jobs import score, upkeep
from tillwise.jobs.audiences import write_audiences
from tillwise.operators import requests, scoring
from tillwise.operators.replays import mark_replays
from tillwise.plans import scoring as queries
from tillwise.reports.models import compute_model_agreement
from tillwise.session import create_local_dataframe
from tillwise.sources.tables import (
    INVOICE_LINES,
    LANDED_LINES,
    SCORE_REQUESTS,
    TOPIC_MESSAGES,
)
from tillwise.sources.versioned import VersionedTable

IDENTITY_SCALER = Scaler((0.0, 0.0), (1.0, 1.0))


def make_purchases_df(spark, purchases):
    df = create_local_dataframe(spark, purchases, "quantity double, price double")
    return df.selectExpr("*", "quantity * price AS purchase_value")


def make_requests_df(spark, *request_specs):
    rows = [
        (index, shop.BASE_TIMESTAMP, *request)
        for index, request in enumerate(request_specs)
    ]
    return shop.make_df(spark, SCORE_REQUESTS, rows)


def test_labels_at_thresholds(spark):
    # Expected first word of each label: tier, pattern, price band, volume band, stage, persona, upsell.
    cases = {
        (5, 10.5): "Regular Standard Budget Low Development Average Medium",
        (3, 25): "Regular Standard Budget Low Development Average Medium",
        (5, 10): "Regular Standard Budget Low Acquisition Average Low",
        (2, 100): "Premium Premium Mid-range Low Development Average Medium",
        (20, 50): "VIP Standard Mid-range Medium Growth High High",
        (21, 9): "Regular Bulk Budget High Development Value Medium",
        (11, 101): "VIP High-Value Premium Medium VIP/Loyalty High High",
        (5, 101): "Premium Standard Premium Low Growth Quality High",
        (1, 2.5): "Budget Standard Budget Low Acquisition Average Low",
        (-2, 60): "Budget Premium Mid-range Low Acquisition Average Low",
    }
    clustered_df = scoring.with_cluster(make_purchases_df(spark, cases), shop.BUNDLE)
    label_columns = [
        "customer_type",
        "purchase_pattern",
        "price_category",
        "quantity_category",
    ]
    label_columns += ["lifecycle_stage", "marketing_persona", "upsell_potential"]
    actual = {
        (row["quantity"], row["price"]): " ".join(
            row[column].split()[0] for column in label_columns
        )
        for row in collect_dicts(
            scoring.with_segment(scoring.with_recommendation(clustered_df))
        )
    }
    assert actual == cases


def test_lifetime_values_at_thresholds(spark):
    cases = [
        (0, 100, 0.85, 382.5, 1200, 2601, "Low", "Bronze", "Low", "3% of CLV"),
        (0, 20, 0.75, 47.25, 240, 405, "High", "Bronze", "Low", "2% of CLV"),
        (0, 1000, 0.9, 5265, 12000, 29160, "Low", "Platinum", "High", "15% of CLV"),
        (1, 25, 0.7, 49, 200, 294, "Medium", "Bronze", "Low", "2% of CLV"),
        (
            1,
            1200,
            0.7 + 0.1,
            4032,
            9600,
            18432,
            "Very Low",
            "Platinum",
            "High",
            "15% of CLV",
        ),
        (2, 500, 0.6, 960, 3000, 3240, "High", "Silver", "Medium", "9% of CLV"),
        (2, 600, 0.65, 1622.4, 3600, 4563, "Medium", "Gold", "High", "15% of CLV"),
        (7, -120, 0.5, -134.4, -720, -540, "High", "Bronze", "Low", "2% of CLV"),
        (
            0,
            math.inf,
            0.95,
            *[math.inf] * 3,
            "Very Low",
            "Platinum",
            "High",
            "15% of CLV",
        ),
    ]
    schema = "customer_cluster int, purchase_value double"
    input_df = create_local_dataframe(spark, (case[:2] for case in cases), schema)
    actual_df = scoring.with_lifetime_value(input_df).select(
        *input_df.columns,
        "retention_probability",
        "estimated_clv",
        "annual_value_estimate",
        "three_year_value",
        "churn_risk",
        "value_tier",
        "investment_priority",
        "marketing_budget_allocation",
    )
    assert tuples(actual_df) == tuples(cases)


def test_cluster_assignment_preserves_ids_and_breaks_ties_by_lowest_id(spark):
    model = Model("m", {9: (0.0, 0.0), 4: (2.0, 0.0)}, Metrics(3, 0.5, ""))
    purchases_df = make_purchases_df(spark, [(1, 0), (-3, 4)])
    clustered_df = scoring.with_cluster(purchases_df, Bundle(IDENTITY_SCALER, (model,)))
    actual_df = clustered_df.select("customer_cluster", "cluster_center", "distance")
    assert tuples(actual_df) == [(4, [2, 0], 1), (9, [0, 0], 5)]


def test_scoring_fails_without_a_usable_model(spark):
    purchases_df = make_purchases_df(spark, [(1, 1)])
    unscored_bundle = replace(shop.BUNDLE, models=shop.BUNDLE.models[2:])
    with pytest.raises(UnusableBundleError):
        scoring.with_cluster(purchases_df, unscored_bundle)
    with pytest.raises(UnusableBundleError):
        scoring.with_cluster(purchases_df, unscored_bundle, "model_1")


def test_responses_are_nested(spark):
    (row,) = collect_dicts(
        scoring.with_responses(make_purchases_df(spark, [(1, 2.675)]), shop.BUNDLE)
    )
    field_counts = {
        f"{response}.{name}": len(value)
        for response in scoring.RESPONSES
        for name, value in row[response].items()
        if isinstance(value, dict)
    }
    assert field_counts == {
        "recommendation.current_purchase": 3,
        "segment.segment_analysis": 6,
        "segment.business_metrics": 4,
        "segment.marketing_strategy": 3,
        "lifetime_value.lifetime_value_prediction": 4,
        "lifetime_value.retention_metrics": 4,
        "lifetime_value.business_recommendations": 4,
    }
    expected_purchase = {"quantity": 1, "price": 2.675, "total_value": 2.67}
    assert row["recommendation"]["current_purchase"] == expected_purchase


def test_model_missing_from_bundle_predicts_null_cluster(spark):
    requests_df = make_requests_df(
        spark, ("/predict/model3", '{"quantity": true, "price": " 2 "}')
    )
    (row,) = requests.answer_requests(
        requests_df, replace(shop.BUNDLE, models=shop.BUNDLE.models[:2])
    ).collect()
    assert row.prediction.asDict(recursive=True) == {
        "model": "model_3",
        "cluster": None,
        "input": {"quantity": 1, "price": 2},
        "silhouette_score": None,
    }


def test_scoring_prunes_columns_and_avoids_shuffle(spark, sample_tables):
    plan = get_physical_plan(queries.clv_parameters(spark, sample_tables))
    assert "Exchange" not in plan and "Join" not in plan
    assert "ReadSchema: struct<line_id:bigint,quantity:int,unit_price:double>" in plan
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unit_price)]" in plan


def test_rejected_requests_are_quarantined_with_body_and_reason(spark, tmp_path):
    endpoint = scoring.SEGMENT.endpoint
    valid_body = '{"quantity": 1, "price": 2}'
    requests_df = make_requests_df(
        spark, (endpoint, valid_body), (endpoint, '{"quantity": 1}'), ("/other", None)
    )
    table = score.score_requests(
        requests_df, scoring.SEGMENT, shop.BUNDLE, str(tmp_path)
    )
    assert table.read("responses").columns == [
        "request_id",
        "received_at",
        "endpoint",
        "segment",
    ]
    rejected_row = (1, shop.BASE_TIMESTAMP, endpoint, '{"quantity": 1}', "bad_price")
    assert tuples(table.read("quarantine")) == [rejected_row]


def test_rerun_overwrites_scored_and_quarantined_lines(spark, tmp_path):
    valid_row = shop.make_line(1)
    invalid_row = shop.make_line(2, unit_price=math.nan)
    for rows in (
        [shop.make_line(8), shop.make_line(9, quantity=None)],
        [valid_row, invalid_row],
    ):
        table = score.score_lines(
            shop.make_df(spark, LANDED_LINES, rows), shop.BUNDLE, str(tmp_path)
        )
    assert_same_rows(table.read("scored").drop(*scoring.RESPONSES), [valid_row])
    assert_same_rows(table.read("quarantine"), [invalid_row])


def test_scoring_limits_files_per_task(spark, tmp_path):
    input_dir = tmp_path / "lines"
    output_dir = str(tmp_path / "scored")
    for line_id in range(24):
        shop.write_table(
            input_dir / f"{line_id}.parquet", LANDED_LINES, [shop.make_line(line_id)]
        )
    lines_df = LANDED_LINES.read(spark, str(input_dir))
    scored_df = score.score_lines(lines_df, shop.BUNDLE, output_dir).read("scored")
    assert tuples(scored_df.select("line_id")) == [(line_id,) for line_id in range(24)]
    assert max(pq.read_metadata(file).num_rows for file in scored_df.inputFiles()) <= 2


def test_scored_files_have_parquet_statistics_only_for_input_columns(spark, tmp_path):
    lines = [
        shop.make_line(1, quantity=1, unit_price=1.0),
        shop.make_line(2, quantity=1, unit_price=5000.0),
    ]
    table = score.score_lines(
        shop.make_df(spark, LANDED_LINES, lines), shop.BUNDLE, str(tmp_path)
    )
    row_group = pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0)
    column_chunks = map(row_group.column, range(row_group.num_columns))
    columns_with_stats = [
        chunk.path_in_schema for chunk in column_chunks if chunk.is_stats_set
    ]
    scored_df = table.read("scored")
    assert columns_with_stats == scored_df.drop(*scoring.RESPONSES).columns
    vip_df = scored_df.filter("recommendation.customer_type = 'VIP Customer'")
    assert tuples(vip_df.select("line_id")) == [(2,)]


def test_upsert_is_idempotent(spark, odd_tables, tmp_path):
    lines_df = LANDED_LINES.load(spark, odd_tables)
    score.upsert_scores(lines_df, shop.BUNDLE, str(tmp_path), "model_1")
    merged_rows = tuples(
        score.upsert_scores(lines_df, shop.BUNDLE, str(tmp_path)).read()
    )
    rerun_table = score.upsert_scores(lines_df, shop.BUNDLE, str(tmp_path))
    assert (rerun_table.version, tuples(rerun_table.read())) == (2, merged_rows)


def test_upsert_preserves_unmatched_target_rows(spark, tmp_path):
    initial_rows = [
        shop.make_line(1),
        shop.make_line(2),
        shop.make_line(3, shop.make_timestamp(40)),
    ]
    score.upsert_scores(
        shop.make_df(spark, LANDED_LINES, initial_rows), shop.BUNDLE, str(tmp_path)
    )
    updates_df = shop.make_df(
        spark, LANDED_LINES, [shop.make_line(2, quantity=50), shop.make_line(4)]
    )
    merged_df = score.upsert_scores(updates_df, shop.BUNDLE, str(tmp_path)).read()
    actual_df = merged_df.selectExpr(
        "line_id", "table_version", "previous_clv IS NOT NULL"
    )
    assert tuples(actual_df) == [
        (1, 1, False),
        (2, 2, True),
        (3, 1, False),
        (4, 2, False),
    ]


def test_upsert_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.operators.joins.TASK_ROWS", 100)
    lines_df = shop.make_df(
        spark, LANDED_LINES, [shop.make_line(line_id) for line_id in range(800)]
    )
    score.upsert_scores(lines_df.filter("line_id < 400"), shop.BUNDLE, str(tmp_path))
    merged_df = score.upsert_scores(lines_df, shop.BUNDLE, str(tmp_path)).read()
    expected = [(line_id, 1 if line_id < 400 else 2) for line_id in range(800)]
    assert tuples(merged_df.select("line_id", "table_version")) == expected
    assert (
        max(pq.read_metadata(file).num_rows for file in merged_df.inputFiles()) <= 100
    )


def test_mark_replays_shuffles_lines_once(spark, odd_tables, as_if_large):
    plan_tree = get_physical_plan(
        mark_replays(LANDED_LINES.load(spark, odd_tables))
    ).split("\n\n")[0]
    operators = ("Scan parquet", "Scan ExistingRDD", "Join", "Exchange")
    assert [plan_tree.count(operator) for operator in operators] == [2, 1, 1, 2]


def test_incomplete_lines_are_quarantined_with_missing_column_names(spark, tmp_path):
    complete_row = (
        "1",
        "A",
        "",
        1.5,
        shop.BASE_TIMESTAMP.replace(tzinfo=None),
        2.0,
        7.0,
        " ",
    )
    incomplete_row = (None, *complete_row[1:5], math.nan, *complete_row[6:])
    raw_df = shop.make_df(
        spark, INVOICE_LINES, [complete_row, complete_row, incomplete_row]
    )
    table = upkeep.quarantine_incomplete(raw_df, str(tmp_path))
    assert_same_rows(table.read("complete"), [complete_row, complete_row])
    assert_same_rows(
        table.read("quarantine"), [(*incomplete_row, "invoice_no,unit_price")]
    )


def test_malformed_messages_are_quarantined_with_payload(spark, tmp_path):
    # The second payload is synthetic and deliberately malformed.
    rows = [shop.make_message(1, shop.payload()), shop.make_message(2, b"\xff{")]
    table = upkeep.quarantine_messages(
        shop.make_df(spark, TOPIC_MESSAGES, rows), str(tmp_path)
    )
    assert tuples(table.read("quarantine")) == [
        (0, 2, "broken", 2, shop.BASE_TIMESTAMP, b"\xff{")
    ]


def test_drop_replays_separates_replays_and_is_idempotent(
    spark, tmp_path, at_both_sizes
):
    later_ts = shop.make_timestamp(1)
    originals = [
        shop.make_line(1, unit_price=0.0),
        shop.make_line(2, unit_price=0.0),
        shop.make_line(3, **shop.NULL_LINE),
    ]
    # These two distinct records have a hash collision because hashing skips nulls.
    originals += [shop.make_line(4, invoice_no=None, stock_code="X")]
    originals += [shop.make_line(5, later_ts, invoice_no="X", stock_code=None)]
    originals += [shop.make_line(6, later_ts, **shop.NULL_LINE)]
    replays = [shop.make_line(0, later_ts, unit_price=-0.0)]
    table = upkeep.drop_replays(
        shop.make_df(spark, LANDED_LINES, originals + replays), f"{tmp_path}/1"
    )
    assert_same_rows(table.read("kept"), [(*row, int(row[0] < 3)) for row in originals])
    assert_same_rows(table.read("replays"), replays)
    rerun_table = upkeep.drop_replays(
        table.read("kept").drop("replay_count"), f"{tmp_path}/2"
    )
    assert rerun_table.read("replays").collect() == []


def test_audiences_list_each_known_customer_once_per_tone(spark, tmp_path):
    rows = [
        shop.make_line(1),
        shop.make_line(2, quantity=30),
        shop.make_line(3, customer_id=""),
    ]
    write_audiences(shop.make_df(spark, LANDED_LINES, rows), str(tmp_path))
    channels = ["Email", "Website", "Social Media", "SMS", "App Notifications"]
    expected = [("13085.0", "Value-focused", channel) for channel in channels]
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), expected)


def test_model_agreement_with_different_cluster_counts(spark):
    k2_model = Model("a", {5: (1.0, 2.5), 8: (12.0, 2.5)})
    k3_model = Model("b", {8: (1.0, 2.5), 5: (10.0, 2.5), 1: (14.0, 2.5)})
    rows = [shop.make_line(i, quantity=q) for i, q in enumerate([1, 1, 10, 10, 14])]
    actual_df = compute_model_agreement(
        shop.make_df(spark, LANDED_LINES, rows),
        Bundle(IDENTITY_SCALER, (k3_model, k2_model)),
    )
    assert_same_rows(actual_df, [("a", "b", 5, 0.0, 0.8, 6 / 11)])
