"""Tests that streaming matches batch results regardless of arrival order, batch boundaries and restarts."""

import math
import random
from pathlib import Path

import numpy as np
import pytest

from tests.support import brute_force, shop
from tests.support.frames import assert_same_rows, collect_dicts, run_sql, tuples
from tillwise.bundle import Bundle, UnusableBundleError
from tillwise.jobs.train import train_from_folder
from tillwise.operators.records import (
    FIELD_NAMES,
    TOPIC_POSITION_COLUMNS,
    decode_messages,
)
from tillwise.operators.requests import answer_requests
from tillwise.plans import shared_sql as sql
from tillwise.plans import streams
from tillwise.reports.models import build_bundle_table
from tillwise.sources.bundles import (
    load_latest_bundle_version,
    save_bundle,
    load_served_bundle,
)
from tillwise.sources.landed import stream_lines, list_files
from tillwise.sources.tables import LANDED_LINES, SCORE_REQUESTS, TOPIC_MESSAGES
from tillwise.sources.topics import FolderTopic, parse_topic
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming import centers, landing, live, scoring, totals

EDGE_CASE_ROWS = shop.make_edge_case_rows()
DECODED_MESSAGES_SQL = f"WITH {sql.MESSAGES} SELECT topic_partition, topic_offset, {sql.RECORD_COLUMNS} FROM messages"


def delete_last_commit(checkpoint_dir):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Provide a runner that streams shuffled edge cases in two batches, replays one, and returns the output path."""

    def run(table, start_query):
        rows = random.Random(5).sample(
            EDGE_CASE_ROWS[table.name], len(EDGE_CASE_ROWS[table.name])
        )
        source_dir, output_dir, checkpoint_dir = (
            tmp_path / name for name in ("source", "output", "progress")
        )

        def run_once():
            stream_df = table.follow(spark, str(source_dir))
            start_query(
                stream_df, str(output_dir), str(checkpoint_dir), None
            ).awaitTermination()

        shop.write_table(source_dir / "1.parquet", table, rows[::2])
        run_once()
        delete_last_commit(checkpoint_dir)
        shop.write_table(source_dir / "2.parquet", table, rows[1::2])
        run_once()
        run_once()
        return str(output_dir)

    return run


def bind_bundle(start_query):
    return lambda stream_df, *args: start_query(stream_df, shop.BUNDLE, *args)


def test_landing_writes_every_message(spark, filled_tables):
    landed_df = streams.land_transaction_stream(spark, filled_tables)
    assert_same_rows(
        landed_df.drop("processed_time"), run_sql(DECODED_MESSAGES_SQL, filled_tables)
    )
    assert landed_df.filter(
        "(now() - processed_time < INTERVAL '10' MINUTE) IS NOT TRUE"
    ).isEmpty()


def test_landing_resumes_and_ignores_uncommitted_files(spark, run_roughly, odd_tables):
    output_dir = run_roughly(TOPIC_MESSAGES, landing.start_landing)
    shop.write_files(Path(output_dir), {"part-of-a-failed-batch.json": shop.payload()})
    landed_df = landing.read_landed(spark, output_dir)
    assert_same_rows(
        landed_df.select(*TOPIC_POSITION_COLUMNS, *FIELD_NAMES),
        run_sql(DECODED_MESSAGES_SQL, odd_tables),
    )
    assert landed_df.select("processed_time").distinct().count() == 2
    listed_files = collect_dicts(list_files(spark, output_dir))
    assert sum(file["record_count"] for file in listed_files) == len(
        EDGE_CASE_ROWS["topic_messages"]
    )
    assert all(file["file_path"].startswith("part-0") for file in listed_files)


def test_decode_messages_preserves_numeric_literals(spark):
    cases = {
        '{"CustomerID": 200031007.0, "StockCode" : 1.50}': (
            "200031007.0",
            "1.50",
            None,
        ),
        '{"CustomerID": "2.5", "x": {"CustomerID": 7.0}, "StockCode": -1e3}': (
            "2.5",
            "-1e3",
            None,
        ),
        '{"UnitPrice": "+INF"}': (None, None, None),
        '{"UnitPrice": "+Infinity"}': (None, None, None),
        '{"UnitPrice": -Infinity}': (None, None, -math.inf),
        '{"UnitPrice": 1e999}': (None, None, math.inf),
    }
    messages_df = shop.make_df(
        spark, TOPIC_MESSAGES, [shop.make_message(*pair) for pair in enumerate(cases)]
    )
    decoded_df = decode_messages(messages_df)
    actual_df = decoded_df.select(
        "topic_offset", "customer_id", "stock_code", "unit_price"
    )
    assert [row[1:] for row in tuples(actual_df)] == list(cases.values())


def test_landing_splits_backlog_into_micro_batches(spark, tmp_path):
    for offset in range(3):
        rows = [shop.make_message(offset, shop.payload())]
        shop.write_table(tmp_path / "topic" / f"{offset}.parquet", TOPIC_MESSAGES, rows)
    messages_df = parse_topic(f"{tmp_path}/topic?batch_bytes=1").follow(spark)
    output_dir = f"{tmp_path}/o"
    query = landing.start_landing(
        messages_df, output_dir, f"{tmp_path}/progress", interval=None
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    assert tuples(landing.read_landed(spark, output_dir).select("topic_offset")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_deduplicated_records_keep_source_partition_and_offset(spark, filled_tables):
    landed_df = streams.stream_drop_replays(spark, filled_tables)
    distinct_sql = f"SELECT DISTINCT {sql.RECORD_COLUMNS} FROM ({DECODED_MESSAGES_SQL}) WHERE NOT {sql.IS_BLANK}"
    assert_same_rows(
        landed_df.select(*FIELD_NAMES), run_sql(distinct_sql, filled_tables)
    )
    source_rows = set(map(repr, tuples(run_sql(DECODED_MESSAGES_SQL, filled_tables))))
    assert (
        set(map(repr, tuples(landed_df.select(*TOPIC_POSITION_COLUMNS, *FIELD_NAMES))))
        <= source_rows
    )


def test_records_are_deduplicated_across_restarts(spark, run_roughly, odd_tables):
    landed_df = landing.read_landed(
        spark, run_roughly(TOPIC_MESSAGES, landing.start_distinct_landing)
    )
    distinct_sql = f"SELECT DISTINCT {sql.RECORD_COLUMNS} FROM ({DECODED_MESSAGES_SQL}) WHERE NOT {sql.IS_BLANK}"
    assert_same_rows(landed_df.select(*FIELD_NAMES), run_sql(distinct_sql, odd_tables))


def test_requests_are_processed_exactly_once(spark, run_roughly, odd_tables):
    output_dir = run_roughly(SCORE_REQUESTS, bind_bundle(scoring.start_answering))
    responses = sorted(scoring.read_routed(spark, output_dir).collect())
    assert responses == sorted(
        answer_requests(SCORE_REQUESTS.load(spark, odd_tables), shop.BUNDLE).collect()
    )
    for row, (*_, body) in zip(
        responses, EDGE_CASE_ROWS["score_requests"], strict=True
    ):
        if row["status"] == "ok":
            assert row[row["route"]] is not None
        else:
            assert (row["route"], row["body"]) == ("quarantine", body)


def test_scoring_service_fails_to_start_with_unusable_bundle(spark, tmp_path):
    requests_df = SCORE_REQUESTS.follow(spark, str(tmp_path))
    query_dirs = (f"{tmp_path}/output", f"{tmp_path}/progress")
    with pytest.raises(UnusableBundleError):
        scoring.start_answering(
            requests_df, Bundle(shop.BUNDLE.scaler, ()), *query_dirs
        )
    with pytest.raises(UnusableBundleError):
        scoring.start_scoring_with_latest_bundle(
            requests_df, f"{tmp_path}/no bundle", *query_dirs
        )


def test_messages_are_scored_or_quarantined_exactly_once(
    spark, run_roughly, odd_tables
):
    output_dir = run_roughly(
        TOPIC_MESSAGES, bind_bundle(scoring.start_transaction_scoring)
    )
    scores = run_sql(streams.SCORE_TRANSACTION_STREAM_SQL, odd_tables)
    scorable_positions = set(tuples(scores.select(TOPIC_POSITION_COLUMNS)))
    expected = [
        (
            (*position, "scored", None)
            if position in scorable_positions
            else (*position, "quarantine", payload)
        )
        for position, payload in (
            ((p, o), text) for o, p, _, text in EDGE_CASE_ROWS["topic_messages"]
        )
    ]
    routed_df = scoring.read_routed(spark, output_dir)
    assert_same_rows(
        routed_df.select(*TOPIC_POSITION_COLUMNS, "route", "payload"), expected
    )


def test_daily_totals_include_late_data_and_count_dropped_messages(
    spark, run_roughly, odd_tables
):
    output_dir = run_roughly(TOPIC_MESSAGES, totals.start_daily_totals)
    expected = run_sql(streams.STREAM_DAILY_TIER_TOTALS_SQL, odd_tables)
    assert_same_rows(totals.read_daily_totals(spark, output_dir), expected)
    line_count = sum(expected["line_count"].to_pylist())
    assert (
        totals.read_dropped_message_count(spark, output_dir)
        == len(EDGE_CASE_ROWS["topic_messages"]) - line_count
    )


def test_customer_upsert_keeps_latest_purchase(spark, run_roughly, odd_tables):
    output_dir = run_roughly(TOPIC_MESSAGES, bind_bundle(totals.start_customer_table))
    expected = run_sql(streams.STREAM_CUSTOMER_UPSERT_SQL, odd_tables)
    assert_same_rows(VersionedTable(spark, output_dir).read().drop("bucket"), expected)


def test_cluster_health_counts_each_file_once_regardless_of_age(
    spark, tmp_path, odd_tables
):
    landing_dir = tmp_path / "landed"
    output_dir = f"{tmp_path}/output"
    checkpoint_dir = f"{tmp_path}/progress"
    for batch_index, modified_at in [
        (0, shop.make_timestamp(300)),
        (1, shop.make_timestamp(0)),
    ]:
        files = {
            path: text
            for path, _, text in EDGE_CASE_ROWS["batch_files"][batch_index::2]
        }
        lines_df = stream_lines(
            spark, shop.write_files(landing_dir, files, modified_at)
        )
        query = totals.start_cluster_health(
            lines_df, shop.BUNDLE, output_dir, checkpoint_dir, None, 0.6
        )
        query.awaitTermination()
        delete_last_commit(checkpoint_dir)
    expected_sql = f"""WITH {sql.SCORED_FILE_LINES}
        SELECT customer_cluster, count(*), avg(q), avg(p), stddev_pop(q), stddev_pop(p),
            avg(distance), count(*) FILTER (distance > 0.6)
        FROM scored GROUP BY ALL"""
    assert_same_rows(
        VersionedTable(spark, output_dir).read(), run_sql(expected_sql, odd_tables)
    )


def compute_expected_centers(data_dir, bundle):
    lines = brute_force.read_landed_lines(data_dir)
    points = (
        lines[["quantity", "unit_price"]] - bundle.scaler.mean
    ) / bundle.scaler.scale
    points = points[(points.abs() <= 3).all(axis=1)]
    months = lines.processed_time.map(lambda ts: ts.date().replace(day=1))
    centroids = np.array(list(bundle.best.centers.values()))
    cluster_members = [[], [], []]
    rows = []
    for month, batch in points.groupby(months):
        labels, _ = brute_force.assign_clusters(batch.to_numpy(), centroids)
        for cluster_id, members in enumerate(cluster_members):
            members.extend(batch.to_numpy()[labels == cluster_id])
            centroids[cluster_id] = (
                np.mean(members, axis=0) if members else centroids[cluster_id]
            )
            rows.append(
                (
                    month,
                    cluster_id,
                    (labels == cluster_id).sum(),
                    len(members),
                    *centroids[cluster_id],
                )
            )
    return rows


def test_centers_are_updated_monthly(spark, filled_tables):
    expected = compute_expected_centers(
        filled_tables, load_served_bundle(spark, filled_tables)
    )
    assert_same_rows(streams.stream_center_updates(spark, filled_tables), expected)


def test_center_updates_resume_mid_month(spark, tmp_path, odd_tables):
    rows = sorted(EDGE_CASE_ROWS["landed_lines"], key=lambda row: row[-1])
    state_dir = str(tmp_path / "state")
    for batch_index, batch_rows in enumerate([rows[:250], rows[250:]]):
        shop.write_table(
            tmp_path / "lines" / f"{batch_index}.parquet", LANDED_LINES, batch_rows
        )
        lines_df = LANDED_LINES.follow(spark, str(tmp_path / "lines"))
        centers.start_center_updates(
            lines_df, shop.BUNDLE, state_dir, None
        ).awaitTermination()
        delete_last_commit(f"{state_dir}/progress")
    expected = compute_expected_centers(odd_tables, shop.BUNDLE)
    assert_same_rows(centers.read_center_history(spark, state_dir), expected)


def test_out_of_order_months_are_ignored_and_reported(spark, tmp_path, caplog):
    state_dir, histories = str(tmp_path / "state"), []
    for batch_index, days in enumerate([[10, 70], [10, 40, 41]]):
        rows = [shop.make_line(day, shop.make_timestamp(day)) for day in days]
        shop.write_table(
            tmp_path / "lines" / f"{batch_index}.parquet", LANDED_LINES, rows
        )
        lines_df = LANDED_LINES.follow(spark, str(tmp_path / "lines"))
        centers.start_center_updates(
            lines_df, shop.BUNDLE, state_dir, None
        ).awaitTermination()
        histories.append(tuples(centers.read_center_history(spark, state_dir)))
    assert (
        histories[0] == histories[1]
        and "Ignoring 2 points of 2024-02-01" in caplog.text
    )
    assert centers.late_points(spark, state_dir) == {"2024-01-01": 1, "2024-02-01": 2}


def test_retraining_parses_each_file_once_and_matches_batch_training(spark, tmp_path):
    streaming_dir = f"{tmp_path}/streamed"
    batch_dir = f"{tmp_path}/at once"
    rows_read = 0
    for batch_index in (0, 1):
        files = {
            path: text
            for path, _, text in EDGE_CASE_ROWS["batch_files"][batch_index::2]
        }
        landing_dir = shop.write_files(
            tmp_path / "landed", files, shop.make_timestamp(9 - batch_index)
        )
        query = live.start_retraining(
            spark, landing_dir, streaming_dir, f"{tmp_path}/progress", None
        )
        query.awaitTermination()
        rows_read += sum(batch.numInputRows for batch in query.recentProgress)
    assert rows_read <= sum(
        text.count("\n") + 1 for *_, text in EDGE_CASE_ROWS["batch_files"]
    )
    train_from_folder(spark, landing_dir, batch_dir)
    actual_df, expected_df = (
        build_bundle_table(spark, load_latest_bundle_version(spark, d)[1])
        for d in (streaming_dir, batch_dir)
    )
    assert_same_rows(actual_df.drop("training_time"), expected_df.drop("training_time"))


def test_replayed_batch_is_not_rescored_with_newer_bundle(spark, tmp_path, run_roughly):
    bundle_dir = str(tmp_path / "bundle")

    def start_query(requests_df, *args):
        save_bundle(spark, shop.BUNDLE, bundle_dir)
        return scoring.start_scoring_with_latest_bundle(requests_df, bundle_dir, *args)

    responses = collect_dicts(
        scoring.read_routed(spark, run_roughly(SCORE_REQUESTS, start_query)),
        "request_id",
    )
    assert [row["request_id"] for row in responses] == [
        row[0] for row in EDGE_CASE_ROWS["score_requests"]
    ]
    assert sum(row["bundle_version"] == 1 for row in responses) == math.ceil(
        len(responses) / 2
    )


def test_live_system_switches_only_to_usable_bundle(spark, tmp_path):
    bundle_dir = str(tmp_path / "bundle")
    requests_dir = tmp_path / "requests"
    topic_dir = tmp_path / "topic"
    save_bundle(spark, shop.BUNDLE, bundle_dir)
    requests_dir.mkdir()
    input_streams = FolderTopic(str(topic_dir)).follow(spark), SCORE_REQUESTS.follow(
        spark, str(requests_dir)
    )
    interval = "500 milliseconds"
    with live.start_live_system(
        *input_streams, bundle_dir, str(tmp_path), interval, interval
    ) as system:
        for batch_index, quantities in enumerate([[5] * 4, range(1, 13)]):
            payloads = [shop.payload(Quantity=quantity) for quantity in quantities]
            messages = [
                shop.make_message(offset, payload, batch_index)
                for offset, payload in enumerate(payloads)
            ]
            shop.write_table(
                topic_dir / f"{batch_index}.parquet", TOPIC_MESSAGES, messages
            )
            system.catch_up()
            request = (
                batch_index,
                shop.BASE_TIMESTAMP,
                "/predict/best",
                '{"quantity": 1, "price": 2}',
            )
            shop.write_table(
                requests_dir / f"{batch_index}.parquet", SCORE_REQUESTS, [request]
            )
            system.catch_up()
    assert not spark.streams.active
    responses_df = scoring.read_routed(spark, f"{tmp_path}/answers")
    retrained_bundle = load_latest_bundle_version(spark, bundle_dir)[1]
    assert retrained_bundle.model("model_3").metrics.data_size == 16
    actual_df = responses_df.select(
        "request_id", "bundle_version", "prediction.silhouette_score"
    )
    assert tuples(actual_df) == [
        (0, 1, shop.BUNDLE.best.score),
        (1, 2, retrained_bundle.best.score),
    ]
