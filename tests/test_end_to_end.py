"""End-to-end tests of the pipeline through the Python API and the CLI."""

import json
from pathlib import Path

import pytest

from tests.support import shop
from tests.support.frames import collect_dicts, tuples
from tests.support.workbooks import HEADERS, SALE_RECORD
from tillwise.bundle import UnusableBundleError
from tillwise.cli import main
from tillwise.jobs.end_to_end import run_all_stages
from tillwise.sources.bundles import load_bundle, save_bundle
from tillwise.sources.tables import SCORE_REQUESTS
from tillwise.streaming.scoring import read_routed

WORKBOOKS = {
    path: content for path, _, content in shop.make_edge_case_rows()["workbooks"]
}


def test_pipeline_runs_end_to_end(spark, tmp_path, odd_tables):
    requests_df = SCORE_REQUESTS.load(spark, odd_tables)
    result = run_all_stages(
        shop.write_files(tmp_path / "in", WORKBOOKS), requests_df, str(tmp_path)
    )
    assert (result.landed_rows, result.inlier_rows) == (43, 43)
    output_ids_df = result.answers.read().select("request_id")
    assert tuples(output_ids_df) == tuples(requests_df.select("request_id"))
    best_model = result.bundle.best
    for row in collect_dicts(
        result.answers.read("responses").select("recommendation.*")
    ):
        assert row["model_used"] == best_model.name
        assert (
            tuple(row["cluster_center"]) == best_model.centers[row["customer_cluster"]]
        )


def test_pipeline_fails_on_empty_input(spark, tmp_path, odd_tables):
    requests_df = SCORE_REQUESTS.load(spark, odd_tables)
    with pytest.raises(UnusableBundleError):
        run_all_stages(
            shop.write_files(tmp_path / "in", {}), requests_df, str(tmp_path)
        )


def test_cli_runs_pipeline_stages(spark, tmp_path, odd_tables, capsys):
    topic_dir, landed_dir, bundle_dir, output_dir = (
        f"{tmp_path}/{name}" for name in "tlba"
    )
    input_dir = shop.write_files(tmp_path / "in", WORKBOOKS)
    requests_path = SCORE_REQUESTS.path(odd_tables)
    main(
        [
            "publish-workbooks",
            input_dir,
            topic_dir,
            "--alias",
            "CustomerID",
            "Customer ID",
        ],
        spark,
    )
    main(["land", topic_dir, landed_dir, f"{tmp_path}/landing", "--once"], spark)
    main(["train", landed_dir, bundle_dir, "--clusters", "4", "--starts", "2"], spark)
    main(
        [
            "serve",
            requests_path,
            bundle_dir,
            output_dir,
            f"{tmp_path}/serving",
            "--once",
        ],
        spark,
    )
    main(["models", bundle_dir], spark)
    assert list(load_bundle(spark, bundle_dir).best.centers) == [0, 1, 2, 3]
    assert (
        read_routed(spark, output_dir).count()
        == spark.read.parquet(requests_path).count()
    )
    assert "model_3" in capsys.readouterr().out


def test_publish_csv_drops_rows_with_invalid_numbers(spark, tmp_path):
    lines = [
        ",".join(HEADERS),
        ",".join(map(str, SALE_RECORD)),
        "1,A,Mug,six,today,2.5,7,France",
    ]
    export_dir = shop.write_files(tmp_path / "export", {"lines.csv": "\n".join(lines)})
    main(["publish-table", export_dir, f"{tmp_path}/topic", "--format", "csv"], spark)
    (message,) = spark.read.parquet(f"{tmp_path}/topic").collect()
    assert json.loads(message.payload) == shop.SAMPLE_RECORD


def test_ask_command_prints_json_response(spark, tmp_path, capsys):
    save_bundle(spark, shop.BUNDLE, str(tmp_path))
    main(
        ["ask", "/predict/best", '{"quantity": 5, "price": 10.5}', str(tmp_path)], spark
    )
    assert json.loads(capsys.readouterr().out) == {
        "model": "model_2",
        "cluster": 1,
        "input": {"quantity": 5.0, "price": 10.5},
        "silhouette_score": 0.57,
    }
    with pytest.raises(SystemExit, match="bad_price"):
        main(["ask", "/predict/best", '{"quantity": 5}', str(tmp_path)], spark)


@pytest.mark.parametrize(
    "command",
    [
        "publish-table {invoice_lines} {out}",
        "land-distinct {topic_messages} {out} {progress} --once",
        "train-table {landed_lines} {out} --starts 1",
        "train-countries {landed_lines} {out} --starts 1",
        "answer segment {score_requests} {bundle} {out}",
        "score {landed_lines} {bundle} {out}",
        "merge-scores {landed_lines} {bundle} {out} --model model_3",
        "score-topic {topic_messages} {bundle} {out} {progress} --once",
        "track-days {topic_messages} {out} {progress} --once",
        "track-customers {topic_messages} {bundle} {out} {progress} --once",
        "track-clusters {landed} {bundle} {out} {progress} --once",
        "track-centers {landed_lines} {bundle} {out} --once",
        "quarantine-lines {invoice_lines} {out}",
        "quarantine-messages {topic_messages} {out}",
        "compact {landed} {out}",
        "drop-replays {landed_lines} {out}",
        "audiences {landed_lines} {out}",
        "query tier_offers {tables} --save {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_writes_output(spark, tmp_path, odd_tables, command):
    paths = {path.stem: path for path in Path(odd_tables).iterdir()} | {
        "tables": odd_tables
    }
    paths |= {name: tmp_path / name for name in ("out", "progress", "bundle", "landed")}
    shop.write_files(paths["landed"], {"batch.json": shop.payload()})
    main(["import-bundle", odd_tables, str(paths["bundle"])], spark)
    main([arg.format(**paths) for arg in command.split()], spark)
    output_patterns = {
        "train-table": "metrics.json",
        "track-centers": "versions/*2.json",
    }
    assert any(paths["out"].rglob(output_patterns.get(command.split()[0], "part-*")))
