"""Tests for landing directories, versioned tables, model bundles and shared scratch storage."""

import json
import math
from collections import defaultdict
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import shop
from tests.support.frames import assert_same_rows, run_sql, tuples
from tillwise import session
from tillwise.bundle import Metrics, Model, Scaler, UnusableBundleError, argmax
from tillwise.cli import main
from tillwise.jobs import upkeep
from tillwise.operators.records import TOPIC_POSITION_COLUMNS
from tillwise.plans.shared_sql import FILE_LINES
from tillwise.sources import bundles, landed, tables
from tillwise.sources.manifests import ManifestStore
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.landing import read_landed
from tillwise.tasks.stores import FileStore


def make_keyed_df(spark, *rows):
    return session.create_local_dataframe(spark, rows, "k int, v string, p string")


def test_landing_directory_is_read_line_by_line(spark, tmp_path, odd_tables):
    contents = {
        path: text for path, _, text in shop.make_edge_case_rows()["batch_files"]
    }
    landed_df = read_landed(
        spark, shop.write_files(tmp_path / "with space+é", contents)
    )
    expected = run_sql(f"WITH {FILE_LINES} SELECT * FROM file_records", odd_tables)
    assert_same_rows(landed_df.drop(*TOPIC_POSITION_COLUMNS), expected)


def test_list_files_reports_sizes_and_record_counts(spark, tmp_path):
    # The malformed last line is synthetic test data.
    contents = {
        "a/b/é 1.json": '{"é": 1}\r\n\r\n{bad',
        "a/empty.json": "",
        "blank.json": " \n",
    }
    landing_dir = shop.write_files(
        tmp_path, contents | {"a/x.json.tmp": "{}", "a/x.JSON": "{}"}
    )
    expected = [
        ("a/b/é 1.json", "a", 17, 2),
        ("a/empty.json", "a", 0, 0),
        ("blank.json", "", 2, 0),
    ]
    assert_same_rows(landed.list_files(spark, landing_dir), expected)


def test_batched_listing_includes_files_ignored_by_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.sources.listing.FOLDERS_PER_STEP", 2)
    names = [
        "x",
        "_restored/y",
        "_z",
        ".w",
        "a/10:00:30",
        "a:b/c",
        "a/.b/c/d/e",
        "_k=v/_n=m",
    ]
    contents = {f"{name}.json": "{}\n" for name in names} | {"_old/empty.json": ""}
    uncommitted = {"_temporary/0/_temporary/attempt_1/part-0.json": "{}"}
    files_df = landed.list_files(
        spark, shop.write_files(tmp_path, contents | uncommitted)
    )
    expected = [(path, len(text), text.count("{")) for path, text in contents.items()]
    assert_same_rows(files_df.drop("data_set"), expected)


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 100])
def test_file_splits_contain_each_line_exactly_once(tmp_path, monkeypatch, split_bytes):
    monkeypatch.setattr("tillwise.tasks.stores.SPLIT_BYTES", split_bytes)
    text = "a\nbb\n\nccccccccccccccccc\r\nd\ne"
    store = FileStore(f"file:{shop.write_files(tmp_path, {'f': text})}")
    splits = [
        store.read_split("f", 0, start) for start in range(0, len(text), split_bytes)
    ]
    lines = [line.decode() for split in splits for line in split["value"].to_pylist()]
    assert list(filter(None, lines)) == list(filter(None, text.split("\n")))


@pytest.mark.parametrize("name", ["", "missing"])
def test_missing_or_empty_directory_is_logged(spark, tmp_path, caplog, name):
    assert landed.list_files(spark, str(tmp_path / name)).collect() == []
    assert "missing or empty" in caplog.text


def test_compaction_overwrites_only_day_partitions_present_in_input(spark, tmp_path):
    day_1, day_2 = (
        shop.payload(processed_time=f"2024-01-0{day}T01:00:00Z") for day in (1, 2)
    )
    small_files = {f"{index}.json": f"{day_1}\n{day_2}" for index in range(9)}
    first_dir = shop.write_files(tmp_path / "first", small_files)
    second_dir = shop.write_files(tmp_path / "second", {"x.json": day_2})
    output_dir = str(tmp_path / "out")
    for input_dir, expected_counts in [
        (first_dir, [9, 9]),
        (first_dir, [9, 9]),
        (second_dir, [9, 1]),
    ]:
        compacted_df = upkeep.compact(read_landed(spark, input_dir), output_dir).read()
        assert [
            count for _, count in tuples(compacted_df.groupBy("landed_day").count())
        ] == expected_counts
        assert len(compacted_df.inputFiles()) == 2
    assert len(list((tmp_path / "first").iterdir())) == 9


def test_parts_are_replaced_atomically(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    columns_by_part = {"a": ["k"], "b": ["k", "v"]}
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace_parts(
        make_keyed_df(spark, (1, "x", "a"), (2, "y", "b")), "p", columns_by_part
    )
    assert (tuples(table.read("a")), tuples(table.read("b"))) == ([(1,)], [(2, "y")])
    table.replace_parts(make_keyed_df(spark, (3, "z", "a")), "p", columns_by_part)
    assert (tuples(table.read("a")), tuples(table.read("b"))) == ([(3,)], [])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    unchanged = [(1, "old", "a/b=c"), (2, "old", "007"), (3, "old", None)]
    table.upsert(
        make_keyed_df(spark, *unchanged, (4, "old", "007"), (None, "old", None)),
        ["k"],
        "p",
    )
    files_before = set(table.read().inputFiles())
    changes = [(4, "new", "007"), (None, "new", None), (5, "new", "c")]
    table.upsert(make_keyed_df(spark, *changes), ["k"], "p")
    table.upsert(make_keyed_df(spark), ["k"], "p")
    assert_same_rows(table.read(), unchanged + changes)
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert table.version == 2


def test_upserts_are_merged_on_read_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.versioned._MAX_OVERLAYS", 2)
    table = VersionedTable(spark, str(tmp_path), keep_versions=1)
    expected = {k: (k, f"old {k**3}", "a") for k in range(5000)}
    table.upsert(make_keyed_df(spark, *expected.values()), ["k"], "p")
    base_files = set(table.read().inputFiles())
    small_batches = [
        [(1, "x", "a")],
        [(-3, "y", "b")],
        [(1, "z", "a")],
        [(-4, "w", "c")],
    ]
    for changes in [*small_batches, [(k, f"new {k**3}", "a") for k in range(2, 4000)]]:
        table.upsert(make_keyed_df(spark, *changes), ["k"], "p", fold_at=0.5)
        expected |= {row[0]: row for row in changes}
        assert_same_rows(table.read(), expected.values())
        assert (base_files <= set(table.read().inputFiles())) == (len(changes) == 1)
        assert len(ManifestStore(spark, str(tmp_path)).latest().get("changes", [])) <= 2


def test_expire_removes_only_superseded_data_from_current_process(
    spark, tmp_path, monkeypatch, capsys
):
    table = VersionedTable(spark, str(tmp_path))
    manifest_store = ManifestStore(spark, str(tmp_path))
    with monkeypatch.context() as other_process:
        other_process.setattr(
            "tillwise.sources.manifests._PUBLISHED", defaultdict(dict)
        )
        VersionedTable(spark, str(tmp_path)).replace_partitions(
            make_keyed_df(spark, (0, "theirs", "a")), "p"
        )
    ((*_, other_process_path),) = manifest_store.current_paths()
    table.replace_partitions(
        make_keyed_df(spark, (1, "old", "a"), (2, "stays", "b")), "p"
    )
    table.replace_partitions(make_keyed_df(spark, (3, "new", "a")), "p")
    assert (manifest_store.expire(), manifest_store.expire()) == ({"p=a": 1}, {})
    assert manifest_store.superseded_paths() == [other_process_path]

    main(["paths", str(tmp_path)], spark)
    _, formats, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert tuples(spark.read.load(list(paths), formats[0])) == [
        (2, "stays"),
        (3, "new"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr("IF(id < 8, id, raise_error('x')) AS id")
        )
    assert tuples(table.read()) == [(0,), (1,)]


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).upsert(
        make_keyed_df(spark, (1, "earlier run", "a")), ["k"], "p"
    )
    existing_paths = set(tmp_path.rglob("*"))
    table = VersionedTable(spark, str(tmp_path), keep_versions=2)
    table.upsert(make_keyed_df(spark, (2, "still needed", "b")), ["k"], "p")
    for value in "wxyz":
        table.upsert(make_keyed_df(spark, (1, value, "a")), ["k"], "p")
    assert tuples(table.read()) == [(1, "z", "a"), (2, "still needed", "b")]
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list((tmp_path / "data").iterdir())) == 4


def test_second_writer_fails_on_version_conflict(spark, tmp_path):
    manifest_store = ManifestStore(spark, str(tmp_path))
    manifest_store.publish({"by": "first"}, None)
    with pytest.raises(FileExistsError):
        manifest_store.publish({"by": "second"}, None)
    assert manifest_store.latest() == {"by": "first", "version": 1}


def test_bundle_round_trips_and_fully_replaces_previous_version(spark, tmp_path):
    bundle_dir = str(tmp_path)
    bundles.save_bundle(spark, shop.BUNDLE, bundle_dir)
    assert bundles.load_bundle(spark, bundle_dir) == shop.BUNDLE
    metrics = json.loads(next(tmp_path.rglob("metrics.json")).read_text())
    assert [metrics[f"model_{n}"]["silhouette_score"] for n in (1, 2, 3)] == [
        0.52,
        0.57,
        None,
    ]
    model = Model(
        "it's other", {7: (0.1 + 0.2, 1e-300), 12: (1.0, 2.0)}, Metrics(3, -0.1, "now")
    )
    new_bundle = replace(shop.BUNDLE, models=(model,))
    bundles.save_bundle(spark, new_bundle, bundle_dir)
    assert bundles.load_latest_bundle_version(spark, bundle_dir) == (2, new_bundle)


@pytest.mark.parametrize("part", ["scaler", "centers", "metrics"])
def test_bundle_with_missing_part_is_rejected(spark, tmp_path, part):
    with pytest.raises(UnusableBundleError, match="No bundle"):
        bundles.load_bundle(spark, str(tmp_path))
    bundles.save_bundle(spark, shop.BUNDLE, str(tmp_path))
    next(tmp_path.rglob(f"{part}.json")).unlink()
    with pytest.raises(UnusableBundleError, match=f"has no {part}"):
        bundles.load_bundle(spark, str(tmp_path))


def test_bundle_tables_must_be_complete_and_within_row_limit(
    spark, empty_tables, monkeypatch
):
    bundle_tables = (tables.SCALER_STATS, tables.MODEL_CENTERS, tables.MODEL_SCORES)
    scaler_df, centers_df, scores_df = (
        table.load(spark, empty_tables) for table in bundle_tables
    )
    assert bundles.bundle_from_tables(scaler_df, centers_df, scores_df) == shop.BUNDLE
    without_best_df = centers_df.filter("model_name != 'model_2'")
    assert (
        bundles.bundle_from_tables(scaler_df, without_best_df, scores_df).best.name
        == "model_1"
    )
    with pytest.raises(UnusableBundleError, match="no entry for price"):
        bundles.bundle_from_tables(
            scaler_df.filter("feature != 'price'"), centers_df, scores_df
        )
    monkeypatch.setattr(bundles, "MAX_BUNDLE_ROWS", 13)
    with pytest.raises(UnusableBundleError, match="at most 13"):
        bundles.bundle_from_tables(scaler_df, centers_df, scores_df)


def test_scalers_and_centers_are_validated():
    with pytest.raises(UnusableBundleError):
        Scaler((1.0, 1.0), (1.0, 0.0))
    with pytest.raises(UnusableBundleError):
        Model("short", {0: (1.0,)})


def test_argmax_selects_highest_score_and_breaks_ties_by_name():
    assert argmax({"b": 0.7, "a": 0.7, "c": 0.1}) == "a"
    assert argmax({"a": None, "b": math.nan, "c": -0.9}) == "c"
    assert argmax({"a": None}) is None


def test_intermediate_results_use_configured_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.make_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
