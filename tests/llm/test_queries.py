"""Tests for the production queries and the corpus pipeline on sample and edge-case tables."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    tuples,
)
from tillwise.llm import queries

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    "query, columns, statement",
    [
        (queries.nearest_embeddings, "*", queries.NEAREST_EMBEDDINGS_SQL),
        (
            queries.archive_round_trip,
            "* EXCEPT (payload_digest)",
            queries.RECORD_TYPES_SQL,
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query, columns, statement):
    result_df = query(spark, sample_tables).selectExpr(columns)
    assert_same_rows(result_df, run_sql(statement, sample_tables))


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 3, 1),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_folder, tmp_path, query, label, folds, fold
):
    sf_dir = str(sample_folder / "sf0.01")
    labels_df = queries.LABELS.load(spark, sf_dir)
    scores_df = query(spark, sf_dir)
    rows = collect_dicts(scores_df.join(labels_df, "doc_id"))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % folds == fold) for r in rows
    )
    assert np.mean([r["predicted"] == r[label] for r in rows if r["held_out"]]) >= 0.97

    flip_expr = (
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label}) AS {label}"
    )
    labels_df.selectExpr("doc_id", flip_expr).write.parquet(
        queries.LABELS.path(tmp_path)
    )
    (tmp_path / "documents.parquet").symlink_to(queries.DOCUMENTS.path(sf_dir))
    assert_same_rows(query(spark, str(tmp_path)), scores_df)


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    predictions_df = queries.language_predictions(spark, sample_tables).filter(
        "held_out"
    )
    rows = collect_dicts(
        predictions_df.join(queries.DOCUMENTS.load(spark, sample_tables), "doc_id")
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.95


def test_token_digests_use_single_python_eval_node(spark, tmp_path, rank_files):
    make_documents_df(spark, [None, "Hello world"]).write.parquet(
        queries.DOCUMENTS.path(tmp_path)
    )
    cases = enumerate([([], b""), ([15496, 995], b"Hello world")])
    expected = [
        (
            n,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text).hexdigest(),
        )
        for n, (ids, text) in cases
    ]
    result_df = queries.token_round_trip(spark, str(tmp_path))
    assert get_physical_plan(result_df).split("\n\n")[0].count("ArrowEvalPython") == 1
    assert tuples(result_df) == expected


def test_fingerprints_are_sixteen_hex_digits(spark, tmp_path):
    make_documents_df(spark, [None, "A", "c"]).write.parquet(
        queries.DOCUMENTS.path(tmp_path)
    )
    hashes = spark.sql("SELECT 0, xxhash64('a'), xxhash64('c')").first()
    expected = [(n, f"{value % 2**64:016x}", n) for n, value in enumerate(hashes)]
    assert tuples(queries.near_duplicates(spark, str(tmp_path))) == expected


def test_each_stage_produces_expected_output_on_edge_case_rows(
    spark, tmp_path, rank_files
):
    # The insult below is synthetic test data.
    clean = [*map(prose, range(30)), prose(30, 20_000)]
    rejected = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(6)),
        prose(50) + " You stupid idiot.",
        clean[0],
    ]
    rows = [
        (n, text, None, [None, "a"][n % 2]) for n, text in enumerate(clean + rejected)
    ]
    rows += [rows[1], (None, prose(60), None, None)]
    docs = add_conflicting_columns(
        make_df(spark, rows), "key score signals copies token_ids"
    )
    docs.write.parquet(queries.DOCUMENTS.path(tmp_path))
    make_df(spark, [], schema=LABELS_SCHEMA).write.parquet(
        queries.LABELS.path(tmp_path)
    )

    id_counts, input_columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        id_counts[name] = Counter(row["doc_id"] for row in collect_dicts(docs))
    retained_ids = Counter([*range(len(clean)), None])
    toxic_id = len(clean + rejected) - 2
    assert id_counts["quality_rules"] == retained_ids + Counter(
        [1, toxic_id, toxic_id + 1]
    )
    assert id_counts["toxicity"] == retained_ids + Counter([1, toxic_id + 1])
    assert id_counts["simhash_near_dedup"] == retained_ids
    assert (
        set(id_counts["mix_sources"].values()) == {1, 2}
        and id_counts["byte_bpe"] == id_counts["mix_sources"]
    )
    assert all(
        row["n_tokens"] == len(row["token_ids"]) > 100 for row in collect_dicts(docs)
    )


def test_pipeline_on_empty_tables(spark, tmp_path, rank_files):
    make_documents_df(spark, []).write.parquet(queries.DOCUMENTS.path(tmp_path))
    make_df(spark, [], schema=LABELS_SCHEMA).write.parquet(
        queries.LABELS.path(tmp_path)
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
