"""Run landing, periodic retraining and request scoring concurrently in one application."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.features import resolve_feature_aliases, parse_feature_aliases
from tillwise.operators.training import fit_slices, to_bundle
from tillwise.sources.bundles import save_bundle
from tillwise.sources.landed import (
    DATA_SET_EXPR,
    WRITE_ORDER_COLUMNS,
    stream_lines,
    with_line_serial,
)
from tillwise.streaming.landing import start_landing
from tillwise.streaming.scoring import start_scoring_with_latest_bundle
from tillwise.streaming.sinks import DEFAULT_INTERVAL, append_batch_idempotent, start

log = logging.getLogger(__name__)

RETRAINING_INTERVAL = "1 hour"


@dataclass(frozen=True)
class LiveSystem:
    """A context manager that holds the three running queries and stops them on exit."""

    landing: StreamingQuery
    retraining: StreamingQuery
    answering: StreamingQuery

    def __enter__(self) -> "LiveSystem":
        return self

    def __exit__(self, *_: object) -> None:
        for query in (self.landing, self.retraining, self.answering):
            query.stop()

    def catch_up(self) -> None:
        """Block until landing, retraining and scoring have processed all available data."""
        for query in (self.landing, self.retraining, self.answering):
            query.processAllAvailable()


def start_retraining(
    spark: SparkSession,
    landing_folder: str,
    bundle_folder: str,
    progress_folder: str,
    interval: str | None = RETRAINING_INTERVAL,
) -> StreamingQuery:
    """Retrain on the entire landing folder at each trigger that finds new files.

    Each file is parsed once into a narrow feature table under ``progress_folder``, which later
    training runs reuse. If there is too little data for a usable model, the served bundle is kept.
    """
    features_folder = f"{progress_folder}/features"

    def retrain(lines_df: DataFrame, batch_id: int) -> None:
        features_df = parse_feature_aliases(with_line_serial(lines_df), DATA_SET_EXPR)
        append_batch_idempotent(features_df, features_folder, batch_id)
        history_df = spark.read.schema(features_df.schema).parquet(features_folder)
        training_result = fit_slices(
            resolve_feature_aliases(history_df), WRITE_ORDER_COLUMNS
        )
        bundle = training_result and to_bundle(training_result)
        if bundle and bundle.best_name:
            save_bundle(spark, bundle, bundle_folder)
        else:
            log.warning(
                "Too little has landed in %s; the served bundle stays", landing_folder
            )

    writer = stream_lines(spark, landing_folder).writeStream.foreachBatch(retrain)
    return start(spark, writer, progress_folder, interval)


def start_live_system(
    messages: DataFrame,
    requests: DataFrame,
    bundle_folder: str,
    work_folder: str,
    interval: str = DEFAULT_INTERVAL,
    retraining_interval: str = RETRAINING_INTERVAL,
) -> LiveSystem:
    """Score ``requests`` with the bundle in ``bundle_folder`` and retrain it periodically.

    Scoring continues during training and switches to a completed bundle between micro-batches.
    Landed files and responses are written to ``landed`` and ``answers`` under ``work_folder``.
    """
    spark = messages.sparkSession
    landing_folder = f"{work_folder}/landed"
    responses_folder = f"{work_folder}/answers"
    checkpoint_root = f"{work_folder}/progress"
    with ExitStack() as on_failure:
        scoring_query = start_scoring_with_latest_bundle(
            requests,
            bundle_folder,
            responses_folder,
            f"{checkpoint_root}/answering",
            interval,
        )
        on_failure.callback(scoring_query.stop)
        landing_query = start_landing(
            messages, landing_folder, f"{checkpoint_root}/landing", interval
        )
        on_failure.callback(landing_query.stop)
        retraining_query = start_retraining(
            spark,
            landing_folder,
            bundle_folder,
            f"{checkpoint_root}/retraining",
            retraining_interval,
        )
        on_failure.pop_all()
    return LiveSystem(landing_query, retraining_query, scoring_query)
