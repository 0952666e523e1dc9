"""End-to-end pipeline that runs all four stages, each reading the previous stage's output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.bundle import Bundle, UnusableBundleError
from tillwise.jobs.publish import publish_workbooks
from tillwise.jobs.score import score_requests_all_services
from tillwise.jobs.train import train_from_folder
from tillwise.sources.bundles import load_bundle
from tillwise.sources.topics import FolderTopic, Topic
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.landing import start_landing


@dataclass(frozen=True)
class PipelineResult:
    """Landed and training row counts, the new model bundle, and the table of scored requests."""

    landed_rows: int
    inlier_rows: int
    bundle: Bundle
    answers: VersionedTable


def run_all_stages(
    workbook_folder: str,
    requests_df: DataFrame,
    work_folder: str,
    topic: Topic | None = None,
) -> PipelineResult:
    """Publish workbooks, land the messages, train on the landed files, and score ``requests_df``.

    All output is written under ``work_folder``, including the topic unless one is provided. Fails
    if training produces no model with an evaluation score.
    """
    spark = requests_df.sparkSession
    topic = topic or FolderTopic(f"{work_folder}/topic")
    landed_folder = f"{work_folder}/landed"
    bundle_folder = f"{work_folder}/bundle"

    publish_workbooks(spark, workbook_folder, topic)
    query = start_landing(
        topic.follow(spark), landed_folder, f"{work_folder}/progress", interval=None
    )
    query.awaitTermination()
    fits = train_from_folder(spark, landed_folder, bundle_folder)
    if fits is None:
        raise UnusableBundleError(
            f"The workbooks in {workbook_folder} gave nothing to train on"
        )
    bundle = load_bundle(spark, bundle_folder)
    responses_table = score_requests_all_services(
        requests_df, bundle, f"{work_folder}/answers"
    )
    stats = fits.preparation
    return PipelineResult(
        stats.fences.row_count, stats.inlier_count, bundle, responses_table
    )
