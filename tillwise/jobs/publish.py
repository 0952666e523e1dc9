"""Publish complete sales lines to the transaction topic.

``publish_workbooks`` and ``publish_table`` do not checkpoint, so a restarted run republishes from
the first row. Consumers can deduplicate if needed; see ``jobs.upkeep.drop_replays`` and
``streaming.landing.start_distinct_landing``. ``sync_workbooks`` publishes incrementally.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from tillwise.functions.sql import columns
from tillwise.operators import records, sheets
from tillwise.operators.joins import join_lookup
from tillwise.session import create_local_dataframe, materialize
from tillwise.sources.files import HadoopFolder
from tillwise.sources.listing import read_digests
from tillwise.sources.topics import Topic
from tillwise.sources.versioned import VersionedTable
from tillwise.sources.workbooks import list_workbooks, extract_sheet_cells

log = logging.getLogger(__name__)

_LEDGER_KEY_SCHEMA = (
    "file_path string, modified_at timestamp, sha256 string, run_no int"
)


def publish_workbooks(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    aliases: Mapping[str, str] | None = None,
) -> int:
    """Publish complete rows from all workbooks under ``folder`` in one pass; return the row count.

    Missing headers are logged. An unreadable workbook fails the job with an error naming the file.
    On failure, a folder topic receives nothing, while Kafka retains any messages already sent.
    """
    root = HadoopFolder(spark, folder)
    parsed_df = sheets.parse_typed_rows(
        extract_sheet_cells(list_workbooks(spark, root), root=root), aliases
    )

    def attempt_publish() -> int:
        missing_headers = Observation()
        observed_df = parsed_df.observe(
            missing_headers, *sheets.missing_header_counts()
        )
        count = _publish_records(sheets.complete_records(observed_df), topic)
        sheets.warn_missing_headers(missing_headers.get)
        return count

    return topic.with_retries(attempt_publish)


def publish_table(raw_df: DataFrame, topic: Topic) -> int:
    """Publish the complete rows of a sheet exported as a table, and return the row count."""
    complete_df = records.to_records(
        records.with_field_names(records.drop_incomplete(raw_df))
    )
    return topic.with_retries(lambda: _publish_records(complete_df, topic))


def sync_workbooks(
    spark: SparkSession,
    folder: str,
    ledger_folder: str,
    topic: Topic,
    aliases: Mapping[str, str] | None = None,
) -> VersionedTable:
    """Publish workbooks whose paths are not in the ledger, record them, and return the ledger.

    Files are deduplicated by content hash, keeping the first by run number, modification time and
    path. Duplicates are recorded with ``copy_of`` set to the original's path. An unreadable
    workbook fails the run before anything is published. Delivery is at-least-once: a failure
    between publishing and updating the ledger causes the next run to republish.
    """
    root = HadoopFolder(spark, folder)
    ledger = VersionedTable(spark, ledger_folder)
    ledger_df = (
        ledger.read()
        if ledger.version
        else create_local_dataframe(spark, [], _LEDGER_KEY_SCHEMA)
    )
    unprocessed_df = list_workbooks(spark, root).join(
        ledger_df, "file_path", "left_anti"
    )
    hashed_df = unprocessed_df.join(read_digests(unprocessed_df, root), "file_path")
    new_files_df = hashed_df.selectExpr("*", f"{ledger.version + 1} AS run_no")
    entries_df = _mark_duplicate_files(materialize(new_files_df), ledger_df)

    # Records are materialized so ledger counts match what is published, even after a retry.
    cells_df = extract_sheet_cells(entries_df.filter("copy_of IS NULL"), root=root)
    records_df = sheets.extract_sheet_records(cells_df, aliases)
    if not records_df.isEmpty():
        topic.with_retries(lambda: _publish_records(records_df, topic))
    totals_df = records_df.groupBy("file_path").agg(
        *columns(messages="count(*)", units="sum(quantity)")
    )
    ledger_updates_df = entries_df.join(totals_df, "file_path", "left").selectExpr(
        *entries_df.columns,
        "coalesce(messages, 0) AS message_count",
        "coalesce(units, 0) AS quantity_sum",
    )
    ledger.replace_partitions(ledger_updates_df, "run_no")
    return ledger


def _mark_duplicate_files(new_files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    first_path = "min(struct(run_no, modified_at, file_path)).file_path"
    all_files_df = new_files_df.unionByName(ledger_df, allowMissingColumns=True)
    originals_df = all_files_df.groupBy("sha256").agg(
        *columns(original=first_path, files="count(*)")
    )
    joined_df = join_lookup(
        new_files_df, originals_df.filter("files > 1").drop("files"), ["sha256"], "left"
    )
    return joined_df.selectExpr(
        *new_files_df.columns, "nullif(original, file_path) AS copy_of"
    )


def _publish_records(records_df: DataFrame, topic: Topic) -> int:
    observation = Observation()
    topic.send(
        records.encode_messages(records_df).observe(
            observation, *columns(rows="count(*)")
        )
    )
    count = observation.get.get("rows", 0)
    log.info("Kept %d complete rows and sent them to %s", count, topic)
    return count
