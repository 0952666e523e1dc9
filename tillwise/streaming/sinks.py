"""Helpers for starting streaming queries and writing with exactly-once semantics."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import WIDE_ROW_SETTINGS, default_settings
from tillwise.sources.files import HadoopFolder
from tillwise.sources.versioned import VersionedTable

DEFAULT_INTERVAL = "30 seconds"

# Number of table versions a stream retains so that in-flight reads can finish.
RETAINED_VERSIONS = 60

_SCHEDULER_POOL_KEY = "spark.scheduler.pool"

# Unbounded state outgrows the heap, so store it in RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query with ``progress_folder`` as its checkpoint location.

    The query gets its own scheduler pool unless the caller has set one. Under fair scheduling,
    this keeps its batches from queuing behind another query's long-running jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    sc = spark.sparkContext
    caller_pool = sc.getLocalProperty(_SCHEDULER_POOL_KEY)
    sc.setLocalProperty(_SCHEDULER_POOL_KEY, caller_pool or progress_folder)
    try:
        with default_settings(spark, _STATE_STORE_SETTINGS | WIDE_ROW_SETTINGS):
            return (
                writer.option("checkpointLocation", progress_folder)
                .trigger(**trigger)
                .start()
            )
    finally:
        sc.setLocalProperty(_SCHEDULER_POOL_KEY, caller_pool)


def init_snapshot_table(stream_df: DataFrame, output: str) -> VersionedTable:
    """Open or create a stream's snapshot table, so it is readable before the first batch."""
    table = VersionedTable(stream_df.sparkSession, output, RETAINED_VERSIONS)
    table.create(stream_df.schema)
    return table


def append_batch_idempotent(
    batch_df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None
) -> None:
    """Append a batch to a Parquet folder, unless a previous attempt already committed it.

    The batch is committed by a rename, so the file system must support atomic directory renames.
    """
    output = HadoopFolder(batch_df.sparkSession, folder)
    batch_folder = f"batch_no={batch_id}"
    staging_folder = f"_draft-{uuid.uuid4().hex}"
    if not output.exists(batch_folder):
        batch_df.write.parquet(output.path(staging_folder), partitionBy=partition_by)
        output.publish(staging_folder, batch_folder)
