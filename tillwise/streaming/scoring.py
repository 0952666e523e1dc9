"""Online scoring of request and transaction streams.

Scored and quarantined records share one Parquet folder, partitioned by ``route``, so they are
committed together and every input appears exactly once.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.bundle import Bundle
from tillwise.functions.sql import columns, with_columns
from tillwise.operators import scoring
from tillwise.operators.records import (
    FIELD_NAMES,
    TOPIC_POSITION_COLUMNS,
    decode_messages,
)
from tillwise.operators.requests import answer_requests
from tillwise.sources.bundles import load_latest_bundle_version
from tillwise.sources.files import HadoopFolder
from tillwise.streaming.sinks import DEFAULT_INTERVAL, append_batch_idempotent, start

_SCHEMA_FILE = "_schema.json"


def start_answering(
    requests: DataFrame,
    bundle: Bundle,
    output_folder: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each request's full response, or quarantine the request with its body and status."""
    return _start_append_query(
        answer_requests(requests, bundle), output_folder, progress_folder, interval
    )


def start_scoring_with_latest_bundle(
    requests: DataFrame,
    bundle_folder: str,
    output_folder: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Like ``start_answering``, but load the latest bundle per batch and add ``bundle_version``."""
    spark = requests.sparkSession

    def score_with_latest_bundle(df: DataFrame) -> DataFrame:
        version, bundle = load_latest_bundle_version(spark, bundle_folder)
        return with_columns(answer_requests(df, bundle), bundle_version=str(version))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            score_with_latest_bundle(batch_df), output_folder, batch_id, "route"
        )

    _write_schema_if_missing(score_with_latest_bundle(requests), output_folder)
    return start(
        spark,
        requests.writeStream.foreachBatch(process_batch),
        progress_folder,
        interval,
    )


def start_transaction_scoring(
    messages: DataFrame,
    bundle: Bundle,
    output_folder: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each message with all three responses, or quarantine it with its raw payload."""
    return _start_append_query(
        score_messages(messages, bundle), output_folder, progress_folder, interval
    )


def score_messages(messages: DataFrame, bundle: Bundle) -> DataFrame:
    """Decode and score messages, setting ``route`` to 'scored' or 'quarantine'."""
    scored_df = scoring.with_responses(
        scoring.as_purchases(decode_messages(messages)), bundle
    )
    return scored_df.select(
        *TOPIC_POSITION_COLUMNS,
        "sent_at",
        *FIELD_NAMES,
        *columns(
            **{
                name: f"IF({scoring.IS_SCORABLE}, {name}, NULL)"
                for name in scoring.RESPONSES
            },
            payload=f"IF({scoring.IS_SCORABLE}, NULL, payload)",
            route=f"IF({scoring.IS_SCORABLE}, 'scored', 'quarantine')",
        ),
    )


def read_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a scoring stream's committed output, which may still be empty."""
    schema = StructType.fromJson(
        json.loads(HadoopFolder(spark, folder).read_text(_SCHEMA_FILE))
    )
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def _write_schema_if_missing(routed_df: DataFrame, folder: str) -> None:
    output = HadoopFolder(routed_df.sparkSession, folder)
    if not output.exists(_SCHEMA_FILE):
        output.write_text(_SCHEMA_FILE, routed_df.schema.json())


def _start_append_query(
    routed_df: DataFrame, output_folder: str, progress_folder: str, interval: str | None
) -> StreamingQuery:
    _write_schema_if_missing(routed_df, output_folder)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_folder)
    )
    return start(routed_df.sparkSession, writer, progress_folder, interval)
