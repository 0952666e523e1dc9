"""Consume the transaction topic and write it to the landing folder as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.sql import with_columns
from tillwise.operators import records
from tillwise.operators.records import FIELD_NAMES, TOPIC_POSITION_COLUMNS
from tillwise.sources.landed import read_lines
from tillwise.streaming.sinks import DEFAULT_INTERVAL, start


def start_landing(
    messages: DataFrame,
    output_folder: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write each message exactly once, even if malformed, with its topic position and batch time."""
    return _start_landing_query(
        records.decode_messages(messages), output_folder, progress_folder, interval
    )


def start_distinct_landing(
    messages: DataFrame,
    output_folder: str,
    progress_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    salts: int = 32,
) -> StreamingQuery:
    """Write the first occurrence of each record, dropping duplicates and blank records.

    Duplicates can arrive arbitrarily late, so the state never expires; it holds only fingerprints.
    Records are first deduplicated within ``salts`` buckets, so that a hot key does not overload one
    task. Salting doubles the state; ``salts=1`` disables it. It must not change across restarts.
    """
    non_blank_df = records.decode_messages(messages).filter(f"NOT {records.IS_BLANK}")
    keyed_df = with_columns(non_blank_df, fingerprint=records.FINGERPRINT)
    keyed_df = keyed_df.select(*TOPIC_POSITION_COLUMNS, *FIELD_NAMES, "fingerprint")
    if salts > 1:
        salted_df = with_columns(
            keyed_df, salt=f"pmod(hash(topic_partition, topic_offset), {salts})"
        )
        keyed_df = salted_df.dropDuplicates(["fingerprint", "salt"])
    return _start_landing_query(
        keyed_df.dropDuplicates(["fingerprint"]),
        output_folder,
        progress_folder,
        interval,
    )


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line in a landing folder with its ``file_path``. Malformed lines yield nulls."""
    decoded_df = records.decode_landed(
        read_lines(spark, folder).select("file_path", "line")
    )
    return decoded_df.select(
        "file_path", *TOPIC_POSITION_COLUMNS, *FIELD_NAMES, "processed_time"
    )


def _start_landing_query(
    decoded_df: DataFrame,
    output_folder: str,
    progress_folder: str,
    interval: str | None,
) -> StreamingQuery:
    timestamped_df = decoded_df.selectExpr(
        *FIELD_NAMES, "current_timestamp() AS processed_time", *TOPIC_POSITION_COLUMNS
    )
    writer = records.with_json_keys(timestamped_df).writeStream.format("json")
    writer = writer.options(path=output_folder, timeZone="UTC")
    return start(decoded_df.sparkSession, writer, progress_folder, interval)
