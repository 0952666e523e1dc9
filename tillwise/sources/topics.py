"""The transaction topic, backed by Kafka or, when no broker is available, by a folder.

Both backends send a ``payload`` column and expose a stream of ``topic_offset``,
``topic_partition``, ``sent_at`` and ``payload``.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import parse_qsl

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sql import columns
from tillwise.operators.joins import join_lookup
from tillwise.sources.files import HadoopFolder
from tillwise.sources.tables import TOPIC_MESSAGES

log = logging.getLogger(__name__)

DEFAULT_TOPIC = "retail-transactions"
KAFKA_CONNECTOR = "org.apache.spark:spark-sql-kafka-0-10_2.13"

_SENT_MESSAGES = replace(TOPIC_MESSAGES, any_depth=True)


class MissingConnectorError(RuntimeError):
    """Raised when the Kafka connector is not available in the Spark session."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package matching the Spark version."""

    servers: str
    name: str = DEFAULT_TOPIC
    retries: int = 5
    retry_backoff_ms: int = 1000
    batch_messages: int | None = None

    def write_options(self) -> dict[str, str]:
        """Return Kafka sink options. The job fails if a send exhausts its retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": str(self.retries),
            "kafka.retry.backoff.ms": str(self.retry_backoff_ms),
            "kafka.retry.backoff.max.ms": str(self.retry_backoff_ms),
        }

    def read_options(self) -> dict[str, str]:
        """Return Kafka source options that start at the earliest offset and tolerate data loss."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.batch_messages:
            options["maxOffsetsPerTrigger"] = str(self.batch_messages)
        return options

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Map Kafka source columns to the topic message schema."""
        return records.select(
            *columns(
                topic_offset="`offset`",
                topic_partition="bigint(`partition`)",
                sent_at="`timestamp`",
                payload="value",
            )
        )

    def send(self, messages: DataFrame) -> None:
        """Send each payload as a keyless message, in parallel across tasks."""
        values = messages.selectExpr("payload AS value")
        with _translate_missing_connector_error(messages.sparkSession):
            values.write.format("kafka").options(**self.write_options()).save()

    def with_retries(self, send_fn: Callable[[], int]) -> int:
        """Call ``send_fn`` once; the Kafka producer already retries failed messages."""
        return send_fn()

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, splitting high-volume partitions across tasks."""
        reader = spark.readStream.format("kafka").options(**self.read_options())
        min_partitions = spark.sparkContext.defaultParallelism
        with _translate_missing_connector_error(spark):
            return self.to_messages(
                reader.option("minPartitions", min_partitions).load()
            )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one producer at a time.

    Each send is written to a staging folder and then committed with an atomic rename.
    """

    path: str
    batch_bytes: int | None = None
    retries: int = 5
    retry_backoff_ms: int = 1000

    def with_retries(self, send_fn: Callable[[], int]) -> int:
        """Call ``send_fn``, retrying on write failures. Data errors are not retried."""
        for attempt in range(1, self.retries + 1):
            try:
                return send_fn()
            except (OSError, Py4JJavaError):
                log.warning(
                    "Cannot write to %s; retry %d of %d",
                    self.path,
                    attempt,
                    self.retries,
                )
                time.sleep(self.retry_backoff_ms / 1000)
        return send_fn()

    def send(self, messages: DataFrame) -> None:
        """Append payloads. Each task writes one topic partition, resuming after its last offset."""
        spark = messages.sparkSession
        records = messages.select(
            *columns(
                # The lower 33 bits of this ID are the row index within the Spark partition.
                topic_offset=f"monotonically_increasing_id() & {2**33 - 1}",
                topic_partition="bigint(spark_partition_id())",
                sent_at="current_timestamp()",
            ),
            "payload",
        )
        folder = HadoopFolder(spark, self.path)
        if folder.names():
            end_offsets = self.read(spark).groupBy("topic_partition")
            end_offsets = end_offsets.agg(*columns(next_offset="max(topic_offset) + 1"))
            records = join_lookup(
                records, end_offsets, ["topic_partition"], "left"
            ).selectExpr(
                "topic_offset + coalesce(next_offset, 0) AS topic_offset",
                *records.columns[1:],
            )
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            records.write.parquet(folder.path(staging_name))
            self.commit(folder, staging_name, f"send=s{uuid.uuid4().hex}")
        finally:
            folder.discard(staging_name)

    def commit(self, folder: HadoopFolder, staging_name: str, name: str) -> None:
        """Make the staged messages visible to readers."""
        folder.publish(staging_name, name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages sent so far."""
        return _SENT_MESSAGES.read(spark, self._existing_path(spark))

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream all messages. The stream can start before the first message is sent."""
        path = self._existing_path(spark)
        return _SENT_MESSAGES.follow(spark, path, self.batch_bytes, spread=True)

    def _existing_path(self, spark: SparkSession) -> str:
        folder = HadoopFolder(spark, self.path)
        if not folder.exists():
            folder.create()
        return self.path


Topic = KafkaTopic | FolderTopic


def parse_topic(address: str) -> Topic:
    """Parse ``kafka://SERVERS[/NAME]`` as a Kafka topic, and any other address as a folder topic.

    Integer settings can be passed in a query string, e.g. ``?retries=3&batch_messages=1000000``.
    """
    location, _, query = address.partition("?")
    settings = {key: int(value) for key, value in parse_qsl(query)}
    if not location.startswith("kafka://"):
        return FolderTopic(location, **settings)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, **settings)


@contextmanager
def _translate_missing_connector_error(spark: SparkSession) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        package = f"{KAFKA_CONNECTOR}:{spark.version}"
        hint = f"Kafka needs the package {package}: add --conf spark.jars.packages={package}"
        raise MissingConnectorError(hint) from None
