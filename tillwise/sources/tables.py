"""Retail Parquet tables, read with explicit schemas to avoid schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import HadoopFolder, create_file_stream_reader

# Files up to this size have too few row groups to parallelize across cores.
_SMALL_FILE_BYTES = 32 * 2**20
_BYTES_WORTH_A_TASK = 2**18


@dataclass(frozen=True)
class TableSpec:
    """A table's default name and schema. If omitted, the schema is inferred from the files.

    Jobs with expensive per-row work pass ``spread`` to repartition a small single-file table
    across cores. Larger tables already split well and are never shuffled.
    ``any_depth`` enables recursive file lookup instead of partition discovery.
    """

    name: str
    schema: str | None = None
    any_depth: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Load the table from ``data_dir``."""
        return self.read(spark, self.path(data_dir), spread)

    def read(self, spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
        """Read a Parquet file or folder using this spec."""
        rows = spark.read.load(
            path, "parquet", self.schema, recursiveFileLookup=self.any_depth
        )
        return (
            _repartition_for_parallelism(rows, HadoopFolder(spark, path).file_size())
            if spread
            else rows
        )

    def follow(
        self,
        spark: SparkSession,
        path: str,
        batch_bytes: int | None = None,
        spread: bool = False,
    ) -> DataFrame:
        """Stream rows from a Parquet file or folder, including files added to the folder later."""
        file_size = HadoopFolder(spark, path).file_size()
        if file_size is not None:
            # File streams require a folder or glob, so match a single file with a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        reader = create_file_stream_reader(spark, batch_bytes).schema(self.schema)
        rows = reader.parquet(path, recursiveFileLookup=self.any_depth)
        return _repartition_for_parallelism(rows, file_size) if spread else rows


def _repartition_for_parallelism(rows: DataFrame, file_size: int | None) -> DataFrame:
    if file_size is None or file_size > _SMALL_FILE_BYTES:
        return rows
    num_partitions = min(
        file_size // _BYTES_WORTH_A_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, rows.columns[0])
        if num_partitions > 1
        else rows
    )


WORKBOOKS = TableSpec(
    "workbooks", "file_path string, modified_at timestamp, content binary"
)
INVOICE_LINES = TableSpec(
    "invoice_lines",
    """invoice_no string, stock_code string, description string, quantity double,
    invoice_date timestamp_ntz, unit_price double, customer_id double, country string""",
)
TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    "topic_offset bigint, topic_partition bigint, sent_at timestamp, payload binary",
)
BATCH_FILES = TableSpec(
    "batch_files", "file_path string, modified_at timestamp, content string"
)
LANDED_LINES = TableSpec(
    "landed_lines",
    """line_id bigint, invoice_no string, stock_code string, description string, quantity int,
    invoice_date string, unit_price double, customer_id string, country string,
    processed_time timestamp""",
)
SCORE_REQUESTS = TableSpec(
    "score_requests",
    "request_id bigint, received_at timestamp, endpoint string, body string",
)
SCALER_STATS = TableSpec(
    "scaler_stats", "feature string, mean_value double, scale_value double"
)
MODEL_CENTERS = TableSpec(
    "model_centers", "model_name string, cluster_no int, center array<double>"
)
MODEL_SCORES = TableSpec(
    "model_scores",
    "model_name string, data_size bigint, silhouette_score double, training_time string",
)
