"""Path and file listing utilities for any Hadoop-compatible file system."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.functions.sql import literal
from tillwise.session import default_settings

_PACKED_TASK_BYTES = 8 * 2**20


class HadoopFolder:
    """Small-file operations under a root path, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(root))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(path).toString()

    def path(self, name: str = "") -> str:
        """Return the full path of ``name``, or the root if ``name`` is empty."""
        return f"{self.root.rstrip('/')}/{name}" if name else self.root

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._locate(name))

    def file_size(self, name: str = "") -> int | None:
        """Return the file size in bytes, or None if the path is missing or is a folder."""
        path = self._locate(name)
        return (
            self._system.getFileStatus(path).getLen()
            if self._system.isFile(path)
            else None
        )

    def tree_size(self, name: str = "") -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``name``."""
        summary = self._system.getContentSummary(self._locate(name))
        return summary.getFileCount(), summary.getLength()

    def create(self, name: str = "") -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return a folder's sorted, non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(name))
        )
        return sorted(
            entry for entry in entry_names if not entry.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file; raise if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or folder to ``name``; raise if the target exists."""
        if self.exists(name) or not self._system.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise FileExistsError(
                f"Could not publish {self.path(name)}: is another job writing?"
            )

    def discard(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths that the caller wrote."""
        self._system.delete(self._locate(name), True)

    def relative(self, uri_col: str) -> str:
        """Return SQL that converts the file URI in ``uri_col`` to a decoded, root-relative path."""
        depth = self._locate("").depth()
        root_pattern = literal(f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/")
        return f"url_decode(replace(regexp_replace({uri_col}, {root_pattern}, ''), '+', '%2B'))"

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark lists paths with one task per core, not one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, optionally limited to about ``batch_bytes`` per micro-batch.

    Overrides ``maxFileAge`` because by default Spark skips files over a week older than the
    newest, such as restored files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a file scan by input size, targeting at least two partitions per core (no shuffle).

    Spark assumes an open cost of 4 MB per file, which creates far too many tasks for tiny files.
    """
    size_bytes = int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(2 * num_cores, size_bytes // _PACKED_TASK_BYTES))
