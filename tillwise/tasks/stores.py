"""List and read files that Spark's built-in readers ignore, using Arrow file systems."""

import io
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SINK_LOG_DIR = "_spark_metadata"
# Relative paths that Spark's file index ignores, or that Hadoop cannot open.
SPARK_IGNORED_PATTERN = (
    r"(^|/)(\.|_[^/=]*$|_(?!metadata|common_metadata)[^/=]*/)|\._COPYING_/|:[^/]*$"
)
RAW_LINE_SCHEMA = (
    "file_path string, modified_at timestamp, split_start bigint, value binary"
)
SPLIT_BYTES = 32 * 2**20

# Staging directories that hold task output until a Hadoop job commits.
_UNCOMMITTED_PATTERN = re.compile(r"(^|/)_temporary/\d+/(_temporary|task_\w+)$")
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


class FileStore:
    """Access files under a root directory, given as an unescaped Hadoop-style URI."""

    def __init__(self, folder: str):
        scheme, _, location = folder.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
        self.system, self._root = fs.FileSystem.from_uri(uri)

    def path(self, name: str) -> str:
        """Resolve a relative path to a full file system path."""
        return posixpath.join(self._root, name)

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int]]:
        """Yield each entry's path, size in bytes and modification time in microseconds.

        Directories have a size of None.
        """
        for entry in self.system.get_file_info(fs.FileSelector(self.path(folder))):
            name = posixpath.join(folder, entry.base_name)
            if entry.is_file:
                yield name, entry.size, entry.mtime_ns // 1000
            elif (
                entry.type == fs.FileType.Directory
                and not _UNCOMMITTED_PATTERN.search(name)
            ):
                yield name, None, 0

    def walk(
        self, folder: str, max_dirs: float
    ) -> Iterator[tuple[str, int | None, int]]:
        """Recursively yield files from up to ``max_dirs`` directories.

        Directories still pending at the limit are yielded without listing their contents.
        """
        pending_dirs = [folder]
        while pending_dirs and max_dirs > 0:
            max_dirs -= 1
            for name, size, micros in self.entries(pending_dirs.pop()):
                if size is None:
                    pending_dirs.append(name)
                else:
                    yield name, size, micros
        yield from ((name, None, 0) for name in pending_dirs)

    def read(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        with self.system.open_input_stream(self.path(name), compression=None) as file:
            return file.read()

    def read_split(self, name: str, micros: int, start: int) -> pa.RecordBatch:
        """Read the lines that begin within ``SPLIT_BYTES`` bytes from offset ``start``.

        The returned batch follows ``RAW_LINE_SCHEMA``.
        """
        with self.system.open_input_file(self.path(name)) as file:
            file.seek(max(start - 1, 0))
            stream = io.BufferedReader(file)
            skipped_bytes = len(stream.readline()) - 1 if start else 0
            data = stream.read(max(SPLIT_BYTES - skipped_bytes, 0))
            if data and not data.endswith(b"\n"):
                data += stream.readline()
        lines = (data if start else data.removeprefix(b"\xef\xbb\xbf")).split(b"\n")
        # Truncate to milliseconds to match the modification times from Spark's built-in readers.
        modified_at = pa.scalar(micros // 1000 * 1000, _TIMESTAMP_TYPE)
        metadata = {"file_path": name, "modified_at": modified_at, "split_start": start}
        return pa.record_batch(
            {key: pa.repeat(value, len(lines)) for key, value in metadata.items()}
            | {"value": lines}
        )


class IgnoredFilesDataSource(DataSource):
    """Streaming source for the lines of files that Spark ignores.

    Reads files under ``folder`` that match ``SPARK_IGNORED_PATTERN`` and end in ``suffix``.
    """

    @classmethod
    def name(cls) -> str:
        return "overlooked_lines"

    def schema(self) -> str:
        return RAW_LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _IgnoredFilesStreamReader(self.options["folder"], self.options["suffix"])


class _IgnoredFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets list every ignored file present, since such files are rare."""

    def __init__(self, folder: str, suffix: str):
        self._folder, self._suffix = folder, suffix

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        store = FileStore(self._folder)
        is_ignored = re.compile(SPARK_IGNORED_PATTERN).search
        has_sink_log = (
            store.system.get_file_info(store.path(SINK_LOG_DIR)).type
            == fs.FileType.Directory
        )
        files = () if has_sink_log else store.walk("", float("inf"))
        matching_files = (
            file
            for file in files
            if file[0].endswith(self._suffix) and is_ignored(file[0])
        )
        return {"files": {name: metadata for name, *metadata in sorted(matching_files)}}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        split_groups, remaining_bytes = [[]], SPLIT_BYTES
        for name in sorted(end["files"].keys() - start["files"].keys()):
            size, micros = end["files"][name]
            for offset in range(0, size, SPLIT_BYTES):
                if remaining_bytes <= 0:
                    split_groups = [*split_groups, []]
                    remaining_bytes = SPLIT_BYTES
                split_groups[-1].append((name, micros, offset))
                remaining_bytes -= size - offset
        return list(map(InputPartition, split_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store = FileStore(self._folder)
        return (store.read_split(*split) for split in partition.value)
