"""Recursively list and read files on the executors.

Spark's file index skips empty files and names that start with ``_`` or ``.``. This listing includes
them, and is a DataFrame, so the file list does not have to fit on one machine.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession

from tillwise.functions.sql import columns, literal
from tillwise.session import materialize
from tillwise.sources.files import HadoopFolder
from tillwise.tasks import stores
from tillwise.tasks.stores import RAW_LINE_SCHEMA, FileStore

# Maximum folders a task lists per input folder; the rest are deferred to the next pass.
FOLDERS_PER_STEP = 500
_ENTRIES_PER_BATCH = 10_000
# Estimated cost of opening a file, in equivalent bytes read.
_FILE_OPEN_COST_BYTES = 2**14
_TASK_BYTES = 2**25
_BATCH_BYTES = 2**22

FileContents = Iterator[tuple[str, bytes]]


def list_files_recursive(
    spark: SparkSession, root: HadoopFolder, pattern: str
) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for paths matching ``pattern``."""
    if not root.exists():
        raise FileNotFoundError(f"The folder {root.root} does not exist")
    uri, max_folders = root.root, FOLDERS_PER_STEP
    entry_type = pa.struct(
        {"file_path": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = FileStore(uri)
        folders = (path for batch in batches for path in batch["file_path"].to_pylist())
        entries = (entry for path in folders for entry in store.walk(path, max_folders))
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

    listings = []
    pending_folders = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    while True:
        observation = Observation()
        listing = pending_folders.mapInArrow(
            list_entries, "file_path string, size_bytes bigint, micros bigint"
        )
        listings.append(
            materialize(
                listing.observe(
                    observation, *columns(left="count_if(size_bytes IS NULL)")
                )
            )
        )
        if not observation.get["left"]:
            break
        num_partitions = min(
            observation.get["left"], spark.sparkContext.defaultParallelism
        )
        pending_folders = (
            listings[-1].filter("size_bytes IS NULL").repartition(num_partitions)
        )
    return (
        reduce(DataFrame.union, listings)
        .filter(f"size_bytes IS NOT NULL AND file_path RLIKE {literal(pattern)}")
        .selectExpr(
            "file_path", "size_bytes", "timestamp_micros(micros) AS modified_at"
        )
    )


def map_contents(
    files: DataFrame,
    root: HadoopFolder,
    transform: Callable[[FileContents], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to the (path, content) pairs of the listed files.

    Each file is read lazily by the worker that processes it. Contents are not passed through input
    record batches, so a task's memory use does not depend on how many files it is assigned.
    """
    uri = root.root

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store = FileStore(uri)
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        return transform((path, store.read(path)) for path in paths)

    partitioned_paths = files.select("file_path").repartition(
        _estimate_task_count(files), "file_path"
    )
    return partitioned_paths.mapInArrow(process_partition, schema)


def read_contents(files: DataFrame, root: HadoopFolder) -> DataFrame:
    """Return the ``file_path`` and full binary ``content`` of each listed file."""

    def batch_contents(contents: FileContents) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for path, content in contents:
            buffer.append({"file_path": path, "content": content})
            buffer_size += len(path) + len(content)
            if buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return map_contents(files, root, batch_contents, "file_path string, content binary")


def read_digests(files: DataFrame, root: HadoopFolder) -> DataFrame:
    """Return the ``file_path`` and ``sha256`` hex digest of each listed file."""

    def compute_digests(contents: FileContents) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file_path": path, "sha256": hashlib.sha256(content).hexdigest()}
            for path, content in contents
        )
        while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return map_contents(files, root, compute_digests, "file_path string, sha256 string")


def read_split_lines(files: DataFrame, root: HadoopFolder) -> DataFrame:
    """Read the listed files' lines as ``RAW_LINE_SCHEMA``, splitting large files across tasks."""
    uri = root.root

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = FileStore(uri)
        return (
            store.read_split(**split)
            for batch in batches
            for split in batch.to_pylist()
        )

    splits = files.filter("size_bytes > 0").selectExpr(
        "file_path AS name",
        "unix_micros(modified_at) AS micros",
        f"explode(sequence(0, size_bytes - 1, {stores.SPLIT_BYTES})) AS start",
    )
    return splits.repartition(_estimate_task_count(files), "name", "start").mapInArrow(
        read_splits, RAW_LINE_SCHEMA
    )


def _estimate_task_count(files: DataFrame) -> int:
    num_files, cost_bytes = files.selectExpr(
        "count(*)", f"sum(size_bytes + {_FILE_OPEN_COST_BYTES})"
    ).first()
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return max(min(num_files, num_cores), math.ceil((cost_bytes or 1) / _TASK_BYTES))
