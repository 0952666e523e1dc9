"""Read landed JSON Lines files from a folder tree or an archive table with one row per file.

All files ending in ``.json`` are included. Lines are split on LF; the CR of a CRLF is valid JSON
whitespace. Spark's text source reads most files. Those it ignores, such as ``_restored/a.json``,
are read in separate tasks. For a streaming sink folder, only files from batches committed to the
sink's metadata log are visible.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.values import is_not_blank
from tillwise.session import apply_default_settings, create_local_dataframe
from tillwise.sources.files import (
    HadoopFolder,
    batched_listing,
    create_file_stream_reader,
    coalesce_small_files,
)
from tillwise.sources.listing import list_files_recursive, read_split_lines
from tillwise.tasks.stores import (
    SPARK_IGNORED_PATTERN,
    SINK_LOG_DIR,
    IgnoredFilesDataSource,
)

log = logging.getLogger(__name__)

# The dataset name is the file's top-level folder.
DATA_SET_EXPR = "IF(contains(file_path, '/'), substring_index(file_path, '/', 1), '')"

# Sort keys that put ``read_lines`` output in write order: by file, then by position in the file.
WRITE_ORDER_COLUMNS = ("modified_at", "file_path", "split_start", "line_serial")

_SUFFIX = ".json"
_TEXT_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{_SUFFIX}",
    "lineSep": "\n",
}
_LINES_SCHEMA = """file_path string, modified_at timestamp, split_start bigint, line string,
    line_serial bigint"""
_LISTING_SCHEMA = (
    "file_path string, data_set string, size_bytes bigint, record_count bigint"
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-blank ``line`` under ``folder``, along with ``WRITE_ORDER_COLUMNS``.

    Large files are split across tasks. If the folder is missing, log a warning and return an
    empty DataFrame.
    """
    root = HadoopFolder(spark, folder)
    if not root.exists():
        log.warning("The landed folder %s does not exist", folder)
        return create_local_dataframe(spark, [], _LINES_SCHEMA)
    files = None if root.exists(SINK_LOG_DIR) else _list_all_files(spark, root)
    return with_line_serial(_scan_lines(spark, root, files))


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_lines``. The caller must apply ``with_line_serial``."""
    root = HadoopFolder(spark, folder)
    text_stream = _with_file_metadata(
        create_file_stream_reader(spark, batch_bytes).load(
            folder, "text", **_TEXT_OPTIONS
        ),
        root,
    )
    # Without this, an availableNow query would stop after one micro-batch. Spark reads the setting
    # after the query starts, so it must remain set on the session.
    apply_default_settings(
        spark, {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}
    )
    spark.dataSource.register(IgnoredFilesDataSource)
    reader = spark.readStream.format(IgnoredFilesDataSource.name())
    return _filter_non_blank_lines(text_stream).union(
        _filter_non_blank_lines(reader.load(folder=root.root, suffix=_SUFFIX))
    )


def with_line_serial(lines: DataFrame) -> DataFrame:
    """Add a ``line_serial`` that increases within each split. Apply directly after the scan."""
    return with_columns(lines, line_serial="monotonically_increasing_id()")


def extract_archived_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into ``file_path``, ``line_no`` and non-blank ``line``."""
    return (
        files.filter(f"endswith(file_path, '{_SUFFIX}')")
        .selectExpr(
            "file_path", "posexplode(split(content, '\\n')) AS (line_index, line)"
        )
        .filter(is_not_blank("line"))
        .selectExpr("file_path", "line_index + 1 AS line_no", "line")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the training input files with their dataset, size and record count."""
    root = HadoopFolder(spark, folder)
    has_sink_log = root.exists(SINK_LOG_DIR)
    files = root.exists() and (
        _list_sink_log_files if has_sink_log else _list_all_files
    )(spark, root)
    if not files or files.isEmpty():
        log.warning("The landed folder %s is missing or empty", folder)
        return create_local_dataframe(spark, [], _LISTING_SCHEMA)
    lines = _scan_lines(spark, root, None if has_sink_log else files)
    return (
        files.selectExpr("file_path", "size_bytes", "0 AS records")
        .union(lines.selectExpr("file_path", "0L", "1"))
        .groupBy("file_path")
        .agg(*columns(size_bytes="max(size_bytes)", record_count="sum(records)"))
        .selectExpr(
            "file_path", f"{DATA_SET_EXPR} AS data_set", "size_bytes", "record_count"
        )
    )


def _list_all_files(spark: SparkSession, root: HadoopFolder) -> DataFrame:
    return list_files_recursive(spark, root, rf"\{_SUFFIX}\z")


def _list_sink_log_files(spark: SparkSession, root: HadoopFolder) -> DataFrame:
    log_folder = HadoopFolder(spark, root.path(SINK_LOG_DIR))
    entries = read_split_lines(
        list_files_recursive(spark, log_folder, r"\A\d+(\.compact)?\z"), log_folder
    )
    return (
        entries.selectExpr(
            "inline(array(from_json(string(value), 'path string, size bigint')))"
        )
        .filter(f"endswith(path, '{_SUFFIX}')")
        .selectExpr(f"{root.relative('path')} AS file_path", "size AS size_bytes")
    )


def _scan_lines(
    spark: SparkSession, root: HadoopFolder, files: DataFrame | None
) -> DataFrame:
    """Read lines under ``root`` with Spark's text source, plus any listed ``files`` it ignores."""
    with batched_listing(spark):
        text_df = spark.read.load(root.path(), "text", **_TEXT_OPTIONS)
    lines = coalesce_small_files(
        _filter_non_blank_lines(_with_file_metadata(text_df, root))
    )
    ignored_files = files and files.filter(
        f"file_path RLIKE {literal(SPARK_IGNORED_PATTERN)}"
    )
    if not ignored_files or ignored_files.isEmpty():
        return lines
    return lines.union(_filter_non_blank_lines(read_split_lines(ignored_files, root)))


def _with_file_metadata(text_df: DataFrame, root: HadoopFolder) -> DataFrame:
    # Metadata filters are pushed down to the file listing, so excluded files are never opened.
    return text_df.filter("NOT contains(_metadata.file_name, ':')").select(
        *columns(
            file_path=root.relative("_metadata.file_path"),
            modified_at="_metadata.file_modification_time",
            split_start="_metadata.file_block_start",
        ),
        "value",
    )


def _filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    return (
        with_columns(lines, line="string(value)")
        .drop("value")
        .filter(is_not_blank("line"))
    )
