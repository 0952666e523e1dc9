"""Parse Excel workbooks into rows of cells. They are not splittable, so tasks read whole files."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.files import HadoopFolder
from tillwise.sources.listing import (
    FileContents,
    list_files_recursive,
    map_contents,
    read_contents,
)
from tillwise.tasks.xlsx import READ_ERRORS, read_first_sheet

_WORKBOOK_NAME_PATTERN = r"(?i)\.xls[xm]\z"
_ROWS_PER_BATCH = 4096
_CELLS_SCHEMA = """file_path string, row_no int, readable boolean, epoch_shift int,
    headers array<string>, texts array<string>, numbers array<double>"""


def list_workbooks(spark: SparkSession, root: HadoopFolder) -> DataFrame:
    """Recursively list the path, size and modification time of every .xlsx and .xlsm file."""
    return list_files_recursive(spark, root, _WORKBOOK_NAME_PATTERN)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_path`` and ``content`` for all workbooks in a folder, including empty files."""
    root = HadoopFolder(spark, folder)
    return read_contents(list_workbooks(spark, root), root)


def extract_sheet_cells(
    workbooks_df: DataFrame,
    tolerate_damage: bool = False,
    root: HadoopFolder | None = None,
) -> DataFrame:
    """Extract the header row and all non-empty rows from each workbook's first sheet.

    ``headers``, ``texts`` and ``numbers`` are aligned by column. A corrupt workbook fails the job
    with an error naming the file. With ``tolerate_damage``, its output instead ends with a row
    where ``readable`` is false.

    ``workbooks_df`` either holds each file's ``content`` or is a file listing of ``root``. A
    listing uses less memory, because each task reads and parses one file at a time.
    """
    schema = StructType.fromDDL(_CELLS_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_rows(contents: FileContents) -> Iterator[tuple]:
        for path, content in contents:
            try:
                epoch_shift, headers, rows = read_first_sheet(content)
                yield path, 1, True, epoch_shift, headers, [], []
                for row_no, texts, numbers in rows:
                    yield path, row_no, True, epoch_shift, headers, texts, numbers
            except READ_ERRORS as error:
                if not tolerate_damage:
                    raise ValueError(
                        f"Unreadable workbook {path}: {error!r}"
                    ) from error
                yield path, 0, False, 0, [], [], []

    def parse_files(contents: FileContents) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(contents)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for file in zip(batch["file_path"], batch["content"])
        )
        return parse_files((path.as_py(), content.as_py()) for path, content in files)

    if root is not None:
        return map_contents(workbooks_df, root, parse_files, _CELLS_SCHEMA)
    return workbooks_df.select("file_path", "content").mapInArrow(parse_batches, schema)
