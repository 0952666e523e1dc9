"""Helpers for running Python kernels over size-limited Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.llm.columns import encode_utf8
from tillwise.session import apply_default_settings

MAX_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES``, unless the user has configured a size.

    Kernels use several times their input size in memory, and Spark's default of 10,000 rows is
    large for text. The setting is read at execution time, so it must remain set on the session.
    """
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}
    )


def make_arrow_udf(kernel: Callable, result_type: str) -> Callable[..., Column]:
    """Create a UDF from a kernel that operates on Arrow arrays.

    The UDF is marked non-deterministic only to prevent the optimizer from evaluating it twice.
    """
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(kernel, result_type).asNondeterministic()


def map_texts(
    text: Column, kernel: Callable[[bytes], object], result_type: str
) -> Column:
    """Apply ``kernel`` to the UTF-8 bytes of each ``text`` value, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([kernel(content) for content in texts.to_pylist()], arrow_type)

    return make_arrow_udf(process_batch, result_type)(encode_utf8(text))


def flatten_with_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
