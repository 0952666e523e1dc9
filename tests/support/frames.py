"""Test SparkSession setup and helpers for collecting and comparing results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from tillwise.session import build_session


def start_session(base_dir):
    """Get or create a local session that exposes cross joins and time-zone-dependent results."""
    spark = SparkSession.getActiveSession() or build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def collect_dicts(df, *sort_cols):
    """Collect a DataFrame's rows as dictionaries, sorted by ``sort_cols``."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: [_sort_key(row[name]) for name in sort_cols],
    )


def tuples(rows):
    """Convert a DataFrame, Arrow table or list of rows to a sorted list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = tuples(actual)
    expected = tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total shuffle records written by its Exchange nodes."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        upstream_records = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return upstream_records
        return upstream_records + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        (2, [_sort_key(item) for item in value])
        if isinstance(value, list | tuple)
        else (2, value)
    )


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance / 100, abs_tol=tolerance
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _values_equal(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b
