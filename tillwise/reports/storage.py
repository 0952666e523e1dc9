"""Count the records in each output, using only its paths and file format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import create_local_dataframe
from tillwise.sources.manifests import ManifestStore

RECORD_COUNTS_SCHEMA = """output_name string, current_records bigint, stored_records bigint,
    distinct_lines bigint"""

# Both JSON files are keyed by model. Count one record per centroid and one per model's metrics.
_MODELS_EXPR = "map_values(from_json(value, 'map<string, map<string, string>>'))"
_BUNDLE_RECORD_COUNT_EXPRS = {
    "centers": f"aggregate({_MODELS_EXPR}, 0, (records, model) -> records + size(model))",
    "metrics": f"size({_MODELS_EXPR})",
}


class RecordCounts(NamedTuple):
    """An output's record counts for current paths and all files, plus its distinct line count."""

    output_name: str
    current_records: int
    stored_records: int
    distinct_lines: int | None = None


def count_line_records(
    spark: SparkSession, store: ManifestStore, partitions: Sequence[str]
) -> list[RecordCounts]:
    """Count the records in the given partitions of a table of landed lines."""
    results = []
    for partition in partitions:
        current, stored = _read_current_and_stored(
            spark, store, partition, f"part={partition}", "line_id bigint", "parquet"
        )
        record_count, distinct_count = current.selectExpr(
            "count(*)", "count(DISTINCT line_id)"
        ).first()
        results.append(
            RecordCounts(partition, record_count, stored.count(), distinct_count)
        )
    return results


def count_bundle_records(
    spark: SparkSession, store: ManifestStore
) -> list[RecordCounts]:
    """Count a bundle's centroid and metrics records."""
    results = []
    for name, count_expr in _BUNDLE_RECORD_COUNT_EXPRS.items():
        dfs = _read_current_and_stored(
            spark, store, name, f"{name}.json", "value string", "text"
        )
        counts = (
            df.selectExpr(f"coalesce(sum({count_expr}), 0)").first()[0] for df in dfs
        )
        results.append(RecordCounts(name, *counts))
    return results


def _read_current_and_stored(
    spark: SparkSession,
    store: ManifestStore,
    name: str,
    subpath: str,
    schema: str,
    file_format: str,
) -> list[DataFrame]:
    """Return DataFrames for the current paths of ``name`` and for ``subpath`` in all writes on disk."""
    folder = store.folder
    current_paths = [
        path for output_name, _, path in store.current_paths() if output_name == name
    ]
    candidate_paths = (
        f"data/{write_id}/{subpath}" for write_id in folder.names("data")
    )
    stored_paths = list(map(folder.path, filter(folder.exists, candidate_paths)))
    reader = spark.read.format(file_format).schema(schema).option("wholetext", True)
    empty_df = create_local_dataframe(spark, [], schema)
    return [
        reader.load(paths) if paths else empty_df
        for paths in (current_paths, stored_paths)
    ]
