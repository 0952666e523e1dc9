"""Null-safe lookup joins and size-based repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.session import materialize

BROADCAST_BYTES = 32 * 2**20
# Target number of narrow rows per sort or aggregation task.
TASK_ROWS = 1_000_000


def partition_by_size(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by ``key``, scaling partitions with ``row_count``, with at least one per core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(row_count / TASK_ROWS)), key)


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size in bytes; return 0 if it is empty."""
    size_exprs = []
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json(`{name}`)), 0)")
    row_size = " + ".join([f"{16 * len(df.columns)}L", *size_exprs])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").collect()[0][0]


def join_by_size(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join on ``keys``, broadcasting ``lookup_df`` if it is small enough.

    Otherwise a sort-merge join shuffles both sides, and adaptive execution splits skewed
    partitions. Skew handling requires ``lookup_df`` to be materialized rather than the direct
    output of an aggregation on the join keys.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    strategy = "broadcast" if lookup_bytes <= BROADCAST_BYTES else "merge"
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(strategy), condition, how
    )
    return joined.drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Eagerly materialize ``lookup_df``, estimate its size and join it using ``join_by_size``."""
    materialized = materialize(lookup_df)
    return join_by_size(
        rows, materialized, keys, estimate_size_bytes(materialized), how
    )
