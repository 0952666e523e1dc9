"""Skew-aware joins and row numbering, using only built-in Spark SQL functions.

Fewer than ``MAX_HOT_KEYS`` keys can each account for more than ``1 / MAX_HOT_KEYS`` of the rows, so
the hot keys can be broadcast regardless of table size and their rows joined without a shuffle.
Every other key has fewer than ``MIN_HOT_ROWS`` rows or at most that fraction of the total, and is
shuffled as usual.

Keys must be non-null and of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tillwise.llm.columns import unique_column_name
from tillwise.session import materialize

MAX_HOT_KEYS = 2**16
MIN_HOT_ROWS = 1000


@dataclass(frozen=True)
class HotKeys:
    """The hot ``values`` of the column ``key``. ``values`` is None if there are no hot keys."""

    key: str
    values: DataFrame | None

    @classmethod
    def of_rows(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect the hot keys in ``df`` using exact row counts."""
        return cls.of_counts(df.groupBy(key).count(), key)

    @classmethod
    def of_counts(cls, counts: DataFrame, key: str) -> "HotKeys":
        """Detect the hot keys from a DataFrame with one row per key and a ``count`` column."""
        candidates = materialize(
            counts.select(key, "count").filter(col("count") >= MIN_HOT_ROWS)
        )
        total = candidates.agg(F.sum("count")).first()[0]
        if total is None:
            return cls(key, None)
        return cls(
            key, candidates.filter(col("count") > total // MAX_HOT_KEYS).select(key)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which must have one narrow row per key.

        Supports inner, left, semi and anti joins.
        """
        if self.values is None:
            return df.join(lookup_df, self.key, how)
        non_hot_df, hot_df = self._join_apart(df, lookup_df, how)
        return non_hot_df.union(hot_df)

    def join_in_turns(
        self, df: DataFrame, lookup_df: DataFrame, index_col: str
    ) -> DataFrame:
        """Run an inner ``join`` and add a zero-based row index per key as ``index_col``."""
        if self.values is None:
            return _add_row_index(df.join(lookup_df, self.key), [self.key], index_col)
        non_hot_df, hot_df = self._join_apart(df, lookup_df, "inner")
        return _add_row_index(non_hot_df, [self.key], index_col).unionByName(
            self._numbered_in_parts(hot_df, index_col)
        )

    def _join_apart(
        self, df: DataFrame, lookup_df: DataFrame, how: str
    ) -> tuple[DataFrame, ...]:
        hot_keys = broadcast(self.values)
        hot_lookup_df = broadcast(lookup_df.join(hot_keys, self.key, "left_semi"))
        return (
            df.join(hot_keys, self.key, "left_anti").join(lookup_df, self.key, how),
            df.join(hot_keys, self.key, "left_semi").join(hot_lookup_df, self.key, how),
        )

    def _numbered_in_parts(self, df: DataFrame, index_col: str) -> DataFrame:
        """Number each key's rows per partition, offset by its row count in earlier partitions."""
        partition_col = unique_column_name(df, "part")
        offset_col = unique_column_name(df, "before")
        # Materialize so that counting and numbering see the same partition ids, even after a retry.
        materialized = materialize(df.withColumn(partition_col, spark_partition_id()))
        running_total = F.sum("count").over(
            Window.partitionBy(self.key).orderBy(partition_col)
        )
        counts = materialized.groupBy(self.key, partition_col).count()
        offsets = counts.select(
            self.key, partition_col, (running_total - col("count")).alias(offset_col)
        )
        indexed = _add_row_index(
            materialized.join(offsets, [self.key, partition_col]),
            [self.key, partition_col],
            index_col,
        )
        return indexed.withColumn(index_col, col(index_col) + col(offset_col)).drop(
            partition_col, offset_col
        )


def _add_row_index(df: DataFrame, keys: list[str], index_col: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn(index_col, row_number.cast("long") - 1)
