"""Ranking, positional selection and top-N for groups that are too large for one task.

A window function sorts each group in a single task. These operators range-partition each group by
its sort order instead, then combine each partition's results with offsets from the preceding ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from tillwise.functions.sql import columns, with_columns
from tillwise.operators.joins import join_lookup
from tillwise.session import materialize

# Maximum number of rows to sort in a single task for a window function.
WINDOW_ROWS = 1_000_000


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    rank_col: str,
) -> DataFrame:
    """Add ``rank_col``, a consecutive 1-based row number within each group."""
    with_offsets = _with_range_offsets(df, group_cols, order_by, "1L")
    return with_offsets.selectExpr(
        *df.columns, f"_before + _serial - _first_serial + 1 AS {rank_col}"
    )


def select_rows_at_positions(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    positions: Sequence[str],
    max_group_rows: int,
) -> DataFrame:
    """Select the rows at ``positions`` in each sorted group; a row spans ``weight`` positions.

    Positions are 1-based SQL expressions over ``group_cols`` and the group's ``total`` weight.
    The result includes ``total`` and ``before``, the cumulative weight of the preceding rows.
    ``max_group_rows`` is an upper bound on group size; a plain window is used if it is small.
    """

    def contains_position(offset: str, weight: str) -> str:
        return " OR ".join(
            f"({pos}) - {offset} BETWEEN 1 AND {weight}" for pos in positions
        )

    if max_group_rows <= WINDOW_ROWS:
        group_window = (
            f"{_partition_by_clause(group_cols)} ORDER BY {', '.join(order_by)}"
        )
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        with_offsets = with_columns(
            counts,
            before=f"sum(weight) OVER ({group_window} ROWS UNBOUNDED PRECEDING) - weight",
            total=f"sum(weight) OVER ({group_window} {full_frame})",
        )
    else:
        range_window = f"{_partition_by_clause([*group_cols, '_range'])} ORDER BY _serial ROWS UNBOUNDED PRECEDING"
        partitioned = _with_range_offsets(
            counts, group_cols, order_by, "weight"
        ).withColumnRenamed("_total", "total")
        with_offsets = with_columns(
            partitioned.filter(contains_position("_before", "_weight")),
            before=f"_before + sum(weight) OVER ({range_window}) - weight",
        )
    matched = with_offsets.filter(contains_position("before", "weight"))
    return matched.select(*counts.columns, "before", "total")


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    max_group_rows: int,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each sorted group; null for the first row.

    ``aggregates`` maps each output column to a function ('sum' or 'max') and a SQL expression.
    ``max_group_rows`` is an upper bound on group size; a plain window is used if it is small.
    """

    def over_preceding(partition_cols: Sequence[str], sort_cols: Sequence[str]) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"OVER ({_partition_by_clause(partition_cols)} ORDER BY {', '.join(sort_cols)} {frame})"

    agg_exprs = {name: f"{func}({expr})" for name, (func, expr) in aggregates.items()}
    if max_group_rows <= WINDOW_ROWS:
        window = over_preceding(group_cols, order_by)
        return with_columns(
            df, **{name: f"{expr} {window}" for name, expr in agg_exprs.items()}
        )

    partitioned = _partition_by_range(df, group_cols, order_by)
    range_keys = [*group_cols, "_range"]
    offset_exprs, combined = {}, {}
    for name, (func, _) in aggregates.items():
        offset_exprs[name] = f"{func}({name}) {over_preceding(group_cols, ['_range'])}"
        local_agg = f"{agg_exprs[name]} {over_preceding(range_keys, ['_serial'])}"
        running_sum = f"coalesce({name} + {local_agg}, {name}, {local_agg})"
        combined[name] = (
            running_sum if func == "sum" else f"greatest({name}, {local_agg})"
        )
    offsets = with_columns(
        partitioned.groupBy(*range_keys).agg(*columns(**agg_exprs)), **offset_exprs
    )
    return join_lookup(partitioned, offsets, range_keys).select(
        *df.columns, *columns(**combined)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    # Up to this threshold, Spark applies the limit within each task before the shuffle.
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_rank(df, group_cols, order_by, rank_col)
    return with_columns(
        ranked.filter(f"{rank_col} <= {n}"), **{rank_col: f"int({rank_col})"}
    )


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    # Range boundaries come from random sampling, so materialize the result before it is reused.
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return materialize(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )


def _with_range_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    weight: str,
) -> DataFrame:
    partitioned = _partition_by_range(df, group_cols, order_by)
    partition_clause = _partition_by_clause(group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*columns(_weight=f"sum({weight})", _first_serial="min(_serial)"))
        .selectExpr(
            *group_cols,
            "_range",
            "_weight",
            "_first_serial",
            f"sum(_weight) OVER ({partition_clause} ORDER BY _range) - _weight AS _before",
            f"sum(_weight) OVER ({partition_clause}) AS _total",
        )
    )
    return join_lookup(partitioned, offsets, [*group_cols, "_range"])


def _partition_by_clause(partition_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
