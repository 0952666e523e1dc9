"""Build three nested training slices of a history: the first third, first two thirds and all."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from tillwise.bundle import FEATURES
from tillwise.functions.sql import columns, literal
from tillwise.operators import ordering
from tillwise.operators.features import PreprocessingParams, standardize_points
from tillwise.session import materialize

log = logging.getLogger(__name__)

MODEL_NAMES = ("model_1", "model_2", "model_3")
NEWEST_THIRD = "newest_third"
MIN_TRAINING_ROWS = 3
LANDING_ORDER = ("processed_time", "line_id")


def slice_sizes(inlier_count: int) -> dict[str, int]:
    """Return each model's training row count, skipping models with too few rows with a warning."""
    third = inlier_count // 3
    sizes = {}
    for name, size in zip(MODEL_NAMES, (third, 2 * third, inlier_count)):
        if size >= MIN_TRAINING_ROWS:
            sizes[name] = size
        else:
            log.warning("Skipping %s: its slice has only %d rows", name, size)
    return sizes


def assign_slices(
    inliers_df: DataFrame, order_by: Sequence[str], inlier_count: int
) -> DataFrame:
    """Add ``row_position`` and emit each inlier once per ``model_name`` that trains on it."""
    sizes = slice_sizes(inlier_count)
    model_names_sql = ", ".join(
        f"IF(row_position <= {sizes.get(n, 0)}, '{n}', NULL)" for n in MODEL_NAMES
    )
    return (
        ordering.with_rank(inliers_df, [], order_by, "row_position")
        .selectExpr("*", f"explode(array({model_names_sql})) AS model_name")
        .filter("model_name IS NOT NULL")
    )


def slice_points(
    features_df: DataFrame, order_by: Sequence[str], preprocessing: PreprocessingParams
) -> DataFrame:
    """Return standardized points with one subset per model name, plus ``NEWEST_THIRD``.

    The ``order_by`` columns must form a unique, non-null key. To avoid a global sort, this finds
    the last row of each slice and compares the other rows with that boundary.
    """
    inliers_df = features_df.filter(preprocessing.fences.is_inlier)
    third = preprocessing.inlier_count // 3
    slice_conditions = [lit(False)] * 2
    if third:
        boundary_keys = find_keys_at_positions(
            inliers_df, order_by, [third, 2 * third], preprocessing.inlier_count
        )
        slice_conditions = [_is_at_or_before(order_by, key) for key in boundary_keys]
    weight_aggs = [
        count_if(condition).alias(name)
        for name, condition in zip(MODEL_NAMES, slice_conditions)
    ]
    counts_df = materialize(
        inliers_df.groupBy(*FEATURES).agg(*weight_aggs, *columns(model_3="count(*)"))
    )
    subsets_df = counts_df.selectExpr(
        "*", f"model_3 - model_2 AS {NEWEST_THIRD}"
    ).unpivot(list(FEATURES), [*MODEL_NAMES, NEWEST_THIRD], "subset", "weight")
    return standardize_points(subsets_df.filter("weight > 0"), preprocessing.scaler)


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target has rank ``position`` among ``candidates`` rows with prefix ``key``."""

    key: tuple
    position: int
    candidates: int


def find_keys_at_positions(
    df: DataFrame, order_by: Sequence[str], positions: Sequence[int], row_count: int
) -> list[tuple]:
    """Return the ``order_by`` values of the rows at the given 1-based ``positions`` in sort order.

    Row counts grouped by the first column show which of its values contains each position. Only
    rows with that value are then counted by the next column, and so on.
    """
    searches = [_RankSearch((), position, row_count) for position in positions]
    prefix_len = 0
    while prefix_len < len(order_by):
        fits_in_window = prefix_len > 0 and all(
            s.candidates <= ordering.WINDOW_ROWS for s in searches
        )
        next_prefix_len = len(order_by) if fits_in_window else prefix_len + 1
        searches = _narrow_searches(
            df, order_by[:prefix_len], order_by[prefix_len:next_prefix_len], searches
        )
        prefix_len = next_prefix_len
    return [search.key for search in searches]


def _narrow_searches(
    df: DataFrame,
    prefix_cols: Sequence[str],
    next_cols: Sequence[str],
    searches: list[_RankSearch],
) -> list[_RankSearch]:
    prefix_conditions = [
        reduce(
            and_,
            (col(name) == value for name, value in zip(prefix_cols, s.key)),
            lit(True),
        )
        for s in searches
    ]
    search_ids = array(
        *(when(condition, index) for index, condition in enumerate(prefix_conditions))
    )
    counts_df = df.filter(reduce(or_, prefix_conditions)).groupBy(
        *prefix_cols, *next_cols
    )
    counts_df = counts_df.agg(*columns(weight="count(*)"))
    max_rows = max(search.candidates for search in searches)
    if max_rows > ordering.WINDOW_ROWS:
        counts_df = materialize(counts_df)
        max_rows = counts_df.count()
    tagged_df = counts_df.withColumn("search", explode(search_ids)).filter(
        "search IS NOT NULL"
    )
    position_sql = f"get({literal([search.position for search in searches])}, search)"
    matches_df = ordering.select_rows_at_positions(
        tagged_df, ["search"], next_cols, [position_sql], max_rows
    )
    matches_df = matches_df.selectExpr("*", f"{position_sql} - before AS remainder")
    # Arrow returns timezone-aware timestamps, so they denote the same instant when reused in a filter.
    matched_rows = sorted(
        matches_df.toArrow().to_pylist(), key=lambda row: row["search"]
    )
    return [
        _RankSearch(
            tuple(row[name] for name in (*prefix_cols, *next_cols)),
            row["remainder"],
            row["weight"],
        )
        for row in matched_rows
    ]


def _is_at_or_before(order_by: Sequence[str], boundary_key: tuple) -> Column:
    column = col(order_by[0])
    if len(order_by) == 1:
        return column <= boundary_key[0]
    return (column < boundary_key[0]) | (
        (column == boundary_key[0]) & _is_at_or_before(order_by[1:], boundary_key[1:])
    )
