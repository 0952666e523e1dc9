"""Exact quantiles that, unlike ``percentile``, never hold a group's values in one buffer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillwise.functions.sql import columns, literal
from tillwise.operators.ordering import select_rows_at_positions


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
    max_group_rows: int,
) -> DataFrame:
    """Compute each group's ``row_count`` and one quantile column per entry in ``probabilities``.

    ``counts`` holds the frequency (``weight``) of each non-null ``value``, with at most
    ``max_group_rows`` rows per group. The quantile for probability ``p`` is at position
    ``p * (n - 1)`` of the sorted values, linearly interpolated between adjacent values.
    """
    histogram = counts.groupBy(*group_cols, "value").agg(*columns(weight="sum(weight)"))
    positions, quantiles = {}, {}
    for name, prob in probabilities.items():
        low, high = f"{name}_low", f"{name}_high"
        positions[low] = f"floor({literal(prob)} * (total - 1)) + 1"
        positions[high] = f"ceil({literal(prob)} * (total - 1)) + 1"
        quantiles[name] = _interpolate(
            low, high, f"(({literal(prob)} * (row_count - 1)) % 1)"
        )
    endpoints = {
        name: f"double(max(IF(before < {position}, value, NULL)))"
        for name, position in positions.items()
    }
    return (
        select_rows_at_positions(
            histogram, group_cols, ["value"], list(positions.values()), max_group_rows
        )
        .groupBy(*group_cols)
        .agg(*columns(row_count="max(total)", **endpoints))
        .select(*group_cols, "row_count", *columns(**quantiles))
    )


def _interpolate(low: str, high: str, fraction: str) -> str:
    # Interpolate from the nearer endpoint so rounding cannot push the result outside [low, high].
    return f"""CASE
        WHEN {low} = {high} THEN {low}
        WHEN {fraction} < 0.5D THEN {low} + ({high} - {low}) * {fraction}
        ELSE {high} - ({high} - {low}) * (1 - {fraction}) END"""
