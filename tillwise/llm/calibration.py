"""Platt scaling: calibrate raw scores to probabilities using a histogram aggregated in Spark."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit

_BINS_PER_UNIT = 200
_SCORE_LIMIT = 50.0
_NEWTON_STEPS = 100
_RIDGE = 1e-6


class Sigmoid(NamedTuple):
    """The calibration curve ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability for ``score``."""
        return logistic_column(score * self.slope + self.intercept)


def logistic(log_odds: float) -> float:
    """Convert log-odds to a probability."""
    return 0.5 * (1 + math.tanh(log_odds / 2))


def logistic_column(log_odds: Column) -> Column:
    """Convert a column of log-odds to probabilities."""
    return 1 / (1 + exp(-log_odds))


def fit_sigmoid(df: DataFrame, score: Column, is_positive: Column) -> Sigmoid | None:
    """Fit a sigmoid that predicts ``is_positive`` from ``score``.

    Returns None unless both classes are present. All rows are used, but scores are binned first,
    so at most 20,001 histogram rows are collected to the driver.
    """
    clamped = greatest(least(score, lit(_SCORE_LIMIT)), lit(-_SCORE_LIMIT))
    binned = F.round(clamped * _BINS_PER_UNIT) / _BINS_PER_UNIT
    histogram = sorted(
        df.select(binned.alias("score"), is_positive.alias("positive"))
        .groupBy("score")
        .agg(count_if("positive"), count_if(~col("positive")))
        .collect()
    )
    positives, negatives = (sum(row[i] for row in histogram) for i in (1, 2))
    if not positives or not negatives:
        return None
    # Platt's smoothed targets keep the slope finite when the classes are perfectly separable.
    pos_target = (positives + 1) / (positives + 2)
    neg_target = 1 / (negatives + 2)
    return _fit_newton(
        [
            (x, pos + neg, pos * pos_target + neg * neg_target)
            for x, pos, neg in histogram
        ]
    )


def _fit_newton(bins: list[tuple[float, int, float]]) -> Sigmoid:
    """Minimize the log loss using Newton's method with a backtracking line search.

    Each bin is a tuple of (score, row count, smoothed positive count).
    """

    def log_loss(sigmoid: Sigmoid) -> float:
        total = 0.0
        for x, count, positives in bins:
            z = sigmoid.slope * x + sigmoid.intercept
            total += count * (max(z, 0) + math.log1p(math.exp(-abs(z)))) - positives * z
        return total

    sigmoid = Sigmoid(0.0, 0.0)
    for _ in range(_NEWTON_STEPS):
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = _RIDGE
        for x, count, positives in bins:
            p = logistic(sigmoid.slope * x + sigmoid.intercept)
            error = count * p - positives
            variance = count * p * (1 - p)
            grad_slope += error * x
            grad_intercept += error
            hess_slope += variance * x * x
            hess_cross += variance * x
            hess_intercept += variance
        determinant = hess_slope * hess_intercept - hess_cross * hess_cross
        if determinant <= 0:
            break
        slope_step = (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept_step = (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
        candidates = (
            Sigmoid(
                sigmoid.slope - slope_step / 2**k,
                sigmoid.intercept - intercept_step / 2**k,
            )
            for k in range(20)
        )
        loss_threshold = log_loss(sigmoid) - 1e-9
        accepted = next(
            (
                candidate
                for candidate in candidates
                if log_loss(candidate) < loss_threshold
            ),
            None,
        )
        if accepted is None:
            break
        sigmoid = accepted
    return sigmoid
