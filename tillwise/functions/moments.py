"""Mean and population standard deviation, with frequency weights in the ``weight`` column.

Values are centered on a ``shift`` near the mean to avoid precision loss in a single pass. Nulls
are ignored. Constant input yields exactly that value as the mean and a standard deviation of
exactly 0.
"""


def _moment(value: str, shift: str, power: int) -> str:
    power_term = " * ".join([f"({value} - {shift})"] * power)
    return f"(sum(weight * {power_term}) / sum(IF({value} IS NULL, NULL, weight)))"


def weighted_mean(value: str, shift: str) -> str:
    """Build an aggregate for the weighted mean."""
    mean = f"min({shift}) + {_moment(value, shift, 1)}"
    return f"IF(min({value}) = max({value}), min({value}), {mean})"


def weighted_deviation(value: str, shift: str) -> str:
    """Build an aggregate for the weighted population standard deviation (divisor n, not n - 1)."""
    variance = f"{_moment(value, shift, 2)} - pow({_moment(value, shift, 1)}, 2)"
    return f"IF(min({value}) = max({value}), 0D, sqrt(abs({variance})))"


def weighted_scale(value: str, shift: str) -> str:
    """Build an aggregate for the scaling divisor: the standard deviation, or 1 if it is zero."""
    stddev = weighted_deviation(value, shift)
    return f"IF({stddev} = 0, 1D, {stddev})"
