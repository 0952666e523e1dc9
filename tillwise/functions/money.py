"""SQL expressions to round amounts to cents and sum them without rounding error.

Amounts are doubles, rounded half to even based on their exact binary value: 2.675 is stored as
2.67499..., so it rounds to 2.67. Spark's ``round`` and ``bround`` use the decimal string
representation and return 2.68.
"""

from collections.abc import Iterable

from tillwise.functions.sql import struct

# At this magnitude and above, doubles no longer have cent precision.
_CENT_LIMIT = "9e13D"

# Split larger amounts into a quotient and remainder by this divisor, if the quotient fits 63 bits.
_LOT_SIZE = 2**46
_EXACT_LIMIT = f"{float(_LOT_SIZE * 2**63)!r}D"
_SUBTOTAL_FIELDS = ("cents", "lots", "excess")


def _whole_cents(amount: str) -> str:
    # The rounding error from multiplying by 100 only matters when the product ends in .5, where
    # its sign breaks the tie. Decomposing 100 into 64 + 32 + 4 recovers that error exactly.
    cents = f"({amount} * 100)"
    error = f"(({amount} * 64 - {cents}) + {amount} * 32) + {amount} * 4"
    return f"rint(IF(abs({cents} - rint({cents})) = 0.5D, {cents} + signum({error}) / 2, {cents}))"


def round_to_cents(amount: str) -> str:
    """Round the double column ``amount`` to two decimal places."""
    return f"IF(abs({amount}) < {_CENT_LIMIT}, {_whole_cents(amount)} / 100, {amount})"


def _partial_sums(amount: str) -> tuple[str, str, str]:
    # Sum cents and lots (quotients) as decimals, so totals are exact for any row order or count.
    # Amounts from 6e32 up are summed separately as doubles, so an overflow cannot fail the job.
    in_cent_range, in_exact_range = (
        f"abs({amount}) < {limit}" for limit in (_CENT_LIMIT, _EXACT_LIMIT)
    )
    remainder = f"({amount} % {_LOT_SIZE})"

    def exact_sum(if_small: str, if_large: str) -> str:
        integer_expr = f"CASE WHEN {in_cent_range} THEN {if_small} WHEN {in_exact_range} THEN {if_large} END"
        return f"sum(CAST({integer_expr} AS decimal(28, 0)))"

    remainder_cents = f"bigint({remainder}) * 100 + bigint(rint({amount} % 1 * 100))"
    return (
        exact_sum(f"bigint({_whole_cents(amount)})", remainder_cents),
        exact_sum("NULL", f"bigint(({amount} - {remainder}) / {_LOT_SIZE})"),
        f"sum(IF({in_exact_range}, 0, {amount}))",
    )


def _sums_to_amount(*sums: str) -> str:
    cents, lots, excess = (f"coalesce({partial_sum}, 0)" for partial_sum in sums)
    total_cents = f"double(try_add(try_multiply({lots}, {100 * _LOT_SIZE}), {cents}))"
    return f"(coalesce({total_cents} / 100, double({lots}) * {_LOT_SIZE}) + {excess})"


def _sums_to_struct(sums: Iterable[str]) -> str:
    return struct(**dict(zip(_SUBTOTAL_FIELDS, sums)))


def total(amount: str) -> str:
    """Build an aggregate for the exact sum of amounts, each rounded to cents; 0 for empty input."""
    return _sums_to_amount(*_partial_sums(amount))


def subtotal(amount: str) -> str:
    """Build a partial ``total`` aggregate as a struct that ``grand_total`` can sum losslessly."""
    return _sums_to_struct(_partial_sums(amount))


def merge_subtotals(subtotals: str) -> str:
    """Build an aggregate that merges a column of ``subtotal`` structs into one."""
    return _sums_to_struct(f"sum({subtotals}.{field})" for field in _SUBTOTAL_FIELDS)


def grand_total(subtotals: str, window: str = "") -> str:
    """Build an aggregate for the exact sum of ``subtotal`` structs, optionally over ``window``."""
    over_clause = f" OVER ({window})" if window else ""
    return _sums_to_amount(
        *(f"sum({subtotals}.{field}){over_clause}" for field in _SUBTOTAL_FIELDS)
    )
