"""Helpers for converting Python values to SQL literals and SQL expressions to named columns."""

import math
from numbers import Integral, Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Return the SQL literal for None, a bool, str, int, float, or a (nested) list of them.

    Floats are rendered as doubles because a bare ``0.85`` would use decimal arithmetic.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"array({', '.join(map(literal, value))})"


def struct(*names: str, **expressions: str) -> str:
    """Return SQL for a struct of the columns ``names``, followed by the aliased ``expressions``."""
    fields = [*names, *(f"{sql} AS {name}" for name, sql in expressions.items())]
    return f"struct({', '.join(fields)})"


def columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are evaluated only once, even if downstream filters reference them.

    Catalyst inlines projected expressions into each filter, but does not inline generator output.
    """
    return rows.selectExpr("*", f"inline(array({struct(**expressions)}))")
