"""Decision tables: business rules defined as data and compiled to CASE expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.functions.sql import literal, with_columns

OTHERWISE = "otherwise"


class _InputMapping(dict):
    def __missing__(self, name: str) -> str:
        return name


@dataclass(frozen=True)
class DecisionTable:
    """Maps conditions to one value per output column, using the first matching condition.

    Conditions are SQL predicates with ``{input}`` placeholders. ``OTHERWISE`` is the default row.
    """

    outputs: Sequence[str]
    rows: Mapping[str, Sequence]

    def __post_init__(self) -> None:
        if OTHERWISE not in self.rows or len(self.rows) < 2:
            raise ValueError("A decision table needs a condition and an OTHERWISE row")
        if any(len(values) != len(self.outputs) for values in self.rows.values()):
            raise ValueError(
                f"Every row needs one value for each of {list(self.outputs)}"
            )

    def sql(self, output: str, **inputs: str) -> str:
        """Build the CASE expression for ``output``. Inputs default to columns of the same name."""
        index = self.outputs.index(output)
        branches = " ".join(
            f"WHEN {condition.format_map(_InputMapping(inputs))} THEN {literal(values[index])}"
            for condition, values in self.rows.items()
            if condition != OTHERWISE
        )
        return f"CASE {branches} ELSE {literal(self.rows[OTHERWISE][index])} END"


def apply_decision_tables(df: DataFrame, *tables: DecisionTable) -> DataFrame:
    """Add the output columns of each decision table to ``df``."""
    return with_columns(df, **{name: t.sql(name) for t in tables for name in t.outputs})
