"""Look up named queries for the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import analytics, features, ingestion, scoring, streams, training

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline stage order."""
    return {
        name: member
        for module in (ingestion, features, training, scoring, analytics, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
