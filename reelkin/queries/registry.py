"""Look up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.queries import (
    analytics,
    estimates,
    ingestion,
    recommender,
    serving,
    similarity,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    serving,
    analytics,
    ingestion,
    similarity,
    recommender,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
