"""Catalog of the named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from channelmill.plans import (
    campaigns,
    channels,
    dashboards,
    estimates,
    exports,
    extraction,
    journeys,
    loads,
    quality,
    steps,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    campaigns,
    channels,
    dashboards,
    estimates,
    exports,
    extraction,
    journeys,
    loads,
    quality,
    steps,
    traffic,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
