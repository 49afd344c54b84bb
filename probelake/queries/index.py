"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from probelake.queries import (
    catalog,
    content,
    counting,
    estimates,
    loads,
    manifests,
    outcomes,
    quality,
    reachability,
    runs,
    scans,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalog,
    manifests,
    scans,
    counting,
    outcomes,
    loads,
    content,
    quality,
    reachability,
    runs,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
