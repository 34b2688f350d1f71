"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.queries import (
    dashboard,
    estimates,
    feed,
    jobs,
    patterns,
    quality,
    spatial,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        jobs,
        feed,
        quality,
        spatial,
        dashboard,
        patterns,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return (QUERIES[name].__doc__ or "").partition("\n")[0]
