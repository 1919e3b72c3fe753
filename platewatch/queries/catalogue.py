"""Registry of ready-to-run queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewatch.queries import (
    authors,
    cleaning,
    crawls,
    estimates,
    extraction,
    loads,
    plates,
    quality,
    regions,
    trends,
    upkeep,
    vehicles,
)

_MODULES = (
    loads,
    crawls,
    extraction,
    cleaning,
    regions,
    trends,
    plates,
    vehicles,
    authors,
    quality,
    upkeep,
    estimates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
