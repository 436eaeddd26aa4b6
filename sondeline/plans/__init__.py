"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "las",
    "topics",
    "streams",
    "pages",
    "viewer",
    "summaries",
    "audits",
    "preparation",
    "interpretation",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
