"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewline.queries import (
    analytics,
    config,
    estimates,
    files,
    learning,
    monitoring,
    quality,
    runs,
    streams,
    tables,
    transforms,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    files,
    transforms,
    quality,
    tables,
    config,
    monitoring,
    analytics,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
