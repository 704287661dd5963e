"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    audits,
    cleaning,
    daily,
    feeds,
    files,
    filling,
    models,
    publishing,
    samples,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    publishing,
    files,
    cleaning,
    summaries,
    audits,
    feeds,
    filling,
    daily,
    samples,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
