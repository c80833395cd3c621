"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries import (
    adjustment,
    dimensions,
    files,
    intraday,
    loading,
    monitoring,
    streams,
    studies,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: function
        for module in (
            loading,
            files,
            dimensions,
            adjustment,
            monitoring,
            intraday,
            studies,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
