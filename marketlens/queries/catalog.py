"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.queries import (
    cleaning,
    clusters,
    features,
    files,
    jobs,
    quality,
    recommendations,
    similarity,
    streams,
    updates,
)

MODULES = [
    jobs,
    files,
    quality,
    cleaning,
    features,
    clusters,
    similarity,
    recommendations,
    updates,
    streams,
]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
