"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lurewatch.plans import (
    insights,
    learning,
    live,
    model,
    quality,
    raw,
    scores,
    signals,
    tuning,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            raw,
            signals,
            scores,
            model,
            learning,
            quality,
            tuning,
            insights,
            live,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
