"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripgap.plans import (
    analysis,
    dashboard,
    fleet,
    marts,
    models,
    quality,
    roads,
    streams,
    streets,
    trips,
    zones,
)

QUERY_MODULES = (
    trips,
    marts,
    quality,
    dashboard,
    zones,
    streets,
    roads,
    analysis,
    fleet,
    models,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
