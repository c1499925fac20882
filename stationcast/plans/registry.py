"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import (
    climate,
    features,
    forecasts,
    ingest,
    markets,
    models,
    quality,
    steps,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    quality,
    climate,
    features,
    validation,
    steps,
    models,
    forecasts,
    markets,
)


def all_queries() -> dict[str, Query]:
    """Collect every public function in the query modules that returns a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }
