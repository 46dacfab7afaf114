"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbsight.plans import (
    data_quality,
    features,
    forests,
    monitoring,
    preparation,
    profile_quality,
    serving,
)

_MODULES = (
    preparation,
    data_quality,
    features,
    profile_quality,
    forests,
    serving,
    monitoring,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
