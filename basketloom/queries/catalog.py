"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from basketloom.queries import (
    files,
    itemsets,
    learned,
    maintenance,
    preparation,
    recommendations,
    rules,
    streams,
    tills,
)

_MODULES = (
    files,
    preparation,
    itemsets,
    rules,
    recommendations,
    tills,
    maintenance,
    streams,
    learned,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
