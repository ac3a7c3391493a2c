"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from wardline.queries import (
    capacity,
    dashboards,
    estimates,
    ingestion,
    live,
    merges,
    models,
    networks,
    patients,
    quality,
    readmissions,
    refresh,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    refresh,
    dashboards,
    merges,
    quality,
    readmissions,
    patients,
    capacity,
    live,
    estimates,
    networks,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
