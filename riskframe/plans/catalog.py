"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import (
    evaluation,
    explanations,
    features,
    launches,
    preparation,
    reports,
    scoring,
    streams,
    training,
    weather,
)

_QUERY_MODULES = (
    launches,
    weather,
    features,
    reports,
    preparation,
    training,
    scoring,
    explanations,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
