"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans import (
    datasets,
    evaluation,
    features,
    labels,
    models,
    quality,
    retention,
    scoring,
    sentiment,
    streams,
    study,
)

QUERY_MODULES = (
    quality,
    features,
    labels,
    retention,
    sentiment,
    study,
    datasets,
    models,
    scoring,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
