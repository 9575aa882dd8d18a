"""Registry of built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidyward.queries import (
    analytics,
    cleaning,
    estimates,
    features,
    models,
    profiles,
    steps,
    updates,
    validation,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        steps,
        cleaning,
        features,
        validation,
        profiles,
        analytics,
        estimates,
        updates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
