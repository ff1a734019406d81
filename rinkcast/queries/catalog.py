"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rinkcast.errors import InputError
from rinkcast.queries import (
    archive,
    dashboard,
    features,
    forecasts,
    raw,
    shots,
    states,
    stored_models,
    streams,
    training,
)

_MODULES = (
    raw,
    shots,
    archive,
    states,
    features,
    training,
    stored_models,
    forecasts,
    dashboard,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of NAME.parquet tables."""
    if name not in QUERIES:
        raise InputError(f"there is no query {name}; choose from {', '.join(QUERIES)}")
    return QUERIES[name](spark, data_dir)


def get_duckdb_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
