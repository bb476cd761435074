"""Predefined queries that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Where SQL can express the result, a query is paired with an equivalent DuckDB reference statement.
The reference SQL is written for clarity rather than scale, and tests verify each query against it.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
