"""Query discovery. A query is a public function `(spark, data_dir)` in a package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "sync",
    "warehouse",
    "reports",
    "dashboard",
    "quality",
    "timeseries",
    "spatial",
    "streaming",
    "models",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by function name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all weather queries, keyed by function name."""
    modules = [import_module(f"meteolake.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
