"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "loads",
    "analytics",
    "streaming",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a directory of raw tables."""
    modules = [
        importlib.import_module(f"starmart.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
