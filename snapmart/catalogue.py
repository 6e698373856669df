"""Query registry, built from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "plans",
    "models",
    "reports",
    "analytics",
    "quality",
    "commentary",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name.

    A query takes a session and a directory of input tables and returns a DataFrame.
    """
    modules = (import_module(f"snapmart.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
