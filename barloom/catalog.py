"""Discover named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "models",
    "streaming",
    "quality",
    "analytics",
    "learning",
    "sources",
    "operators",
    "functions",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries keyed by name, in definition order."""
    module = import_module(f"barloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a dataset directory path."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
