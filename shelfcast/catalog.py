"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "sources",
    "marts",
    "quality",
    "sales",
    "forecasting",
    "stock",
    "modeling",
    "incremental",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name. Each takes a session and the source table directory."""
    module = import_module(f"shelfcast.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
